"""Score texts with an n-gram model of the corpus, run as a weighted backoff automaton.

Each word seen in training is a state. It has an arc for every word that
followed it, weighted with the smoothed probability of that pair, and a failure
arc to the start state, where every word has an arc. Reading a text from left to
right, the automaton takes the arc of the next word or else the failure arc
first, and adds up the log-probabilities on its way.

The model grows with the corpus, so no task holds all of it. Texts are read in
blocks. A block asks for the training counts of its own words and pairs, shards
add up the counts of all blocks and answer, and the block builds the part of
the automaton that its texts can reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glowcast.llm.grams import mix, slices, words
from glowcast.llm.scratch import stored

BLOCK_BYTES, SHARD_GRAMS = 8 << 20, 1 << 20
#: Pseudo-counts with which a state of count c mixes the start state's probabilities into its own: 3 c^0.8.
#: Words keep meeting new followers at about such a power of their count.
BACKOFF, GROWTH = 3.0, 0.8

_END = mix(np.array([7], dtype=np.uint64))


def _blocks(docs: DataFrame) -> DataFrame:
    """Texts as word numbers: each row holds a block's distinct word hashes and its texts as numbers of them."""

    def row(number: int, parts: list[tuple]) -> pa.RecordBatch:
        ids, train, hashes, lengths = zip(*parts, strict=True)
        vocabulary, tokens = np.unique(np.concatenate(hashes), return_inverse=True)
        block = (TaskContext.get().partitionId() << 32) + number
        cells = (pa.concat_arrays(ids), np.concatenate(train), np.concatenate(lengths), vocabulary.view(np.int64), tokens.astype(np.int32))
        arrays = [pa.array([block]), *(pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), pa.array(c)) for c in cells)]
        return pa.record_batch(arrays, names=["block", "row", "train", "lengths", "vocabulary", "tokens"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts, size = 0, [], 0
        for batch in batches:
            for part in slices(batch):
                hashes, first = words(part.column("text"))
                hashes = np.insert(hashes, first[1:], _END[0])
                parts.append((part.column("row"), part.column("train").to_numpy(zero_copy_only=False), hashes, np.diff(first) + 1))
                size += part.column("text").nbytes
                if size >= BLOCK_BYTES:
                    yield row(number, parts)
                    number, parts, size = number + 1, [], 0
        if parts:
            yield row(number, parts)

    return docs.mapInArrow(read, "block long, row array<long>, train array<boolean>, lengths array<long>, vocabulary array<long>, tokens array<int>")


class Block:
    """One block's tokens, with its distinct pairs of neighbours in the order in which it asks for them."""

    def __init__(self, vocabulary: np.ndarray, tokens: np.ndarray, lengths: np.ndarray):
        self.vocabulary, self.tokens, self.lengths = vocabulary.view(np.uint64), tokens.astype(np.int64), lengths
        self.first = np.cumsum(lengths) - lengths
        self.before = np.roll(self.tokens, 1)  # a text's last token is the end sign, from which the next one starts
        if len(tokens):
            self.before[0] = np.searchsorted(self.vocabulary, _END[0])
        pairs, self.pair = np.unique(self.before * len(vocabulary) + self.tokens, return_inverse=True)
        left, right = np.divmod(pairs, max(1, len(vocabulary)))
        hashes = mix(self.vocabulary[left] * np.uint64(3) + mix(self.vocabulary[right]))
        order = np.argsort(hashes, kind="stable")
        self.pairs, place = hashes[order], np.empty(len(order), dtype=np.int64)
        place[order] = np.arange(len(order))
        self.pair = place[self.pair]

    def requests(self, train: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Order of the gram, shard of each run, where each run begins, hashes, and this block's training counts."""
        trained = np.repeat(train, self.lengths)
        for order, grams, which in ((1, self.vocabulary, self.tokens), (2, self.pairs, self.pair)):
            counts = np.bincount(which[trained], minlength=len(grams)).astype(np.int32)
            shard = (grams >> np.uint64(32)).astype(np.int64) * shards >> 32
            starts = np.flatnonzero(np.diff(shard, prepend=-1))
            yield order, shard[starts], np.append(starts, len(grams)).astype(np.int32), grams.view(np.int64), counts


def _ask(blocks: DataFrame, shards: int) -> DataFrame:
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                cell = lambda name: batch.column(name)[i].values.to_numpy(zero_copy_only=False)
                block = Block(cell("vocabulary"), cell("tokens"), cell("lengths"))
                for order, shard, starts, grams, counts in block.requests(cell("train"), shards):
                    same = lambda x: pa.array(np.full(len(shard), x, dtype=np.int64))
                    lists = [pa.ListArray.from_arrays(pa.array(starts), pa.array(x)) for x in (grams, counts)]
                    yield pa.record_batch([same(order), pa.array(shard), same(batch.column("block")[i].as_py()), *lists], names=["gram_order", "shard", "block", "grams", "counts"])

    return blocks.mapInArrow(ask, "gram_order long, shard long, block long, grams array<long>, counts array<int>")


def _answer(part: pa.Table) -> pa.Table:
    """Total training counts of one shard's grams, in the order in which each block asked."""
    part = part.combine_chunks()
    grams, counts = (part.column(c).combine_chunks() for c in ("grams", "counts"))
    distinct, which = np.unique(grams.flatten().to_numpy(), return_inverse=True)
    totals = np.bincount(which, weights=counts.flatten().to_numpy(), minlength=len(distinct)).astype(np.int64)
    lengths = np.diff(np.asarray(grams.offsets))
    starts = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    once = lambda x: pa.array(np.where(np.arange(part.num_rows) == 0, x, 0).astype(np.int64))
    return pa.table({
        "gram_order": part.column("gram_order"), "shard": part.column("shard"), "block": part.column("block"),
        "totals": pa.ListArray.from_arrays(pa.array(starts), pa.array(totals[which])),
        "types": once(int((totals > 0).sum())), "trained": once(int(totals.sum())),
    })


class Automaton:
    """The states and arcs that one block's texts can reach."""

    def __init__(self, block: Block, words_seen: np.ndarray, pairs_seen: np.ndarray, trained: int, types: int):
        self.seen = words_seen[block.tokens]
        self.start = np.log10((self.seen + 0.5) / (trained + 0.5 * (types + 1)))
        state, arc = words_seen[block.before], pairs_seen[block.pair]
        backoff = BACKOFF * np.maximum(state, 1.0) ** GROWTH
        failure = np.log10(backoff / (state + backoff))
        own = np.log10((arc + backoff * 10.0**self.start) / (state + backoff))
        self.step = np.where(arc > 0, own, failure + self.start)


def scored(docs: DataFrame) -> DataFrame:
    """Log10 probability of each text under a model of the rows where ``train`` is true.

    ``docs`` holds ``doc_id``, ``text`` and ``train``; a null ``train`` is false.
    Returns ``doc_id``, ``train``, ``n_tokens`` (words and one end sign), ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (the start state
    alone) and ``score``. Null and empty texts are one end sign. Each row is
    scored, and counted, as often as it occurs.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("row"), F.coalesce("train", F.lit(False)).alias("train"), "text")
    blocks = stored(_blocks(source), "blocks", group_rows=1)
    grams = blocks.agg(F.sum(F.size("tokens"))).first()[0] or 0
    shards = max(1, grams // SHARD_GRAMS)
    answers = stored(_ask(blocks, shards).groupBy("gram_order", "shard").applyInArrow(_answer, "gram_order long, shard long, block long, totals array<long>, types long, trained long"), "counts", group_rows=256)
    sums = answers.where("gram_order = 1").agg(F.sum("types").alias("types"), F.sum("trained").alias("trained")).first()
    types, trained = sums.types or 0, sums.trained or 0

    def score(asked: pa.Table, answers: pa.Table) -> pa.Table:
        cell = lambda name: asked.column(name).combine_chunks()[0].values.to_numpy(zero_copy_only=False)
        block = Block(cell("vocabulary"), cell("tokens"), cell("lengths"))
        answers = answers.sort_by([("gram_order", "ascending"), ("shard", "ascending")])
        totals = answers.column("totals").combine_chunks().flatten().to_numpy()
        model = Automaton(block, totals[: len(block.vocabulary)], totals[len(block.vocabulary) :], trained, types)
        add = lambda x: np.add.reduceat(x, block.first)
        rows = asked.column("row").combine_chunks()[0].values
        return pa.table({
            "doc_id": rows, "train": pa.array(cell("train")), "n_tokens": pa.array(block.lengths), "n_known": pa.array(add((model.seen > 0).astype(np.int64))),
            "train_tokens": pa.array(np.full(len(rows), trained)), "base_score": pa.array(add(model.start)), "score": pa.array(add(model.step)),
        })

    schema = "doc_id long, train boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, schema)
