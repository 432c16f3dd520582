"""Pack documents into sequences of one length, related documents together.

Documents become token ids. Whole sequences are cut off long documents first;
what remains of each is placed by retrieval. BM25 weights rest on document
frequencies over the whole corpus. The remainders are sorted by their
highest-weighted tokens and cut into shards, so that related ones share a shard
however large the corpus is. Each shard gets an inverted index, and each seed
document asks it for its nearest unused neighbours, which fill the seed's
sequence. The last neighbour is cut where the sequence is full and its rest
opens the next one, so only the last sequence of a task, or of a use, has room.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glowcast.llm.grams import slices
from glowcast.llm.scratch import stored
from glowcast.llm.tokens import ENCODED, encoder, with_end

#: Remainders per inverted index, and the BM25 constants for term saturation and length.
SHARD_DOCS, K1, B = 1024, 1.2, 0.75
#: Highest-weighted tokens by which remainders are sorted.
KEY_TOKENS = 4

#: A token is common in an index if more than one text in so many holds it.
FEW = 16

#: Rows of remainders among the pieces.
_IS_REST = "ids is not null and found is null"
_PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
_NAMES = [x.split()[0] for x in _PIECE.split(", ")]


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) if rows else [()] * len(names)
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)


def _cut(docs: DataFrame, tokenizer: str, end: int, length: int, use: Column) -> DataFrame:
    """Full sequences of each document, and its remainder with ids and the number of its use.

    Each task adds a row without a document: the token ids of its remainders in ``ids``, and in
    ``found`` how many remainders hold each.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        types = [pa.int64()] * 8 + [pa.binary()] * 2
        names = [*_NAMES, "use", "ids", "found"]
        found = np.zeros(0, np.int64)
        for batch in batches:
            for part in slices(batch, size=ENCODED):
                ids, first = with_end(*encoder(tokenizer).encode(part.column("text")), end)
                ids, rows = ids.astype("<u4"), []
                if ids.max() >= len(found):
                    found = np.append(found, np.zeros(int(ids.max()) + 1 - len(found), np.int64))
                for doc_id, use_no, a, b in zip(part.column("doc_id").to_pylist(), part.column("use").to_pylist(), first[:-1], first[1:], strict=True):
                    full = (b - a) // length * length
                    for start in range(0, full, length):
                        rows.append((doc_id, start, length, zlib.crc32(ids[a + start : a + start + length].tobytes()), b - a, sequence, 0, use_no, None, None))
                        sequence += 1
                    if full < b - a:
                        rest = ids[a + full : b]
                        found[np.unique(rest)] += 1
                        rows.append((doc_id, full, b - a - full, None, b - a, None, None, use_no, rest.tobytes(), None))
                yield _batch(rows, names, types)
        terms = np.flatnonzero(found)
        yield _batch([(*[None] * 8, terms.astype("<u4").tobytes(), found[terms].astype("<i8").tobytes())], names, types)

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), use.cast("long").alias("use"), "text")
    return source.mapInArrow(read, f"{_PIECE}, use long, ids binary, found binary")


class Weights:
    """BM25 term weights from the document frequency of each token id, the number of texts and their mean length."""

    def __init__(self, found: np.ndarray, texts: int, mean_length: float):
        self.rarity = np.log1p((texts - found + 0.5) / (found + 0.5)).astype(np.float32)
        self.shared, self.mean_length = found > 1, mean_length

    def of(self, terms: np.ndarray, counts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return self.rarity[terms] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths / self.mean_length))

    def key(self, text: np.ndarray) -> list[int]:
        """The highest-weighted tokens of a text that other texts have too, highest first."""
        terms, counts = np.unique(text, return_counts=True)
        shared = self.shared[terms]
        terms, counts = terms[shared], counts[shared]
        return terms[np.argsort(-self.of(terms, counts, len(text)), kind="stable")[:KEY_TOKENS]].tolist()


def _weights(cut: DataFrame) -> Weights:
    """Weights over all remainders; one row per distinct token reaches the driver."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, found in zip(batch.column("ids").to_pylist(), batch.column("found").to_pylist(), strict=True):
                yield pa.record_batch([pa.array(np.frombuffer(ids, "<u4").astype(np.int64)), pa.array(np.frombuffer(found, "<i8"))], names=["term", "n"])

    counted = cut.where("found is not null").select("ids", "found")
    counts = counted.mapInArrow(unpack, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    terms, total = counts.column("term").to_numpy(), cut.where(_IS_REST).agg(F.count("*").alias("texts"), F.avg("length").alias("mean_length")).first()
    found = np.zeros(terms.max(initial=-1) + 1, np.int64)
    found[terms] = counts.column("n").to_numpy()
    return Weights(found, total.texts, total.mean_length or 1.0)


class Index:
    """BM25 over the token ids of a few texts; used texts drop out of later answers.

    Tokens that many of the texts hold have a row with a weight for every text, the others a list.
    """

    def __init__(self, texts: list[np.ndarray], weights: Weights):
        lengths = np.array([len(t) for t in texts])
        owner = np.repeat(np.arange(len(texts)), lengths)
        pairs, counts = np.unique(np.concatenate(texts).astype(np.int64) * len(texts) + owner, return_counts=True)
        terms, self.owners = np.divmod(pairs, len(texts))
        self.terms, self.starts, held = np.unique(terms, return_index=True, return_counts=True)
        self.ends = self.starts + held
        self.weights = weights.of(terms, counts, lengths[self.owners])
        self.lengths, self.unused = lengths, np.ones(len(texts), dtype=bool)
        common = held * FEW > len(texts)
        self.row = np.where(common, np.cumsum(common) - 1, -1)
        self.rows = np.zeros((common.sum(), len(texts)), dtype=np.float32)
        at = np.repeat(self.row, held)
        self.rows[at[at >= 0], self.owners[at >= 0]] = self.weights[at >= 0]

    def scores(self, text: np.ndarray) -> np.ndarray:
        """BM25 score of every text for the tokens of ``text``."""
        at = np.searchsorted(self.terms, np.unique(text))
        rows = self.row[at]
        at = at[rows < 0]
        starts, sizes = self.starts[at], self.ends[at] - self.starts[at]
        place = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        return np.bincount(self.owners[place], weights=self.weights[place], minlength=len(self.unused)) + self.rows[rows[rows >= 0]].sum(axis=0)

    def neighbours(self, text: np.ndarray, room: int) -> np.ndarray:
        """Unused texts, nearest first, up to the first that doesn't fit into what the ones before leave of ``room``.

        Those that share no token come last, in order.
        """
        left = np.flatnonzero(self.unused)
        scores, some = self.scores(text)[left], 16
        while True:
            # Only the best few are sorted, with all that tie with the last of them.
            level = np.partition(scores, -some)[-some] if some < len(left) else -np.inf
            best = np.flatnonzero(scores >= level)
            near = left[best[np.argsort(-scores[best], kind="stable")]]
            fits = np.cumsum(self.lengths[near]) <= room
            if not fits.all():
                return near[: int(np.argmin(fits)) + 1]
            if len(near) == len(left):
                return near
            some *= 4


class Packer:
    """Fills sequences one after the other and remembers how full the current one is."""

    def __init__(self, length: int, sequence: int, weights: Weights):
        self.length, self.sequence, self.filled, self.weights = length, sequence, 0, weights

    def place(self, doc: dict, ids: np.ndarray, done: int) -> tuple[int, tuple]:
        """Put as many of ``ids[done:]`` as fit into the current sequence; returns how many ids are placed now."""
        taken = ids[done : done + self.length - self.filled]
        row = (doc["doc_id"], doc["start"] + done, len(taken), zlib.crc32(taken.tobytes()), doc["doc_tokens"], self.sequence, self.filled)
        self.filled += len(taken)
        if self.filled == self.length:
            self.sequence, self.filled = self.sequence + 1, 0
        return done + len(taken), row

    def close(self) -> None:
        """Leave the rest of the current sequence empty."""
        if self.filled:
            self.sequence, self.filled = self.sequence + 1, 0

    def shard(self, docs: list[dict]) -> Iterator[tuple]:
        texts = [np.frombuffer(d["ids"], "<u4") for d in docs]
        index = Index(texts, self.weights)
        seed = 0
        while seed is not None:
            index.unused[seed] = False
            sequence = self.sequence
            done, row = self.place(docs[seed], texts[seed], 0)
            yield row
            while done < len(texts[seed]):  # its rest opens the next sequence
                sequence = self.sequence
                done, row = self.place(docs[seed], texts[seed], done)
                yield row
            near, seed = index.neighbours(texts[seed], self.length - self.filled), None
            for i in near:
                if self.sequence != sequence or len(texts[i]) > self.length - self.filled:
                    seed = int(i)  # it is cut at the end of this sequence, or opens the next
                    break
                index.unused[i] = False
                yield self.place(docs[i], texts[i], 0)[1]


def packed(docs: DataFrame, tokenizer: str, end: int, length: int = 2048, use: Column | None = None) -> DataFrame:
    """Pieces of ``docs`` and their places in sequences of ``length`` ids.

    Each document is encoded with the tokenizer file and closed with the id ``end``;
    null texts count as empty. Each id lies in one piece. Returns ``doc_id``, ``start``
    (the document's ids before the piece), ``length``, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id`` and ``offset``. Repeated rows are packed as often as they occur.

    Where documents are repeated on purpose, ``use`` numbers the uses of each. Rows with
    different numbers never share a sequence, so no document lies beside its own copy.
    """
    cut = stored(_cut(docs, tokenizer, end, length, F.lit(0) if use is None else use), "remainders")
    rest = cut.where(_IS_REST).select("doc_id", "start", "length", "doc_tokens", "use", "ids")
    weights = _weights(cut)
    order = ("use", "key", "doc_id", "start", "doc_tokens")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [weights.key(np.frombuffer(ids.as_py(), "<u4")) for ids in batch.column("ids")]
            yield batch.append_column("key", pa.array(keys, pa.list_(pa.int64())))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, waiting = Packer(length, (1 << 62) + (TaskContext.get().partitionId() << 40), weights), []
        types, current = [pa.int64()] * 7, None
        for batch in batches:
            uses = batch.column("use").to_pylist()
            edges = [0, *(i for i in range(1, len(uses)) if uses[i] != uses[i - 1]), len(uses)]
            for first, last in zip(edges[:-1], edges[1:], strict=True):
                if first < last and uses[first] != current:
                    if waiting:
                        yield _batch(list(packer.shard(waiting)), _NAMES, types)
                    packer.close()
                    waiting, current = [], uses[first]
                for start in range(first, last, SHARD_DOCS):
                    waiting += batch.slice(start, min(SHARD_DOCS, last - start)).to_pylist()
                    while len(waiting) >= SHARD_DOCS:
                        yield _batch(list(packer.shard(waiting[:SHARD_DOCS])), _NAMES, types)
                        waiting = waiting[SHARD_DOCS:]
        if waiting:
            yield _batch(list(packer.shard(waiting)), _NAMES, types)

    # Stored, because sorting reads its input twice.
    related = stored(rest.mapInArrow(keyed, "doc_id long, start long, length long, doc_tokens long, use long, ids binary, key array<long>"), "keyed")
    placed = related.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(fill, _PIECE)
    return cut.where("ids is null").select(*_NAMES).union(placed)
