"""How document filters interact: what each removes in every order of applying them.

A document that fails some of the filters survives exactly those subsets of filters
that hold none of them. With five filters there are 32 subsets, so a document's
survival fits a 32-bit word, one bit per subset. Adding up each bit over all documents
gives the survivors of every subset, and any order of the filters is a walk through
these counts. The bits are added with carry-save adders: three words become a sum word
and a carry word of twice the weight, for all 32 counts at once.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glowcast.llm.scratch import stored

#: Parts whose counts a task holds before it hands them on.
HELD_PARTS = 4096
_MEASURES = ("n", "good", "toxic")


def text_filters(text: Column) -> dict[str, Column]:
    """Failure conditions that one text decides: A too short, B repetitive, C shouted, D holds symbols."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    sizes = F.get(F.transform(F.array(words), lambda w: F.struct(F.size(w).alias("words"), F.size(F.array_distinct(w)).alias("distinct"))), F.lit(0))
    counted = F.struct(sizes.alias("sizes"), F.regexp_count(text, F.lit("[A-Z]")).alias("capitals"), F.length(text).alias("chars"))
    return {
        "A": counted["sizes"]["words"] < 200,
        "B": 100 * counted["sizes"]["distinct"] < 50 * counted["sizes"]["words"],
        "C": 100 * counted["capitals"].cast("long") > 2 * counted["chars"].cast("long"),
        "D": text.rlike(r"[#$%&*|]"),
    }


def judged(docs: DataFrame) -> DataFrame:
    """``(doc_id, part, failed)`` of every row: ``failed`` has a bit for each of the filters A to E that it fails.

    Filter E fails a text that a smaller ``doc_id`` has too. A null text counts as empty
    and a null source as the part ''. A null ``doc_id`` is neither smaller nor larger than
    another, so E never fails it. Rows with one id and one text do not fail each other.
    """
    text = F.coalesce("text", F.lit(""))
    bits = sum((condition.cast("int") * (1 << i) for i, condition in enumerate(text_filters(text).values())), F.lit(0))
    rows = docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("text_id"), bits.alias("bits"))
    rows = stored(rows, "filter-bits")
    # One id for each distinct text, so a large group of copies meets no join key of its own.
    firsts = rows.where("doc_id is not null").groupBy("text_id").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copied = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return rows.join(firsts, ["doc_id", "text_id"], "left").select("doc_id", "part", (F.col("bits") + copied.cast("int") * 16).alias("failed"))


def survival_words(n: int) -> np.ndarray:
    """For each set of failed filters, the word whose bits are the subsets of filters survived."""
    subsets = np.arange(1 << n, dtype=np.uint64)
    survived = (subsets[:, None] & subsets[None, :]) == 0
    return (survived * (np.uint64(1) << subsets)[None, :]).sum(axis=1, dtype=np.uint64).astype(np.uint32)


def bit_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit ``words`` have each bit set, by carry-save addition."""
    total, weight = np.zeros(32, dtype=np.int64), 1
    while len(words):
        carries = []
        while len(words) > 1:
            third = len(words) // 3
            if third:
                a, b, c = words[:third], words[third : 2 * third], words[2 * third : 3 * third]
                either = a ^ b
                carries.append((a & b) | (c & either))
                words = np.concatenate([c ^ either, words[3 * third :]])
            else:
                carries.append(words[:1] & words[1:])
                words = words[:1] ^ words[1:]
        total += weight * ((words[0] >> np.arange(32, dtype=np.uint32)) & np.uint32(1)).astype(np.int64)
        words, weight = np.concatenate([*carries, np.zeros(0, np.uint32)]), weight * 2
    return total


def survivors(documents: DataFrame, n: int) -> DataFrame:
    """``(part, subset, n, good, toxic)``: documents that survive each subset of ``n`` (at most five) filters.

    ``documents`` has ``part``, ``failed`` and the booleans ``good`` and ``toxic``. Each task
    sends one row per part and subset, so the size of a part does not matter.
    """
    table = survival_words(n)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = {}

        def rows() -> pa.RecordBatch:
            counts = np.stack(list(held.values()))[:, :, : 1 << n]
            subsets = np.tile(np.arange(1 << n, dtype=np.int32), len(held))
            parts = pa.array(np.repeat(np.arange(len(held), dtype=np.int32), 1 << n))
            return pa.record_batch(
                [pa.array(list(held), pa.string()).take(parts), pa.array(subsets), *(pa.array(counts[:, i].reshape(-1)) for i in range(3))],
                names=["part", "subset", *_MEASURES],
            )

        for batch in batches:
            words = table[batch.column("failed").to_numpy(zero_copy_only=False)]
            parts = batch.column("part").dictionary_encode()
            which = parts.indices.to_numpy(zero_copy_only=False)
            order = np.argsort(which, kind="stable")
            edges = np.searchsorted(which[order], np.arange(len(parts.dictionary) + 1))
            marks = [batch.column(c).to_numpy(zero_copy_only=False) for c in _MEASURES[1:]]
            for part, a, b in zip(parts.dictionary.to_pylist(), edges[:-1], edges[1:], strict=True):
                mine = order[a:b]
                counts = np.stack([bit_counts(words[mine]), *(bit_counts(words[mine[m[mine]]]) for m in marks)])
                held[part] = held[part] + counts if part in held else counts
            if len(held) > HELD_PARTS:
                yield rows()
                held.clear()
        if held:
            yield rows()

    found = documents.select("part", "failed", "good", "toxic").mapInArrow(count, "part string, subset int, n long, good long, toxic long")
    return found.groupBy("part", "subset").agg(*(F.sum(m).alias(m) for m in _MEASURES))


def interactions(documents: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """One row per part, order of the filters and step, with what the step's filter does there.

    ``documents`` is as in ``survivors``; bit i of ``failed`` belongs to the i-th letter of
    ``filters``. Each count is of documents of the part: ``kept`` after the step, ``removed`` by
    it, ``redundant`` (the filter fails them, but an earlier one took them), ``unique_fails``
    (only this filter fails them), ``good_lost`` and ``toxic_lost`` among the removed ones, and
    ``shapley``, the filter's removed documents summed over all orders. No documents, no rows.
    """
    n = len(filters)
    whole = (1 << n) - 1
    by_subset = survivors(documents, n).groupBy("part").agg(F.sort_array(F.collect_list(F.struct("subset", *_MEASURES))).alias("at"))
    left = lambda subset, measure="n": F.get(F.col("at"), F.lit(subset) if isinstance(subset, int) else subset)[measure]

    def over_all_orders(f: int) -> Column:
        others = [s for s in range(1 << n) if not s >> f & 1]
        orders = lambda s: factorial(s.bit_count()) * factorial(n - 1 - s.bit_count())
        return sum((orders(s) * (left(s) - left(s | 1 << f)) for s in others), F.lit(0).cast("long"))

    steps = []
    for order in permutations(range(n)):
        before = 0
        for step, f in enumerate(order, 1):
            steps.append({"filter_order": "".join(filters[i] for i in order), "step": step, "f": f, "before": before})
            before |= 1 << f
    every_step = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order string, step int, f int, before int>>")
    rows = by_subset.withColumn("shapleys", F.array(*(over_all_orders(f) for f in range(n)))).withColumn("s", F.explode(every_step))
    bit = F.call_function("shiftleft", F.lit(1), F.col("s.f"))
    before, after = F.col("s.before"), F.col("s.before").bitwiseOR(bit)
    lost = lambda measure: left(before, measure) - left(after, measure)
    return rows.select(
        "part",
        "s.filter_order",
        "s.step",
        left(after).alias("kept"),
        lost("n").alias("removed"),
        (left(0) - left(bit) - lost("n")).alias("redundant"),
        (left(F.lit(whole).bitwiseXOR(bit)) - left(whole)).alias("unique_fails"),
        lost("good").alias("good_lost"),
        lost("toxic").alias("toxic_lost"),
        F.get(F.col("shapleys"), F.col("s.f")).alias("shapley"),
    )


def with_labels(judged_docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``good`` and ``toxic`` from ``(doc_id, quality, toxic)``; false without a label, true if any of repeated ones says so."""
    any_of = lambda c: F.coalesce(F.max(F.col(c) == 1), F.lit(False)).alias(f"_{c}")
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(any_of("quality"), any_of("toxic"))
    mark = lambda c: F.coalesce(F.col(c), F.lit(False))
    return judged_docs.join(known, "doc_id", "left").select("doc_id", "part", "failed", mark("_quality").alias("good"), mark("_toxic").alias("toxic"))
