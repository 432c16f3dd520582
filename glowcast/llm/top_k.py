"""Exact top-k inner products by branch and bound over a column layout.

Candidates lie in blocks that store one dimension after the other. Some queries at
a time score the longest candidates of a block in full, and the k-th best of these
is what the others have to reach. They add up their products some dimensions at a
time; after each step the product of the remaining norms bounds what a candidate can
still gain, and those that are out of reach for all these queries leave the block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS, QUERY_ROWS, STEP = 4096, 512, 8
#: Queries that go through a block together, and candidates that they score in full first.
TOGETHER, LONGEST = 32, 512


def _matrix(vectors: pa.Array, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of each component, one row per dimension; short vectors end in zeros."""
    lengths = np.diff(np.asarray(vectors.offsets)) if len(vectors) else np.zeros(0, np.int64)
    flat = np.floor(vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False) * scale).astype(np.int64)
    out = np.zeros((int(lengths.max(initial=0)), len(vectors)), dtype=np.int64)
    row = np.repeat(np.arange(len(vectors)), lengths)
    out[np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths), row] = flat
    return out


def _blocks(vectors: DataFrame, rows: int, scale: int) -> DataFrame:
    """Rows ``(ids, dims, data)`` that hold up to ``rows`` vectors each in column layout."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                ids, data = part.column(0).to_numpy().astype(np.int64), _matrix(part.column(1), scale)
                yield pa.record_batch([pa.array([ids.tobytes()]), pa.array([len(data)], pa.int32()), pa.array([data.tobytes()])], names=["ids", "dims", "data"])

    return vectors.mapInArrow(pack, "ids binary, dims int, data binary")


def exact_floats(data: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices as floats, whose products are much faster, unless a sum of products could lose a digit."""
    floats = data.astype(np.float64), queries.astype(np.float64)
    longest = [max(1.0, norms_left(m)[0].max(initial=0)) for m in floats]
    return floats if longest[0] * longest[1] < 2**52 else (data, queries)


def norms_left(data: np.ndarray) -> list[np.ndarray]:
    """For each ``s``, the norms of all columns from dimension ``s * STEP`` on."""
    squares = [np.zeros(data.shape[1])]
    for start in reversed(range(0, len(data), STEP)):
        squares.append(squares[-1] + np.square(data[start : start + STEP].astype(np.float64)).sum(axis=0))
    return [np.sqrt(x) for x in reversed(squares)]


def search_block(queries: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, data: np.ndarray, left: list[np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, ids and scores of the best ``k`` candidates of one block for each query; ``left`` are the block's ``norms_left``."""
    dims, rest = min(len(queries), len(data)), norms_left(queries)
    floor = np.full((len(query_ids), 1), -np.inf)
    longest = np.argsort(-left[0])[:LONGEST]
    if len(longest) >= k:
        scores = np.where(ids[longest] == query_ids[:, None], -np.inf, queries[:dims].T @ data[:dims, longest])
        floor = np.partition(scores, -k, axis=1)[:, -k, None]
    reached = floor - np.abs(floor) * 1e-9 - 1e-6
    sums = np.zeros((len(query_ids), len(ids)), dtype=data.dtype)
    for step, start in enumerate(range(0, dims, STEP), 1):
        sums += queries[start : min(start + STEP, dims)].T @ data[start : min(start + STEP, dims)]
        if start + STEP < dims:
            keep = (sums + np.outer(rest[step] * (1 + 1e-9), left[step]) >= reached).any(axis=0)
            # Moving the others together costs more than a few products do.
            if 2 * np.count_nonzero(keep) < len(keep):
                ids, data, sums, left = ids[keep], data[:, keep], sums[:, keep], [x[keep] for x in left]
    query, found = np.nonzero((sums >= floor) & (ids != query_ids[:, None]))
    scores = sums[query, found].astype(np.int64)
    order = np.lexsort((ids[found], -scores, query))
    query, found, scores = query[order], found[order], scores[order]
    best = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query_ids[query[best]], ids[found[best]], scores[best]


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` best among ``vectors``, itself left out.

    Both tables hold ``vec_id`` and ``embedding``. Scores are inner products of
    ``floor(scale * x)`` and exact while they fit a long; ties go to the smaller
    ``vec_id``. Vectors that are null or hold a null or non-finite component, and
    rows without ``vec_id``, take no part. Repeated vectors rank repeatedly;
    a repeated query is asked once, with the smallest of its vectors.
    """
    sound = lambda t: t.where("vec_id is not null and embedding is not null").where(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    asked = sound(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    count = asked.count()
    groups = max(1, -(-count // QUERY_ROWS))
    query_blocks = _blocks(asked.repartition(groups), QUERY_ROWS, scale)
    # Every group of queries meets every block once; ``lane`` spreads these meetings over the tasks.
    lanes = max(1, int(asked.sparkSession.conf.get("spark.sql.shuffle.partitions")) // groups)
    each = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    query_blocks = query_blocks.select(F.struct("ids", "dims", "data").alias("queries"), F.spark_partition_id().alias("part")).select("*", each(lanes, "lane"))
    blocks = _blocks(sound(vectors).select("vec_id", "embedding"), BLOCK_ROWS, scale)
    blocks = blocks.withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(lanes)).cast("int")).select("*", each(groups, "part"))
    pairs = blocks.join(query_blocks, ["part", "lane"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, asked_ids = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["queries"]["ids"], np.int64)
                data = np.frombuffer(row["data"], np.int64).reshape(row["dims"], len(ids))
                asked_data = np.frombuffer(row["queries"]["data"], np.int64).reshape(row["queries"]["dims"], len(asked_ids))
                data, asked_data = exact_floats(data, asked_data)
                left = norms_left(data)
                out = [
                    search_block(asked_data[:, i : i + TOGETHER], asked_ids[i : i + TOGETHER], ids, data, left, k)
                    for i in range(0, len(asked_ids), TOGETHER)
                ]
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], names=["query_id", "vec_id", "score"])

    found = pairs.select("ids", "dims", "data", "queries").mapInArrow(search, "query_id long, vec_id long, score long")
    ranked = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", ranked).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
