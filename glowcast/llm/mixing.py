"""Mix sources by temperature: how often each document of a source is used.

Source shares are raised to a common exponent and normalised. An exponent of 1
keeps the natural shares and 0 makes all sources equal; ``exponent`` finds, by
bisection, the flattest mix within a repetition limit, or the mix of a wanted
entropy. Weights become whole passes over a source and one partial pass; each
pass deals the source's documents into blocks in an order of its own.

All work is in DataFrame expressions. One row per source reaches the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Tokens a block holds on average.
BLOCK_TOKENS = 1 << 18


@dataclass
class Share:
    source: str | None
    tokens: int
    weight: float
    passes: float


def exponent(tokens: list[int], max_passes: float | None, entropy: float | None) -> float:
    """Exponent that meets the repetition limit with the flattest mix, or the target entropy in nats."""

    def too_flat(x: float) -> bool:
        powers = [t**x for t in tokens]
        if entropy is not None:
            return -sum(p / sum(powers) * math.log(p / sum(powers)) for p in powers) > entropy
        return (max(tokens) / min(tokens)) ** (1 - x) > max_passes

    low, high = 0.0, 1.0
    if not too_flat(low):
        return low
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if too_flat(middle) else (low, middle)
    return high


def plan(totals: list[tuple[str | None, int]], max_passes: float | None = 2.0, entropy: float | None = None, budget: int | None = None) -> list[Share]:
    """Weight and number of passes of each ``(source, tokens)``; sources without tokens get one pass.

    The default budget is the smallest that uses every document at least once.
    A smaller one leaves part of the over-represented sources out.
    """
    filled = [(s, t) for s, t in totals if t]
    if not filled:
        return [Share(s, 0, 0.0, 1.0) for s, _ in totals]
    power = exponent([t for _, t in filled], max_passes, entropy)
    whole = sum(t**power for _, t in filled)
    budget = budget or max(t * whole / t**power for _, t in filled)
    share = lambda t: t**power / whole
    return [Share(s, t, share(t), round(share(t) * budget / t, 9)) if t else Share(s, 0, 0.0, 1.0) for s, t in totals]


def mixed(docs: DataFrame, tokens: Column, max_passes: float | None = 2.0, entropy: float | None = None, budget: int | None = None, seed: int = 0) -> DataFrame:
    """Every use of every document: ``docs`` with ``mix`` added, a struct of

    ``pass_no`` (from 0), ``block`` (within source and pass), ``slot`` (0 to 1:
    rows in this order hold all sources at their weights throughout) and ``weight``.

    ``docs`` needs ``doc_id`` and ``source``; a null source is one of its own.
    An existing column ``mix`` is replaced. Empty documents count no tokens. Repeated rows stay together in each pass.
    """
    spark = docs.sparkSession
    sized = docs.withColumn("_tokens", F.coalesce(tokens, F.lit(0)).cast("long"))
    totals = [(r.source, r.n) for r in sized.groupBy("source").agg(F.sum("_tokens").alias("n")).collect()]
    shares = plan(totals, max_passes, entropy, budget)
    rows = [(s.source, s.weight, s.passes, int(s.passes), max(1, s.tokens // BLOCK_TOKENS)) for s in shares]
    sources = spark.createDataFrame(rows, "_source string, _weight double, _passes double, _whole int, _blocks long")

    order = lambda pass_no: F.xxhash64(F.lit(seed), pass_no, F.col("doc_id"))
    block = lambda h: F.pmod(h, F.col("_blocks"))
    same = F.col("source").cast("string").eqNullSafe(F.col("_source"))

    # Where the partial pass of each source ends: a block, and an order value inside it.
    last = sized.select("doc_id", "source", "_tokens").join(sources, same).where("_passes > _whole").withColumn("_order", order(F.col("_whole"))).withColumn("_block", block(F.col("_order")))
    sums = last.groupBy("_source", "_block").agg(F.sum("_tokens").alias("n"), F.first("_passes").alias("_passes"), F.first("_whole").alias("_whole"))
    total = F.sum("n").over(Window.partitionBy("_source"))
    before = F.sum("n").over(Window.partitionBy("_source").orderBy("_block")) - F.col("n")
    room = sums.withColumn("room", (F.col("_passes") - F.col("_whole")) * total - before).where("room > 0 and room <= n").select(F.col("_source").alias("_of"), F.col("_block").alias("_last"), "room")
    inside = Window.partitionBy("_source", "_block").orderBy("_order", "doc_id")
    ends = (
        last.join(room, F.col("_source").eqNullSafe(F.col("_of")) & (F.col("_block") == F.col("_last")))
        .withColumn("_sum", F.sum("_tokens").over(inside))
        .where("_sum <= room")
        .groupBy("_source", "_block")
        .agg(F.max("_order").alias("end"))
    )
    found = {r["_source"]: (r["_block"], r["end"]) for r in ends.collect()}
    blocks = {r["_of"]: r["_last"] for r in room.collect()}
    cuts = [(*r, blocks.get(r[0], -1), found.get(r[0], (None, None))[1]) for r in rows]
    sources = spark.createDataFrame(cuts, "_source string, _weight double, _passes double, _whole int, _blocks long, _last_block long, _last_order long")

    partial = lambda h: (block(h) < F.col("_last_block")) | ((block(h) == F.col("_last_block")) & (h <= F.col("_last_order")))
    uses = F.filter(F.sequence(F.lit(0), F.col("_whole")), lambda p: (p < F.col("_whole")) | F.coalesce(partial(order(p)), F.lit(False)))
    spread = lambda p: (p + (block(order(p)) + F.pmod(order(p), F.lit(1_000_003)) / 1_000_003) / F.col("_blocks")) / F.col("_passes")
    mix = F.struct(F.col("_pass").alias("pass_no"), block(order(F.col("_pass"))).alias("block"), spread(F.col("_pass")).alias("slot"), F.col("_weight").alias("weight"))
    return docs.join(F.broadcast(sources), same).withColumn("_pass", F.explode(uses)).select(*[docs[c] for c in docs.columns if c != "mix"], mix.alias("mix"))
