"""Anchor-keyword study: profile each anchor's own series per fetch batch, then score.

An anchor is a baseline keyword fetched in every batch so that batches can
be compared. A good anchor is rarely zero, rarely saturated, steady, and
near the middle of the scale. Lower scores are better.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glowcast.functions.numeric import nan_to_null
from glowcast.functions.text import probe_keyword
from glowcast.functions.vocabulary import (
    ANCHOR_MEAN_FALLBACK,
    ANCHOR_MEAN_WEIGHT,
    ANCHOR_SCORE_TERMS,
    ANCHOR_TARGET_MEAN,
    SKINCARE_CATEGORY,
)
from glowcast.operators.staging import stage_products

METRICS = ["mean", "median", "cv", "zero_share", "low_share_le_5", "high_share_ge_90"]


def anchor_chunk_metrics(conformed: DataFrame) -> DataFrame:
    """Per (anchor, chunk): mean, exact median, population CV and share metrics.

    The plan pairs every anchor keyword with every fetch batch: each batch
    row carries the (small) anchor list from a scalar subquery and explodes
    it, so no join pairs the two tables. Batches lacking an anchor, or
    whose anchor values are all NULL, keep a row of NULL metrics.
    """
    anchor_rows = conformed.where(F.coalesce(F.col("is_anchor"), F.lit(False)))
    anchor_list = anchor_rows.agg(F.sort_array(F.collect_set("search_keyword"))).scalar()
    plan = (
        conformed.select(F.col("batch_id").alias("chunk"))
        .distinct()
        .select("chunk", F.explode(anchor_list).alias("anchor"))
    )
    v = F.col("search_interest").cast("double")
    n_all = F.count(F.lit(1))
    stats = anchor_rows.groupBy(F.col("search_keyword").alias("anchor"), F.col("batch_id").alias("chunk")).agg(
        F.avg(v).alias("mean"),
        F.median(v).alias("median"),
        F.stddev_pop(v).alias("_sd"),
        F.count(v).alias("_n"),
        (F.count_if(v == 0) / n_all).alias("zero_share"),
        (F.count_if(v <= 5) / n_all).alias("low_share_le_5"),
        (F.count_if(v >= 90) / n_all).alias("high_share_ge_90"),
    )
    ok = F.col("_n") > 0

    def kept(c: Column) -> Column:
        return F.when(ok, c)

    stats = stats.select(
        "anchor",
        "chunk",
        kept(F.col("mean")).alias("mean"),
        kept(F.col("median")).alias("median"),
        kept(F.when(F.col("mean") != 0, F.col("_sd") / F.col("mean"))).alias("cv"),
        kept(F.col("zero_share")).alias("zero_share"),
        kept(F.col("low_share_le_5")).alias("low_share_le_5"),
        kept(F.col("high_share_ge_90")).alias("high_share_ge_90"),
    )
    return plan.join(stats, ["anchor", "chunk"], "left").select(
        "anchor", F.col("chunk").cast("long").alias("chunk"), *[F.col(m).cast("double").alias(m) for m in METRICS]
    )


def anchor_score(prefix: str = "avg_") -> Column:
    """Weighted penalty of an anchor's averaged metrics; a missing metric takes its fallback."""
    score = F.lit(0.0)
    for name, weight, fallback in ANCHOR_SCORE_TERMS:
        score = score + F.lit(weight) * F.coalesce(F.col(name), F.lit(fallback))
    mean_gap = F.abs(F.col(f"{prefix}mean") - ANCHOR_TARGET_MEAN) / ANCHOR_TARGET_MEAN
    return score + F.lit(ANCHOR_MEAN_WEIGHT) * F.coalesce(mean_gap, F.lit(ANCHOR_MEAN_FALLBACK))


def anchor_scores(chunk_metrics: DataFrame) -> DataFrame:
    """Per anchor: chunks, successful chunks, mean metrics (NaN as missing) and score."""
    agg = chunk_metrics.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("chunks"),
        F.count(nan_to_null("mean")).alias("successful_chunks"),
        *[F.avg(nan_to_null(m)).alias(f"avg_{m}") for m in METRICS],
    )
    return agg.withColumn("score", anchor_score())


def product_probe_sample(
    products: DataFrame,
    n: int = 16,
    min_reviews: int = 500,
    seed: int = 42,
    category: str = SKINCARE_CATEGORY,
) -> DataFrame:
    """Probe keywords from heavily reviewed products: the top half plus a reproducible draw.

    One product per keyword (the most reviewed). If ``n`` or fewer remain,
    all are returned; otherwise the first ``n // 2`` by reviews and
    ``n - n // 2`` others ordered by a seeded hash of the keyword. Both picks
    are distributed top-k selections, so the full list is never numbered
    or gathered in one task.
    """
    reviews = F.coalesce(F.col("reviews"), F.lit(0))
    skin = stage_products(products, category).where(reviews >= min_reviews).select(
        "product_id", reviews.alias("_reviews"), probe_keyword(F.col("brand_name"), F.col("product_name")).alias("search_keyword")
    ).where(F.col("search_keyword").isNotNull() & (F.length("search_keyword") > 0))
    first_per_keyword = skin.groupBy("search_keyword").agg(
        F.min_by(F.struct("_reviews", "product_id"), F.struct(-F.col("_reviews"), F.col("product_id"))).alias("p")
    ).select("search_keyword", F.col("p._reviews").alias("_reviews"), F.col("p.product_id").alias("product_id"))
    half = n // 2
    top = (
        first_per_keyword.orderBy(F.col("_reviews").desc(), F.col("product_id").asc())
        .limit(half)
        .select("search_keyword")
    )
    rest = (
        first_per_keyword.join(top, "search_keyword", "left_anti")
        .orderBy(F.xxhash64(F.lit(seed), F.col("search_keyword")), F.col("search_keyword"))
        .limit(n - half)
        .select("search_keyword", F.lit(False).alias("is_top"))
    )
    return top.select("search_keyword", F.lit(True).alias("is_top")).unionByName(rest)
