"""Staging: typed, filtered projections of the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glowcast.functions.text import squash_key
from glowcast.functions.vocabulary import SKINCARE_CATEGORY

PRODUCT_COLUMNS = [
    "product_id", "product_name", "primary_category", "secondary_category",
    "brand_name", "reviews", "size", "ingredients", "price_usd",
]
REVIEW_COLUMNS = [
    "author_id", "product_id", "product_name", "brand_name", "rating",
    "is_recommended", "submission_time", "review_title", "review_text", "skin_type",
]
CANDIDATE_COLUMNS = [
    "product_id", "product_name", "brand_name", "review_count_rank", "candidate_rank",
    "search_keyword", "source", "hero_words", "product_type", "generated_at",
]
WINNER_COLUMNS = [
    "product_id", "product_name", "brand_name", "review_count_rank", "search_keyword",
    "hero_words", "product_type", "candidate_rank", "candidate_source",
    "probe_avg_interest", "probe_max_interest", "probe_nonzero_weeks",
    "probe_total_weeks", "probed_at",
]
SUMMARY_COLUMNS = [
    "product_id", "product_name", "brand_name", "total_review_count", "avg_rating",
    "review_sample_size", "summary", "model_name", "summarized_at",
]


def not_true(c) -> F.Column:
    """NULL-safe 'is not true'."""
    return ~F.coalesce(c, F.lit(False))


def stage_products(products: DataFrame, category: str = SKINCARE_CATEGORY) -> DataFrame:
    """Catalog rows whose primary_category equals ``category`` exactly."""
    return products.where(F.col("primary_category") == F.lit(category)).select(*PRODUCT_COLUMNS)


def stage_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews that carry a rating; repeats and orphans kept."""
    return reviews.where(F.col("rating").isNotNull()).select(*REVIEW_COLUMNS)


def stage_ingredient_interest(raw: DataFrame) -> DataFrame:
    """Weekly ingredient interest without anchors or blank names, with the squashed key."""
    name = F.col("ingredient_name")
    return raw.where(
        not_true(F.col("is_anchor")) & name.isNotNull() & (F.trim(name) != "")
    ).select(
        "date",
        name.alias("ingredient_name_raw"),
        squash_key(name).alias("ingredient_name"),
        "search_interest",
    )


def stage_product_interest(raw: DataFrame) -> DataFrame:
    """Weekly product interest without anchor rows (NULL product ids kept)."""
    return raw.where(not_true(F.col("is_anchor"))).select(
        "date", "product_id", "search_keyword", "search_interest"
    )


def stage_keyword_candidates(raw: DataFrame) -> DataFrame:
    """All ten candidate columns, generated_at as a timestamp; nothing dropped."""
    return raw.select(*CANDIDATE_COLUMNS).withColumn(
        "generated_at", F.col("generated_at").cast("timestamp")
    )


def stage_keyword_winners(raw: DataFrame) -> DataFrame:
    """Winners plus has_probe_signal (NULL when the product was never probed)."""
    return raw.select(*WINNER_COLUMNS).withColumns(
        {
            "probed_at": F.col("probed_at").cast("timestamp"),
            "has_probe_signal": F.col("probe_avg_interest") > 0,
        }
    )


def stage_review_summaries(raw: DataFrame) -> DataFrame:
    return raw.select(*SUMMARY_COLUMNS)


def product_series(raw: DataFrame) -> DataFrame:
    """Weekly interest per tracked product: no anchors, no rows lacking a product.

    'Normalized' interest is the stored value as a double; no rescaling.
    """
    return raw.where(not_true(F.col("is_anchor")) & F.col("product_id").isNotNull()).select(
        "date",
        "product_id",
        "search_keyword",
        F.col("search_interest").alias("raw_search_interest"),
        F.col("search_interest").cast("double").alias("normalized_search_interest"),
    )


def ingredient_series(raw: DataFrame) -> DataFrame:
    """Weekly interest per squashed ingredient key, not merged after squashing."""
    key = squash_key(F.col("ingredient_name"))
    return (
        raw.where(not_true(F.col("is_anchor")))
        .select(
            "date",
            key.alias("ingredient_name"),
            F.col("search_interest").alias("raw_search_interest"),
            F.col("search_interest").cast("double").alias("normalized_search_interest"),
        )
        .where(F.col("ingredient_name").isNotNull() & (F.col("ingredient_name") != ""))
    )
