"""Declared schemas of the raw input tables.

Every source is read with one of these schemas, never inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D, DT, TS, B = StringType(), LongType(), DoubleType(), DateType(), TimestampType(), BooleanType()

PRODUCTS = _schema(
    ("product_id", S), ("product_name", S), ("primary_category", S),
    ("secondary_category", S), ("brand_name", S), ("reviews", L), ("size", S),
    ("ingredients", S), ("price_usd", D),
)

REVIEWS = _schema(
    ("author_id", S), ("product_id", S), ("product_name", S), ("brand_name", S),
    ("rating", L), ("is_recommended", D), ("submission_time", DT),
    ("review_title", S), ("review_text", S), ("skin_type", S),
)

PRODUCT_INTEREST = _schema(
    ("date", DT), ("product_id", S), ("search_keyword", S),
    ("search_interest", L), ("is_anchor", B),
)

INTEREST_LANDING = _schema(
    ("batch_id", L), ("fetched_at", TS), ("date", S), ("search_keyword", S),
    ("search_interest", S), ("is_partial", B), ("is_anchor", S),
)

KEYWORD_CANDIDATES = _schema(
    ("product_id", S), ("product_name", S), ("brand_name", S),
    ("review_count_rank", L), ("candidate_rank", L), ("search_keyword", S),
    ("source", S), ("hero_words", S), ("product_type", S), ("generated_at", TS),
)

KEYWORD_WINNERS = _schema(
    ("product_id", S), ("product_name", S), ("brand_name", S),
    ("review_count_rank", L), ("search_keyword", S), ("hero_words", S),
    ("product_type", S), ("candidate_rank", L), ("candidate_source", S),
    ("probe_avg_interest", D), ("probe_max_interest", D),
    ("probe_nonzero_weeks", L), ("probe_total_weeks", L), ("probed_at", TS),
)

KEYWORD_REPLIES = _schema(
    ("batch_id", L), ("requested_at", TS), ("model_name", S), ("reply", S),
)

REVIEW_SUMMARIES = _schema(
    ("product_id", S), ("product_name", S), ("brand_name", S),
    ("total_review_count", L), ("avg_rating", D), ("review_sample_size", L),
    ("summary", S), ("model_name", S), ("summarized_at", TS),
)

INGREDIENT_SEED = _schema(
    ("ingredient_name", S), ("product_count", L), ("benefits", S),
    ("commonly_known_as", S), ("ingredient_definition", S),
)

ACTIVE_FLAGS = _schema(("ingredient_name", S), ("is_active", L))

INGREDIENT_INTEREST = _schema(
    ("date", DT), ("ingredient_name", S), ("search_interest", L), ("is_anchor", B),
)

RAW_TABLES: dict[str, StructType] = {
    "products": PRODUCTS,
    "reviews": REVIEWS,
    "product_interest": PRODUCT_INTEREST,
    "interest_landing": INTEREST_LANDING,
    "keyword_candidates": KEYWORD_CANDIDATES,
    "keyword_winners": KEYWORD_WINNERS,
    "keyword_replies": KEYWORD_REPLIES,
    "review_summaries": REVIEW_SUMMARIES,
    "ingredient_seed": INGREDIENT_SEED,
    "active_flags": ACTIVE_FLAGS,
    "ingredient_interest": INGREDIENT_INTEREST,
}
