"""Data-quality jobs over the staged series, chosen keywords, tags and marts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glowcast.operators import quality as qc
from glowcast.operators.ingredients import ingredient_trend_candidates
from glowcast.plans.ingredients import INGREDIENT_SERIES_SQL, INGREDIENT_TAGS_SQL
from glowcast.plans.models import Models
from glowcast.plans.products import PRODUCT_SERIES_SQL


def check_series_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated (date, product) and (date, ingredient) keys in the staged weekly series."""
    m = Models(spark, data_dir)
    return qc.check_series_grain(m.product_series, m.ingredient_series)


def check_interest_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged series rows whose raw or normalized interest is out of range."""
    m = Models(spark, data_dir)
    return qc.check_interest_bounds(m.product_series, m.ingredient_series)


def check_series_freshness(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, days: int = 45
) -> DataFrame:
    """Weekly series whose latest date is more than ``days`` before ``as_of``."""
    m = Models(spark, data_dir)
    return qc.check_freshness({"product": m.product_series, "ingredient": m.ingredient_series}, as_of, days)


def check_winner_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen-keyword rows missing a product or a keyword."""
    winners = Models(spark, data_dir).raw.keyword_winners
    return qc.check_not_null(winners, ["product_id", "search_keyword"]).select("product_id", "search_keyword")


def check_unique_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated product ids among chosen keywords and stored summaries."""
    raw = Models(spark, data_dir).raw
    winners = qc.check_unique(raw.keyword_winners, "product_id").selectExpr(
        "'keyword_winners' AS table_name", "product_id AS value", "row_count"
    )
    summaries = qc.check_unique(raw.review_summaries, "product_id").selectExpr(
        "'review_summaries' AS table_name", "product_id AS value", "row_count"
    )
    return winners.unionByName(summaries)


def check_tag_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingredient tags whose type is neither purpose nor benefit."""
    tags = Models(spark, data_dir).tags
    return qc.check_accepted_values(tags, "tag_type", ["purpose", "benefit"]).select(
        "ingredient_name", "tag_name", "tag_type"
    )


def quality_checks(m: Models, as_of: dt.date | None = None) -> list[DataFrame]:
    """Failure counts of every declared assertion on the staged series, chosen keywords and marts."""
    ranked = ingredient_trend_candidates(m.usage)
    bounds = ("bounds", "interest")
    tag_types = ("accepted_values", "tag_type")
    # Per model: its table, the columns that are never NULL, and further conditions of failing rows.
    by_row = {
        "product_series": (m.product_series, ["date", "product_id", "normalized_search_interest"], {bounds: qc.out_of_bounds()}),
        "ingredient_series": (
            m.ingredient_series,
            ["date", "ingredient_name", "normalized_search_interest"],
            {bounds: qc.out_of_bounds(normalized_max=400)},
        ),
        "ingredient_trend_candidates": (ranked, ["ingredient_name", "trend_rank"], {}),
        "keyword_winners": (m.winners, ["product_id", "search_keyword"], {}),
        "product_trends": (m.product_trends, ["date", "product_id", "search_interest"], {}),
        "ingredient_trends": (m.ingredient_trends, ["date", "ingredient_name", "search_interest"], {}),
        "product_trends_wow": (m.product_trends_wow, ["snapshot_date", "product_id"], {}),
        "ingredient_trends_wow": (m.ingredient_trends_wow, ["snapshot_date", "ingredient_name"], {}),
        "ingredient_trends_by_tag": (
            m.ingredient_trends_by_tag,
            ["date", "ingredient_name", "tag_name", "tag_type", "search_interest"],
            {tag_types: qc.not_accepted("tag_type", ["purpose", "benefit"])},
        ),
        "ingredient_dictionary": (m.dictionary, ["ingredient_name", "ingredient_name_raw"], {}),
    }
    counted = [
        qc.count_failing_rows(model, df, {("not_null", c): F.col(c).isNull() for c in required} | further)
        for model, (df, required, further) in by_row.items()
    ]
    unique = [
        ("ingredient_trend_candidates", "ingredient_name"),
        ("ingredient_trend_candidates", "trend_rank"),
        ("keyword_winners", "product_id"),
        ("ingredient_dictionary", "ingredient_name"),
    ]
    counted += [qc.count_failures(model, "unique", c, qc.check_unique(by_row[model][0], c)) for model, c in unique]
    grains = {
        "product_trends": ["date", "product_id"],
        "product_trends_wow": ["snapshot_date", "product_id"],
        "ingredient_trends": ["date", "ingredient_name"],
        "ingredient_trends_wow": ["snapshot_date", "ingredient_name"],
    }
    counted += [
        qc.count_failures(model, "grain", ", ".join(keys), qc.check_grain(by_row[model][0], keys))
        for model, keys in grains.items()
    ]
    dated = {name: by_row[name][0] for name in ("product_trends", "ingredient_trends")}
    counted.append(qc.count_failures(", ".join(dated), "freshness", "date", qc.check_freshness(dated, as_of)))
    return counted


# Model tables the assertions read, and the tables they are built from, in dependency order.
CHECKED_MODELS = [
    "products", "winners", "product_series", "ingredient_series", "velocity", "stability", "ranked",
    "cohort", "pilot_products", "lookup", "aliases", "benefits", "tags", "bridge", "usage", "coverage",
    "tag_coverage", "ingredient_cohort", "product_trends", "product_trends_wow", "ingredient_trends",
    "ingredient_period_change", "ingredient_trends_wow", "tag_weekly", "tag_wow",
    "ingredient_trends_by_tag", "dictionary",
]


def mart_quality_suite(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, target: str | None = None
) -> DataFrame:
    """Every declared assertion with its failing-row count and pass/fail status.

    The checked marts are stored first (in ``target``, default a fresh run
    folder), so the assertions scan stored tables and no mart is rebuilt
    once per assertion.
    """
    from glowcast.plans.storage import store_models
    from glowcast.session import run_folder

    stored = store_models(Models(spark, data_dir), target or run_folder(spark, "checked_models"), CHECKED_MODELS)
    return qc.assertion_report(quality_checks(stored, as_of))


# Reference SQL (DuckDB dialect, raw tables registered as views by name) that
# states what the checks return; tests compare the checks with it.

CHECK_SERIES_GRAIN_SQL = f"""
SELECT 'product' AS dataset, date, product_id AS entity, CAST(count(*) AS BIGINT) AS row_count
FROM ({PRODUCT_SERIES_SQL}) GROUP BY 2, 3 HAVING count(*) > 1
UNION ALL
SELECT 'ingredient', date, ingredient_name, count(*)
FROM ({INGREDIENT_SERIES_SQL}) GROUP BY 2, 3 HAVING count(*) > 1
"""

CHECK_INTEREST_BOUNDS_SQL = f"""
SELECT 'product' AS dataset, date, product_id AS entity, raw_search_interest, normalized_search_interest
FROM ({PRODUCT_SERIES_SQL})
WHERE raw_search_interest NOT BETWEEN 0 AND 100 OR normalized_search_interest NOT BETWEEN 0 AND 300
UNION ALL
SELECT 'ingredient', date, ingredient_name, raw_search_interest, normalized_search_interest
FROM ({INGREDIENT_SERIES_SQL})
WHERE raw_search_interest NOT BETWEEN 0 AND 100 OR normalized_search_interest NOT BETWEEN 0 AND 400
"""

CHECK_SERIES_FRESHNESS_SQL = f"""
SELECT 'product' AS dataset, max(date) AS latest_date, CAST(current_date - max(date) AS INTEGER) AS days_old
FROM ({PRODUCT_SERIES_SQL}) HAVING max(date) < current_date - 45
UNION ALL
SELECT 'ingredient', max(date), CAST(current_date - max(date) AS INTEGER)
FROM ({INGREDIENT_SERIES_SQL}) HAVING max(date) < current_date - 45
"""

CHECK_WINNER_NOT_NULL_SQL = """
SELECT product_id, search_keyword FROM keyword_winners WHERE product_id IS NULL OR search_keyword IS NULL
"""

CHECK_UNIQUE_VALUES_SQL = """
SELECT 'keyword_winners' AS table_name, product_id AS value, CAST(count(*) AS BIGINT) AS row_count
FROM keyword_winners WHERE product_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'review_summaries', product_id, count(*)
FROM review_summaries WHERE product_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
"""

CHECK_TAG_TYPES_SQL = f"""
SELECT ingredient_name, tag_name, tag_type FROM ({INGREDIENT_TAGS_SQL})
WHERE tag_type IS NULL OR tag_type NOT IN ('purpose', 'benefit')
"""
