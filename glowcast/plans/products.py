"""Product trend jobs: staged series, week-over-week change, flags, pilot marts."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glowcast.operators import correlation
from glowcast.operators import quality as qc
from glowcast.operators import staging as stg
from glowcast.operators import trends as tr
from glowcast.plans.models import Models
from glowcast.session import run_folder
from glowcast.sources.sinks import materialize
from glowcast.sources.tables import RawTables


def product_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly interest per tracked product, without anchors or rows lacking a product."""
    return Models(spark, data_dir).product_series


def stage_product_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly product interest without anchor rows; rows of keywords no product uses keep a NULL id."""
    return stg.stage_product_interest(RawTables(spark, data_dir).product_interest)


def product_period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change from each product's previous observed week."""
    return Models(spark, data_dir).product_period_change


def search_review_lag(spark: SparkSession, data_dir: str, max_lag: int = 8) -> DataFrame:
    """By how many weeks each tracked product's search interest runs ahead of its reviews."""
    m = Models(spark, data_dir)
    return correlation.search_review_lag(m.product_series, m.raw.reviews, max_lag)


def sustained_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each tracked product and ingredient rises, falls or stays flat over its whole history."""
    m = Models(spark, data_dir)
    named = lambda dataset, series, key: correlation.sustained_trends(series, key).withColumnRenamed(key, "entity").select(F.lit(dataset).alias("dataset"), "*")
    return named("product", m.product_series, "product_id").union(named("ingredient", m.ingredient_series, "ingredient_name"))


def series_signal_flags(spark: SparkSession, data_dir: str, min_weeks: int = 13, peak: float = 90) -> DataFrame:
    """Per product series row: active weeks, reliable and any-signal flags, and the weekly peak flag."""
    series = Models(spark, data_dir).product_series
    return tr.signal_flags(series, ["product_id"], min_weeks, peak).select(
        "date", "product_id", "active_weeks", "has_reliable_signal", "has_trends_signal", "is_weekly_peak"
    )


def pilot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pilot cohort with each product's search keyword (probed winner or fallback)."""
    return Models(spark, data_dir).pilot_products


def build_product_trends(spark: SparkSession, data_dir: str, target: str) -> tuple[DataFrame, DataFrame]:
    """Write the weekly product mart to ``target`` and check it.

    Returns the stored mart and the assertion report (grain, bounds and
    freshness as of the mart's own latest date plus the allowed age).
    """
    mart = materialize(Models(spark, data_dir).product_trends, target)
    bounds = qc.out_of_bounds(raw="search_interest_raw", normalized="search_interest")
    counted = [
        qc.count_failures("product_trends", "grain", "date, product_id", qc.check_grain(mart, ["date", "product_id"])),
        qc.count_failing_rows("product_trends", mart, {("bounds", "search_interest"): bounds}),
        qc.count_failures("product_trends", "freshness", "date", qc.check_freshness({"product_trends": mart})),
    ]
    return mart, qc.assertion_report(counted)


def product_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship weekly mart, written to a fresh run folder and checked."""
    mart, report = build_product_trends(spark, data_dir, run_folder(spark, "product_trends"))
    failed = [f"{r.assertion} of {r.column_name}" for r in report.where("status != 'pass'").collect()]
    if failed:
        warnings.warn(f"product_trends fails these checks: {', '.join(failed)}", stacklevel=2)
    return mart


def product_trends_wow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-over-week mart for pilot products."""
    return Models(spark, data_dir).product_trends_wow


def weekly_top_movers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per week, the ``k`` pilot products whose search interest rose most since their previous week."""
    wow = Models(spark, data_dir).product_trends_wow
    return tr.top_movers(wow, ["product_id"], k).select(
        "snapshot_date", "mover_rank", "product_id", "product_name", "search_keyword",
        "previous_search_interest", "current_search_interest", "wow_search_interest_delta",
        "wow_search_interest_pct_change",
    )


# Reference SQL (DuckDB dialect, raw tables registered as views by name) that
# states what the product trend jobs return; tests compare the jobs with it.

PRODUCT_SERIES_SQL = """
SELECT date, product_id, search_keyword,
       search_interest AS raw_search_interest,
       CAST(search_interest AS DOUBLE) AS normalized_search_interest
FROM product_interest
WHERE is_anchor IS NOT TRUE AND product_id IS NOT NULL
"""

STAGE_PRODUCT_INTEREST_SQL = """
SELECT date, product_id, search_keyword, search_interest
FROM product_interest
WHERE is_anchor IS NOT TRUE
"""

PRODUCT_PERIOD_CHANGE_SQL = f"""
SELECT product_id, date AS snapshot_date,
       lag(date) OVER w AS previous_snapshot_date,
       normalized_search_interest AS current_search_interest,
       lag(normalized_search_interest) OVER w AS previous_search_interest,
       normalized_search_interest - lag(normalized_search_interest) OVER w AS wow_search_interest_delta
FROM ({PRODUCT_SERIES_SQL})
WINDOW w AS (PARTITION BY product_id ORDER BY date, search_keyword, raw_search_interest NULLS FIRST)
"""

SERIES_SIGNAL_FLAGS_SQL = f"""
SELECT date, product_id,
       count(*) FILTER (WHERE raw_search_interest > 0) OVER w AS active_weeks,
       count(*) FILTER (WHERE raw_search_interest > 0) OVER w >= 13 AS has_reliable_signal,
       max(raw_search_interest) OVER w > 0 AS has_trends_signal,
       normalized_search_interest >= 90 AS is_weekly_peak
FROM ({PRODUCT_SERIES_SQL})
WINDOW w AS (PARTITION BY product_id)
"""

SEARCH_REVIEW_LAG_SQL = f"""
WITH points AS (
  SELECT product_id, date, avg(normalized_search_interest) AS x FROM ({PRODUCT_SERIES_SQL}) GROUP BY 1, 2),
lagged AS (
  SELECT product_id, lag_weeks, date + 7 * lag_weeks AS start, x
  FROM points, (SELECT CAST(unnest(range(9)) AS INTEGER) AS lag_weeks)),
paired AS (
  SELECT l.product_id, lag_weeks, start, any_value(x) AS x, CAST(count(r.product_id) AS DOUBLE) AS y
  FROM lagged l LEFT JOIN reviews r ON r.product_id = l.product_id AND r.rating IS NOT NULL
    AND r.submission_time >= start AND r.submission_time < start + 7
  WHERE x IS NOT NULL AND start + 6 <= (SELECT max(submission_time) FROM reviews)
  GROUP BY 1, 2, 3),
lags AS (
  SELECT l.product_id, l.lag_weeks, count(p.x) AS weeks,
         CASE WHEN min(p.x) < max(p.x) AND min(y) < max(y) THEN round(corr(p.x, y), 6) END AS correlation
  FROM (SELECT DISTINCT product_id, lag_weeks FROM lagged) l LEFT JOIN paired p USING (product_id, lag_weeks)
  GROUP BY 1, 2)
SELECT *, correlation IS NOT NULL AND row_number() OVER (
         PARTITION BY product_id ORDER BY correlation DESC NULLS LAST, lag_weeks) = 1 AS is_best
FROM lags
"""
