"""Storage jobs: raw-table inventory, table writes, full rebuilds, exports and the model build."""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession

from glowcast.plans.models import Models
from glowcast.plans.products import PRODUCT_SERIES_SQL
from glowcast.plans.quality import quality_checks
from glowcast.operators import quality as qc
from glowcast.session import run_folder
from glowcast.sources import sinks
from glowcast.sources.schemas import RAW_TABLES
from glowcast.sources.tables import load_raw_tables as inventory, read_table
from glowcast.sources.versions import table_exists


def load_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw table read with its declared schema, with its row count."""
    return inventory(spark, data_dir)


def write_table(spark: SparkSession, data_dir: str, mode: str = "replace") -> DataFrame:
    """Write the staged product series to a fresh table and return the stored rows."""
    target = run_folder(spark, "product_series")
    return sinks.write_table(Models(spark, data_dir).product_series, target, mode)


def materialize_model(
    spark: SparkSession,
    data_dir: str,
    partition_by: list[str] | None = None,
    cluster_by: list[str] | None = None,
) -> DataFrame:
    """Rebuild the product series table in full, optionally laid out by keys."""
    target = run_folder(spark, "product_series")
    return sinks.materialize(Models(spark, data_dir).product_series, target, partition_by, cluster_by)


def export_tables(
    spark: SparkSession,
    data_dir: str,
    names: list[str] | None = None,
    destination: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Copy the named tables (default: every raw table) and report status and rows.

    Names of model tables are looked up in ``models_dir``, the target of ``build_models``.
    """
    destination = destination or run_folder(spark, "export")
    names = list(RAW_TABLES) if names is None else names

    def open_table(name: str):
        if models_dir and name in MART_NAMES and table_exists(spark, os.path.join(models_dir, name)):
            return spark.read.parquet(os.path.join(models_dir, name))
        if name not in RAW_TABLES or not table_exists(spark, os.path.join(data_dir, f"{name}.parquet")):
            return None
        return read_table(spark, data_dir, name)

    return sinks.copy_tables(spark, names, open_table, destination)


# Model tables in dependency waves: a table reads only raw tables and tables
# of earlier waves, so the tables of one wave can be built at the same time.
# Staged products, reviews and winners are plain projections of raw tables and
# are never stored: a copy of the reviews would be as large as the reviews.
MODEL_WAVES = [
    ["product_series", "ingredient_series", "lookup", "velocity", "bridge", "staged_candidates", "staged_summaries"],
    ["stability", "aliases", "benefits", "usage", "ingredient_period_change", "product_period_change", "sentiment_base", "review_summaries"],
    ["ranked", "tags", "title_matches", "trend_candidates", "sentiment"],
    ["cohort", "name_mentions"],
    ["pilot_products", "coverage", "tag_coverage"],
    ["ingredient_cohort", "product_trends", "product_trends_wow", "dictionary"],
    ["ingredient_trends", "ingredient_trends_wow"],
    ["tag_weekly"],
    ["tag_wow"],
    ["ingredient_trends_by_tag"],
]
MART_NAMES = [name for wave in MODEL_WAVES for name in wave]


def store_models(models: Models, target: str, names: list[str] | None = None, threads: int = 4) -> Models:
    """Write the named model tables under ``target``, wave by wave.

    Each table is written and read back before the tables that use it are
    built, so every later plan starts from stored tables instead of
    recomputing its whole lineage. The tables of one wave run as concurrent
    Spark jobs from ``threads`` driver threads. Returns the same ``Models``
    with the stored tables in place of the lazy ones.
    """
    wanted = set(MART_NAMES if names is None else names)

    def store(item: tuple[str, DataFrame]) -> tuple[str, DataFrame]:
        name, built = item
        return name, sinks.materialize(built, os.path.join(target, name))

    with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
        for wave in MODEL_WAVES:
            plans = [(name, getattr(models, name)) for name in wave if name in wanted]
            for name, stored in pool.map(store, plans):
                models.__dict__[name] = stored
    return models


def build_models(
    spark: SparkSession, data_dir: str, target: str | None = None, as_of: dt.date | None = None
) -> DataFrame:
    """Build every model table in dependency order into ``target``, then run the assertions.

    Returns the assertion report, computed over the stored tables.
    """
    target = target or run_folder(spark, "models")
    models = store_models(Models(spark, data_dir), target)
    return qc.assertion_report(quality_checks(models, as_of))


#: The models other systems read, by the name they are delivered under.
DELIVERED_MODELS = {
    "stage_products": "products",
    "stage_reviews": "reviews",
    "stage_ingredient_interest": "staged_ingredient_interest",
    "stage_product_interest": "staged_product_interest",
    "stage_keyword_candidates": "staged_candidates",
    "stage_keyword_winners": "winners",
    "stage_review_summaries": "staged_summaries",
    "product_series": "product_series",
    "ingredient_series": "ingredient_series",
    "product_period_change": "product_period_change",
    "ingredient_period_change": "ingredient_period_change",
    "review_velocity": "velocity",
    "review_stability": "stability",
    "pilot_product_cohort": "cohort",
    "pilot_products": "pilot_products",
    "product_ingredient_bridge": "bridge",
    "ingredient_lookup": "lookup",
    "ingredient_aliases": "aliases",
    "ingredient_benefits": "benefits",
    "ingredient_coverage": "coverage",
    "tag_coverage": "tag_coverage",
    "active_ingredient_usage": "usage",
    "ingredient_trend_candidates": "trend_candidates",
    "ingredient_trend_cohort": "trend_cohort",
    "ingredient_name_mentions": "name_mentions",
    "ingredient_review_sentiment_base": "sentiment_base",
    "ingredient_review_sentiment": "sentiment",
    "product_trends": "product_trends",
    "product_trends_wow": "product_trends_wow",
    "ingredient_trends": "ingredient_trends",
    "ingredient_trends_wow": "ingredient_trends_wow",
    "ingredient_trends_by_tag": "ingredient_trends_by_tag",
    "ingredient_dictionary": "dictionary",
    "product_review_summaries": "review_summaries",
    "ingredient_seed": "raw.ingredient_seed",
    "active_flags": "raw.active_flags",
}


def deliver_models(models: Models, destination: str, names: list[str] | None = None) -> DataFrame:
    """Build the named models (default: all of ``DELIVERED_MODELS``) and copy each below ``destination``.

    Only what the named ones need is built. Models come in the order above, so a later one starts
    from the copies of earlier ones instead of building them again. Returns ``table_name``,
    ``status`` ('copied', 'missing' for an unknown name, 'failed') and the ``rows`` copied. A failed
    model doesn't stop the others; those that need it try to build it themselves.
    """
    wanted = list(dict.fromkeys(DELIVERED_MODELS if names is None else names))
    order = {name: i for i, name in enumerate(DELIVERED_MODELS)}
    report = []
    for name in sorted(wanted, key=lambda n: order.get(n, len(order))):
        path = DELIVERED_MODELS.get(name)

        def build(_: str) -> DataFrame | None:
            return attrgetter(path)(models) if path else None

        done = sinks.copy_tables(models.spark, [name], build, destination).first()
        report.append(done)
        if done.status == "copied" and "." not in path:
            copy = models.spark.read.parquet(os.path.join(destination, name))
            models.__dict__[path] = copy
    return models.spark.createDataFrame(report, sinks.EXPORT_STATUS)


def export_models(spark: SparkSession, data_dir: str, names: list[str] | None = None, destination: str | None = None) -> DataFrame:
    """Whole delivery job: build the models, copy each to ``destination`` and report status and rows."""
    return deliver_models(Models(spark, data_dir), destination or run_folder(spark, "delivery"), names)


# Reference SQL (DuckDB dialect, raw tables registered as views by name) that
# states what the storage jobs return; tests compare the jobs with it.

LOAD_RAW_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM {name}" for name in RAW_TABLES
)

EXPORT_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, 'copied' AS status, CAST(count(*) AS BIGINT) AS rows FROM {name}"
    for name in RAW_TABLES
)

WRITE_TABLE_SQL = PRODUCT_SERIES_SQL

MATERIALIZE_MODEL_SQL = PRODUCT_SERIES_SQL
