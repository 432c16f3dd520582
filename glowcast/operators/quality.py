"""Data-quality assertions. Each check returns the violating rows: empty passes.

Checks that judge each row by itself also exist as plain conditions, so that a report
counts all of them in one scan of their table.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_grain(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key combinations occurring more than once, with their row_count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)


def check_series_grain(product_series: DataFrame, ingredient_series: DataFrame) -> DataFrame:
    """Repeated (date, product) and (date, ingredient key) keys of the staged series."""
    products = check_grain(product_series, ["date", "product_id"]).select(
        F.lit("product").alias("dataset"), "date", F.col("product_id").alias("entity"), "row_count"
    )
    ingredients = check_grain(ingredient_series, ["date", "ingredient_name"]).select(
        F.lit("ingredient").alias("dataset"), "date", F.col("ingredient_name").alias("entity"), "row_count"
    )
    return products.unionByName(ingredients)


def outside(c: Column, low: float, high: float) -> Column:
    """True when c is outside [low, high]; NULL passes."""
    return F.coalesce((c < low) | (c > high), F.lit(False))


def out_of_bounds(
    raw: str = "raw_search_interest",
    normalized: str = "normalized_search_interest",
    raw_max: float = 100,
    normalized_max: float = 300,
) -> Column:
    """True when raw or normalized interest is out of range."""
    return outside(F.col(raw), 0, raw_max) | outside(F.col(normalized), 0, normalized_max)


def check_bounds(df: DataFrame, normalized_max: float = 300) -> DataFrame:
    """Rows with raw interest outside 0..100 or normalized interest outside 0..``normalized_max``."""
    return df.where(out_of_bounds(normalized_max=normalized_max))


def check_interest_bounds(product_series: DataFrame, ingredient_series: DataFrame) -> DataFrame:
    """Series rows with raw interest outside 0..100 or normalized outside 0..300 / 0..400."""
    cols = ["raw_search_interest", "normalized_search_interest"]
    products = check_bounds(product_series, normalized_max=300).select(
        F.lit("product").alias("dataset"), "date", F.col("product_id").alias("entity"), *cols
    )
    ingredients = check_bounds(ingredient_series, normalized_max=400).select(
        F.lit("ingredient").alias("dataset"), "date", F.col("ingredient_name").alias("entity"), *cols
    )
    return products.unionByName(ingredients)


def check_freshness(datasets: dict[str, DataFrame], as_of: dt.date | None = None, days: int = 45) -> DataFrame:
    """Datasets whose latest date is more than ``days`` before ``as_of``; empty ones pass."""
    day = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    latest = [
        df.agg(F.max("date").alias("latest_date")).select(F.lit(name).alias("dataset"), "latest_date")
        for name, df in datasets.items()
    ]
    return (
        reduce(DataFrame.unionByName, latest)
        .where(F.col("latest_date") < F.date_sub(day, days))
        .select("dataset", "latest_date", F.datediff(day, F.col("latest_date")).alias("days_old"))
    )


def check_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with a NULL in any of ``columns``."""
    return df.where(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns]))


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Repeated non-NULL values of ``column`` with their row_count."""
    return check_grain(df.where(F.col(column).isNotNull()), [column])


def not_accepted(column: str, values: list[str]) -> Column:
    """True when ``column`` is NULL or not one of ``values`` (exact)."""
    return ~F.coalesce(F.col(column).isin(values), F.lit(False))


def check_accepted_values(df: DataFrame, column: str, values: list[str]) -> DataFrame:
    """Rows whose ``column`` is NULL or not one of ``values`` (exact)."""
    return df.where(not_accepted(column, values))


def count_failures(model: str, assertion: str, column: str, failures: DataFrame) -> DataFrame:
    """One report row: how many rows a check returned."""
    return failures.agg(F.count(F.lit(1)).alias("failing_rows")).select(
        F.lit(model).alias("model"),
        F.lit(assertion).alias("assertion"),
        F.lit(column).alias("column_name"),
        "failing_rows",
    )


def count_failing_rows(model: str, df: DataFrame, conditions: dict[tuple[str, str], Column]) -> DataFrame:
    """One report row per (assertion, column), all counted in a single scan of ``df``.

    Each condition is true for the rows that fail.
    """
    names = [f"_{i}" for i in range(len(conditions))]
    counts = df.agg(*[F.count_if(failed).alias(name) for name, failed in zip(names, conditions.values(), strict=True)])
    rows = [
        F.struct(
            F.lit(model).alias("model"),
            F.lit(assertion).alias("assertion"),
            F.lit(column).alias("column_name"),
            F.col(name).alias("failing_rows"),
        )
        for name, (assertion, column) in zip(names, conditions, strict=True)
    ]
    return counts.select(F.inline(F.array(*rows)))


def assertion_report(counted: list[DataFrame]) -> DataFrame:
    """One row per assertion: model, assertion, column, failing_rows, status.

    All counts are one union of global aggregates, so the whole suite runs as a single job.
    """
    return reduce(DataFrame.unionByName, counted).withColumn(
        "status", F.when(F.col("failing_rows") == 0, F.lit("pass")).otherwise(F.lit("fail"))
    )
