"""How weekly series move together.

Each series becomes one row with a value per week, in the same order of weeks for all
series. Two series are then compared inside one row, so joining pairs never multiplies weeks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glowcast.functions.numeric import round_half_up


def weeks_of(*series: DataFrame) -> list[dt.date]:
    """Every date of the given series, in order. Their number grows with the years covered, not with the series."""
    dates = [s.select("date") for s in series]
    every = dates[0]
    for more in dates[1:]:
        every = every.union(more)
    return sorted(r.date for r in every.where("date is not null").distinct().collect())


def week_vectors(series: DataFrame, key: str, weeks: list[dt.date]) -> DataFrame:
    """``key`` and ``values``: its mean interest in each of ``weeks``, null where it has none.

    Series without any value are left out.
    """
    weekly = series.where(F.col(key).isNotNull() & F.col("date").isNotNull() & F.col("normalized_search_interest").isNotNull()).groupBy(key, "date").agg(F.avg("normalized_search_interest").alias("value"))
    by_date = weekly.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("date", "value"))).alias("_by_date"))
    return by_date.select(key, F.transform(F.lit(weeks), lambda week: F.col("_by_date")[week]).alias("values"))


def _pearson(points: Column) -> Column:
    """Correlation of an array of ``x`` and ``y``; null for one point or a constant side."""
    n = F.size(points)
    mean = lambda side: F.aggregate(points, F.lit(0.0), lambda total, p: total + p[side]) / n

    def centred(means: Column) -> Column:
        product = lambda a, b: F.aggregate(points, F.lit(0.0), lambda total, p: total + (p[a] - means[a]) * (p[b] - means[b]))
        return product("x", "y") / F.sqrt(product("x", "x") * product("y", "y"))

    varies = lambda side: F.size(F.array_distinct(F.transform(points, lambda p: p[side]))) > 1
    value = F.get(F.transform(F.array(F.struct(mean("x").alias("x"), mean("y").alias("y"))), centred), F.lit(0))
    return F.when(varies("x") & varies("y"), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), value)))


def ingredient_product_correlation(bridge: DataFrame, ingredient_series: DataFrame, product_series: DataFrame) -> DataFrame:
    """Correlation of each ingredient's interest with that of every tracked product holding it.

    One row per pair of ``bridge`` whose series share at least one week with values.
    """
    weeks = weeks_of(ingredient_series, product_series)
    products = week_vectors(product_series, "product_id", weeks).withColumnRenamed("values", "_y")
    ingredients = week_vectors(ingredient_series, "ingredient_name", weeks).withColumnRenamed("values", "_x")
    both = F.filter(F.arrays_zip(F.col("_x").alias("x"), F.col("_y").alias("y")), lambda p: p["x"].isNotNull() & p["y"].isNotNull())
    pairs = bridge.join(products, "product_id").join(ingredients, "ingredient_name").select("ingredient_name", "product_id", both.alias("_points"))
    return pairs.where(F.size("_points") > 0).select(
        "ingredient_name",
        "product_id",
        F.size("_points").cast("long").alias("shared_weeks"),
        round_half_up(_pearson(F.col("_points")), 6).alias("correlation"),
    )


def search_review_lag(series: DataFrame, reviews: DataFrame, max_lag: int = 8) -> DataFrame:
    """How well each product's search interest foretells its rated reviews 0 to ``max_lag`` weeks later.

    Interest on a date is paired with the reviews of the seven days that start that many weeks
    later, unless these days end after the latest review of all. ``is_best`` marks the
    product's highest correlation.
    """
    interest = series.where("product_id is not null").groupBy("product_id", "date").agg(F.avg("normalized_search_interest").alias("_x"))
    rated = reviews.where("rating is not null and submission_time is not null").join(series, "product_id", "left_semi")
    daily = rated.groupBy("product_id", F.to_date("submission_time").alias("_day")).agg(F.count("*").alias("_n"))
    # Each day counts towards the seven spans of days that hold it.
    spans = daily.select("product_id", F.explode(F.sequence(F.date_sub("_day", 6), F.col("_day"))).alias("_start"), "_n")
    volume = spans.groupBy("product_id", "_start").agg(F.sum("_n").alias("_reviews"))

    latest = reviews.agg(F.to_date(F.max("submission_time"))).scalar()
    lagged = interest.withColumn("lag_weeks", F.explode(F.sequence(F.lit(0), F.lit(max_lag)))).withColumn("_start", F.date_add("date", F.col("lag_weeks") * 7))
    paired = F.col("_x").isNotNull() & (F.date_add("_start", 6) <= latest)
    reviewed = F.coalesce("_reviews", F.lit(0)).cast("double")
    points = lagged.join(volume, ["product_id", "_start"], "left").withColumn("_point", F.when(paired, F.struct(F.col("_x").alias("x"), reviewed.alias("y"))))
    histories = points.groupBy("product_id", "lag_weeks").agg(F.sort_array(F.collect_list("_point")).alias("_points"))
    lags = histories.select("product_id", "lag_weeks", F.size("_points").cast("long").alias("weeks"), round_half_up(_pearson(F.col("_points")), 6).alias("correlation"))
    order = Window.partitionBy("product_id").orderBy(F.desc_nulls_last("correlation"), "lag_weeks")
    return lags.withColumn("is_best", (F.row_number().over(order) == 1) & F.col("correlation").isNotNull())


def sustained_trends(series: DataFrame, key: str) -> DataFrame:
    """Direction of each series over its whole history, from all pairs of its dates.

    ``slope_per_week`` is the median change per seven days. ``trend_score`` is the number of pairs
    that rise minus those that fall, in standard deviations of a series without a trend. A
    short spike moves neither much. Both are null for series of fewer than two dates.
    """
    weekly = series.where(F.col(key).isNotNull()).groupBy(key, "date").agg(F.avg("normalized_search_interest").alias("value"))
    valued = F.when(F.col("date").isNotNull() & F.col("value").isNotNull(), F.struct("date", "value"))
    histories = weekly.groupBy(key).agg(F.sort_array(F.collect_list(valued)).alias("_points"))

    slope = lambda p, q: (q["value"] - p["value"]) * 7 / F.date_diff(q["date"], p["date"])
    later = lambda i: F.slice("_points", i + 2, F.size("_points"))
    slopes = F.flatten(F.transform("_points", lambda p, i: F.transform(later(i), lambda q: slope(p, q))))
    equal = lambda p: F.size(F.filter("_points", lambda q: q["value"] == p["value"])).cast("double")
    ties = F.aggregate(F.transform("_points", equal), F.lit(0.0), lambda total, t: total + (t - 1) * (2 * t + 5))
    measured = histories.select(key, F.size("_points").cast("long").alias("weeks"), F.array_sort(slopes).alias("_slopes"), ties.alias("_ties"))

    pairs, n = F.size("_slopes"), F.col("weeks").cast("double")
    at = lambda place: F.get("_slopes", F.floor(place).cast("int"))
    surplus = F.aggregate("_slopes", F.lit(0.0), lambda total, s: total + F.signum(s))
    scored = measured.select(key, "weeks", ((at((pairs - 1) / 2) + at(pairs / 2)) / 2).alias("slope_per_week"), surplus.alias("_surplus"), ((n * (n - 1) * (2 * n + 5) - F.col("_ties")) / 18).alias("_variance"))
    score = F.when(F.col("weeks") < 2, None).when(F.col("_surplus") == 0, 0.0).otherwise((F.col("_surplus") - F.signum("_surplus")) / F.sqrt("_variance"))
    direction = F.when(F.col("trend_score") > 1.96, "rising").when(F.col("trend_score") < -1.96, "falling").otherwise("flat")
    return scored.withColumn("trend_score", score).select(key, "weeks", "slope_per_week", "trend_score", direction.alias("direction"))
