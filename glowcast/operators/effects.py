"""How much each ingredient moves product ratings, with all ingredients of a formula judged together."""

from __future__ import annotations

import math

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glowcast.functions.numeric import round_half_up

#: Up to this many ingredients the regression is solved exactly, from one pass; beyond it, step by step.
EXACT_INGREDIENTS = 4096


def ingredient_rating_effects(bridge: DataFrame, reviews: DataFrame, penalty: float = 100, exact_ingredients: int = EXACT_INGREDIENTS) -> DataFrame:
    """Effect of each ingredient of ``bridge`` on the ratings of the products that hold it.

    Ratings are modelled as a base plus the effects of all ingredients of the product, with
    the least squared error plus ``penalty`` times the squared effects. Ratings of one product
    share a model value, so each product enters once, with its mean and number of reviews. Only one
    number per ingredient reaches the driver.
    """
    if penalty <= 0:
        raise ValueError("penalty must be above 0")
    spark = bridge.sparkSession
    rated = reviews.where("rating is not null").groupBy("product_id").agg(F.count("*").cast("double").alias("n"), F.avg("rating").alias("rating"))
    formulas = bridge.groupBy("product_id").agg(F.sort_array(F.collect_set("ingredient_name")).alias("keys")).join(rated, "product_id")
    counts = formulas.select(F.explode("keys").alias("ingredient_name"), "n").groupBy("ingredient_name").agg(F.count("*").alias("product_count"), F.sum("n").cast("long").alias("review_count"))

    weighted = lambda value: F.sum(F.col("n") * value)
    totals = formulas.agg(
        F.sum("n").alias("n"), weighted(F.col("n")).alias("squares"), weighted(F.col("rating")).alias("ratings"),
        weighted(F.col("rating") ** 2).alias("squared_ratings"), F.min("rating").alias("lowest"), F.max("rating").alias("highest"),
    ).first()
    if totals.lowest == totals.highest:
        return counts.select("ingredient_name", "product_count", "review_count", F.lit(0.0).alias("effect"))

    indexed = CountVectorizer(inputCol="keys", outputCol="features", binary=True, minDF=1, vocabSize=2**31 - 1).fit(formulas)
    exact = len(indexed.vocabulary) <= exact_ingredients
    # The library divides the penalty by the spread of the label, which each solver measures in its own way.
    error = totals.squared_ratings - totals.ratings**2 / totals.n
    spread = math.sqrt(error / (totals.n if exact else totals.n - totals.squares / totals.n))
    regression = LinearRegression(
        labelCol="rating", weightCol="n", regParam=penalty / totals.n * spread, elasticNetParam=0.0,
        standardization=False, solver="normal" if exact else "l-bfgs", maxIter=2000, tol=1e-14,
    )
    effects = regression.fit(indexed.transform(formulas)).coefficients.toArray().tolist()
    found = spark.createDataFrame(list(zip(indexed.vocabulary, effects)), "ingredient_name string, effect double")
    return counts.join(found, "ingredient_name").select("ingredient_name", "product_count", "review_count", round_half_up("effect", 6).alias("effect"))
