"""Review volume, stability, ranks, sentiment, sampling and digests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from glowcast.operators import enrich as enr
from glowcast.operators import ingredients as ing
from glowcast.operators import reviews as rev
from glowcast.sources.tables import read_table

REVIEW_SCHEMA = (
    "author_id string, product_id string, product_name string, brand_name string, rating long, "
    "is_recommended double, submission_time date, review_title string, review_text string, skin_type string"
)
PRODUCT_SCHEMA = (
    "product_id string, product_name string, primary_category string, secondary_category string, "
    "brand_name string, reviews long, size string, ingredients string, price_usd double"
)


def _products(spark, ids, ingredients=None):
    return spark.createDataFrame(
        [(p, f"Name {p}", "Skincare", "Face", "Brand", 0, None, ingredients, 10.0) for p in ids], PRODUCT_SCHEMA
    )


def _reviews(spark, rows):
    return spark.createDataFrame(
        [("1", p, f"Name {p}", "Brand", r, rec, d, None, "text", None) for p, r, rec, d in rows], REVIEW_SCHEMA
    )


def test_stability_worked_example(spark):
    rows = []
    for year, n in ((2021, 100), (2022, 200), (2023, 300)):
        rows += [("P1", 5, 1.0, dt.date(year, 1, 15))] * n
    monthly = rev.review_velocity(_reviews(spark, rows), _products(spark, ["P1"]))
    s = rev.review_stability(monthly).collect()[0]
    assert (s.active_months, s.total_reviews, s.avg_monthly_reviews) == (3, 600, 200.0)
    assert s.cv_monthly_reviews == 0.5
    assert (s.first_half_reviews, s.second_half_reviews, s.half_life_growth_ratio) == (100, 500, 5.0)
    # the recent window is 13 calendar months (Jan 2022 - Jan 2023), the prior one Jan 2021
    assert s.avg_reviews_recent_12m == 250.0 and s.avg_reviews_prior_12m == 100.0
    assert s.recent_vs_prior_year_ratio == 2.5


def test_cohort_cut_and_ties(spark):
    """Made-up products with one month each, so only their review totals tell them apart."""
    totals = {"P4": 10, "P3": 20, "P2": 20, "P1": 30, "P5": 2}
    rows = [(p, 5, 1.0, dt.date(2022, 1, 15)) for p, n in totals.items() for _ in range(n)]
    stability = rev.review_stability(rev.review_velocity(_reviews(spark, rows), _products(spark, totals)))
    ranked = rev.stability_rank(stability, min_reviews=10)
    assert {r.product_id: r.stability_rank for r in ranked.collect()} == {"P1": 1, "P2": 2, "P3": 2, "P4": 4}
    cohort = rev.pilot_cohort(ranked, n=2).orderBy("review_count_rank").collect()
    assert [(r.product_id, r.review_count_rank) for r in cohort] == [("P1", 1), ("P2", 2)]


def test_stability_rank_gaps_and_null_first(spark):
    stab = spark.createDataFrame(
        [("A", 0.5, 600), ("B", 0.5, 600), ("C", 0.6, 900), ("D", None, 700), ("E", 0.1, 10)],
        "product_id string, cv_monthly_reviews double, total_reviews long",
    )
    got = {r.product_id: r.stability_rank for r in rev.stability_rank(stab, 500).collect()}
    assert got == {"D": 1, "A": 2, "B": 2, "C": 4}


def test_sentiment_worked_example(spark):
    rows = [("P1", 5, 1.0), ("P1", 4, 1.0), ("P1", 3, None), ("P1", 2, 0.0), ("P1", None, 1.0), ("P1", 4, float("nan"))]
    reviews = _reviews(spark, [(p, r, rec, dt.date(2024, 1, 1)) for p, r, rec in rows[:5]])
    keys = ing.product_ingredient_keys(_products(spark, ["P1"], "Water, Oat Extract"))
    out = {r.ingredient_name: r for r in ing.ingredient_review_sentiment_base(reviews, keys).collect()}
    r = out["oatextract"]
    assert (r.review_count, r.avg_rating, r.recommend_rate, r.positive_reviews, r.negative_reviews,
            r.avg_sentiment_score) == (4, 3.5, 0.67, 2, 1, 0.25)
    nan_row = _reviews(spark, [("P1", 4, float("nan"), dt.date(2024, 1, 1))])
    nan_out = ing.ingredient_review_sentiment_base(nan_row, keys).collect()[0]
    assert nan_out.recommend_rate is None


def test_sentiment_equals_plain_join(spark, small_dir):
    reviews = read_table(spark, small_dir, "reviews")
    products = read_table(spark, small_dir, "products")
    bridge = ing.product_ingredient_bridge(products)
    plain = (
        reviews.where(F.col("rating").isNotNull()).join(bridge, "product_id")
        .groupBy("ingredient_name")
        .agg(F.count("*").alias("n"), F.sum("rating").alias("s"), F.count_if(F.col("rating") >= 4).alias("pos"))
    )
    fast = ing.ingredient_review_sentiment_base(reviews, ing.product_ingredient_keys(products))
    joined = plain.join(fast, "ingredient_name", "full_outer")
    assert joined.where(
        "review_count IS NULL OR n IS NULL OR n != review_count OR pos != positive_reviews "
        "OR abs(round(s / n, 2) - avg_rating) > 0.005"
    ).count() == 0


def test_sample_reviews_sizes_and_reproducible(spark, small_dir):
    reviews, products = read_table(spark, small_dir, "reviews"), read_table(spark, small_dir, "products")
    sample = rev.sample_reviews(reviews, products, n=5, seed=7)
    first = sorted(map(tuple, sample.collect()))
    assert first == sorted(map(tuple, rev.sample_reviews(reviews, products, n=5, seed=7).collect()))
    eligible = {r.product_id: r.total_review_count for r in rev.text_review_stats(reviews, products).collect()}
    counts = {r.product_id: r["count"] for r in sample.groupBy("product_id").count().collect()}
    assert counts == {p: min(5, n) for p, n in eligible.items()}
    numbers = sample.groupBy("product_id").agg(F.max("sample_no").alias("m"), F.count("*").alias("c"))
    assert numbers.where("m != c").count() == 0


def test_line_breaks_count_as_text_and_spaces_do_not(spark):
    texts = ["good", "\n\t", "   ", "", None, "\u00a0"]
    reviews = spark.createDataFrame([("1", "P1", "n", "b", 4, None, None, None, t, None) for t in texts], REVIEW_SCHEMA)
    products = _products(spark, ["P1"])
    assert [r.total_review_count for r in rev.text_review_stats(reviews, products).collect()] == [3]
    digest = rev.review_digests(rev.sample_reviews(reviews, products)).first()
    assert digest.review_sample_size == 3 and digest.digest.count("[rating 4]") == 3


def test_digest_text(spark):
    sample = spark.createDataFrame(
        [("P1", 2, None, None, "abcdefg"), ("P1", 1, 5, " Nice ", "  good \n")],
        "product_id string, sample_no int, rating long, review_title string, review_text string",
    )
    row = rev.review_digests(sample, max_chars=5).first()
    assert row.digest == "[rating 5] Nice\ngood\n\n---\n\n[rating None]\nabcde..."


def test_sample_limits_before_the_first_shuffle(spark, small_dir):
    reviews, products = read_table(spark, small_dir, "reviews"), read_table(spark, small_dir, "products")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = rev.sample_reviews(reviews, products)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    lines = plan.splitlines()
    scan = next(i for i, line in enumerate(lines) if "review_text" in line and "FileScan" in line)
    above = lines[:scan][::-1]
    first = next(line for line in above if "Exchange" in line or "WindowGroupLimit" in line)
    assert "WindowGroupLimit" in first


@pytest.mark.parametrize("limit,expected", [(2, []), (3, ["C"]), (None, ["C"])])
def test_pending_summaries_limit_before_skip(spark, limit, expected):
    stats = spark.createDataFrame(
        [("A", "a", "b", 30, 4.0), ("B", "a", "b", 20, 4.0), ("C", "a", "b", 10, 4.0)],
        "product_id string, product_name string, brand_name string, total_review_count long, avg_rating double",
    )
    done = spark.createDataFrame([("A",), ("B",)], "product_id string")
    got = [r.product_id for r in enr.pending_summaries(stats, done, max_products=limit).collect()]
    assert got == expected
    named = enr.pending_summaries(stats, done, max_products=1, product_id="B").collect()
    assert [r.product_id for r in named] == ["B"]


def test_stability_survives_huge_monthly_counts(spark):
    import statistics

    counts = [3_000_000_000, 3_500_000_000, 2_900_000_000, 4_100_000_000]
    monthly = spark.createDataFrame(
        [("P1", dt.date(2024, i + 1, 1), "n", "b", c) for i, c in enumerate(counts)],
        "product_id string, review_month date, product_name string, brand_name string, review_count long",
    )
    s = rev.review_stability(monthly).collect()[0]
    assert s.total_reviews == sum(counts)
    expected = statistics.stdev(counts) / statistics.mean(counts)
    assert s.cv_monthly_reviews == round(expected, 2)
