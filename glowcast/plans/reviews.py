"""Review jobs over a data folder: staging, volume stability, cohort, review text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from glowcast.operators import preferences
from glowcast.operators import reviews as rev
from glowcast.operators import staging as stg
from glowcast.operators.enrich import Model, summarize_reviews
from glowcast.operators.enrich import pending_summaries as pending
from glowcast.operators.enrich import stale_summaries as stale
from glowcast.plans.models import Models
from glowcast.session import run_folder
from glowcast.sources.sinks import append_summaries, write_table
from glowcast.sources.tables import RawTables
from glowcast.sources.versions import read_stored, table_exists


def stage_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog products of the Skincare category, nine columns, unchanged."""
    return stg.stage_products(RawTables(spark, data_dir).products)


def stage_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews that carry a rating, ten columns, repeats and orphans kept."""
    return stg.stage_reviews(RawTables(spark, data_dir).reviews)


def also_liked_products(spark: SparkSession, data_dir: str, min_shared: int = 3, k: int = 10) -> DataFrame:
    """For each Skincare product, the products that the same reviewers also like."""
    t = RawTables(spark, data_dir)
    return preferences.also_liked_products(t.reviews, stg.stage_products(t.products), min_shared, k)


def complaint_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The words that set each Skincare product's bad reviews apart from those of the others."""
    t = RawTables(spark, data_dir)
    return preferences.complaint_words(t.reviews, stg.stage_products(t.products), k)


def stage_review_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored review summaries as a nine-column projection, repeats kept."""
    return stg.stage_review_summaries(RawTables(spark, data_dir).review_summaries)


def review_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly rated-review counts per Skincare product."""
    return Models(spark, data_dir).velocity


def review_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime totals, variation, half growth and year-over-year ratio per product."""
    return Models(spark, data_dir).stability


def stability_rank(spark: SparkSession, data_dir: str, min_reviews: int = 500) -> DataFrame:
    """Well-reviewed products ranked by steadiness of monthly review volume."""
    return Models(spark, data_dir, min_reviews=min_reviews).ranked


def pilot_product_cohort(spark: SparkSession, data_dir: str, min_reviews: int = 500, n: int = 200) -> DataFrame:
    """The most-reviewed steady-enough Skincare products, numbered by review volume."""
    return Models(spark, data_dir, min_reviews=min_reviews, cohort_size=n).cohort


def text_review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per Skincare product: texted reviews and their mean rating."""
    t = RawTables(spark, data_dir)
    return rev.text_review_stats(t.reviews, t.products)


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: (rating, count) pairs in rating order and recommending rows."""
    return rev.rating_histogram(RawTables(spark, data_dir).reviews)


def sample_reviews(spark: SparkSession, data_dir: str, n: int = 40, seed: int = 0) -> DataFrame:
    """Up to n reproducibly drawn texted reviews per Skincare product."""
    t = RawTables(spark, data_dir)
    return rev.sample_reviews(t.reviews, t.products, n=n, seed=seed)


def review_digests(spark: SparkSession, data_dir: str, n: int = 40, seed: int = 0, max_chars: int = 400) -> DataFrame:
    """One model-input text per product from its sampled reviews."""
    return rev.review_digests(sample_reviews(spark, data_dir, n, seed), max_chars)


def pending_summaries(
    spark: SparkSession,
    data_dir: str,
    max_products: int | None = None,
    product_id: str | None = None,
    full_refresh: bool = False,
) -> DataFrame:
    """Products that still need a review summary, most reviewed first."""
    t = RawTables(spark, data_dir)
    stats = rev.text_review_stats(t.reviews, t.products)
    return pending(stats, t.review_summaries, max_products, product_id, full_refresh)


def product_review_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored summaries with catalog price, ingredients and rating histogram,
    for products that someone recommended."""
    return Models(spark, data_dir).review_summaries


def summarize_product_reviews(
    spark: SparkSession,
    data_dir: str,
    model: Model,
    model_name: str,
    target: str,
    max_products: int | None = None,
    full_refresh: bool = False,
) -> DataFrame:
    """Summarize products that the table at ``target`` lacks, append the rows there and return them.

    ``model`` answers one prompt per product. Failed calls leave no row, so the
    next run asks again for those products and for new ones only. The new rows
    are stored before anything reads them, so no product is asked for twice.
    """
    t = RawTables(spark, data_dir)
    existing = read_stored(spark, target) if table_exists(spark, target) else None
    todo = pending(rev.text_review_stats(t.reviews, t.products), existing, max_products, full_refresh=full_refresh)
    todo = write_table(todo, run_folder(spark, "pending_products"))
    catalog = t.products.join(todo.select("product_id"), "product_id", "left_semi")
    digests = rev.review_digests(rev.sample_reviews(t.reviews, catalog))
    new_rows = write_table(summarize_reviews(todo, digests, model, model_name), run_folder(spark, "new_summaries"))
    append_summaries(new_rows, target, full_refresh)
    return new_rows


def stale_summaries(spark: SparkSession, data_dir: str, min_growth: float = 0.05) -> DataFrame:
    """Summarized products whose texted reviews grew by ``min_growth`` since their latest summary."""
    t = RawTables(spark, data_dir)
    return stale(t.review_summaries, rev.text_review_stats(t.reviews, t.products), min_growth)


# Reference SQL (DuckDB dialect, raw tables registered as views by name) that
# states what the review jobs return; tests compare the jobs with it.
# ``round(CAST(x AS DECIMAL(38, 12)), n)`` rounds half away from zero on the
# decimal value, as the jobs do.

STAGE_PRODUCTS_SQL = """
SELECT product_id, product_name, primary_category, secondary_category, brand_name,
       reviews, size, ingredients, price_usd
FROM products
WHERE primary_category = 'Skincare'
"""

STAGE_REVIEWS_SQL = """
SELECT author_id, product_id, product_name, brand_name, rating, is_recommended,
       submission_time, review_title, review_text, skin_type
FROM reviews
WHERE rating IS NOT NULL
"""

STAGE_REVIEW_SUMMARIES_SQL = """
SELECT product_id, product_name, brand_name, total_review_count, avg_rating,
       review_sample_size, summary, model_name, summarized_at
FROM review_summaries
"""

REVIEW_VELOCITY_SQL = """
SELECT r.product_id,
       CAST(date_trunc('month', r.submission_time) AS DATE) AS review_month,
       max(r.product_name) AS product_name,
       max(r.brand_name) AS brand_name,
       CAST(count(*) AS BIGINT) AS review_count
FROM reviews r
JOIN products p ON r.product_id = p.product_id AND p.primary_category = 'Skincare'
WHERE r.rating IS NOT NULL
GROUP BY 1, 2
"""

REVIEW_STABILITY_SQL = f"""
WITH v AS ({REVIEW_VELOCITY_SQL}),
b AS (
  SELECT product_id, min(review_month) AS f, max(review_month) AS l FROM v GROUP BY 1
),
x AS (
  SELECT v.*, b.l,
         b.f + CAST(floor((b.l - b.f) / 2) AS INTEGER) AS mid,
         CAST(b.l - INTERVAL 12 MONTH AS DATE) AS recent_from,
         CAST(b.l - INTERVAL 24 MONTH AS DATE) AS prior_from
  FROM v JOIN b USING (product_id)
),
g AS (
  SELECT product_id,
         max(product_name) AS product_name,
         max(brand_name) AS brand_name,
         min(review_month) AS first_review_month,
         max(review_month) AS last_review_month,
         CAST(count(*) AS BIGINT) AS active_months,
         CAST(sum(review_count) AS BIGINT) AS total_reviews,
         avg(review_count) AS mean_n,
         stddev_samp(review_count) AS sd_n,
         CAST(coalesce(sum(review_count) FILTER (WHERE review_month < mid), 0) AS BIGINT) AS first_half_reviews,
         CAST(sum(review_count) FILTER (WHERE review_month >= mid) AS BIGINT) AS second_half_reviews,
         avg(review_count) FILTER (WHERE review_month >= recent_from) AS recent_avg,
         avg(review_count) FILTER (WHERE review_month >= prior_from AND review_month < recent_from) AS prior_avg
  FROM x GROUP BY product_id
)
SELECT product_id, product_name, brand_name, first_review_month, last_review_month,
       active_months, total_reviews,
       CAST(round(CAST(mean_n AS DECIMAL(38, 12)), 1) AS DOUBLE) AS avg_monthly_reviews,
       CAST(round(CAST(sd_n / nullif(mean_n, 0) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS cv_monthly_reviews,
       first_half_reviews, second_half_reviews,
       CAST(round(CAST(second_half_reviews / nullif(first_half_reviews, 0) AS DECIMAL(38, 12)), 2) AS DOUBLE)
         AS half_life_growth_ratio,
       CAST(round(CAST(recent_avg AS DECIMAL(38, 12)), 1) AS DOUBLE) AS avg_reviews_recent_12m,
       CAST(round(CAST(prior_avg AS DECIMAL(38, 12)), 1) AS DOUBLE) AS avg_reviews_prior_12m,
       CAST(round(CAST(recent_avg / nullif(prior_avg, 0) AS DECIMAL(38, 12)), 2) AS DOUBLE)
         AS recent_vs_prior_year_ratio
FROM g
"""

STABILITY_RANK_SQL = f"""
SELECT *, CAST(rank() OVER (ORDER BY cv_monthly_reviews ASC NULLS FIRST, total_reviews DESC) AS INTEGER)
          AS stability_rank
FROM ({REVIEW_STABILITY_SQL})
WHERE total_reviews >= 500
"""

PILOT_PRODUCT_COHORT_SQL = f"""
SELECT product_id, product_name, brand_name, first_review_month, last_review_month, active_months,
       total_reviews, avg_monthly_reviews, cv_monthly_reviews, half_life_growth_ratio,
       recent_vs_prior_year_ratio, stability_rank,
       CAST(row_number() OVER (ORDER BY total_reviews DESC, product_id) AS INTEGER) AS review_count_rank,
       TRUE AS is_pilot_product
FROM ({STABILITY_RANK_SQL})
ORDER BY total_reviews DESC, product_id
LIMIT 200
"""

TEXT_REVIEW_STATS_SQL = """
SELECT r.product_id,
       max(r.product_name) AS product_name,
       max(r.brand_name) AS brand_name,
       CAST(count(*) AS BIGINT) AS total_review_count,
       CAST(round(CAST(avg(r.rating) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS avg_rating
FROM reviews r
JOIN products p ON r.product_id = p.product_id AND p.primary_category = 'Skincare'
WHERE trim(r.review_text, ' ') <> ''
GROUP BY r.product_id
"""

RATING_HISTOGRAM_SQL = """
WITH c AS (
  SELECT product_id, rating, CAST(count(*) AS BIGINT) AS n,
         count(*) FILTER (WHERE is_recommended = 1 AND NOT isnan(is_recommended)) AS rec
  FROM reviews WHERE rating IS NOT NULL GROUP BY 1, 2
)
SELECT product_id,
       list({'rating': rating, 'count': n} ORDER BY rating) AS rating_counts,
       CAST(sum(rec) AS BIGINT) AS recommended_count
FROM c GROUP BY product_id
"""

PRODUCT_REVIEW_SUMMARIES_SQL = f"""
SELECT s.product_id, s.product_name, s.brand_name, p.price_usd, p.ingredients,
       s.total_review_count, s.avg_rating, s.review_sample_size, s.summary, s.model_name,
       s.summarized_at, h.rating_counts, h.recommended_count
FROM review_summaries s
JOIN products p ON s.product_id = p.product_id AND p.primary_category = 'Skincare'
JOIN ({RATING_HISTOGRAM_SQL}) h ON s.product_id = h.product_id
WHERE h.recommended_count > 0
"""

PENDING_SUMMARIES_SQL = f"""
SELECT * FROM ({TEXT_REVIEW_STATS_SQL})
WHERE product_id NOT IN (SELECT product_id FROM review_summaries WHERE product_id IS NOT NULL)
"""

STALE_SUMMARIES_SQL = f"""
WITH latest AS (
  SELECT product_id, arg_max(summarized_at, summarized_at) AS summarized_at,
         arg_max(total_review_count, summarized_at) AS then_count
  FROM review_summaries GROUP BY product_id
),
j AS (
  SELECT l.product_id, l.summarized_at, coalesce(l.then_count, 0) AS t, s.total_review_count AS n
  FROM latest l JOIN ({TEXT_REVIEW_STATS_SQL}) s ON l.product_id = s.product_id
)
SELECT product_id, summarized_at, t AS summary_review_count, n AS current_review_count,
       n - t AS new_reviews, round(n / nullif(t, 0), 4) AS growth_ratio
FROM j WHERE n > t AND n >= t * 1.05
"""

ALSO_LIKED_PRODUCTS_SQL = """
WITH likes AS (
  SELECT DISTINCT author_id, product_id FROM reviews
  WHERE rating >= 4 AND author_id IS NOT NULL
    AND product_id IN (SELECT product_id FROM products WHERE primary_category = 'Skincare')),
likers AS (SELECT product_id, count(*) AS n FROM likes GROUP BY 1),
shared AS (
  SELECT a.product_id AS x, b.product_id AS y, count(*) AS shared_reviewers
  FROM likes a JOIN likes b ON a.author_id = b.author_id AND a.product_id <> b.product_id
  GROUP BY 1, 2 HAVING count(*) >= 3),
scored AS (
  SELECT x, y, shared_reviewers, round(shared_reviewers / sqrt(CAST(p.n AS DOUBLE) * q.n), 6) AS similarity
  FROM shared JOIN likers p ON x = p.product_id JOIN likers q ON y = q.product_id)
SELECT x AS product_id,
       CAST(row_number() OVER (PARTITION BY x ORDER BY similarity DESC, shared_reviewers DESC, y) AS INTEGER) AS liked_rank,
       y AS also_liked_product_id, shared_reviewers, similarity
FROM scored QUALIFY liked_rank <= 10
"""
