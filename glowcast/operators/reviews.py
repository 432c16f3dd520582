"""Review volume, stability, cohort selection and review text preparation.

Reviews are the largest table and one product may hold a third of them, so
every job here aggregates reviews per product (or per product and month)
before joining the catalog. Spark's partial aggregation then combines the
hot product's rows map-side, and only per-product rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glowcast.functions.numeric import nan_to_null, round_half_up, safe_ratio
from glowcast.functions.text import trim_space
from glowcast.functions.vocabulary import SKINCARE_CATEGORY
from glowcast.operators.staging import stage_products, stage_reviews


def _catalog_ids(products: DataFrame, category: str) -> DataFrame:
    return stage_products(products, category).select("product_id")


def review_velocity(reviews: DataFrame, products: DataFrame, category: str = SKINCARE_CATEGORY) -> DataFrame:
    """Rated reviews per in-category product and calendar month; empty months absent.

    Names and brands are the maxima over that month's review rows.
    """
    monthly = (
        stage_reviews(reviews)
        .groupBy("product_id", F.trunc("submission_time", "month").alias("review_month"))
        .agg(
            F.max("product_name").alias("product_name"),
            F.max("brand_name").alias("brand_name"),
            F.count(F.lit(1)).alias("review_count"),
        )
    )
    return monthly.join(_catalog_ids(products, category), "product_id", "left_semi").select(
        "product_id", "review_month", "product_name", "brand_name", "review_count"
    )


_EXACT = "decimal(38,0)"


def review_stability(monthly: DataFrame) -> DataFrame:
    """Lifetime volume, variation, half growth and year-over-year ratio per product.

    Means and the sample deviation are derived from exact integer sums, so
    the rounded results do not depend on summation order. The product's
    first and last month come from a window on the same partitioning as the
    final aggregate, so the whole job shuffles once.
    """
    per_product = Window.partitionBy("product_id")
    m, n = F.col("review_month"), F.col("review_count")
    framed = monthly.withColumns(
        {"_first": F.min(m).over(per_product), "_last": F.max(m).over(per_product)}
    ).withColumns(
        {
            "_mid": F.date_add(
                F.col("_first"), F.floor(F.datediff(F.col("_last"), F.col("_first")) / 2).cast("int")
            ),
            "_recent_from": F.add_months(F.col("_last"), -12),
            "_prior_from": F.add_months(F.col("_last"), -24),
        }
    )
    recent = m >= F.col("_recent_from")
    prior = (m >= F.col("_prior_from")) & (m < F.col("_recent_from"))
    agg = framed.groupBy("product_id").agg(
        F.max("product_name").alias("product_name"),
        F.max("brand_name").alias("brand_name"),
        F.min(m).alias("first_review_month"),
        F.max(m).alias("last_review_month"),
        F.count(F.lit(1)).alias("active_months"),
        F.sum(n).alias("total_reviews"),
        F.sum(n.cast(_EXACT) * n.cast(_EXACT)).alias("_sum_sq"),
        F.coalesce(F.sum(F.when(m < F.col("_mid"), n)), F.lit(0)).alias("first_half_reviews"),
        F.coalesce(F.sum(F.when(m >= F.col("_mid"), n)), F.lit(0)).alias("second_half_reviews"),
        F.sum(F.when(recent, n)).alias("_recent_sum"),
        F.count(F.when(recent, n)).alias("_recent_cnt"),
        F.sum(F.when(prior, n)).alias("_prior_sum"),
        F.count(F.when(prior, n)).alias("_prior_cnt"),
    )
    k, total = F.col("active_months"), F.col("total_reviews")
    mean = total / k
    # cv^2 = sample variance / mean^2 = (k * sum(n^2) - sum(n)^2) * k / ((k - 1) * sum(n)^2).
    # The sums are exact 38-digit decimals (a product holding a third of a very large review
    # table would overflow 64-bit integers here), and the cv is one square root of one ratio.
    k_exact, total_exact = k.cast(_EXACT), total.cast(_EXACT)
    spread = k_exact * F.col("_sum_sq") - total_exact * total_exact
    cv = F.when(
        k > 1,
        F.sqrt(
            F.try_divide(
                (spread * k_exact).cast("double"), ((k_exact - 1) * total_exact * total_exact).cast("double")
            )
        ),
    )
    recent_avg = safe_ratio(F.col("_recent_sum"), F.col("_recent_cnt"))
    prior_avg = safe_ratio(F.col("_prior_sum"), F.col("_prior_cnt"))
    return agg.select(
        "product_id",
        "product_name",
        "brand_name",
        "first_review_month",
        "last_review_month",
        "active_months",
        "total_reviews",
        round_half_up(mean, 1).alias("avg_monthly_reviews"),
        round_half_up(cv, 2).alias("cv_monthly_reviews"),
        F.col("first_half_reviews").cast("long").alias("first_half_reviews"),
        F.col("second_half_reviews").cast("long").alias("second_half_reviews"),
        round_half_up(safe_ratio(F.col("second_half_reviews"), F.col("first_half_reviews")), 2).alias(
            "half_life_growth_ratio"
        ),
        round_half_up(recent_avg, 1).alias("avg_reviews_recent_12m"),
        round_half_up(prior_avg, 1).alias("avg_reviews_prior_12m"),
        # (recent_sum / recent_months) / (prior_sum / prior_months) as one division of exact
        # integers, so a ratio such as 27/40 rounds from 0.675 rather than from 0.67499...
        round_half_up(
            safe_ratio(F.col("_recent_sum") * F.col("_prior_cnt"), F.col("_recent_cnt") * F.col("_prior_sum")), 2
        ).alias("recent_vs_prior_year_ratio"),
    )


def stability_rank(stability: DataFrame, min_reviews: int = 500) -> DataFrame:
    """Keep products with ``min_reviews`` or more, then rank with gaps by
    rounded CV ascending (NULL first) and total reviews descending.

    A product's rank is 1 + the products with a smaller CV (NULL first) +
    the products with the same CV and more reviews. The CV is rounded to
    two places and cannot exceed the square root of the active months, so
    there are at most a few thousand distinct CV values: their running
    counts come from one small ordered window and are broadcast, and the
    rank within a CV is a window partitioned by the CV. No task holds every
    product and nothing is materialized eagerly.
    """
    kept = stability.where(F.col("total_reviews") >= min_reviews)
    cv = "cv_monthly_reviews"
    before = Window.orderBy(F.col(cv).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        kept.groupBy(cv)
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(F.col(cv).alias("_cv"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    )
    within = Window.partitionBy(cv).orderBy(F.col("total_reviews").desc())
    return (
        kept.join(F.broadcast(offsets), kept[cv].eqNullSafe(offsets["_cv"]))
        .withColumn("stability_rank", (F.col("_offset") + F.rank().over(within)).cast("int"))
        .drop("_cv", "_offset")
    )


COHORT_COLUMNS = [
    "product_id", "product_name", "brand_name", "first_review_month", "last_review_month",
    "active_months", "total_reviews", "avg_monthly_reviews", "cv_monthly_reviews",
    "half_life_growth_ratio", "recent_vs_prior_year_ratio", "stability_rank",
]


def pilot_cohort(ranked: DataFrame, n: int = 200) -> DataFrame:
    """Top ``n`` ranked products by total reviews, then id, numbered 1..n.

    ``orderBy().limit(n)`` runs as a distributed top-k, so at most ``n``
    rows reach the final window.
    """
    order = [F.col("total_reviews").desc(), F.col("product_id").asc()]
    top = ranked.orderBy(*order).limit(n)
    return top.select(
        *COHORT_COLUMNS,
        F.row_number().over(Window.orderBy(*order)).alias("review_count_rank"),
        F.lit(True).alias("is_pilot_product"),
    )


def has_text(c: Column) -> Column:
    """Not NULL and not only white space.

    An anchored match stops at the first visible character, so long review
    texts are not rewritten just to be tested.
    """
    return c.isNotNull() & ~c.rlike(r"(?U)^\s*$")


def has_review_text(c: Column) -> Column:
    """Not NULL and not only spaces; line breaks and tabs count as text."""
    return F.trim(c) != ""


def text_review_stats(reviews: DataFrame, products: DataFrame, category: str = SKINCARE_CATEGORY) -> DataFrame:
    """Per in-category product: reviews with text, their mean rating, names (max)."""
    stats = (
        reviews.where(has_review_text(F.col("review_text")))
        .groupBy("product_id")
        .agg(
            F.max("product_name").alias("product_name"),
            F.max("brand_name").alias("brand_name"),
            F.count(F.lit(1)).alias("total_review_count"),
            F.avg("rating").alias("_avg"),
        )
    )
    return stats.join(_catalog_ids(products, category), "product_id", "left_semi").select(
        "product_id",
        "product_name",
        "brand_name",
        "total_review_count",
        round_half_up(F.col("_avg"), 2).alias("avg_rating"),
    )


def rating_histogram(reviews: DataFrame) -> DataFrame:
    """Per product: (rating, count) pairs in rating order and recommending rows.

    Counted per (product, rating) first, so each product's array holds one
    element per distinct rating value.
    """
    rated = stage_reviews(reviews)
    per_rating = rated.groupBy("product_id", "rating").agg(
        F.count(F.lit(1)).alias("count"),
        F.count_if(nan_to_null("is_recommended") == 1.0).alias("_rec"),
    )
    return per_rating.groupBy("product_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("rating"), F.col("count")))).alias("rating_counts"),
        F.sum("_rec").cast("long").alias("recommended_count"),
    )


def sample_reviews(
    reviews: DataFrame,
    products: DataFrame,
    n: int = 40,
    seed: int = 0,
    category: str = SKINCARE_CATEGORY,
) -> DataFrame:
    """Up to ``n`` texted reviews per in-category product, reproducibly chosen.

    Rows are ordered by a hash of the seed and the row's content, so a rerun
    picks the same rows. The per-product limit runs as a window group limit,
    partially before the shuffle, so a hot product ships at most ``n`` rows
    per map task. The catalog is joined after it: a semi join would be
    planned below the limit and shuffle every review text.
    """
    content = [
        "author_id", "rating", "is_recommended", "submission_time", "review_title",
        "review_text", "skin_type", "product_name", "brand_name",
    ]
    draw = F.xxhash64(F.lit(seed), *[F.col(c) for c in content])
    order = Window.partitionBy("product_id").orderBy(draw, *[F.col(c).asc_nulls_first() for c in content])
    return (
        reviews.where(has_review_text(F.col("review_text")))
        .withColumn("sample_no", F.row_number().over(order))
        .where(F.col("sample_no") <= n)
        .join(_catalog_ids(products, category).distinct(), "product_id")
        .select("product_id", "sample_no", "rating", "review_title", "review_text")
    )


def review_digests(sample: DataFrame, max_chars: int = 400) -> DataFrame:
    """One prompt text per product from its sampled reviews, in sample order.

    Each entry is '[rating R]', the title when non-blank, a newline and the
    stripped text, cut to ``max_chars`` and marked '...' when longer.
    Entries are joined by a '---' line between blank lines.
    """
    text = trim_space(F.col("review_text"))
    cut = F.when(
        F.length(text) > max_chars,
        F.concat(F.regexp_replace(F.substring(text, 1, max_chars), r"(?U)\s+$", ""), F.lit("...")),
    ).otherwise(text)
    title = F.when(
        has_text(F.col("review_title")), F.concat(F.lit(" "), trim_space(F.col("review_title")))
    ).otherwise("")
    entry = F.concat(
        F.lit("[rating "), F.coalesce(F.col("rating").cast("string"), F.lit("None")), F.lit("]"),
        title, F.lit("\n"), cut,
    )
    per_product = sample.select("product_id", "sample_no", entry.alias("_entry")).groupBy("product_id").agg(
        F.sort_array(F.collect_list(F.struct("sample_no", "_entry"))).alias("_entries")
    )
    return per_product.select(
        "product_id",
        F.size("_entries").cast("long").alias("review_sample_size"),
        F.array_join(F.transform("_entries", lambda e: e["_entry"]), "\n\n---\n\n").alias("digest"),
    )
