"""Search-interest ingest: conform landed batches, merge, map keywords to products.

Landed fetch batches arrive in long form (one row per batch, week and
keyword). The published table keeps the first landed value per week and
keyword; re-fetches never replace it. Merging is an aggregate with
``min_by`` over the landing order, so it combines partially before the
shuffle and a hot keyword never sits in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glowcast.functions.vocabulary import PRODUCT_ANCHOR
from glowcast.operators.ordering import global_row_number
from glowcast.sources.tables import conform_schema
from glowcast.sources.schemas import INTEREST_LANDING

SERIES_COLUMNS = ["date", "product_id", "search_keyword", "search_interest", "is_anchor"]


def parse_interest(text: Column) -> Column:
    """Lenient interest: a whole number ('37', '37.0') as an integer, else NULL.

    The pattern comes first because a cast alone reads '12d' and '7f' as numbers.
    """
    trimmed = F.trim(text)
    d = F.when(trimmed.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), trimmed.try_cast("double"))
    whole = d.isNotNull() & ~F.isnan(d) & (F.abs(d) < 9.0e18) & (d == F.floor(d))
    return F.when(whole, d.cast("long"))


def parse_flag(text: Column) -> Column:
    """'true'/'1' -> true, 'false'/'0' -> false (any case, trimmed), else NULL."""
    t = F.lower(F.trim(text))
    return F.when(t.isin("true", "1"), F.lit(True)).when(t.isin("false", "0"), F.lit(False))


def conform_landing(raw: DataFrame) -> DataFrame:
    """Typed series rows from landed fetch rows; fails on a missing column."""
    checked = conform_schema(raw, INTEREST_LANDING, "interest_landing")
    return checked.select(
        "batch_id",
        "fetched_at",
        F.try_to_date(F.substring("date", 1, 10), "yyyy-MM-dd").alias("date"),
        "search_keyword",
        parse_interest(F.col("search_interest")).alias("search_interest"),
        "is_partial",
        parse_flag(F.col("is_anchor")).alias("is_anchor"),
    )


def landing_order() -> Column:
    """Which landed row wins: lowest batch, earliest fetch, smallest interest (NULL last)."""
    return F.struct(
        F.col("batch_id"),
        F.col("fetched_at"),
        F.col("search_interest").isNull(),
        F.col("search_interest"),
    )


def merge_landed_batches(conformed: DataFrame) -> DataFrame:
    """One row per (date, keyword): the first landed value wins."""
    return (
        conformed.groupBy("date", "search_keyword")
        .agg(F.min_by(F.struct("search_interest", "is_anchor"), landing_order()).alias("w"))
        .select("date", "search_keyword", "w.search_interest", "w.is_anchor")
    )


def keyword_products(winners: DataFrame) -> DataFrame:
    """Distinct (keyword, product) pairs of the chosen keywords."""
    return (
        winners.where(F.col("search_keyword").isNotNull() & F.col("product_id").isNotNull())
        .select(F.col("search_keyword").alias("_kw"), F.col("product_id").alias("_pid"))
        .distinct()
    )


def attach_product_ids(series: DataFrame, winners: DataFrame) -> DataFrame:
    """Copy each non-anchor keyword row to every product using the keyword.

    Anchor rows and rows of keywords no product uses keep one row with a
    NULL product id; input repeats stay repeated.
    """
    pairs = keyword_products(winners)
    is_anchor = F.coalesce(series["is_anchor"], F.lit(False))
    joined = series.join(pairs, (series["search_keyword"] == pairs["_kw"]) & ~is_anchor, "left")
    return joined.select(
        "date",
        F.col("_pid").alias("product_id"),
        "search_keyword",
        "search_interest",
        "is_anchor",
    )


def publishable_interest(landing: DataFrame, winners: DataFrame) -> DataFrame:
    """Landed batches to published product interest rows (not yet written)."""
    return attach_product_ids(merge_landed_batches(conform_landing(landing)), winners)


def fetch_order() -> list[Column]:
    """Which row of one batch counts for a date: earliest fetched, smallest interest (NULL last), no anchor."""
    return [F.col("fetched_at"), F.col("search_interest").isNull(), F.col("search_interest"), F.col("is_anchor")]


def latest_fetches(conformed: DataFrame) -> DataFrame:
    """Each keyword's series from its highest batch alone, one row per date.

    Every fetch has a scale of its own, so weeks that the latest one lacks are not
    filled from older ones. Of several rows for a date, the earliest fetched counts,
    then the smallest interest (NULL last), then a row that is no anchor.
    """
    latest = conformed.groupBy("search_keyword").agg(F.max("batch_id").alias("batch_id"))
    return (
        conformed.join(latest, ["search_keyword", "batch_id"], "left_semi")
        .groupBy("date", "search_keyword")
        .agg(F.min_by(F.struct("search_interest", "is_anchor"), F.struct(*fetch_order())).alias("w"))
        .select("date", "search_keyword", "w.search_interest", "w.is_anchor")
    )


def swap_series(published: DataFrame, landed: DataFrame, series: DataFrame, winners: DataFrame) -> DataFrame:
    """The published table with the rows of every ``landed`` keyword replaced by those of ``series``.

    Rows of other keywords stay as they are, repeats included.
    """
    kept = published.join(landed, "search_keyword", "left_anti").select(*SERIES_COLUMNS)
    return kept.union(attach_product_ids(series, winners).select(*SERIES_COLUMNS))


def refreshed_interest(published: DataFrame, landing: DataFrame, winners: DataFrame) -> DataFrame:
    """The published table with the whole series of each landed keyword replaced by its latest fetch."""
    conformed = conform_landing(landing)
    landed = conformed.select("search_keyword").distinct()
    return swap_series(published, landed, latest_fetches(conformed), winners)


def comparable_interest(conformed: DataFrame, anchor: str = PRODUCT_ANCHOR) -> DataFrame:
    """Keyword series in percent of the anchor keyword's mean level in the same batch.

    A batch is usable if its anchor level is above 0. Each other keyword takes its
    whole series from its first usable batch; keywords without one have no rows.
    """
    is_anchor = F.col("search_keyword") == anchor
    levels = conformed.where(is_anchor).groupBy("batch_id").agg(F.avg("search_interest").alias("anchor_level")).where("anchor_level > 0")
    series = conformed.where(~is_anchor)
    # Joined by keyword and batch, a frequent keyword still spreads over its batches.
    first = series.select("search_keyword", "batch_id").distinct().join(levels, "batch_id")
    chosen = first.groupBy("search_keyword").agg(F.min(F.struct("batch_id", "anchor_level")).alias("b")).select("search_keyword", "b.*")
    return series.join(chosen, ["search_keyword", "batch_id"]).select(
        "batch_id",
        "date",
        "search_keyword",
        "search_interest",
        "anchor_level",
        (100 * F.col("search_interest") / F.col("anchor_level")).alias("relative_interest"),
    )


def publishable_ingredient_interest(fetched: DataFrame, cohort: DataFrame) -> DataFrame:
    """Fetched ingredient keywords as one row per week and ingredient.

    A keyword's series belongs to the ingredient of ``cohort`` it was fetched for; of
    several, the one with the largest ``trend_rank`` takes it and the others get none. A keyword
    that no ingredient has stands for itself. The lowest batch wins each week, then the
    smallest interest (NULL last), then a row that is no anchor.
    """
    owners = cohort.groupBy(F.col("search_keyword")).agg(F.max_by("ingredient_name", "trend_rank").alias("_owner"))
    order = F.struct("batch_id", F.col("search_interest").isNull(), "search_interest", "is_anchor")
    return (
        fetched.join(owners, "search_keyword", "left")
        .groupBy("date", F.coalesce("_owner", "search_keyword").alias("ingredient_name"))
        .agg(F.min_by(F.struct("search_interest", "is_anchor"), order).alias("w"))
        .select("date", "ingredient_name", "w.search_interest", "w.is_anchor")
    )


def pending_fetch_keywords(winners: DataFrame, landing: DataFrame, anchor: str | None = PRODUCT_ANCHOR) -> DataFrame:
    """Wanted keywords that are neither the anchor nor already landed."""
    wanted = (
        winners.where(F.col("search_keyword").isNotNull())
        .groupBy("search_keyword")
        .agg(F.min("review_count_rank").alias("first_rank"))
    )
    if anchor is not None:
        wanted = wanted.where(F.col("search_keyword") != F.lit(anchor))
    landed = landing.select("search_keyword").where(F.col("search_keyword").isNotNull()).distinct()
    return wanted.join(landed, "search_keyword", "left_anti")


def plan_fetch_batches(
    winners: DataFrame,
    size: int = 4,
    anchor: str | None = PRODUCT_ANCHOR,
    n: int | None = None,
) -> DataFrame:
    """Numbered fetch batches of the ordered keyword list, the anchor first in each.

    Without an anchor every keyword is its own batch. Batch numbers come
    from a distributed global numbering, not a single-partition window.
    """
    if size < 1:
        raise ValueError("a batch needs room for at least one keyword")
    if anchor is None:
        size = 1
    order = [F.col("_first").asc_nulls_last(), F.col("search_keyword").asc()]
    keywords = (
        winners.where(F.col("search_keyword").isNotNull())
        .groupBy("search_keyword")
        .agg(F.min("review_count_rank").alias("_first"))
    )
    if n is not None:
        keywords = keywords.orderBy(*order).limit(n)
    if anchor is not None:
        keywords = keywords.where(F.col("search_keyword") != F.lit(anchor))
    numbered = global_row_number(keywords, order, "_p")
    members = numbered.select(
        (F.floor((F.col("_p") - 1) / size) + 1).cast("long").alias("batch_no"),
        (((F.col("_p") - 1) % size) + 1).cast("int").alias("position"),
        "search_keyword",
    )
    if anchor is None:
        return members
    anchors = members.select("batch_no").distinct().select(
        "batch_no", F.lit(0).alias("position"), F.lit(anchor).alias("search_keyword")
    )
    return anchors.unionByName(members)


def wide_responses(conformed: DataFrame) -> DataFrame:
    """Wide fetch responses: per batch and date, one map entry per keyword.

    Keyword sets differ between batches, so the wide form is a map column
    rather than one column per keyword. Like a fetched frame, every date of
    a batch carries every keyword of that batch; a keyword without a value
    that week holds NULL. isPartial is true when any row of that date is
    partial. A batch holds a handful of keywords, so its grid of dates by
    keywords stays small.
    """
    cells = conformed.groupBy("batch_id", "date", "search_keyword").agg(
        F.min_by("search_interest", F.struct(F.col("search_interest").isNull(), F.col("search_interest"))).alias("v")
    )
    dates = conformed.groupBy("batch_id", "date").agg(F.max("is_partial").alias("isPartial"))
    keywords = conformed.where(F.col("search_keyword").isNotNull()).select("batch_id", "search_keyword").distinct()
    grid = dates.join(keywords, "batch_id").join(cells, ["batch_id", "date", "search_keyword"], "left")
    return grid.groupBy("batch_id", "date").agg(
        F.map_from_entries(F.collect_list(F.struct("search_keyword", "v"))).alias("responses"),
        F.max("isPartial").alias("isPartial"),
    )


def unpivot_wide_responses(
    wide: DataFrame, anchor: str | None = PRODUCT_ANCHOR, drop_anchor: bool = False
) -> DataFrame:
    """Long rows (batch, date, keyword, interest, is_anchor) from wide responses.

    The partial flag is dropped but partial weeks stay.
    """
    long = wide.select("batch_id", "date", F.explode("responses").alias("search_keyword", "search_interest"))
    is_anchor = F.lit(False) if anchor is None else F.col("search_keyword") == F.lit(anchor)
    long = long.withColumn("is_anchor", is_anchor)
    if drop_anchor:
        long = long.where(~F.col("is_anchor"))
    return long


def melt_columns(wide: DataFrame, keywords: list[str], anchor: str | None = PRODUCT_ANCHOR) -> DataFrame:
    """Long rows from a wide frame with one column per keyword (fixed set)."""
    kept = wide.drop("isPartial")
    ids = [c for c in kept.columns if c not in keywords]
    long = kept.unpivot(ids, keywords, "search_keyword", "search_interest")
    is_anchor = F.lit(False) if anchor is None else F.col("search_keyword") == F.lit(anchor)
    return long.withColumn("is_anchor", is_anchor)


def tracked_keywords(cohort: DataFrame, limit: int | None = 100) -> DataFrame:
    """The first ``limit`` cohort ingredients with a usable keyword, numbered in rank order."""
    order = [F.col("trend_rank").asc(), F.col("ingredient_name").asc()]
    usable = cohort.where(F.col("ingredient_name").isNotNull() & (F.trim("search_keyword") != ""))
    if limit is not None:
        usable = usable.orderBy(*order).limit(limit)
    return usable.select(
        F.lit("ingredient").alias("kind"),
        F.col("ingredient_name").alias("entity"),
        "search_keyword",
        F.row_number().over(Window.orderBy(*order)).alias("position"),
    )


def tracking_list(
    winners: DataFrame,
    cohort: DataFrame,
    product_limit: int | None = None,
    ingredient_limit: int | None = 100,
) -> DataFrame:
    """Products and ingredients to fetch, in rank order, numbered within kind."""
    order = [F.col("review_count_rank").asc_nulls_last(), F.col("product_id").asc()]
    products = winners.select("product_id", "search_keyword", "review_count_rank")
    if product_limit is not None:
        products = products.orderBy(*order).limit(product_limit)
    products = global_row_number(products, order, "position").select(
        F.lit("product").alias("kind"),
        F.col("product_id").alias("entity"),
        "search_keyword",
        "position",
    )
    return products.unionByName(tracked_keywords(cohort, ingredient_limit))


def ingest_audit(candidates: DataFrame, winners: DataFrame, interest: DataFrame) -> DataFrame:
    """Run totals for keyword generation, probing and series ingest as (metric, value)."""
    cand = candidates.agg(
        F.count_if(F.col("source") == "llm").alias("candidates_llm"),
        F.count_if(F.col("source") == "rule").alias("candidates_rule"),
        F.count_distinct("product_id").alias("candidate_products"),
        F.count_distinct("search_keyword").alias("candidate_keywords"),
    )
    win = winners.agg(
        F.count(F.lit(1)).alias("winners"),
        F.count_if(F.col("probe_avg_interest") > 0).alias("winners_with_signal"),
    )
    shared = (
        winners.where(F.col("search_keyword").isNotNull())
        .groupBy("search_keyword")
        .agg(F.count_distinct("product_id").alias("_n"))
        .agg(F.count_if(F.col("_n") >= 2).alias("shared_keywords"))
    )
    series = interest.agg(
        F.count_if(F.col("product_id").isNotNull()).alias("series_rows"),
        F.count_distinct("product_id").alias("series_products"),
    )

    def stack(df: DataFrame) -> DataFrame:
        return df.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("long").alias("value")) for c in df.columns])
            ).alias("m")
        ).select("m.metric", "m.value")

    return reduce(DataFrame.unionByName, [stack(cand), stack(win), stack(shared), stack(series)])
