"""Ingest jobs: landed batches to the published product interest table, and the anchor study.

The restartable form keeps an append-only saved series between runs. Each
saved row carries its generation; publishing marks the generation done
(an appended marker row), which clears the saved series for the next
cycle without deleting anything another run wrote.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glowcast.functions.vocabulary import INGREDIENT_ANCHOR, PRODUCT_ANCHOR
from glowcast.operators import anchors as anc
from glowcast.operators import ingest as ig
from glowcast.plans.ingredients import INGREDIENT_TREND_COHORT_SQL
from glowcast.plans.models import Models
from glowcast.session import run_folder
from glowcast.sources.sinks import write_report, write_table
from glowcast.sources.tables import RawTables
from glowcast.sources.versions import read_stored, table_exists


def conform_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed series rows from raw landed fetch rows: dates, lenient interest numbers and anchor flags."""
    return ig.conform_landing(RawTables(spark, data_dir).interest_landing)


def merge_landed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """One series row per week and keyword from landed batches, the earliest landed batch winning."""
    return ig.merge_landed_batches(ig.conform_landing(RawTables(spark, data_dir).interest_landing))


def attach_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published keyword rows copied to every product whose chosen keyword they are."""
    t = RawTables(spark, data_dir)
    series = t.product_interest.select("date", "search_keyword", "search_interest", "is_anchor")
    return ig.attach_product_ids(series, t.keyword_winners)


def publish(landing: DataFrame, winners: DataFrame, target: str) -> tuple[DataFrame, int]:
    """Replace the published table at ``target``; return it and the rows written.

    An empty result leaves the target untouched.
    """
    rows = ig.publishable_interest(landing, winners).select(*ig.SERIES_COLUMNS)
    published = write_table(rows, target)
    return published, published.count()


def publish_product_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole ingest job over all landed batches, written to a fresh run folder."""
    t = RawTables(spark, data_dir)
    published, _ = publish(t.interest_landing, t.keyword_winners, run_folder(spark, "product_interest"))
    return published


def refresh(target: str, landing: DataFrame, winners: DataFrame) -> DataFrame:
    """Refresh the published table at ``target`` with the fetches in ``landing`` and return it.

    The table changes in one step. It stays untouched when nothing has landed.
    """
    published = read_stored(landing.sparkSession, target)
    if landing.isEmpty():
        return published
    return write_table(ig.refreshed_interest(published, landing, winners), target)


def refresh_product_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly refresh: each landed keyword's whole series is replaced by its latest fetch, in a fresh copy of the published table."""
    t = RawTables(spark, data_dir)
    target = run_folder(spark, "product_interest")
    write_table(t.product_interest, target)
    return refresh(target, t.interest_landing, t.keyword_winners)


def comparable_interest(spark: SparkSession, data_dir: str, anchor: str = PRODUCT_ANCHOR) -> DataFrame:
    """Keyword series of different fetches on one scale: percent of the anchor keyword's mean level in the same fetch."""
    return ig.comparable_interest(ig.conform_landing(RawTables(spark, data_dir).interest_landing), anchor)


def publish_ingredients(fetched: DataFrame, cohort: DataFrame, target: str) -> DataFrame:
    """Replace the ingredient interest table at ``target`` by the fetched series; an empty result leaves it untouched.

    ``fetched`` has ``batch_id``, ``date``, ``search_keyword``, ``search_interest`` and ``is_anchor``.
    """
    return write_table(ig.publishable_ingredient_interest(fetched, cohort), target)


SAVED_COLUMNS = ["generation", "batch_id", "fetched_at", "date", "search_keyword", "search_interest", "is_partial", "is_anchor"]


def _generation(spark: SparkSession, checkpoint: str) -> int:
    markers = os.path.join(checkpoint, "published")
    if not table_exists(spark, markers):
        return 0
    done = spark.read.parquet(markers).agg(F.max("generation")).first()[0]
    return 0 if done is None else int(done) + 1


def resume_ingest(
    spark: SparkSession,
    landing: DataFrame,
    winners: DataFrame,
    checkpoint: str,
    target: str,
    max_batches: int | None = None,
    publish_now: bool | None = None,
    publish_only: bool = False,
) -> DataFrame | None:
    """One restartable ingest run.

    Adds up to ``max_batches`` landed batches not yet saved (lowest batch id
    first) to the append-only saved series at ``checkpoint``. When no
    batches remain (or ``publish_now``), publishes from the saved series
    alone: first landed row per week and keyword, copied to products, then
    marks the generation published. Returns the published table, or None
    when this run only saved batches.
    """
    saved_path = os.path.join(checkpoint, "series")
    generation = _generation(spark, checkpoint)
    has_saved = table_exists(spark, saved_path)
    saved = (
        spark.read.parquet(saved_path).where(F.col("generation") == generation)
        if has_saved
        else None
    )
    remaining = 0
    if not publish_only:
        conformed = ig.conform_landing(landing)
        pending = conformed.select("batch_id").distinct()
        if saved is not None:
            pending = pending.join(saved.select("batch_id").distinct(), "batch_id", "left_anti")
        if max_batches is not None:
            remaining = max(pending.count() - max_batches, 0)
            pending = pending.orderBy("batch_id").limit(max_batches)
        # The range of ids reaches the scan, which skips what earlier runs have saved.
        low, high = pending.agg(F.min("batch_id"), F.max("batch_id")).first()
        unread = ig.conform_landing(landing.where(F.col("batch_id").between(low, high)))
        new_rows = unread.join(pending, "batch_id", "left_semi")
        new_rows.select(F.lit(generation).alias("generation"), *SAVED_COLUMNS[1:]).write.mode("append").partitionBy(
            "generation"
        ).parquet(saved_path)
    should_publish = publish_only or (remaining == 0 if publish_now is None else publish_now)
    if not should_publish:
        return None
    series = spark.read.parquet(saved_path).where(F.col("generation") == generation)
    merged = ig.merge_landed_batches(series)
    rows = ig.attach_product_ids(merged, winners).select(*ig.SERIES_COLUMNS)
    published = write_table(rows, target)
    spark.createDataFrame([(generation,)], "generation long").withColumn(
        "published_at", F.current_timestamp()
    ).write.mode("append").parquet(os.path.join(checkpoint, "published"))
    return published


def resume_fetch_ingest(spark: SparkSession, data_dir: str, runs: int = 3) -> DataFrame:
    """Ingest in ``runs`` restarts (each stops after a share of the batches), then publish.

    The published table equals one uninterrupted run over all batches.
    """
    t = RawTables(spark, data_dir)
    folder = run_folder(spark, "resume_ingest")
    checkpoint, target = os.path.join(folder, "checkpoint"), os.path.join(folder, "product_interest")
    total = t.interest_landing.select("batch_id").distinct().count()
    step = max(1, math.ceil(total / max(runs, 1)))
    published = None
    while published is None:
        published = resume_ingest(spark, t.interest_landing, t.keyword_winners, checkpoint, target, max_batches=step)
    return published


def pending_fetch_keywords(spark: SparkSession, data_dir: str, anchor: str | None = PRODUCT_ANCHOR) -> DataFrame:
    """Chosen keywords still to fetch: not the anchor and not already landed."""
    t = RawTables(spark, data_dir)
    return ig.pending_fetch_keywords(t.keyword_winners, t.interest_landing, anchor)


def plan_fetch_batches(spark: SparkSession, data_dir: str, size: int = 4, anchor: str | None = PRODUCT_ANCHOR) -> DataFrame:
    """Numbered fetch batches of the chosen keywords in rank order, the anchor keyword first in each."""
    return ig.plan_fetch_batches(RawTables(spark, data_dir).keyword_winners, size, anchor)


def plan_ingredient_fetch_batches(
    spark: SparkSession, data_dir: str, size: int = 2, anchor: str | None = INGREDIENT_ANCHOR, limit: int = 100
) -> DataFrame:
    """Fetch batches of the ingredient tracking list: ``size`` keywords each, the anchor first.

    Keywords come from the ingredient cohort in rank order (first ``limit``
    usable rows); a keyword two ingredients share is fetched once.
    """
    tracked = ig.tracked_keywords(Models(spark, data_dir, ingredient_cohort_size=limit).tracked_ingredients, limit)
    keywords = tracked.select(
        "search_keyword", F.col("position").cast("long").alias("review_count_rank")
    )
    return ig.plan_fetch_batches(keywords, size, anchor)


def tracking_list(
    spark: SparkSession, data_dir: str, product_limit: int | None = None, ingredient_limit: int = 100
) -> DataFrame:
    """Products (chosen keywords) and cohort ingredients to fetch, in rank order."""
    m = Models(spark, data_dir, ingredient_cohort_size=ingredient_limit)
    return ig.tracking_list(m.raw.keyword_winners, m.tracked_ingredients, product_limit, ingredient_limit)


def unpivot_wide_responses(
    spark: SparkSession, data_dir: str, anchor: str | None = PRODUCT_ANCHOR, drop_anchor: bool = False
) -> DataFrame:
    """Long (batch, date, keyword, interest) rows from wide per-batch fetch responses, partial weeks kept."""
    conformed = ig.conform_landing(RawTables(spark, data_dir).interest_landing)
    return ig.unpivot_wide_responses(ig.wide_responses(conformed), anchor, drop_anchor)


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run totals of keyword generation, probing and series ingest as (metric, value) rows."""
    t = RawTables(spark, data_dir)
    return ig.ingest_audit(t.keyword_candidates, t.keyword_winners, t.product_interest)


def anchor_chunk_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of each anchor keyword's own weekly series in every landed fetch batch (empty when a batch lacks it)."""
    return anc.anchor_chunk_metrics(ig.conform_landing(RawTables(spark, data_dir).interest_landing))


def anchor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per anchor keyword: chunk counts, averaged profile metrics and a weighted score (lower is better)."""
    return anc.anchor_scores(anchor_chunk_metrics(spark, data_dir))


def run_anchor_benchmark(landing: DataFrame, folder: str) -> DataFrame:
    """Anchor study over landed batches; writes the report to ``folder``.

    The chunk profiles are stored first and the scores are computed from
    the stored profiles, so the landing table is read once.
    """
    spark = landing.sparkSession
    conformed = ig.conform_landing(landing)
    metrics = anc.anchor_chunk_metrics(conformed).orderBy("anchor", "chunk")
    stored = os.path.join(folder, "chunk_metrics_table")
    metrics.write.mode("overwrite").parquet(stored)
    metrics = spark.read.parquet(stored)
    scores = anc.anchor_scores(metrics).orderBy("score", "anchor")
    keywords = (
        conformed.where(~F.coalesce(F.col("is_anchor"), F.lit(False)))
        .select("search_keyword")
        .distinct()
        .orderBy("search_keyword")
    )
    write_report({"chunk_metrics": metrics, "scores": scores}, keywords, folder)
    return scores


def anchor_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole anchor study over landed batches, written as a CSV and text report; returns the scores, best first."""
    return run_anchor_benchmark(RawTables(spark, data_dir).interest_landing, run_folder(spark, "anchor_benchmark"))


def stream_landing_to_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming ingest of the landed batches, drained and published to a fresh run folder."""
    from glowcast.sources.tables import table_path
    from glowcast.streaming.landing import stream_landing_to_series as run_stream

    folder = run_folder(spark, "landing_stream")
    winners = RawTables(spark, data_dir).keyword_winners
    return run_stream(spark, table_path(data_dir, "interest_landing"), winners, folder, os.path.join(folder, "published"))


def stream_interest_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming refresh: landed fetches read as a stream replace whole keyword series in a fresh copy of the published table."""
    from glowcast.sources.tables import table_path
    from glowcast.streaming.landing import stream_interest_refresh as run_stream

    t = RawTables(spark, data_dir)
    folder = run_folder(spark, "refresh_stream")
    target = os.path.join(folder, "published")
    write_table(t.product_interest, target)
    return run_stream(spark, table_path(data_dir, "interest_landing"), t.keyword_winners, folder, target)


# Reference SQL (DuckDB dialect, raw tables registered as views by name) that
# states what the ingest jobs return; tests compare the jobs with it.

CONFORM_LANDING_SQL = """
WITH t AS (SELECT *, TRY_CAST(trim(search_interest) AS DOUBLE) AS num FROM interest_landing)
SELECT batch_id, fetched_at, TRY_CAST(substr(date, 1, 10) AS DATE) AS date, search_keyword,
       CASE WHEN NOT isnan(num) AND abs(num) < 9e18 AND num = floor(num) THEN CAST(num AS BIGINT) END
         AS search_interest,
       is_partial,
       CASE WHEN lower(trim(is_anchor)) IN ('true', '1') THEN true
            WHEN lower(trim(is_anchor)) IN ('false', '0') THEN false END AS is_anchor
FROM t
"""

MERGE_LANDED_BATCHES_SQL = f"""
SELECT date, search_keyword, search_interest, is_anchor
FROM ({CONFORM_LANDING_SQL})
QUALIFY row_number() OVER (
  PARTITION BY date, search_keyword
  ORDER BY batch_id, fetched_at, search_interest NULLS LAST) = 1
"""

_WINNER_PAIRS_SQL = """
SELECT DISTINCT search_keyword AS kw, product_id AS pid FROM keyword_winners
WHERE search_keyword IS NOT NULL AND product_id IS NOT NULL
"""

PUBLISH_PRODUCT_INTEREST_SQL = f"""
SELECT m.date, w.pid AS product_id, m.search_keyword, m.search_interest, m.is_anchor
FROM ({MERGE_LANDED_BATCHES_SQL}) m
LEFT JOIN ({_WINNER_PAIRS_SQL}) w ON m.search_keyword = w.kw AND m.is_anchor IS NOT TRUE
"""

ATTACH_PRODUCT_IDS_SQL = f"""
SELECT s.date, w.pid AS product_id, s.search_keyword, s.search_interest, s.is_anchor
FROM product_interest s
LEFT JOIN ({_WINNER_PAIRS_SQL}) w ON s.search_keyword = w.kw AND s.is_anchor IS NOT TRUE
"""

REFRESH_PRODUCT_INTEREST_SQL = f"""
WITH c AS ({CONFORM_LANDING_SQL}),
latest AS (SELECT search_keyword, max(batch_id) AS batch_id FROM c GROUP BY 1),
n AS (
  SELECT date, search_keyword, search_interest, is_anchor
  FROM c JOIN latest USING (search_keyword, batch_id)
  QUALIFY row_number() OVER (
    PARTITION BY date, search_keyword
    ORDER BY fetched_at, search_interest NULLS LAST, is_anchor NULLS FIRST) = 1
)
SELECT date, product_id, search_keyword, search_interest, is_anchor
FROM product_interest WHERE search_keyword NOT IN (SELECT search_keyword FROM latest)
UNION ALL
SELECT n.date, w.pid, n.search_keyword, n.search_interest, n.is_anchor
FROM n LEFT JOIN ({_WINNER_PAIRS_SQL}) w ON n.search_keyword = w.kw AND n.is_anchor IS NOT TRUE
"""

COMPARABLE_INTEREST_SQL = f"""
WITH c AS ({CONFORM_LANDING_SQL}),
a AS (
  SELECT batch_id, avg(search_interest) AS anchor_level FROM c
  WHERE search_keyword = '{PRODUCT_ANCHOR}' GROUP BY 1 HAVING avg(search_interest) > 0
),
f AS (
  SELECT search_keyword, min(batch_id) AS batch_id FROM c JOIN a USING (batch_id)
  WHERE search_keyword <> '{PRODUCT_ANCHOR}' GROUP BY 1
)
SELECT batch_id, c.date, search_keyword, c.search_interest, a.anchor_level,
       100 * c.search_interest / a.anchor_level AS relative_interest
FROM c JOIN f USING (search_keyword, batch_id) JOIN a USING (batch_id)
"""

PENDING_FETCH_KEYWORDS_SQL = f"""
SELECT search_keyword, min(review_count_rank) AS first_rank
FROM keyword_winners
WHERE search_keyword IS NOT NULL AND search_keyword <> '{PRODUCT_ANCHOR}'
  AND search_keyword NOT IN (SELECT search_keyword FROM interest_landing WHERE search_keyword IS NOT NULL)
GROUP BY 1
"""

PLAN_FETCH_BATCHES_SQL = f"""
WITH k AS (
  SELECT search_keyword, min(review_count_rank) AS f FROM keyword_winners
  WHERE search_keyword IS NOT NULL GROUP BY 1
),
o AS (
  SELECT search_keyword, row_number() OVER (ORDER BY f NULLS LAST, search_keyword) - 1 AS i
  FROM k WHERE search_keyword <> '{PRODUCT_ANCHOR}'
),
b AS (
  SELECT CAST(i // 4 + 1 AS BIGINT) AS batch_no, CAST(i % 4 + 1 AS INTEGER) AS position, search_keyword FROM o
)
SELECT * FROM b
UNION ALL
SELECT DISTINCT batch_no, CAST(0 AS INTEGER) AS position, '{PRODUCT_ANCHOR}' AS search_keyword FROM b
"""

INGEST_AUDIT_SQL = """
SELECT 'candidates_llm' AS metric, CAST(count(*) FILTER (WHERE source = 'llm') AS BIGINT) AS value
FROM keyword_candidates
UNION ALL SELECT 'candidates_rule', count(*) FILTER (WHERE source = 'rule') FROM keyword_candidates
UNION ALL SELECT 'candidate_products', count(DISTINCT product_id) FROM keyword_candidates
UNION ALL SELECT 'candidate_keywords', count(DISTINCT search_keyword) FROM keyword_candidates
UNION ALL SELECT 'winners', count(*) FROM keyword_winners
UNION ALL SELECT 'winners_with_signal', count(*) FILTER (WHERE probe_avg_interest > 0) FROM keyword_winners
UNION ALL SELECT 'shared_keywords', count(*) FROM (
  SELECT search_keyword FROM keyword_winners WHERE search_keyword IS NOT NULL
  GROUP BY 1 HAVING count(DISTINCT product_id) >= 2)
UNION ALL SELECT 'series_rows', count(*) FROM product_interest WHERE product_id IS NOT NULL
UNION ALL SELECT 'series_products', count(DISTINCT product_id) FROM product_interest
"""

UNPIVOT_WIDE_RESPONSES_SQL = f"""
WITH c AS (
  SELECT batch_id, date, search_keyword, min(search_interest) AS search_interest
  FROM ({CONFORM_LANDING_SQL}) GROUP BY 1, 2, 3
),
d AS (SELECT DISTINCT batch_id, date FROM c),
k AS (SELECT DISTINCT batch_id, search_keyword FROM c WHERE search_keyword IS NOT NULL)
SELECT d.batch_id, d.date, k.search_keyword, c.search_interest,
       k.search_keyword = '{PRODUCT_ANCHOR}' AS is_anchor
FROM d JOIN k ON d.batch_id = k.batch_id
LEFT JOIN c ON c.batch_id = d.batch_id AND c.date IS NOT DISTINCT FROM d.date AND c.search_keyword = k.search_keyword
"""

ANCHOR_CHUNK_METRICS_SQL = f"""
WITH c AS ({CONFORM_LANDING_SQL}),
a AS (SELECT search_keyword, batch_id, CAST(search_interest AS DOUBLE) AS v FROM c WHERE is_anchor),
plan AS (
  SELECT anchor, chunk
  FROM (SELECT DISTINCT search_keyword AS anchor FROM a) CROSS JOIN (SELECT DISTINCT batch_id AS chunk FROM c)
),
s AS (
  SELECT search_keyword AS anchor, batch_id AS chunk, count(v) AS n,
         avg(v) AS mean, median(v) AS median, stddev_pop(v) AS sd,
         count(*) FILTER (WHERE v = 0) / count(*) AS zero_share,
         count(*) FILTER (WHERE v <= 5) / count(*) AS low_share_le_5,
         count(*) FILTER (WHERE v >= 90) / count(*) AS high_share_ge_90
  FROM a GROUP BY 1, 2
)
SELECT p.anchor, CAST(p.chunk AS BIGINT) AS chunk,
       CASE WHEN n > 0 THEN mean END AS mean,
       CASE WHEN n > 0 THEN median END AS median,
       CASE WHEN n > 0 AND mean <> 0 THEN sd / mean END AS cv,
       CASE WHEN n > 0 THEN zero_share END AS zero_share,
       CASE WHEN n > 0 THEN low_share_le_5 END AS low_share_le_5,
       CASE WHEN n > 0 THEN high_share_ge_90 END AS high_share_ge_90
FROM plan p LEFT JOIN s ON p.anchor = s.anchor AND p.chunk = s.chunk
"""

ANCHOR_SCORES_SQL = f"""
WITH g AS (
  SELECT anchor, CAST(count(*) AS BIGINT) AS chunks, CAST(count(mean) AS BIGINT) AS successful_chunks,
         avg(mean) AS avg_mean, avg(median) AS avg_median, avg(cv) AS avg_cv,
         avg(zero_share) AS avg_zero_share, avg(low_share_le_5) AS avg_low_share_le_5,
         avg(high_share_ge_90) AS avg_high_share_ge_90
  FROM ({ANCHOR_CHUNK_METRICS_SQL}) GROUP BY anchor
)
SELECT *,
       0.35 * coalesce(avg_zero_share, 1) + 0.20 * coalesce(avg_low_share_le_5, 1)
       + 0.20 * coalesce(avg_cv, 10) + 0.10 * coalesce(avg_high_share_ge_90, 1)
       + 0.15 * coalesce(abs(avg_mean - 35) / 35, 2) AS score
FROM g
"""

TRACKING_LIST_SQL = f"""
SELECT 'product' AS kind, product_id AS entity, search_keyword,
       CAST(row_number() OVER (ORDER BY review_count_rank, product_id) AS INTEGER) AS position
FROM keyword_winners
UNION ALL
SELECT 'ingredient', ingredient_name, search_keyword,
       CAST(row_number() OVER (ORDER BY trend_rank) AS INTEGER)
FROM ({INGREDIENT_TREND_COHORT_SQL})
WHERE ingredient_name IS NOT NULL AND search_keyword IS NOT NULL AND trim(search_keyword) <> ''
QUALIFY row_number() OVER (ORDER BY trend_rank) <= 100
"""

PLAN_INGREDIENT_FETCH_BATCHES_SQL = f"""
WITH t AS (SELECT search_keyword, position FROM ({TRACKING_LIST_SQL}) WHERE kind = 'ingredient'),
k AS (SELECT search_keyword, min(position) AS f FROM t GROUP BY 1),
o AS (
  SELECT search_keyword, row_number() OVER (ORDER BY f, search_keyword) - 1 AS i
  FROM k WHERE search_keyword <> '{INGREDIENT_ANCHOR}'
),
b AS (
  SELECT CAST(i // 2 + 1 AS BIGINT) AS batch_no, CAST(i % 2 + 1 AS INTEGER) AS position, search_keyword FROM o
)
SELECT * FROM b
UNION ALL
SELECT DISTINCT batch_no, CAST(0 AS INTEGER) AS position, '{INGREDIENT_ANCHOR}' AS search_keyword FROM b
"""
