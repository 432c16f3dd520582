"""Landing ingest, restartable and streaming forms, product mapping and anchors."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from glowcast.operators import anchors as anc
from glowcast.operators import ingest as ig
from glowcast.plans import ingest as plan
from glowcast.session import run_folder
from glowcast.sources.tables import SchemaMismatch, read_table
from glowcast.streaming.landing import drain_landing

LANDING_SCHEMA = (
    "batch_id long, fetched_at timestamp, date string, search_keyword string, search_interest string, "
    "is_partial boolean, is_anchor string"
)
T0 = dt.datetime(2026, 1, 1)


def _landing(spark, rows):
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def test_conform_parses_leniently(spark):
    rows = [
        (1, T0, "2026-01-04", "k", "37", False, "True"),
        (1, T0, "2026-01-11 00:00:00", "k", "37.0", False, "1"),
        (1, T0, "2026-01-18", "k", "<1", False, "false"),
        (1, T0, "2026-01-25", "k", " 12 ", True, "0"),
        (1, T0, "2026-02-01", "k", "", False, "maybe"),
        (1, T0, "2026-02-08", "k", "3.5", False, None),
    ]
    got = [
        (r.date.isoformat(), r.search_interest, r.is_anchor)
        for r in ig.conform_landing(_landing(spark, rows)).orderBy("date").collect()
    ]
    assert got == [
        ("2026-01-04", 37, True), ("2026-01-11", 37, True), ("2026-01-18", None, False),
        ("2026-01-25", 12, False), ("2026-02-01", None, None), ("2026-02-08", None, None),
    ]


def test_conform_fails_on_missing_column(spark):
    df = _landing(spark, [(1, T0, "2026-01-04", "k", "1", False, "0")]).drop("is_partial")
    with pytest.raises(SchemaMismatch):
        ig.conform_landing(df)


def test_first_landed_batch_wins(spark):
    rows = [
        (2, T0, "2026-01-04", "k", "50", False, "0"),
        (1, T0 + dt.timedelta(days=3), "2026-01-04", "k", "40", False, "0"),
        (1, T0, "2026-01-04", "k", "45", False, "0"),
        (1, T0, "2026-01-04", "k", None, False, "0"),
    ]
    merged = ig.merge_landed_batches(ig.conform_landing(_landing(spark, rows))).collect()
    assert [(r.search_keyword, r.search_interest) for r in merged] == [("k", 45)]


def test_attach_product_ids_example(spark):
    series = spark.createDataFrame(
        [(dt.date(2026, 1, 4), "k", 10, False), (dt.date(2026, 1, 4), "face moisturizer", 30, True),
         (dt.date(2026, 1, 4), "unknown", 5, False)],
        "date date, search_keyword string, search_interest long, is_anchor boolean",
    )
    winners = spark.createDataFrame([("P1", "k"), ("P2", "k"), ("P2", "k")], "product_id string, search_keyword string")
    rows = sorted((r.search_keyword, r.product_id) for r in ig.attach_product_ids(series, winners).collect())
    assert rows == [("face moisturizer", None), ("k", "P1"), ("k", "P2"), ("unknown", None)]


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("share", [1, 3])
def test_resumed_ingest_equals_one_run(spark, small_dir, share):
    landing = read_table(spark, small_dir, "interest_landing")
    batches = landing.select("batch_id").distinct().count()
    step = 1 if share == 1 else max(1, batches // share)
    winners = read_table(spark, small_dir, "keyword_winners")
    whole = _sorted(ig.publishable_interest(landing, winners).select(*ig.SERIES_COLUMNS))
    folder = run_folder(spark, "resume-test")
    checkpoint, target = os.path.join(folder, "checkpoint"), os.path.join(folder, "published")
    published, runs = None, 0
    while published is None:
        published = plan.resume_ingest(spark, landing, winners, checkpoint, target, max_batches=step)
        runs += 1
    assert runs == -(-batches // step)
    assert _sorted(published) == whole
    again = plan.resume_ingest(spark, landing, winners, checkpoint, target, max_batches=step, publish_only=True)
    assert _sorted(again) == whole


def test_stream_restart_neither_loses_nor_doubles(spark, small_dir):
    landing_path = os.path.join(small_dir, "interest_landing.parquet")
    folder = run_folder(spark, "stream-test")
    first = _sorted(drain_landing(spark, landing_path, folder, max_files_per_trigger=1))
    second = _sorted(drain_landing(spark, landing_path, folder, max_files_per_trigger=1))
    merged = _sorted(ig.merge_landed_batches(ig.conform_landing(read_table(spark, small_dir, "interest_landing"))))
    assert first == merged and second == merged


def _anchor_rows(spark, values, chunk=1, anchor="a"):
    rows = [(chunk, T0, f"2026-01-{4 + i:02d}", anchor, v, False, "true") for i, v in enumerate(values)]
    return _landing(spark, rows)


def test_anchor_metrics_and_score_example(spark):
    conformed = ig.conform_landing(_anchor_rows(spark, ["0", "0", "100", "100"]))
    m = anc.anchor_chunk_metrics(conformed).collect()[0]
    assert (m.mean, m.median, m.cv, m.zero_share, m.low_share_le_5, m.high_share_ge_90) == (
        50.0, 50.0, 1.0, 0.5, 0.5, 0.5)
    score = anc.anchor_scores(anc.anchor_chunk_metrics(conformed)).collect()[0].score
    assert score == pytest.approx(0.589286, abs=1e-6)


def test_failed_chunks_keep_empty_metrics_and_worst_score(spark):
    rows = _anchor_rows(spark, [None, None], chunk=1).unionByName(
        _landing(spark, [(2, T0, "2026-01-04", "other", "5", False, "false")])
    )
    metrics = anc.anchor_chunk_metrics(ig.conform_landing(rows))
    got = sorted((r.chunk, r.mean) for r in metrics.collect())
    assert got == [(1, None), (2, None)]
    scored = anc.anchor_scores(metrics).collect()[0]
    assert (scored.chunks, scored.successful_chunks) == (2, 0)
    assert scored.score == pytest.approx(2.95)


def test_published_ingredient_scores_reproduced(spark):
    # Chunk profiles of two anchors over five batches, scored by the weighted penalty.
    metrics = spark.createDataFrame(
        [("x", 1, 40.0, 40.0, 0.2, 0.0, 0.0, 0.0), ("x", 2, 30.0, 31.0, 0.3, 0.1, 0.1, 0.0),
         ("y", 1, None, None, None, None, None, None)],
        "anchor string, chunk long, mean double, median double, cv double, zero_share double, "
        "low_share_le_5 double, high_share_ge_90 double",
    )
    got = {r.anchor: r for r in anc.anchor_scores(metrics).collect()}
    x = got["x"]
    expected = 0.35 * 0.05 + 0.20 * 0.05 + 0.20 * 0.25 + 0.10 * 0.0 + 0.15 * abs(35.0 - 35) / 35
    assert x.score == pytest.approx(expected)
    assert got["y"].score == pytest.approx(2.95)


def test_plan_fetch_batches_anchor_first(spark):
    winners = spark.createDataFrame(
        [(f"P{i}", f"kw{i}", i) for i in range(1, 7)] + [("P9", "face moisturizer", 0)],
        "product_id string, search_keyword string, review_count_rank long",
    )
    rows = [tuple(r) for r in ig.plan_fetch_batches(winners).orderBy("batch_no", "position").collect()]
    assert rows == [
        (1, 0, "face moisturizer"), (1, 1, "kw1"), (1, 2, "kw2"), (1, 3, "kw3"), (1, 4, "kw4"),
        (2, 0, "face moisturizer"), (2, 1, "kw5"), (2, 2, "kw6"),
    ]
    solo = ig.plan_fetch_batches(winners, anchor=None).orderBy("batch_no").collect()
    assert [(r.batch_no, r.position) for r in solo][:2] == [(1, 1), (2, 1)]


def test_stream_picks_up_new_landings_after_restart(spark, small_dir):
    landing = read_table(spark, small_dir, "interest_landing")
    cut = landing.approxQuantile("batch_id", [0.5], 0.0)[0]
    folder = run_folder(spark, "stream-two-files")
    landed = os.path.join(folder, "landing")
    landing.where(F.col("batch_id") <= cut).write.mode("append").parquet(landed)
    first = _sorted(drain_landing(spark, landed, os.path.join(folder, "state")))
    early = _sorted(ig.merge_landed_batches(ig.conform_landing(landing.where(F.col("batch_id") <= cut))))
    assert first == early
    landing.where(F.col("batch_id") > cut).write.mode("append").parquet(landed)
    both = _sorted(drain_landing(spark, landed, os.path.join(folder, "state")))
    assert both == _sorted(ig.merge_landed_batches(ig.conform_landing(landing)))
