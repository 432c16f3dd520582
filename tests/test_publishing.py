"""Tables that change in one step, refreshed and published series, and delivered models."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from glowcast.operators import ingest as ig
from glowcast.plans.ingest import publish_ingredients, refresh
from glowcast.session import run_folder
from glowcast.sources.sinks import write_table
from glowcast.sources.versions import commit, current_folders, new_version, read_stored, table_exists
from glowcast.streaming.landing import drain, latest_batch_stream, read_landing_stream, stream_interest_refresh

D = [dt.date(2026, 1, 4) + dt.timedelta(weeks=i) for i in range(4)]


def ids(df):
    return sorted(r.id for r in df.collect())


def test_failed_write_leaves_the_old_table(spark):
    target = run_folder(spark, "versions")
    assert not table_exists(spark, target)
    write_table(spark.range(3), target)
    before = read_stored(spark, target)
    broken = spark.range(10).select(F.when(F.col("id") < 9, F.col("id")).otherwise(F.raise_error(F.lit("made to fail")).cast("long")).alias("id"))
    for mode in ("replace", "append"):
        with pytest.raises(Exception, match="made to fail"):
            write_table(broken, target, mode)
        # A writer may also die after its rows and before its marker.
        spark.range(50).write.parquet(f"{target}/_versions/{new_version(spark, target, mode)}")
        assert ids(read_stored(spark, target)) == [0, 1, 2]
    write_table(spark.range(5), target)
    assert ids(before) == [0, 1, 2] and ids(read_stored(spark, target)) == [0, 1, 2, 3, 4]


def test_writers_at_the_same_time_lose_no_appended_rows(spark):
    target = run_folder(spark, "versions")
    write_table(spark.range(1), target)
    names = [new_version(spark, target, mode) for mode in ("append", "replace", "append")]
    for i, name in enumerate(names):
        spark.range(10 * i, 10 * i + 1).write.parquet(f"{target}/_versions/{name}")
        commit(spark, target, name)
    assert ids(read_stored(spark, target)) == [0, 10, 20]


def test_plain_folder_is_taken_over(spark):
    target = run_folder(spark, "plain")
    spark.range(2).write.parquet(target)
    assert ids(write_table(spark.range(5, 6), target, "append")) == [0, 1, 5]
    assert ids(write_table(spark.range(7, 8), target)) == [7]
    assert len(current_folders(spark, target)) == 1


LANDING = "batch_id long, fetched_at timestamp, date string, search_keyword string, search_interest string, is_partial boolean, is_anchor string"


def landing(spark, rows):
    now = dt.datetime(2026, 2, 1)
    return spark.createDataFrame([(b, now + dt.timedelta(hours=h), str(d), k, v, False, str(a)) for b, h, d, k, v, a in rows], LANDING)


def test_refresh_swaps_whole_series(spark):
    published = spark.createDataFrame(
        [(D[0], "P1", "a", 1, False), (D[3], "P1", "a", 2, False), (D[0], "P2", "b", 3, False), (D[0], "P2", "b", 3, False), (D[0], None, "x", 9, True)],
        "date date, product_id string, search_keyword string, search_interest long, is_anchor boolean",
    )
    winners = spark.createDataFrame([("P1", "a"), ("P3", "a"), ("P2", "b")], "product_id string, search_keyword string")
    fetched = landing(spark, [
        (1, 0, D[0], "a", "50", False), (1, 0, D[1], "a", "51", False),
        (2, 1, D[0], "a", "60", False), (2, 0, D[0], "a", "70", False), (2, 0, D[0], "a", None, False), (2, 0, D[2], "a", "5", False),
        (1, 0, D[0], "x", "8", True), (2, 0, D[0], "new", "4", False),
    ])
    expected = sorted([
        (D[0], "P1", "a", 70, False), (D[2], "P1", "a", 5, False), (D[0], "P3", "a", 70, False), (D[2], "P3", "a", 5, False),
        (D[0], "P2", "b", 3, False), (D[0], "P2", "b", 3, False), (D[0], None, "x", 8, True), (D[0], None, "new", 4, False),
    ], key=repr)
    target = run_folder(spark, "published")
    write_table(published, target)
    rows = lambda df: sorted(map(tuple, df.collect()), key=repr)
    assert rows(refresh(target, fetched, winners)) == expected
    assert rows(refresh(target, fetched, winners)) == expected
    folders = current_folders(spark, target)
    assert rows(refresh(target, fetched.limit(0), winners)) == expected and current_folders(spark, target) == folders


@pytest.mark.parametrize("seed", [1, 2])
def test_streamed_refresh_ignores_order_portions_and_restarts(spark, seed):
    published = spark.createDataFrame(
        [(D[3], "P1", "a", 2, False), (D[0], "P2", "b", 3, False), (D[0], "P2", "b", 3, False)],
        "date date, product_id string, search_keyword string, search_interest long, is_anchor boolean",
    )
    winners = spark.createDataFrame([("P1", "a"), ("P3", "a"), ("P2", "b")], "product_id string, search_keyword string")
    # Batch 3 of "a" lacks the last week, which older batches have; fetches overlap in several weeks.
    fetched = [(b, h, D[w], "a", str(10 * b + w + h), False) for b in (1, 2, 3) for h in (0, 1) for w in range(4) if (b, w) != (3, 3)]
    fetched += [(2, 0, D[0], "new", None, False), (1, 0, D[0], "new", "4", False), (1, 0, D[1], "x", "8", True), (2, 0, D[1], None, "8", False)]
    random.Random(seed).shuffle(fetched)
    rows = lambda df: sorted(map(tuple, df.collect()), key=repr)
    expected = rows(ig.refreshed_interest(published, landing(spark, fetched), winners))

    folder = run_folder(spark, "refresh")
    landed, state, target = (os.path.join(folder, name) for name in ("landed", "state", "published"))
    write_table(published, target)
    landing(spark, []).write.parquet(landed)
    run = lambda: stream_interest_refresh(spark, landed, winners, state, target, max_files_per_trigger=2)
    assert rows(run()) == rows(published)
    cuts = [0, 3, 10, len(fetched)]
    for start, end in zip(cuts, cuts[1:]):
        landing(spark, fetched[start:end]).repartition(3).write.mode("append").parquet(landed)
        if start == 3:  # this run ends after the stream is drained and before anything is published
            drain(latest_batch_stream(read_landing_stream(spark, landed)), state)
        else:
            run()
    assert rows(read_stored(spark, target)) == expected
    landing(spark, fetched).write.mode("append").parquet(landed)
    assert rows(run()) == expected


def test_comparable_interest_ignores_the_scale_of_a_batch(spark):
    rows = [(2, 0, D[0], "anchor", "40", True), (2, 0, D[1], "anchor", "60", True), (2, 0, D[0], "k", "25", False), (2, 0, D[1], "k", None, False), (2, 0, D[0], "k", "25", False)]
    rows += [(1, 0, D[0], "anchor", "0", True), (1, 0, D[0], "k", "9", False), (1, 0, D[0], "only here", "9", False), (3, 0, D[0], "anchor", "1", True), (3, 0, D[0], "k", "9", False)]
    relative = lambda r: sorted(((x.batch_id, x.search_keyword, x.relative_interest) for x in ig.comparable_interest(ig.conform_landing(landing(spark, r)), "anchor").collect()), key=repr)
    assert relative(rows) == [(2, "k", 50.0), (2, "k", 50.0), (2, "k", None)]
    doubled = [(b, h, d, k, v and str(2 * int(v)), a) if b == 2 else (b, h, d, k, v, a) for b, h, d, k, v, a in rows]
    assert relative(doubled) == relative(rows)


def test_shared_keyword_goes_to_the_worse_rank(spark):
    cohort = spark.createDataFrame([("good", 1, "kw"), ("bad", 2, "kw"), ("other", 3, "o")], "ingredient_name string, trend_rank int, search_keyword string")
    fetched = [(1, D[0], "kw", 5, False), (1, D[0], "bad", None, False), (1, D[1], "o", None, False), (1, D[0], "face serum", 7, True)]
    schema = "batch_id long, date date, search_keyword string, search_interest long, is_anchor boolean"
    target = run_folder(spark, "ingredients")
    rows = lambda batches: sorted(map(tuple, publish_ingredients(spark.createDataFrame(batches, schema), cohort, target).collect()), key=repr)
    expected = sorted([(D[0], "bad", 5, False), (D[0], "face serum", 7, True), (D[1], "other", None, False)], key=repr)
    assert rows(fetched) == expected
    assert rows(fetched + [(2, d, k, 0, a) for _, d, k, _, a in fetched]) == expected
    assert rows([]) == expected
