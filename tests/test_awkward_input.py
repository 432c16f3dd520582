"""Input that is nearly right, made up for the test: broken numbers, replies, tables and keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from glowcast.operators import enrich, ingest, keywords, trends
from glowcast.sources.sinks import copy_tables, materialize


def test_interest_that_only_looks_like_a_number(spark):
    texts = ["37", " 37.0 ", "12d", "7f", "<1", "", "NaN", "1e2", "3.5", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(ingest.parse_interest(F.col("t")).alias("n"))
    assert [r.n for r in rows.collect()] == [37, 37, None, None, None, None, None, 100, None, None]


def test_batches_have_the_size_asked_for(spark):
    winners = spark.createDataFrame([(f"k{i}", i) for i in range(12)], "search_keyword string, review_count_rank long")
    sizes = ingest.plan_fetch_batches(winners, size=6).where("position > 0").groupBy("batch_no").count().collect()
    assert sorted(r["count"] for r in sizes) == [6, 6]


def test_only_whole_json_replies_are_parsed(spark):
    good = '{"products": [{"product_id": "P1", "candidates": "one"}]}'
    bad = [good + " Hope this helps!", good.replace('"', "'"), '{"products": "[1]"}', good[:-2], good + "," + good, "[]"]
    replies = spark.createDataFrame(list(enumerate([good, None, *bad])), "batch_id long, reply string")
    parsed, quarantine = keywords.parse_keyword_replies(replies)
    assert [(r.product_id, r.candidates) for r in parsed.collect()] == [("P1", ["one"])]
    assert sorted(r.batch_id for r in quarantine.collect()) == list(range(2, 2 + len(bad)))


def test_prompts_keep_missing_brands(spark):
    cohort = spark.createDataFrame([(1, "P1", None, "Balm")], "review_count_rank long, product_id string, brand_name string, product_name string")
    assert '{"product_id":"P1","brand_name":null,"product_name":"Balm"}' in enrich.keyword_prompts(cohort).first().prompt


def test_partition_values_come_back_unchanged(spark, tmp_path):
    rows = [("007", 1), ("1.50", 2), ("", 3), (None, 4)]
    table = materialize(spark.createDataFrame(rows, "k string, v long"), str(tmp_path / "t"), partition_by=["k"])
    assert sorted(map(tuple, table.collect()), key=lambda r: r[1]) == rows


def test_one_broken_table_does_not_stop_the_others(spark, tmp_path):
    def opened(name):
        if name == "broken":
            raise ValueError("a column is missing")
        return None if name == "absent" else spark.range(3)

    report = copy_tables(spark, ["broken", "absent", "fine"], opened, str(tmp_path))
    assert [tuple(r) for r in report.collect()] == [("broken", "failed", None), ("absent", "missing", None), ("fine", "copied", 3)]


def test_movers_rose_and_take_one_place_each(spark):
    rows = [("w", "A", 5.0, 9.0), ("w", "A", 7.0, 9.0), ("w", "B", 6.0, 9.0), ("w", "C", 0.0, 9.0), ("w", "D", None, 9.0), ("w", "E", -1.0, 9.0)]
    changes = spark.createDataFrame(rows, "snapshot_date string, product_id string, wow_search_interest_delta double, current_search_interest double")
    got = trends.top_movers(changes, ["product_id"]).orderBy("mover_rank").collect()
    assert [(r.product_id, r.wow_search_interest_delta) for r in got] == [("A", 7.0), ("B", 6.0)]
