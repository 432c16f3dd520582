"""Data-quality checks catch planted faults; writers keep their promises; plans stay lean."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from glowcast.operators import quality as qc
from glowcast.plans import products, reviews
from glowcast.session import run_folder
from glowcast.sources.sinks import append_summaries, copy_tables, materialize, write_table
from glowcast.sources.tables import SchemaMismatch, read_csv, read_table
from glowcast.sources.versions import read_stored

SERIES = "date date, product_id string, search_keyword string, raw_search_interest long, normalized_search_interest double"
D1, D2 = dt.date(2026, 1, 4), dt.date(2026, 1, 11)


def _series(spark, rows):
    return spark.createDataFrame(rows, SERIES)


def test_checks_catch_planted_faults(spark):
    good = [(D1, "P1", "k", 10, 10.0), (D2, "P1", "k", 20, 20.0)]
    bad = good + [(D2, "P1", "k", 101, 101.0), (D2, None, None, None, None)]
    assert qc.check_grain(_series(spark, good), ["date", "product_id"]).count() == 0
    assert qc.check_grain(_series(spark, bad), ["date", "product_id"]).count() == 1
    assert qc.check_bounds(_series(spark, good)).count() == 0
    assert qc.check_bounds(_series(spark, bad)).count() == 1
    assert qc.check_not_null(_series(spark, bad), ["product_id"]).count() == 1
    assert qc.check_unique(_series(spark, bad), "product_id").collect()[0].row_count == 3
    tags = spark.createDataFrame([("a", "t", "purpose"), ("a", "u", "Benefit"), ("a", "v", None)],
                                 "ingredient_name string, tag_name string, tag_type string")
    assert qc.check_accepted_values(tags, "tag_type", ["purpose", "benefit"]).count() == 2


def test_row_assertions_share_one_scan(spark):
    target = run_folder(spark, "assertions")
    rows = [(D1, "P1", "k", 10, 10.0), (D2, "P1", "k", 101, 101.0), (D2, None, None, None, None), (None, None, "k", 5, 301.0)]
    stored = write_table(_series(spark, rows), target)
    conditions = {("not_null", c): F.col(c).isNull() for c in ("date", "product_id")}
    conditions |= {("bounds", "interest"): qc.out_of_bounds(), ("accepted_values", "search_keyword"): qc.not_accepted("search_keyword", ["k"])}
    report = qc.assertion_report([qc.count_failing_rows("series", stored, conditions)])
    assert {(r.assertion, r.column_name): (r.failing_rows, r.status) for r in report.collect()} == {
        ("not_null", "date"): (1, "fail"),
        ("not_null", "product_id"): (2, "fail"),
        ("bounds", "interest"): (2, "fail"),
        ("accepted_values", "search_keyword"): (1, "fail"),
    }
    assert report._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 1
    empty = qc.assertion_report([qc.count_failing_rows("series", stored.limit(0), conditions)])
    assert [(r.failing_rows, r.status) for r in empty.collect()] == [(0, "pass")] * 4


def test_freshness_boundary(spark):
    latest = dt.date(2026, 11, 1)
    df = _series(spark, [(latest, "P1", "k", 1, 1.0)])
    on_edge = qc.check_freshness({"product": df}, latest + dt.timedelta(days=45))
    too_old = qc.check_freshness({"product": df}, latest + dt.timedelta(days=46)).collect()
    assert on_edge.count() == 0
    assert [(r.dataset, r.days_old) for r in too_old] == [("product", 46)]
    empty = _series(spark, [])
    assert qc.check_freshness({"product": empty}, latest).count() == 0


def test_write_table_never_replaces_with_empty(spark):
    target = run_folder(spark, "write-test")
    rows = _series(spark, [(D1, "P1", "k", 10, 10.0)])
    assert write_table(rows, target).count() == 1
    assert write_table(rows.limit(0), target).count() == 1
    assert write_table(rows.limit(0), target, mode="append").count() == 1
    assert write_table(rows, target, mode="append").count() == 2
    assert write_table(rows, target).count() == 1


def test_write_table_can_replace_what_it_reads(spark):
    target = run_folder(spark, "self-replace")
    write_table(_series(spark, [(D1, "P1", "k", 10, 10.0), (D2, "P1", "k", 5, 5.0)]), target)
    stored = read_stored(spark, target)
    out = write_table(stored.where(F.col("raw_search_interest") > 6), target)
    assert [r.raw_search_interest for r in out.collect()] == [10]


def test_materialize_keeps_rows_whatever_the_layout(spark, small_dir):
    series = products.product_series(spark, small_dir)
    expected = sorted(map(tuple, series.collect()), key=repr)
    target = run_folder(spark, "materialize-test")
    laid_out = materialize(series, target, partition_by=["date"], cluster_by=["product_id"])
    assert sorted(map(tuple, laid_out.collect()), key=repr) == expected
    assert any(name.startswith("date=") for name in os.listdir(target))


def test_append_summaries_create_append_refresh(spark):
    schema = (
        "product_id string, product_name string, brand_name string, total_review_count long, avg_rating double, "
        "review_sample_size long, summary string, model_name string, summarized_at timestamp"
    )
    now = dt.datetime(2026, 1, 1)
    first = spark.createDataFrame([("P1", "n", "b", 5, 4.0, 5, "s", "m", now)], schema)
    second = spark.createDataFrame([("P1", "n", "b", 6, 4.1, 6, "t", "m", now)], schema)
    target = run_folder(spark, "summaries-test")
    assert append_summaries(first, target).count() == 1
    assert append_summaries(second, target).count() == 2
    assert append_summaries(second.limit(0), target).count() == 2
    assert [r.summary for r in append_summaries(second, target, full_refresh=True).collect()] == ["t"]


def test_copy_tables_reports_missing_and_failed(spark, small_dir):
    def open_table(name):
        if name == "missing_one":
            return None
        if name == "broken":
            return spark.range(3).select((F.lit(1) / F.lit(0)).cast("int").alias("x")).where(
                F.raise_error(F.lit("boom")).isNull()
            )
        return read_table(spark, small_dir, name)

    report = {r.table_name: (r.status, r.rows) for r in copy_tables(
        spark, ["active_flags", "missing_one", "broken"], open_table, run_folder(spark, "export-test")
    ).collect()}
    flags = read_table(spark, small_dir, "active_flags").count()
    assert report == {"active_flags": ("copied", flags), "missing_one": ("missing", None), "broken": ("failed", None)}


def test_scans_prune_columns_and_push_filters(spark, small_dir):
    plan = reviews.stage_products(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(primary_category), EqualTo(primary_category,Skincare)]" in plan
    stats = reviews.text_review_stats(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<product_id:string,product_name:string,brand_name:string,rating:bigint,review_text:string>" in stats


def test_quality_suite_report_is_consistent(spark, small_dir):
    from glowcast.plans.quality import mart_quality_suite

    report = mart_quality_suite(spark, small_dir, as_of=dt.date(2026, 11, 15)).collect()
    kinds = {r.assertion for r in report}
    assert kinds == {"not_null", "unique", "accepted_values", "grain", "bounds", "freshness"}
    for r in report:
        assert r.status == ("pass" if r.failing_rows == 0 else "fail")
    fresh = [r for r in report if r.assertion == "freshness"]
    assert fresh and all(r.status == "pass" for r in fresh)
    stale = mart_quality_suite(spark, small_dir, as_of=dt.date(2027, 3, 1)).where("assertion = 'freshness'")
    assert stale.collect()[0].status == "fail"


def test_raw_tables_fail_on_missing_or_mistyped_columns(spark):
    from glowcast.sources.tables import SchemaMismatch, load_raw_tables

    folder = run_folder(spark, "raw-schema-test")
    # Made-up catalog rows for this test: one copy drops a column, one stores a number as text.
    good = spark.createDataFrame(
        [("P1", "Oat Balm", "Skincare", "Face", "Acme", 12, "1 oz", "Water, Oat", 10.0)],
        "product_id string, product_name string, primary_category string, secondary_category string, "
        "brand_name string, reviews int, size string, ingredients string, price_usd double",
    )
    good.withColumn("extra", F.lit(1)).write.parquet(os.path.join(folder, "ok", "products.parquet"))
    good.drop("size").write.parquet(os.path.join(folder, "missing", "products.parquet"))
    good.withColumn("reviews", F.col("reviews").cast("string")).write.parquet(
        os.path.join(folder, "mistyped", "products.parquet")
    )
    counted = load_raw_tables(spark, os.path.join(folder, "ok"), ["products"]).collect()
    assert [(r.table_name, r.rows) for r in counted] == [("products", 1)]
    assert read_table(spark, os.path.join(folder, "ok"), "products").columns[-1] == "price_usd"
    for case in ("missing", "mistyped"):
        with pytest.raises(SchemaMismatch, match="products"):
            load_raw_tables(spark, os.path.join(folder, case), ["products"])


def test_csv_reader_round_trip_with_quoted_multiline_fields(spark):
    from glowcast.sources.schemas import INGREDIENT_SEED

    # Made-up glossary rows for this test, with commas, quotes and a line break inside fields.
    rows = [
        ("Niacinamide", 12, "Brightening, Soothing", "Vitamin B3", 'A "vitamin".\nSecond line.'),
        ("1,2-Hexanediol", 3, None, "", "Solvent"),
    ]
    df = spark.createDataFrame(rows, INGREDIENT_SEED)
    path = run_folder(spark, "seed-csv")
    df.write.option("header", True).option("escape", '"').csv(path)
    back = read_csv(spark, path, INGREDIENT_SEED)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(
        [tuple(None if v == "" else v for v in r) for r in rows], key=repr
    )


def _csv_file(spark, text: str) -> str:
    path = run_folder(spark, "csv-text")
    os.makedirs(path)
    with open(os.path.join(path, "table.csv"), "w", encoding="utf-8", newline="") as out:
        out.write(text)
    return path


CSV_SCHEMA = StructType([StructField("name", StringType()), StructField("n", LongType()), StructField("price", DoubleType())])


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_columns_come_by_name_and_texts_stay(spark, line_end):
    # Made-up texts with everything that a field may hold.
    texts = ['Balm, "Rich"', " padded ", "a\\b", 'back\\"slash', "é\r\nü\n\n", "'", " "]
    lines = ["price,extra,name,n"] + [f'1.5,x,"{t.replace(chr(34), chr(34) * 2)}",{i}' for i, t in enumerate(texts)] + [',,"",', "2e1,,plain,-7"]
    rows = read_csv(spark, _csv_file(spark, line_end.join(lines) + line_end), CSV_SCHEMA).collect()
    assert [tuple(r) for r in rows] == [(t, i, 1.5) for i, t in enumerate(texts)] + [(None, None, None), ("plain", -7, 20.0)]


@pytest.mark.parametrize("value", ["x", "1.0", " 1", "1d", "99999999999999999999"])
def test_csv_value_of_the_wrong_type_fails(spark, value):
    with pytest.raises(Exception, match="column n: not a bigint"):
        read_csv(spark, _csv_file(spark, f"name,n,price\na,{value},1\n"), CSV_SCHEMA).collect()


def test_csv_missing_column_fails(spark):
    with pytest.raises(SchemaMismatch, match="price"):
        read_csv(spark, _csv_file(spark, "name,n\na,1\n"), CSV_SCHEMA)


def test_anchor_report_files(spark, small_dir):
    from glowcast.plans.ingest import run_anchor_benchmark

    folder = run_folder(spark, "anchor-report")
    scores = run_anchor_benchmark(read_table(spark, small_dir, "interest_landing"), folder).collect()
    metrics = spark.read.option("header", True).csv(os.path.join(folder, "chunk_metrics"))
    written = spark.read.option("header", True).csv(os.path.join(folder, "scores"))
    keywords = spark.read.text(os.path.join(folder, "probe_keywords"))
    assert written.count() == len(scores) and "score" in written.columns
    assert metrics.columns[:2] == ["anchor", "chunk"] and metrics.count() > 0
    landed = read_table(spark, small_dir, "interest_landing")
    assert keywords.count() == landed.where("lower(trim(is_anchor)) NOT IN ('true', '1')").select(
        "search_keyword").distinct().count()
