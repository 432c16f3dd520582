"""Laws of the text rules over generated strings, checked in one Spark batch per example."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from glowcast.functions.text import normalize_keyword, squash_key
from test_text_rules import normalize_keyword as plain_normalize

ALPHABET = st.sampled_from(
    list("abcXYZ019 .,'\"-*:]([)+%&é™ﬁ") + ["\t", "\n", " ", "’", "　", "Ö", "ß"]
)
TEXTS = st.lists(st.text(ALPHABET, max_size=24), min_size=30, max_size=60)


def plain_squash(text: str) -> str:
    return re.sub(r"""[\s."'\]*:\-,]""", "", text).lower()


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(TEXTS)
def test_squash_key_laws(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", squash_key("t").alias("k")).select(
        "t", "k", squash_key("k").alias("kk")
    ).collect()
    for r in rows:
        assert r.k == plain_squash(r.t)
        assert r.kk == r.k


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(TEXTS)
def test_keyword_normalization_laws(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", normalize_keyword(F.col("t")).alias("n")).select(
        "t", "n", normalize_keyword(F.col("n")).alias("nn")
    ).collect()
    for r in rows:
        assert r.n == plain_normalize(r.t)
        assert r.nn == r.n
        assert re.fullmatch(r"(?:[a-z0-9+]+(?: [a-z0-9+]+)*)?", r.n)


def test_half_counts_sum_to_total(spark, small_dir):
    from glowcast.plans import reviews

    stab = reviews.review_stability(spark, small_dir)
    assert stab.where("first_half_reviews + second_half_reviews != total_reviews").count() == 0


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    from glowcast.operators.anchors import product_probe_sample
    from glowcast.plans import ingest, reviews
    from glowcast.sources.tables import read_table

    jobs = [
        lambda: reviews.stability_rank(spark, small_dir, min_reviews=30),
        lambda: reviews.sample_reviews(spark, small_dir),
        lambda: product_probe_sample(read_table(spark, small_dir, "products"), n=6, min_reviews=50),
        lambda: ingest.plan_fetch_batches(spark, small_dir),
    ]
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for partitions in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append([sorted(map(tuple, job().collect()), key=repr) for job in jobs])
        assert all(results[0])
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
