"""Language model, quality classifier and source mix on texts made up for the test."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from glowcast.llm import classifier, language_model, mixing
from glowcast.llm.scratch import stored


def test_base_scores_equal_plain_counts(spark):
    rows = [(1, "a b a", True), (2, "A c", True), (3, "a zebra", False), (4, None, False), (5, "", None)]
    tokens = {i: [*(t or "").lower().split(), None] for i, t, _ in rows}
    counts = Counter(w for i, _, train in rows if train for w in tokens[i])
    total, distinct = sum(counts.values()), len(counts)
    docs = spark.createDataFrame(rows, "doc_id long, text string, train boolean")
    got = {r.doc_id: r for r in language_model.scored(docs).collect()}
    for i, words in tokens.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert got[i].base_score == pytest.approx(base)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
    assert language_model.scored(docs.limit(0)).count() == 0


def test_classifier_ranks_held_out_texts(spark):
    draw = random.Random(5)
    words = lambda: ["".join(draw.choice("abcdefgh") for _ in range(draw.randrange(2, 9))) for _ in range(80)]
    rows = [(i, " ".join(words()) + "." if i % 2 else " ## ".join(words()).upper()) for i in range(400)] + [(None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = classifier.fit(docs.where("doc_id < 300"), docs.where("doc_id < 150 and doc_id % 2 = 1").select("doc_id"))
    scores = {r.doc_id: r.score for r in classifier.scored(docs, model).collect()}
    assert min(scores[i] for i in range(301, 400, 2)) > max(scores[i] for i in range(300, 400, 2))
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == 401


def test_mix_keeps_every_document_within_the_limit(spark):
    rows = [(i, "big" if i < 300 else "small" if i < 330 else None, 10) for i in range(340)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n long")
    uses = mixing.mixed(docs, F.col("n"), max_passes=2.0).groupBy("source", "doc_id").count().collect()
    assert {r.doc_id for r in uses} == set(range(340))
    assert {r["count"] for r in uses if r.source == "big"} == {1}
    assert max(r["count"] for r in uses) <= 2
    assert mixing.mixed(docs.limit(0), F.col("n")).count() == 0


def test_prior_rests_on_every_unlabelled_text(spark):
    """Made-up texts: the fit may use 40 trusted ones, yet the prior follows the share of good texts among all."""
    draw = random.Random(4)
    good = lambda: " ".join("".join(draw.choices("abcdefgh", k=draw.randrange(2, 9))) for _ in range(60))
    bad = lambda: " ".join("#%d!" % draw.randrange(99) for _ in range(60))
    priors = []
    for share in (0.3, 0.8):
        docs = spark.createDataFrame([(i, good() if i < 1000 * share else bad()) for i in range(1000)], "doc_id long, text string")
        priors.append(classifier.fit(docs, docs.where("doc_id < 200").select("doc_id"), sample=40).prior)
    assert abs(priors[0] - 0.3) < 0.1 and abs(priors[1] - 0.8) < 0.1


def test_sums_cover_every_stored_text(spark):
    texts = [f"text {i} of many" for i in range(50)] + ["", None]
    rows = classifier._all_features(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    plain = classifier.features(pa.array(texts)).astype(np.float16).astype(np.float64).sum(axis=0)
    np.testing.assert_allclose(classifier._total(rows, lambda x: x.sum(axis=0)), [*plain, 52], rtol=1e-4)


def test_blocks_of_text_are_read_one_at_a_time(spark, monkeypatch):
    tables = {}

    def kept(df, label, **options):
        tables[label] = stored(df, label, **options)
        return tables[label]

    monkeypatch.setattr(language_model, "BLOCK_BYTES", 1)
    monkeypatch.setattr(language_model, "stored", kept)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    try:
        docs = spark.range(5, numPartitions=1).select(F.col("id").alias("doc_id"), F.lit("one two").alias("text"), F.lit(True).alias("train"))
        assert language_model.scored(docs).count() == 5
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    files = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in tables["blocks"].inputFiles()]
    assert [f.row_group(i).num_rows for f in files for i in range(f.num_row_groups)] == [1] * 5
