"""Stages of the corpus pipeline together, on texts made up for the test."""

from collections import Counter

import corpus_pipeline


def test_uses_of_a_document_lie_in_different_sequences(spark, tokenizer_dir):
    rows = [(i, f"text {i} of " + "some words " * 20, "big" if i < 600 else "small") for i in range(660)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    pieces = corpus_pipeline.pack_sequences(spark, mixed, "").collect()
    assert Counter(Counter(p.doc_id for p in pieces if p.start == 0).values()) == {1: 600, 2: 60}
    assert max(Counter((p.doc_id, p.sequence_id) for p in pieces).values()) == 1
