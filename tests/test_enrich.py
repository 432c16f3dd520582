"""Model-backed jobs call the model once per item, skip failures, and never re-ask finished work."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from glowcast.operators import enrich as enr
from glowcast.operators import reviews as rev
from glowcast.plans import reviews as summaries
from glowcast.session import run_folder
from glowcast.sources.sinks import append_summaries, write_table
from glowcast.sources.tables import read_table
from glowcast.sources.versions import read_stored


class LoggingModel:
    """A made-up model for the test: logs each prompt's product line, fails on one product."""

    def __init__(self, log_path: str, fail_on: str | None = None):
        self.log_path = log_path
        self.fail_on = fail_on

    def __call__(self, prompt: str) -> str:
        product = next(line for line in prompt.splitlines() if line.startswith("Product: "))
        with open(self.log_path, "a", encoding="utf-8") as log:
            log.write(product + "\n")
        if self.fail_on and self.fail_on in prompt:
            raise RuntimeError("model unavailable")
        return "  Customers like the texture; some mention irritation.  "


# The made-up model is shipped to Python workers by value, since they cannot import this module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _calls(path: str) -> list[str]:
    if not os.path.exists(path):
        return []
    with open(path, encoding="utf-8") as log:
        return log.read().splitlines()


def test_summaries_call_once_skip_failures_and_resume(spark, small_dir):
    reviews, products = read_table(spark, small_dir, "reviews"), read_table(spark, small_dir, "products")
    stats = rev.text_review_stats(reviews, products)
    digests = rev.review_digests(rev.sample_reviews(reviews, products))
    pending = enr.pending_summaries(stats, None, max_products=5)
    names = {r.product_id: r.product_name for r in pending.collect()}
    failing = sorted(names)[0]
    log = os.path.join(tempfile.mkdtemp(prefix="model-log-"), "calls.txt")
    table = run_folder(spark, "summaries")

    model = LoggingModel(log, fail_on=f"Product: {names[failing]}\n")
    rows = write_table(enr.summarize_reviews(pending, digests, model, "made-up-1"), run_folder(spark, "new"))
    stored = append_summaries(rows, table)
    assert len(_calls(log)) == len(names)
    assert {r.product_id for r in stored.collect()} == set(names) - {failing}
    assert stored.where(F.col("summary") != F.trim("summary")).count() == 0

    again = enr.pending_summaries(stats, read_stored(spark, table), max_products=5)
    retry = write_table(enr.summarize_reviews(again, digests, LoggingModel(log), "made-up-1"), run_folder(spark, "new"))
    assert [r.product_id for r in retry.collect()] == [failing]
    assert len(_calls(log)) == len(names) + 1


def test_repeated_task_asks_for_no_product_twice(spark, small_dir, tmp_path):
    """A made-up model that ends its task at the third product, as a lost executor would."""
    reviews, products = read_table(spark, small_dir, "reviews"), read_table(spark, small_dir, "products")
    pending = enr.pending_summaries(rev.text_review_stats(reviews, products), None, max_products=6)
    digests = rev.review_digests(rev.sample_reviews(reviews, products))
    log, replies = str(tmp_path / "calls"), run_folder(spark, "replies")

    def dying(prompt: str) -> str:
        answer = LoggingModel(log)(prompt)
        if len(_calls(log)) == 3:
            raise SystemExit("made to end")
        return answer

    with pytest.raises(Exception, match="made to end"):
        enr.summarize_reviews(pending, digests, dying, "made-up-1", partitions=1, replies=replies).collect()
    again = enr.summarize_reviews(pending, digests, LoggingModel(log), "made-up-1", partitions=1, replies=replies)
    assert len(again.collect()) == 5
    assert len(_calls(log)) == len(set(_calls(log))) == 6


def test_keyword_prompts_cover_each_product_once(spark):
    cohort = spark.createDataFrame(
        [(f"P{i}", f"Brand {i}", f"Title {i}", i) for i in range(1, 86)],
        "product_id string, brand_name string, product_name string, review_count_rank int",
    )
    prompts = enr.keyword_prompts(cohort, batch_size=40).orderBy("batch_no").collect()
    assert [p.batch_no for p in prompts] == [1, 2, 3]
    assert [len(p.product_ids) for p in prompts] == [40, 40, 5]
    assert prompts[0].product_ids[:2] == ["P1", "P2"]
    assert '"product_id":"P41","brand_name":"Brand 41","product_name":"Title 41"' in prompts[1].prompt


def test_keyword_suggestions_keep_failed_calls_as_errors(spark):
    prompts = spark.createDataFrame([(1, "a"), (2, "b")], "batch_no long, prompt string")

    def model(prompt: str) -> str:
        if prompt == "b":
            raise ValueError("bad batch")
        return '{"products": []}'

    rows = {r.batch_id: r for r in enr.suggest_keywords(prompts, model, "made-up-1").collect()}
    assert rows[1].reply == '{"products": []}' and rows[1].error is None
    assert rows[2].reply is None and "bad batch" in rows[2].error


def test_summary_job_asks_again_only_for_failed_products(spark, small_dir, tmp_path):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    table, log = run_folder(spark, "job-summaries"), str(tmp_path / "prompts")
    failing = summaries.text_review_stats(spark, small_dir).orderBy("product_id").first()
    first = summaries.summarize_product_reviews(spark, small_dir, LoggingModel(log, failing.product_name), "made-up", table)
    done = {r.product_id for r in first.collect()}
    assert done and failing.product_id not in done
    second = summaries.summarize_product_reviews(spark, small_dir, LoggingModel(log), "made-up", table)
    new = {r.product_id for r in second.collect()}
    assert failing.product_id in new and not new & done
    assert read_stored(spark, table).count() == len(done) + len(new)
