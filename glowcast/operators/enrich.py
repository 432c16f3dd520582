"""Batch enrichment with a language model the user supplies.

A model is any picklable callable ``model(prompt: str) -> str``. Calls run
on executors through ``mapInPandas`` over a bounded number of partitions
(which caps concurrent calls), and results are written once before
anything reads them, so a later action never calls the model again.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from glowcast.session import run_folder
from glowcast.sources.files import file_system

Model = Callable[[str], str]

KEYWORD_INSTRUCTIONS = """You suggest how shoppers search for skincare products.

For every product below, answer with:
- hero_words: one or two distinctive words of the product or its line
- product_type: one short term for what it is (serum, cleanser, toner, mask, oil, ...), if clear
- candidates: two or three lower-case search phrases, best first

Rules for candidates:
- write what a shopper types, not the full catalog title
- at most five words after the brand, and the brand only once
- leave out sizes, percentages and marketing words
- always keep the product-type noun
- keep the word "mini" for mini products, right after the brand

Examples:
[{"product_id": "X1", "brand_name": "Acme", "product_name": "Green Tea Cloud Cream with Peptides"}]
-> {"product_id": "X1", "hero_words": ["green tea"], "product_type": "moisturizer",
    "candidates": ["acme green tea cream", "acme green tea moisturizer"]}
[{"product_id": "X2", "brand_name": "Acme", "product_name": "Mini Oat Cleanser (2 oz)"}]
-> {"product_id": "X2", "hero_words": ["oat"], "product_type": "cleanser",
    "candidates": ["acme mini oat cleanser", "acme mini cleanser"]}

Products:
"""

KEYWORD_REPLY_FORMAT = """

Reply with JSON only, shaped as {"products": [{"product_id": "...", "hero_words": ["..."], "product_type": "...", "candidates": ["..."]}]}."""

SUMMARY_INSTRUCTIONS = """Summarize what customers praise and what they complain about for this skincare product,
in one or two specific sentences grounded in the reviews below. Do not invent claims.

Product: {product}
Brand: {brand}

Reviews:
{digest}"""


def pending_summaries(
    stats: DataFrame,
    existing: DataFrame | None,
    max_products: int | None = None,
    product_id: str | None = None,
    full_refresh: bool = False,
) -> DataFrame:
    """Products still to summarize, most reviewed first.

    The limit applies before already-summarized products are removed; a
    named product ignores both.
    """
    if product_id is not None:
        return stats.where(F.col("product_id") == F.lit(product_id))
    order = [F.col("total_review_count").desc(), F.col("product_id").asc()]
    chosen = stats.orderBy(*order).limit(max_products) if max_products is not None else stats
    if existing is not None and not full_refresh:
        chosen = chosen.join(existing.select("product_id").distinct(), "product_id", "left_anti")
    return chosen


def stale_summaries(summaries: DataFrame, stats: DataFrame, min_growth: float = 0.05) -> DataFrame:
    """Summarized products whose texted reviews grew by ``min_growth`` or more since the summary.

    The latest summary row of each product is compared with the current
    review statistics; a summary of zero reviews is stale once any review
    with text exists. Most new reviews first.
    """
    latest = summaries.groupBy("product_id").agg(
        F.max_by(F.struct("summarized_at", "total_review_count"), F.col("summarized_at")).alias("s")
    )
    joined = latest.join(stats.select("product_id", "total_review_count"), "product_id")
    then, now = F.coalesce(F.col("s.total_review_count"), F.lit(0)), F.col("total_review_count")
    grown = now >= then * F.lit(1.0 + min_growth)
    return joined.where(grown & (now > then)).select(
        "product_id",
        F.col("s.summarized_at").alias("summarized_at"),
        then.alias("summary_review_count"),
        now.alias("current_review_count"),
        (now - then).alias("new_reviews"),
        F.round(F.try_divide(now.cast("double"), then.cast("double")), 4).alias("growth_ratio"),
    ).orderBy(F.desc("new_reviews"), "product_id")


def keyword_prompts(cohort: DataFrame, batch_size: int = 40) -> DataFrame:
    """One prompt per consecutive batch of ``batch_size`` cohort products in rank order."""
    batched = cohort.withColumn(
        "batch_no", (F.floor((F.col("review_count_rank") - 1) / batch_size) + 1).cast("long")
    )
    grouped = batched.groupBy("batch_no").agg(
        F.sort_array(
            F.collect_list(F.struct("review_count_rank", "product_id", "brand_name", "product_name"))
        ).alias("_items")
    )
    payload = F.to_json(
        F.transform("_items", lambda x: F.struct(x["product_id"], x["brand_name"], x["product_name"])),
        {"ignoreNullFields": "false"},
    )
    return grouped.select(
        "batch_no",
        F.transform("_items", lambda x: x["product_id"]).alias("product_ids"),
        F.concat(F.lit(KEYWORD_INSTRUCTIONS), payload, F.lit(KEYWORD_REPLY_FORMAT)).alias("prompt"),
    )


REPLY_SCHEMA = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("model_name", StringType()),
        StructField("reply", StringType()),
        StructField("error", StringType()),
    ]
)


def _call_each(model: Model, model_name: str, key: str, prompt: str) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            replies, errors = [], []
            for text in frame[prompt]:
                try:
                    replies.append(model(text))
                    errors.append(None)
                except Exception as exc:
                    replies.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame(
                {
                    "batch_id": frame[key].astype("int64"),
                    "model_name": model_name,
                    "reply": replies,
                    "error": errors,
                }
            )

    return run


def suggest_keywords(prompts: DataFrame, model: Model, model_name: str, partitions: int = 4) -> DataFrame:
    """One model reply per prompt batch; a failed call keeps its error, not the run."""
    calls = prompts.select("batch_no", "prompt").repartition(partitions, "batch_no")
    return calls.mapInPandas(_call_each(model, model_name, "batch_no", "prompt"), REPLY_SCHEMA).withColumn(
        "requested_at", F.current_timestamp()
    )


def summary_prompt() -> Column:
    return F.format_string(
        SUMMARY_INSTRUCTIONS.replace("{product}", "%s").replace("{brand}", "%s").replace("{digest}", "%s"),
        F.col("product_name"),
        F.coalesce(F.col("brand_name"), F.lit("")),
        F.col("digest"),
    )


SUMMARY_CALL_SCHEMA = StructType(
    [
        StructField("product_id", StringType()),
        StructField("product_name", StringType()),
        StructField("brand_name", StringType()),
        StructField("total_review_count", LongType()),
        StructField("avg_rating", DoubleType()),
        StructField("review_sample_size", LongType()),
        StructField("summary", StringType()),
        StructField("error", StringType()),
    ]
)


def ask_once(replies: str, key: str, model: Model, prompt: str) -> tuple[str | None, str | None]:
    """The model's reply and the error of a failed call, asking for each ``key`` at most once.

    A mark in the folder ``replies`` comes before the call and the answer after it. A repeated
    task finds both: it takes over the answer, and where a task died during the call it
    doesn't ask again, but reports that as an error.
    """
    files, folder = file_system(replies)
    name = f"{folder}/{hashlib.sha256(key.encode()).hexdigest()}"
    files.create_dir(folder, recursive=True)
    answered, asked = (info.type == FileType.File for info in files.get_file_info([f"{name}.json", f"{name}.asked"]))
    if answered:
        with files.open_input_stream(f"{name}.json") as source:
            return tuple(json.loads(source.read()))
    if asked:
        return None, "the task that asked ended before the answer was saved"
    files.open_output_stream(f"{name}.asked").close()
    try:
        answer = (str(model(prompt)).strip(), None)
    except Exception as exc:
        answer = (None, f"{type(exc).__name__}: {exc}")
    with files.open_output_stream(f"{name}.part") as target:
        target.write(json.dumps(answer).encode())
    files.move(f"{name}.part", f"{name}.json")
    return answer


def summarize_reviews(
    pending: DataFrame, digests: DataFrame, model: Model, model_name: str, partitions: int = 4, replies: str | None = None
) -> DataFrame:
    """Summaries of pending products; failed calls are left out so a later run retries them.

    Every column a summary row needs travels through the model call, so the
    result is complete without joining back to (and re-reading) the inputs.
    ``replies`` is a new folder that all executors reach, where replies are saved as they
    arrive: with it, no product is asked about twice, however often tasks are repeated.
    """
    keep = ["product_id", "product_name", "brand_name", "total_review_count", "avg_rating", "review_sample_size"]
    work = pending.join(digests, "product_id").select(*keep, summary_prompt().alias("_prompt"))
    replies = replies or run_folder(pending.sparkSession, "replies")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            answers = [ask_once(replies, key, model, prompt) for key, prompt in zip(frame["product_id"], frame["_prompt"], strict=True)]
            result = frame[keep].copy()
            result["summary"] = [reply for reply, _ in answers]
            result["error"] = [error for _, error in answers]
            yield result

    calls = work.repartition(partitions, "product_id").mapInPandas(run, SUMMARY_CALL_SCHEMA)
    return calls.where(F.col("error").isNull() & F.col("summary").isNotNull()).select(
        *keep,
        "summary",
        F.lit(model_name).alias("model_name"),
        F.current_timestamp().alias("summarized_at"),
    )
