"""Prepare a document corpus for training: clean, deduplicate, mix and pack.

``run`` applies the stages in order to the ``documents`` table of a folder. Each
stage's result is written as Parquet and read again, so a lost executor or a
failed stage repeats only that stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glowcast.llm import jaccard_join, mixing, packing, quality_rules, queries, repeated_passages
from glowcast.llm.scratch import stored


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    weights = quality_rules.fit_weights(docs, queries.trusted_documents(spark, data_dir))
    return quality_rules.judged(docs, weights).where("kept").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and once only; documents without an id stay."""
    groups = jaccard_join.similar_documents(docs, n=5, share=(80, 100))
    first = groups.where("doc_id = component_id or doc_id is null").select(F.col("doc_id").alias("_first")).distinct()
    kept = docs.join(first, F.col("doc_id").eqNullSafe(F.col("_first")), "left_semi")
    return kept.withColumn("_same", F.xxhash64("text")).dropDuplicates(["doc_id", "_same"]).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 200 bytes or more that occur more than once; documents left without text go."""
    left = repeated_passages.without_repeats(docs, length=200)
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.try_validate_utf8(F.col("kept").cast("string")))
    text = F.coalesce(text, F.make_valid_utf8(F.col("kept").cast("string")))
    return left.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).where(F.trim("text") != "").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat small sources up to twice, so that large ones do not drown them; every document stays. ``mix`` tells its uses apart."""
    return mixing.mixed(docs, queries.word_count(), max_passes=2.0)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 token ids, the uses of one document apart."""
    return packing.packed(docs, queries.tokenizer_file("word_bpe_49k.json"), end=1, length=2048, use=F.col("mix.pass_no"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good_text),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = queries.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
