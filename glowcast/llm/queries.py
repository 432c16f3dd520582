"""Corpus jobs over a folder of tables, each with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glowcast.llm import classifier, filter_audit, jaccard_join, language_model, mixing, packing, quality_rules, repeated_passages, token_frames, top_k, url_rules, web_archive
from glowcast.llm.url_rules import ALLOW, BLOCK, Rule


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near copies: three-word shingles, Jaccard similarity of 0.9 or more."""
    return jaccard_join.similar_documents(table(spark, data_dir, "documents"), n=3, share=(90, 100))


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the documents that reviewers marked as good."""
    return table(spark, data_dir, "labels").where("quality = 1").select("doc_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of each document and whether the quality rules keep it."""
    docs = table(spark, data_dir, "documents")
    weights = quality_rules.fit_weights(docs, trusted_documents(spark, data_dir))
    columns = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "llr")
    return quality_rules.judged(docs, weights).select(*columns)


def word_count(text: str = "text") -> Column:
    return F.size(F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != ""))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every use of every document in a mix that repeats small sources up to twice."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", word_count().alias("n_words"))
    return mixing.mixed(docs, F.col("n_words"), max_passes=2.0).select("doc_id", "source", "n_words", "mix.*")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best inner products of every fiftieth vector among all others."""
    vectors = table(spark, data_dir, "embeddings")
    return top_k.top_inner_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's token ids lie in the tokenized corpus, as read back from its files."""
    manifest = token_frames.write_frames(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), end=0)
    return token_frames.read_frames(manifest)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive record of each page, found again by its URL."""
    pages = table(spark, data_dir, "pages")
    directory = web_archive.write_index(web_archive.write_archive(pages))
    return web_archive.find_captures(directory, pages.select("url"))


def id_remainder(name: str = "doc_id") -> Column:
    """The checksum of an id written as text, modulo 5; a null id counts as an empty text."""
    return F.crc32(F.coalesce(F.col(name).cast("string"), F.lit("")).cast("binary")) % 5


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of each document under a word model that has not seen a fifth of them."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", (id_remainder() != 1).alias("train"))
    scores = language_model.scored(docs)
    return scores.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned without a fifth of the labels."""
    docs = table(spark, data_dir, "documents")
    seen = id_remainder() != 0
    model = classifier.fit(docs.where(seen), trusted_documents(spark, data_dir).where(seen))
    held_out, predicted = id_remainder() == 0, (F.col("score") >= 0.3).cast("int")
    return classifier.scored(docs, model).select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 token ids."""
    return packing.packed(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end=1, length=2048)


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages of 200 bytes that the corpus repeats."""
    left = repeated_passages.without_repeats(table(spark, data_dir, "documents").select("doc_id", "text"), length=200)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five text filters removes from each source, in every order of applying them."""
    judged = filter_audit.judged(table(spark, data_dir, "documents"))
    return filter_audit.interactions(filter_audit.with_labels(judged, table(spark, data_dir, "labels")))


#: Sites to take or leave, and words of spam hosts.
URL_RULES = [
    Rule(ALLOW, "com/"),
    Rule(BLOCK, "example.com/en/"),
    Rule(ALLOW, "www.example.com/en/"),
    Rule(BLOCK, "net/es/"),
    Rule(BLOCK, "net/fr/"),
    Rule(BLOCK, "^casino^"),
    Rule(BLOCK, "^pills^"),
    Rule(BLOCK, "^spam^"),
]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL may be used, and the site rule that says so; other URLs may be used unless they hold a word of spam hosts."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    return url_rules.judged(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "word_rule")
