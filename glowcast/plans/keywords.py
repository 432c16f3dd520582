"""Keyword jobs: title rules, model replies, candidates, probe scores and winners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glowcast.functions.text import fallback_keyword, keyword_text, fold_accents, probe_keyword
from glowcast.operators import anchors as anc
from glowcast.operators import enrich as enr
from glowcast.operators import keywords as kw
from glowcast.operators import staging as stg
from glowcast.plans.models import Models
from glowcast.session import run_folder
from glowcast.sources.sinks import write_table
from glowcast.sources.tables import RawTables


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return RawTables(spark, data_dir).products


def normalize_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comparable brand names: accents folded, white space trimmed and collapsed, lower case."""
    return kw.normalize_brands(_catalog(spark, data_dir))


def clean_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned lower-case titles for keyword rules, without sizes, marketing words and trailing phrases."""
    return kw.clean_titles(_catalog(spark, data_dir))


def normalize_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product title in keyword form: folded, lower case, symbols to spaces, '+' kept."""
    return kw.normalize_keywords(_catalog(spark, data_dir))


def classify_product_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product type per product from the first matching title rule, else NULL."""
    return kw.classify_product_types(_catalog(spark, data_dir))


def extract_hero_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first two distinctive words of each cleaned title."""
    return kw.extract_hero_words(_catalog(spark, data_dir))


def rule_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to three rule-built keyword candidates per product from brand, hero words and type."""
    return kw.rule_candidates(_catalog(spark, data_dir))


def enforce_keyword_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored candidates with the mini and product-type-noun rules applied."""
    t = RawTables(spark, data_dir)
    return kw.enforce_keyword_rules(t.keyword_candidates, t.products)


def fallback_keywords(spark: SparkSession, data_dir: str, words: int = 5) -> DataFrame:
    """Fallback keyword per Skincare product from brand and first title words."""
    products = stg.stage_products(_catalog(spark, data_dir))
    return products.select(
        "product_id", fallback_keyword(F.col("brand_name"), F.col("product_name"), words).alias("legacy_search_keyword")
    )


def fallback_keyword_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probe form of the fallback keyword and that form normalized."""
    products = stg.stage_products(_catalog(spark, data_dir))
    probe = products.select("product_id", probe_keyword(F.col("brand_name"), F.col("product_name")).alias("probe_keyword"))
    return probe.select("product_id", "probe_keyword", keyword_text(fold_accents(F.col("probe_keyword"))).alias("normalized_keyword"))


def parse_keyword_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per product from the model replies, the last answer winning."""
    parsed, _ = kw.parse_keyword_replies(RawTables(spark, data_dir).keyword_replies)
    return parsed


def quarantined_keyword_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replies that are not a JSON object with a products list, with their batch_id."""
    _, quarantine = kw.parse_keyword_replies(RawTables(spark, data_dir).keyword_replies)
    return quarantine


def merge_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model and rule keyword candidates merged per product, first occurrence winning, at most three."""
    t = RawTables(spark, data_dir)
    parsed, _ = kw.parse_keyword_replies(t.keyword_replies)
    return kw.merge_candidates(parsed, stg.stage_products(t.products))


def build_keyword_candidates(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Candidates for the pilot cohort from model replies and title rules, written to ``target``."""
    m = Models(spark, data_dir)
    parsed, _ = kw.parse_keyword_replies(m.raw.keyword_replies)
    cohort = m.cohort.select("product_id", "product_name", "brand_name", "review_count_rank")
    return write_table(kw.keyword_candidates(cohort, parsed), target)


def generate_keyword_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole candidate job for the pilot cohort, written as the candidates table."""
    return build_keyword_candidates(spark, data_dir, run_folder(spark, "keyword_candidates"))


def keyword_prompts(spark: SparkSession, data_dir: str, batch_size: int = 40) -> DataFrame:
    """One model prompt per batch of pilot products."""
    return enr.keyword_prompts(Models(spark, data_dir).cohort, batch_size)


def stage_keyword_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generated keyword candidates with typed columns, nothing dropped."""
    return stg.stage_keyword_candidates(RawTables(spark, data_dir).keyword_candidates)


def stage_keyword_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen keywords with a flag for whether probing found any search signal."""
    return stg.stage_keyword_winners(RawTables(spark, data_dir).keyword_winners)


def candidates_for_top_products(spark: SparkSession, data_dir: str, n: int | None = None) -> DataFrame:
    """Every candidate row of the ``n`` best-ranked products (all products by default)."""
    return kw.candidates_for_top_products(RawTables(spark, data_dir).keyword_candidates, n)


def probe_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probed weekly-interest scores of each product's first three keyword candidates."""
    t = RawTables(spark, data_dir)
    return kw.probe_scores(t.keyword_candidates, t.product_interest)


def build_keyword_winners(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Probe job: pick one keyword per product and replace the winners table at ``target``.

    An empty result leaves an existing table untouched.
    """
    t = RawTables(spark, data_dir)
    scores = kw.probe_scores(t.keyword_candidates, t.product_interest)
    return write_table(kw.pick_keyword_winner(t.keyword_candidates, scores), target)


def pick_keyword_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole probe job: the best-scoring keyword per product, written as the winners table."""
    return build_keyword_winners(spark, data_dir, run_folder(spark, "keyword_winners"))


def first_keyword_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """No-probe mode: each product's first-ranked candidate wins, probe metrics left empty."""
    return kw.first_keyword_winner(RawTables(spark, data_dir).keyword_candidates)


def product_probe_sample(spark: SparkSession, data_dir: str, n: int = 16, seed: int = 42) -> DataFrame:
    """Probe keywords of heavily reviewed Skincare products: the top half plus a seeded draw."""
    return anc.product_probe_sample(_catalog(spark, data_dir), n=n, seed=seed)


# Reference SQL (DuckDB dialect, raw tables registered as views by name) that
# states what the keyword jobs return; tests compare the jobs with it.

STAGE_KEYWORD_CANDIDATES_SQL = """
SELECT product_id, product_name, brand_name, review_count_rank, candidate_rank, search_keyword, source,
       hero_words, product_type, CAST(generated_at AS TIMESTAMP) AS generated_at
FROM keyword_candidates
"""

STAGE_KEYWORD_WINNERS_SQL = """
SELECT product_id, product_name, brand_name, review_count_rank, search_keyword, hero_words, product_type,
       candidate_rank, candidate_source, probe_avg_interest, probe_max_interest, probe_nonzero_weeks,
       probe_total_weeks, CAST(probed_at AS TIMESTAMP) AS probed_at,
       probe_avg_interest > 0 AS has_probe_signal
FROM keyword_winners
"""

CANDIDATES_FOR_TOP_PRODUCTS_SQL = "SELECT * FROM keyword_candidates"

PROBE_SCORES_SQL = """
WITH c AS (
  SELECT * FROM keyword_candidates
  QUALIFY generated_at = max(generated_at) OVER (PARTITION BY product_id)
),
p AS (
  SELECT product_id, search_keyword, avg(search_interest) AS a, max(search_interest) AS m,
         count(*) FILTER (WHERE search_interest > 0) AS nz, count(search_interest) AS t
  FROM product_interest WHERE product_id IS NOT NULL GROUP BY 1, 2
)
SELECT c.product_id, c.candidate_rank, c.search_keyword,
       coalesce(p.a, 0.0) AS probe_avg_interest,
       coalesce(CAST(p.m AS DOUBLE), 0.0) AS probe_max_interest,
       CAST(coalesce(p.nz, 0) AS BIGINT) AS probe_nonzero_weeks,
       CAST(coalesce(p.t, 0) AS BIGINT) AS probe_total_weeks
FROM c LEFT JOIN p ON c.product_id = p.product_id AND c.search_keyword = p.search_keyword
WHERE c.candidate_rank <= 3
"""
