"""Search-keyword work over whole product tables.

Title cleaning, product types, hero words, rule candidates, the model/rule
merge and the mini and type-noun rules are column and array expressions,
so a whole catalog is processed inside Spark. Only the accent fold enters
a Python worker (one Arrow-batched UDF per text column).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glowcast.functions.text import (
    clean_title_folded,
    fold_accents,
    fold_accents_array,
    keyword_text,
    normalize_brand,
    normalize_keyword,
    product_type,
)
from glowcast.functions.vocabulary import PHRASE_LEADS, STOPWORDS


def _words(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def _tokens(text: Column) -> Column:
    return F.filter(F.split(text, " "), lambda t: t != "")


def title_features(df: DataFrame, title: str = "product_name", brand: str = "brand_name") -> DataFrame:
    """Add ``clean_title``, ``rule_type``, ``rule_hero_words`` and ``brand_normalized``."""
    with_clean = df.withColumns(
        {
            "clean_title": clean_title_folded(fold_accents(F.col(title))),
            "brand_normalized": normalize_brand(F.col(brand)),
        }
    )
    return with_clean.withColumn("rule_type", product_type(F.col("clean_title"))).withColumn(
        "rule_hero_words", hero_words(F.col("clean_title"), F.col("rule_type"))
    )


def hero_words(clean: Column, type_label: Column) -> Column:
    """First two distinctive title words; a leading phrase word joins the next.

    Tokens that are stopwords, words of the type label, or all digits are
    skipped. Unlike ``array_except``, the filter keeps repeated words.
    """
    stop = _words(STOPWORDS)
    type_tokens = F.split(F.coalesce(type_label, F.lit("")), " ")
    toks = F.filter(
        F.split(clean, " "),
        lambda t: (t != "")
        & ~F.array_contains(stop, t)
        & ~F.array_contains(type_tokens, t)
        & ~t.rlike("^[0-9]+$"),
    )
    lead = (F.size(toks) >= 2) & F.array_contains(_words(PHRASE_LEADS), F.get(toks, 0))
    phrase = F.concat(F.array(F.concat_ws(" ", F.get(toks, 0), F.get(toks, 1))), F.slice(toks, 3, 1))
    return F.when(lead, phrase).otherwise(F.slice(toks, 1, 2))


def rule_candidate_array(brand_norm: Column, heroes: Column, type_label: Column, limit: int = 3) -> Column:
    """Up to ``limit`` rule keywords: brand + hero 1 + type; brand + both heroes + type;
    brand + heroes; brand + type. Normalized and deduplicated, the first ones kept."""
    b = F.coalesce(brand_norm, F.lit(""))
    has_type = type_label.isNotNull() & (type_label != "")
    h1 = F.get(heroes, 0)
    both = F.array_join(heroes, " ")
    parts = F.array(
        F.when((F.size(heroes) >= 1) & has_type, keyword_text(F.concat_ws(" ", b, h1, type_label))),
        F.when((F.size(heroes) >= 2) & has_type, keyword_text(F.concat_ws(" ", b, both, type_label))),
        F.when(F.size(heroes) >= 1, keyword_text(F.concat_ws(" ", b, both))),
        F.when(has_type, keyword_text(F.concat_ws(" ", b, type_label))),
    )
    return F.slice(F.array_distinct(F.filter(parts, lambda x: x.isNotNull() & (x != ""))), 1, limit)


def _first_per_keyword(items: Column) -> Column:
    """Keep the first struct per ``keyword`` field, in array order."""
    return F.filter(
        items,
        lambda x, i: ~F.exists(F.slice(items, 1, i), lambda y: y["keyword"] == x["keyword"]),
    )


def merge_candidate_array(folded_model_candidates: Column, rules: Column, limit: int = 3) -> Column:
    """Model candidates then rule candidates, normalized, blanks dropped, first
    occurrence wins, at most ``limit``; each item carries its source.

    The model candidates must already be accent-folded (``fold_accents_array``
    in an earlier projection): a Python UDF cannot sit inside a higher-order
    function.
    """
    llm = F.transform(
        F.coalesce(folded_model_candidates, F.array().cast("array<string>")),
        lambda x: F.struct(keyword_text(x).alias("keyword"), F.lit("llm").alias("source")),
    )
    rule = F.transform(
        F.coalesce(rules, F.array().cast("array<string>")),
        lambda x: F.struct(x.alias("keyword"), F.lit("rule").alias("source")),
    )
    items = F.filter(F.concat(llm, rule), lambda x: x["keyword"].isNotNull() & (x["keyword"] != ""))
    return F.slice(_first_per_keyword(items), 1, limit)


def enforce_rules(keyword: Column, clean: Column, brand_norm: Column, type_label: Column) -> Column:
    """Apply the mini and type-noun rules to one normalized keyword.

    A mini product (token 'mini' in the cleaned title) gets 'mini' after a
    leading brand, else in front; the type's last word is appended when
    missing. An empty keyword stays empty.
    """
    toks = _tokens(keyword)
    brand_toks = _tokens(keyword_text(F.coalesce(brand_norm, F.lit(""))))
    nb = F.size(brand_toks)
    needs_mini = F.array_contains(F.split(clean, " "), "mini") & ~F.array_contains(toks, "mini")
    after_brand = (nb > 0) & (F.slice(toks, 1, nb) == brand_toks)
    with_mini = F.when(
        needs_mini,
        F.when(
            after_brand,
            F.concat(brand_toks, F.array(F.lit("mini")), F.slice(toks, nb + 1, F.size(toks) + 1)),
        ).otherwise(F.concat(F.array(F.lit("mini")), toks)),
    ).otherwise(toks)
    core = F.get(F.reverse(_tokens(keyword_text(F.coalesce(type_label, F.lit(""))))), 0)
    with_noun = F.when(
        core.isNotNull() & ~F.array_contains(with_mini, core), F.concat(with_mini, F.array(core))
    ).otherwise(with_mini)
    return F.when(keyword == "", keyword).otherwise(keyword_text(F.array_join(with_noun, " ")))


def normalize_brands(products: DataFrame) -> DataFrame:
    return products.select("product_id", "brand_name", normalize_brand(F.col("brand_name")).alias("brand_normalized"))


def clean_titles(products: DataFrame) -> DataFrame:
    return products.select("product_id", clean_title_folded(fold_accents(F.col("product_name"))).alias("clean_title"))


def normalize_keywords(products: DataFrame) -> DataFrame:
    return products.select("product_id", normalize_keyword(F.col("product_name")).alias("keyword"))


def classify_product_types(products: DataFrame) -> DataFrame:
    """Type label of each product from the ordered title rules, else NULL."""
    feats = title_features(products.select("product_id", "product_name", "brand_name"))
    return feats.select("product_id", "product_name", "clean_title", F.col("rule_type").alias("product_type"))


def extract_hero_words(products: DataFrame) -> DataFrame:
    feats = title_features(products.select("product_id", "product_name", "brand_name"))
    return feats.select("product_id", "clean_title", "rule_type", F.col("rule_hero_words").alias("hero_words"))


def rule_candidates(products: DataFrame, limit: int = 3) -> DataFrame:
    """One row per product and rule candidate, ranked from 1 (at most ``limit``)."""
    feats = title_features(products.select("product_id", "product_name", "brand_name"))
    arr = rule_candidate_array(F.col("brand_normalized"), F.col("rule_hero_words"), F.col("rule_type"), limit)
    return feats.select("product_id", F.posexplode(arr).alias("pos", "search_keyword")).select(
        "product_id", (F.col("pos") + 1).cast("long").alias("candidate_rank"), "search_keyword"
    )


def enforce_keyword_rules(candidates: DataFrame, products: DataFrame) -> DataFrame:
    """Each stored candidate with the mini and type-noun rules applied.

    The title and brand come from the catalog row of the candidate's product.
    """
    feats = title_features(products.select("product_id", "product_name", "brand_name")).select(
        "product_id", "clean_title", "brand_normalized", "rule_type"
    )
    joined = candidates.join(feats, "product_id")
    kind = F.coalesce(F.when(F.col("product_type") != "", F.col("product_type")), F.col("rule_type"))
    return joined.select(
        "product_id",
        "candidate_rank",
        "search_keyword",
        enforce_rules(
            normalize_keyword(F.col("search_keyword")), F.col("clean_title"), F.col("brand_normalized"), kind
        ).alias("enforced_keyword"),
    )


def parse_keyword_replies(replies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Model replies to one row per product (last answer wins) and the quarantine.

    A reply must be one JSON object with a list field 'products'; other
    non-NULL replies (truncated, fenced, followed by prose, single-quoted,
    another top field) go to the quarantine with their batch_id. In a
    product, a string where a list is expected becomes a one-item list; a
    missing list becomes empty.
    """
    # Parsed as the only element of a list, so that text after the object is an error.
    whole = F.from_json(
        F.concat(F.lit("["), F.col("reply"), F.lit("]")),
        "array<struct<products:array<string>>>",
        {"allowSingleQuotes": "false"},
    )
    items = F.when(F.size(whole) == 1, F.get(whole, 0)["products"])
    present = replies.where(F.col("reply").isNotNull()).withColumn("_items", items)
    quarantine = present.where(F.col("_items").isNull()).select(
        "batch_id", "reply", F.lit("reply is not an object with a products list").alias("reason")
    )
    element = "struct<product_id:string,hero_words:string,product_type:string,candidates:string>"
    exploded = present.where(F.col("_items").isNotNull()).select(
        "batch_id", F.posexplode("_items").alias("pos", "_item")
    ).select("batch_id", "pos", F.from_json("_item", element).alias("e"))

    def as_list(c: Column) -> Column:
        return F.when(c.isNull(), F.array().cast("array<string>")).otherwise(
            F.coalesce(F.from_json(c, "array<string>"), F.array(c))
        )

    rows = exploded.select(
        F.col("e.product_id").alias("product_id"),
        "batch_id",
        "pos",
        as_list(F.col("e.hero_words")).alias("hero_words"),
        F.col("e.product_type").alias("product_type"),
        as_list(F.col("e.candidates")).alias("candidates"),
    ).where(F.col("product_id").isNotNull())
    latest = rows.groupBy("product_id").agg(
        F.max_by(
            F.struct("batch_id", "hero_words", "product_type", "candidates"), F.struct("batch_id", "pos")
        ).alias("w")
    )
    parsed = latest.select(
        "product_id",
        F.col("w.batch_id").alias("batch_id"),
        F.col("w.hero_words").alias("hero_words"),
        F.col("w.product_type").alias("product_type"),
        F.col("w.candidates").alias("candidates"),
    )
    return parsed, quarantine


def merge_candidates(parsed: DataFrame, products: DataFrame, limit: int = 3) -> DataFrame:
    """Per product: model candidates then rule candidates, merged (see merge_candidate_array)."""
    feats = title_features(products.select("product_id", "product_name", "brand_name"))
    joined = feats.join(parsed.select("product_id", "candidates"), "product_id", "left").withColumn(
        "_folded", fold_accents_array(F.col("candidates"))
    )
    rules = rule_candidate_array(F.col("brand_normalized"), F.col("rule_hero_words"), F.col("rule_type"), limit)
    merged = merge_candidate_array(F.col("_folded"), rules, limit)
    return joined.select("product_id", F.posexplode(merged).alias("pos", "c")).select(
        "product_id",
        (F.col("pos") + 1).cast("long").alias("candidate_rank"),
        F.col("c.keyword").alias("search_keyword"),
        F.col("c.source").alias("source"),
    )


def keyword_candidates(
    cohort: DataFrame, parsed: DataFrame | None, generated_at: Column | None = None, limit: int = 3
) -> DataFrame:
    """Ranked keyword candidates per cohort product from model replies and title rules.

    Type is the model's, else the rule type. Rule and model candidates are
    merged, the first ``limit`` kept, then the mini/type rules apply and repeats
    created by them are dropped (no refill). Without replies, rules only.
    """
    generated_at = F.current_timestamp() if generated_at is None else generated_at
    feats = title_features(cohort)
    if parsed is None:
        joined = feats.withColumns(
            {
                "_m_candidates": F.array().cast("array<string>"),
                "_m_heroes": F.array().cast("array<string>"),
                "_m_type": F.lit(None).cast("string"),
            }
        )
    else:
        joined = feats.join(
            parsed.select(
                "product_id",
                F.col("candidates").alias("_m_candidates"),
                F.col("hero_words").alias("_m_heroes"),
                F.col("product_type").alias("_m_type"),
            ),
            "product_id",
            "left",
        )
    joined = joined.withColumn("_m_folded", fold_accents_array(F.col("_m_candidates")))
    kind = F.coalesce(F.when(F.col("_m_type") != "", F.col("_m_type")), F.col("rule_type"))
    rules = rule_candidate_array(F.col("brand_normalized"), F.col("rule_hero_words"), F.col("rule_type"), limit)
    merged = merge_candidate_array(F.col("_m_folded"), rules, limit)
    enforced = F.transform(
        merged,
        lambda x: F.struct(
            enforce_rules(x["keyword"], F.col("clean_title"), F.col("brand_normalized"), kind).alias("keyword"),
            x["source"].alias("source"),
        ),
    )
    final = _first_per_keyword(F.filter(enforced, lambda x: x["keyword"] != ""))
    staged = joined.select(
        "product_id",
        "product_name",
        "brand_name",
        "review_count_rank",
        kind.alias("product_type"),
        F.array_join(F.coalesce(F.col("_m_heroes"), F.array().cast("array<string>")), ", ").alias("hero_words"),
        F.posexplode(final).alias("pos", "c"),
    )
    return staged.select(
        "product_id",
        "product_name",
        "brand_name",
        F.col("review_count_rank").cast("long").alias("review_count_rank"),
        (F.col("pos") + 1).cast("long").alias("candidate_rank"),
        F.col("c.keyword").alias("search_keyword"),
        F.col("c.source").alias("source"),
        "hero_words",
        "product_type",
        generated_at.alias("generated_at"),
    )


def latest_candidates(candidates: DataFrame) -> DataFrame:
    """Candidate rows of each product's latest generation."""
    w = Window.partitionBy("product_id")
    latest = F.max("generated_at").over(w)
    return (
        candidates.withColumn("_latest", latest)
        .where(F.col("generated_at") == F.col("_latest"))
        .drop("_latest")
    )


def candidates_for_top_products(candidates: DataFrame, n: int | None = None) -> DataFrame:
    """Every candidate row of the ``n`` products with the lowest review_count_rank."""
    if n is None:
        return candidates
    best = (
        candidates.groupBy("product_id")
        .agg(F.min("review_count_rank").alias("_best"))
        .orderBy(F.col("_best").asc_nulls_last(), F.col("product_id"))
        .limit(n)
        .select("product_id")
    )
    return candidates.join(best, "product_id", "left_semi")


def probe_scores(candidates: DataFrame, probes: DataFrame, max_rank: int = 3) -> DataFrame:
    """Score each product's first candidates by its probed weekly interest.

    Probe rows are aggregated per (product, keyword) before the join, so a
    long series never meets the candidate table row by row. No probe data
    scores 0, not NULL.
    """
    picked = latest_candidates(candidates).where(F.col("candidate_rank") <= max_rank)
    v = F.col("search_interest")
    scores = (
        probes.where(F.col("product_id").isNotNull())
        .groupBy("product_id", "search_keyword")
        .agg(
            F.avg(v).alias("probe_avg_interest"),
            F.max(v).cast("double").alias("probe_max_interest"),
            F.count_if(v > 0).alias("probe_nonzero_weeks"),
            F.count(v).alias("probe_total_weeks"),
        )
    )
    return picked.select("product_id", "candidate_rank", "search_keyword").join(
        scores, ["product_id", "search_keyword"], "left"
    ).select(
        "product_id",
        "candidate_rank",
        "search_keyword",
        F.coalesce("probe_avg_interest", F.lit(0.0)).alias("probe_avg_interest"),
        F.coalesce("probe_max_interest", F.lit(0.0)).alias("probe_max_interest"),
        F.coalesce("probe_nonzero_weeks", F.lit(0)).cast("long").alias("probe_nonzero_weeks"),
        F.coalesce("probe_total_weeks", F.lit(0)).cast("long").alias("probe_total_weeks"),
    )


WINNER_COLUMNS = [
    "product_id", "product_name", "brand_name", "review_count_rank", "search_keyword",
    "hero_words", "product_type", "candidate_rank", "candidate_source",
    "probe_avg_interest", "probe_max_interest", "probe_nonzero_weeks",
    "probe_total_weeks", "probed_at",
]


def pick_keyword_winner(candidates: DataFrame, scores: DataFrame, probed_at: Column | None = None) -> DataFrame:
    """One keyword per product: best mean, then non-zero weeks, then max, then rank."""
    probed_at = F.current_timestamp() if probed_at is None else probed_at
    rows = latest_candidates(candidates).join(
        scores.drop("search_keyword"), ["product_id", "candidate_rank"]
    )
    order = Window.partitionBy("product_id").orderBy(
        F.col("probe_avg_interest").desc_nulls_last(),
        F.col("probe_nonzero_weeks").desc_nulls_last(),
        F.col("probe_max_interest").desc_nulls_last(),
        F.col("candidate_rank").asc(),
    )
    return (
        rows.withColumn("_pick", F.row_number().over(order))
        .where(F.col("_pick") == 1)
        .withColumns({"candidate_source": F.col("source"), "probed_at": probed_at})
        .select(*WINNER_COLUMNS)
    )


def first_keyword_winner(candidates: DataFrame, probed_at: Column | None = None) -> DataFrame:
    """No-probe mode: the lowest candidate rank wins; probe metrics stay NULL."""
    probed_at = F.current_timestamp() if probed_at is None else probed_at
    first = (
        latest_candidates(candidates)
        .groupBy("product_id")
        .agg(F.min_by(F.struct(*[c for c in candidates.columns if c != "product_id"]), F.col("candidate_rank")).alias("c"))
        .select("product_id", "c.*")
    )
    return first.select(
        "product_id",
        "product_name",
        "brand_name",
        "review_count_rank",
        "search_keyword",
        "hero_words",
        "product_type",
        "candidate_rank",
        F.col("source").alias("candidate_source"),
        F.lit(None).cast("double").alias("probe_avg_interest"),
        F.lit(None).cast("double").alias("probe_max_interest"),
        F.lit(None).cast("long").alias("probe_nonzero_weeks"),
        F.lit(None).cast("long").alias("probe_total_weeks"),
        probed_at.alias("probed_at"),
    )
