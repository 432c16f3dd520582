"""Ingredient glossary, product bridge, tags, usage, sentiment and title mentions.

The bridge (ingredient key, product) is the hub: common ingredients such as
water sit in nearly every product, so per-ingredient counts rely on partial
aggregation, and review measures are summed per product before they meet
the bridge (a review is never copied once per ingredient).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glowcast.functions.numeric import nan_to_null, round_half_up, safe_ratio
from glowcast.functions.text import squash_key, strip_parentheticals, trim_space
from glowcast.functions.vocabulary import (
    AMBIGUOUS_INGREDIENT_KEYS,
    COHORT_EXCLUDED_KEYS,
    SKINCARE_CATEGORY,
    SKINCARE_SUFFIX,
)
from glowcast.operators.staging import stage_products, stage_reviews


def _blank_to_null(c):
    t = F.trim(c)
    return F.when(t != "", t)


def canonical_ingredient_keys(seed: DataFrame) -> DataFrame:
    """Every distinct glossary spelling with its squashed join key."""
    return (
        seed.where(F.col("ingredient_name").isNotNull())
        .select("ingredient_name")
        .distinct()
        .select("ingredient_name", squash_key("ingredient_name").alias("ingredient_key"))
    )


def ingredient_lookup(seed: DataFrame) -> DataFrame:
    """Glossary keyed by squashed name; each column is its own maximum per key."""
    named = seed.where(F.col("ingredient_name").isNotNull() & (F.trim("ingredient_name") != ""))
    return named.groupBy(squash_key("ingredient_name").alias("ingredient_name")).agg(
        F.max("ingredient_name").alias("ingredient_name_raw"),
        F.max("product_count").alias("product_count"),
        F.max(_blank_to_null(F.col("benefits"))).alias("benefits"),
        F.max(_blank_to_null(F.col("commonly_known_as"))).alias("commonly_known_as"),
        F.max(_blank_to_null(F.col("ingredient_definition"))).alias("ingredient_definition"),
    )


def ingredient_aliases(lookup: DataFrame) -> DataFrame:
    """The key itself plus each squashed common name, per ingredient."""
    own = lookup.select(
        "ingredient_name",
        F.col("ingredient_name").alias("alias"),
        F.lit("ingredient_name").alias("alias_source"),
    )
    common = lookup.select(
        "ingredient_name", F.explode(F.split("commonly_known_as", ",")).alias("_name")
    ).select(
        "ingredient_name",
        squash_key(F.col("_name")).alias("alias"),
        F.lit("commonly_known_as").alias("alias_source"),
    )
    return own.unionByName(common).where(F.col("alias").isNotNull() & (F.col("alias") != "")).distinct()


def ingredient_benefits(lookup: DataFrame) -> DataFrame:
    """One row per comma-separated benefit, trimmed, case kept."""
    return (
        lookup.select("ingredient_name", F.explode(F.split("benefits", ",")).alias("_b"))
        .select("ingredient_name", F.trim("_b").alias("benefit"))
        .where(F.col("benefit") != "")
        .distinct()
    )


def ingredient_tags(aliases: DataFrame, benefits: DataFrame) -> DataFrame:
    """Purpose tags (squashed common names) and benefit tags (case kept)."""
    purpose = aliases.where(F.col("alias_source") == "commonly_known_as").select(
        "ingredient_name", F.col("alias").alias("tag_name"), F.lit("purpose").alias("tag_type")
    )
    benefit = benefits.select(
        "ingredient_name", F.col("benefit").alias("tag_name"), F.lit("benefit").alias("tag_type")
    )
    return purpose.unionByName(benefit)


def product_ingredient_keys(products: DataFrame, category: str = SKINCARE_CATEGORY) -> DataFrame:
    """Per in-category product with an ingredient list: its distinct ingredient keys, as an array.

    Lists split on comma-space only; tokens holding '[' are dropped. The
    catalog is keyed by product_id, so repeated keys can only come from one
    product's own list; they are removed inside each row (``array_distinct``)
    with no shuffle.
    """
    tokens = F.filter(F.split("ingredients", ", "), lambda t: (t != "") & ~t.contains("["))
    keys = F.array_distinct(F.filter(F.transform(tokens, squash_key), lambda k: k != ""))
    return (
        stage_products(products, category)
        .where(F.col("ingredients").isNotNull())
        .select("product_id", keys.alias("ingredient_keys"))
    )


def product_ingredient_bridge(products: DataFrame, category: str = SKINCARE_CATEGORY) -> DataFrame:
    """Distinct (ingredient key, product) pairs from in-category ingredient lists."""
    return product_ingredient_keys(products, category).select(
        F.explode("ingredient_keys").alias("ingredient_name"), "product_id"
    )


def active_ingredient_usage(bridge: DataFrame, flags: DataFrame, min_products: int = 10) -> DataFrame:
    """Products per flagged-active ingredient (flag names matched exactly), kept at ``min_products``+."""
    active = flags.where(F.col("is_active") == 1).select("ingredient_name")
    return (
        bridge.join(active, "ingredient_name", "left_semi")
        .groupBy("ingredient_name")
        .agg(F.count(F.lit(1)).alias("product_count"))
        .where(F.col("product_count") >= min_products)
    )


def ingredient_trend_candidates(usage: DataFrame) -> DataFrame:
    """trend_rank over active usage: product count descending, then name.

    The input is bounded by the active-flag list, so one ordered window is fine.
    """
    order = Window.orderBy(F.col("product_count").desc(), F.col("ingredient_name").asc())
    return usage.select("ingredient_name", "product_count", F.row_number().over(order).alias("trend_rank"))


def ingredient_review_sentiment_base(reviews: DataFrame, ingredient_keys: DataFrame) -> DataFrame:
    """Rated-review sentiment per ingredient, every review credited to each ingredient.

    Sums and counts are taken per product first and joined to each
    product's array of ingredient keys (``product_ingredient_keys``), one
    row per product; only then is the array exploded and summed per
    ingredient. This equals aggregating the review-by-ingredient product
    without building it, and the join shuffles one row per product rather
    than one per (product, ingredient) pair.
    """
    rec = nan_to_null("is_recommended")
    per_product = stage_reviews(reviews).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("rating").alias("rating_sum"),
        F.sum(rec).alias("rec_sum"),
        F.count(rec).alias("rec_n"),
        F.count_if(F.col("rating") >= 4).alias("pos"),
        F.count_if(F.col("rating") <= 2).alias("neg"),
    )
    per_ingredient = (
        per_product.join(ingredient_keys, "product_id")
        .select(F.explode("ingredient_keys").alias("ingredient_name"), "n", "rating_sum", "rec_sum", "rec_n", "pos", "neg")
        .groupBy("ingredient_name")
        .agg(
            F.sum("n").alias("review_count"),
            F.sum("rating_sum").alias("rating_sum"),
            F.sum("rec_sum").alias("rec_sum"),
            F.sum("rec_n").alias("rec_n"),
            F.sum("pos").alias("positive_reviews"),
            F.sum("neg").alias("negative_reviews"),
        )
    )
    n = F.col("review_count")
    return per_ingredient.select(
        "ingredient_name",
        n.cast("long").alias("review_count"),
        round_half_up(safe_ratio(F.col("rating_sum"), n), 2).alias("avg_rating"),
        round_half_up(safe_ratio(F.col("rec_sum"), F.col("rec_n")), 2).alias("recommend_rate"),
        F.col("positive_reviews").cast("long").alias("positive_reviews"),
        F.col("negative_reviews").cast("long").alias("negative_reviews"),
        round_half_up(safe_ratio(F.col("rating_sum") - 3 * n, 2 * n), 2).alias("avg_sentiment_score"),
    )


def ingredient_review_sentiment(base: DataFrame, usage: DataFrame) -> DataFrame:
    """Sentiment per ingredient with its active-usage product count where it has one."""
    return base.join(usage.select("ingredient_name", "product_count"), "ingredient_name", "left")


def _alias_text(c):
    return F.trim(F.regexp_replace(F.lower(c), "[^a-z0-9]+", " "))


def _grams_of_length(words, k: int):
    """All k-word windows of ``words``, joined by spaces (empty when too short)."""
    return F.when(
        F.size(words) >= k,
        F.transform(
            F.sequence(F.lit(1), F.size(words) - (k - 1)),
            lambda start: F.array_join(F.slice(words, start, k), " "),
        ),
    ).otherwise(F.array().cast("array<string>"))


def _title_grams(titles: DataFrame, max_words: int) -> DataFrame:
    """Distinct word n-grams (1..max_words words) of each normalized title."""
    words = F.split(F.col("_title"), " ")
    grams = F.flatten(F.array(*[_grams_of_length(words, k) for k in range(1, max_words + 1)]))
    return titles.select("product_id", F.explode(F.array_distinct(grams)).alias("gram")).where(
        F.col("gram") != ""
    )


def title_alias_matches(products: DataFrame, aliases: DataFrame, min_len: int = 3) -> DataFrame:
    """Aliases that occur as whole words in in-category product titles.

    Instead of testing every title against every alias, titles are exploded
    into their word n-grams (up to the longest alias) and equi-joined to the
    normalized aliases.
    """
    norm_aliases = aliases.select(
        "ingredient_name", "alias", "alias_source", _alias_text(F.col("alias")).alias("gram")
    ).where(F.length("gram") >= min_len)
    longest = norm_aliases.agg(F.max(F.size(F.split("gram", " ")))).first()[0]
    titles = stage_products(products).select("product_id", _alias_text(F.col("product_name")).alias("_title"))
    if not longest:
        return norm_aliases.select(
            F.lit(None).cast("string").alias("product_id"), "ingredient_name", "alias", "alias_source"
        ).limit(0)
    grams = _title_grams(titles, int(longest))
    # Grams are distinct per title and alias rows are distinct, so each
    # (product, alias row) pair can match at most once: no distinct needed.
    return grams.join(norm_aliases, "gram").select("product_id", "ingredient_name", "alias", "alias_source")


def mention_pairs(bridge: DataFrame, lookup: DataFrame, matches: DataFrame) -> DataFrame:
    """Distinct (ingredient, product) pairs from the formula (glossary keys) or the title."""
    formula = bridge.join(lookup.select("ingredient_name"), "ingredient_name", "left_semi")
    titled = matches.select("ingredient_name", "product_id")
    return formula.select("ingredient_name", "product_id").unionByName(titled).distinct()


def ingredient_name_mentions(pairs: DataFrame, bridge: DataFrame, matches: DataFrame) -> DataFrame:
    """Per pair: in the formula, named in the title, and which aliases matched."""
    in_formula = bridge.select("ingredient_name", "product_id", F.lit(True).alias("_formula"))
    matched = matches.groupBy("ingredient_name", "product_id").agg(
        F.array_join(F.sort_array(F.collect_set("alias")), ", ").alias("matched_alias_terms"),
        F.array_join(F.sort_array(F.collect_set("alias_source")), ", ").alias("matched_alias_sources"),
    )
    return (
        pairs.join(in_formula, ["ingredient_name", "product_id"], "left")
        .join(matched, ["ingredient_name", "product_id"], "left")
        .select(
            "ingredient_name",
            "product_id",
            F.coalesce(F.col("_formula"), F.lit(False)).alias("is_ingredient_in_formula"),
            F.col("matched_alias_terms").isNotNull().alias("is_ingredient_in_product_name"),
            F.when(F.col("matched_alias_terms") != "", F.col("matched_alias_terms")).alias("matched_alias_terms"),
            F.when(F.col("matched_alias_sources") != "", F.col("matched_alias_sources")).alias(
                "matched_alias_sources"
            ),
        )
    )


def _flag_products(bridge_like: DataFrame, pilot_ids: DataFrame, tracked_ids: DataFrame) -> DataFrame:
    """Mark rows whose product is in the pilot cohort / has a product series row.

    The pilot cohort is a top-n list, so it is broadcast; the tracked set is
    joined as an ordinary (size-planned) join.
    """
    pilot = pilot_ids.select("product_id", F.lit(True).alias("_pilot"))
    tracked = tracked_ids.select("product_id").distinct().withColumn("_tracked", F.lit(True))
    return bridge_like.join(pilot, "product_id", "left").join(tracked, "product_id", "left")


def ingredient_coverage(
    lookup: DataFrame, ingredient_keys: DataFrame, pilot_ids: DataFrame, series: DataFrame
) -> DataFrame:
    """Per glossary key: the glossary's count and distinct pilot / tracked products using it.

    Products are flagged first, one row per product with its array of
    ingredient keys (``product_ingredient_keys``); the array is exploded
    only for the per-ingredient counts, which combine map-side.
    """
    flagged = _flag_products(ingredient_keys, pilot_ids, series)
    counts = (
        flagged.select(F.explode("ingredient_keys").alias("ingredient_name"), "_pilot", "_tracked")
        .groupBy("ingredient_name")
        .agg(
            F.count_if(F.col("_pilot")).alias("pilot_product_count"),
            F.count_if(F.col("_tracked")).alias("trends_tracked_product_count"),
        )
    )
    return lookup.select("ingredient_name", "product_count").join(counts, "ingredient_name", "left").select(
        "ingredient_name",
        "product_count",
        F.coalesce("pilot_product_count", F.lit(0)).cast("long").alias("pilot_product_count"),
        F.coalesce("trends_tracked_product_count", F.lit(0)).cast("long").alias("trends_tracked_product_count"),
    )


def tag_coverage(tags: DataFrame, ingredient_keys: DataFrame, pilot_ids: DataFrame, series: DataFrame) -> DataFrame:
    """Per (tag, type): distinct catalog, pilot and tracked products with a tagged ingredient.

    Products are flagged once per product before their ingredient keys are
    exploded and matched to the (glossary-sized) tag list; a product whose
    ingredients share a tag counts once.
    """
    flagged = _flag_products(ingredient_keys, pilot_ids, series).select(
        F.explode("ingredient_keys").alias("ingredient_name"), "product_id", "_pilot", "_tracked"
    )
    tagged = flagged.join(tags, "ingredient_name").select("tag_name", "tag_type", "product_id", "_pilot", "_tracked")
    return tagged.distinct().groupBy("tag_name", "tag_type").agg(
        F.count(F.lit(1)).alias("catalog_product_count"),
        F.count_if(F.col("_pilot")).alias("pilot_product_count"),
        F.count_if(F.col("_tracked")).alias("trends_tracked_product_count"),
    )


def _search_keyword(ambiguous: list[str] | None, suffix: str) -> Column:
    ambiguous = AMBIGUOUS_INGREDIENT_KEYS if ambiguous is None else ambiguous
    return F.when(
        F.col("ingredient_name").isin(ambiguous),
        F.concat(strip_parentheticals(F.col("ingredient_name_raw")), F.lit(suffix)),
    ).otherwise(F.col("ingredient_name_raw"))


def ingredient_search_keywords(
    lookup: DataFrame,
    ambiguous: list[str] | None = None,
    suffix: str = SKINCARE_SUFFIX,
) -> DataFrame:
    """Search keyword per key: the raw name, or for ambiguous keys the name
    without parentheticals plus ``suffix``."""
    keyword = _search_keyword(ambiguous, suffix).alias("search_keyword")
    return lookup.select("ingredient_name", "ingredient_name_raw", keyword)


def ingredient_trend_cohort(
    lookup: DataFrame,
    n: int = 100,
    exclude: list[str] | None = None,
    ambiguous: list[str] | None = None,
    suffix: str = SKINCARE_SUFFIX,
) -> DataFrame:
    """Top ``n`` glossary keys by glossary product count (exclusions removed first).

    The glossary alone decides, so no job that only needs to know which
    ingredients are tracked reads products or reviews.
    """
    exclude = COHORT_EXCLUDED_KEYS if exclude is None else exclude
    order = [F.col("product_count").desc(), F.col("ingredient_name").asc()]
    top = lookup.where(~F.col("ingredient_name").isin(exclude)).orderBy(*order).limit(n)
    return top.select(
        "ingredient_name",
        "ingredient_name_raw",
        "product_count",
        F.row_number().over(Window.orderBy(*order)).alias("trend_rank"),
        _search_keyword(ambiguous, suffix).alias("search_keyword"),
        "benefits",
        "commonly_known_as",
        "ingredient_definition",
    )


def ingredient_probe_sample(seed: DataFrame, limit: int = 100, n: int = 20) -> DataFrame:
    """Most widely used glossary names (trimmed, lower-cased) as probe keywords."""
    names = seed.where(F.col("ingredient_name").isNotNull()).select(
        F.lower(F.trim("ingredient_name")).alias("ingredient_keyword"), "product_count"
    ).where(F.col("ingredient_keyword") != "")
    order = [F.col("product_count").desc_nulls_last(), F.col("ingredient_keyword").asc()]
    top = (
        names.groupBy("ingredient_keyword")
        .agg(F.max("product_count").alias("product_count"))
        .orderBy(*order)
        .limit(min(limit, n))
    )
    return top.select(
        "ingredient_keyword", "product_count", F.row_number().over(Window.orderBy(*order)).alias("position")
    )


def attach_ingredient_keys(series: DataFrame, seed: DataFrame) -> DataFrame:
    """Replace fetched keywords by the ingredient key they were fetched for.

    A keyword shared by several keys goes to the worst-ranked key (lowest
    glossary count, then the later key); unknown keywords stay as they are.
    """
    named = seed.where(F.col("ingredient_name").isNotNull())
    keyed = named.select(
        squash_key("ingredient_name").alias("_key"),
        F.lower(trim_space(F.regexp_replace("ingredient_name", r"\s*\([^)]*\)", ""))).alias("_keyword"),
        "product_count",
    )
    worst = F.struct(
        F.col("product_count").isNull(), -F.coalesce(F.col("product_count"), F.lit(0)), F.col("_key")
    )
    mapping = keyed.groupBy("_keyword").agg(F.max_by("_key", worst).alias("_key"))
    return series.join(mapping, series["ingredient_name"] == mapping["_keyword"], "left").select(
        "date",
        F.coalesce(mapping["_key"], series["ingredient_name"]).alias("ingredient_name"),
        "search_interest",
        "is_anchor",
    )
