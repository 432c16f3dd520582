"""What reviewers like together, and what they complain about."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glowcast.functions.numeric import round_half_up
from glowcast.functions.text import normalize_keyword
from glowcast.operators.ordering import global_offsets

#: Likes of the products that are paired with others in one group, and pairs that are counted at a time.
BLOCK, PAIRS = 500_000, 1 << 22


def _best(rows: DataFrame, key: str, rank: str, order: list, k: int) -> DataFrame:
    """The first ``k`` rows of each ``key``, numbered from 1 in ``rank``."""
    return rows.withColumn(rank, F.row_number().over(Window.partitionBy(key).orderBy(*order))).where(F.col(rank) <= k)


def _shared(baskets: DataFrame, min_shared: int) -> DataFrame:
    """``(a, b, shared_reviewers)`` of the pairs of numbers that at least ``min_shared`` of ``baskets`` hold.

    Pairs far outnumber likes, so they are never shuffled: a block of numbers gets the rest of each
    basket that holds one of them, and counts there what follows each of its numbers.
    """
    size, pairs_at_once = BLOCK, PAIRS
    blocks = F.array_distinct(F.transform(F.slice("liked", 1, F.size("liked") - 1), lambda x: F.floor(x / size)))
    dealt = baskets.where(F.size("liked") > 1).select(F.explode(blocks).alias("block"), "liked")
    rest = dealt.select("block", F.filter("liked", lambda x: x >= F.col("block") * size).alias("rest"))

    def count(part: pa.Table) -> pa.Table:
        lists = part.column("rest").combine_chunks()
        ends = np.cumsum(np.diff(np.asarray(lists.offsets)))
        items = lists.flatten().to_numpy()
        follow = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(items)) - 1
        firsts = np.flatnonzero((items < (part.column("block")[0].as_py() + 1) * size) & (follow > 0))
        firsts = firsts[np.argsort(items[firsts], kind="stable")]
        # All baskets of one number are counted together, and several numbers at once while they have few pairs.
        starts = np.flatnonzero(np.diff(items[firsts], prepend=-1))
        before = np.cumsum(follow[firsts]) - follow[firsts]
        cuts = starts[np.flatnonzero(np.diff(before[starts] // pairs_at_once, prepend=-1))]
        found = []
        for some in np.split(firsts, cuts[1:]):
            n = follow[some]
            others = items[np.arange(n.sum()) + np.repeat(some + 1 - (np.cumsum(n) - n), n)]
            low, width = items[some[0]], int(items.max()) + 1
            pairs, shared = np.unique((np.repeat(items[some], n) - low) * width + others, return_counts=True)
            pairs, shared = pairs[shared >= min_shared], shared[shared >= min_shared]
            found.append((pairs // width + low, pairs % width, shared))
        return pa.table([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], names=["a", "b", "shared_reviewers"])

    return rest.groupBy("block").applyInArrow(count, "a long, b long, shared_reviewers long")


def also_liked_products(reviews: DataFrame, products: DataFrame, min_shared: int = 3, k: int = 10) -> DataFrame:
    """For each of ``products``, the ``k`` others whose likers overlap most with its own.

    A reviewer likes a product that they rated 4 or more at least once. Similarity is the
    number of reviewers who like both, over the root of the product of both numbers of likers.
    Reviews without an author take no part.
    """
    liked = reviews.where((F.col("rating") >= 4) & F.col("author_id").isNotNull()).select("author_id", "product_id")
    # Reviews are counted before they are shuffled. There are at least as many as likers, so no pair is lost here.
    reviewed = liked.groupBy("product_id").agg(F.count("*").alias("reviews")).where(F.col("reviews") >= min_shared)
    reviewed = reviewed.join(products, "product_id", "left_semi")
    # A product's number is how many such reviews the less reviewed ones have, so equal ranges of numbers have about
    # equally many likes, and little follows the most reviewed products in a basket.
    numbered = global_offsets(reviewed, [F.col("reviews"), F.col("product_id")], "number", weight=F.col("reviews")).select("product_id", "number")
    baskets = liked.join(numbered, "product_id").groupBy("author_id").agg(F.sort_array(F.collect_set("number")).alias("liked"))
    shared = _shared(baskets, min_shared)
    likers = baskets.select(F.explode("liked").alias("number")).groupBy("number").agg(F.count("*").alias("likers"))

    known = numbered.join(likers, "number")
    side = lambda c: known.select(F.col("number").alias(c), F.col("product_id").alias(f"{c}_id"), F.col("likers").alias(f"{c}_likers"))
    similarity = F.col("shared_reviewers") / F.sqrt(F.col("a_likers").cast("double") * F.col("b_likers"))
    scored = shared.join(side("a"), "a").join(side("b"), "b").withColumn("similarity", round_half_up(similarity, 6))
    view = lambda one, other: F.struct(F.col(one).alias("product_id"), F.col(other).alias("also_liked_product_id"))
    both = scored.select(F.inline(F.array(view("a_id", "b_id"), view("b_id", "a_id"))), "shared_reviewers", "similarity")
    order = [F.desc("similarity"), F.desc("shared_reviewers"), F.col("also_liked_product_id")]
    return _best(both, "product_id", "liked_rank", order, k).select("product_id", "liked_rank", "also_liked_product_id", "shared_reviewers", "similarity")


def complaint_words(reviews: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words that set each product's complaints apart from those of all other ``products``.

    A complaint is a review rated 2 or less whose normalized text has a word. Words are scored by
    the log-likelihood ratio of complaints with and without them, of this product and of the others.
    Only words more frequent in the product's complaints than in all complaints are kept.
    """
    bad = reviews.where(F.col("rating") <= 2).join(products, "product_id", "left_semi")
    worded = bad.select("product_id", normalize_keyword("review_text").alias("_text")).where("_text != ''")
    # The empty word, which no text holds, stands for the complaint itself: one pass counts both.
    counted = worded.select("product_id", F.explode(F.array_distinct(F.concat(F.array(F.lit("")), F.split("_text", " ")))).alias("word"))
    counts = counted.groupBy("product_id", "word").agg(F.count("*").alias("complaints_with_word"))
    complaints = counts.where("word = ''").select("product_id", F.col("complaints_with_word").alias("complaints"))
    totals = counts.groupBy("word").agg(F.sum("complaints_with_word").alias("_with"))
    everything = complaints.agg(F.sum("complaints")).scalar()
    rows = counts.where("word != ''").join(complaints, "product_id").join(totals, "word").withColumn("_all", everything)

    number = lambda name: F.col(name).cast("double")
    inside, own, having, total = number("complaints_with_word"), number("complaints"), number("_with"), number("_all")

    def part(count, row, column):
        return F.when(count > 0, count * F.ln(count * total / (row * column))).otherwise(0.0)

    score = 2 * (
        part(inside, own, having)
        + part(own - inside, own, total - having)
        + part(having - inside, total - own, having)
        + part(total - own - having + inside, total - own, total - having)
    )
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    typical = exact("complaints_with_word") * exact("_all") > exact("_with") * exact("complaints")
    scored = rows.where(typical).withColumn("score", round_half_up(score, 4))
    return _best(scored, "product_id", "word_rank", [F.desc("score"), F.col("word")], k).select(
        "product_id", "word_rank", "word", "complaints_with_word", "complaints", "score"
    )
