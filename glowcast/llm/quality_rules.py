"""Keep or reject documents by text counts and by how they compare with trusted text.

The main verdict rests on two log-likelihood ratios, and a document must pass both.
One looks at form: each word is reduced to its shape (runs of letters and digits
become one sign each, symbols stay), and the shape pairs of neighbouring words are
hashed into buckets. The other looks at content: it hashes the lower-cased words and
word pairs themselves. Counts in trusted documents and in the whole corpus give every
bucket a weight; a document's ratio is the mean weight of its buckets. Tables,
decorations and shouting score far below trusted prose by their form in any language;
spam and boilerplate in plain words, by words that trusted documents lack.

All work is in DataFrame expressions; what is learned is one weight per bucket.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Buckets of shape pairs; those of words and word pairs come after them.
SHAPES, WORDS = 1 << 12, 1 << 16
BUCKETS = SHAPES + WORDS
SYMBOLS = "[#*$%&|<>]"
#: Trusted ids that are broadcast at most, 8 MB.
BROADCAST_IDS = 1_000_000


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, also where ``body`` uses it in a lambda."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def _repeated_windows(words: Column, n: int = 3) -> Column:
    """Words inside n-word windows that occur at least twice in the text, first occurrence included."""

    def covered(windows: Column) -> Column:
        def places(ordered: Column) -> Column:
            twice = lambda x, i: (x["h"] == F.get(ordered, i - 1)["h"]) | (x["h"] == F.get(ordered, i + 1)["h"])
            return F.sort_array(F.transform(F.filter(ordered, lambda x, i: F.coalesce(twice(x, i), F.lit(False))), lambda x: x["i"]))

        def total(at: Column) -> Column:
            gaps = F.transform(at, lambda p, i: F.least(F.lit(n), F.coalesce(F.get(at, i + 1) - p, F.lit(n))))
            return F.aggregate(gaps, F.lit(0).cast("long"), lambda a, g: a + g)

        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(_bind(_bind(ordered, places), total))

    hashed = F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, n)]))
    return _bind(F.slice(hashed, F.lit(1), F.greatest(F.size(words) - (n - 1), F.lit(0))), covered)


def text_counts(text: Column) -> dict[str, Column]:
    """Counts over one text; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    letters = lambda w: F.length(F.array_join(w, "")).cast("long")
    names = ("n_words", "word_chars", "n_repeat_words")
    whole = lambda w: F.struct(*(c.alias(n) for n, c in zip(names, (F.size(w).cast("long"), letters(w), _repeated_windows(w)), strict=True)))
    return {
        "_words": _bind(_words(text), whole),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": _bind(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")),
    }


def _shapes(text: Column) -> Column:
    """Each word's shape: runs of lower-case or non-ASCII letters, of capitals and of digits become one sign each."""
    shape = F.regexp_replace(text, r"[a-z\x{80}-\x{10FFFF}]+", "a")
    return _words(F.regexp_replace(F.regexp_replace(shape, "[A-Z]{2,}", "AA"), "[0-9]+", "0"))


def _bucket(size: int, first: int, *values: Column) -> Column:
    return (F.pmod(F.xxhash64(*values), F.lit(size)) + first).cast("int")


def _neighbours(words: Column) -> Column:
    """Every word but the last, for pairs with the next one; a single word stays, to make a pair with nothing."""
    return F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.least(F.size(words), F.lit(1))))


def mean_weights(text: Column, table: Column) -> tuple[Column, Column]:
    """Mean weight of a text's shape pairs, and of its lower-cased words and word pairs; 0 without words."""

    def mean(items: Column, *weights: Callable[[Column, Column, Column], Column]) -> Column:
        """``weights`` get the items, one of them and its place; null ones don't count."""
        total = lambda weight: F.aggregate(F.transform(items, lambda x, i: F.get(table, weight(items, x, i))), F.lit(0.0), lambda a, b: a + F.coalesce(b, F.lit(0.0)))
        return sum((total(w) for w in weights), F.lit(0.0))

    shape = lambda w: mean(_neighbours(w), lambda _, x, i: _bucket(SHAPES, 0, x, F.get(w, i + 1))) / F.greatest(F.size(_neighbours(w)), F.lit(1))
    pair = lambda h, x, i: F.when(i + 1 < F.size(h), _bucket(WORDS, SHAPES, x, F.get(h, i + 1)))
    word = lambda h: mean(h, lambda _, x, i: (F.pmod(x, F.lit(WORDS)) + SHAPES).cast("int"), pair) / F.greatest(2 * F.size(h) - 1, F.lit(1))
    text = F.coalesce(text, F.lit(""))
    hashes = F.transform(_words(F.lower(text)), lambda w: F.xxhash64(w))
    return _bind(_shapes(text), shape), _bind(hashes, word)


def bucket_counts(docs: DataFrame) -> dict[int, int]:
    """How often ``docs`` hold each bucket; one row per bucket reaches the driver.

    Words are unrolled into rows, which is cheaper than arrays of buckets, and counted before anything is shuffled.
    """
    text = F.coalesce("text", F.lit(""))
    arrays = docs.select(_words(F.lower(text)).alias("w"), _shapes(text).alias("s"))
    rest = lambda c: F.slice(c, F.lit(2), F.greatest(F.size(c), F.lit(1)))
    rows = arrays.select(F.size("s").alias("n"), F.explode(F.arrays_zip("w", rest("w").alias("w2"), "s", rest("s").alias("s2"))).alias("x")).select("n", "x.*")
    word, next_word = F.xxhash64("w"), F.xxhash64("w2")
    buckets = F.array(
        (F.pmod(word, F.lit(WORDS)) + SHAPES).cast("int"),
        F.when(F.col("w2").isNotNull(), _bucket(WORDS, SHAPES, word, next_word)),
        F.when(F.col("s2").isNotNull() | (F.col("n") == 1), _bucket(SHAPES, 0, "s", "s2")),
    )
    counts = rows.select(F.explode(buckets).alias("bucket")).groupBy("bucket").count()
    return {bucket: n for bucket, n in counts.collect() if bucket is not None}


def fit_weights(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """Log-likelihood ratio of each bucket, trusted documents against all documents.

    ``trusted`` holds the ``doc_id`` of trusted documents. Shape counts are smoothed
    with one count per bucket. Most words are rare, so a word bucket's trusted count is
    compared with the count expected from the corpus, one added to both: what
    is too rare to judge weighs about 0. Trusted documents should cover each common
    language, as its words count against it otherwise. Without trusted text every weight is 0.
    """
    known = trusted.select("doc_id").where("doc_id is not null").distinct()
    # A few ids go to every task; of many, the documents are shuffled as plain text.
    known = F.broadcast(known) if known.count() <= BROADCAST_IDS else known
    good, every = [0] * BUCKETS, [0] * BUCKETS
    for table, found in ((good, bucket_counts(docs.join(known, "doc_id", "left_semi"))), (every, bucket_counts(docs))):
        for bucket, n in found.items():
            table[bucket] = n
    if not any(good):
        return [0.0] * BUCKETS
    t, n = sum(good[:SHAPES]) + SHAPES, sum(every[:SHAPES]) + SHAPES
    shapes = [math.log((g + 1) / t) - math.log((e + 1) / n) for g, e in zip(good[:SHAPES], every[:SHAPES], strict=True)]
    share = sum(good[SHAPES:]) / sum(every[SHAPES:])
    return shapes + [math.log((g + 1) / (e * share + 1)) for g, e in zip(good[SHAPES:], every[SHAPES:], strict=True)]


def judged(docs: DataFrame, weights: list[float], threshold: float = -0.5) -> DataFrame:
    """``docs`` with the text counts, ``llr``, ``base_failed`` and ``kept`` added.

    A document fails the base rules with under 50 words, or with more than half
    of its words in repeated three-word windows. Of the others, those whose ``llr``,
    the lower of the mean weights of shapes and of words, is at least ``threshold`` are kept. Null texts count as empty
    and are rejected. Added columns replace existing ones of the same name.
    """
    table = F.from_json(F.lit(json.dumps([round(w, 6) for w in weights])), "array<double>")
    out = docs.withColumns(text_counts(F.col("text")) | {"llr": F.least(*mean_weights(F.col("text"), table))})
    out = out.withColumns({k: F.col(f"_words.{k}") for k in ("n_words", "word_chars", "n_repeat_words")}).drop("_words")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return out.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("llr") >= threshold))
