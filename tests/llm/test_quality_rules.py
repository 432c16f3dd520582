"""Text counts against plain loops, and verdicts on made-up clean and junk text."""

import math
import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from glowcast.llm import quality_rules

TEXTS = [None, "", " \t\n", "one", "a a a a", "a b c a b c x\na b c\n\na b c\n \nq # $$ <é>", "x\x0by\x85z \r\nx", "é é é é é", "l\nl\nl \nl", "A b\n" * 400]


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered)


def test_counts_equal_plain_loops(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_words int")
    rows = quality_rules.judged(docs, [0.0] * quality_rules.BUCKETS).orderBy("doc_id").collect()
    assert [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows] == [plain_counts(t) for t in TEXTS]
    assert [r.base_failed for r in rows] == [True] * len(TEXTS)


def test_keeps_prose_and_rejects_decorated_text(spark):
    draw = random.Random(1)
    prose = lambda: " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.randrange(2, 9))) for _ in range(120)) + "."
    rows = [(i, prose() if i % 5 else prose().replace(" ", "### "), "x") for i in range(100)] + [(None, prose(), "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, trusted string")
    trusted = docs.where("doc_id < 50 and doc_id % 5 != 0").select("doc_id")
    judged = quality_rules.judged(docs, quality_rules.fit_weights(docs, trusted))
    assert judged.where(F.col("kept") != F.coalesce(F.col("doc_id") % 5 != 0, F.lit(True))).count() == 0
    assert set(quality_rules.fit_weights(docs, trusted.limit(0))) == {0.0}
    assert quality_rules.judged(docs.limit(0), [0.0] * quality_rules.BUCKETS).count() == 0


def test_rejects_spam_in_plain_words(spark):
    """Made-up words: spam has the shapes of prose and differs by its vocabulary only."""
    draw = random.Random(2)
    word = lambda letters: "".join(draw.choice(letters) for _ in range(draw.randrange(3, 9)))
    prose, spam = [word("abcdefgh") for _ in range(400)], [word("mnopqrst") for _ in range(400)]
    docs = spark.createDataFrame([(i, " ".join(draw.choices(prose if i % 4 else spam, k=120))) for i in range(200)], "doc_id long, text string")
    trusted = docs.where("doc_id < 100 and doc_id % 4 != 0").select("doc_id")
    judged = quality_rules.judged(docs, quality_rules.fit_weights(docs, trusted))
    assert judged.where(F.col("kept") != (F.col("doc_id") % 4 != 0)).count() == 0


def plain_buckets(text):
    """Buckets of shape pairs, and of words and word pairs, by a hash that works on plain values."""

    def bucket(size, *values):
        seed = 42
        for value in values:
            data = value.encode() if isinstance(value, str) else value.to_bytes(8, "little")
            seed = xxhash.xxh64_intdigest(data, seed)
        return (seed - (1 << 64) if seed >> 63 else seed) % size, seed

    shapes = re.sub("[0-9]+", "0", re.sub("[A-Z]{2,}", "AA", re.sub("[a-z\\x80-\\U0010ffff]+", "a", text or ""))).split()
    pairs = [bucket(quality_rules.SHAPES, *shapes[i : i + 2])[0] for i in range(max(len(shapes) - 1, min(len(shapes), 1)))]
    words = [bucket(quality_rules.WORDS, w) for w in (text or "").lower().split()]
    grams = [b for b, _ in words] + [bucket(quality_rules.WORDS, a, b)[0] for (_, a), (_, b) in zip(words, words[1:], strict=False)]
    return pairs, [quality_rules.SHAPES + g for g in grams]


def test_ratio_equals_plain_sums(spark):
    texts = [None, "", "One", "a b a b", "Der Bär 12 ÉA x1 ABC, abc!", "a b c d 99 a b", "a b x y"]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(3, "a b a b")], "doc_id long, text string")
    every = [*texts, "a b a b"]
    count = lambda chosen: Counter(b for t in chosen for part in plain_buckets(t) for b in part)
    good, counts, size = count(["a b a b", "a b a b", "a b c d 99 a b"]), count(every), quality_rules.SHAPES
    in_shapes = lambda c: sum(n for b, n in c.items() if b < size) + size
    share = sum(n for b, n in good.items() if b >= size) / sum(n for b, n in counts.items() if b >= size)

    def weight(b):
        if b < size:
            return math.log((good[b] + 1) / in_shapes(good)) - math.log((counts[b] + 1) / in_shapes(counts))
        return math.log((good[b] + 1) / (counts[b] * share + 1))

    weights = quality_rules.fit_weights(docs, spark.createDataFrame([(3,), (5,), (3,), (None,)], "doc_id long"))
    assert weights == pytest.approx([weight(b) for b in range(quality_rules.BUCKETS)])
    mean = lambda buckets: sum(map(weight, buckets)) / max(len(buckets), 1)
    found = {r.doc_id: r.llr for r in quality_rules.judged(docs, weights).collect()}
    assert found == pytest.approx({i: min(map(mean, plain_buckets(t))) for i, t in enumerate(texts)}, abs=1e-5)
