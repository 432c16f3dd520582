"""Shared likes, complaint words, review lags and long trends against plain versions, on made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics
from collections import Counter
from itertools import combinations

import pytest

from glowcast.operators import preferences
from glowcast.operators.correlation import search_review_lag, sustained_trends

REVIEWS = "author_id string, product_id string, rating long, submission_time date, review_text string"
SERIES = "date date, product_id string, normalized_search_interest double"
START = dt.date(2026, 1, 4)


def catalog(spark, ids):
    return spark.createDataFrame([(i,) for i in ids], "product_id string")


@pytest.mark.parametrize("block", [2, 100])
def test_also_liked_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(preferences, "BLOCK", block)
    draw = random.Random(5)
    ids = [f"P{i}" for i in range(12)]
    rows = [(f"a{draw.randrange(25)}", draw.choice(ids + ["other"]), draw.choice([None, 1, 4, 5]), None, None) for _ in range(400)]
    rows += [("fan", p, 5, None, None) for p in ids] + [(None, p, 5, None, None) for p in ids] * 3
    found = preferences.also_liked_products(spark.createDataFrame(rows, REVIEWS), catalog(spark, ids + ["P1"]), 3, 4).collect()
    likers = {p: {a for a, q, r, *_ in rows if q == p and a and r and r >= 4} for p in ids}
    expected = []
    for p in ids:
        shared = {q: len(likers[p] & likers[q]) for q in ids if q != p}
        best = sorted((-round(n / math.sqrt(len(likers[p]) * len(likers[q])), 6), -n, q) for q, n in shared.items() if n >= 3)
        expected += [(p, i, q, -n, -s) for i, (s, n, q) in enumerate(best[:4], 1)]
    assert sorted(tuple(r) for r in found) == sorted(expected)


def test_reviews_are_counted_before_products_are_numbered(spark, monkeypatch):
    numbered, number = [], preferences.global_offsets
    monkeypatch.setattr(preferences, "global_offsets", lambda df, *a, **b: numbered.append(df) or number(df, *a, **b))
    # B has many reviews and only two likers; C and D share three of their four and three.
    rows = [("a", "B", 5, None, None)] * 9 + [(None, "C", 5, None, None), ("a", None, 5, None, None), ("b", "B", 4, None, None)]
    rows += [(a, p, 4, None, None) for p, likers in (("C", "abcd"), ("D", "abc")) for a in likers] * 2
    found = preferences.also_liked_products(spark.createDataFrame(rows, REVIEWS), catalog(spark, "BCDD")).collect()
    assert sorted(tuple(r) for r in found) == [("C", 1, "D", 3, 0.866025), ("D", 1, "C", 3, 0.866025)]
    plan = numbered[0]._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [product_id" in plan and "Aggregate [author_id" not in plan


def test_pairs_are_counted_where_baskets_arrive(spark):
    baskets = spark.createDataFrame([(list(range(0, 3000, 2)),), (list(range(0, 3000, 3)),), ([7],)], "liked array<long>")
    shared = preferences._shared(baskets, 2)
    rows = shared.collect()
    assert {(r.a, r.b) for r in rows} == set(combinations(range(0, 3000, 6), 2)) and {r.shared_reviewers for r in rows} == {2}


def test_complaint_words_equal_plain_counts(spark):
    draw = random.Random(8)
    vocabulary = ["Sticky", "greasy!", "broken", "crème", "smell", "leaks"]
    # Complaints made up for this test.
    rows = [(None, draw.choice("ABC"), draw.choice([1, 2, 5, None]), None, " ".join(draw.choices(vocabulary, k=3))) for _ in range(80)]
    rows += [(None, "A", 1, None, text) for text in ("", " !", None)] + [(None, "other", 1, None, "smell")]
    found = preferences.complaint_words(spark.createDataFrame(rows, REVIEWS), catalog(spark, "ABC"), 3).collect()
    plain = {"Sticky": "sticky", "greasy!": "greasy", "crème": "creme"}
    bad = [(p, {plain.get(w, w) for w in t.split()}) for _, p, r, _, t in rows if p != "other" and r in (1, 2) and t and t != " !"]
    expected = []
    for p in "ABC":
        own = [words for q, words in bad if q == p]
        scored = []
        for word in {w for words in own for w in words}:
            table = Counter((q == p, word in words) for q, words in bad)
            row = lambda side: table[side, True] + table[side, False]
            column = lambda has: table[True, has] + table[False, has]
            score = 2 * sum(n * math.log(n * len(bad) / (row(side) * column(has))) for (side, has), n in table.items() if n)
            if table[True, True] * len(bad) > column(True) * len(own):
                scored.append((-round(score, 4), word, table[True, True], len(own)))
        expected += [(p, i, word, n, of, -score) for i, (score, word, n, of) in enumerate(sorted(scored)[:3], 1)]
    assert sorted(tuple(r) for r in found) == sorted(expected)


def test_complaint_word_of_one_product(spark):
    rows = [(None, p, 1, None, t) for p, t in (("A", "leaks"), ("A", "LEAKS"), ("B", "smell"), ("B", "smell"))]
    found = preferences.complaint_words(spark.createDataFrame(rows, REVIEWS), catalog(spark, "AB")).where("product_id = 'A'").collect()
    assert [tuple(r) for r in found] == [("A", 1, "leaks", 2, 2, 5.5452)]


def test_reviews_follow_interest_after_a_week(spark):
    series = [(START + dt.timedelta(weeks=i), "P", v) for i, v in enumerate((1.0, 5.0, 2.0))] + [(START, "unseen", None)]
    reviews = [("a", "P", 5, START + dt.timedelta(days=7 * week + i % 7), None) for week, n in enumerate((0, 1, 5, 2)) for i in range(n)]
    reviews += [("a", "other", 5, START + dt.timedelta(days=27), None), ("a", "P", None, START, None)]
    found = search_review_lag(spark.createDataFrame(series, SERIES), spark.createDataFrame(reviews, REVIEWS), 4).collect()
    lags = {(r.product_id, r.lag_weeks): (r.weeks, r.correlation, r.is_best) for r in found}
    assert lags["P", 1] == (3, 1.0, True)
    assert [lags["P", i][0] for i in range(5)] == [3, 3, 2, 1, 0]
    assert [key for key, row in lags.items() if row[2]] == [("P", 1)]
    assert all(lags["unseen", i] == (0, None, False) for i in range(5))


def test_trends_equal_all_pairs_of_dates(spark):
    draw = random.Random(2)
    histories = {"example": [10.0, 20.0, 90.0, 40.0], "one": [3.0], "none": [None], "same": [4.0] * 5, "up": [float(i) for i in range(9)]}
    histories |= {f"r{i}": [draw.choice([None, 0.0, 1.0, 2.0, 7.0]) for _ in range(20)] for i in range(6)}
    rows = [(START + dt.timedelta(weeks=i), k, v) for k, values in histories.items() for i, v in enumerate(values)]
    found = {r.product_id: r for r in sustained_trends(spark.createDataFrame(rows, SERIES), "product_id").collect()}
    assert found.keys() == histories.keys()
    for name, values in histories.items():
        points = [(i, v) for i, v in enumerate(values) if v is not None]
        n, row = len(points), found[name]
        assert row.weeks == n
        if n < 2:
            assert (row.slope_per_week, row.trend_score, row.direction) == (None, None, "flat")
            continue
        pairs = list(combinations(points, 2))
        surplus = sum((q[1] > p[1]) - (q[1] < p[1]) for p, q in pairs)
        ties = sum(t * (t - 1) * (2 * t + 5) for t in Counter(v for _, v in points).values())
        score = surplus and (surplus - math.copysign(1, surplus)) / math.sqrt((n * (n - 1) * (2 * n + 5) - ties) / 18)
        assert row.slope_per_week == pytest.approx(statistics.median((q[1] - p[1]) / (q[0] - p[0]) for p, q in pairs))
        assert row.trend_score == pytest.approx(score)
        assert row.direction == ("rising" if score > 1.96 else "falling" if score < -1.96 else "flat")
    assert (found["example"].slope_per_week, found["up"].direction) == (10.0, "rising")
