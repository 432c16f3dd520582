"""Shingle-set links against a comparison of every pair, on texts made up for the test."""

import random
import re

import pytest

from glowcast.llm import jaccard_join
from glowcast.llm.jaccard_join import allocate, similar_documents

SCHEMA = "doc_id long, text string, n_shingles string"


def plain_components(rows, n, share):
    sets = {}
    for doc_id, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()
    root = {d: d for d in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and sets[b] and len(sets[a] & sets[b]) * share[1] >= len(sets[a] | sets[b]) * share[0]:
                low, high = sorted((root[a], root[b]))
                root = {d: low if r == high else r for d, r in root.items()}
    return {d: (len(sets[d]), root[d]) for d in sets}


def made_up_rows(seed):
    draw = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = [None, "", " \t\n", "One", "one", "one two", "ONE  two\n", "É", "é"]
    for length in (4, 9, 12, 20, 60, 150):
        base = [draw.choice(vocabulary) for _ in range(length)]
        for changes in (0, 0, 1, 1, 1, 2, 2, 3, 4, 5):
            words = list(base)
            for _ in range(changes):
                words[draw.randrange(length)] = draw.choice(vocabulary)
            rows.append(" ".join(words))
    rows.append(" ".join(draw.choice(vocabulary) for _ in range(30_000)))
    return [(i * 3 % 101, t, "clash") for i, t in enumerate(rows)]


@pytest.mark.parametrize("n,share", [(3, (90, 100)), (5, (80, 100)), (2, (50, 100))])
def test_equals_all_pairs(spark, n, share):
    rows = made_up_rows(n)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(spark.createDataFrame(rows, SCHEMA), n, share).collect()}
    assert got == plain_components(rows, n, share)


@pytest.mark.parametrize("n,share", [(3, (90, 100)), (2, (50, 100))])
def test_equals_all_pairs_where_many_sets_meet(spark, monkeypatch, n, share):
    monkeypatch.setattr(jaccard_join, "COMPARED", 1)
    test_equals_all_pairs(spark, n, share)


@pytest.mark.parametrize("few_copies", [0, 2])
def test_texts_are_shuffled_before_indexing_only_where_copies_are_many(spark, monkeypatch, few_copies):
    plans, stored = {}, jaccard_join.stored

    def seen(df, label):
        plans[label] = df._jdf.queryExecution().optimizedPlan().toString()
        return stored(df, label)

    monkeypatch.setattr(jaccard_join, "stored", seen)
    monkeypatch.setattr(jaccard_join, "FEW_COPIES", few_copies, raising=False)
    test_equals_all_pairs(spark, 3, (90, 100))
    assert ("Join" in plans["pairs"]) == (few_copies > 1)


def test_variants_too_far_apart_to_link_are_not_paired(spark, monkeypatch):
    """Texts made up from one text, each with words of its own: most pairs of them are never compared."""
    draw = random.Random(7)
    base = [f"w{i}" for i in range(700)]
    rows = []
    for i in range(300):
        words = list(base)
        for place in draw.sample(range(700), 45 if i % 3 else 20):
            words[place] = f"own{i}x{place}"
        rows.append((i, " ".join(words), None))
    compared, links = [], jaccard_join._links

    def counted(pairs, sets, share):
        compared.append(pairs.count())
        return links(pairs, sets, share)

    monkeypatch.setattr(jaccard_join, "_links", counted)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(spark.createDataFrame(rows, SCHEMA), 3).collect()}
    assert got == plain_components(rows, 3, (80, 100))
    assert max(compared) < len(rows) * (len(rows) - 1) / 2 / 3


def test_repeated_rows_null_ids_and_empty_table(spark):
    rows = [(5, "a b c d", None), (5, "a b c d", None), (None, "a b c d", None), (None, "x", None)]
    got = sorted(similar_documents(spark.createDataFrame(rows, SCHEMA), 3).collect(), key=str)
    assert [(r.doc_id, r.component_id) for r in got] == [(5, 5), (5, 5), (None, None), (None, 5)]
    assert similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_different_texts_with_one_id_keep_their_links(spark):
    """A near copy of the second text of an id, and near copies whose rows have no id."""
    text = lambda start, last: " ".join(f"{start}{i}" for i in range(60)) + f" {last}"
    rows = [(5, text("a", "x"), None), (5, text("b", "x"), None), (9, text("b", "y"), None), (None, text("c", "x"), None), (7, text("c", "y"), None)]
    found = {(r.doc_id, r.component_id) for r in similar_documents(spark.createDataFrame(rows, SCHEMA), 3).collect()}
    assert found == {(5, 5), (9, 5), (None, 7), (7, 7)}


def test_allocation_covers_every_difference():
    for top in (1, 5, 11, 40, 700):
        for documents in (10, 10**6, 10**12):
            exact, fuzzy = allocate(top, (80, 100), documents)
            assert exact + 2 * fuzzy > 2 * top * 20 // 180
