"""Removed bytes against a count of every window, on texts made up for the test."""

import random
from collections import Counter

import pytest

from glowcast.llm.repeated_passages import without_repeats


def plain(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = sum(1 for i, g in enumerate(gone) if g and (not i or not gone[i - 1]))
        out.append((len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone) if not g)))
    return out


@pytest.mark.parametrize("block", [1 << 19, 300, 0])  # all buckets sorted, crowded ones counted, all counted
def test_equals_window_counts(spark, block):
    draw = random.Random(4)
    text = lambda n: "".join(draw.choice("abcdé \n") for _ in range(n))
    shared = [text(n) for n in (150, 199, 200, 201, 260, 900)]
    texts = [None, "", "short", "ha " * 300, "x" * 1000, "x" * 200, text(5000)]
    for passage in shared:
        texts += [text(draw.randrange(300)) + passage + text(draw.randrange(300)) for _ in range(3)]
    texts += [texts[-1], texts[-1], shared[-1] + shared[-2] + shared[-1]]
    near = list(texts[6])
    near[2500] = "Z"
    texts.append("".join(near))
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in without_repeats(spark.createDataFrame(rows, "doc_id long, text string, n_bytes string"), 200, block).collect()}
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in (got[i] for i in range(len(texts)))] == plain(texts, 200)


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
