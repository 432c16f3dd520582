"""Best inner products against a comparison of every pair, on vectors made up for the test."""

import math
import random

import numpy as np
import pytest

from glowcast.llm import top_k
from glowcast.llm.top_k import exact_floats, norms_left, search_block, top_inner_products


def test_equals_all_pairs(spark):
    draw = random.Random(3)
    rows = [(i, [draw.uniform(-1, 1) for _ in range(20)]) for i in range(150)]
    rows += [(150, rows[0][1]), (151, rows[0][1])]  # ties
    odd = [(152, None), (153, [float("nan")] * 20), (154, [None] * 20), (155, [float("inf")] * 20)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    sound = {r.vec_id: [math.floor(256 * x) for x in r.embedding] for r in vectors.where("vec_id < 152").collect()}
    expected = []
    for q in (i for i in sound if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(sound[q], v)), i) for i, v in sound.items() if i != q)
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)]
    got = top_inner_products(vectors, vectors.where("vec_id % 50 = 0")).collect()
    assert sorted(map(tuple, got)) == sorted(expected)
    assert top_inner_products(vectors.limit(0), vectors.limit(0)).count() == 0


@pytest.mark.parametrize("size,kind", [(1 << 8, np.float64), (1 << 28, np.int64)])
@pytest.mark.parametrize("dims,asked_dims,candidates", [(20, 20, 300), (30, 9, 300), (9, 30, 300), (20, 20, 3), (0, 4, 3)])
def test_queries_that_go_together_get_their_own_best(monkeypatch, size, kind, dims, asked_dims, candidates):
    """Lengths differ a thousandfold, so most candidates are soon out of reach; some ids and vectors are repeated."""
    monkeypatch.setattr(top_k, "LONGEST", 20)
    draw = np.random.default_rng(4)
    data = draw.integers(-size, size, (dims, candidates)) // draw.choice([1, 30, 1000], candidates)
    data[:, -1:] = data[:, :1]
    queries, ids = draw.integers(-size, size, (asked_dims, 7)), np.arange(candidates) // 2 * 2
    fast, asked = exact_floats(data, queries)
    if dims:
        assert fast.dtype == asked.dtype == kind
    found = search_block(asked, np.arange(7), ids, fast, norms_left(fast), 5)
    expected = []
    for q in range(7):
        scores = sorted((-sum(int(a) * int(b) for a, b in zip(queries[:, q], data[:, i])), int(ids[i])) for i in range(candidates) if ids[i] != q)
        expected += [(q, i, -s) for s, i in scores[:5]]
    assert [tuple(map(int, row)) for row in zip(*found)] == expected
