"""Ingredient effects against a direct solution of the same least-squares problem, on made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from glowcast.operators.effects import ingredient_rating_effects

BRIDGE = "ingredient_name string, product_id string"
REVIEWS = "product_id string, rating long"


def effects(spark, formulas, reviews, penalty, exact=4096):
    bridge = spark.createDataFrame([(i, p) for p, items in formulas.items() for i in items], BRIDGE)
    rows = ingredient_rating_effects(bridge, spark.createDataFrame(reviews, REVIEWS), penalty, exact).collect()
    return {r.ingredient_name: (r.product_count, r.review_count, r.effect) for r in rows}


@pytest.mark.parametrize("exact", [0, 4096])
def test_equals_direct_solution(spark, exact):
    draw = random.Random(4)
    names = [f"i{n}" for n in range(15)]
    formulas = {f"P{p}": ["water", *draw.sample(names, draw.randrange(1, 7))] for p in range(40)}
    for items in formulas.values():
        items += ["twin"] * ("i3" in items)
    reviews = [(draw.choice([*formulas, "other"]), draw.choice([None, 1, 2, 3, 4, 5])) for _ in range(500)]
    rated = [(p, r) for p, r in reviews if r and p in formulas]
    keys = sorted({i for p, _ in rated for i in formulas[p]})
    x = np.array([[1.0] + [float(k in formulas[p]) for k in keys] for p, _ in rated])
    ridge = np.diag([0.0] + [3.0] * len(keys))
    solved = np.linalg.solve(x.T @ x + ridge, x.T @ np.array([float(r) for _, r in rated]))[1:]
    found = effects(spark, formulas, reviews, 3.0, exact)
    assert found.keys() == set(keys)
    for key, effect in zip(keys, solved):
        holding = [p for p, _ in rated if key in formulas[p]]
        assert found[key] == (len(set(holding)), len(holding), pytest.approx(effect, abs=2e-6))
    assert found["twin"] == found["i3"]


def test_two_products_and_equal_ratings(spark):
    formulas = {"A": ["a"], "B": ["b"]}
    assert effects(spark, formulas, [("A", 5), ("B", 3)], 1.0) == {"a": (1, 1, 0.5), "b": (1, 1, -0.5)}
    assert effects(spark, formulas, [("A", 4), ("B", 4), ("B", 4)], 1.0) == {"a": (1, 1, 0.0), "b": (1, 2, 0.0)}
    assert effects(spark, formulas, [("A", None)], 1.0) == {}
