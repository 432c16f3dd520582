"""Similar ingredient lists against all pairs, and correlations against plain formulas, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import numpy as np
import pyarrow as pa
import pytest
from glowcast.operators.correlation import ingredient_product_correlation

LISTS = "id string, items array<string>"


def all_pairs(lists, threshold):
    sets = {i: set(items) for i, items in lists if items}
    pairs = {}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and shared / len(sets[a] | sets[b]) >= threshold:
                pairs[a, b] = (shared, shared / len(sets[a] | sets[b]))
    return pairs


def test_correlation_of_shared_weeks(spark):
    week = lambda i: dt.date(2026, 1, 4) + dt.timedelta(weeks=i)
    series = lambda key, rows: spark.createDataFrame([(week(i), k, v) for k, values in rows.items() for i, v in values], f"date date, {key} string, normalized_search_interest double")
    draw = random.Random(3)
    noise = {"n1": [(i, draw.uniform(0, 100)) for i in range(30)], "n2": [(i, draw.uniform(0, 100)) for i in range(10, 45)]}
    ingredients = series("ingredient_name", {"a": [(0, 10.0), (1, 20.0), (2, None), (3, 30.0)], "flat": [(i, 0.1) for i in range(4)], "none": [(0, None)], "n1": noise["n1"]})
    products = series("product_id", {"P": [(0, 1.0), (1, 2.0), (2, 50.0), (3, 3.0)], "twice": [(0, 1.0), (0, 3.0), (0, None), (1, 4.0)], "late": [(9, 1.0)], "n2": noise["n2"]})
    bridge = spark.createDataFrame([(i, p) for i in ("a", "flat", "none", "n1") for p in ("P", "twice", "late", "n2", "unknown")], "ingredient_name string, product_id string")
    found = {(r.ingredient_name, r.product_id): (r.shared_weeks, r.correlation) for r in ingredient_product_correlation(bridge, ingredients, products).collect()}
    x, y = dict(noise["n1"]), dict(noise["n2"])
    both = sorted(x.keys() & y.keys())
    assert found.pop(("n1", "n2")) == (20, pytest.approx(statistics.correlation([x[i] for i in both], [y[i] for i in both]), abs=1e-6))
    assert {k: v for k, v in found.items() if k[0] != "n1"} == {("a", "P"): (3, 1.0), ("a", "twice"): (2, 1.0), ("flat", "P"): (4, None), ("flat", "twice"): (2, None)}
    assert found["n1", "late"] == (1, None)
