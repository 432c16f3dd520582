"""Keyword text rules: normalization of every title and brand, and worked examples."""

from __future__ import annotations

import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from glowcast.functions.text import fallback_keyword, probe_keyword
from glowcast.operators import keywords as kw
from glowcast.sources.tables import read_table

# Made-up catalog rows with accents, marks, odd spaces and marketing words.
AWKWARD = [
    ("X1", "Dr. Zoë’s Glow™+", "Acmé"),
    ("X2", "Jumbo Oat Balm Mini", "Acmé"),
    ("X3", "Pore Minimizing Toner", "  L’Atelier  Skin  "),
    ("X4", "Azelaic 10% + Zinc 1%", None),
    ("X5", "Baker's Balm without Scent", "BAKER & CO."),
    ("X6", "Mini Oat Cleanser (2 oz)", "ÉCLAT\tLab"),
    ("X7", "jumbo duo Travel Size Retinol 5 percent Serum", "ﬁne ﬂora"),
    ("X8", "Limited Edition  Glow  Drops with Vitamin C and More", "　Oda　"),
    ("X9", "", ""),
]


def fold(text: str) -> str:
    return "".join(ch for ch in unicodedata.normalize("NFKD", text) if not unicodedata.combining(ch))


def normalize_keyword(text):
    if text is None:
        return None
    out = fold(text).lower()
    out = re.sub("['‘’]", "", out)
    out = re.sub(r"[^a-z0-9\s+]", " ", out)
    return " ".join(out.split())


def normalize_brand(text):
    if text is None:
        return None
    return " ".join(fold(text).lower().split())


def _catalog(spark, folder):
    return read_table(spark, folder, "products")


def _awkward(spark):
    return spark.createDataFrame(AWKWARD, "product_id string, product_name string, brand_name string")


@pytest.fixture(params=["small", "odd", "awkward"])
def catalog(request, spark, small_dir, odd_dir):
    if request.param == "awkward":
        return _awkward(spark)
    return _catalog(spark, small_dir if request.param == "small" else odd_dir)


def _rows(df, key="product_id"):
    return {r[key]: r for r in df.collect()}


def test_normalize_keywords(catalog):
    got = _rows(kw.normalize_keywords(catalog))
    for row in catalog.select("product_id", "product_name").collect():
        assert got[row.product_id]["keyword"] == normalize_keyword(row.product_name), row.product_name


def test_normalize_brands(catalog):
    got = _rows(kw.normalize_brands(catalog))
    for row in catalog.select("product_id", "brand_name").collect():
        assert got[row.product_id]["brand_normalized"] == normalize_brand(row.brand_name), row.brand_name


def test_clean_titles(spark):
    got = {r.product_id: r.clean_title for r in kw.clean_titles(_awkward(spark)).collect()}
    assert got == {
        "X1": "dr zoes glowtm+", "X2": "oat balm mini", "X3": "pore minimizing toner", "X4": "azelaic 10 + zinc 1",
        "X5": "bakers balm", "X6": "mini oat cleanser", "X7": "retinol serum", "X8": "glow drops", "X9": "",
    }


def test_probe_keywords(spark):
    probe = probe_keyword(F.col("brand_name"), F.col("product_name")).alias("probe")
    got = {r.product_id: r.probe for r in _awkward(spark).select("product_id", probe).collect()}
    assert got == {
        "X1": "acmé dr. zoë’s glow™+", "X2": "acmé oat balm mini", "X3": "l’atelier skin pore minimizing toner mini",
        "X4": "nan azelaic 10% + zinc 1%", "X5": "baker & co. baker's balm", "X6": "éclat lab mini oat cleanser mini",
        "X7": "ﬁne ﬂora retinol 5 percent serum", "X8": "oda glow drops", "X9": "",
    }


def test_fallback_keywords(spark):
    rows = [("Acme", "jumbo Oat Balm (2 oz) with Honey"), ("Acme", "Mini Pore Toner"), (None, "Oat Balm"), ("Acme", "One Two Three Four Five Six")]
    keyword = fallback_keyword(F.col("b"), F.col("t")).alias("k")
    got = [r.k for r in spark.createDataFrame(rows, "b string, t string").select(keyword).collect()]
    assert got == ["acme oat balm", "acme mini pore toner mini", None, "acme one two three four five"]


def test_normalization_is_idempotent(catalog):
    once = kw.normalize_keywords(catalog).select("product_id", F.col("keyword").alias("product_name"))
    twice = _rows(kw.normalize_keywords(once))
    for row in once.collect():
        assert twice[row.product_id]["keyword"] == row.product_name
