"""Word lists and patterns that decide keyword and ingredient results.

These values must stay exactly as listed: changing an entry or the order of
the product-type rules changes which keywords and types are produced.
"""

from __future__ import annotations

# Ordered product-type rules: (regex over the cleaned title, type label).
# The first rule that matches wins, whatever its position in the title.
PRODUCT_TYPE_RULES: list[tuple[str, str]] = [
    (r"\blip sleeping mask\b", "lip mask"),
    (r"\bsleeping mask\b", "sleeping mask"),
    (r"\blip mask\b", "lip mask"),
    (r"\beye serum\b", "eye serum"),
    (r"\beye cream\b", "eye cream"),
    (r"\bface wash\b", "face wash"),
    (r"\bface cleanser\b", "cleanser"),
    (r"\bcleansing balm\b", "cleansing balm"),
    (r"\bcleansing oil\b", "cleansing oil"),
    (r"\bmakeup removing\b.*\bbalm\b", "cleansing balm"),
    (r"\btoner\b", "toner"),
    (r"\bprimer\b", "primer"),
    (r"\bdew drops\b", "serum"),
    (r"\bessence\b", "essence"),
    (r"\bmist\b", "mist"),
    (r"\bsunscreen\b", "sunscreen"),
    (r"\bspf\b", "sunscreen"),
    (r"\bserum\b", "serum"),
    (r"\bmoisturizer\b", "moisturizer"),
    (r"\bmoisturiser\b", "moisturizer"),
    (r"\bcream\b", "moisturizer"),
    (r"\blotion\b", "moisturizer"),
    (r"\bpeel(?:ing)? solution\b", "peel"),
    (r"\bpeel pads\b", "peel"),
    (r"\bpeel\b", "peel"),
    (r"\bargan oil\b", "argan oil"),
    (r"\bface oil\b", "face oil"),
    (r"\boil\b", "oil"),
    (r"\bmask\b", "mask"),
    (r"\bbalm\b", "balm"),
    (r"\bcleanser\b", "cleanser"),
]

# Title words that never become hero words.
STOPWORDS: list[str] = [
    "a", "an", "and", "for", "with", "the", "percent", "pure", "daily", "extra",
    "strength", "intense", "hydration", "hydrating", "gentle", "brightening",
    "dark", "spot", "removing", "makeup", "meltaway", "limited", "edition",
    "jumbo", "duo", "travel", "size", "refillable", "mini", "skincare", "face",
    "facial", "formula", "treatment", "solution", "concentrate", "complex",
    "advanced", "repair", "cream", "lotion", "serum", "cleanser", "toner",
    "moisturizer", "sunscreen", "mask", "balm", "oil", "peel", "mist",
    "essence", "wash", "cleansing", "sleeping", "lip", "eye",
]

# Leading words that join the next word into one hero phrase.
PHRASE_LEADS: list[str] = ["green", "beauty", "daily", "super"]

# Marketing words removed from titles (whole words).
MARKETING_WORDS: list[str] = ["limited edition", "jumbo", "duo", "travel size", "refillable"]

# Words that start a trailing phrase cut from titles.
SUFFIX_LEADS: list[str] = ["with", "intense", "refillable", "and"]

# Ingredient keys whose plain name is ambiguous outside skincare; their
# search keyword drops parentheticals and gets a skincare suffix.
AMBIGUOUS_INGREDIENT_KEYS: list[str] = [
    "citricacid", "caffeine", "lacticacid", "cholesterol",
    "ascorbicacid", "ascorbicacid(vitaminc)",
    "malicacid", "tartaricacid", "linoleicacid",
    "titaniumdioxide", "titaniumdioxide(ci77891)",
    "zincoxide", "adenosine", "ubiquinone", "resveratrol",
    "quercetin", "papain", "bromelain", "tranexamicacid", "tocopherol",
]

# Suffix appended to ambiguous ingredient keywords.
SKINCARE_SUFFIX = " in skincare"

# Ingredient keys left out of the trend cohort (label forms nobody searches).
COHORT_EXCLUDED_KEYS: list[str] = ["l(+)lacticacid"]

# Default anchor keyword of product fetch batches.
PRODUCT_ANCHOR = "face moisturizer"

# Default anchor keyword of ingredient fetch batches.
INGREDIENT_ANCHOR = "retinol"

# Catalog category the product jobs keep.
SKINCARE_CATEGORY = "Skincare"

# Anchor score weights and fallbacks (a missing metric takes the fallback).
ANCHOR_TARGET_MEAN = 35.0
ANCHOR_SCORE_TERMS: list[tuple[str, float, float]] = [
    ("avg_zero_share", 0.35, 1.0),
    ("avg_low_share_le_5", 0.20, 1.0),
    ("avg_cv", 0.20, 10.0),
    ("avg_high_share_ge_90", 0.10, 1.0),
]
ANCHOR_MEAN_WEIGHT = 0.15
ANCHOR_MEAN_FALLBACK = 2.0
