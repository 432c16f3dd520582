"""Text expressions for ingredient keys, product titles, brands and keywords.

Everything except the accent fold is a built-in Spark expression, so it runs
inside whole-stage code generation. The fold (Unicode NFKD, then dropping
combining marks) has no built-in and runs as one Arrow-batched pandas UDF.

Patterns that mirror Python ``re`` behaviour carry ``(?U)`` so that ``\\s``,
``\\d`` and ``\\b`` are Unicode-aware in Java as they are in Python.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType

from glowcast.functions.vocabulary import (
    MARKETING_WORDS,
    PRODUCT_TYPE_RULES,
    SUFFIX_LEADS,
)

# Characters deleted anywhere in an ingredient name to make its join key:
# any white space, or one of . " ' ] * : - ,
KEY_STRIP_PATTERN = r"""(?U)[\s."'\]*:\-,]"""
PARENS_PATTERN = r"\([^)]*\)"
APOSTROPHE_PATTERN = "['‘’]"
_MARKETING_ALT = "|".join(MARKETING_WORDS)
_SUFFIX_ALT = "|".join(SUFFIX_LEADS)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squash_key(c: Column | str) -> Column:
    """Ingredient join key: delete white space and . " ' ] * : - , anywhere, lower-case."""
    return F.lower(F.regexp_replace(_col(c), KEY_STRIP_PATTERN, ""))


def _fold_one(text):
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFKD", text)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


@pandas_udf(StringType())
def fold_accents(texts: pd.Series) -> pd.Series:
    """NFKD-decompose and drop combining marks ('é' -> 'e', '™' -> 'TM')."""
    return texts.map(_fold_one, na_action="ignore")


@pandas_udf(ArrayType(StringType()))
def fold_accents_array(arrays: pd.Series) -> pd.Series:
    """fold_accents applied to every element of an array of strings."""
    return arrays.map(
        lambda items: None if items is None else [_fold_one(x) for x in items],
        na_action="ignore",
    )


def trim_space(c: Column | str) -> Column:
    """Strip Unicode white space from both ends (``trim`` strips only spaces)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def collapse_space(c: Column | str) -> Column:
    """Turn every white-space run into one space and strip both ends."""
    return trim_space(F.regexp_replace(_col(c), r"(?U)\s+", " "))


def keyword_text(c: Column | str) -> Column:
    """Keyword normalization of text whose accents are already folded.

    Lower-case, delete apostrophes, turn anything other than a-z, 0-9, white
    space and '+' into a space, collapse white space and trim.
    """
    out = F.lower(_col(c))
    out = F.regexp_replace(out, APOSTROPHE_PATTERN, "")
    out = F.regexp_replace(out, r"(?U)[^a-z0-9\s+]", " ")
    return collapse_space(out)


def normalize_keyword(c: Column | str) -> Column:
    """Fold accents, then keyword_text. NULL stays NULL."""
    return keyword_text(fold_accents(_col(c)))


def normalize_brand(c: Column | str) -> Column:
    """Fold accents, strip, lower-case and collapse white space; punctuation stays."""
    folded = fold_accents(_col(c))
    return F.regexp_replace(F.lower(trim_space(folded)), r"(?U)\s+", " ")


def clean_title_folded(folded: Column) -> Column:
    """Title cleaning for keyword rules, on a title whose accents are folded.

    In order: delete parentheticals, marketing words, percentages and the
    trailing phrase from with/intense/refillable/and onwards (case ignored);
    then keyword_text.
    """
    out = F.regexp_replace(folded, PARENS_PATTERN, "")
    out = F.regexp_replace(out, rf"(?iU)\b({_MARKETING_ALT})\b", "")
    out = F.regexp_replace(out, r"(?iU)\b\d+\s*(?:%|percent)\b", "")
    out = F.regexp_replace(out, rf"(?iU)\s+({_SUFFIX_ALT}).*$", "")
    return keyword_text(out)


def clean_title(c: Column | str) -> Column:
    return clean_title_folded(fold_accents(_col(c)))


def product_type(clean: Column | str, rules: list[tuple[str, str]] | None = None) -> Column:
    """Label of the first rule whose regex matches the cleaned title, else NULL."""
    rules = PRODUCT_TYPE_RULES if rules is None else rules
    c = _col(clean)
    expr = None
    for pattern, label in rules:
        cond = c.rlike(f"(?i){pattern}")
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr if expr is not None else F.lit(None).cast("string")


def strip_parentheticals(c: Column | str) -> Column:
    """Delete every '(' ... ')' part (and the white space before it), then trim."""
    return trim_space(F.regexp_replace(_col(c), r"\s*\([^)]*\)", ""))


def fallback_keyword(brand: Column | str, title: Column | str, words: int = 5) -> Column:
    """Fallback search keyword of the model layer, built from brand and title.

    Parentheticals and the lower-case marketing words go (case-sensitive);
    white space is collapsed; the trailing with/intense/refillable/and
    phrase is cut (any case); then lower(brand + ' ' + first ``words``
    words), plus ' mini' when the title contains 'mini' in any case. A NULL
    brand gives NULL.
    """
    t = _col(title)
    name = F.regexp_replace(t, PARENS_PATTERN, "")
    name = F.regexp_replace(name, rf"\b({_MARKETING_ALT})\b", "")
    name = trim_space(F.regexp_replace(name, r"\s+", " "))
    name = trim_space(F.regexp_replace(name, rf"(?i)\s+({_SUFFIX_ALT}).*$", ""))
    first_words = F.array_join(F.slice(F.split(name, " "), 1, words), " ")
    mini = F.when(F.lower(t).contains("mini"), F.lit(" mini")).otherwise(F.lit(""))
    return trim_space(F.lower(F.concat(_col(brand), F.lit(" "), first_words, mini)))


def probe_keyword(brand: Column | str, title: Column | str, words: int = 5) -> Column:
    """Probe form of the fallback keyword, as used to pick anchor probe terms.

    Marketing words go in any case; the brand is trimmed, a NULL brand is
    written 'nan'; ' mini' is added only when the keyword does not already
    end with it; white space is collapsed at the end.
    """
    t = _col(title)
    name = F.regexp_replace(t, PARENS_PATTERN, "")
    name = F.regexp_replace(name, rf"(?iU)\b({_MARKETING_ALT})\b", "")
    name = collapse_space(name)
    name = trim_space(F.regexp_replace(name, rf"(?iU)\s+({_SUFFIX_ALT}).*$", ""))
    tokens = F.filter(F.split(name, r"(?U)\s+"), lambda x: x != "")
    first_words = F.array_join(F.slice(tokens, 1, words), " ")
    brand_text = F.coalesce(trim_space(_col(brand)), F.lit("nan"))
    base = F.lower(trim_space(F.concat(brand_text, F.lit(" "), first_words)))
    needs_mini = F.lower(F.coalesce(t, F.lit(""))).contains("mini") & ~base.endswith(" mini")
    base = F.when(needs_mini, F.concat(base, F.lit(" mini"))).otherwise(base)
    return collapse_space(base)
