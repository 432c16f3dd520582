"""Judge URLs by many pattern rules, of which each URL runs only a few.

Every rule is a regular expression, and running all of them on each URL would cost
URLs times rules. A URL can only match a rule whose literal words it holds, so each
rule is filed under one of its words: the one that the fewest URLs hold. The words of
a URL fetch its candidate rules, and only these run. A rule without a whole word is a
candidate for every URL.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ALLOW, BLOCK = "allow", "block"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_TO_LOWER = str.maketrans(_UPPER, _LOWER)
_WORD = re.compile("[a-z0-9]+")


@dataclass(frozen=True)
class Rule:
    """``verdict`` for the URLs that ``pattern`` fits.

    A site rule (``example.com/en/``) fits its host and all subdomains where the URL's
    path starts with the rule's. A word rule starts with ``^`` and fits anywhere in host and
    path, in any case. In both, ``*`` stands for any characters and ``^`` for the edge
    of a word: a character other than a letter a-z or digit, or an end.
    """

    verdict: str
    pattern: str

    def __post_init__(self) -> None:
        if self.is_site and "/" not in self.pattern:
            raise ValueError(f"the site rule {self.pattern!r} needs a slash after its host")

    @property
    def is_site(self) -> bool:
        return not self.pattern.startswith("^")

    def regex(self) -> re.Pattern:
        """Matches ``host + path``."""
        special = {"*": ".*", "^": "(?:(?<![a-z0-9])|(?![a-z0-9]))"}
        body = "".join(special.get(c, re.escape(c)) for c in self.pattern)
        if self.is_site:
            return re.compile(r"(?:[^/]*\.)?" + body, re.DOTALL)
        return re.compile(".*?" + body, re.DOTALL | re.ASCII | re.IGNORECASE)

    def words(self) -> set[str]:
        """Words that every URL which the rule fits holds as whole words."""
        pattern = self.pattern.translate(_TO_LOWER)
        whole = lambda a, b: (a == 0 or pattern[a - 1] != "*") and b < len(pattern) and pattern[b] != "*"
        return {m.group() for m in _WORD.finditer(pattern) if whole(*m.span())}


class RuleIndex:
    """Rules filed under their rarest words; ``counts`` tells how many URLs hold a word."""

    def __init__(self, rules: Iterable[Rule], counts: dict[str, int]):
        self.filed: dict[str, list[tuple[Rule, re.Pattern]]] = defaultdict(list)
        self.always: list[tuple[Rule, re.Pattern]] = []
        for rule in rules:
            words = rule.words()
            place = self.filed[min(words, key=lambda w: (counts.get(w, 0), w))] if words else self.always
            place.append((rule, rule.regex()))

    def candidates(self, url: str) -> list[tuple[Rule, re.Pattern]]:
        words = set(_WORD.findall(url.translate(_TO_LOWER)))
        return [*self.always, *(entry for w in words if w in self.filed for entry in self.filed[w])]

    def fitting(self, url: str) -> Rule | None:
        """The rule that decides on ``host + path``.

        Site rules come before word rules. Of several, the longest decides; of equally long ones, one that blocks.
        """
        found = [rule for rule, regex in self.candidates(url) if regex.match(url)]
        return max(found, key=lambda r: (r.is_site, len(r.pattern), r.verdict == BLOCK, r.pattern), default=None)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path without query and fragment; both empty for a null or a URL without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^?#]*)", 1)
    host = F.regexp_extract(rest, "^[^/]*", 0)
    return F.translate(host, _UPPER, _LOWER), F.substr(rest, F.length(host) + 1)


def word_counts(urls: DataFrame, rules: Iterable[Rule]) -> dict[str, int]:
    """How many rows of ``urls`` hold each word of the rules in ``host`` or ``path``; one row per such word reaches the driver."""
    words = sorted(set().union(*(r.words() for r in rules)))
    if not words:
        return {}
    held = F.regexp_extract_all(F.translate(F.concat("host", "path"), _UPPER, _LOWER), F.lit("([a-z0-9]+)"))
    found = urls.select(F.explode(F.array_intersect(held, F.lit(words))).alias("word")).groupBy("word").count()
    return {word: n for word, n in found.collect()}


def judged(pages: DataFrame, rules: list[Rule], otherwise: str = ALLOW) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``word_rule`` and ``verdict`` added; existing columns of these names are replaced.

    ``rule`` is the site rule that decided, ``word_rule`` the word rule that did. Where both are
    null the verdict is ``otherwise``. Only ``url`` is looked at; every row stays, repeats included.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.drop("rule", "word_rule", "verdict").withColumns({"host": host, "path": path})
    index = RuleIndex(rules, word_counts(urls, rules))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [index.fitting(h + p) for h, p in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist(), strict=True)]
            added = {
                "rule": [r.pattern if r and r.is_site else None for r in found],
                "word_rule": [r.pattern if r and not r.is_site else None for r in found],
                "verdict": [r.verdict if r else otherwise for r in found],
            }
            yield pa.record_batch([*batch.columns, *(pa.array(v, pa.string()) for v in added.values())], names=[*batch.schema.names, *added])

    schema = StructType(list(urls.schema.fields)).add("rule", "string").add("word_rule", "string").add("verdict", "string")
    return urls.mapInArrow(judge, schema)
