"""URL verdicts against running every rule on every URL."""

import re

import pytest

from glowcast.llm.queries import URL_RULES
from glowcast.llm.url_rules import Rule, RuleIndex, judged

URLS = [
    None, "", "no scheme/com/", "http://", "http://com/x", "https://Example.COM/en/1", "https://www.example.com/en/", "https://a.www.example.com/en/2?x=/en/#y",
    "https://wwwexample.com/en/", "http://example.com", "http://example.com?q=/en/", "http://x.net/es/1", "http://net/fr/", "http://x.net/ES/1", "http://x.net/fr",
    "http://big-Casino.org/a", "http://casinos.org/a", "http://x.org/a/PILLS.html", "http://casino.com/", "ftp://a://b.com/c", "http://x.net\n/es/", "http://ü.net/es/é",
]


def split(url):
    if url is None or "://" not in url:
        return "", ""
    rest = re.split("[?#]", url.split("://", 1)[1], maxsplit=1)[0]
    host = rest.split("/", 1)[0]
    return re.sub("[A-Z]", lambda m: m.group().lower(), host), rest[len(host) :]


def plain(url):
    host, path = split(url)
    sites = []
    for rule in URL_RULES:
        if rule.is_site:
            site, start = rule.pattern.split("/", 1)
            if (host == site or host.endswith("." + site)) and path.startswith("/" + start):
                sites.append(rule)
    if sites:
        best = max(sites, key=lambda r: len(r.pattern))
        return host, path, best.pattern, best.verdict
    words = re.split("[^a-z0-9]+", (host + path).lower())
    return host, path, None, "block" if {"casino", "pills", "spam"} & set(words) else "allow"


def test_equals_every_rule_on_every_url(spark):
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(URLS * 2)], "page_id long, url string, rule string")
    rows = judged(pages, URL_RULES).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == [plain(u) for u in URLS * 2]
    assert judged(pages.limit(0), URL_RULES).count() == 0
    assert {r.verdict for r in judged(pages, [], "block").collect()} == {"block"}


def test_rules_are_filed_under_their_rarest_word():
    common, rare, anywhere = Rule("block", "example.com/en/"), Rule("block", "rare.com/en"), Rule("allow", "*/login*")
    index = RuleIndex([common, rare, anywhere], {"com": 90, "en": 50, "example": 40, "rare": 1})
    assert set(index.filed) == {"example", "rare"}
    assert [r for r, _ in index.candidates("x.com/en/")] == [anywhere]
    assert index.fitting("x.rare.com/english") == rare
    assert index.fitting("x.org/login.html") == anywhere


def test_site_rule_needs_a_slash():
    with pytest.raises(ValueError, match="slash"):
        Rule("block", "example.com")
