"""Pages written to an archive and found again by URL; all pages are made up for the test."""

import hashlib

from glowcast.llm.web_archive import find_captures, write_archive, write_index


def test_round_trip(spark):
    long = "<p>é</p>" * 200
    rows = [(1, "http://a.example/x", long), (2, "http://b.example/", long), (3, "http://a.example/x", "short"), (4, None, None), (5, "http://c.example:80/?q=1", "short")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: tuple(r)[1:] for r in find_captures(write_index(write_archive(pages)), pages.select("url")).collect()}
    expected = {}
    for page_id, _, html in rows:
        data = (html or "").encode()
        revisit = page_id == 1
        expected[page_id] = (len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", 2 if revisit else None)
    assert got == expected
