"""Archive round trip and URL rules. All pages are made up for the tests."""

from __future__ import annotations

import hashlib

from stay_analytics.llm import capture_index, url_filters

PAGES = "page_id long, url string, html string"


def test_archive_round_trip(spark, tmp_path):
    long, folder = "<p>é\r\n\r\nWARC/1.0\r\n</p>" * 20, f"file://{tmp_path}/archive"
    rows = [(3, "https://a.example.com/x", long), (1, "https://b.example.com/", long), (2, None, "short"), (4, "no url\r\nat all", "short"), (5, "https://a.example.com/x", None), (6, "https://a.example.com/x?y", long + "!")]
    capture_index.write_archive(spark.createDataFrame(rows, PAGES), folder)
    found = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.payload) for r in capture_index.read_archive(spark, folder, payloads=True).collect()}
    for page, _, html in rows:
        payload = (html or "").encode()
        revisit = page == 3
        expected = (len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if revisit else "response", 1 if revisit else None, None if revisit else payload)
        assert found[page] == expected
    assert sorted(c["page_id"] for c in capture_index.find_captures(spark, folder, "https://a.example.com/x")) == [3, 5]
    assert capture_index.find_captures(spark, folder, "https://c.example.com/") == []


def test_url_rules(spark):
    rows = [
        (1, "http://www.Example.org/es/1", "www.example.org", "/es/1", "example.org/es/", "block"),
        (2, "http://example.org/en/2?q=://", "example.org", "/en/2", "org/", "allow"),
        (3, "http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        (4, "https://x.com/de/#a", "x.com", "/de/", "com/de/", "block"),
        (5, "https://x.com", "x.com", "", None, "allow"),
        (8, "http://com,x/de/", "com,x", "/de/", None, "allow"),
        (9, "http://example,x.org/es/a", "example,x.org", "/es/a", "org/", "allow"),
        (6, None, "", "", None, "allow"),
        (7, "example.org/es/", "", "", None, "allow"),
        (7, "example.org/es/", "", "", None, "allow"),
    ]
    rules = spark.createDataFrame([*url_filters.DEFAULT_RULES, (None, "com", "/")], "verdict string, host string, path string")
    pages = spark.createDataFrame([(r[0], r[1], None) for r in rows], PAGES)
    found = url_filters.filter_urls(pages, rules).collect()
    assert sorted(map(tuple, found), key=str) == sorted(((r[0], *r[2:]) for r in rows), key=str)
    assert url_filters.filter_urls(pages.limit(0), rules).count() == 0
