"""Revisits take over the latest earlier response of their page, if it still holds."""

from __future__ import annotations

import collections
import datetime as dt

from brokerstat.llm.revisits import canonical_url, latest_responses, resolve_revisits, shared_out

SCHEMA = "capture_id long, url string, captured_at timestamp, is_revisit boolean, headers map<string,string>, body string"


def test_revisits(spark):
    at = lambda minutes: dt.datetime(2024, 1, 1) + dt.timedelta(minutes=minutes)
    captures = spark.createDataFrame([
        (1, "http://Site.org/a?y=2&x=1#top", at(0), False, {"ETag": '"1"', "Content-Length": "9", "Age": "1"}, "first"),
        (2, "https://site.org:443/a?x=1&y=2", at(10), True, {"etag": 'W/"1"', "Content-Length": "0", "age": "2"}, None),
        (3, "http://site.org/a?x=1&y=2", at(300), False, {"ETag": '"2"'}, "second"),
        (4, "http://site.org/a?x=1&y=2", at(300), True, {"ETag": '"1"'}, None),      # not earlier than 3
        (5, "http://site.org/a?x=1&y=2", at(900), True, {"ETag": '"1"'}, None),      # 3 has another tag
        (6, "http://site.org/a?x=1&y=2", at(901), True, None, None),                 # nothing to check
        (7, "http://site.org/b", at(902), True, {"ETag": '"1"'}, None),
        (8, None, at(903), True, {}, None),
        (9, "http://site.org/a?x=1&y=2", None, True, {}, None),
    ], SCHEMA)
    got = {r["capture_id"]: r for r in resolve_revisits(captures).collect()}
    assert {i: (r["outcome"], r["response_id"], r["body"]) for i, r in got.items()} == {
        2: ("resolved", 1, "first"), 4: ("resolved", 1, "first"), 5: ("changed", 3, None), 6: ("resolved", 3, "second"),
        7: ("missing", None, None), 8: ("missing", None, None), 9: ("missing", None, None)}
    assert got[2]["headers"] == {"etag": 'W/"1"', "content-length": "9", "age": "2"}
    assert resolve_revisits(captures.limit(0)).count() == 0


def test_null_and_repeated_ids(spark):
    at = lambda minutes: dt.datetime(2024, 1, 1) + dt.timedelta(minutes=minutes)
    captures = spark.createDataFrame(
        [(1, "a.org/x", at(0), False, {"ETag": '"1"'}, "one")] * 3           # a response stored three times
        + [(2, "a.org/x", at(5), True, {"ETag": '"1"'}, None)] * 2           # a revisit stored twice
        + [(None, "a.org/x", at(6), True, {"ETag": '"1"'}, None),
           (None, "a.org/y", at(0), False, {"ETag": '"2"'}, "two"),
           (None, "a.org/y", at(200), True, {"ETag": '"2"'}, None),
           (1, "a.org/z", at(0), False, {"ETag": '"3"'}, "three"),           # another response with the same id
           (3, "a.org/z", at(7), True, {"ETag": '"3"'}, None)], SCHEMA)
    got = [(r["url"], r["capture_id"], r["outcome"], r["response_id"], r["body"]) for r in resolve_revisits(captures).collect()]
    assert sorted(got, key=str) == sorted([
        ("a.org/x", 2, "resolved", 1, "one"), ("a.org/x", 2, "resolved", 1, "one"), ("a.org/x", None, "resolved", 1, "one"),
        ("a.org/y", None, "resolved", None, "two"), ("a.org/z", 3, "resolved", 1, "three")], key=str)


def test_many_revisits_of_one_response(spark):
    """A response with most of the revisits is shared out over tasks; each revisit still gives one row."""
    at = lambda minutes: dt.datetime(2024, 1, 1) + dt.timedelta(minutes=minutes)
    rows = [(0, "a.org", at(0), False, {}, "hot"), (1, "b.org", at(0), False, {}, "cold"), (2, "b.org", at(1), True, {}, None)]
    rows += [(3 + i % 500, "a.org", at(1 + i % 7), True, {}, None) for i in range(1000)]
    captures = spark.createDataFrame(rows, SCHEMA)
    revisits, hot = shared_out(latest_responses(captures))
    assert [(r["page"], r["parts"]) for r in hot.collect()] == [("a.org/", 10)]
    assert revisits.groupBy("page", "part").count().agg({"count": "max"}).first()[0] < 200
    got = collections.Counter((r["capture_id"], r["body"]) for r in resolve_revisits(captures).collect())
    assert got == {(2, "cold"): 1} | {(3 + i, "hot"): 2 for i in range(500)}


def test_canonical_urls(spark):
    urls = spark.createDataFrame([("HTTP://A.org:80",), ("https://a.org/#x",), ("a.org.",)], "u string")
    assert {r[0] for r in urls.select(canonical_url(urls.u)).collect()} == {"a.org/"}
