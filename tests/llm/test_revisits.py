import datetime as dt

import pytest
from pyspark.sql import functions as F

from civic_analytics.llm import revisits

# All captures and URLs are made up for the test.
SCHEMA = "capture_id long, url string, captured_at timestamp, kind string, status int, headers array<struct<name:string,value:string>>, source_id string"
DAY = dt.datetime(2024, 5, 1)


def capture(number, url, hours, kind, *headers, status=None):
    at = None if hours is None else DAY + dt.timedelta(hours=hours)
    return number, url, at, kind, status or (200 if kind == "response" else 304), [*headers] if headers != (None,) else None, "x"


@pytest.mark.parametrize(
    "url, key",
    [
        ("HTTPS://user:pw@WWW.Example.com:443/A/b/?b=2&utm_source=x&a=1#top", "example.com/A/b?a=1&b=2"),
        ("http://example.com", "example.com"),
        ("example.com/", "example.com"),
        ("http://example.com?ref=z", "example.com"),
        ("", ""),
        (None, None),
    ],
)
def test_canonical_urls(spark, url, key):
    assert spark.createDataFrame([(url,)], "url string").select(revisits.canonical_url(F.col("url"))).first()[0] == key


def test_revisits_take_the_latest_earlier_response(spark):
    page, size = "http://a.org/x", ("Content-Length", "9")
    rows = [
        capture(1, page, 0, "response", ("ETag", '"one"'), size, ("Cache-Control", "old")),
        capture(2, page, 50, "response", ("etag", '"two"'), size),
        capture(3, page, 50, "response", ("ETag", '"three"'), size),
        capture(4, page, 60, "response", ("ETag", '"four"'), status=500),
        capture(10, "https://www.a.org/x#y", 1, "revisit", ("ETAG", 'W/"one"'), ("Content-Length", "0"), ("cache-control", "new"), ("Vary", "a")),
        capture(11, page, 49, "revisit", ("ETag", '"one"')),
        capture(12, page, 50, "revisit", ("ETag", '"one"')),
        capture(13, page, 51, "revisit", ("ETag", '"three"')),
        capture(14, page, 900, "revisit", ("ETag", '"one"')),
        capture(15, page, 900, "revisit", ("Last-Modified", "then")),
        capture(16, page, 0, "revisit", ("ETag", '"one"')),
        capture(17, "http://b.org", 5, "revisit", ("ETag", '"one"')),
        capture(18, None, 5, "revisit", ("ETag", '"one"')),
        capture(19, page, None, "revisit", None),
        capture(20, page, 70, "revisit", None),
        capture(11, page, 49, "revisit", ("ETag", '"one"')),
        capture(30, "http://c.org", 0, "response", ("Last-Modified", "then")),
        capture(31, "http://c.org", 300, "revisit", ("last-modified", "then"), ("ETag", "new")),
    ]
    frame = spark.createDataFrame(rows, SCHEMA)
    found = revisits.resolve(frame).collect()
    assert sorted((r["capture_id"], r["outcome"], r["source_id"]) for r in found) == [
        (10, "resolved", 1), (11, "resolved", 1), (11, "resolved", 1), (12, "resolved", 1), (13, "resolved", 3), (14, "changed", None), (15, "unproven", None),
        (16, "no response", None), (17, "no response", None), (18, "no response", None), (19, "no response", None), (20, "unproven", None), (31, "resolved", 30),
    ]
    headers = next(r["headers"] for r in found if r["capture_id"] == 10)
    assert [tuple(h) for h in headers] == [size, ("ETAG", 'W/"one"'), ("cache-control", "new"), ("Vary", "a")]
    assert revisits.resolve(frame.limit(0)).count() == 0
