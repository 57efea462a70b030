"""Resolving not-modified web captures to the response they confirm.

A crawler that asks for a page again may be told that it has not changed. Such a revisit record has
headers but no body. It is resolved by the latest earlier full response for the same canonical URL,
if the validators of both agree; the headers that a not-modified answer may change are then merged.

No task holds all captures of one URL. They are first reduced to one row for each URL and instant,
then searched day by day, and the last response of earlier days is carried forward from day to day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civic_analytics.sources.sinks import staged

#: Headers that a not-modified answer may replace: they describe the answer, not the stored body.
PERMITTED = ["age", "cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary", "warning"]
#: Query parameters that name where a visitor came from, not what the page shows.
TRACKING = r"^(utm_\w+|gclid|fbclid|ref)(=|$)"


def canonical_url(url: Column) -> Column:
    """The URL without scheme, user, default port, ``www.``, fragment and tracking parameters.

    The host is lower-cased, parameters are sorted, and a final slash does not count.
    """
    bare = F.regexp_replace(F.trim(url), r"(?is)^[a-z][a-z0-9+.\-]*://([^/?#@]*@)?|#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"(?s)^([^/?]*)", 1)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"(?s)^[^/?]*([^?]*)", 1), r"/+$", "")
    parameters = F.array_sort(F.filter(F.split(F.regexp_extract(bare, r"(?s)\?(.*)$", 1), "&"), lambda p: (p != "") & ~p.rlike(TRACKING)))
    return F.concat(host, path, F.when(F.size(parameters) > 0, F.concat(F.lit("?"), F.array_join(parameters, "&"))).otherwise(""))


def header(headers: Column, name: str) -> Column:
    """The first value of a header, whose name is compared without case; NULL if there is none."""
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(0))["value"]


def merged_headers(stored: Column, fresh: Column) -> Column:
    """Stored headers, with those that ``fresh`` may replace replaced and new ones added after them."""
    permitted = F.filter(fresh, lambda h: F.lower(h["name"]).isin(PERMITTED))
    names = F.transform(permitted, lambda h: F.lower(h["name"]))
    return F.concat(F.filter(stored, lambda h: ~F.array_contains(names, F.lower(h["name"]))), permitted)


def resolve(captures: DataFrame) -> DataFrame:
    """One row for each revisit among ``captures``, with the response that it confirms.

    ``captures`` has the columns capture_id, url, captured_at (timestamp), kind (response or
    revisit), status and headers (array of name and value). A response is full if its status is 200.

    The result has capture_id, url_key, captured_at, outcome, source_id, status and headers.
    ``outcome`` is ``resolved``, ``changed`` (the validators differ), ``unproven`` (no validator is
    on both sides) or ``no response`` (no earlier one, or the revisit has no URL or time). Only
    resolved revisits have a source, its status and the merged headers. Entity tags are compared
    without their weakness mark and decide alone where both sides have one; else modification times
    do. "Earlier" is strict, and of several responses at one instant the one with the largest
    capture_id counts. Repeated revisits are resolved each for itself.
    """
    rows = captures.select(
        "capture_id", canonical_url(F.col("url")).alias("url_key"), "captured_at", "kind", "status",
        F.coalesce("headers", F.array().cast(captures.schema["headers"].dataType)).alias("headers"),
    )
    is_full = (F.col("kind") == "response") & (F.col("status") == 200)
    placed = rows.where(F.col("url_key").isNotNull() & F.col("captured_at").isNotNull() & (is_full | (F.col("kind") == "revisit")))
    response = F.when(is_full, F.struct("capture_id", "status", "headers"))
    instants = placed.groupBy("url_key", "captured_at").agg(
        F.max_by(response, F.when(is_full, F.col("capture_id"))).alias("response"), F.bool_or(F.col("kind") == "revisit").alias("asked")
    )
    instants = staged(instants.withColumn("day", F.to_date("captured_at")))
    last = F.max_by("response", F.when(F.col("response").isNotNull(), F.col("captured_at")))
    days = instants.groupBy("url_key", "day").agg(last.alias("response"))
    earlier = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("url_key", "day", F.last("response", ignorenulls=True).over(earlier("url_key").orderBy("day")).alias("earlier_day"))
    same_day = F.last("response", ignorenulls=True).over(earlier("url_key", "day").orderBy("captured_at"))
    found = instants.withColumn("same_day", same_day).where("asked").join(days, ["url_key", "day"])
    found = found.select("url_key", "captured_at", F.coalesce("same_day", "earlier_day").alias("source"))
    revisits = rows.where(F.col("kind") == "revisit").join(found, ["url_key", "captured_at"], "left")

    tag = lambda headers: F.regexp_replace(header(headers, "etag"), "^W/", "")
    modified = lambda headers: header(headers, "last-modified")
    stored, fresh = F.col("source")["headers"], F.col("headers")
    agree = F.coalesce(tag(stored) == tag(fresh), modified(stored) == modified(fresh))
    outcome = F.when(F.col("source").isNull(), "no response").when(agree.isNull(), "unproven").when(agree, "resolved").otherwise("changed")
    resolved = F.col("outcome") == "resolved"
    return revisits.withColumn("outcome", outcome).select(
        "capture_id", "url_key", "captured_at", "outcome",
        F.when(resolved, F.col("source")["capture_id"]).alias("source_id"),
        F.when(resolved, F.col("source")["status"]).alias("status"),
        F.when(resolved, merged_headers(stored, fresh)).alias("headers"),
    )
