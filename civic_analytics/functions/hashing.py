"""Deterministic row fingerprints and hash buckets."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_SEPARATOR = "\u001f"
NULL_MARKER = "\u001e"


def row_fingerprint(columns: Iterable[str]) -> Column:
    """Lowercase hex SHA-256 of the values in ascending column-name order.

    Values are joined by U+001F and a NULL is written as U+001E, so the fingerprint does not
    depend on column order or on how a row was partitioned.
    """
    parts = [F.coalesce(F.col(c).cast("string"), F.lit(NULL_MARKER)) for c in sorted(columns)]
    return F.sha2(F.concat_ws(FIELD_SEPARATOR, *parts), 256)


def row_digest(columns: Iterable[str]) -> Column:
    """MD5 hex of the values joined as in ``row_fingerprint``; for telling rows apart cheaply."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit(NULL_MARKER)) for c in sorted(columns)]
    return F.md5(F.concat_ws(FIELD_SEPARATOR, *parts))


def md5_bucket(value: Column | str, buckets: int = 100) -> Column:
    """First 8 hex digits of the MD5 of the text, as an unsigned integer, modulo ``buckets``."""
    v = F.col(value) if isinstance(value, str) else value
    head = F.conv(F.substring(F.md5(v), 1, 8), 16, 10).cast("long")
    return (head % F.lit(buckets)).cast("int")
