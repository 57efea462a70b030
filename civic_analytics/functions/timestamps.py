"""Timestamp parsing for request export text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civic_analytics.config import REQUEST_TIME_FORMATS
from civic_analytics.functions.text import ColumnLike, col, trimmed


def parse_request_time(c: ColumnLike, formats: tuple[str, ...] = REQUEST_TIME_FORMATS) -> Column:
    """Parse trimmed text with the first format that fits the whole text; NULL when none fits.

    Uses ``try_to_timestamp`` so that unparseable text gives NULL instead of failing under ANSI
    mode. Values are wall-clock times in the session time zone (run sessions in UTC).
    """
    text = trimmed(c)
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(fmt)) for fmt in formats])


def timestamp_literal(text: str) -> Column:
    """A fixed instant given as ``yyyy-MM-dd HH:mm:ss`` text, read in the session time zone."""
    return F.to_timestamp(F.lit(text), "yyyy-MM-dd HH:mm:ss")


def hours_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Elapsed hours rounded to 2 places, halves away from zero, exactly."""
    seconds = F.unix_seconds(col(end)) - F.unix_seconds(col(start))
    # a whole-number division drops the fraction, so half the divisor is added first
    hundredths = F.call_function("div", seconds + F.when(seconds < 0, -18).otherwise(18), F.lit(36))
    return hundredths / 100
