"""Request lifecycle rules: status spelling, date flags, consistency labels and durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civic_analytics.config import CANONICAL_STATUSES, EARLIEST_VALID_TIME
from civic_analytics.functions.text import ColumnLike, col, true_or_false, when_chain
from civic_analytics.functions.timestamps import hours_between, timestamp_literal


def _canonical_by_lower() -> Column:
    return F.create_map(*[x for name in CANONICAL_STATUSES for x in (F.lit(name.lower()), F.lit(name))])


def collapse_whitespace(text: ColumnLike) -> Column:
    return F.regexp_replace(col(text), r"\s+", " ")


def canonical_status(collapsed: ColumnLike) -> Column:
    """Canonical spelling of a whitespace-collapsed status; other values keep their own case.

    One map lookup on the lower-cased text, so the text is scanned once per row."""
    return F.coalesce(F.try_element_at(_canonical_by_lower(), F.lower(col(collapsed))), col(collapsed))


def normalize_status(status_raw: ColumnLike) -> Column:
    """Collapse whitespace runs; map any case of a canonical status to its spelling."""
    return canonical_status(collapse_whitespace(status_raw))


def before_1900(parsed: ColumnLike) -> Column:
    return true_or_false(col(parsed) < timestamp_literal(EARLIEST_VALID_TIME))


def is_future(parsed: ColumnLike, as_of: str) -> Column:
    return true_or_false(col(parsed) > timestamp_literal(as_of))


def kept_time(parsed: ColumnLike) -> Column:
    """The parsed time, or NULL when it is a pre-1900 placeholder; future times are kept."""
    return F.when(~before_1900(parsed), col(parsed))


def status_date_consistency(
    status: ColumnLike,
    closed_at_before_1900: ColumnLike,
    closed_at_parse_failed: ColumnLike,
    closed_at_is_future: ColumnLike,
    closed_status_missing_closed_date: ColumnLike,
    non_closed_status_has_closed_date: ColumnLike,
) -> Column:
    return when_chain(
        (col(status).isNull(), "missing_status"),
        (col(closed_at_before_1900), "closed_at_before_1900"),
        (col(closed_at_parse_failed), "invalid_closed_date"),
        (col(closed_at_is_future), "future_closed_at"),
        (col(closed_status_missing_closed_date), "closed_status_missing_closed_date"),
        (col(non_closed_status_has_closed_date), "non_closed_status_has_closed_date"),
        otherwise="consistent",
    )


def resolution_hours(
    status: ColumnLike,
    created_at: ColumnLike,
    closed_at: ColumnLike,
    created_at_is_future: ColumnLike,
    closed_at_is_future: ColumnLike,
) -> Column:
    """Hours to close for Closed requests with two present, non-future, increasing times."""
    usable = (
        (col(status) == "Closed")
        & col(created_at).isNotNull()
        & col(closed_at).isNotNull()
        & ~col(created_at_is_future)
        & ~col(closed_at_is_future)
        & (col(closed_at) > col(created_at))
    )
    return F.when(true_or_false(usable), hours_between(created_at, closed_at))


# Primary lifecycle label: the first true flag names it.
LIFECYCLE_LABEL_ORDER = (
    ("created_at_missing", "missing_created_at"),
    ("created_at_parse_failed", "invalid_created_at"),
    ("created_at_before_1900", "created_at_before_1900"),
    ("created_at_is_future", "future_created_at"),
    ("closed_at_before_1900", "closed_at_before_1900"),
    ("closed_at_parse_failed", "invalid_closed_at"),
    ("closed_at_is_future", "future_closed_at"),
    ("closed_before_created", "closed_before_created"),
    ("status_missing", "missing_status"),
    ("closed_status_missing_closed_date", "closed_status_missing_closed_date"),
    ("non_closed_status_has_closed_date", "non_closed_status_has_closed_date"),
)

# Labels that reject a request: its creation time cannot be used.
UNUSABLE_CREATED_LABELS = (
    "missing_created_at",
    "invalid_created_at",
    "created_at_before_1900",
    "future_created_at",
)


def lifecycle_quality_status(status: ColumnLike) -> Column:
    cases = []
    for flag, label in LIFECYCLE_LABEL_ORDER:
        cond = col(status).isNull() if flag == "status_missing" else col(flag)
        cases.append((cond, label))
    return when_chain(*cases, otherwise="ok")
