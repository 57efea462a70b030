"""Field rules for the raw tax-lot register, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civic_analytics.config import LAND_USE_NAMES, LOT_BOROUGH_CODES
from civic_analytics.functions.text import (
    ColumnLike,
    col,
    digits_only,
    full_match,
    signed_integer,
    trimmed,
    upper_trimmed,
    when_chain,
    without_commas,
)


def lot_borough(raw: ColumnLike) -> Column:
    """Two-letter borough code to full name; anything else is NULL."""
    code = upper_trimmed(raw)
    expr = None
    for k, name in LOT_BOROUGH_CODES.items():
        expr = F.when(code == k, F.lit(name)) if expr is None else expr.when(code == k, F.lit(name))
    return expr


def land_use(raw: ColumnLike) -> Column:
    t = trimmed(raw)
    return F.when(t.isin(*LAND_USE_NAMES), t)


def land_use_status(raw: ColumnLike) -> Column:
    t = trimmed(raw)
    return when_chain((t.isNull(), "missing"), (t.isin(*LAND_USE_NAMES), "valid"), otherwise="invalid")


def land_use_name(code: ColumnLike) -> Column:
    """Readable land-use name for codes '1' to '11'; other codes give NULL."""
    expr = None
    for k, name in LAND_USE_NAMES.items():
        expr = F.when(col(code) == k, F.lit(name)) if expr is None else expr.when(col(code) == k, F.lit(name))
    return expr


def building_class(raw: ColumnLike) -> Column:
    return upper_trimmed(raw)


def building_class_status(raw: ColumnLike) -> Column:
    return F.when(building_class(raw).isNull(), F.lit("missing")).otherwise(F.lit("present"))


def count_value(raw: ColumnLike) -> Column:
    """Counts written with thousands commas; zero and negatives kept; other text NULL."""
    return signed_integer(without_commas(raw))


def area_value_of(stripped: Column) -> Column:
    """Area from comma-stripped, trimmed text: all digits and fits a long, else NULL."""
    return F.when(digits_only(stripped), stripped.try_cast("long"))


def area_status_of(stripped: Column) -> Column:
    return when_chain(
        (F.coalesce(stripped, F.lit("")) == "", "missing"),
        (area_value_of(stripped).isNotNull(), "valid"),
        otherwise="invalid",
    )


def area_value(raw: ColumnLike) -> Column:
    return area_value_of(without_commas(raw))


def area_status(raw: ColumnLike) -> Column:
    return area_status_of(without_commas(raw))


def year_built(raw: ColumnLike) -> Column:
    t = trimmed(raw)
    return F.when(full_match(t, "[0-9]{4}") & ~full_match(t, "0+"), t.cast("long"))


def year_built_status(raw: ColumnLike) -> Column:
    t = trimmed(raw)
    return when_chain(
        (t.isNull() | full_match(t, "0+"), "missing"),
        (full_match(t, "[0-9]{4}"), "valid"),
        otherwise="invalid",
    )


def unit_band(units: ColumnLike) -> Column:
    """Band of residential units; negatives fall in '1-2'."""
    u = col(units)
    return when_chain(
        (u.isNull(), "unknown"),
        (u == 0, "0 (non-res)"),
        (u <= 2, "1-2"),
        (u <= 10, "3-10"),
        (u <= 50, "11-50"),
        otherwise="51+",
    )
