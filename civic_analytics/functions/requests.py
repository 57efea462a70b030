"""Field rules for raw service requests, as column expressions.

Each rule reads the untouched raw value and returns the cleaned value and, where the rule has
one, a status label. Status rules are tried in order; the first match wins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civic_analytics.config import BOARD_MAX_NUMBER, BOARD_SPECIAL_AREAS, BOROUGHS
from civic_analytics.functions.text import (
    ColumnLike,
    col,
    digits_only,
    full_match,
    title_case,
    trimmed,
    upper_trimmed,
    when_chain,
)

BBL_PATTERN = "[1-5][0-9]{9}"
ZIP_PATTERN = "[0-9]{5}"
BOARD_PATTERN = "[0-9]{2} (?:" + "|".join(sorted(BOROUGHS)) + ")"


def request_id(raw: ColumnLike) -> Column:
    return trimmed(raw)


def request_id_status(raw: ColumnLike) -> Column:
    rid = request_id(raw)
    return when_chain((rid.isNull(), "missing"), (digits_only(rid), "valid"), otherwise="invalid")


def lot_key_status(raw: ColumnLike) -> Column:
    """'missing' for blank, 'valid' for ten digits starting 1-5, else 'invalid'."""
    t = trimmed(raw)
    return when_chain((t.isNull(), "missing"), (full_match(t, BBL_PATTERN), "valid"), otherwise="invalid")


def lot_key(raw: ColumnLike) -> Column:
    """The trimmed key when valid, else NULL; never padded or converted."""
    t = trimmed(raw)
    return F.when(full_match(t, BBL_PATTERN), t)


def borough(raw: ColumnLike) -> Column:
    return upper_trimmed(raw)


def borough_status_from(b: Column) -> Column:
    """Status of an already trimmed, upper-cased borough value."""
    return when_chain(
        (b.isNull(), "missing"),
        (b == "UNSPECIFIED", "unspecified"),
        (b.isin(*BOROUGHS), "valid"),
        otherwise="unexpected",
    )


def borough_status(raw: ColumnLike) -> Column:
    return borough_status_from(borough(raw))


def _board_parts(raw: ColumnLike) -> tuple[Column, Column, Column, Column]:
    u = F.upper(F.trim(col(raw)))
    well_formed = full_match(u, BOARD_PATTERN)
    number = F.substring(u, 1, 2).try_cast("int")
    name = F.substring(u, 4, 64)
    return u, well_formed, number, name


def community_board(raw: ColumnLike) -> Column:
    u, well_formed, _, _ = _board_parts(raw)
    return F.when(well_formed, u)


def community_board_status_from(u: Column, well_formed: Column) -> Column:
    """Status of a trimmed, upper-cased board value given whether it is well-formed."""
    number = F.substring(u, 1, 2).try_cast("int")
    name = F.substring(u, 4, 64)
    special = F.lit(False)
    for b, numbers in BOARD_SPECIAL_AREAS.items():
        special = special | ((name == b) & number.isin(*numbers))
    regular = F.lit(False)
    for b, top in BOARD_MAX_NUMBER.items():
        regular = regular | ((name == b) & number.between(1, top))
    return when_chain(
        (F.coalesce(u, F.lit("")) == "", "missing"),
        (u.contains("UNSPECIFIED"), "unspecified"),
        (well_formed & special, "special_area"),
        (well_formed & regular, "valid"),
        (well_formed, "invalid_number"),
        otherwise="unexpected",
    )


def community_board_status(raw: ColumnLike) -> Column:
    u, well_formed, _, _ = _board_parts(raw)
    return community_board_status_from(u, well_formed)


def incident_zip(raw: ColumnLike) -> Column:
    t = trimmed(raw)
    return F.when(full_match(t, ZIP_PATTERN), t)


def incident_zip_status(raw: ColumnLike) -> Column:
    t = trimmed(raw)
    return when_chain((t.isNull(), "missing"), (full_match(t, ZIP_PATTERN), "valid"), otherwise="invalid_format")


def complaint_type(raw: ColumnLike) -> Column:
    return title_case(raw)


def complaint_detail(raw: ColumnLike) -> Column:
    return F.when(F.upper(F.trim(col(raw))) != "N/A", title_case(raw))


def agency(raw: ColumnLike) -> Column:
    return upper_trimmed(raw)


def bbl_join_eligible(bbl_status: ColumnLike) -> Column:
    return F.coalesce(col(bbl_status) == "valid", F.lit(False))


def has_invalid_field(
    request_id_status: ColumnLike,
    bbl_status: ColumnLike,
    borough_status: ColumnLike,
    community_board_status: ColumnLike,
    incident_zip_status: ColumnLike,
) -> Column:
    flag = (
        (col(request_id_status) == "invalid")
        | (col(bbl_status) == "invalid")
        | (col(borough_status) == "unexpected")
        | col(community_board_status).isin("invalid_number", "unexpected")
        | (col(incident_zip_status) == "invalid_format")
    )
    return F.coalesce(flag, F.lit(False))
