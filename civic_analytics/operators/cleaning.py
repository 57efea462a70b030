"""DataFrame operators that clean raw requests and lots.

They are projections only: no row is dropped, every raw column passes through, and the original
text of each cleaned field is kept in a ``*_raw`` column. Raw columns whose names the cleaned
values reuse (``bbl``, ``borough``, ``agency``, ``status``, ...) are replaced in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civic_analytics.config import (
    REQUIRED_LIFECYCLE_COLUMNS,
    REQUIRED_LOT_COLUMNS,
    SNAPSHOT_AS_OF,
)
from civic_analytics.functions import lifecycle as L
from civic_analytics.functions import lots as P
from civic_analytics.functions import requests as R
from civic_analytics.functions.text import trimmed, without_commas
from civic_analytics.functions.timestamps import parse_request_time


def require_columns(df: DataFrame, required: tuple[str, ...], what: str) -> None:
    present = {c.lower() for c in df.columns}
    missing = [c for c in required if c.lower() not in present]
    if missing:
        raise ValueError(f"{what} is missing required columns: {', '.join(missing)}")


def _with_raw(df: DataFrame, pairs: dict[str, str]) -> DataFrame:
    """Copy each source column to its ``*_raw`` name unless that column already exists."""
    existing = {c.lower() for c in df.columns}
    adds = {raw: F.col(src) for src, raw in pairs.items() if raw.lower() not in existing}
    return df.withColumns(adds) if adds else df


def compiled_apart(df: DataFrame) -> DataFrame:
    """``df`` as it is, with the columns that are added to it later compiled apart from those before.

    Spark makes one Java method of all successive projections. The JVM never compiles a method of more
    than 8,000 bytes, and interpreting it takes several times as long. An ``explode`` that gives one row
    for each row begins a new method.
    """
    return df.select("*", F.explode(F.array(F.lit(True))).alias("_once")).drop("_once")


CREATED = "_p_created"


def with_created_time(df: DataFrame) -> DataFrame:
    """``df`` with the parsed creation time, which ``lifecycle_date_flags`` then takes from here.

    A filter on the flags would otherwise parse the text once for each flag, since Spark moves the filter
    below the projection with the parsed time. It doesn't move it below the ``explode`` that gives the time.
    """
    return df.select("*", F.explode(F.array(parse_request_time("created_date"))).alias(CREATED))


# ---------------------------------------------------------------- request fields

REQUEST_FIELD_SOURCES = {
    "unique_key": "request_id_raw",
    "bbl": "bbl_raw",
    "borough": "borough_raw",
    "community_board": "community_board_raw",
    "incident_zip": "incident_zip_raw",
    "problem": "complaint_type_raw",
    "problem_detail": "complaint_detail_raw",
    "agency": "agency_raw",
}


def clean_request_fields(df: DataFrame) -> DataFrame:
    """Apply every request field rule; originals are kept verbatim in ``*_raw``.

    Three projections: each raw field is trimmed / upper-cased once and each pattern is matched
    once into a helper column; statuses and cleaned values read those helpers; the row flags read
    the statuses. Spark keeps the stages apart (it does not inline non-trivial expressions that
    are read more than once), so no regex runs twice per row.
    """
    from civic_analytics.functions.text import full_match, upper_trimmed

    df = _with_raw(compiled_apart(df), REQUEST_FIELD_SOURCES)
    board_u = F.upper(F.trim(F.col("community_board_raw")))
    df = df.withColumns(
        {
            "_rid": trimmed("request_id_raw"),
            "_bbl_t": trimmed("bbl_raw"),
            "_boro": upper_trimmed("borough_raw"),
            "_cb_u": board_u,
            "_zip_t": trimmed("incident_zip_raw"),
        }
    )
    df = df.withColumns(
        {
            "_rid_digits": full_match("_rid", "[0-9]+"),
            "_bbl_ok": full_match("_bbl_t", R.BBL_PATTERN),
            "_cb_wf": full_match("_cb_u", R.BOARD_PATTERN),
            "_zip_ok": full_match("_zip_t", R.ZIP_PATTERN),
        }
    )
    status_of = R.community_board_status_from
    df = df.withColumns(
        {
            "request_id": F.col("_rid"),
            "request_id_status": F.when(F.col("_rid").isNull(), F.lit("missing"))
            .when(F.col("_rid_digits"), F.lit("valid"))
            .otherwise(F.lit("invalid")),
            "bbl": F.when(F.col("_bbl_ok"), F.col("_bbl_t")),
            "bbl_status": F.when(F.col("_bbl_t").isNull(), F.lit("missing"))
            .when(F.col("_bbl_ok"), F.lit("valid"))
            .otherwise(F.lit("invalid")),
            "borough": F.col("_boro"),
            "borough_status": R.borough_status_from(F.col("_boro")),
            "community_board": F.when(F.col("_cb_wf"), F.col("_cb_u")),
            "community_board_status": status_of(F.col("_cb_u"), F.col("_cb_wf")),
            "incident_zip": F.when(F.col("_zip_ok"), F.col("_zip_t")),
            "incident_zip_status": F.when(F.col("_zip_t").isNull(), F.lit("missing"))
            .when(F.col("_zip_ok"), F.lit("valid"))
            .otherwise(F.lit("invalid_format")),
            "complaint_type": R.complaint_type("complaint_type_raw"),
            "complaint_detail": R.complaint_detail("complaint_detail_raw"),
            "agency": R.agency("agency_raw"),
        }
    )
    df = df.withColumns(
        {
            "bbl_join_eligible": R.bbl_join_eligible("bbl_status"),
            "has_invalid_field": R.has_invalid_field(
                "request_id_status", "bbl_status", "borough_status", "community_board_status", "incident_zip_status"
            ),
        }
    )
    return df.drop("_rid", "_bbl_t", "_boro", "_cb_u", "_zip_t", "_rid_digits", "_bbl_ok", "_cb_wf", "_zip_ok")


# ---------------------------------------------------------------- lifecycle

LIFECYCLE_FLAGS = (
    "created_at_missing",
    "created_at_parse_failed",
    "created_at_before_1900",
    "created_at_is_future",
    "closed_at_missing",
    "closed_at_parse_failed",
    "closed_at_before_1900",
    "closed_at_is_future",
    "closed_before_created",
)


def parse_request_timestamps(df: DataFrame) -> DataFrame:
    """Trimmed text and parsed time for the four request date columns."""
    pairs = {
        "created_date": "created_at",
        "closed_date": "closed_at",
        "due_date": "due_at",
        "resolution_action_updated_date": "resolution_updated_at",
    }
    out = {}
    for src, name in pairs.items():
        if src in df.columns:
            out[f"{name}_raw"] = trimmed(src)
            out[name] = parse_request_time(src)
    return df.withColumns(out)


def normalize_status(df: DataFrame) -> DataFrame:
    df = df.withColumn("status_raw", trimmed("status"))
    df = df.withColumn("_status_collapsed", L.collapse_whitespace("status_raw"))
    return df.withColumn("status", L.canonical_status("_status_collapsed")).drop("_status_collapsed")


def lifecycle_date_flags(df: DataFrame, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """Nine never-NULL date flags; pre-1900 times become NULL, future times are kept."""
    df = df.withColumns(
        {
            "created_at_raw": trimmed("created_date"),
            "closed_at_raw": trimmed("closed_date"),
            CREATED: F.col(CREATED) if CREATED in df.columns else parse_request_time("created_date"),
            "_p_closed": parse_request_time("closed_date"),
        }
    )
    flags = {}
    for name, parsed in (("created_at", CREATED), ("closed_at", "_p_closed")):
        flags[f"{name}_missing"] = F.col(f"{name}_raw").isNull()
        flags[f"{name}_parse_failed"] = F.col(f"{name}_raw").isNotNull() & F.col(parsed).isNull()
        flags[f"{name}_before_1900"] = L.before_1900(parsed)
        flags[f"{name}_is_future"] = L.is_future(parsed, as_of)
        flags[name] = L.kept_time(parsed)
    df = df.withColumns(flags)
    df = df.withColumn(
        "closed_before_created",
        F.coalesce(F.col("closed_at") < F.col("created_at"), F.lit(False)),
    )
    return df.drop(CREATED, "_p_closed")


def status_consistency(df: DataFrame) -> DataFrame:
    """Status-versus-closing-date flags and one consistency label (needs the date flags)."""
    status = F.col("status")
    df = df.withColumns(
        {
            "closed_status_missing_closed_date": F.coalesce(
                (status == "Closed") & F.col("closed_at_raw").isNull(), F.lit(False)
            ),
            "non_closed_status_has_closed_date": F.coalesce(
                status.isNotNull()
                & (status != "Closed")
                & F.col("closed_at").isNotNull()
                & ~F.col("created_at_before_1900")
                & ~F.col("closed_at_before_1900"),
                F.lit(False),
            ),
        }
    )
    return df.withColumn(
        "status_date_consistency",
        L.status_date_consistency(
            "status",
            "closed_at_before_1900",
            "closed_at_parse_failed",
            "closed_at_is_future",
            "closed_status_missing_closed_date",
            "non_closed_status_has_closed_date",
        ),
    )


def clean_request_lifecycle(df: DataFrame, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """Parsed times, canonical status, date flags, labels, date parts and resolution hours."""
    require_columns(df, REQUIRED_LIFECYCLE_COLUMNS, "request lifecycle input")
    if "request_id_raw" not in df.columns and "unique_key" in df.columns:
        df = df.withColumn("request_id_raw", F.col("unique_key"))
    df = normalize_status(compiled_apart(df))
    df = lifecycle_date_flags(df, as_of)
    df = status_consistency(df)
    df = df.withColumns(
        {
            "request_year": F.year("created_at"),
            "request_month": F.month("created_at"),
            "resolution_hours": L.resolution_hours(
                "status", "created_at", "closed_at", "created_at_is_future", "closed_at_is_future"
            ),
            "lifecycle_quality_status": L.lifecycle_quality_status("status"),
        }
    )
    return df


# ---------------------------------------------------------------- lots

LOT_RAW_SOURCES = {
    "bbl": "bbl_raw",
    "borough": "borough_raw",
    "landuse": "land_use_raw",
    "bldgclass": "building_class_raw",
    "unitsres": "unitsres_raw",
    "unitstotal": "unitstotal_raw",
    "numbldgs": "numbldgs_raw",
    "lotarea": "lotarea_raw",
    "bldgarea": "bldgarea_raw",
    "yearbuilt": "yearbuilt_raw",
}


def clean_properties(df: DataFrame) -> DataFrame:
    """Apply every lot rule to the untouched raw values; existing ``*_raw`` columns are kept."""
    require_columns(df, REQUIRED_LOT_COLUMNS, "lot register")
    df = _with_raw(df, LOT_RAW_SOURCES)
    src = {name: F.col(src) for src, name in LOT_RAW_SOURCES.items()}
    # comma-stripped text of the two areas, computed once and read by value and status
    df = df.withColumns({"_lotarea_s": without_commas("lotarea_raw"), "_bldgarea_s": without_commas("bldgarea_raw")})
    return df.withColumns(
        {
            "bbl": R.lot_key(src["bbl_raw"]),
            "bbl_status": R.lot_key_status(src["bbl_raw"]),
            "borough": P.lot_borough(src["borough_raw"]),
            "land_use": P.land_use(src["land_use_raw"]),
            "land_use_status": P.land_use_status(src["land_use_raw"]),
            "building_class": P.building_class(src["building_class_raw"]),
            "building_class_status": P.building_class_status(src["building_class_raw"]),
            "residential_units": P.count_value(src["unitsres_raw"]),
            "total_units": P.count_value(src["unitstotal_raw"]),
            "number_of_buildings": P.count_value(src["numbldgs_raw"]),
            "lotarea": P.area_value_of(F.col("_lotarea_s")),
            "lotarea_status": P.area_status_of(F.col("_lotarea_s")),
            "bldgarea": P.area_value_of(F.col("_bldgarea_s")),
            "bldgarea_status": P.area_status_of(F.col("_bldgarea_s")),
            "yearbuilt": P.year_built(src["yearbuilt_raw"]),
            "yearbuilt_status": P.year_built_status(src["yearbuilt_raw"]),
        }
    ).drop("_lotarea_s", "_bldgarea_s")


__all__ = [
    "LIFECYCLE_FLAGS",
    "clean_properties",
    "clean_request_fields",
    "clean_request_lifecycle",
    "is_blank",
    "lifecycle_date_flags",
    "normalize_status",
    "parse_request_timestamps",
    "require_columns",
    "status_consistency",
]
