"""Profiles of the raw exports: volumes, formats, blanks, extremes and label distributions.

Per-column profiles are computed in one pass: one aggregate (or one group-by over an unpivoted
column/value pair) covers every column, instead of one scan per column. Top-N per group uses
``row_number`` with a rank filter, which Spark turns into a per-partition limit before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civic_analytics.functions import requests as R
from civic_analytics.functions.hashing import row_digest
from civic_analytics.functions.lifecycle import normalize_status
from civic_analytics.functions.text import full_match, is_blank, signed_integer, trimmed, when_chain, without_commas
from civic_analytics.functions.timestamps import parse_request_time

DATE_COLUMNS = ("created_date", "closed_date", "due_date", "resolution_action_updated_date")


def _unpivot(df: DataFrame, name_col: str, pairs: dict[str, Column], value_name: str = "value") -> DataFrame:
    """Turn one column per name into (name, value) rows with one ``explode`` (no extra scan)."""
    structs = [F.struct(F.lit(n).alias(name_col), v.alias(value_name)) for n, v in pairs.items()]
    return df.select(F.explode(F.array(*structs)).alias("_p")).select(f"_p.{name_col}", f"_p.{value_name}")


def _top_n(df: DataFrame, group: str, order: Sequence[Column], n: int, rank_name: str) -> DataFrame:
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)


# ------------------------------------------------------------------ requests


def source_overview(raw: DataFrame) -> DataFrame:
    """One row over all raw request rows (repeats counted)."""
    created = parse_request_time("created_date")
    closed = parse_request_time("closed_date")
    rid_status = R.request_id_status("unique_key")
    bbl_status = R.lot_key_status("bbl")
    return raw.agg(
        F.count("*").alias("total_rows"),
        F.countDistinct("problem").alias("distinct_complaint_types"),
        F.countDistinct(trimmed("bbl")).alias("distinct_bbls"),
        F.count_if(rid_status == "missing").alias("missing_ids"),
        F.count_if(rid_status == "invalid").alias("invalid_ids"),
        F.count_if(is_blank("created_date")).alias("missing_created"),
        F.count_if(~is_blank("created_date") & created.isNull()).alias("unparseable_created"),
        F.count_if(is_blank("closed_date")).alias("missing_closed"),
        F.count_if(~is_blank("closed_date") & closed.isNull()).alias("unparseable_closed"),
        F.count_if(bbl_status == "missing").alias("missing_bbl"),
        F.count_if(bbl_status == "invalid").alias("invalid_bbl"),
        F.count_if(is_blank("borough")).alias("missing_borough"),
        F.count_if(is_blank("problem")).alias("missing_complaint_type"),
        F.count_if(is_blank("latitude") | is_blank("longitude")).alias("missing_coordinates"),
        F.min(created).alias("earliest_created"),
        F.max(created).alias("latest_created"),
        F.min(closed).alias("earliest_closed"),
        F.max(closed).alias("latest_closed"),
        F.count_if(F.coalesce(closed < created, F.lit(False))).alias("closed_before_created"),
    )


def date_profile(raw: DataFrame, columns: Sequence[str] = DATE_COLUMNS) -> DataFrame:
    """Per date column: blank and unparseable counts and the parsed range, in one pass."""
    aggs = []
    for c in columns:
        p = parse_request_time(c)
        aggs += [
            F.count_if(is_blank(c)).alias(f"{c}__missing"),
            F.count_if(~is_blank(c) & p.isNull()).alias(f"{c}__unparseable"),
            F.min(p).alias(f"{c}__earliest"),
            F.max(p).alias(f"{c}__latest"),
        ]
    one = raw.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__missing").alias("missing"),
            F.col(f"{c}__unparseable").alias("unparseable"),
            F.col(f"{c}__earliest").alias("earliest"),
            F.col(f"{c}__latest").alias("latest"),
        )
        for c in columns
    ]
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def extreme_rows(raw: DataFrame, n: int = 10) -> DataFrame:
    """Rows with the earliest and latest parsed closing dates (per-partition top-k, then merge)."""
    df = raw.select(
        "unique_key", parse_request_time("closed_date").alias("closed_at"), "created_date", "status"
    ).where(F.col("closed_at").isNotNull())
    first = df.orderBy(F.asc("closed_at"), F.asc_nulls_last("unique_key")).limit(n)
    last = df.orderBy(F.desc("closed_at"), F.desc_nulls_first("unique_key")).limit(n)
    w_first = Window.partitionBy("side").orderBy(F.asc("closed_at"), F.asc_nulls_last("unique_key"))
    w_last = Window.partitionBy("side").orderBy(F.desc("closed_at"), F.desc_nulls_first("unique_key"))
    a = first.withColumn("side", F.lit("earliest")).withColumn("position", F.row_number().over(w_first))
    b = last.withColumn("side", F.lit("latest")).withColumn("position", F.row_number().over(w_last))
    cols = ["side", "position", "unique_key", "closed_at", "created_date", "status"]
    return a.select(*cols).unionByName(b.select(*cols))


def duplicate_keys(df: DataFrame, key: str, source: str) -> DataFrame:
    """Trimmed non-blank key values found in more than one row, with how many distinct rows.

    Keys are counted alone first. Only rows of repeated keys are then told apart, by a 128-bit MD5 of
    their raw values (NULL marked apart from empty text).
    """
    repeated = df.where(~is_blank(key)).groupBy(trimmed(key).alias("key_value")).agg(F.count("*").alias("occurrences")).where("occurrences > 1")
    rows = df.select(trimmed(key).alias("key_value"), row_digest(df.columns).alias("digest")).join(repeated, "key_value")
    found = rows.groupBy("key_value").agg(F.first("occurrences").alias("occurrences"), F.countDistinct("digest").alias("distinct_rows"))
    return found.select(F.lit(source).alias("key_source"), "key_value", "occurrences", "distinct_rows")


def _key_class(c: str) -> Column:
    return when_chain((is_blank(c), "missing"), (digits_only_trimmed(c), "valid"), otherwise="invalid")


def digits_only_trimmed(c: str) -> Column:
    return full_match(trimmed(c), "[0-9]+")


def _number_class(c: str) -> Column:
    t = trimmed(c)
    return when_chain(
        (t.isNull(), "missing"),
        (full_match(t, "[0-9]+"), "valid_integer"),
        (full_match(t, "[0-9]{1,3}(?:,[0-9]{3})+"), "comma_formatted"),
        otherwise="unexpected",
    )


def request_formats(raw: DataFrame) -> DataFrame:
    board = F.upper(F.trim(F.col("community_board")))
    zip_t = trimmed("incident_zip")
    classes = {
        "service_requests.unique_key": _key_class("unique_key"),
        "service_requests.bbl": R.lot_key_status("bbl"),
        "service_requests.community_board": when_chain(
            (is_blank("community_board"), "missing"),
            (board.contains("UNSPECIFIED"), "unspecified"),
            (full_match(board, R.BOARD_PATTERN), "numbered"),
            otherwise="unexpected",
        ),
        "service_requests.incident_zip": when_chain(
            (zip_t.isNull(), "missing"),
            (full_match(zip_t, "[0-9]{5}"), "five_digit"),
            (full_match(zip_t, "[0-9]{5}-[0-9]{4}"), "zip_plus_4"),
            otherwise="other",
        ),
    }
    return _class_counts(raw, classes)


def lot_formats(lots: DataFrame) -> DataFrame:
    year = trimmed("yearbuilt")
    classes = {"tax_lots.bbl": R.lot_key_status("bbl")}
    for c in ("unitsres", "unitstotal", "numbldgs", "lotarea", "bldgarea"):
        classes[f"tax_lots.{c}"] = _number_class(c)
    classes["tax_lots.yearbuilt"] = when_chain(
        (year.isNull() | full_match(year, "0+"), "missing"),
        (full_match(year, "[0-9]{4}"), "four_digit"),
        otherwise="other",
    )
    return _class_counts(lots, classes)


def _class_counts(df: DataFrame, classes: dict[str, Column]) -> DataFrame:
    pairs = _unpivot(df, "column_name", classes, "format_class")
    return pairs.groupBy("column_name", "format_class").agg(F.count("*").alias("rows"))


def key_lengths(df: DataFrame, source: str) -> DataFrame:
    return (
        df.groupBy(
            R.lot_key_status("bbl").alias("bbl_status"),
            F.length(F.trim(F.col("bbl"))).cast("int").alias("key_length"),
        )
        .agg(F.count("*").alias("rows"))
        .select(F.lit(source).alias("source_table"), "bbl_status", "key_length", "rows")
    )


def invalid_values(raw: DataFrame, n: int = 5) -> DataFrame:
    counts = (
        raw.where(R.lot_key_status("bbl") == "invalid")
        .groupBy(F.trim(F.col("bbl")).alias("bbl_value"))
        .agg(F.count("*").alias("rows"))
        .withColumn("key_length", F.length("bbl_value").cast("int"))
    )
    top = _top_n(counts, "key_length", [F.desc("rows"), F.asc("bbl_value")], n, "rank_in_length")
    return top.select("key_length", "bbl_value", "rows", F.col("rank_in_length").cast("int"))


CATEGORY_COLUMNS = ("borough", "status", "agency", "problem", "location_type", "address_type", "open_data_channel_type")


def categories(raw: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS, n: int = 15) -> DataFrame:
    values = {c: F.coalesce(trimmed(c), F.lit("(missing)")) for c in columns if c in raw.columns}
    pairs = _unpivot(raw, "column_name", values)
    counts = pairs.groupBy("column_name", "value").agg(F.count("*").alias("rows"))
    top = _top_n(counts, "column_name", [F.desc("rows"), F.asc("value")], n, "rank")
    return top.select("column_name", "value", "rows", F.col("rank").cast("int"))


def status_shares(raw: DataFrame) -> DataFrame:
    counts = raw.groupBy(F.coalesce(trimmed("status"), F.lit("(missing)")).alias("status")).agg(
        F.count("*").alias("rows")
    )
    total = F.lit(raw.count())
    return counts.select("status", "rows", F.round(F.col("rows") * 100.0 / total, 2).alias("pct_of_rows"))


def status_completeness(raw: DataFrame) -> DataFrame:
    status = normalize_status(trimmed("status"))
    return (
        raw.withColumn("_status", status)
        .where(F.col("_status").isNotNull() & (F.col("_status") != "Closed"))
        .groupBy(F.col("_status").alias("status"))
        .agg(
            F.count("*").alias("rows"),
            F.count_if(parse_request_time("created_date").isNotNull()).alias("with_created"),
            F.count_if(parse_request_time("due_date").isNotNull()).alias("with_due"),
            F.count_if(parse_request_time("closed_date").isNotNull()).alias("with_closed"),
        )
    )


TEXT_COLUMNS = {
    "agency": R.agency,
    "problem": R.complaint_type,
    "problem_detail": R.complaint_detail,
    "borough": R.borough,
    "community_board": R.community_board,
    "incident_zip": R.incident_zip,
    "status": lambda c: normalize_status(trimmed(c)),
}


def text_quality(raw: DataFrame) -> DataFrame:
    aggs = []
    for c, clean in TEXT_COLUMNS.items():
        v = F.col(c)
        cleaned = clean(c)
        aggs += [
            F.count_if(v.isNull()).alias(f"{c}__nulls"),
            F.count_if(v.isNotNull() & (F.trim(v) == "")).alias(f"{c}__empties"),
            F.count_if(F.upper(F.trim(v)) == "N/A").alias(f"{c}__na_text"),
            F.count_if(v.isNotNull() & (v != F.trim(v))).alias(f"{c}__padded"),
            F.count_if(v.isNotNull() & (cleaned.isNull() | (cleaned != v))).alias(f"{c}__changed"),
        ]
    one = raw.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__nulls").alias("nulls"),
            F.col(f"{c}__empties").alias("empties"),
            F.col(f"{c}__na_text").alias("na_text"),
            F.col(f"{c}__padded").alias("padded"),
            F.col(f"{c}__changed").alias("changed_by_cleaning"),
        )
        for c in TEXT_COLUMNS
    ]
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


NUMERIC_LOT_COLUMNS = ("unitsres", "unitstotal", "numbldgs", "numfloors", "lotarea", "bldgarea", "resarea", "comarea")


def numeric_profile(lots: DataFrame, columns: Sequence[str] = NUMERIC_LOT_COLUMNS) -> DataFrame:
    aggs = []
    present = [c for c in columns if c in lots.columns]
    for c in present:
        v = signed_integer(without_commas(c))
        aggs += [
            F.count_if(is_blank(c)).alias(f"{c}__blanks"),
            F.count_if(~is_blank(c) & v.isNull()).alias(f"{c}__unparsed"),
            F.count_if(v == 0).alias(f"{c}__zeros"),
            F.count_if(v < 0).alias(f"{c}__negatives"),
            F.min(F.when(v > 0, v)).alias(f"{c}__min_nonzero"),
            F.max(v).alias(f"{c}__max_value"),
        ]
    one = lots.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            *[F.col(f"{c}__{m}").alias(m) for m in ("blanks", "unparsed", "zeros", "negatives", "min_nonzero", "max_value")],
        )
        for c in present
    ]
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def zero_area(cleaned_lots: DataFrame) -> DataFrame:
    zero = cleaned_lots.where(F.col("bldgarea") == 0).select("land_use", "building_class")
    residential = F.col("land_use").isin("1", "2", "3")
    by_use = zero.groupBy(F.col("land_use").alias("value")).agg(F.count("*").alias("lots"))
    by_class = zero.where(residential).groupBy(F.col("building_class").alias("value")).agg(F.count("*").alias("lots"))
    outside = zero.agg(
        F.count_if(residential & (F.col("building_class").isNull() | (F.col("building_class") != "Z0"))).alias("lots")
    ).select(F.lit(None).cast("string").alias("value"), "lots")
    return (
        by_use.select(F.lit("land_use").alias("breakdown"), "value", "lots")
        .unionByName(by_class.select(F.lit("residential_class").alias("breakdown"), "value", "lots"))
        .unionByName(outside.select(F.lit("residential_outside_z0").alias("breakdown"), "value", "lots"))
    )


def value_histogram(cleaned_lots: DataFrame) -> DataFrame:
    return (
        cleaned_lots.groupBy(F.col("yearbuilt").alias("year_built"))
        .agg(F.count("*").alias("lots"))
        .orderBy(F.asc_nulls_first("year_built"))
    )


def suspect_rows(cleaned_lots: DataFrame) -> DataFrame:
    return cleaned_lots.where(F.col("residential_units") > F.col("total_units")).select(
        "bbl_raw", "unitsres_raw", "unitstotal_raw", "residential_units", "total_units"
    )


def field_quality_summary(fields: DataFrame) -> DataFrame:
    def n(cond: Column) -> Column:
        return F.count_if(cond)

    return fields.agg(
        F.count("*").alias("total_requests"),
        n(F.col("request_id_status") == "missing").alias("missing_request_ids"),
        n(F.col("request_id_status") == "invalid").alias("invalid_request_ids"),
        n(F.col("bbl_status") == "missing").alias("missing_bbl"),
        n(F.col("bbl_status") == "invalid").alias("invalid_bbl"),
        n(F.col("borough_status") == "unexpected").alias("unexpected_borough"),
        n(F.col("borough_status") == "unspecified").alias("unspecified_borough"),
        n(F.col("community_board_status") == "invalid_number").alias("invalid_board_numbers"),
        n(F.col("community_board_status") == "special_area").alias("special_area_boards"),
        n(F.col("community_board_status") == "unexpected").alias("unexpected_board"),
        n(F.col("incident_zip_status") == "invalid_format").alias("invalid_zip"),
        n(F.col("incident_zip_status") == "missing").alias("missing_zip"),
        n(F.col("complaint_type").isNull()).alias("missing_complaint_type"),
        n(F.col("complaint_detail").isNull()).alias("missing_complaint_detail"),
        n(F.col("agency").isNull()).alias("missing_agency"),
        n(F.col("bbl_join_eligible")).alias("bbl_join_eligible_count"),
        n(F.col("has_invalid_field")).alias("rows_with_invalid_fields"),
    )


SUMMARY_FLAGS = (
    "created_at_missing",
    "created_at_parse_failed",
    "created_at_before_1900",
    "created_at_is_future",
    "closed_at_missing",
    "closed_at_parse_failed",
    "closed_at_before_1900",
    "closed_at_is_future",
    "closed_before_created",
    "closed_status_missing_closed_date",
    "non_closed_status_has_closed_date",
)


def lifecycle_quality_summary(lifecycle: DataFrame) -> DataFrame:
    return lifecycle.agg(
        F.count("*").alias("total_requests"),
        *[F.count_if(F.col(f)).alias(f) for f in SUMMARY_FLAGS],
        F.count("resolution_hours").alias("with_duration"),
        F.count_if(F.col("resolution_hours").isNull()).alias("without_duration"),
    )


REQUEST_LABELS = (
    "request_id_status",
    "bbl_status",
    "borough_status",
    "community_board_status",
    "incident_zip_status",
    "status_date_consistency",
    "lifecycle_quality_status",
)
LOT_LABELS = (
    "bbl_status",
    "land_use_status",
    "building_class_status",
    "lotarea_status",
    "bldgarea_status",
    "yearbuilt_status",
)


def label_counts(df: DataFrame, labels: Sequence[str], source: str) -> DataFrame:
    pairs = _unpivot(df, "label_column", {c: F.col(c) for c in labels}, "label")
    return (
        pairs.groupBy("label_column", "label")
        .agg(F.count("*").alias("rows"))
        .select(F.lit(source).alias("source_table"), "label_column", "label", "rows")
    )

