"""Cleaning-rule results over the raw tables: one function per rule, each (spark, data_dir).

They expose each rule's output columns over every raw row, so a rule can be checked and
profiled on its own. All are projections of one scan; nothing shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civic_analytics.config import SNAPSHOT_AS_OF
from civic_analytics.operators import cleaning as C
from civic_analytics.sources.tables import read_lots, read_requests


def _fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.clean_request_fields(read_requests(spark, data_dir))


def _lifecycle(spark: SparkSession, data_dir: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    return C.clean_request_lifecycle(read_requests(spark, data_dir), as_of)


def _lots(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.clean_properties(read_lots(spark, data_dir))


# ------------------------------------------------------------------ request fields


def clean_request_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fields(spark, data_dir).select("request_id_raw", "request_id", "request_id_status")


def clean_request_bbl(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fields(spark, data_dir).select("bbl_raw", "bbl", "bbl_status")


def clean_request_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fields(spark, data_dir).select("borough_raw", "borough", "borough_status")


def clean_community_board(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fields(spark, data_dir).select("community_board_raw", "community_board", "community_board_status")


def clean_incident_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fields(spark, data_dir).select("incident_zip_raw", "incident_zip", "incident_zip_status")


def clean_complaint_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fields(spark, data_dir).select("complaint_type_raw", "complaint_type")


def clean_complaint_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fields(spark, data_dir).select("complaint_detail_raw", "complaint_detail")


def clean_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fields(spark, data_dir).select("agency_raw", "agency")


def request_field_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fields(spark, data_dir).select("request_id_raw", "bbl_join_eligible", "has_invalid_field")


REQUEST_FIELD_COLUMNS = (
    "request_id_raw",
    "request_id",
    "request_id_status",
    "bbl_raw",
    "bbl",
    "bbl_status",
    "borough_raw",
    "borough",
    "borough_status",
    "community_board_raw",
    "community_board",
    "community_board_status",
    "incident_zip_raw",
    "incident_zip",
    "incident_zip_status",
    "complaint_type_raw",
    "complaint_type",
    "complaint_detail_raw",
    "complaint_detail",
    "agency_raw",
    "agency",
    "bbl_join_eligible",
    "has_invalid_field",
)


def clean_request_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _fields(spark, data_dir)
    rest = [c for c in df.columns if c not in REQUEST_FIELD_COLUMNS]
    return df.select(*REQUEST_FIELD_COLUMNS, *rest)


# ------------------------------------------------------------------ lifecycle


def parse_request_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    df = C.parse_request_timestamps(read_requests(spark, data_dir))
    return df.select(
        "created_at_raw",
        "created_at",
        "closed_at_raw",
        "closed_at",
        "due_at_raw",
        "due_at",
        "resolution_updated_at_raw",
        "resolution_updated_at",
    )


def normalize_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.normalize_status(read_requests(spark, data_dir)).select("status_raw", "status")


def lifecycle_date_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    df = C.lifecycle_date_flags(read_requests(spark, data_dir), SNAPSHOT_AS_OF)
    return df.select("created_at_raw", "created_at", "closed_at_raw", "closed_at", *C.LIFECYCLE_FLAGS)


def status_date_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lifecycle(spark, data_dir).select(
        "status_raw",
        "closed_at_raw",
        "status",
        "closed_status_missing_closed_date",
        "non_closed_status_has_closed_date",
        "status_date_consistency",
    )


def resolution_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lifecycle(spark, data_dir).select(
        "request_id_raw", "created_at", "closed_at", "status", "request_year", "request_month", "resolution_hours"
    )


def lifecycle_quality_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lifecycle(spark, data_dir).select("request_id_raw", "lifecycle_quality_status")


LIFECYCLE_COLUMNS = (
    "request_id_raw",
    "created_at_raw",
    "closed_at_raw",
    "status_raw",
    "status",
    "created_at",
    "closed_at",
    "request_year",
    "request_month",
    "resolution_hours",
    "status_date_consistency",
    "lifecycle_quality_status",
)


def clean_request_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _lifecycle(spark, data_dir)
    rest = [c for c in df.columns if c not in LIFECYCLE_COLUMNS]
    return df.select(*LIFECYCLE_COLUMNS, *rest)


# ------------------------------------------------------------------ lots


def clean_property_bbl(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lots(spark, data_dir).select("bbl_raw", "bbl", "bbl_status")


def clean_property_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lots(spark, data_dir).select("borough_raw", "borough")


def clean_land_use(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lots(spark, data_dir).select("land_use_raw", "land_use", "land_use_status")


def clean_building_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lots(spark, data_dir).select("building_class_raw", "building_class", "building_class_status")


def clean_property_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lots(spark, data_dir).select(
        "unitsres_raw", "unitstotal_raw", "numbldgs_raw", "residential_units", "total_units", "number_of_buildings"
    )


def clean_property_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lots(spark, data_dir).select(
        "lotarea_raw", "lotarea", "lotarea_status", "bldgarea_raw", "bldgarea", "bldgarea_status"
    )


def clean_year_built(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lots(spark, data_dir).select("yearbuilt_raw", "yearbuilt", "yearbuilt_status")


LOT_COLUMNS = (
    "bbl_raw",
    "bbl",
    "bbl_status",
    "borough",
    "land_use",
    "land_use_status",
    "building_class",
    "building_class_status",
    "residential_units",
    "total_units",
    "number_of_buildings",
    "lotarea",
    "lotarea_status",
    "bldgarea",
    "bldgarea_status",
    "yearbuilt",
    "yearbuilt_status",
)


def clean_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _lots(spark, data_dir)
    rest = [c for c in df.columns if c not in LOT_COLUMNS]
    return df.select(*LOT_COLUMNS, *rest)


def label_land_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable name of every land-use code found in the lot register, with its lot count."""
    from civic_analytics.functions.lots import land_use_name
    from civic_analytics.functions.text import trimmed

    lots = read_lots(spark, data_dir)
    return (
        lots.groupBy(trimmed("landuse").alias("land_use"))
        .agg(F.count("*").alias("lots"))
        .select("land_use", land_use_name("land_use").alias("land_use_name"), "lots")
    )
