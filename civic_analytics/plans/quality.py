"""Quarantine and join results over the raw tables, each (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civic_analytics.config import DEFAULT_SETTINGS, REQUIRED_LIFECYCLE_COLUMNS, Settings
from civic_analytics.operators import quality as Q
from civic_analytics.plans.silver import silver_frames
from civic_analytics.sources.sinks import staged


def quarantine_request_ids(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    f = silver_frames(spark, data_dir, settings)
    return f.id_tagged.select("request_id", "request_id_status", "quality_reason")


def dedupe_requests(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per valid request number: its kept copy's raw dates and status, and its copies."""
    f = silver_frames(spark, data_dir, settings)
    return f.accepted_ids.select("request_id", F.col(Q.COPIES).alias("copies"), "created_date", "closed_date", "status")


def quarantine_lifecycle(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    f = silver_frames(spark, data_dir, settings)
    return f.lifecycle_tagged.select("request_id", "lifecycle_quality_status", "quality_reason")


def quarantine_properties(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    f = silver_frames(spark, data_dir, settings)
    return f.lots_tagged.select("bbl_raw", "bbl", "bbl_status", "quality_reason")


def unique_property_lookup(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return silver_frames(spark, data_dir, settings).lookup


ENRICH_COLUMNS = (
    "request_id",
    "bbl",
    "lot_match_status",
    "lot_borough",
    "lot_land_use",
    "lot_building_class",
    "lot_residential_units",
    "lot_total_units",
    "lot_number_of_buildings",
    "lot_lotarea",
    "lot_bldgarea",
    "lot_yearbuilt",
)


def enrich_requests(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return silver_frames(spark, data_dir, settings).enriched.select(*ENRICH_COLUMNS)


def silver_gate(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The gate's counts; raises when the lot join added, lost or repeated requests."""
    f = silver_frames(spark, data_dir, settings)
    gate = staged(Q.silver_gate(f.accepted, f.enriched))
    Q.assert_gate(gate)
    return gate


def match_coverage(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return Q.match_coverage(silver_frames(spark, data_dir, settings).enriched)


def reconcile_counts(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Rows per cleaning stage and outcome; raises when a stage does not reconcile."""
    f = silver_frames(spark, data_dir, settings)
    ids = staged(f.id_tagged.select("request_id", "request_id_status", "quality_reason", *REQUIRED_LIFECYCLE_COLUMNS))
    lifecycle = staged(Q.tag_lifecycle(ids.where("quality_reason IS NULL"), settings.as_of).select("request_id", "quality_reason"))
    lots = staged(f.lots_tagged.select("bbl", "bbl_status", "quality_reason"))
    counts = staged(Q.reconcile_counts(ids, lifecycle, lots))
    Q.check_reconciliation(counts, Q.reconcile_checks(ids, lifecycle, lots), f.raw_requests.count(), f.raw_lots.count())
    return counts
