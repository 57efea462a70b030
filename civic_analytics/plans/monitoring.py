"""Monitoring reports, most of them over the raw tables as (spark, data_dir)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civic_analytics.config import DEFAULT_SETTINGS, REQUIRED_LIFECYCLE_COLUMNS, Settings
from civic_analytics.functions.hashing import row_fingerprint
from civic_analytics.functions.numbers import half_up_quotient
from civic_analytics.operators import monitoring as M
from civic_analytics.operators import quality as Q
from civic_analytics.operators.incidents import incidents
from civic_analytics.plans.silver import frames_from, silver_frames
from civic_analytics.sources.sinks import staged


def quarantine_reasons_by_month(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Export periods with broken data: rejected rows per reason and month of creation."""
    return M.quarantine_reasons_by_month(silver_frames(spark, data_dir, settings).id_tagged, settings.as_of)


def unmatched_lot_keys(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Lot keys that requests name and the register lacks, to correct the register."""
    f = silver_frames(spark, data_dir, settings)
    return M.unmatched_lot_keys(f.accepted, f.raw_lots)


def suggest_missing_lot_keys(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """A lot, by address, for requests that are missing from every property summary for want of a lot key."""
    f = silver_frames(spark, data_dir, settings)
    return M.suggest_missing_lot_keys(f.accepted, f.lots_tagged, settings)


def incidents_from_requests(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """How many problems stand behind the calls: requests merged into incidents."""
    return incidents(silver_frames(spark, data_dir, settings).silver.where("lot_match_status = 'matched'"))


def backlog_by_agency_month(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """How each agency's open requests grow or shrink."""
    return M.backlog_by_agency_month(silver_frames(spark, data_dir, settings).accepted, settings.as_of)


def due_date_results(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Which agencies and complaint types meet their due dates."""
    return M.due_date_results(silver_frames(spark, data_dir, settings).accepted, settings.as_of)


def quarantine_share_by_file(requests: DataFrame, lots: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Rejected records per export file and reason, with their share of the file's records.

    ``requests`` and ``lots`` are raw records with ``file_name`` and ``line_no``. All files are judged
    together, as when Silver is built of them. Of equal copies of a request the first by file and line
    is kept, so that the others count against their own files. Records without a file name are judged
    too, but not reported.
    """
    place = F.concat_ws("/", "file_name", F.lpad(F.col("line_no").cast("string"), 19, "0"))
    values = [c for c in requests.columns if c not in ("file_name", "line_no")]
    ordered = requests.withColumn(Q.FINGERPRINT, F.concat(row_fingerprint(values), place))
    frames = frames_from(ordered, lots, settings)
    ids = staged(frames.id_tagged.select("file_name", "quality_reason", *REQUIRED_LIFECYCLE_COLUMNS))
    late = Q.tag_lifecycle(ids.where("quality_reason IS NULL"), settings.as_of)
    judged = [ids, late, frames.lots_tagged]
    rejected = reduce(DataFrame.unionByName, [t.where("quality_reason IS NOT NULL").select("file_name", "quality_reason") for t in judged])
    rejected = rejected.groupBy("file_name", "quality_reason").agg(F.count("*").alias("rejected"))
    records = requests.select("file_name").unionByName(lots.select("file_name")).groupBy("file_name").agg(F.count("*").alias("records"))
    share = half_up_quotient(F.col("rejected") * 10_000, F.col("records")) / 100
    return records.join(rejected, "file_name").select("file_name", "quality_reason", "records", "rejected", share.alias("pct_rejected"))
