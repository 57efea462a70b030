"""The cleaned request layer: lazy frames for queries, and the job that publishes it.

``silver_frames`` declares the whole cleaning plan lazily, so a query that needs only part of
it (say, the id quarantine) lets Catalyst prune the rest. ``build_silver`` is the publishing job:
it gates the lot join, writes every request once, to Silver or to a quarantine, and writes nothing
after a failed gate.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civic_analytics.config import DEFAULT_SETTINGS, REQUIRED_LIFECYCLE_COLUMNS, REQUIRED_LOT_COLUMNS, Settings
from civic_analytics.operators import quality as Q
from civic_analytics.operators.cleaning import clean_request_fields, require_columns, with_created_time
from civic_analytics.sources import sinks
from civic_analytics.sources.tables import read_lots, read_requests

INTERNAL = (*Q.WORK_COLUMNS, "quality_reason")

# The columns of the cleaned request table that the summaries read.
GOLD_BASE_COLUMNS = (
    "request_id",
    "created_at",
    "closed_at",
    "request_year",
    "request_month",
    "status",
    "resolution_hours",
    "lifecycle_quality_status",
    "complaint_type",
    "agency",
    "borough",
    "community_board",
    "incident_zip",
    "bbl",
    "lot_match_status",
    "lot_land_use",
    "lot_building_class",
    "lot_residential_units",
    "lot_yearbuilt",
)


class SilverFrames:
    """Every intermediate of the cleaning plan, declared lazily and only when first used.

    Building a frame declares its plan; joins that size their lookup side run that measurement
    then, so a query that needs only the id quarantine never touches the lot register.
    """

    def __init__(self, raw_requests: DataFrame, raw_lots: DataFrame, settings: Settings = DEFAULT_SETTINGS):
        self.raw_requests = raw_requests
        self.raw_lots = raw_lots
        self.settings = settings

    @cached_property
    def raw_tagged(self) -> DataFrame:
        return Q.tag_request_ids(self.raw_requests, self.settings)

    @cached_property
    def id_tagged(self) -> DataFrame:
        return clean_request_fields(self.raw_tagged)

    @property
    def accepted_ids(self) -> DataFrame:
        return self.id_tagged.where(F.col("quality_reason").isNull())

    @cached_property
    def lifecycle_tagged(self) -> DataFrame:
        accepted_ids = with_created_time(self.raw_tagged.where(F.col("quality_reason").isNull()))
        return Q.tag_lifecycle(clean_request_fields(accepted_ids), self.settings.as_of)

    @property
    def accepted(self) -> DataFrame:
        return self.lifecycle_tagged.where(F.col("quality_reason").isNull())

    @cached_property
    def lots_broadcastable(self) -> bool:
        """One measurement of the raw register decides both lot joins (a bound on each lookup)."""
        from civic_analytics.operators.skew import broadcast_limit

        limit = broadcast_limit(self.raw_lots.sparkSession, self.settings)
        return Q.lot_lookup_bound_bytes(self.raw_lots) <= limit

    @cached_property
    def lots_tagged(self) -> DataFrame:
        return Q.tag_lots(self.raw_lots, self.settings, self.lots_broadcastable)

    @cached_property
    def lookup(self) -> DataFrame:
        return Q.property_lookup(self.lots_tagged)

    @cached_property
    def enriched(self) -> DataFrame:
        return Q.enrich_requests(self.accepted, self.lookup, self.settings, broadcast=self.lots_broadcastable)

    @property
    def silver(self) -> DataFrame:
        return self.enriched.drop(*INTERNAL)


def frames_from(raw_requests: DataFrame, raw_lots: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> SilverFrames:
    return SilverFrames(raw_requests, raw_lots, settings)


def silver_frames(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> SilverFrames:
    return frames_from(read_requests(spark, data_dir), read_lots(spark, data_dir), settings)


def gold_base(silver: DataFrame) -> DataFrame:
    return silver.select(*GOLD_BASE_COLUMNS)


# ------------------------------------------------------------------ publishing job

SILVER_TABLE = "silver/requests"
QUARANTINE_TABLES = {
    "request_fields": "quarantine/request_fields",
    "request_lifecycle": "quarantine/request_lifecycle",
    "lots": "quarantine/lots",
}


@dataclass
class SilverRun:
    version: str
    path: str
    silver: DataFrame
    gate: dict
    counts: dict[str, int]


def run_silver(
    spark: SparkSession,
    raw_requests: DataFrame,
    raw_lots: DataFrame,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> SilverRun:
    """Clean, quarantine, join and publish the cleaned request table under ``output_dir``.

    Each run writes a new version. Readers see its tables (``sinks.published``) all together once the
    last one is written, and until then those of the run before.

    Only the lots are staged. Requests have many columns, and writing these costs more than cleaning
    them, so each request is written once, to Silver or to a quarantine. The gate joins the
    numbers and lot keys of the accepted requests to the lots before any table is written; a failure
    raises and leaves no Silver or quarantine table.
    """
    version = sinks.new_version(output_dir)
    require_columns(raw_requests, REQUIRED_LIFECYCLE_COLUMNS + ("unique_key",), "request export")
    require_columns(raw_lots, REQUIRED_LOT_COLUMNS, "lot register")

    frames = SilverFrames(raw_requests, raw_lots, settings)
    staged_lots = os.path.join(version, "_staging", "lots")
    sinks.write_table(frames.lots_tagged, staged_lots)
    frames.lots_tagged = sinks.read_back(spark, staged_lots)
    keys = sinks.staged(frames.accepted.select("request_id", "bbl"))
    gate = Q.assert_gate(Q.silver_gate(keys, Q.enrich_requests(keys, frames.lookup, settings, broadcast=frames.lots_broadcastable)))

    tagged = {"request_fields": frames.id_tagged, "request_lifecycle": frames.lifecycle_tagged, "lots": frames.lots_tagged}
    for name, rows in tagged.items():
        rejected = rows.where(F.col("quality_reason").isNotNull()).drop(*Q.WORK_COLUMNS)
        sinks.write_table(rejected, os.path.join(version, QUARANTINE_TABLES[name]))
    silver_path = os.path.join(version, SILVER_TABLE)
    sinks.write_table(frames.silver, silver_path)
    sinks.publish(spark, version)
    return SilverRun(version, silver_path, sinks.read_back(spark, silver_path), gate, {"requests": gate["joined_rows"]})
