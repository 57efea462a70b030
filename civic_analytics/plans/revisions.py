"""Merge of re-exported revisions into the cleaned request table, (spark, data_dir)."""

from __future__ import annotations

import dataclasses
import os

from pyspark.sql import DataFrame, SparkSession

from civic_analytics.config import DEFAULT_SETTINGS, REVISIONS_AS_OF, Settings
from civic_analytics.operators import quality as Q
from civic_analytics.operators import revisions as V
from civic_analytics.operators.cleaning import clean_request_fields, clean_request_lifecycle
from civic_analytics.operators.histories import state_history
from civic_analytics.plans import gold as gold_layer
from civic_analytics.plans import silver as silver_layer
from civic_analytics.sources import sinks
from civic_analytics.sources.tables import read_lots, read_reexports, read_requests, read_revisions

UPSERT_COLUMNS = (
    "request_id",
    "status",
    "closed_at",
    "agency",
    "resolution_hours",
    "lifecycle_quality_status",
    "applied_revision_id",
)


def run_upsert(spark: SparkSession, silver: DataFrame, revisions: DataFrame, output_dir: str,
               as_of: str = REVISIONS_AS_OF) -> DataFrame:
    """Write the merged request table and the revisions that name no request; return the merge."""
    merged = V.apply_revisions(silver, sinks.staged(V.latest_revisions(revisions)), as_of)
    merged_path = os.path.join(output_dir, "silver/requests_revised")
    sinks.write_table(merged, merged_path)
    sinks.write_table(V.unmatched_revisions(revisions, silver), os.path.join(output_dir, "rejected/revisions"))
    return sinks.read_back(spark, merged_path)


def upsert_request_revisions(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    run_dir = sinks.new_run_dir(spark, "upsert")
    silver_run = silver_layer.run_silver(spark, read_requests(spark, data_dir), read_lots(spark, data_dir), run_dir, settings)
    merged = run_upsert(spark, silver_run.silver, read_revisions(spark, data_dir), run_dir)
    return merged.select(*UPSERT_COLUMNS)


def refresh_from_reexports(
    spark: SparkSession, run: silver_layer.SilverRun, raw_columns: list[str], lots: DataFrame, reexports: DataFrame, output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Clean the Silver requests anew with their latest re-exports, and rebuild the summaries of them.

    Writes merged Silver and the re-exports that name no request. Returns, for each summary, its rows
    and how many keys are new or gone, as against the summaries of the Silver table before the merge.
    """
    revised = dataclasses.replace(settings, as_of=REVISIONS_AS_OF)
    latest = sinks.staged(V.latest_revisions(reexports, V.REEXPORTED_FIELDS))
    raw = V.reexported_requests(run.silver, latest, raw_columns)
    cleaned = clean_request_lifecycle(clean_request_fields(raw), revised.as_of)
    frames = silver_layer.frames_from(raw, lots, revised)
    merged_path = os.path.join(output_dir, "silver/requests_revised")
    sinks.write_table(Q.enrich_requests(cleaned, frames.lookup, revised, broadcast=frames.lots_broadcastable), merged_path)
    sinks.write_table(V.unmatched_revisions(reexports, run.silver), os.path.join(output_dir, "rejected/revisions"))

    before, after = os.path.join(output_dir, "gold_before"), os.path.join(output_dir, "gold")
    before = gold_layer.run_gold(spark, run.path, before, settings).version
    after = gold_layer.run_gold(spark, merged_path, after, revised).version
    return gold_layer.summary_changes(spark, before, after).drop("requests")


def refresh_gold_from_revisions(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Bring Silver and all nine summaries up to date with the re-exported requests."""
    run_dir = sinks.new_run_dir(spark, "reexports")
    requests, lots = read_requests(spark, data_dir), read_lots(spark, data_dir)
    run = silver_layer.run_silver(spark, requests, lots, run_dir, settings)
    return refresh_from_reexports(spark, run, requests.columns, lots, read_reexports(spark, data_dir), run_dir, settings)


def request_state_history(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Every request's successive states, for reports as things stood on any past date."""
    return state_history(silver_layer.silver_frames(spark, data_dir, settings).accepted, read_reexports(spark, data_dir))
