"""Question reports over the summary tables, each (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civic_analytics.config import DEFAULT_SETTINGS, Settings
from civic_analytics.operators import reports as R
from civic_analytics.plans import summaries
from civic_analytics.plans.gold import GoldFrames, gold_frames
from civic_analytics.sources import sinks


def requests_per_borough(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return R.requests_per_borough(gold_frames(spark, data_dir, settings).demand_by_area_month)


def top_community_boards(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return R.top_community_boards(gold_frames(spark, data_dir, settings).demand_by_area_month)


def top_complaints_per_borough(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return R.top_complaints_per_borough(gold_frames(spark, data_dir, settings).demand_by_complaint_borough)


def slowest_resolution(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return R.slowest_resolution(gold_frames(spark, data_dir, settings).resolution_by_agency_complaint)


def most_inconsistent_resolution(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return R.most_inconsistent_resolution(gold_frames(spark, data_dir, settings).resolution_by_agency_complaint)


def borough_resolution_summary(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return R.borough_resolution_summary(gold_frames(spark, data_dir, settings).resolution_by_borough_month)


def repeat_prevalence(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    g = gold_frames(spark, data_dir, settings)
    return R.repeat_prevalence(g.property_profile, g.property_repeat_summary)


def top_repeat_properties(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return R.top_repeat_properties(gold_frames(spark, data_dir, settings).property_repeat_summary)


def top_repeated_types(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return R.top_repeated_types(gold_frames(spark, data_dir, settings).property_repeat_problems)


def outlier_prevalence(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return R.outlier_prevalence(gold_frames(spark, data_dir, settings).property_peer_comparison)


def top_outlier_properties(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return R.top_outlier_properties(gold_frames(spark, data_dir, settings).property_peer_comparison)


def outliers_by_land_use(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return R.outliers_by_land_use(gold_frames(spark, data_dir, settings).property_peer_comparison)


def top_variety_types(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return R.top_variety_types(gold_frames(spark, data_dir, settings).property_type_variety)


def busiest_properties(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return R.busiest_properties(gold_frames(spark, data_dir, settings).property_profile)


def top_repeat_pairs(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return R.top_repeat_pairs(gold_frames(spark, data_dir, settings).property_repeat_problems)


def property_risk_watchlist(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    g = gold_frames(spark, data_dir, settings)
    return R.property_risk_watchlist(g.property_repeat_summary, g.property_peer_comparison)


def borough_service_scorecard(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    # four summaries read the requests, so these are cleaned once and stored
    g = GoldFrames(sinks.staged(summaries.base(spark, data_dir, settings)), settings, sinks.new_run_dir(spark, "scorecard"), ["borough_month"])
    return R.borough_service_scorecard(
        R.requests_per_borough(g.demand_by_area_month),
        R.borough_resolution_summary(g.resolution_by_borough_month),
        g.property_repeat_summary,
        g.property_peer_comparison,
    )
