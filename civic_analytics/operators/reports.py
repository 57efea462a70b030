"""Answers to the five questions, read off the summary tables.

Top-k reports sort by the measure and then by their grouping key, so ties are deterministic;
Spark plans ``orderBy().limit(k)`` as a per-partition top-k (TakeOrderedAndProject), so no task
ever sorts a whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civic_analytics.functions.lots import land_use_name
from civic_analytics.functions.numbers import rounded_mean


def requests_per_borough(demand: DataFrame) -> DataFrame:
    return (
        demand.groupBy("borough")
        .agg(F.sum("total_requests").alias("requests"))
        .orderBy(F.desc("requests"), F.asc_nulls_last("borough"))
    )


def top_community_boards(demand: DataFrame, k: int = 10) -> DataFrame:
    return (
        demand.where(F.col("community_board").isNotNull())
        .groupBy("community_board", "borough")
        .agg(F.sum("total_requests").alias("requests"))
        .orderBy(F.desc("requests"), F.asc("community_board"), F.asc_nulls_last("borough"))
        .limit(k)
    )


def top_complaints_per_borough(by_complaint: DataFrame, k: int = 3) -> DataFrame:
    return by_complaint.where(F.col("rank_in_borough") <= k).orderBy(
        F.asc_nulls_last("borough"), "rank_in_borough"
    )


def slowest_resolution(by_agency: DataFrame, k: int = 10) -> DataFrame:
    return (
        by_agency.where(F.col("enough_data"))
        .orderBy(F.desc("median_hours"), F.asc_nulls_last("agency"), F.asc_nulls_last("complaint_type"))
        .limit(k)
        .select("agency", "complaint_type", "closed_with_valid_time", "median_hours", "p90_hours", "pct_unresolved")
    )


def most_inconsistent_resolution(by_agency: DataFrame, k: int = 10) -> DataFrame:
    return (
        by_agency.where(F.col("enough_data") & F.col("cv_hours").isNotNull())
        .orderBy(F.desc("cv_hours"), F.asc_nulls_last("agency"), F.asc_nulls_last("complaint_type"))
        .limit(k)
        .select("agency", "complaint_type", "closed_with_valid_time", "avg_hours", "stddev_hours", "cv_hours")
    )


def borough_resolution_summary(by_borough_month: DataFrame) -> DataFrame:
    """Unweighted mean of monthly medians and variability over months with enough data."""
    return (
        by_borough_month.where(F.col("enough_data"))
        .groupBy("borough")
        .agg(
            F.count("*").alias("months"),
            rounded_mean(F.col("median_hours"), 2, 1).alias("avg_monthly_median_hours"),
            rounded_mean(F.col("cv_hours"), 2, 2).alias("avg_monthly_cv"),
        )
    )


def _count_row(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count("*").alias("v")).select(F.lit(name).alias("m"), "v")


def repeat_prevalence(profile: DataFrame, repeat_summary: DataFrame) -> DataFrame:
    both = _count_row(profile, "all").unionByName(_count_row(repeat_summary, "repeat"))
    row = both.agg(
        F.max(F.when(F.col("m") == "all", F.col("v"))).alias("properties_with_requests"),
        F.max(F.when(F.col("m") == "repeat", F.col("v"))).alias("properties_with_repeats"),
    )
    return row.withColumn(
        "repeat_pct",
        F.when(
            F.col("properties_with_requests") > 0,
            F.round(F.col("properties_with_repeats") * 100.0 / F.col("properties_with_requests"), 1),
        ),
    )


def top_repeat_properties(repeat_summary: DataFrame, k: int = 10) -> DataFrame:
    return (
        repeat_summary.orderBy(F.desc("repeated_requests"), F.asc("bbl"))
        .limit(k)
        .select(
            "bbl",
            "borough",
            land_use_name("land_use").alias("land_use_name"),
            "residential_units",
            "repeated_problem_types",
            "repeated_requests",
            "top_repeated_type",
            "repeat_share",
        )
    )


def top_repeated_types(repeats: DataFrame, k: int = 10) -> DataFrame:
    return (
        repeats.groupBy("complaint_type")
        .agg(F.count("*").alias("properties"))
        .orderBy(F.desc("properties"), F.asc("complaint_type"))
        .limit(k)
    )


def outlier_prevalence(peers: DataFrame) -> DataFrame:
    row = peers.agg(
        F.count_if(F.col("is_unusually_high")).alias("flagged_properties"),
        F.count("*").alias("total_properties"),
    )
    return row.withColumn(
        "pct_flagged",
        F.when(
            F.col("total_properties") > 0,
            F.round(F.col("flagged_properties") * 100.0 / F.col("total_properties"), 2),
        ),
    )


def top_outlier_properties(peers: DataFrame, k: int = 10) -> DataFrame:
    return (
        peers.where(F.col("is_unusually_high"))
        .orderBy(F.desc("activity_ratio"), F.asc("bbl"))
        .limit(k)
        .select(
            "bbl",
            "peer_borough",
            land_use_name("peer_land_use").alias("land_use_name"),
            "unit_band",
            "total_requests",
            "peer_median_requests",
            "activity_ratio",
            "peer_percentile",
        )
    )


def outliers_by_land_use(peers: DataFrame) -> DataFrame:
    return (
        peers.where(F.col("is_unusually_high"))
        .groupBy(land_use_name("peer_land_use").alias("land_use_name"))
        .agg(F.count("*").alias("flagged_properties"))
    )


def top_variety_types(variety: DataFrame, k: int = 15) -> DataFrame:
    return (
        variety.where(F.col("enough_properties"))
        .orderBy(
            F.desc("avg_types_per_property"), F.asc_nulls_last("land_use"), F.asc_nulls_last("building_class")
        )
        .limit(k)
        .select(
            land_use_name("land_use").alias("land_use_name"),
            "building_class",
            "properties",
            "avg_types_per_property",
            "avg_agencies_per_property",
            "distinct_complaint_types",
        )
    )


def busiest_properties(profile: DataFrame, k: int = 10) -> DataFrame:
    return profile.orderBy(F.desc("total_requests"), F.asc("bbl")).limit(k)


def top_repeat_pairs(repeats: DataFrame, k: int = 10) -> DataFrame:
    return repeats.orderBy(F.desc("request_count"), F.asc("bbl"), F.asc("complaint_type")).limit(k)


def property_risk_watchlist(repeat_summary: DataFrame, peers: DataFrame) -> DataFrame:
    """Lots that both repeat problems and are unusually active against their peers."""
    flagged = peers.where(F.col("is_unusually_high")).select("bbl", "activity_ratio", "peer_percentile", "unit_band")
    return repeat_summary.select(
        "bbl", "total_requests", "repeated_requests", "top_repeated_type", "repeat_share"
    ).join(flagged, "bbl", "inner")


def borough_service_scorecard(
    per_borough: DataFrame, resolution_summary: DataFrame, repeat_summary: DataFrame, peers: DataFrame
) -> DataFrame:
    """One line per borough: demand, typical resolution time, repeat lots and flagged lots.

    Every input is already aggregated to at most one row per borough, so the null-safe joins
    below combine a handful of rows.
    """
    repeats = repeat_summary.groupBy("borough").agg(F.count("*").alias("repeat_properties"))
    flagged = (
        peers.where(F.col("is_unusually_high"))
        .groupBy(F.when(F.col("peer_borough") != "UNKNOWN", F.col("peer_borough")).alias("borough"))
        .agg(F.count("*").alias("flagged_properties"))
    )
    res = resolution_summary.select("borough", "avg_monthly_median_hours")
    out = per_borough.select("borough", "requests")
    for other in (res, repeats, flagged):
        right = other.withColumnRenamed("borough", "_right_borough")
        out = out.join(right, F.col("borough").eqNullSafe(F.col("_right_borough")), "left").drop("_right_borough")
    return out.select(
        "borough",
        "requests",
        "avg_monthly_median_hours",
        F.coalesce("repeat_properties", F.lit(0)).cast("long").alias("repeat_properties"),
        F.coalesce("flagged_properties", F.lit(0)).cast("long").alias("flagged_properties"),
    )
