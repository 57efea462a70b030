"""The summary layer: lazy summary frames for queries, and the job that publishes them."""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civic_analytics.config import DEFAULT_SETTINGS, Settings
from civic_analytics.operators import summaries as G
from civic_analytics.plans.silver import GOLD_BASE_COLUMNS, silver_frames
from civic_analytics.sources import sinks
from civic_analytics.sources.sampling import hash_sample

# Summary tables in publishing order, with the columns they are partitioned by.
GOLD_TABLES = {
    "demand_by_area_month": ["request_year"],
    "demand_by_complaint_borough": None,
    "resolution_by_agency_complaint": None,
    "resolution_by_borough_month": ["request_year"],
    "property_profile": None,
    "property_repeat_problems": None,
    "property_repeat_summary": None,
    "property_peer_comparison": None,
    "property_type_variety": None,
}

# What makes a row of each table unique.
GOLD_KEYS = {
    "demand_by_area_month": ["borough", "community_board", "request_year", "request_month"],
    "demand_by_complaint_borough": ["borough", "complaint_type"],
    "resolution_by_agency_complaint": ["agency", "complaint_type"],
    "resolution_by_borough_month": ["borough", "request_year", "request_month"],
    "property_profile": ["bbl"],
    "property_repeat_problems": ["bbl", "complaint_type"],
    "property_repeat_summary": ["bbl"],
    "property_peer_comparison": ["bbl"],
    "property_type_variety": ["land_use", "building_class"],
}

# Both resolution tables come from one scan.
RESOLUTION_TABLES = ["agency_complaint", "borough_month"]


class GoldFrames:
    """The nine summary tables over one cleaned request table, declared lazily.

    With ``folder``, each table is computed once and written there, and the tables built from it read
    it back. The aggregates that several tables share are stored too. ``resolution_tables`` names the
    resolution tables that will be asked for, since all of them are aggregated together.
    """

    def __init__(
        self, base: DataFrame, settings: Settings = DEFAULT_SETTINGS, folder: str | None = None, resolution_tables: Sequence[str] = RESOLUTION_TABLES
    ):
        self.base = base.select(*GOLD_BASE_COLUMNS)
        self.settings = settings
        self.folder = folder
        self.resolution_tables = resolution_tables
        self.shared = sinks.staged if folder else lambda df: df

    def written(self, name: str, df: DataFrame) -> DataFrame:
        if self.folder is None:
            return df
        path = os.path.join(self.folder, name)
        sinks.write_table(df, path, GOLD_TABLES[name])
        return sinks.read_back(df.sparkSession, path).select(df.columns)

    @cached_property
    def demand_by_area_month(self) -> DataFrame:
        return self.written("demand_by_area_month", G.demand_by_area_month(self.base))

    @cached_property
    def demand_by_complaint_borough(self) -> DataFrame:
        return self.written("demand_by_complaint_borough", G.demand_by_complaint_borough(self.base))

    @cached_property
    def resolution_moments(self) -> DataFrame:
        return self.shared(G.resolution_moments(self.base, self.resolution_tables))

    @cached_property
    def resolution_by_agency_complaint(self) -> DataFrame:
        return self.written("resolution_by_agency_complaint", G.resolution_table(self.resolution_moments, self.resolution_tables, "agency_complaint", self.settings))

    @cached_property
    def resolution_by_borough_month(self) -> DataFrame:
        return self.written("resolution_by_borough_month", G.resolution_table(self.resolution_moments, self.resolution_tables, "borough_month", self.settings))

    @cached_property
    def matched(self) -> DataFrame:
        return G.matched_requests(self.base)

    @cached_property
    def lot_activity(self) -> DataFrame:
        return self.shared(G.lot_activity(self.matched))

    @cached_property
    def property_profile(self) -> DataFrame:
        return self.written("property_profile", G.property_profile(self.lot_activity, self.settings))

    @cached_property
    def property_repeat_problems(self) -> DataFrame:
        return self.written("property_repeat_problems", G.property_repeat_problems(self.lot_activity, self.settings))

    @cached_property
    def property_repeat_summary(self) -> DataFrame:
        return self.written("property_repeat_summary", G.property_repeat_summary(self.property_repeat_problems, self.property_profile))

    @cached_property
    def property_peer_comparison(self) -> DataFrame:
        return self.written("property_peer_comparison", G.property_peer_comparison(self.property_profile, self.settings))

    @cached_property
    def property_type_variety(self) -> DataFrame:
        return self.written("property_type_variety", G.property_type_variety(self.lot_activity, self.settings))


def gold_frames(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> GoldFrames:
    return GoldFrames(silver_frames(spark, data_dir, settings).silver, settings)


# ------------------------------------------------------------------ publishing job


@dataclass
class GoldRun:
    version: str
    counts: dict[str, int]


def load_gold_base(spark: SparkSession, silver_path: str, sample_pct: int = 100) -> DataFrame:
    """The summary columns of the cleaned request table, or of a repeatable share of its requests; fails when empty."""
    base = spark.read.parquet(silver_path).select(*GOLD_BASE_COLUMNS)
    if sample_pct < 100:
        base = hash_sample(base, sample_pct).drop("bucket")
    if base.isEmpty():
        raise RuntimeError(f"the cleaned request table at {silver_path} is empty")
    return base


def run_gold(
    spark: SparkSession, silver_path: str, output_dir: str, settings: Settings = DEFAULT_SETTINGS, sample_pct: int = 100
) -> GoldRun:
    """Build the nine summary tables from the cleaned request table and publish them.

    Each table is written once, into a new version of ``output_dir``. Readers see the version
    (``sinks.published``) when every table is written and has rows; otherwise the job raises and they
    keep the earlier one. ``sample_pct`` builds the tables from a share of the requests for a quick
    look; the same requests are taken every time.
    """
    version = sinks.new_version(output_dir)
    frames = GoldFrames(load_gold_base(spark, silver_path, sample_pct), settings, version)
    counts = {name: getattr(frames, name).count() for name in GOLD_TABLES}
    assert_non_empty(counts)
    sinks.publish(spark, version)
    return GoldRun(version, counts)


def summary_changes(spark: SparkSession, before: str, after: str) -> DataFrame:
    """What a refresh did to each summary, from the versions before and after it.

    One row per summary: its rows, the keys only in the new or only in the earlier version, and the sum
    of the requests that it counts.
    """
    changes = []
    for name, keys in GOLD_KEYS.items():
        old, new = (spark.read.parquet(os.path.join(folder, name)) for folder in (before, after))
        counted = F.col("total_requests" if "total_requests" in new.columns else "request_count")
        old = old.select(*keys, F.lit(-1).alias("side"), F.lit(0).cast("long").alias("requests"))
        sides = old.unionByName(new.select(*keys, F.lit(1).alias("side"), counted.alias("requests"))).groupBy(*keys)
        sides = sides.agg(F.sum("side").alias("side"), F.max("side").alias("last"), F.sum("requests").alias("requests"))
        row = sides.agg(
            F.count_if(F.col("last") == 1).alias("rows"), F.count_if(F.col("side") == 1).alias("keys_added"),
            F.count_if(F.col("side") == -1).alias("keys_removed"), F.sum("requests").alias("requests"),
        )
        changes.append(row.select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, changes)


def register_views(spark: SparkSession, gold_dir: str) -> dict[str, DataFrame]:
    """Expose each summary table that ``gold_dir`` published last to SQL under its own name."""
    views, gold_dir = {}, sinks.published(spark, gold_dir)
    for name in GOLD_TABLES:
        df = spark.read.parquet(os.path.join(gold_dir, name))
        df.createOrReplaceTempView(name)
        views[name] = df
    return views


def table_counts(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    rows = [(name, int(n)) for name, n in counts.items()]
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def assert_non_empty(counts: dict[str, int]) -> None:
    empty = [name for name, n in counts.items() if n == 0]
    if empty:
        raise RuntimeError("empty tables: " + ", ".join(empty))

