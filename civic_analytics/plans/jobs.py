"""Publishing jobs over the raw tables, each (spark, data_dir).

Each run writes under a new folder inside the cluster's shared checkpoint folder and returns
what it reads back, so reruns never collide and a stop leaves earlier runs intact.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from civic_analytics.config import DEFAULT_SETTINGS, Settings
from civic_analytics.plans import gold as gold_layer
from civic_analytics.plans import silver as silver_layer
from civic_analytics.sources import sinks
from civic_analytics.sources.csv import headed_records
from civic_analytics.sources.tables import read_lots, read_requests


def build_silver(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Publish the cleaned request table and its quarantines; return Silver as written."""
    run_dir = sinks.new_run_dir(spark, "silver")
    run = silver_layer.run_silver(spark, read_requests(spark, data_dir), read_lots(spark, data_dir), run_dir, settings)
    return run.silver


def build_silver_from_csv(
    spark: SparkSession, request_files: str | list[str], lot_files: str | list[str], output_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the cleaned request table from raw CSV export files; return Silver as written.

    Each file is read under its own header. File name and line number are dropped before cleaning, so
    that the choice among repeated request numbers doesn't depend on how the export was cut up.
    """
    requests, lots = (headed_records(spark, files)[0].drop("file_path", "line_no") for files in (request_files, lot_files))
    return silver_layer.run_silver(spark, requests, lots, output_dir, settings).silver


def build_gold(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Publish Silver, then the nine summary tables; one row per summary table with its rows."""
    run_dir = sinks.new_run_dir(spark, "gold")
    silver_run = silver_layer.run_silver(spark, read_requests(spark, data_dir), read_lots(spark, data_dir), run_dir, settings)
    run = gold_layer.run_gold(spark, silver_run.path, os.path.join(run_dir, "gold"), settings)
    return gold_layer.table_counts(spark, run.counts)


def refresh(spark: SparkSession, raw_requests: DataFrame, raw_lots: DataFrame, output_dir: str,
            settings: Settings = DEFAULT_SETTINGS) -> list[tuple[str, str, int]]:
    """Rebuild Silver, then the summaries, in one run; summaries are skipped if Silver fails."""
    silver_run = silver_layer.run_silver(spark, raw_requests, raw_lots, output_dir, settings)
    gold_run = gold_layer.run_gold(spark, silver_run.path, os.path.join(output_dir, "gold"), settings)
    rows = [("silver", "requests", silver_run.silver.count())]
    for name, rel in silver_layer.QUARANTINE_TABLES.items():
        rows.append(("quarantine", name, sinks.read_back(spark, os.path.join(silver_run.version, rel)).count()))
    rows.extend(("gold", name, n) for name, n in gold_run.counts.items())
    return rows


def refresh_all(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    rows = refresh(spark, read_requests(spark, data_dir), read_lots(spark, data_dir),
                   sinks.new_run_dir(spark, "refresh"), settings)
    return spark.createDataFrame(rows, "layer string, table_name string, rows bigint")


def gold_table_counts(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Rows of Silver and of every published summary table, read back; raises on an empty one."""
    run_dir = sinks.new_run_dir(spark, "counts")
    silver_run = silver_layer.run_silver(spark, read_requests(spark, data_dir), read_lots(spark, data_dir), run_dir, settings)
    gold_run = gold_layer.run_gold(spark, silver_run.path, os.path.join(run_dir, "gold"), settings)
    counts = {"requests": silver_run.silver.count(), **gold_run.counts}
    gold_layer.assert_non_empty(counts)
    return gold_layer.table_counts(spark, counts)


def gold_sql_views(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Publish the summaries, register them as views, and count each view through SQL."""
    run_dir = sinks.new_run_dir(spark, "views")
    silver_run = silver_layer.run_silver(spark, read_requests(spark, data_dir), read_lots(spark, data_dir), run_dir, settings)
    gold_dir = os.path.join(run_dir, "gold")
    gold_layer.run_gold(spark, silver_run.path, gold_dir, settings)
    gold_layer.register_views(spark, gold_dir)
    union = " UNION ALL ".join(
        f"SELECT '{name}' AS view_name, COUNT(*) AS rows FROM {name}" for name in gold_layer.GOLD_TABLES
    )
    return spark.sql(union)
