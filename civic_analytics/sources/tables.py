"""Readers for the raw tables kept as Parquet in one folder, one file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

REQUESTS = "service_requests"
LOTS = "tax_lots"
REVISIONS = "request_revisions"
REEXPORTS = "request_reexports"
EXPORT_LINES = "export_lines"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw request export rows, every column text."""
    return read_table(spark, data_dir, REQUESTS)


def read_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lot register rows, every column text."""
    return read_table(spark, data_dir, LOTS)


def read_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REVISIONS)


def read_reexports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-exported requests in the wider layout, which also has the problem, place and lot key."""
    return read_table(spark, data_dir, REEXPORTS)


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EXPORT_LINES)
