"""Samples of the cleaned and raw requests, (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civic_analytics.config import DEFAULT_SETTINGS, Settings
from civic_analytics.plans.silver import silver_frames
from civic_analytics.sources import sampling
from civic_analytics.sources.tables import read_requests

HASH_SAMPLE_PCT = 10
SEEDED_FRACTION = 0.01
SEEDED_SEED = 42


def hash_sample(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    silver = silver_frames(spark, data_dir, settings).silver
    return sampling.hash_sample(silver, HASH_SAMPLE_PCT).select("request_id", "bucket")


def seeded_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_requests(spark, data_dir)
    return sampling.seeded_sample(raw, SEEDED_FRACTION, SEEDED_SEED).select(
        "unique_key", "created_date", "closed_date", "status", "problem", "bbl", "borough"
    )
