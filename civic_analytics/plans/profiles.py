"""Profiles of the raw exports, each (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civic_analytics.config import DEFAULT_SETTINGS, Settings
from civic_analytics.operators import profiling as X
from civic_analytics.operators.cleaning import clean_properties, clean_request_fields, clean_request_lifecycle
from civic_analytics.plans.silver import silver_frames
from civic_analytics.sources.tables import read_lots, read_requests


def profile_source_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.source_overview(read_requests(spark, data_dir))


def profile_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.date_profile(read_requests(spark, data_dir))


def profile_extreme_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.extreme_rows(read_requests(spark, data_dir), 10)


def profile_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.duplicate_keys(read_requests(spark, data_dir), "unique_key", "service_requests.unique_key").unionByName(
        X.duplicate_keys(read_lots(spark, data_dir), "bbl", "tax_lots.bbl")
    )


def profile_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.request_formats(read_requests(spark, data_dir)).unionByName(X.lot_formats(read_lots(spark, data_dir)))


def profile_key_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.key_lengths(read_requests(spark, data_dir), "service_requests").unionByName(
        X.key_lengths(read_lots(spark, data_dir), "tax_lots")
    )


def profile_invalid_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.invalid_values(read_requests(spark, data_dir), 5)


def profile_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.categories(read_requests(spark, data_dir), n=15)


def profile_status_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.status_shares(read_requests(spark, data_dir))


def profile_status_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.status_completeness(read_requests(spark, data_dir))


def profile_text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.text_quality(read_requests(spark, data_dir))


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.numeric_profile(read_lots(spark, data_dir))


def profile_zero_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.zero_area(clean_properties(read_lots(spark, data_dir)))


def profile_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.value_histogram(clean_properties(read_lots(spark, data_dir)))


def profile_suspect_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.suspect_rows(clean_properties(read_lots(spark, data_dir)))


def field_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.field_quality_summary(clean_request_fields(read_requests(spark, data_dir)))


def lifecycle_quality_summary(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    f = silver_frames(spark, data_dir, settings)
    return X.lifecycle_quality_summary(clean_request_lifecycle(f.accepted_ids.drop("quality_reason"), settings.as_of))


def quality_label_counts(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    requests = clean_request_lifecycle(clean_request_fields(read_requests(spark, data_dir)), settings.as_of)
    lots = clean_properties(read_lots(spark, data_dir))
    return X.label_counts(requests, X.REQUEST_LABELS, "service_requests").unionByName(
        X.label_counts(lots, X.LOT_LABELS, "tax_lots")
    )
