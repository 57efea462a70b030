"""Latest state of every request key, maintained from the revision feed read as a stream.

The stream is deduplicated by ``revision_id`` (copies of one revision share it) and aggregated per
trimmed key with a running max over (exported_at, revision_id, values) and a revision count, in
Structured Streaming's state store. No watermark is set, so late rows are never dropped. Each
micro-batch's updated keys go to a change log, from which the current table is read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from civic_analytics.functions.lifecycle import normalize_status
from civic_analytics.functions.text import trimmed
from civic_analytics.functions.timestamps import parse_request_time
from civic_analytics.streaming.common import ChangeLog, parquet_stream, state_on_disk

REVISION_SCHEMA = T.StructType(
    [
        T.StructField("revision_id", T.LongType()),
        T.StructField("unique_key", T.StringType()),
        T.StructField("exported_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("closed_date", T.StringType()),
        T.StructField("resolution_description", T.StringType()),
        T.StructField("resolution_action_updated_date", T.StringType()),
        T.StructField("agency", T.StringType()),
    ]
)


def latest_state_stream(revisions: DataFrame, fields: Sequence[str] = ("status", "closed_date")) -> DataFrame:
    """Streaming aggregate: per trimmed key, the latest revision's ``fields`` and the count of revisions."""
    latest = F.max(F.struct("exported_at", "revision_id", *fields))
    return (
        revisions.dropDuplicates(["revision_id"])
        .withColumn("unique_key", trimmed("unique_key"))
        .where(F.col("unique_key").isNotNull())
        .groupBy("unique_key")
        .agg(latest.alias("latest"), F.count("*").alias("revisions"))
    )


def start_latest_revisions(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream over Parquet revision files landing in ``source_dir``; runs until the
    files available now are processed."""
    stream = parquet_stream(spark, source_dir, REVISION_SCHEMA, max_files_per_trigger)
    with state_on_disk(spark):
        return (
            latest_state_stream(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint_dir)
            .foreachBatch(ChangeLog(output_dir, "unique_key").write)
            .trigger(availableNow=True)
            .start()
        )


def read_latest_revisions(spark: SparkSession, output_dir: str) -> DataFrame:
    """The current state: the newest change per key, with status and closing time cleaned."""
    latest = F.col("latest")
    return ChangeLog(output_dir, "unique_key").read(spark).select(
        "unique_key",
        latest["revision_id"].alias("revision_id"),
        latest["exported_at"].alias("exported_at"),
        normalize_status(trimmed(latest["status"])).alias("status"),
        parse_request_time(latest["closed_date"]).alias("closed_at"),
        "revisions",
    )
