"""Resolution statistics per borough and month while requests and their re-exports arrive as streams.

Each stream keeps its newest state per request number: the best copy of a request, and its latest
re-export. The two meet only when the table is read, so it doesn't matter which comes first, and a
re-export that changes the borough moves the request to another group.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from civic_analytics.config import REVISIONS_AS_OF
from civic_analytics.functions.requests import borough
from civic_analytics.operators import summaries as G
from civic_analytics.operators.cleaning import clean_request_lifecycle
from civic_analytics.streaming.common import ChangeLog, parquet_stream, state_on_disk
from civic_analytics.streaming.demand import best_copies
from civic_analytics.streaming.revisions import latest_state_stream

REEXPORTED = ("status", "closed_date", "borough")


def start_resolution_streams(
    spark: SparkSession,
    requests_dir: str,
    requests_schema: T.StructType,
    reexports_dir: str,
    reexports_schema: T.StructType,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Start both streams over folders of Parquet files; they run until the files available now are processed."""
    read = lambda folder, schema: parquet_stream(spark, folder, schema, max_files_per_trigger)
    states = {
        "requests": (best_copies(read(requests_dir, requests_schema), fields=("created_date", "closed_date", "status_raw", "borough_raw")), "request_id"),
        "reexports": (latest_state_stream(read(reexports_dir, reexports_schema), REEXPORTED), "unique_key"),
    }
    with state_on_disk(spark):
        return [
            state.writeStream.outputMode("update")
            .option("checkpointLocation", os.path.join(checkpoint_dir, name))
            .foreachBatch(ChangeLog(os.path.join(output_dir, name), key).write)
            .trigger(availableNow=True)
            .start()
            for name, (state, key) in states.items()
        ]


def read_current_resolution(spark: SparkSession, output_dir: str, as_of: str = REVISIONS_AS_OF) -> DataFrame:
    """The statistics as of the last processed files; both streams must have had a batch."""
    requests = ChangeLog(os.path.join(output_dir, "requests"), "request_id").read(spark).where("w.accepted")
    latest = ChangeLog(os.path.join(output_dir, "reexports"), "unique_key").read(spark).select(F.col("unique_key").alias("request_id"), "latest")
    own = {"status": "status_raw", "closed_date": "closed_date", "borough": "borough_raw"}
    value = {c: F.when(F.col("latest").isNull(), F.col("w")[own[c]]).otherwise(F.col("latest")[c]) for c in REEXPORTED}
    rows = requests.join(latest, "request_id", "left").select("request_id", F.col("w.created_date").alias("created_date"), *[v.alias(c) for c, v in value.items()])
    cleaned = clean_request_lifecycle(rows.withColumn("borough", borough("borough")), as_of)
    return G.resolution_by(cleaned, "borough_month")
