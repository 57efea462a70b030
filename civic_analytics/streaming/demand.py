"""Demand per borough, board and month kept current while request records arrive as a stream.

Records are cleaned like in the batch job. Structured Streaming's state store keeps the best copy of
each valid request number (smallest raw fingerprint), so a batch works on its own numbers only, a
repeated record never counts twice, and a better copy that arrives later replaces the earlier one. No
watermark drops late records. Changed numbers go to a change log, from which the demand is counted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from civic_analytics.config import SNAPSHOT_AS_OF
from civic_analytics.functions.hashing import row_fingerprint
from civic_analytics.functions.lifecycle import UNUSABLE_CREATED_LABELS
from civic_analytics.operators import quality as Q
from civic_analytics.operators import summaries as G
from civic_analytics.operators.cleaning import clean_request_fields, clean_request_lifecycle
from civic_analytics.streaming.common import ChangeLog, parquet_stream, state_on_disk

DEMAND_FIELDS = ("borough", "community_board", "request_year", "request_month", "complaint_type", "bbl")


def best_copies(raw: DataFrame, as_of: str = SNAPSHOT_AS_OF, fields: Sequence[str] = DEMAND_FIELDS) -> DataFrame:
    """One row per valid request number: ``fields`` of its smallest-fingerprint copy, and whether it is accepted."""
    cleaned = clean_request_fields(raw.withColumn(Q.FINGERPRINT, row_fingerprint(raw.columns))).where(F.col("request_id_status") == "valid")
    lc = clean_request_lifecycle(cleaned, as_of)
    cand = F.struct(
        F.col(Q.FINGERPRINT).alias("fp"),
        (~F.col("lifecycle_quality_status").isin(*UNUSABLE_CREATED_LABELS)).alias("accepted"),
        *fields,
    )
    return lc.groupBy("request_id").agg(F.min(cand).alias("w"))


def demand_from_state(state: DataFrame) -> DataFrame:
    accepted = state.where(F.col("w.accepted")).select("request_id", *[F.col(f"w.{c}").alias(c) for c in DEMAND_FIELDS])
    return G.demand_by_area_month(accepted)


def start_demand_stream(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    output_dir: str,
    checkpoint_dir: str,
    as_of: str = SNAPSHOT_AS_OF,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    stream = parquet_stream(spark, source_dir, schema, max_files_per_trigger)
    with state_on_disk(spark):
        return (
            best_copies(stream, as_of)
            .writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint_dir)
            .foreachBatch(ChangeLog(output_dir, "request_id").write)
            .trigger(availableNow=True)
            .start()
        )


def read_current_demand(spark: SparkSession, output_dir: str) -> DataFrame:
    return demand_from_state(ChangeLog(output_dir, "request_id").read(spark))
