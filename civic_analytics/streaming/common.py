"""Helpers for micro-batch jobs whose sinks must be exactly-once across restarts."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civic_analytics.sources import sinks

VERSION_PREFIX = "batch_id="
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
DISK_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their keys on the executors' disks instead of in their memory.

    For streams that never forget a key. A store that the session chose itself stays, and a stream that
    resumes keeps the store it began with.
    """
    chosen = spark.conf.get(STATE_STORE)
    if not chosen.endswith("HDFSBackedStateStoreProvider"):
        yield
        return
    spark.conf.set(STATE_STORE, DISK_STORE)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, chosen)


def parquet_stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """The Parquet files of ``folder`` as a stream.

    A batch takes one file for each of the session's cores unless told otherwise. Each batch commits the
    state of every key's partition, so with smaller ones most cores wait and the commits add up.
    """
    files = files_per_batch or spark.sparkContext.defaultParallelism
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files).parquet(folder)


def batch_path(base: str, batch_id: int) -> str:
    return os.path.join(base, f"{VERSION_PREFIX}{batch_id}")


def committed_batches(spark: SparkSession, base: str) -> list[int]:
    """Batch ids whose output under ``base`` finished writing."""
    ids = []
    for name in sinks.list_children(spark, base):
        if name.startswith(VERSION_PREFIX):
            b = int(name[len(VERSION_PREFIX):])
            if sinks.committed(spark, batch_path(base, b)):
                ids.append(b)
    return sorted(ids)


class ChangeLog:
    """The newest value of each key, kept as the changes of each micro-batch and a snapshot now and then.

    A batch writes only the keys that it changed. Every ``FOLD_EVERY`` batches the changes since the
    last snapshot are folded into a new one, so a reader never goes through more than that. Both are
    written under the batch's id, and a batch that was written before a stop isn't written again.
    """

    FOLD_EVERY = 20

    def __init__(self, folder: str, key: str):
        self.changes, self.snapshots, self.key = os.path.join(folder, "changes"), os.path.join(folder, "snapshots"), key

    def write(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if not sinks.committed(spark, batch_path(self.changes, batch_id)):
            sinks.write_table(batch, batch_path(self.changes, batch_id))
        if batch_id % self.FOLD_EVERY == self.FOLD_EVERY - 1 and not sinks.committed(spark, batch_path(self.snapshots, batch_id)):
            sinks.write_table(self.read(spark), batch_path(self.snapshots, batch_id))

    def read(self, spark: SparkSession) -> DataFrame:
        """One row per key, as its last change left it; raises before the first batch."""
        folds = committed_batches(spark, self.snapshots)
        newer = [b for b in committed_batches(spark, self.changes) if not folds or b > folds[-1]]
        if not folds and not newer:
            raise RuntimeError("the stream has not committed a batch yet")
        parts = [(-1, batch_path(self.snapshots, folds[-1]))] if folds else []
        parts += [(b, batch_path(self.changes, b)) for b in newer]
        rows = None
        for number, path in parts:
            part = spark.read.parquet(path).withColumn("_batch", F.lit(number))
            rows = part if rows is None else rows.unionByName(part)
        values = [c for c in rows.columns if c not in (self.key, "_batch")]
        newest = rows.groupBy(self.key).agg(F.max_by(F.struct(*values), "_batch").alias("_newest"))
        return newest.select(self.key, "_newest.*")
