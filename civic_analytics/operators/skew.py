"""Skew-safe lookup joins.

A single key (one housing complex, one repeated request number, the NULL key) may hold a large
share of all rows. These helpers count the rows of each key first and deal a key with more than
``rows_per_task`` rows over as many tasks as that takes. A lookup side is broadcast only after its
size has been measured against a byte limit.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civic_analytics.config import DEFAULT_SETTINGS, Settings

SALT = "_salt"
SALTS = "_salts"
# At most so many keys count as hot, because each holds at least this fraction of all rows.
MOST_HOT_KEYS = 100_000


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def with_row_id(df: DataFrame, name: str = "_row_id") -> DataFrame:
    """Attach a per-row id that is stable when a lost task is recomputed.

    Call it directly on a scan (or after narrow projections): the id depends only on the input
    split and the row's position in it, which a recomputed task reproduces.
    """
    return df.withColumn(name, F.monotonically_increasing_id())


def measured_bytes(df: DataFrame) -> int:
    """Exact payload size of ``df``: string and binary lengths plus 8 bytes per other value."""
    parts = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            parts.append(F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)).cast("long") + F.lit(8))
        else:
            parts.append(F.lit(8))
    size = parts[0]
    for p in parts[1:]:
        size = size + p
    row = df.agg(F.coalesce(F.sum(size), F.lit(0)).alias("b")).collect()[0]
    return int(row["b"])


def byte_size(text: str, plain_unit: int = 1) -> int:
    """The bytes that a setting like ``6g`` or ``10485760b`` names; a number alone counts ``plain_unit`` each."""
    number, unit = re.fullmatch(r"\s*(-?[\d.]+)\s*([kmgt]?b?)\s*", text.lower()).groups()
    return int(float(number) * {"": plain_unit, "b": 1, "k": 1 << 10, "m": 1 << 20, "g": 1 << 30, "t": 1 << 40}[unit[:1]])


def broadcast_limit(spark: SparkSession, settings: Settings) -> int:
    """How large a lookup may be to be broadcast.

    Unless the settings name a limit, it is a share of the memory of the smaller of driver and
    executor, since each holds a copy, and never below the session's own threshold.
    """
    if settings.broadcast_max_bytes is not None:
        return settings.broadcast_max_bytes
    threshold = byte_size(str(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")))
    if threshold < 0:
        return 0
    conf = spark.sparkContext.getConf()
    holders = ["spark.driver.memory"] if (spark.sparkContext.master or "").startswith("local") else ["spark.driver.memory", "spark.executor.memory"]
    memory = min(byte_size(conf.get(name, "1g"), 1 << 20) for name in holders)
    return max(threshold, int(memory * settings.broadcast_memory_share))


def lookup_join(
    fact: DataFrame,
    lookup: DataFrame,
    key: str | Sequence[str],
    salt_by: Sequence[str],
    how: str = "left",
    settings: Settings = DEFAULT_SETTINGS,
    broadcast: bool | None = None,
) -> DataFrame:
    """Join a large, possibly skewed ``fact`` to a ``lookup`` with at most one row per key.

    The lookup is broadcast when its measured size is within the broadcast limit (or when the
    caller passes ``broadcast=True`` after measuring an upper bound itself). Otherwise the
    join shuffles on (key, salt): fact rows of hot keys and of NULL keys get a salt derived from
    ``salt_by``, and the lookup rows of hot keys are copied for each of their salts.
    """
    keys = _keys(key)
    spark = fact.sparkSession
    if broadcast is None:
        broadcast = measured_bytes(lookup) <= broadcast_limit(spark, settings)
    if broadcast:
        return fact.join(F.broadcast(lookup), keys, how)
    counts = fact.dropna(subset=keys).groupBy(*keys).agg(F.count("*").alias("_rows"))
    total = counts.agg(F.sum("_rows")).first()[0] or 0
    most = max(settings.rows_per_task, total // MOST_HOT_KEYS)
    hot = counts.where(F.col("_rows") > most).select(*keys, F.ceil(F.col("_rows") / most).alias(SALTS))
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    row_hash = F.xxhash64(*[F.col(c) for c in salt_by])
    # NULL keys match nothing, so any salt will do for them
    salt = F.when(any_null, row_hash).otherwise(F.pmod(row_hash, F.coalesce(SALTS, F.lit(1))))
    salted_fact = fact.join(F.broadcast(hot), keys, "left").withColumn(SALT, salt)
    copies = F.sequence(F.lit(0).cast("long"), F.coalesce(SALTS, F.lit(1)) - 1)
    salted_lookup = lookup.join(F.broadcast(hot), keys, "left").withColumn(SALT, F.explode(copies)).drop(SALTS)
    return salted_fact.join(salted_lookup, [*keys, SALT], how).drop(SALT, SALTS)


def update_join(fact: DataFrame, updates: DataFrame, key: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Left join a wide ``fact`` to ``updates``, which have one row per key and concern few of its rows.

    Only the rows that have an update are shuffled. The keys of the updates tell which these are, and are
    broadcast for it; if even they are too large for that, all rows are shuffled.
    """
    keys = updates.select(key)
    if measured_bytes(keys) > broadcast_limit(fact.sparkSession, settings):
        return fact.join(updates, key, "left")
    keys = F.broadcast(keys)
    updated = fact.join(keys, key, "left_semi").join(updates, key)
    return updated.unionByName(fact.join(keys, key, "left_anti"), allowMissingColumns=True)
