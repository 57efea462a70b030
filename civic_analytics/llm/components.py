"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civic_analytics.sources.sinks import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (its first two columns, long).

    The component is the smallest node of the connected part. Two star operations alternate: each
    node points its larger neighbours, then its smaller ones, at the smallest node it knows. The
    rows never exceed the number of edges, and their count of rounds grows with the logarithm of
    the longest chain. Nothing but a checksum reaches the driver.
    """
    a, b = edges.columns[:2]
    pairs = staged(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct())
    seen = _checksum(pairs)
    while seen[0]:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        larger = staged(larger)
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = staged(smaller.unionByName(lowest.withColumnRenamed("m", "v")).distinct())
        now = _checksum(pairs)
        if now == seen:
            break
        seen = now
    roots = pairs.select(F.col("v").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _checksum(pairs: DataFrame) -> tuple[int, int]:
    row = pairs.agg(F.count("*").alias("n"), F.coalesce(F.bit_xor(F.xxhash64("u", "v")), F.lit(0)).alias("x")).first()
    return row["n"], row["x"]
