"""Incidents: requests that report the same ongoing problem at a lot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civic_analytics.sources.sinks import staged

PROBLEM = ("bbl", "complaint_type")


def incidents(matched: DataFrame) -> DataFrame:
    """Merge the requests of one lot and complaint type whose times overlap, directly or through others.

    A resolved request lasts from its creation to its closing, both included; any other request only for
    the instant of its creation. Requests without a complaint type are left out.

    Requests created in the same second are counted together first, and overlaps are then found day by
    day, so a task sorts at most the seconds of one day however busy the lot is. Each day learns from a
    small table how far the incidents of earlier days reach, and the parts of an incident are added up.
    The parts of the days are stored, since that table is made of them too and the requests are read once.
    """
    closed = F.when(F.col("resolution_hours").isNotNull(), F.col("closed_at"))
    instants = (
        matched.where(F.col("complaint_type").isNotNull())
        .groupBy(*PROBLEM, "created_at")
        .agg(F.max(closed).alias("ended_at"), F.count("*").alias("requests"), F.count_if(F.col("status") != "Closed").alias("num_unresolved"))
        .withColumns({"day": F.to_date("created_at"), "reach": F.greatest("created_at", "ended_at")})
    )
    in_day = Window.partitionBy(*PROBLEM, "day").orderBy("created_at")
    before = F.max("reach").over(in_day.rowsBetween(Window.unboundedPreceding, -1))
    numbered = instants.withColumn("_opens", before.isNull() | (F.col("created_at") > before))
    numbered = numbered.withColumn("_part", F.count_if("_opens").over(in_day))
    parts = staged(numbered.groupBy(*PROBLEM, "day", "_part").agg(
        F.min("created_at").alias("started_at"), F.max("created_at").alias("last_request"), F.max("ended_at").alias("ended_at"),
        F.max("reach").alias("reach"), F.sum("requests").alias("requests"), F.sum("num_unresolved").alias("num_unresolved"),
    ))

    # Only the first parts of a day can belong to an earlier incident, so its last part tells whether one opens that day.
    earlier_days = Window.partitionBy(*PROBLEM).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = parts.groupBy(*PROBLEM, "day").agg(F.max("reach").alias("reach"), F.max("started_at").alias("last_start"))
    days = days.withColumn("_carried", F.max("reach").over(earlier_days))
    opened = F.when(F.col("_carried").isNull() | (F.col("last_start") > F.col("_carried")), F.col("last_start"))
    days = days.withColumn("_opened", opened).withColumn("_running", F.max("_opened").over(earlier_days))
    joined = parts.join(days.select(*PROBLEM, "day", "_carried", "_running"), [*PROBLEM, "day"])
    incident = F.when(F.col("started_at") <= F.col("_carried"), F.col("_running")).otherwise(F.col("started_at"))
    return joined.groupBy(*PROBLEM, incident.alias("started_at")).agg(
        F.max("last_request").alias("last_request"), F.max("ended_at").alias("ended_at"),
        F.sum("requests").alias("requests"), F.sum("num_unresolved").alias("num_unresolved"),
    )
