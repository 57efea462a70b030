"""The successive states of each request, each with its period of validity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civic_analytics.functions import lifecycle as L
from civic_analytics.functions import requests as R
from civic_analytics.functions.text import trimmed
from civic_analytics.functions.timestamps import parse_request_time, timestamp_literal
from civic_analytics.operators.revisions import REEXPORTED_FIELDS
from civic_analytics.sources.sinks import staged

STATE_COLUMNS = ("status", "closed_at", "agency", "complaint_type", "borough", "community_board", "bbl")

# Where the first state stands in the order; it has no start of its own.
BEFORE_ALL = "0001-01-01 00:00:00"


def reexported_states(reexports: DataFrame) -> DataFrame:
    """The cleaned state that each request was exported with at each instant; the greatest revision_id decides ties."""
    newest = F.max(F.struct("revision_id", *REEXPORTED_FIELDS)).alias("_newest")
    keyed = reexports.select(trimmed("unique_key").alias("request_id"), F.col("exported_at").cast("timestamp").alias("valid_from"), "revision_id", *REEXPORTED_FIELDS)
    rows = keyed.where("request_id IS NOT NULL AND valid_from IS NOT NULL").groupBy("request_id", "valid_from").agg(newest)
    return rows.select("request_id", "valid_from", "_newest.*").select(
        "request_id",
        "valid_from",
        L.normalize_status(trimmed("status")).alias("status"),
        L.kept_time(parse_request_time("closed_date")).alias("closed_at"),
        R.agency("agency").alias("agency"),
        R.complaint_type("problem").alias("complaint_type"),
        R.borough("borough").alias("borough"),
        R.community_board("community_board").alias("community_board"),
        R.lot_key("bbl").alias("bbl"),
    )


def _with_neighbour(rows: DataFrame, value: str, name: str, following: bool) -> DataFrame:
    """Add ``value`` of the request's state before each state, or after it.

    Neighbours are looked up within an hour; the first (last) state of an hour takes its neighbour from
    a table with one row per request and hour. So a request with very many states is spread over tasks.
    """
    step, outermost = (F.lead, F.min_by) if following else (F.lag, F.max_by)
    hours = rows.groupBy("request_id", "_hour").agg(outermost(value, "_since").alias("_edge"))
    hours = hours.withColumn("_edge", step("_edge").over(Window.partitionBy("request_id").orderBy("_hour")))
    near = step(value).over(Window.partitionBy("request_id", "_hour").orderBy("_since"))
    joined = rows.withColumn("_near", near).join(hours, ["request_id", "_hour"])
    return joined.withColumn(name, F.coalesce("_near", "_edge")).drop("_near", "_edge")


def state_history(silver: DataFrame, reexports: DataFrame) -> DataFrame:
    """Every state of the Silver requests with the period in which it held.

    The Silver row is the first state and has no ``valid_from``; the current state has no ``valid_to``.
    States in a row that agree in all ``STATE_COLUMNS`` are one. Re-exports of other requests are left
    out, and neither copies nor the order of arrival change the result.
    """
    changes = staged(reexported_states(reexports))
    changed = changes.select("request_id").distinct().withColumn("_changed", F.lit(True))
    first = staged(silver.select("request_id", F.lit(None).cast("timestamp").alias("valid_from"), *STATE_COLUMNS).join(changed, "request_id", "left"))
    unchanged = first.where("_changed IS NULL").drop("_changed")
    first = first.where("_changed").drop("_changed")

    states = first.unionByName(changes.join(first.select("request_id"), "request_id", "left_semi"))
    since = F.coalesce("valid_from", timestamp_literal(BEFORE_ALL))
    states = states.select("request_id", "valid_from", F.struct(*STATE_COLUMNS).alias("_state"), since.alias("_since"))
    states = _with_neighbour(states.withColumn("_hour", F.date_trunc("hour", "_since")), "_state", "_previous", following=False)
    # read twice below, and a request's states are few once repeated ones are gone
    kept = staged(states.where(~F.col("_state").eqNullSafe(F.col("_previous"))).drop("_previous"))
    kept = _with_neighbour(kept, "_since", "valid_to", following=True)
    columns = ("request_id", "valid_from", "valid_to", *STATE_COLUMNS)
    return kept.select("request_id", "valid_from", "valid_to", "_state.*").unionByName(
        unchanged.withColumn("valid_to", F.lit(None).cast("timestamp")).select(*columns)
    )
