"""Reports for those who watch the exports, the lot register and the agencies' workload."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civic_analytics.config import DEFAULT_SETTINGS, EARLIEST_VALID_TIME, SNAPSHOT_AS_OF, Settings
from civic_analytics.functions.lifecycle import UNUSABLE_CREATED_LABELS
from civic_analytics.functions.numbers import half_up_quotient
from civic_analytics.functions.requests import lot_key
from civic_analytics.functions.text import single_spaced
from civic_analytics.functions.timestamps import parse_request_time
from civic_analytics.operators.cleaning import clean_request_lifecycle
from civic_analytics.operators.skew import lookup_join
from civic_analytics.sources.sinks import staged


def quarantine_reasons_by_month(id_tagged: DataFrame, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """Rejected request rows per reason and month of creation, from rows tagged by request number."""
    label = F.col("lifecycle_quality_status")
    reason = F.coalesce("quality_reason", F.when(label.isin(*UNUSABLE_CREATED_LABELS), label))
    rows = clean_request_lifecycle(id_tagged, as_of).withColumn("quality_reason", reason).where("quality_reason IS NOT NULL")
    return rows.groupBy("quality_reason", "request_year", "request_month").agg(F.count("*").alias("rows"))


def unmatched_lot_keys(accepted: DataFrame, lots: DataFrame) -> DataFrame:
    """Well-formed lot keys of accepted requests that no row of the raw register has."""
    asked = accepted.where("bbl IS NOT NULL").groupBy("bbl").agg(F.count("*").alias("requests"))
    return asked.join(lots.select(lot_key("bbl").alias("bbl")).distinct(), "bbl", "left_anti")


def suggest_missing_lot_keys(accepted: DataFrame, lots_tagged: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The lot at the address of each accepted request without a usable lot key.

    Address and borough must agree; case and extra spaces don't count. ``outcome`` tells whether the
    request has an address, and whether no lot, one or several lots of the register have it too. Only
    lots whose key is valid and unique are suggested.
    """
    place = ["_address", "borough"]
    lots = lots_tagged.where("quality_reason IS NULL").select("bbl", "borough", F.upper(single_spaced("address")).alias("_address"))
    found = lots.dropna(subset=place).groupBy(*place).agg(F.count("*").alias("_lots"), F.min("bbl").alias("_bbl"))
    asked = accepted.where("bbl IS NULL").select("request_id", "borough", F.upper(single_spaced("incident_address")).alias("_address"))
    # both are measured before they are joined
    joined = lookup_join(staged(asked), staged(found), place, salt_by=["request_id"], settings=settings)
    candidates = F.coalesce("_lots", F.lit(0).cast("long"))
    outcome = (
        F.when(F.col("_address").isNull(), "no_address")
        .when(candidates == 0, "no_lot")
        .when(candidates == 1, "suggested")
        .otherwise("ambiguous")
    )
    return joined.select("request_id", outcome.alias("outcome"), candidates.alias("candidates"), F.when(candidates == 1, F.col("_bbl")).alias("suggested_bbl"))


def _is_unresolved():
    return F.coalesce(F.col("status") != "Closed", F.lit(False))


def backlog_by_agency_month(accepted: DataFrame, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """Requests opened, resolved and still open per agency and month, quiet months included.

    Counts resolved requests and those with a status other than Closed.
    """
    is_resolved = F.col("resolution_hours").isNotNull()
    month = lambda time: F.trunc(time, "month")
    opened = F.struct(month("created_at").alias("month"), F.lit(1).alias("opened"), F.lit(0).alias("resolved"))
    resolved = F.when(is_resolved, F.struct(month("closed_at").alias("month"), F.lit(0).alias("opened"), F.lit(1).alias("resolved")))
    events = accepted.where(is_resolved | _is_unresolved()).select("agency", F.inline(F.array_compact(F.array(opened, resolved))))
    moves = events.groupBy("agency", "month").agg(F.sum("opened").alias("opened"), F.sum("resolved").alias("resolved"))
    last = month(F.lit(as_of).cast("timestamp"))
    months = moves.groupBy("agency").agg(F.explode(F.sequence(F.min("month"), last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    quiet = months.select("agency", "month", F.lit(0).cast("long").alias("opened"), F.lit(0).cast("long").alias("resolved"))
    filled = moves.unionByName(quiet).groupBy("agency", "month").agg(F.sum("opened").alias("opened"), F.sum("resolved").alias("resolved"))
    so_far = Window.partitionBy("agency").orderBy("month")
    return filled.select(
        "agency", F.year("month").alias("year"), F.month("month").alias("month"), "opened", "resolved",
        F.sum(F.col("opened") - F.col("resolved")).over(so_far).alias("open_at_end"),
    )


def due_date_results(accepted: DataFrame, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """Whether requests with a due date were closed on time, per agency and complaint type."""
    due = parse_request_time("due_date")
    rows = accepted.withColumn("due_at", due).where(F.col("due_at") >= F.lit(EARLIEST_VALID_TIME).cast("timestamp"))
    is_resolved = F.col("resolution_hours").isNotNull()
    is_open = ~is_resolved & _is_unresolved()
    in_time, overdue = F.col("closed_at") <= F.col("due_at"), F.col("due_at") < F.lit(as_of).cast("timestamp")
    counts = {
        "closed_on_time": is_resolved & in_time,
        "closed_late": is_resolved & ~in_time,
        "open_overdue": is_open & overdue,
        "open_not_due": is_open & ~overdue,
        "unknown": ~is_resolved & ~is_open,
    }
    found = rows.groupBy("agency", "complaint_type").agg(F.count("*").alias("with_due_date"), *[F.count_if(c).alias(n) for n, c in counts.items()])
    closed = F.col("closed_on_time") + F.col("closed_late")
    return found.withColumn("pct_late", F.when(closed > 0, half_up_quotient(F.col("closed_late") * 10_000, closed) / 100))
