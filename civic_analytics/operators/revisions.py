"""Re-exported request revisions: the latest state per request and its merge into Silver."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civic_analytics.config import REVISIONS_AS_OF
from civic_analytics.functions import requests as R
from civic_analytics.functions.text import trimmed
from civic_analytics.operators.cleaning import clean_request_lifecycle
from civic_analytics.operators.quality import REPLACED_RAW
from civic_analytics.operators.skew import update_join

REVISED_FIELDS = ("status", "closed_date", "resolution_description", "resolution_action_updated_date", "agency")

# Fields of the wider re-export layout; they can move a request to another group.
REEXPORTED_FIELDS = (*REVISED_FIELDS, "problem", "community_board", "borough", "bbl")


def latest_revisions(revisions: DataFrame, fields: Sequence[str] = REVISED_FIELDS) -> DataFrame:
    """One row per trimmed request key: the revision with the greatest (exported_at, revision_id).

    A max over a struct is a partial aggregate, so the many revisions of one busy key are reduced
    map-side; byte-identical copies share a revision_id and count once in ``revisions``.
    """
    latest = F.max(
        F.struct(
            F.col("exported_at"),
            F.col("revision_id"),
            *fields,
        )
    )
    return (
        revisions.withColumn("key", trimmed("unique_key"))
        .where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(latest.alias("_latest"), F.countDistinct("revision_id").alias("revisions"))
        .select("key", "_latest.*", "revisions")
    )


def apply_revisions(silver: DataFrame, latest: DataFrame, as_of: str = REVISIONS_AS_OF) -> DataFrame:
    """Replace revised raw fields of each Silver request by its latest revision and re-clean.

    Both sides have one row per request number, so the join is one-to-one. The lifecycle of every
    row is recomputed against ``as_of``; rerunning with the same revisions gives the same rows.
    """
    rev = latest.select(
        F.col("key").alias("request_id"),
        F.col("revision_id").alias("applied_revision_id"),
        *[F.col(c).alias(f"_rev_{c}") for c in REVISED_FIELDS],
    )
    joined = update_join(silver.drop("applied_revision_id"), rev, "request_id")
    has = F.col("applied_revision_id").isNotNull()
    replaced = {
        "status": F.when(has, F.col("_rev_status")).otherwise(F.col("status_raw")),
        "closed_date": F.when(has, F.col("_rev_closed_date")).otherwise(F.col("closed_date")),
        "resolution_description": F.when(has, F.col("_rev_resolution_description")).otherwise(
            F.col("resolution_description")
        ),
        "resolution_action_updated_date": F.when(has, F.col("_rev_resolution_action_updated_date")).otherwise(
            F.col("resolution_action_updated_date")
        ),
        "agency_raw": F.when(has, F.col("_rev_agency")).otherwise(F.col("agency_raw")),
    }
    merged = joined.withColumns(replaced).withColumn("agency", R.agency("agency_raw"))
    merged = merged.drop(*[f"_rev_{c}" for c in REVISED_FIELDS])
    return clean_request_lifecycle(merged, as_of)


def unmatched_revisions(revisions: DataFrame, silver: DataFrame) -> DataFrame:
    """Revisions whose key names no Silver request."""
    keys = silver.select(F.col("request_id").alias("key"))
    return revisions.withColumn("key", trimmed("unique_key")).join(keys, "key", "left_anti").drop("key")


def reexported_requests(silver: DataFrame, latest: DataFrame, raw_columns: Sequence[str]) -> DataFrame:
    """The raw record of each Silver request, with its latest re-export's fields in place of its own.

    Silver keeps every raw value, under another name where a cleaned value took the column's own.
    """
    originals = {**REPLACED_RAW, "status": "status_raw"}
    rows = silver.select(F.col("request_id").alias("_key"), *[F.col(originals.get(c, c)).alias(c) for c in raw_columns])
    new = latest.select(F.col("key").alias("_key"), F.struct(*REEXPORTED_FIELDS).alias("_new"))
    merged = {c: F.when(F.col("_new").isNull(), F.col(c)).otherwise(F.col("_new")[c]) for c in REEXPORTED_FIELDS}
    return update_join(rows, new, "_key").withColumns(merged).drop("_key", "_new")
