"""Quarantine, deduplication, the lot lookup, the request-to-lot join and the Silver gate.

A split never filters twice over the same input: every row is tagged with a ``quality_reason``
(NULL when accepted), so callers can persist the tagged rows once and take both sides from them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civic_analytics.config import DEFAULT_SETTINGS, SNAPSHOT_AS_OF, Settings
from civic_analytics.functions.hashing import row_fingerprint
from civic_analytics.functions.lifecycle import LIFECYCLE_LABEL_ORDER, UNUSABLE_CREATED_LABELS
from civic_analytics.functions.text import digits_only, trimmed, when_chain
from civic_analytics.operators.cleaning import clean_properties, clean_request_lifecycle
from civic_analytics.operators.skew import broadcast_limit, lookup_join, measured_bytes, with_row_id
from civic_analytics.sources.sinks import staged

ROW_ID = "_row_id"
FINGERPRINT = "_fingerprint"
COPIES = "_copies"
# Columns that no published table has.
WORK_COLUMNS = (ROW_ID, FINGERPRINT, COPIES)

LOOKUP_COLUMNS = (
    "borough",
    "land_use",
    "building_class",
    "residential_units",
    "total_units",
    "number_of_buildings",
    "lotarea",
    "bldgarea",
    "yearbuilt",
)


# Raw request columns that field cleaning replaces in place, and where their raw text is kept.
REPLACED_RAW = {
    "bbl": "bbl_raw",
    "borough": "borough_raw",
    "community_board": "community_board_raw",
    "incident_zip": "incident_zip_raw",
    "agency": "agency_raw",
}


def tag_request_ids(raw: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Tag each raw request row with ``quality_reason`` for its request number.

    Missing and invalid numbers are rejected. Among rows sharing a valid number, the row with the
    smallest fingerprint is accepted (``quality_reason`` NULL) and every other row is a
    ``duplicate_request_id``; byte-identical copies are interchangeable. ``COPIES`` is the number of
    rows that share a valid number.

    The rows are read three times: the numbers alone, to find those that repeat; the rows of these, of
    which equal ones are counted instead of kept; and all other rows. All is aggregated before it is
    shuffled, so no number is too frequent for a task. Tagging comes before cleaning, so that rows are
    cleaned once and a query that needs few columns reads no others.
    """
    order = F.col(FINGERPRINT) if FINGERPRINT in raw.columns else row_fingerprint(c for c in raw.columns if c != ROW_ID)
    number = trimmed("unique_key")
    rows = raw.withColumn("_number", F.when(digits_only(number), number))
    valid = rows.where("_number IS NOT NULL")
    repeated = staged(valid.groupBy("_number").agg(F.count("*").alias(COPIES)).where(F.col(COPIES) > 1))
    if measured_bytes(repeated) <= broadcast_limit(raw.sparkSession, settings):
        repeated = F.broadcast(repeated)
    equal = valid.join(repeated, "_number").groupBy("_number", COPIES, order.alias("_print"))
    equal = staged(equal.agg(F.count("*").alias("_equal"), F.first(F.struct(*raw.columns)).alias("_row")))
    least = equal.groupBy("_number").agg(F.min("_print").alias("_least"))
    each = equal.join(least, "_number").select("_row", COPIES, "_print", "_least", F.explode(F.sequence(F.lit(1).cast("long"), "_equal")).alias("_at"))
    accepted = (F.col("_print") == F.col("_least")) & (F.col("_at") == 1)
    copies = each.select("_row.*", F.when(~accepted, "duplicate_request_id").alias("quality_reason"), COPIES)
    reason = F.when(number.isNull(), "missing_request_id").when(F.col("_number").isNull(), "invalid_request_id")
    others = rows.withColumns({"quality_reason": reason, COPIES: F.when(F.col("_number").isNotNull(), F.lit(1).cast("long"))})
    # numbers that are missing or invalid repeat, so they are spread before a shuffle
    others = others.withColumn("_number", F.coalesce("_number", F.concat(F.lit("-"), F.monotonically_increasing_id())))
    others = others.join(repeated.select("_number"), "_number", "left_anti").drop("_number")
    return others.unionByName(copies)


def tag_lifecycle(accepted_ids: DataFrame, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """Clean the lifecycle of id-accepted rows and reject unusable creation times."""
    df = clean_request_lifecycle(accepted_ids.drop("quality_reason"), as_of)
    # these labels come before all others, so the flags of the creation time alone decide
    unusable = [(F.col(flag), label) for flag, label in LIFECYCLE_LABEL_ORDER if label in UNUSABLE_CREATED_LABELS]
    return df.withColumn("quality_reason", when_chain(*unusable))


def lot_lookup_bound_bytes(lots: DataFrame) -> int:
    """Upper bound, from one pass over the raw register, on the size of anything the lot
    lookups hold: per row the key and code texts, the longest borough name and 8 bytes for each
    of the nine attribute values and the key and count."""
    longest_name = 13
    fixed = 8 * 11 + longest_name
    bound = lots.select(
        (
            F.coalesce(F.octet_length("bbl"), F.lit(0))
            + F.coalesce(F.octet_length("landuse"), F.lit(0))
            + F.coalesce(F.octet_length("bldgclass"), F.lit(0))
            + F.lit(fixed)
        ).alias("b")
    )
    return bound.agg(F.coalesce(F.sum("b"), F.lit(0))).first()[0]


def tag_lots(lots: DataFrame, settings: Settings = DEFAULT_SETTINGS, broadcast: bool | None = None) -> DataFrame:
    """Clean lots and tag them: 'missing', 'invalid', or 'duplicate_bbl' for every copy of a
    valid key that occurs more than once; NULL when accepted."""
    df = lots if ROW_ID in lots.columns else with_row_id(lots, ROW_ID)
    df = clean_properties(df)
    valid = df.where(F.col("bbl_status") == "valid")
    repeated = valid.groupBy("bbl").agg(F.count("*").alias("_copies")).where(F.col("_copies") > 1)
    valid = lookup_join(valid, repeated, "bbl", salt_by=[ROW_ID], settings=settings, broadcast=broadcast)
    valid = valid.withColumn("quality_reason", F.when(F.col("_copies").isNotNull(), F.lit("duplicate_bbl"))).drop("_copies")
    rejected = df.where(F.col("bbl_status") != "valid").withColumn("quality_reason", F.col("bbl_status"))
    return valid.unionByName(rejected)


def property_lookup(tagged_lots: DataFrame) -> DataFrame:
    """One cleaned row per valid lot key that occurs exactly once."""
    return tagged_lots.where(F.col("quality_reason").isNull()).select("bbl", *LOOKUP_COLUMNS)


def enrich_requests(
    requests: DataFrame,
    lookup: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    salt_by: Sequence[str] = ("request_id",),
    broadcast: bool | None = None,
) -> DataFrame:
    """Left-join lot attributes as ``lot_*`` columns and mark each request matched or not.

    The lookup is broadcast only when its measured size allows; otherwise hot lot keys and NULL
    keys are salted, so one busy housing complex never lands in a single task.
    """
    renamed = lookup.select(
        "bbl", *[F.col(c).alias(f"lot_{c}") for c in LOOKUP_COLUMNS], F.lit(True).alias("_lot_found")
    )
    existing = [c for c in requests.columns if c.startswith("lot_")]
    joined = lookup_join(
        requests.drop(*existing), renamed, "bbl", salt_by=list(salt_by), settings=settings, broadcast=broadcast
    )
    return joined.withColumn(
        "lot_match_status",
        F.when(F.col("_lot_found"), F.lit("matched")).otherwise(F.lit("unmatched")),
    ).drop("_lot_found")


def _one_row(parts: dict[str, DataFrame]) -> DataFrame:
    """Combine single-value aggregates (column ``v``) into one row without a join."""
    union = None
    for name, df in parts.items():
        piece = df.select(F.lit(name).alias("m"), F.col("v").cast("long").alias("v"))
        union = piece if union is None else union.unionByName(piece)
    return union.agg(*[F.max(F.when(F.col("m") == n, F.col("v"))).alias(n) for n in parts])


def silver_gate(expected: DataFrame, enriched: DataFrame) -> DataFrame:
    """One row: expected_rows, joined_rows, distinct_request_ids and whether the join was safe."""
    row = _one_row(
        {
            "expected_rows": expected.agg(F.count("*").alias("v")),
            "joined_rows": enriched.agg(F.count("*").alias("v")),
            "distinct_request_ids": enriched.select("request_id").distinct().agg(F.count("*").alias("v")),
        }
    )
    return row.withColumn(
        "passed",
        (F.col("joined_rows") == F.col("expected_rows")) & (F.col("distinct_request_ids") == F.col("joined_rows")),
    )


def assert_gate(gate: DataFrame) -> dict:
    """Collect the one-row gate verdict and raise when it failed."""
    row = gate.collect()[0].asDict()
    if not row["passed"]:
        raise RuntimeError(f"silver gate failed: {row}")
    return row


def match_coverage(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("lot_match_status").agg(F.count("*").alias("requests"))


def reconcile_counts(id_tagged: DataFrame, lifecycle_tagged: DataFrame, lots_tagged: DataFrame) -> DataFrame:
    """Rows per stage and outcome ('accepted' or the rejection reason)."""

    def outcomes(df: DataFrame, stage: str) -> DataFrame:
        return df.groupBy(F.coalesce(F.col("quality_reason"), F.lit("accepted")).alias("outcome")).agg(
            F.count("*").alias("rows")
        ).select(F.lit(stage).alias("stage"), "outcome", "rows")

    return (
        outcomes(id_tagged, "request_ids")
        .unionByName(outcomes(lifecycle_tagged, "request_lifecycle"))
        .unionByName(outcomes(lots_tagged, "lots"))
    )


def reconcile_checks(id_tagged: DataFrame, lifecycle_tagged: DataFrame, lots_tagged: DataFrame) -> DataFrame:
    """One row of input counts and uniqueness checks that a reconciliation must satisfy."""
    acc_ids = id_tagged.where(F.col("quality_reason").isNull())
    acc_lots = lots_tagged.where(F.col("quality_reason").isNull())
    return _one_row(
        {
            "request_rows": id_tagged.agg(F.count("*").alias("v")),
            "accepted_ids": acc_ids.agg(F.count("*").alias("v")),
            "distinct_accepted_ids": acc_ids.select("request_id").distinct().agg(F.count("*").alias("v")),
            "invalid_accepted_ids": acc_ids.agg(F.count_if(F.col("request_id_status") != "valid").alias("v")),
            "lifecycle_rows": lifecycle_tagged.agg(F.count("*").alias("v")),
            "lot_rows": lots_tagged.agg(F.count("*").alias("v")),
            "accepted_lots": acc_lots.agg(F.count("*").alias("v")),
            "distinct_accepted_lots": acc_lots.select("bbl").distinct().agg(F.count("*").alias("v")),
            "invalid_accepted_lots": acc_lots.agg(F.count_if(F.col("bbl_status") != "valid").alias("v")),
        }
    )


def check_reconciliation(counts: DataFrame, checks: DataFrame, raw_requests: int, raw_lots: int) -> None:
    """Raise when a stage's outcomes do not add up to its input or accepted keys repeat."""
    rows = counts.collect()
    per_stage: dict[str, int] = {}
    for r in rows:
        per_stage[r["stage"]] = per_stage.get(r["stage"], 0) + r["rows"]
    c = checks.collect()[0].asDict()
    problems = []
    if per_stage.get("request_ids", 0) != raw_requests:
        problems.append("request id stage does not cover every raw request")
    if per_stage.get("request_lifecycle", 0) != c["accepted_ids"]:
        problems.append("lifecycle stage input differs from accepted ids")
    if per_stage.get("lots", 0) != raw_lots:
        problems.append("lot stage does not cover every raw lot")
    if c["distinct_accepted_ids"] != c["accepted_ids"] or c["invalid_accepted_ids"]:
        problems.append("accepted request ids are not unique and valid")
    if c["distinct_accepted_lots"] != c["accepted_lots"] or c["invalid_accepted_lots"]:
        problems.append("accepted lot keys are not unique and valid")
    if problems:
        raise RuntimeError("reconciliation failed: " + "; ".join(problems))

