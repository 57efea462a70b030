"""Monitoring reports on hand-built rows. All rows are made up for the tests."""

from builders import lots, requests
from pyspark.sql import functions as F

from civic_analytics.plans.monitoring import quarantine_share_by_file


def from_file(df, name):
    return df.withColumns({"file_name": F.lit(name).cast("string"), "line_no": F.monotonically_increasing_id() + 2}).coalesce(1)


def test_rejected_records_count_against_their_own_file(spark):
    same = {"unique_key": "5"}
    first = [same, {"unique_key": "6"}, {"unique_key": None}, {"unique_key": "7", "created_date": "soon"}, same, {"unique_key": "x1"}, {"unique_key": "x2"}]
    second = [same, {"unique_key": "8"}, {"unique_key": "8", "status": "Open", "closed_date": None}]
    raw = from_file(requests(spark, second), "b.csv").unionByName(from_file(requests(spark, first), "a.csv")).unionByName(from_file(requests(spark, [{"unique_key": "9"}]), "clean.csv"))
    register = from_file(lots(spark, [{"bbl": "3000010001"}, {"bbl": "24"}, {"bbl": "3000010002"}]), "lots.csv").unionByName(from_file(lots(spark, [{}, {"bbl": " "}]), None))
    found = quarantine_share_by_file(raw, register)
    assert found.columns == ["file_name", "quality_reason", "records", "rejected", "pct_rejected"]
    assert {tuple(r) for r in found.collect()} == {
        ("a.csv", "duplicate_request_id", 7, 1, 14.29),
        ("a.csv", "missing_request_id", 7, 1, 14.29),
        ("a.csv", "invalid_created_at", 7, 1, 14.29),
        ("a.csv", "invalid_request_id", 7, 2, 28.57),
        ("b.csv", "duplicate_request_id", 3, 2, 66.67),
        ("lots.csv", "duplicate_bbl", 3, 1, 33.33),
        ("lots.csv", "invalid", 3, 1, 33.33),
    }
