"""Quarantine, deduplication, the lot join and the summary rules on hand-built rows."""

import dataclasses
import os

import pytest
import datetime as dt

from builders import lots, requests
from pyspark.sql import functions as F

from civic_analytics.config import DEFAULT_SETTINGS
from civic_analytics.functions.numbers import half_up_quotient
from civic_analytics.operators.quality import lot_lookup_bound_bytes, silver_gate
from civic_analytics.operators.skew import broadcast_limit, byte_size, lookup_join, update_join
from civic_analytics.plans.silver import QUARANTINE_TABLES, frames_from, run_silver

# Forces the salted and hot-key paths even on tiny inputs.
SKEWED = dataclasses.replace(DEFAULT_SETTINGS, rows_per_task=2, broadcast_max_bytes=0)
BROADCAST_SKEWED = dataclasses.replace(DEFAULT_SETTINGS, rows_per_task=7)


def test_duplicates_keep_one_whatever_the_order(spark):
    rows = [{"unique_key": "5", "status": "Closed"}, {"unique_key": "5", "status": "Open", "closed_date": None},
            {"unique_key": "5", "status": "Closed"}, {"unique_key": "6"}]
    a = frames_from(requests(spark, rows), lots(spark, [{}]))
    b = frames_from(requests(spark, list(reversed(rows))).repartition(3), lots(spark, [{}]), SKEWED)
    c = frames_from(requests(spark, list(reversed(rows))), lots(spark, [{}]), BROADCAST_SKEWED)
    for f in (a, b, c):
        tagged = f.id_tagged.select("request_id", "quality_reason", "status").collect()
        assert sum(1 for r in tagged if r["request_id"] == "5" and r["quality_reason"] is None) == 1
        assert sum(1 for r in tagged if r["quality_reason"] == "duplicate_request_id") == 2
    def winner(f):
        return [r["status"] for r in f.accepted_ids.where("request_id = '5'").collect()]

    assert winner(a) == winner(b) == winner(c)


def test_lot_duplicates_and_matching(spark):
    req = requests(spark, [
        {"unique_key": "1", "bbl": "3000010001"},
        {"unique_key": "2", "bbl": "3000010002"},
        {"unique_key": "3", "bbl": "5999999999"},
        {"unique_key": "4", "bbl": None},
        {"unique_key": "5", "bbl": "24"},
    ])
    lot = lots(spark, [{"bbl": "3000010001"}, {"bbl": "3000010002"}, {"bbl": "3000010002", "unitsres": "9"},
                       {"bbl": " "}, {"bbl": "6000010001"}])
    for settings in (DEFAULT_SETTINGS, SKEWED):
        f = frames_from(req, lot, settings)
        reasons = sorted((r["bbl_raw"], r["quality_reason"]) for r in f.lots_tagged.collect() if r["quality_reason"])
        assert reasons == [(" ", "missing"), ("3000010002", "duplicate_bbl"), ("3000010002", "duplicate_bbl"),
                           ("6000010001", "invalid")]
        status = {r["request_id"]: r["lot_match_status"] for r in f.enriched.collect()}
        assert status == {"1": "matched", "2": "unmatched", "3": "unmatched", "4": "unmatched", "5": "unmatched"}
        gate = silver_gate(f.accepted, f.enriched).collect()[0]
        assert gate["passed"] and gate["joined_rows"] == 5


def test_lot_lookup_size_adds_up_the_rows(spark):
    rows = [{"bbl": "3000010001", "landuse": "2", "bldgclass": "C0"}, {"bbl": None, "landuse": None, "bldgclass": "C"}] * 50
    assert lot_lookup_bound_bytes(lots(spark, rows)) == 50 * (10 + 1 + 2 + 101) + 50 * (0 + 0 + 1 + 101)
    assert lot_lookup_bound_bytes(lots(spark, rows).limit(0)) == 0


def test_broadcast_limit_follows_the_memory(spark):
    memory = byte_size(spark.sparkContext.getConf().get("spark.driver.memory", "1g"), 1 << 20)
    shared = dataclasses.replace(DEFAULT_SETTINGS, broadcast_memory_share=0.25)
    assert broadcast_limit(spark, shared) == memory // 4 and broadcast_limit(spark, SKEWED) == 0
    assert [byte_size(t, 7) for t in ("6g", "10485760b", " 1.5MB ", "3", "-1")] == [6 << 30, 10485760, 3 << 19, 21, -7]


def test_every_hot_key_is_salted(spark):
    fact = spark.createDataFrame([(i, f"k{i % 90}") for i in range(900)], "id long, key string")
    dim = spark.createDataFrame([(f"k{i}", i) for i in range(80)], "key string, val int")
    rows = lookup_join(fact, dim, "key", salt_by=["id"], settings=SKEWED).collect()
    assert sorted((r["id"], r["val"]) for r in rows) == [(i, i % 90 if i % 90 < 80 else None) for i in range(900)]


def test_rounded_quotients_stay_exact_beyond_double_precision(spark):
    pairs = [(2**62 + 1, 3), (10**17 + 5, 10), (3 * 10**16 + 1, 2), (7, 2), (5, 4), (0, 9), (2**53 + 1, 1)]
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r[0] for r in df.select(half_up_quotient(F.col("a"), F.col("b"))).collect()]
    assert got == [(2 * a + b) // (2 * b) for a, b in pairs]


def test_salted_lookup_join_keeps_every_row(spark):
    fact = spark.createDataFrame([(i, "hot" if i % 3 else None if i % 5 == 0 else f"k{i}") for i in range(300)],
                                 "id long, key string")
    dim = spark.createDataFrame([("hot", 1), ("k3", 2), ("k6", 3)], "key string, val int")
    out = lookup_join(fact, dim, "key", salt_by=["id"], settings=SKEWED)
    rows = out.collect()
    assert len(rows) == 300
    assert sum(1 for r in rows if r["key"] == "hot" and r["val"] == 1) == 200


def resolution_rows(spark):
    base = [(1.0, "Closed"), (2.0, "Closed"), (3.0, "Closed"), (4.0, "Closed"), (None, "Open"), (None, None)]
    return spark.createDataFrame([("X", "T", h, s) for h, s in base],
                                 "agency string, complaint_type string, resolution_hours double, status string")


def test_only_updated_rows_are_shuffled(spark):
    table = spark.range(9).selectExpr("CAST(id AS string) AS k", "id")
    updates = spark.createDataFrame([("3", "a"), ("4", None), ("77", "b")], "k string, new string")
    for limit in (0, 1000):
        joined = update_join(table, updates, "k", dataclasses.replace(DEFAULT_SETTINGS, broadcast_max_bytes=limit))
        assert sorted(map(tuple, joined.select("k", "id", "new").collect())) == [(str(i), i, "a" if i == 3 else None) for i in range(9)]
    assert "LeftAnti, BuildRight" in joined._jdf.queryExecution().executedPlan().toString()


def test_requests_are_written_once(spark, tmp_path):
    run = run_silver(spark, requests(spark, [{}, {"unique_key": "x"}, {"unique_key": "7", "created_date": "soon"}]), lots(spark, [{}]), str(tmp_path))
    assert os.listdir(f"{run.version}/_staging") == ["lots"] and run.silver.count() == 1
    rejected = {name: [r["quality_reason"] for r in spark.read.parquet(f"{run.version}/{path}").collect()] for name, path in QUARANTINE_TABLES.items()}
    assert rejected == {"request_fields": ["invalid_request_id"], "request_lifecycle": ["invalid_created_at"], "lots": []}


def matched(spark, rows):
    schema = ("request_id string, bbl string, created_at timestamp, request_year int, request_month int, status string, "
              "resolution_hours double, complaint_type string, agency string, borough string, lot_land_use string, "
              "lot_building_class string, lot_residential_units bigint, lot_yearbuilt bigint")
    return spark.createDataFrame(rows, schema)


def req(i, bbl, ts, ctype="Noise", units=5, borough="BRONX", land_use="2"):
    return (str(i), bbl, ts, ts.year, ts.month, "Closed", 1.0, ctype, "HPD", borough, land_use, "C1", units, 1950)


def test_no_filter_parses_creation_times(spark, capsys):
    """Filters would parse the text once for each flag that they check."""
    frames_from(requests(spark, [{}]), lots(spark, [{}])).accepted.explain()
    steps = capsys.readouterr().out.splitlines()
    assert any("gettimestamp" in x for x in steps) and not any("gettimestamp" in x for x in steps if "Filter" in x)


def test_no_python_udfs_or_cartesian_products(spark, sf001):
    from civic_analytics.plans.gold import gold_frames

    g = gold_frames(spark, sf001)
    for df in (g.property_peer_comparison, g.property_repeat_summary, g.demand_by_complaint_borough):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("shuffled", [False, True])
def test_hot_duplicate_number_keeps_the_smallest_fingerprint(spark, shuffled):
    import hashlib

    from builders import BASE_REQUEST, REQUEST_COLUMNS

    changes = [{"unique_key": "9", "status": f"S{i % 37}", "closed_date": None if i % 5 else "n/a"} for i in range(300)]
    changes += [{"unique_key": str(100 + i)} for i in range(50)]
    df = requests(spark, changes)
    df = df.repartition(6) if shuffled else df

    def fingerprint(ch):
        row = dict(BASE_REQUEST)
        row.update(ch)
        return hashlib.sha256(
            "\u001f".join("\u001e" if row.get(c) is None else row[c] for c in sorted(REQUEST_COLUMNS)).encode()
        ).hexdigest()

    best = min((fingerprint(ch), ch["status"]) for ch in changes if ch["unique_key"] == "9")[1]
    for settings in (DEFAULT_SETTINGS, SKEWED, BROADCAST_SKEWED):
        f = frames_from(df, lots(spark, [{}]), settings)
        kept = f.accepted_ids.where("request_id = '9'").select("status").collect()
        assert [r["status"] for r in kept] == [best]
        assert f.id_tagged.where("quality_reason = 'duplicate_request_id'").count() == 299
