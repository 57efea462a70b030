"""Incidents, state histories and suggested lots on hand-built rows; incidents also against a plain version."""

import dataclasses
import datetime as dt
import random

from builders import lots, requests

from civic_analytics.config import DEFAULT_SETTINGS
from civic_analytics.operators.histories import state_history
from civic_analytics.operators.incidents import incidents
from civic_analytics.operators.monitoring import suggest_missing_lot_keys
from civic_analytics.plans.silver import frames_from

SPAN_SCHEMA = "bbl string, complaint_type string, created_at timestamp, closed_at timestamp, resolution_hours double, status string"
MARCH = dt.datetime(2024, 3, 1)


def span(first, last=None, status="Closed", lot="1", kind="Noise"):
    """A request open from one hour of March to another; without an end it is unresolved."""
    end = None if last is None else MARCH + dt.timedelta(hours=last)
    return lot, kind, MARCH + dt.timedelta(hours=first), end, None if last is None else float(last - first), status


def found_incidents(spark, rows):
    columns = ("bbl", "complaint_type", "started_at", "last_request", "ended_at", "requests", "num_unresolved")
    return sorted((tuple(r[c] for c in columns) for r in incidents(spark.createDataFrame(rows, SPAN_SCHEMA)).collect()), key=str)


def plain_incidents(rows):
    """One pass over the requests in order of creation."""
    open_incidents, out = {}, []
    for lot, kind, created, closed, hours, status in sorted((r for r in rows if r[1]), key=lambda r: r[2]):
        closed = closed if hours is not None else None
        now = open_incidents.get((lot, kind))
        if now is None or created > now["reach"]:
            now = open_incidents[lot, kind] = {"row": [lot, kind, created, created, None, 0, 0], "reach": created}
            out.append(now["row"])
        row = now["row"]
        now["reach"] = max(now["reach"], closed or created)
        row[3], row[5], row[6] = created, row[5] + 1, row[6] + (status is not None and status != "Closed")
        row[4] = max(filter(None, (row[4], closed)), default=None)
    return sorted(map(tuple, out), key=str)


def test_overlaps_chain_over_days_and_ends_count(spark):
    rows = [span(0, 100), span(80, 200), span(200, 210), span(211), span(211, status="Open"), span(150, lot="2"), span(5, kind=None)]
    hour = lambda h: MARCH + dt.timedelta(hours=h)
    assert found_incidents(spark, rows) == [
        ("1", "Noise", hour(0), hour(200), hour(210), 3, 0),
        ("1", "Noise", hour(211), hour(211), None, 2, 1),
        ("2", "Noise", hour(150), hour(150), None, 1, 0),
    ]
    assert found_incidents(spark, []) == []


def test_incidents_equal_a_plain_version(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(1500):
        first = rng.randrange(4000)
        last = first + int(rng.expovariate(1 / 15)) if rng.random() < 0.7 else None
        rows.append(span(first, last, rng.choice(["Closed", "Open", None]), rng.choice("1112345"), rng.choice(["Noise", "Heat", None])))
    expected = plain_incidents(rows)
    assert found_incidents(spark, rows) == expected
    assert max(r[5] for r in expected) > 10 and len(expected) > 100


REEXPORT_SCHEMA = (
    "revision_id long, unique_key string, exported_at timestamp, status string, closed_date string, resolution_description string, "
    "resolution_action_updated_date string, agency string, problem string, community_board string, borough string, bbl string"
)


def reexport(number, key, minute, status, bbl="3000010001"):
    time = dt.datetime(2026, 11, 1) + dt.timedelta(minutes=minute)
    return number, key, time, status, "01/15/2024 10:30:00 AM", None, None, "nypd", "Illegal parking", "02 BROOKLYN", "Brooklyn", bbl


def test_state_history_joins_equal_states_and_keeps_returning_ones(spark):
    silver = frames_from(requests(spark, [{"unique_key": "7"}, {"unique_key": "8"}]), lots(spark, [{}])).accepted
    rows = [
        reexport(1, " 7", 0, " closed "),  # equal to the first state
        reexport(2, "7", 5, "Open"), reexport(2, "7", 5, "Open"),  # delivered twice
        reexport(3, "7", 10, "Pending"), reexport(4, "7", 10, "open"),  # the greater revision counts
        reexport(5, "7", 130, "Closed"), reexport(6, "7", 3000, "Closed"),
        reexport(7, "7", 3001, "Closed", bbl=None),
        reexport(8, "99", 1, "Open"),  # names no request
    ]
    random.Random(1).shuffle(rows)
    found = state_history(silver, spark.createDataFrame(rows, REEXPORT_SCHEMA)).collect()
    at = lambda minute: dt.datetime(2026, 11, 1) + dt.timedelta(minutes=minute)
    assert sorted([(r["request_id"], r["valid_from"], r["valid_to"], r["status"], r["bbl"]) for r in found], key=lambda r: (r[0], r[1] or dt.datetime.min)) == [
        ("7", None, at(5), "Closed", "3000010001"),
        ("7", at(5), at(130), "Open", "3000010001"),
        ("7", at(130), at(3001), "Closed", "3000010001"),
        ("7", at(3001), None, "Closed", None),
        ("8", None, None, "Closed", "3000010001"),
    ]
    untouched = state_history(silver, spark.createDataFrame([], REEXPORT_SCHEMA)).collect()
    assert sorted((r["request_id"], r["valid_from"], r["valid_to"]) for r in untouched) == [("7", None, None), ("8", None, None)]


def test_lots_are_suggested_by_address_and_borough(spark):
    register = lots(spark, [
        {"bbl": "3000010001", "address": "12  Main St "}, {"bbl": "1000010001", "borough": "MN", "address": "12 MAIN ST"},
        {"bbl": "3000020001", "address": "5 OAK AVE"}, {"bbl": "3000020002", "address": "5 Oak Ave"},
        {"bbl": "3000030001", "address": "9 ELM ST"}, {"bbl": "3000030001", "address": "9 ELM ST"}, {"bbl": "3000040001", "address": " "},
    ])
    asked = {"1": " 12 main   st", "2": "5 OAK AVE", "3": "9 ELM ST", "4": "  ", "5": None, "6": "12 MAIN STREET"}
    rows = [{"unique_key": k, "bbl": None, "incident_address": a} for k, a in asked.items()]
    rows += [{"unique_key": "7", "bbl": "24", "borough": None, "incident_address": "12 MAIN ST"}, {"unique_key": "8", "incident_address": "12 MAIN ST"}]
    for settings in (DEFAULT_SETTINGS, dataclasses.replace(DEFAULT_SETTINGS, rows_per_task=1, broadcast_max_bytes=0)):
        f = frames_from(requests(spark, rows), register, settings)
        found = {r["request_id"]: (r["outcome"], r["candidates"], r["suggested_bbl"]) for r in suggest_missing_lot_keys(f.accepted, f.lots_tagged, settings).collect()}
        assert found == {
            "1": ("suggested", 1, "3000010001"), "2": ("ambiguous", 2, None), "3": ("no_lot", 0, None), "4": ("no_address", 0, None),
            "5": ("no_address", 0, None), "6": ("no_lot", 0, None), "7": ("no_lot", 0, None),
        }


def test_incidents_read_the_requests_once(spark, tmp_path):
    spark.createDataFrame([span(0, 5), span(3, 9)], SPAN_SCHEMA).write.parquet(str(tmp_path / "requests"))
    found = incidents(spark.read.parquet(str(tmp_path / "requests")))
    assert not found.inputFiles() and [r["requests"] for r in found.collect()] == [2]
