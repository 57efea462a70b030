"""Request, lifecycle and lot cleaning rules on hand-built edge cases."""

import datetime as dt
import re

import pytest
from builders import lots, requests

from civic_analytics.operators.cleaning import clean_properties, clean_request_fields, clean_request_lifecycle


def by_key(df, key="unique_key"):
    return {r[key]: r for r in df.collect()}


def test_request_fields(spark):
    df = requests(
        spark,
        [
            {"unique_key": "1"},
            {"unique_key": "2", "bbl": "24", "borough": "Unspecified", "community_board": "18 BROOKLYN"},
            {"unique_key": "3", "bbl": "0000000000", "borough": "Precinct 52", "community_board": "19 BROOKLYN"},
            {"unique_key": "4", "bbl": "   ", "community_board": "55 BROOKLYN", "incident_zip": "00083"},
            {"unique_key": "5", "bbl": None, "community_board": "0 Unspecified", "incident_zip": "11201-1234"},
            {"unique_key": "6", "community_board": "2 BROOKLYN", "problem": "HEAT/HOT WATER", "problem_detail": "n/a",
             "agency": " hpd "},
            {"unique_key": " 7 ", "bbl": " 3000010001 "},
            {"unique_key": "A12"},
            {"unique_key": "   "},
        ],
    )
    rows = {r["request_id_raw"]: r for r in clean_request_fields(df).collect()}
    assert rows["1"]["bbl_status"] == "valid" and rows["1"]["has_invalid_field"] is False
    assert rows["2"]["bbl"] is None and rows["2"]["bbl_status"] == "invalid" and rows["2"]["has_invalid_field"]
    assert rows["2"]["borough_status"] == "unspecified" and rows["2"]["community_board_status"] == "valid"
    assert rows["3"]["borough"] == "PRECINCT 52" and rows["3"]["borough_status"] == "unexpected"
    assert rows["3"]["community_board_status"] == "invalid_number" and rows["3"]["community_board"] == "19 BROOKLYN"
    assert rows["4"]["bbl_status"] == "missing" and rows["4"]["has_invalid_field"] is False
    assert rows["4"]["community_board_status"] == "special_area" and rows["4"]["incident_zip"] == "00083"
    assert rows["5"]["community_board_status"] == "unspecified" and rows["5"]["community_board"] is None
    assert rows["5"]["incident_zip_status"] == "invalid_format" and rows["5"]["incident_zip"] is None
    assert rows["6"]["community_board_status"] == "unexpected" and rows["6"]["community_board"] is None
    assert rows["6"]["complaint_type"] == "Heat/hot Water" and rows["6"]["complaint_detail"] is None
    assert rows["6"]["agency"] == "HPD"
    assert rows[" 7 "]["request_id"] == "7" and rows[" 7 "]["bbl"] == "3000010001"
    assert rows["A12"]["request_id_status"] == "invalid" and rows["A12"]["request_id"] == "A12"
    assert rows["   "]["request_id_status"] == "missing" and rows["   "]["request_id"] is None


@pytest.fixture(scope="module")
def lifecycle(spark):
    df = requests(
        spark,
        [
            {"unique_key": "base"},
            {"unique_key": "fmt1", "created_date": "1/15/2024 8:00:00 AM"},
            {"unique_key": "fmt2", "created_date": "2024-01-15 08:00:00"},
            {"unique_key": "fmt3", "created_date": "2024-01-15T08:00:00"},
            {"unique_key": "c_blank", "created_date": None},
            {"unique_key": "c_soon", "created_date": "soon"},
            {"unique_key": "c_1899", "created_date": "12/31/1899 07:00:00 PM"},
            {"unique_key": "c_2033", "created_date": "01/15/2033 08:00:00 AM"},
            {"unique_key": "x_1899", "closed_date": "12/31/1899 07:00:00 PM"},
            {"unique_key": "x_2033", "closed_date": "01/15/2033 08:00:00 AM"},
            {"unique_key": "x_before", "closed_date": "01/15/2024 07:00:00 AM"},
            {"unique_key": "x_equal", "closed_date": "01/15/2024 08:00:00 AM"},
            {"unique_key": "x_10s", "closed_date": "01/15/2024 08:00:10 AM"},
            {"unique_key": "x_na", "closed_date": "n/a"},
            {"unique_key": "x_blank", "closed_date": "  "},
            {"unique_key": "open", "status": "Open", "closed_date": None},
            {"unique_key": "inprog", "status": "in   progress"},
            {"unique_key": "nostatus", "status": "   "},
            {"unique_key": "hold", "status": "on  HOLD", "closed_date": None},
            {"unique_key": "h522", "closed_date": "01/15/2024 08:08:42 AM"},
        ],
    )
    return by_key(clean_request_lifecycle(df))


def test_timestamp_formats(lifecycle):
    want = dt.datetime(2024, 1, 15, 8, 0)
    for k in ("base", "fmt1", "fmt2", "fmt3"):
        assert lifecycle[k]["created_at"] == want
        assert lifecycle[k]["lifecycle_quality_status"] == "ok"
    assert lifecycle["base"]["resolution_hours"] == 2.5


@pytest.mark.parametrize(
    "key,label",
    [
        ("c_blank", "missing_created_at"),
        ("c_soon", "invalid_created_at"),
        ("c_1899", "created_at_before_1900"),
        ("c_2033", "future_created_at"),
        ("x_1899", "closed_at_before_1900"),
        ("x_2033", "future_closed_at"),
        ("x_before", "closed_before_created"),
        ("x_equal", "ok"),
        ("x_10s", "ok"),
        ("x_na", "invalid_closed_at"),
        ("x_blank", "closed_status_missing_closed_date"),
        ("open", "ok"),
        ("inprog", "non_closed_status_has_closed_date"),
        ("nostatus", "missing_status"),
    ],
)
def test_lifecycle_labels(lifecycle, key, label):
    assert lifecycle[key]["lifecycle_quality_status"] == label


def test_lifecycle_details(lifecycle):
    assert lifecycle["x_1899"]["closed_at"] is None and lifecycle["x_1899"]["closed_before_created"] is False
    assert lifecycle["x_1899"]["resolution_hours"] is None
    assert lifecycle["x_2033"]["closed_at"] is not None and lifecycle["x_2033"]["resolution_hours"] is None
    assert lifecycle["x_before"]["status_date_consistency"] == "consistent"
    assert lifecycle["x_before"]["resolution_hours"] is None
    assert lifecycle["x_equal"]["resolution_hours"] is None
    assert lifecycle["x_10s"]["resolution_hours"] == 0.0
    assert lifecycle["x_na"]["status_date_consistency"] == "invalid_closed_date"
    assert lifecycle["inprog"]["status"] == "In Progress" and lifecycle["inprog"]["resolution_hours"] is None
    assert lifecycle["hold"]["status"] == "on HOLD"
    assert lifecycle["h522"]["resolution_hours"] == 0.15
    assert lifecycle["c_1899"]["created_at"] is None and lifecycle["c_1899"]["request_year"] is None


def test_lifecycle_requires_columns(spark):
    df = requests(spark, [{}]).drop("status")
    with pytest.raises(ValueError):
        clean_request_lifecycle(df)


def test_lot_rules(spark):
    df = lots(
        spark,
        [
            {"bbl": "3000010001"},
            {"bbl": "3000010002", "borough": " bk ", "landuse": "11", "unitsres": "1,614", "lotarea": "0", "yearbuilt": "0"},
            {"bbl": "3000010003", "borough": "XX", "landuse": "01", "unitsres": "0", "lotarea": "12.5", "yearbuilt": "0000"},
            {"bbl": "3000010004", "landuse": "12", "unitsres": "-3", "lotarea": "-5", "yearbuilt": "1652"},
            {"bbl": "3000010005", "unitsres": "n/a", "lotarea": " ", "yearbuilt": "199", "bldgclass": " c0 "},
            {"bbl": "6000010001", "bldgarea": "24,000,000"},
            {"bbl": None, "bldgclass": None},
        ],
    )
    rows = {r["bbl_raw"]: r for r in clean_properties(df).collect()}
    b = rows["3000010001"]
    assert (b["borough"], b["land_use"], b["residential_units"], b["lotarea"], b["bldgarea"], b["yearbuilt"]) == (
        "BROOKLYN", "2", 3, 2500, 3600, 1931)
    r2 = rows["3000010002"]
    assert r2["borough"] == "BROOKLYN" and r2["land_use_status"] == "valid" and r2["residential_units"] == 1614
    assert r2["lotarea_status"] == "valid" and r2["lotarea"] == 0 and r2["yearbuilt_status"] == "missing"
    r3 = rows["3000010003"]
    assert r3["borough"] is None and r3["land_use_status"] == "invalid" and r3["residential_units"] == 0
    assert r3["lotarea_status"] == "invalid" and r3["yearbuilt_status"] == "missing"
    r4 = rows["3000010004"]
    assert r4["land_use_status"] == "invalid" and r4["residential_units"] == -3
    assert r4["lotarea_status"] == "invalid" and r4["yearbuilt"] == 1652
    r5 = rows["3000010005"]
    assert r5["residential_units"] is None and r5["lotarea_status"] == "missing" and r5["yearbuilt_status"] == "invalid"
    assert r5["building_class"] == "C0"
    r6 = rows["6000010001"]
    assert r6["bbl_status"] == "invalid" and r6["bldgarea"] == 24000000
    r7 = rows[None]
    assert r7["bbl_status"] == "missing" and r7["building_class_status"] == "missing"


def test_lot_rules_require_columns(spark):
    with pytest.raises(ValueError):
        clean_properties(lots(spark, [{}]).drop("yearbuilt"))


def test_cleaning_is_compiled_in_methods_that_the_jvm_compiles(spark, capsys):
    """The JVM only interprets methods of more than 8,000 bytes."""
    clean_request_lifecycle(clean_request_fields(requests(spark, [{}]))).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000
