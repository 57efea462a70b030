"""Small raw tables built by the tests. All rows are made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REQUEST_COLUMNS = [
    "unique_key", "created_date", "closed_date", "agency", "agency_name", "problem", "problem_detail",
    "additional_details", "location_type", "incident_zip", "incident_address", "street_name", "cross_street_1",
    "cross_street_2", "address_type", "city", "landmark", "status", "due_date", "resolution_description",
    "resolution_action_updated_date", "community_board", "council_district", "police_precinct", "bbl", "borough",
    "x_coordinate", "y_coordinate", "open_data_channel_type", "latitude", "longitude", "location",
]

BASE_REQUEST = {
    "unique_key": "1001",
    "created_date": "01/15/2024 08:00:00 AM",
    "closed_date": "01/15/2024 10:30:00 AM",
    "status": "Closed",
    "agency": "NYPD",
    "problem": "Illegal Parking",
    "problem_detail": "Blocked Hydrant",
    "incident_zip": "11201",
    "community_board": "02 BROOKLYN",
    "bbl": "3000010001",
    "borough": "BROOKLYN",
    "latitude": "40.7",
    "longitude": "-73.9",
}

LOT_COLUMNS = [
    "bbl", "borough", "block", "lot", "address", "postcode", "landuse", "bldgclass", "unitsres", "unitstotal",
    "numbldgs", "numfloors", "lotarea", "bldgarea", "resarea", "comarea", "yearbuilt",
]

BASE_LOT = {
    "bbl": "3000010001",
    "borough": "BK",
    "landuse": "2",
    "bldgclass": "C0",
    "unitsres": "3",
    "unitstotal": "4",
    "numbldgs": "1",
    "lotarea": "2,500",
    "bldgarea": "3,600",
    "yearbuilt": "1931",
}


def requests(spark: SparkSession, changes: list[dict]) -> DataFrame:
    """One request row per change dict, each the base row with those fields replaced."""
    rows = []
    for ch in changes:
        row = dict(BASE_REQUEST)
        row.update(ch)
        rows.append(tuple(row.get(c) for c in REQUEST_COLUMNS))
    schema = T.StructType([T.StructField(c, T.StringType()) for c in REQUEST_COLUMNS])
    return spark.createDataFrame(rows, schema)


def lots(spark: SparkSession, changes: list[dict]) -> DataFrame:
    rows = []
    for ch in changes:
        row = dict(BASE_LOT)
        row.update(ch)
        rows.append(tuple(row.get(c) for c in LOT_COLUMNS))
    schema = T.StructType([T.StructField(c, T.StringType()) for c in LOT_COLUMNS])
    return spark.createDataFrame(rows, schema)
