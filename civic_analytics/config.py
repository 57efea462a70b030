"""Frozen settings shared by the cleaning rules, the summaries and the jobs.

Every value here is a plain default that callers may override by passing a different
``Settings`` instance; nothing reads the wall clock, so every row of a run is compared with one fixed instant.
"""

from __future__ import annotations

from dataclasses import dataclass

# The snapshot instant of the request export: times after it are "in the future".
SNAPSHOT_AS_OF = "2026-10-12 23:59:59"
# The instant used when re-exported revisions are merged after the snapshot.
REVISIONS_AS_OF = "2026-12-31 23:59:59"
# Times before this are placeholders (the export writes 1899-12-31 for "no date").
EARLIEST_VALID_TIME = "1900-01-01 00:00:00"

# Request timestamp text formats, tried in this order; the first that parses the whole text wins.
REQUEST_TIME_FORMATS = (
    "MM/dd/yyyy hh:mm:ss a",
    "M/d/yyyy h:mm:ss a",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss",
)

# The five borough names as written in request exports.
BOROUGHS = ("MANHATTAN", "BRONX", "BROOKLYN", "QUEENS", "STATEN ISLAND")

# Two-letter borough codes of the lot register and the names they stand for.
LOT_BOROUGH_CODES = {
    "MN": "MANHATTAN",
    "BX": "BRONX",
    "BK": "BROOKLYN",
    "QN": "QUEENS",
    "SI": "STATEN ISLAND",
}

# Highest regular community district number per borough (districts start at 1).
BOARD_MAX_NUMBER = {
    "BRONX": 12,
    "BROOKLYN": 18,
    "MANHATTAN": 12,
    "QUEENS": 14,
    "STATEN ISLAND": 3,
}

# Special-area district numbers per borough (parks, airports and other joint areas).
BOARD_SPECIAL_AREAS = {
    "MANHATTAN": (64,),
    "BROOKLYN": (55, 56),
    "BRONX": (26, 27, 28),
    "QUEENS": (80, 81, 82, 83, 84),
    "STATEN ISLAND": (95,),
}

# Canonical request status spellings; any case and spacing of these maps to the spelling shown.
CANONICAL_STATUSES = (
    "Closed",
    "Open",
    "In Progress",
    "Pending",
    "Assigned",
    "Unspecified",
    "Cancel",
    "Email Sent",
    "Started",
    "Completed",
)

# Valid land-use codes of the lot register, as text, and their readable names.
LAND_USE_NAMES = {
    "1": "One & two family",
    "2": "Multi-family walk-up",
    "3": "Multi-family elevator",
    "4": "Mixed res. & commercial",
    "5": "Commercial & office",
    "6": "Industrial & manufacturing",
    "7": "Transportation & utility",
    "8": "Public facilities",
    "9": "Open space & recreation",
    "10": "Parking",
    "11": "Vacant land",
}

# Columns the lot cleaning needs; a register without any of them is refused.
REQUIRED_LOT_COLUMNS = (
    "bbl",
    "borough",
    "landuse",
    "bldgclass",
    "unitsres",
    "unitstotal",
    "numbldgs",
    "lotarea",
    "bldgarea",
    "yearbuilt",
)

# Columns the lifecycle cleaning needs.
REQUIRED_LIFECYCLE_COLUMNS = ("created_date", "closed_date", "status")

# The 44 request export header names, in export order.
REQUEST_EXPORT_HEADER = (
    "Unique Key",
    "Created Date",
    "Closed Date",
    "Agency",
    "Agency Name",
    "Problem (formerly Complaint Type)",
    "Problem Detail (formerly Descriptor)",
    "Additional Details",
    "Location Type",
    "Incident Zip",
    "Incident Address",
    "Street Name",
    "Cross Street 1",
    "Cross Street 2",
    "Intersection Street 1",
    "Intersection Street 2",
    "Address Type",
    "City",
    "Landmark",
    "Facility Type",
    "Status",
    "Due Date",
    "Resolution Description",
    "Resolution Action Updated Date",
    "Community Board",
    "Council District",
    "Police Precinct",
    "BBL",
    "Borough",
    "X Coordinate (State Plane)",
    "Y Coordinate (State Plane)",
    "Open Data Channel Type",
    "Park Facility Name",
    "Park Borough",
    "Vehicle Type",
    "Taxi Company Borough",
    "Taxi Pick Up Location",
    "Bridge Highway Name",
    "Bridge Highway Direction",
    "Road Ramp",
    "Bridge Highway Segment",
    "Latitude",
    "Longitude",
    "Location",
)


@dataclass(frozen=True)
class Settings:
    """Thresholds and instants used by one run."""

    as_of: str = SNAPSHOT_AS_OF
    reference_year: int = 2026
    enough_data_min_durations: int = 30
    repeat_min_requests: int = 3
    repeat_min_months: int = 2
    peer_min_properties: int = 10
    peer_min_ratio: float = 3.0
    variety_min_properties: int = 30
    # percentile_approx accuracy: rank error is at most n / accuracy.
    percentile_accuracy: int = 10000
    # A key with more rows than this is spread over as many tasks as it takes to stay below it.
    rows_per_task: int = 1_000_000
    # A lookup side is broadcast only when its measured size is at most this (None: the share below
    # of the memory that driver and executors have, or the session's own threshold if that is more).
    broadcast_max_bytes: int | None = None
    broadcast_memory_share: float = 0.05


DEFAULT_SETTINGS = Settings()
