"""Reference SQL (DuckDB dialect) stating what queries return, for tests.

Each statement reads the raw tables registered as views under their own names
(``service_requests``, ``tax_lots``). The statements restate the cleaning rules independently of
the Spark code: a shared set of common table expressions cleans, deduplicates and joins the raw
rows, and each query adds its own final SELECT.
"""

from __future__ import annotations

AS_OF = "TIMESTAMP '2026-10-12 23:59:59'"


def _title(x: str) -> str:
    return (
        f"NULLIF(array_to_string(list_transform(string_split(lower(TRIM({x}, ' ')), ' '), "
        f"lambda w: upper(left(w, 1)) || substr(w, 2)), ' '), '')"
    )


def _parse(t: str) -> str:
    """First of the four request time formats that fits the whole (trimmed) text."""
    return f"""COALESCE(
      CASE WHEN regexp_full_match({t}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [AaPp][Mm]')
           THEN try_strptime({t}, '%m/%d/%Y %I:%M:%S %p') END,
      CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}:[0-9]{{2}} [AaPp][Mm]')
           THEN try_strptime({t}, '%m/%d/%Y %I:%M:%S %p') END,
      CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
           THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S') END,
      CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
           THEN try_strptime({t}, '%Y-%m-%dT%H:%M:%S') END)"""


REQUEST_COLUMNS = (
    "additional_details, address_type, agency, agency_name, bbl, borough, city, closed_date, "
    "community_board, created_date, cross_street_1, cross_street_2, due_date, incident_address, "
    "incident_zip, landmark, latitude, location, location_type, longitude, open_data_channel_type, "
    "police_precinct, council_district, problem, problem_detail, resolution_action_updated_date, "
    "resolution_description, status, street_name, unique_key, x_coordinate, y_coordinate"
)


def _fingerprint() -> str:
    cols = sorted(c.strip() for c in REQUEST_COLUMNS.split(","))
    parts = ", ".join(f"COALESCE({c}, chr(30))" for c in cols)
    return f"sha256(concat_ws(chr(31), {parts}))"


STATUS_CASE = """CASE lower(regexp_replace(status_raw, '\\s+', ' ', 'g'))
      WHEN 'closed' THEN 'Closed' WHEN 'open' THEN 'Open' WHEN 'in progress' THEN 'In Progress'
      WHEN 'pending' THEN 'Pending' WHEN 'assigned' THEN 'Assigned' WHEN 'unspecified' THEN 'Unspecified'
      WHEN 'cancel' THEN 'Cancel' WHEN 'email sent' THEN 'Email Sent' WHEN 'started' THEN 'Started'
      WHEN 'completed' THEN 'Completed' ELSE regexp_replace(status_raw, '\\s+', ' ', 'g') END"""

FIELDS_CTE = f"""
fields0 AS (
  SELECT r.*,
    unique_key AS request_id_raw,
    NULLIF(TRIM(unique_key, ' '), '') AS request_id,
    NULLIF(TRIM(bbl, ' '), '') AS bbl_t,
    NULLIF(UPPER(TRIM(borough, ' ')), '') AS borough_c,
    UPPER(TRIM(community_board, ' ')) AS cb_u,
    NULLIF(TRIM(incident_zip, ' '), '') AS zip_t,
    {_title('problem')} AS complaint_type,
    CASE WHEN UPPER(TRIM(problem_detail, ' ')) = 'N/A' THEN NULL ELSE {_title('problem_detail')} END AS complaint_detail,
    NULLIF(UPPER(TRIM(agency, ' ')), '') AS agency_c,
    {_fingerprint()} AS fp
  FROM service_requests r
),
fields1 AS (
  SELECT *,
    CASE WHEN request_id IS NULL THEN 'missing' WHEN regexp_full_match(request_id, '[0-9]+') THEN 'valid' ELSE 'invalid' END AS request_id_status,
    CASE WHEN bbl_t IS NULL THEN 'missing' WHEN regexp_full_match(bbl_t, '[1-5][0-9]{{9}}') THEN 'valid' ELSE 'invalid' END AS bbl_status,
    CASE WHEN borough_c IS NULL THEN 'missing' WHEN borough_c = 'UNSPECIFIED' THEN 'unspecified'
         WHEN borough_c IN ('MANHATTAN', 'BRONX', 'BROOKLYN', 'QUEENS', 'STATEN ISLAND') THEN 'valid' ELSE 'unexpected' END AS borough_status,
    regexp_full_match(cb_u, '[0-9]{{2}} (BRONX|BROOKLYN|MANHATTAN|QUEENS|STATEN ISLAND)') AS cb_wf,
    TRY_CAST(substr(cb_u, 1, 2) AS INTEGER) AS cb_n,
    substr(cb_u, 4) AS cb_name,
    CASE WHEN zip_t IS NULL THEN 'missing' WHEN regexp_full_match(zip_t, '[0-9]{{5}}') THEN 'valid' ELSE 'invalid_format' END AS incident_zip_status
  FROM fields0
),
fields AS (
  SELECT *,
    CASE WHEN bbl_status = 'valid' THEN bbl_t END AS bbl_c,
    CASE WHEN cb_wf THEN cb_u END AS community_board_c,
    CASE WHEN cb_u IS NULL OR cb_u = '' THEN 'missing'
         WHEN cb_u LIKE '%UNSPECIFIED%' THEN 'unspecified'
         WHEN cb_wf AND ((cb_name = 'MANHATTAN' AND cb_n = 64) OR (cb_name = 'BROOKLYN' AND cb_n IN (55, 56))
              OR (cb_name = 'BRONX' AND cb_n BETWEEN 26 AND 28) OR (cb_name = 'QUEENS' AND cb_n BETWEEN 80 AND 84)
              OR (cb_name = 'STATEN ISLAND' AND cb_n = 95)) THEN 'special_area'
         WHEN cb_wf AND cb_n >= 1 AND cb_n <= CASE cb_name WHEN 'BRONX' THEN 12 WHEN 'BROOKLYN' THEN 18
              WHEN 'MANHATTAN' THEN 12 WHEN 'QUEENS' THEN 14 WHEN 'STATEN ISLAND' THEN 3 END THEN 'valid'
         WHEN cb_wf THEN 'invalid_number' ELSE 'unexpected' END AS community_board_status,
    CASE WHEN incident_zip_status = 'valid' THEN zip_t END AS incident_zip_c
  FROM fields1
),
lc0 AS (
  SELECT *,
    CASE WHEN request_id_status = 'valid' THEN row_number() OVER (PARTITION BY request_id ORDER BY fp) END AS copy_rank,
    NULLIF(TRIM(created_date, ' '), '') AS created_at_raw,
    NULLIF(TRIM(closed_date, ' '), '') AS closed_at_raw,
    NULLIF(TRIM(status, ' '), '') AS status_raw
  FROM fields
),
lc1 AS (
  SELECT *, {_parse('created_at_raw')} AS p_created, {_parse('closed_at_raw')} AS p_closed,
    {STATUS_CASE} AS status_c
  FROM lc0
),
lc2 AS (
  SELECT *,
    created_at_raw IS NULL AS created_at_missing,
    created_at_raw IS NOT NULL AND p_created IS NULL AS created_at_parse_failed,
    COALESCE(p_created < TIMESTAMP '1900-01-01 00:00:00', FALSE) AS created_at_before_1900,
    COALESCE(p_created > {AS_OF}, FALSE) AS created_at_is_future,
    closed_at_raw IS NULL AS closed_at_missing,
    closed_at_raw IS NOT NULL AND p_closed IS NULL AS closed_at_parse_failed,
    COALESCE(p_closed < TIMESTAMP '1900-01-01 00:00:00', FALSE) AS closed_at_before_1900,
    COALESCE(p_closed > {AS_OF}, FALSE) AS closed_at_is_future,
    CASE WHEN NOT COALESCE(p_created < TIMESTAMP '1900-01-01 00:00:00', FALSE) THEN p_created END AS created_at,
    CASE WHEN NOT COALESCE(p_closed < TIMESTAMP '1900-01-01 00:00:00', FALSE) THEN p_closed END AS closed_at
  FROM lc1
),
lc3 AS (
  SELECT *,
    COALESCE(closed_at < created_at, FALSE) AS closed_before_created,
    COALESCE(status_c = 'Closed' AND closed_at_raw IS NULL, FALSE) AS closed_status_missing_closed_date,
    COALESCE(status_c IS NOT NULL AND status_c <> 'Closed' AND closed_at IS NOT NULL
             AND NOT created_at_before_1900 AND NOT closed_at_before_1900, FALSE) AS non_closed_status_has_closed_date
  FROM lc2
),
lifecycle AS (
  SELECT *,
    CAST(year(created_at) AS INTEGER) AS request_year,
    CAST(month(created_at) AS INTEGER) AS request_month,
    CASE WHEN status_c = 'Closed' AND created_at IS NOT NULL AND closed_at IS NOT NULL
              AND NOT created_at_is_future AND NOT closed_at_is_future AND closed_at > created_at
         THEN ((epoch(closed_at)::BIGINT - epoch(created_at)::BIGINT) * 100 + 1800) // 3600 / 100.0 END AS resolution_hours,
    CASE WHEN status_c IS NULL THEN 'missing_status'
         WHEN closed_at_before_1900 THEN 'closed_at_before_1900'
         WHEN closed_at_parse_failed THEN 'invalid_closed_date'
         WHEN closed_at_is_future THEN 'future_closed_at'
         WHEN closed_status_missing_closed_date THEN 'closed_status_missing_closed_date'
         WHEN non_closed_status_has_closed_date THEN 'non_closed_status_has_closed_date'
         ELSE 'consistent' END AS status_date_consistency,
    CASE WHEN created_at_missing THEN 'missing_created_at'
         WHEN created_at_parse_failed THEN 'invalid_created_at'
         WHEN created_at_before_1900 THEN 'created_at_before_1900'
         WHEN created_at_is_future THEN 'future_created_at'
         WHEN closed_at_before_1900 THEN 'closed_at_before_1900'
         WHEN closed_at_parse_failed THEN 'invalid_closed_at'
         WHEN closed_at_is_future THEN 'future_closed_at'
         WHEN closed_before_created THEN 'closed_before_created'
         WHEN status_c IS NULL THEN 'missing_status'
         WHEN closed_status_missing_closed_date THEN 'closed_status_missing_closed_date'
         WHEN non_closed_status_has_closed_date THEN 'non_closed_status_has_closed_date'
         ELSE 'ok' END AS lifecycle_quality_status
  FROM lc3
),
accepted_ids AS (SELECT * FROM lifecycle WHERE copy_rank = 1),
accepted AS (
  SELECT * FROM accepted_ids
  WHERE lifecycle_quality_status NOT IN ('missing_created_at', 'invalid_created_at', 'created_at_before_1900', 'future_created_at')
),
lots0 AS (
  SELECT *,
    bbl AS bbl_raw,
    NULLIF(TRIM(bbl, ' '), '') AS lot_bbl_t,
    NULLIF(TRIM(landuse, ' '), '') AS lu_t,
    TRIM(replace(unitsres, ',', ''), ' ') AS units_s,
    TRIM(replace(unitstotal, ',', ''), ' ') AS total_s,
    TRIM(replace(numbldgs, ',', ''), ' ') AS bldgs_s,
    TRIM(replace(lotarea, ',', ''), ' ') AS lotarea_s,
    TRIM(replace(bldgarea, ',', ''), ' ') AS bldgarea_s,
    NULLIF(TRIM(yearbuilt, ' '), '') AS year_t
  FROM tax_lots
),
lots1 AS (
  SELECT *,
    CASE WHEN lot_bbl_t IS NULL THEN 'missing' WHEN regexp_full_match(lot_bbl_t, '[1-5][0-9]{{9}}') THEN 'valid' ELSE 'invalid' END AS lot_bbl_status,
    CASE WHEN regexp_full_match(lot_bbl_t, '[1-5][0-9]{{9}}') THEN lot_bbl_t END AS lot_bbl,
    CASE UPPER(TRIM(borough, ' ')) WHEN 'MN' THEN 'MANHATTAN' WHEN 'BX' THEN 'BRONX' WHEN 'BK' THEN 'BROOKLYN'
         WHEN 'QN' THEN 'QUEENS' WHEN 'SI' THEN 'STATEN ISLAND' END AS lot_borough,
    CASE WHEN lu_t IN ('1','2','3','4','5','6','7','8','9','10','11') THEN lu_t END AS land_use,
    CASE WHEN lu_t IS NULL THEN 'missing' WHEN lu_t IN ('1','2','3','4','5','6','7','8','9','10','11') THEN 'valid'
         ELSE 'invalid' END AS land_use_status,
    NULLIF(UPPER(TRIM(bldgclass, ' ')), '') AS building_class,
    CASE WHEN NULLIF(UPPER(TRIM(bldgclass, ' ')), '') IS NULL THEN 'missing' ELSE 'present' END AS building_class_status,
    CASE WHEN regexp_full_match(units_s, '-?[0-9]+') THEN TRY_CAST(units_s AS BIGINT) END AS residential_units,
    CASE WHEN regexp_full_match(total_s, '-?[0-9]+') THEN TRY_CAST(total_s AS BIGINT) END AS total_units,
    CASE WHEN regexp_full_match(bldgs_s, '-?[0-9]+') THEN TRY_CAST(bldgs_s AS BIGINT) END AS number_of_buildings,
    CASE WHEN regexp_full_match(lotarea_s, '[0-9]+') THEN TRY_CAST(lotarea_s AS BIGINT) END AS lotarea_c,
    CASE WHEN lotarea_s IS NULL OR lotarea_s = '' THEN 'missing'
         WHEN regexp_full_match(lotarea_s, '[0-9]+') AND TRY_CAST(lotarea_s AS BIGINT) IS NOT NULL THEN 'valid'
         ELSE 'invalid' END AS lotarea_status,
    CASE WHEN regexp_full_match(bldgarea_s, '[0-9]+') THEN TRY_CAST(bldgarea_s AS BIGINT) END AS bldgarea_c,
    CASE WHEN bldgarea_s IS NULL OR bldgarea_s = '' THEN 'missing'
         WHEN regexp_full_match(bldgarea_s, '[0-9]+') AND TRY_CAST(bldgarea_s AS BIGINT) IS NOT NULL THEN 'valid'
         ELSE 'invalid' END AS bldgarea_status,
    CASE WHEN regexp_full_match(year_t, '[0-9]{{4}}') AND NOT regexp_full_match(year_t, '0+')
         THEN CAST(year_t AS BIGINT) END AS yearbuilt_c,
    CASE WHEN year_t IS NULL OR regexp_full_match(year_t, '0+') THEN 'missing'
         WHEN regexp_full_match(year_t, '[0-9]{{4}}') THEN 'valid' ELSE 'invalid' END AS yearbuilt_status
  FROM lots0
),
lots_tagged AS (
  SELECT *,
    CASE WHEN lot_bbl_status <> 'valid' THEN lot_bbl_status
         WHEN count(*) OVER (PARTITION BY lot_bbl) > 1 THEN 'duplicate_bbl' END AS quality_reason
  FROM lots1
),
lookup AS (
  SELECT lot_bbl, lot_borough, land_use, building_class, residential_units, total_units, number_of_buildings,
    lotarea_c AS lotarea, bldgarea_c AS bldgarea, yearbuilt_c AS yearbuilt
  FROM lots_tagged WHERE quality_reason IS NULL
),
silver AS (
  SELECT a.request_id, a.created_at, a.closed_at, a.request_year, a.request_month,
    a.status_c AS status, a.resolution_hours, a.lifecycle_quality_status,
    a.complaint_type, a.agency_c AS agency, a.borough_c AS borough, a.community_board_c AS community_board,
    a.incident_zip_c AS incident_zip, a.bbl_c AS bbl,
    CASE WHEN l.lot_bbl IS NOT NULL THEN 'matched' ELSE 'unmatched' END AS lot_match_status,
    l.land_use AS lot_land_use, l.building_class AS lot_building_class,
    l.residential_units AS lot_residential_units, l.yearbuilt AS lot_yearbuilt,
    l.lot_borough AS lot_borough, l.total_units AS lot_total_units, l.number_of_buildings AS lot_number_of_buildings,
    l.lotarea AS lot_lotarea, l.bldgarea AS lot_bldgarea
  FROM accepted a LEFT JOIN lookup l ON a.bbl_c = l.lot_bbl
),
matched AS (SELECT * FROM silver WHERE lot_match_status = 'matched')"""


def _with(select: str) -> str:
    return "WITH " + FIELDS_CTE.strip() + "\n" + select


def _mean(col: str, scale: int = 0, places: int = 2) -> str:
    """Exact half-up rounded mean of non-negative values with ``scale`` decimals."""
    ints = f"CAST(round({col} * {10**scale}) AS BIGINT)"
    if places >= scale:
        num, den = f"sum({ints}) * {10 ** (places - scale)}", f"count({col})"
    else:
        num, den = f"sum({ints})", f"count({col}) * {10 ** (scale - places)}"
    return f"CASE WHEN count({col}) > 0 THEN ((2 * ({num}) + ({den})) // (2 * ({den}))) / {float(10**places)} END"


def _r(expr: str, places: int = 2) -> str:
    """Round the decimal value a double prints as, halves away from zero."""
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 20)), {places}) AS DOUBLE)"


def _pct(col: str, q: str) -> str:
    return f"round(quantile_disc({col}, {q}), 2)"


RESOLUTION_MEASURES = f"""
    count(*) AS total_requests,
    count(resolution_hours) AS closed_with_valid_time,
    count(*) FILTER (WHERE status IS NOT NULL AND status <> 'Closed') AS num_unresolved,
    {_pct('resolution_hours', '0.5')} AS median_hours,
    {_pct('resolution_hours', '0.9')} AS p90_hours,
    {_mean('resolution_hours', 2)} AS avg_hours,
    round(stddev_samp(resolution_hours), 2) AS stddev_hours"""

RESOLUTION_RATIOS = f"""
    {_r('num_unresolved * 100.0 / total_requests')} AS pct_unresolved,
    CASE WHEN avg_hours > 0 THEN {_r('stddev_hours / avg_hours')} END AS cv_hours,
    closed_with_valid_time >= 30 AS enough_data"""

PROFILE_CTE = f""",
profile AS (
  SELECT bbl, count(*) AS total_requests,
    count(DISTINCT complaint_type) AS unique_complaint_types,
    count(DISTINCT agency) AS unique_agencies,
    count(DISTINCT request_year * 100 + request_month) AS active_months,
    min(created_at) AS first_request, max(created_at) AS last_request,
    {_mean('resolution_hours', 2)} AS avg_resolution_hours,
    arg_min(borough, (created_at, request_id)) FILTER (WHERE borough IS NOT NULL) AS borough,
    any_value(lot_land_use) AS land_use, any_value(lot_building_class) AS building_class,
    any_value(lot_residential_units) AS residential_units, any_value(lot_yearbuilt) AS year_built
  FROM matched GROUP BY bbl
),
profile_full AS (
  SELECT *,
    CASE WHEN residential_units IS NULL THEN 'unknown' WHEN residential_units = 0 THEN '0 (non-res)'
         WHEN residential_units <= 2 THEN '1-2' WHEN residential_units <= 10 THEN '3-10'
         WHEN residential_units <= 50 THEN '11-50' ELSE '51+' END AS unit_band,
    CASE WHEN residential_units > 0 THEN {_r('total_requests / residential_units')} END AS requests_per_res_unit,
    CASE WHEN year_built > 0 THEN 2026 - year_built END AS building_age
  FROM profile
),
repeats AS (
  SELECT bbl, complaint_type, count(*) AS request_count,
    count(DISTINCT request_year * 100 + request_month) AS active_months,
    min(created_at) AS first_request, max(created_at) AS last_request,
    CAST(datediff('day', CAST(min(created_at) AS DATE), CAST(max(created_at) AS DATE)) AS INTEGER) AS span_days
  FROM matched WHERE complaint_type IS NOT NULL GROUP BY bbl, complaint_type
  HAVING count(*) >= 3 AND count(DISTINCT request_year * 100 + request_month) >= 2
)"""

DEMAND_BY_AREA_MONTH = _with(
    """SELECT borough, community_board, request_year, request_month, count(*) AS total_requests,
  count(DISTINCT complaint_type) AS unique_complaint_types, count(DISTINCT bbl) AS unique_properties
FROM silver GROUP BY ALL"""
)

DEMAND_BY_COMPLAINT_BOROUGH = _with(
    f""", counts AS (
  SELECT borough, complaint_type, count(*) AS total_requests
  FROM silver WHERE complaint_type IS NOT NULL GROUP BY ALL
)
SELECT borough, complaint_type, total_requests,
  CAST(row_number() OVER (PARTITION BY borough ORDER BY total_requests DESC, complaint_type) AS INTEGER) AS rank_in_borough,
  {_r('total_requests * 100.0 / sum(total_requests) OVER (PARTITION BY borough)')} AS share_of_borough_pct
FROM counts"""
)

RESOLUTION_BY_AGENCY_COMPLAINT = _with(
    f""", agg AS (SELECT agency, complaint_type, {RESOLUTION_MEASURES} FROM silver GROUP BY agency, complaint_type)
SELECT agency, complaint_type, total_requests, closed_with_valid_time, num_unresolved, median_hours, p90_hours,
  avg_hours, stddev_hours, {RESOLUTION_RATIOS} FROM agg"""
)

RESOLUTION_BY_BOROUGH_MONTH = _with(
    f""", agg AS (SELECT borough, request_year, request_month, {RESOLUTION_MEASURES} FROM silver
  GROUP BY borough, request_year, request_month)
SELECT borough, request_year, request_month, total_requests, closed_with_valid_time, num_unresolved, median_hours,
  p90_hours, avg_hours, stddev_hours, {RESOLUTION_RATIOS} FROM agg"""
)

MATCHED_REQUESTS = _with(
    """SELECT request_id, bbl, created_at, request_year, request_month, status, resolution_hours, complaint_type,
  agency, borough, lot_land_use, lot_building_class, lot_residential_units, lot_yearbuilt FROM matched"""
)

PROPERTY_PROFILE = _with(
    PROFILE_CTE
    + """
SELECT bbl, total_requests, unique_complaint_types, unique_agencies, active_months, first_request, last_request,
  avg_resolution_hours, borough, land_use, building_class, residential_units, year_built, unit_band,
  requests_per_res_unit, building_age FROM profile_full"""
)

PROPERTY_REPEAT_PROBLEMS = _with(PROFILE_CTE + "\nSELECT * FROM repeats")

PROPERTY_REPEAT_SUMMARY = _with(
    PROFILE_CTE
    + f""",
per_lot AS (
  SELECT bbl, count(*) AS repeated_problem_types, sum(request_count)::BIGINT AS repeated_requests,
    max(span_days) AS longest_span_days,
    arg_min(complaint_type, (-request_count, complaint_type)) AS top_repeated_type,
    max(request_count) AS top_repeated_count
  FROM repeats GROUP BY bbl
)
SELECT p.bbl, repeated_problem_types, repeated_requests, longest_span_days, top_repeated_type, top_repeated_count,
  f.total_requests, f.borough, f.land_use, f.building_class, f.residential_units,
  {_r('repeated_requests * 100.0 / f.total_requests')} AS repeat_share
FROM per_lot p JOIN profile_full f ON p.bbl = f.bbl"""
)

PROPERTY_PEER_COMPARISON = _with(
    PROFILE_CTE
    + f""",
lots AS (
  SELECT bbl, COALESCE(borough, 'UNKNOWN') AS peer_borough, COALESCE(land_use, 'UNKNOWN') AS peer_land_use,
    unit_band, building_class, residential_units, total_requests FROM profile_full
),
groups AS (
  SELECT peer_borough, peer_land_use, unit_band, count(*) AS peer_properties,
    quantile_disc(total_requests, 0.5) AS peer_median_requests,
    quantile_disc(total_requests, 0.9) AS peer_p90_requests,
    {_mean('total_requests')} AS peer_avg_requests
  FROM lots GROUP BY ALL
),
peer_ranked AS (
  SELECT l.*, g.peer_properties, g.peer_median_requests, g.peer_p90_requests, g.peer_avg_requests,
    CASE WHEN g.peer_properties > 1 THEN {_r('100.0 * (rank() OVER (PARTITION BY l.peer_borough, l.peer_land_use, l.unit_band ORDER BY l.total_requests) - 1) / (g.peer_properties - 1)')} ELSE 0.0 END AS peer_percentile,
    CASE WHEN g.peer_median_requests > 0 THEN {_r('l.total_requests / g.peer_median_requests')} END AS activity_ratio
  FROM lots l JOIN groups g USING (peer_borough, peer_land_use, unit_band)
)
SELECT bbl, peer_borough, peer_land_use, unit_band, building_class, residential_units, total_requests,
  peer_properties, peer_median_requests, peer_p90_requests, peer_avg_requests, peer_percentile, activity_ratio,
  COALESCE(peer_properties >= 10 AND total_requests > peer_p90_requests AND activity_ratio >= 3.0, FALSE) AS is_unusually_high
FROM peer_ranked"""
)

PROPERTY_TYPE_VARIETY = _with(
    PROFILE_CTE
    + f""",
per_type AS (
  SELECT land_use, building_class, count(*) AS properties, sum(total_requests)::BIGINT AS total_requests,
    {_mean('unique_complaint_types')} AS avg_types_per_property,
    {_mean('unique_agencies')} AS avg_agencies_per_property
  FROM profile_full GROUP BY ALL
),
dist AS (
  SELECT lot_land_use, lot_building_class, count(DISTINCT complaint_type) AS distinct_complaint_types,
    count(DISTINCT agency) AS distinct_agencies
  FROM matched GROUP BY ALL
)
SELECT t.land_use, t.building_class, properties, total_requests, avg_types_per_property, avg_agencies_per_property,
  distinct_complaint_types, distinct_agencies, properties >= 30 AS enough_properties
FROM per_type t LEFT JOIN dist d ON t.land_use = d.lot_land_use AND t.building_class = d.lot_building_class"""
)

QUARANTINE_REQUEST_IDS = _with(
    """SELECT request_id, request_id_status,
  CASE WHEN request_id_status = 'missing' THEN 'missing_request_id'
       WHEN request_id_status = 'invalid' THEN 'invalid_request_id'
       WHEN row_number() OVER (PARTITION BY request_id ORDER BY fp) > 1 THEN 'duplicate_request_id' END AS quality_reason
FROM fields"""
)

DEDUPE_REQUESTS = _with(
    """, copies AS (SELECT request_id, count(*) AS copies FROM fields WHERE request_id_status = 'valid' GROUP BY 1)
SELECT a.request_id, c.copies, a.created_date, a.closed_date, a.status
FROM accepted_ids a JOIN copies c USING (request_id)"""
)

CLEAN_REQUEST_FIELDS_SUBSET = _with(
    """SELECT request_id_raw, request_id, request_id_status, bbl AS bbl_raw, bbl_c AS bbl, bbl_status,
  borough AS borough_raw, borough_c AS borough, borough_status,
  community_board AS community_board_raw, community_board_c AS community_board, community_board_status,
  incident_zip AS incident_zip_raw, incident_zip_c AS incident_zip, incident_zip_status,
  problem AS complaint_type_raw, complaint_type, problem_detail AS complaint_detail_raw, complaint_detail,
  agency AS agency_raw, agency_c AS agency,
  bbl_status = 'valid' AS bbl_join_eligible,
  (request_id_status = 'invalid' OR bbl_status = 'invalid' OR borough_status = 'unexpected'
   OR community_board_status IN ('invalid_number', 'unexpected') OR incident_zip_status = 'invalid_format') AS has_invalid_field
FROM fields"""
)

REQUESTS_PER_BOROUGH = _with("SELECT borough, count(*) AS requests FROM silver GROUP BY borough")

MATCH_COVERAGE = _with("SELECT lot_match_status, count(*) AS requests FROM silver GROUP BY 1")


# ------------------------------------------------------------------ single rules over all raw rows


def _fields_select(cols: str) -> str:
    return _with(f"SELECT {cols} FROM fields")


def _lifecycle_select(cols: str) -> str:
    return _with(f"SELECT {cols} FROM lifecycle")


def _lots_select(cols: str) -> str:
    return _with(f"SELECT {cols} FROM lots_tagged")


RULE_SQL = {
    "clean_request_id": _fields_select("request_id_raw, request_id, request_id_status"),
    "clean_request_bbl": _fields_select("bbl AS bbl_raw, bbl_c AS bbl, bbl_status"),
    "clean_request_borough": _fields_select("borough AS borough_raw, borough_c AS borough, borough_status"),
    "clean_community_board": _fields_select(
        "community_board AS community_board_raw, community_board_c AS community_board, community_board_status"
    ),
    "clean_incident_zip": _fields_select("incident_zip AS incident_zip_raw, incident_zip_c AS incident_zip, incident_zip_status"),
    "clean_complaint_type": _fields_select("problem AS complaint_type_raw, complaint_type"),
    "clean_complaint_detail": _fields_select("problem_detail AS complaint_detail_raw, complaint_detail"),
    "clean_agency": _fields_select("agency AS agency_raw, agency_c AS agency"),
    "request_field_flags": _fields_select(
        "request_id_raw, bbl_status = 'valid' AS bbl_join_eligible, "
        "(request_id_status = 'invalid' OR bbl_status = 'invalid' OR borough_status = 'unexpected' "
        "OR community_board_status IN ('invalid_number', 'unexpected') OR incident_zip_status = 'invalid_format') "
        "AS has_invalid_field"
    ),
    "parse_request_timestamps": _with(
        f"""SELECT NULLIF(TRIM(created_date, ' '), '') AS created_at_raw, {_parse("NULLIF(TRIM(created_date, ' '), '')")} AS created_at,
  NULLIF(TRIM(closed_date, ' '), '') AS closed_at_raw, {_parse("NULLIF(TRIM(closed_date, ' '), '')")} AS closed_at,
  NULLIF(TRIM(due_date, ' '), '') AS due_at_raw, {_parse("NULLIF(TRIM(due_date, ' '), '')")} AS due_at,
  NULLIF(TRIM(resolution_action_updated_date, ' '), '') AS resolution_updated_at_raw,
  {_parse("NULLIF(TRIM(resolution_action_updated_date, ' '), '')")} AS resolution_updated_at
FROM service_requests"""
    ),
    "normalize_status": _lifecycle_select("status_raw, status_c AS status"),
    "lifecycle_date_flags": _lifecycle_select(
        "created_at_raw, created_at, closed_at_raw, closed_at, created_at_missing, created_at_parse_failed, "
        "created_at_before_1900, created_at_is_future, closed_at_missing, closed_at_parse_failed, "
        "closed_at_before_1900, closed_at_is_future, closed_before_created"
    ),
    "status_date_consistency": _lifecycle_select(
        "status_raw, closed_at_raw, status_c AS status, closed_status_missing_closed_date, "
        "non_closed_status_has_closed_date, status_date_consistency"
    ),
    "resolution_hours": _lifecycle_select(
        "request_id_raw, created_at, closed_at, status_c AS status, request_year, request_month, resolution_hours"
    ),
    "lifecycle_quality_label": _lifecycle_select("request_id_raw, lifecycle_quality_status"),
    "clean_request_lifecycle": _lifecycle_select(
        "request_id_raw, created_at_raw, closed_at_raw, status_raw, status_c AS status, created_at, closed_at, "
        "request_year, request_month, resolution_hours, status_date_consistency, lifecycle_quality_status"
    ),
    "clean_request_fields": CLEAN_REQUEST_FIELDS_SUBSET,
    "clean_property_bbl": _lots_select("bbl_raw, lot_bbl AS bbl, lot_bbl_status AS bbl_status"),
    "clean_property_borough": _lots_select("borough AS borough_raw, lot_borough AS borough"),
    "clean_land_use": _lots_select("landuse AS land_use_raw, land_use, land_use_status"),
    "clean_building_class": _lots_select("bldgclass AS building_class_raw, building_class, building_class_status"),
    "clean_property_counts": _lots_select(
        "unitsres AS unitsres_raw, unitstotal AS unitstotal_raw, numbldgs AS numbldgs_raw, residential_units, "
        "total_units, number_of_buildings"
    ),
    "clean_property_areas": _lots_select(
        "lotarea AS lotarea_raw, lotarea_c AS lotarea, lotarea_status, bldgarea AS bldgarea_raw, "
        "bldgarea_c AS bldgarea, bldgarea_status"
    ),
    "clean_year_built": _lots_select("yearbuilt AS yearbuilt_raw, yearbuilt_c AS yearbuilt, yearbuilt_status"),
    "clean_properties": _lots_select(
        "bbl_raw, lot_bbl AS bbl, lot_bbl_status AS bbl_status, lot_borough AS borough, land_use, land_use_status, "
        "building_class, building_class_status, residential_units, total_units, number_of_buildings, "
        "lotarea_c AS lotarea, lotarea_status, bldgarea_c AS bldgarea, bldgarea_status, yearbuilt_c AS yearbuilt, "
        "yearbuilt_status"
    ),
    "label_land_use": """SELECT NULLIF(TRIM(landuse, ' '), '') AS land_use,
  CASE NULLIF(TRIM(landuse, ' '), '') WHEN '1' THEN 'One & two family' WHEN '2' THEN 'Multi-family walk-up'
    WHEN '3' THEN 'Multi-family elevator' WHEN '4' THEN 'Mixed res. & commercial' WHEN '5' THEN 'Commercial & office'
    WHEN '6' THEN 'Industrial & manufacturing' WHEN '7' THEN 'Transportation & utility' WHEN '8' THEN 'Public facilities'
    WHEN '9' THEN 'Open space & recreation' WHEN '10' THEN 'Parking' WHEN '11' THEN 'Vacant land' END AS land_use_name,
  count(*) AS lots
FROM tax_lots GROUP BY 1""",
    "quarantine_lifecycle": _with(
        """SELECT request_id, lifecycle_quality_status,
  CASE WHEN lifecycle_quality_status IN ('missing_created_at', 'invalid_created_at', 'created_at_before_1900',
       'future_created_at') THEN lifecycle_quality_status END AS quality_reason
FROM accepted_ids"""
    ),
    "quarantine_properties": _lots_select("bbl_raw, lot_bbl AS bbl, lot_bbl_status AS bbl_status, quality_reason"),
    "unique_property_lookup": _with(
        "SELECT lot_bbl AS bbl, lot_borough AS borough, land_use, building_class, residential_units, total_units, "
        "number_of_buildings, lotarea, bldgarea, yearbuilt FROM lookup"
    ),
    "enrich_requests": _with(
        "SELECT request_id, bbl, lot_match_status, lot_borough, lot_land_use, lot_building_class, "
        "lot_residential_units, lot_total_units, lot_number_of_buildings, lot_lotarea, lot_bldgarea, lot_yearbuilt "
        "FROM silver"
    ),
    "silver_gate": _with(
        """SELECT (SELECT count(*) FROM accepted) AS expected_rows, count(*) AS joined_rows,
  count(DISTINCT request_id) AS distinct_request_ids,
  count(*) = (SELECT count(*) FROM accepted) AND count(DISTINCT request_id) = count(*) AS passed
FROM silver"""
    ),
    "reconcile_counts": _with(
        """SELECT 'request_ids' AS stage,
  COALESCE(CASE WHEN request_id_status = 'missing' THEN 'missing_request_id'
                WHEN request_id_status = 'invalid' THEN 'invalid_request_id'
                WHEN copy_rank > 1 THEN 'duplicate_request_id' END, 'accepted') AS outcome, count(*) AS rows
FROM lifecycle GROUP BY ALL
UNION ALL
SELECT 'request_lifecycle', CASE WHEN lifecycle_quality_status IN ('missing_created_at', 'invalid_created_at',
  'created_at_before_1900', 'future_created_at') THEN lifecycle_quality_status ELSE 'accepted' END, count(*)
FROM accepted_ids GROUP BY ALL
UNION ALL
SELECT 'lots', COALESCE(quality_reason, 'accepted'), count(*) FROM lots_tagged GROUP BY ALL"""
    ),
    "hash_sample": _with(
        """SELECT request_id, CAST(CAST(('0x' || substr(md5(request_id), 1, 8)) AS UBIGINT) % 100 AS INTEGER) AS bucket
FROM silver WHERE CAST(('0x' || substr(md5(request_id), 1, 8)) AS UBIGINT) % 100 < 10"""
    ),
}


# ------------------------------------------------------------------ profiles of the raw exports


def _blank(c: str) -> str:
    return f"(NULLIF(TRIM({c}, ' '), '') IS NULL)"


def _parsed(c: str) -> str:
    return _parse(f"NULLIF(TRIM({c}, ' '), '')")


def _lot_int(c: str) -> str:
    v = f"TRIM(replace({c}, ',', ''), ' ')"
    return f"CASE WHEN regexp_full_match({v}, '-?[0-9]+') THEN TRY_CAST({v} AS BIGINT) END"


def _number_class(c: str) -> str:
    t = f"NULLIF(TRIM({c}, ' '), '')"
    return (f"CASE WHEN {t} IS NULL THEN 'missing' WHEN regexp_full_match({t}, '[0-9]+') THEN 'valid_integer' "
            f"WHEN regexp_full_match({t}, '[0-9]{{1,3}}(,[0-9]{{3}})+') THEN 'comma_formatted' ELSE 'unexpected' END")


def _row_code(table_columns: list[str]) -> str:
    return "concat_ws(chr(31), " + ", ".join(f"COALESCE({c}, chr(30))" for c in table_columns) + ")"


LOT_TABLE_COLUMNS = ["bbl", "borough", "block", "lot", "address", "postcode", "landuse", "bldgclass", "unitsres",
                     "unitstotal", "numbldgs", "numfloors", "lotarea", "bldgarea", "resarea", "comarea", "yearbuilt"]

_DATE_ROWS = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_blank(c)}) AS missing,
  count(*) FILTER (WHERE NOT {_blank(c)} AND {_parsed(c)} IS NULL) AS unparseable,
  min({_parsed(c)}) AS earliest, max({_parsed(c)}) AS latest FROM service_requests"""
    for c in ("created_date", "closed_date", "due_date", "resolution_action_updated_date")
)

_TEXT_CLEANED = {
    "agency": "agency_c",
    "problem": "complaint_type",
    "problem_detail": "complaint_detail",
    "borough": "borough_c",
    "community_board": "community_board_c",
    "incident_zip": "incident_zip_c",
    "status": "status_c",
}

_TEXT_ROWS = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls,
  count(*) FILTER (WHERE {c} IS NOT NULL AND TRIM({c}, ' ') = '') AS empties,
  count(*) FILTER (WHERE UPPER(TRIM({c}, ' ')) = 'N/A') AS na_text,
  count(*) FILTER (WHERE {c} IS NOT NULL AND {c} <> TRIM({c}, ' ')) AS padded,
  count(*) FILTER (WHERE {c} IS NOT NULL AND ({cleaned} IS NULL OR {cleaned} <> {c})) AS changed_by_cleaning
FROM lifecycle"""
    for c, cleaned in _TEXT_CLEANED.items()
)

_NUMERIC_ROWS = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_blank(c)}) AS blanks,
  count(*) FILTER (WHERE NOT {_blank(c)} AND {_lot_int(c)} IS NULL) AS unparsed,
  count(*) FILTER (WHERE {_lot_int(c)} = 0) AS zeros, count(*) FILTER (WHERE {_lot_int(c)} < 0) AS negatives,
  min({_lot_int(c)}) FILTER (WHERE {_lot_int(c)} > 0) AS min_nonzero, max({_lot_int(c)}) AS max_value
FROM tax_lots"""
    for c in ("unitsres", "unitstotal", "numbldgs", "numfloors", "lotarea", "bldgarea", "resarea", "comarea")
)

_FORMAT_ROWS = "\nUNION ALL\n".join(
    [
        f"""SELECT 'service_requests.unique_key' AS column_name, CASE WHEN {_blank('unique_key')} THEN 'missing'
  WHEN regexp_full_match(TRIM(unique_key, ' '), '[0-9]+') THEN 'valid' ELSE 'invalid' END AS format_class, count(*) AS rows
FROM service_requests GROUP BY ALL""",
        """SELECT 'service_requests.bbl', bbl_status, count(*) FROM fields GROUP BY ALL""",
        f"""SELECT 'service_requests.community_board', CASE WHEN {_blank('community_board')} THEN 'missing'
  WHEN cb_u LIKE '%UNSPECIFIED%' THEN 'unspecified' WHEN cb_wf THEN 'numbered' ELSE 'unexpected' END, count(*)
FROM fields GROUP BY ALL""",
        """SELECT 'service_requests.incident_zip', CASE WHEN zip_t IS NULL THEN 'missing'
  WHEN regexp_full_match(zip_t, '[0-9]{5}') THEN 'five_digit' WHEN regexp_full_match(zip_t, '[0-9]{5}-[0-9]{4}') THEN 'zip_plus_4'
  ELSE 'other' END, count(*) FROM fields GROUP BY ALL""",
        """SELECT 'tax_lots.bbl', lot_bbl_status, count(*) FROM lots_tagged GROUP BY ALL""",
    ]
    + [f"SELECT 'tax_lots.{c}', {_number_class(c)}, count(*) FROM tax_lots GROUP BY ALL"
       for c in ("unitsres", "unitstotal", "numbldgs", "lotarea", "bldgarea")]
    + ["""SELECT 'tax_lots.yearbuilt', CASE WHEN year_t IS NULL OR regexp_full_match(year_t, '0+') THEN 'missing'
  WHEN regexp_full_match(year_t, '[0-9]{4}') THEN 'four_digit' ELSE 'other' END, count(*) FROM lots0 GROUP BY ALL"""]
)

_CATEGORY_ROWS = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COALESCE(NULLIF(TRIM({c}, ' '), ''), '(missing)') AS value FROM service_requests"
    for c in ("borough", "status", "agency", "problem", "location_type", "address_type", "open_data_channel_type")
)

_REQUEST_LABELS = ("request_id_status", "bbl_status", "borough_status", "community_board_status", "incident_zip_status",
                   "status_date_consistency", "lifecycle_quality_status")
_LOT_LABELS = {"bbl_status": "lot_bbl_status", "land_use_status": "land_use_status",
               "building_class_status": "building_class_status", "lotarea_status": "lotarea_status",
               "bldgarea_status": "bldgarea_status", "yearbuilt_status": "yearbuilt_status"}

PROFILE_SQL = {
    "profile_source_overview": f"""WITH p AS (
  SELECT *, {_parsed('created_date')} AS pc, {_parsed('closed_date')} AS px,
    NULLIF(TRIM(unique_key, ' '), '') AS rid, NULLIF(TRIM(bbl, ' '), '') AS bt FROM service_requests)
SELECT count(*) AS total_rows, count(DISTINCT problem) AS distinct_complaint_types, count(DISTINCT bt) AS distinct_bbls,
  count(*) FILTER (WHERE rid IS NULL) AS missing_ids,
  count(*) FILTER (WHERE rid IS NOT NULL AND NOT regexp_full_match(rid, '[0-9]+')) AS invalid_ids,
  count(*) FILTER (WHERE {_blank('created_date')}) AS missing_created,
  count(*) FILTER (WHERE NOT {_blank('created_date')} AND pc IS NULL) AS unparseable_created,
  count(*) FILTER (WHERE {_blank('closed_date')}) AS missing_closed,
  count(*) FILTER (WHERE NOT {_blank('closed_date')} AND px IS NULL) AS unparseable_closed,
  count(*) FILTER (WHERE bt IS NULL) AS missing_bbl,
  count(*) FILTER (WHERE bt IS NOT NULL AND NOT regexp_full_match(bt, '[1-5][0-9]{{9}}')) AS invalid_bbl,
  count(*) FILTER (WHERE {_blank('borough')}) AS missing_borough,
  count(*) FILTER (WHERE {_blank('problem')}) AS missing_complaint_type,
  count(*) FILTER (WHERE {_blank('latitude')} OR {_blank('longitude')}) AS missing_coordinates,
  min(pc) AS earliest_created, max(pc) AS latest_created, min(px) AS earliest_closed, max(px) AS latest_closed,
  count(*) FILTER (WHERE px < pc) AS closed_before_created
FROM p""",
    "profile_dates": _DATE_ROWS,
    "profile_extreme_rows": f"""WITH q AS (
  SELECT unique_key, {_parsed('closed_date')} AS closed_at, created_date, status FROM service_requests
), r AS (SELECT * FROM q WHERE closed_at IS NOT NULL)
SELECT * FROM (SELECT 'earliest' AS side,
  CAST(row_number() OVER (ORDER BY closed_at, unique_key NULLS LAST) AS INTEGER) AS position,
  unique_key, closed_at, created_date, status FROM r) WHERE position <= 10
UNION ALL
SELECT * FROM (SELECT 'latest' AS side,
  CAST(row_number() OVER (ORDER BY closed_at DESC, unique_key DESC NULLS FIRST) AS INTEGER) AS position,
  unique_key, closed_at, created_date, status FROM r) WHERE position <= 10""",
    "profile_duplicate_keys": f"""SELECT 'service_requests.unique_key' AS key_source, TRIM(unique_key, ' ') AS key_value,
  count(*) AS occurrences, count(DISTINCT {_row_code(sorted(c.strip() for c in REQUEST_COLUMNS.split(',')))}) AS distinct_rows
FROM service_requests WHERE NOT {_blank('unique_key')} GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'tax_lots.bbl', TRIM(bbl, ' '), count(*), count(DISTINCT {_row_code(LOT_TABLE_COLUMNS)})
FROM tax_lots WHERE NOT {_blank('bbl')} GROUP BY 2 HAVING count(*) > 1""",
    "profile_formats": _with(_FORMAT_ROWS),
    "profile_key_lengths": _with(
        """SELECT 'service_requests' AS source_table, bbl_status, CAST(length(TRIM(bbl, ' ')) AS INTEGER) AS key_length,
  count(*) AS rows FROM fields GROUP BY ALL
UNION ALL
SELECT 'tax_lots', lot_bbl_status, CAST(length(TRIM(bbl, ' ')) AS INTEGER), count(*) FROM lots_tagged GROUP BY ALL"""
    ),
    "profile_invalid_values": _with(
        """, inv AS (SELECT TRIM(bbl, ' ') AS bbl_value, count(*) AS rows FROM fields WHERE bbl_status = 'invalid' GROUP BY 1)
SELECT * FROM (SELECT CAST(length(bbl_value) AS INTEGER) AS key_length, bbl_value, rows,
  CAST(row_number() OVER (PARTITION BY length(bbl_value) ORDER BY rows DESC, bbl_value) AS INTEGER) AS rank_in_length
FROM inv) WHERE rank_in_length <= 5"""
    ),
    "profile_categories": f"""WITH v AS ({_CATEGORY_ROWS}), c AS (SELECT column_name, value, count(*) AS rows FROM v GROUP BY ALL)
SELECT * FROM (SELECT column_name, value, rows,
  CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value) AS INTEGER) AS rank FROM c)
WHERE rank <= 15""",
    "profile_status_shares": f"""WITH c AS (SELECT COALESCE(NULLIF(TRIM(status, ' '), ''), '(missing)') AS status, count(*) AS rows
  FROM service_requests GROUP BY 1)
SELECT status, rows, {_r('rows * 100.0 / sum(rows) OVER ()')} AS pct_of_rows FROM c""",
    "profile_status_completeness": _with(
        f"""SELECT status_c AS status, count(*) AS rows,
  count(*) FILTER (WHERE {_parsed('created_date')} IS NOT NULL) AS with_created,
  count(*) FILTER (WHERE {_parsed('due_date')} IS NOT NULL) AS with_due,
  count(*) FILTER (WHERE {_parsed('closed_date')} IS NOT NULL) AS with_closed
FROM lifecycle WHERE status_c IS NOT NULL AND status_c <> 'Closed' GROUP BY 1"""
    ),
    "profile_text_quality": _with(_TEXT_ROWS),
    "profile_numeric": _NUMERIC_ROWS,
    "profile_zero_area": _with(
        """, z AS (SELECT land_use, building_class FROM lots_tagged WHERE bldgarea_c = 0)
SELECT 'land_use' AS breakdown, land_use AS value, count(*) AS lots FROM z GROUP BY ALL
UNION ALL
SELECT 'residential_class', building_class, count(*) FROM z WHERE land_use IN ('1', '2', '3') GROUP BY ALL
UNION ALL
SELECT 'residential_outside_z0', NULL, count(*) FILTER (WHERE land_use IN ('1', '2', '3')
  AND (building_class IS NULL OR building_class <> 'Z0')) FROM z"""
    ),
    "profile_value_histogram": _with("SELECT yearbuilt_c AS year_built, count(*) AS lots FROM lots_tagged GROUP BY 1"),
    "profile_suspect_rows": _with(
        """SELECT bbl_raw, unitsres AS unitsres_raw, unitstotal AS unitstotal_raw, residential_units, total_units
FROM lots_tagged WHERE residential_units > total_units"""
    ),
    "field_quality_summary": _with(
        """SELECT count(*) AS total_requests,
  count(*) FILTER (WHERE request_id_status = 'missing') AS missing_request_ids,
  count(*) FILTER (WHERE request_id_status = 'invalid') AS invalid_request_ids,
  count(*) FILTER (WHERE bbl_status = 'missing') AS missing_bbl,
  count(*) FILTER (WHERE bbl_status = 'invalid') AS invalid_bbl,
  count(*) FILTER (WHERE borough_status = 'unexpected') AS unexpected_borough,
  count(*) FILTER (WHERE borough_status = 'unspecified') AS unspecified_borough,
  count(*) FILTER (WHERE community_board_status = 'invalid_number') AS invalid_board_numbers,
  count(*) FILTER (WHERE community_board_status = 'special_area') AS special_area_boards,
  count(*) FILTER (WHERE community_board_status = 'unexpected') AS unexpected_board,
  count(*) FILTER (WHERE incident_zip_status = 'invalid_format') AS invalid_zip,
  count(*) FILTER (WHERE incident_zip_status = 'missing') AS missing_zip,
  count(*) FILTER (WHERE complaint_type IS NULL) AS missing_complaint_type,
  count(*) FILTER (WHERE complaint_detail IS NULL) AS missing_complaint_detail,
  count(*) FILTER (WHERE agency_c IS NULL) AS missing_agency,
  count(*) FILTER (WHERE bbl_status = 'valid') AS bbl_join_eligible_count,
  count(*) FILTER (WHERE request_id_status = 'invalid' OR bbl_status = 'invalid' OR borough_status = 'unexpected'
    OR community_board_status IN ('invalid_number', 'unexpected') OR incident_zip_status = 'invalid_format')
    AS rows_with_invalid_fields
FROM fields"""
    ),
    "lifecycle_quality_summary": _with(
        "SELECT count(*) AS total_requests, "
        + ", ".join(f"count(*) FILTER (WHERE {f}) AS {f}" for f in (
            "created_at_missing", "created_at_parse_failed", "created_at_before_1900", "created_at_is_future",
            "closed_at_missing", "closed_at_parse_failed", "closed_at_before_1900", "closed_at_is_future",
            "closed_before_created", "closed_status_missing_closed_date", "non_closed_status_has_closed_date"))
        + ", count(resolution_hours) AS with_duration, count(*) FILTER (WHERE resolution_hours IS NULL) AS without_duration "
        "FROM accepted_ids"
    ),
    "quality_label_counts": _with(
        "\nUNION ALL\n".join(
            [f"SELECT 'service_requests' AS source_table, '{c}' AS label_column, {c} AS label, count(*) AS rows "
             f"FROM lifecycle GROUP BY ALL" for c in _REQUEST_LABELS]
            + [f"SELECT 'tax_lots', '{name}', {col}, count(*) FROM lots_tagged GROUP BY ALL" for name, col in _LOT_LABELS.items()]
        )
    ),
}

# ------------------------------------------------------------------ reports over the summaries


def _land_use_name(c: str) -> str:
    return (f"CASE {c} WHEN '1' THEN 'One & two family' WHEN '2' THEN 'Multi-family walk-up' "
            "WHEN '3' THEN 'Multi-family elevator' WHEN '4' THEN 'Mixed res. & commercial' "
            "WHEN '5' THEN 'Commercial & office' WHEN '6' THEN 'Industrial & manufacturing' "
            "WHEN '7' THEN 'Transportation & utility' WHEN '8' THEN 'Public facilities' "
            "WHEN '9' THEN 'Open space & recreation' WHEN '10' THEN 'Parking' WHEN '11' THEN 'Vacant land' END")


_RES_COLUMNS = ("total_requests, closed_with_valid_time, num_unresolved, median_hours, p90_hours, avg_hours, "
                "stddev_hours")

GOLD_CTE = PROFILE_CTE + f""",
g_demand AS (
  SELECT borough, community_board, request_year, request_month, count(*) AS total_requests,
    count(DISTINCT complaint_type) AS unique_complaint_types, count(DISTINCT bbl) AS unique_properties
  FROM silver GROUP BY ALL
),
g_complaint_counts AS (
  SELECT borough, complaint_type, count(*) AS total_requests FROM silver WHERE complaint_type IS NOT NULL GROUP BY ALL
),
g_by_complaint AS (
  SELECT borough, complaint_type, total_requests,
    CAST(row_number() OVER (PARTITION BY borough ORDER BY total_requests DESC, complaint_type) AS INTEGER) AS rank_in_borough,
    {_r('total_requests * 100.0 / sum(total_requests) OVER (PARTITION BY borough)')} AS share_of_borough_pct
  FROM g_complaint_counts
),
g_res_agency_agg AS (SELECT agency, complaint_type, {RESOLUTION_MEASURES} FROM silver GROUP BY agency, complaint_type),
g_res_agency AS (SELECT agency, complaint_type, {_RES_COLUMNS}, {RESOLUTION_RATIOS} FROM g_res_agency_agg),
g_res_borough_agg AS (
  SELECT borough, request_year, request_month, {RESOLUTION_MEASURES} FROM silver
  GROUP BY borough, request_year, request_month
),
g_res_borough AS (SELECT borough, request_year, request_month, {_RES_COLUMNS}, {RESOLUTION_RATIOS} FROM g_res_borough_agg),
g_per_lot AS (
  SELECT bbl, count(*) AS repeated_problem_types, sum(request_count)::BIGINT AS repeated_requests,
    max(span_days) AS longest_span_days, arg_min(complaint_type, (-request_count, complaint_type)) AS top_repeated_type,
    max(request_count) AS top_repeated_count
  FROM repeats GROUP BY bbl
),
g_summary AS (
  SELECT p.bbl, repeated_problem_types, repeated_requests, longest_span_days, top_repeated_type, top_repeated_count,
    f.total_requests, f.borough, f.land_use, f.building_class, f.residential_units,
    {_r('repeated_requests * 100.0 / f.total_requests')} AS repeat_share
  FROM g_per_lot p JOIN profile_full f ON p.bbl = f.bbl
),
g_lots AS (
  SELECT bbl, COALESCE(borough, 'UNKNOWN') AS peer_borough, COALESCE(land_use, 'UNKNOWN') AS peer_land_use,
    unit_band, building_class, residential_units, total_requests FROM profile_full
),
g_groups AS (
  SELECT peer_borough, peer_land_use, unit_band, count(*) AS peer_properties,
    quantile_disc(total_requests, 0.5) AS peer_median_requests, quantile_disc(total_requests, 0.9) AS peer_p90_requests
  FROM g_lots GROUP BY ALL
),
g_peers AS (
  SELECT l.*, g.peer_properties, g.peer_median_requests, g.peer_p90_requests,
    CASE WHEN g.peer_properties > 1 THEN {_r('100.0 * (rank() OVER (PARTITION BY l.peer_borough, l.peer_land_use, l.unit_band ORDER BY l.total_requests) - 1) / (g.peer_properties - 1)')} ELSE 0.0 END AS peer_percentile,
    CASE WHEN g.peer_median_requests > 0 THEN {_r('l.total_requests / g.peer_median_requests')} END AS activity_ratio,
    COALESCE(g.peer_properties >= 10 AND l.total_requests > g.peer_p90_requests
      AND (CASE WHEN g.peer_median_requests > 0 THEN {_r('l.total_requests / g.peer_median_requests')} END) >= 3.0, FALSE)
      AS is_unusually_high
  FROM g_lots l JOIN g_groups g USING (peer_borough, peer_land_use, unit_band)
),
g_per_type AS (
  SELECT land_use, building_class, count(*) AS properties, sum(total_requests)::BIGINT AS total_requests,
    {_mean('unique_complaint_types')} AS avg_types_per_property, {_mean('unique_agencies')} AS avg_agencies_per_property
  FROM profile_full GROUP BY ALL
),
g_dist AS (
  SELECT lot_land_use, lot_building_class, count(DISTINCT complaint_type) AS distinct_complaint_types,
    count(DISTINCT agency) AS distinct_agencies FROM matched GROUP BY ALL
),
g_variety AS (
  SELECT t.land_use, t.building_class, properties, total_requests, avg_types_per_property, avg_agencies_per_property,
    distinct_complaint_types, distinct_agencies, properties >= 30 AS enough_properties
  FROM g_per_type t LEFT JOIN g_dist d ON t.land_use = d.lot_land_use AND t.building_class = d.lot_building_class
),
g_per_borough AS (SELECT borough, sum(total_requests)::BIGINT AS requests FROM g_demand GROUP BY borough),
g_borough_resolution AS (
  SELECT borough, count(*) AS months, {_mean('median_hours', 2, 1)} AS avg_monthly_median_hours,
    {_mean('cv_hours', 2, 2)} AS avg_monthly_cv
  FROM g_res_borough WHERE enough_data GROUP BY borough
)"""


def _report(select: str) -> str:
    return _with(GOLD_CTE + "\n" + select)


REPORT_SQL = {
    "top_community_boards": _report(
        """SELECT community_board, borough, sum(total_requests)::BIGINT AS requests FROM g_demand
WHERE community_board IS NOT NULL GROUP BY ALL ORDER BY requests DESC, community_board, borough NULLS LAST LIMIT 10"""
    ),
    "top_complaints_per_borough": _report("SELECT * FROM g_by_complaint WHERE rank_in_borough <= 3"),
    "slowest_resolution": _report(
        """SELECT agency, complaint_type, closed_with_valid_time, median_hours, p90_hours, pct_unresolved FROM g_res_agency
WHERE enough_data ORDER BY median_hours DESC, agency NULLS LAST, complaint_type NULLS LAST LIMIT 10"""
    ),
    "most_inconsistent_resolution": _report(
        """SELECT agency, complaint_type, closed_with_valid_time, avg_hours, stddev_hours, cv_hours FROM g_res_agency
WHERE enough_data AND cv_hours IS NOT NULL ORDER BY cv_hours DESC, agency NULLS LAST, complaint_type NULLS LAST LIMIT 10"""
    ),
    "borough_resolution_summary": _report("SELECT * FROM g_borough_resolution"),
    "repeat_prevalence": _report(
        """SELECT (SELECT count(*) FROM profile_full) AS properties_with_requests,
  (SELECT count(*) FROM g_summary) AS properties_with_repeats,
  CASE WHEN (SELECT count(*) FROM profile_full) > 0 THEN
    """ + _r("(SELECT count(*) FROM g_summary) * 100.0 / (SELECT count(*) FROM profile_full)", 1) + """ END AS repeat_pct"""
    ),
    "top_repeat_properties": _report(
        f"""SELECT bbl, borough, {_land_use_name('land_use')} AS land_use_name, residential_units, repeated_problem_types,
  repeated_requests, top_repeated_type, repeat_share FROM g_summary ORDER BY repeated_requests DESC, bbl LIMIT 10"""
    ),
    "top_repeated_types": _report(
        """SELECT complaint_type, count(*) AS properties FROM repeats GROUP BY 1 ORDER BY properties DESC, complaint_type
LIMIT 10"""
    ),
    "outlier_prevalence": _report(
        """SELECT count(*) FILTER (WHERE is_unusually_high) AS flagged_properties, count(*) AS total_properties,
  CASE WHEN count(*) > 0 THEN """ + _r("count(*) FILTER (WHERE is_unusually_high) * 100.0 / count(*)") + """ END AS pct_flagged
FROM g_peers"""
    ),
    "top_outlier_properties": _report(
        f"""SELECT bbl, peer_borough, {_land_use_name('peer_land_use')} AS land_use_name, unit_band, total_requests,
  peer_median_requests, activity_ratio, peer_percentile FROM g_peers WHERE is_unusually_high
ORDER BY activity_ratio DESC, bbl LIMIT 10"""
    ),
    "outliers_by_land_use": _report(
        f"""SELECT {_land_use_name('peer_land_use')} AS land_use_name, count(*) AS flagged_properties FROM g_peers
WHERE is_unusually_high GROUP BY 1"""
    ),
    "top_variety_types": _report(
        f"""SELECT {_land_use_name('land_use')} AS land_use_name, building_class, properties, avg_types_per_property,
  avg_agencies_per_property, distinct_complaint_types FROM g_variety WHERE enough_properties
ORDER BY avg_types_per_property DESC, land_use NULLS LAST, building_class NULLS LAST LIMIT 15"""
    ),
    "busiest_properties": _report(
        """SELECT bbl, total_requests, unique_complaint_types, unique_agencies, active_months, first_request, last_request,
  avg_resolution_hours, borough, land_use, building_class, residential_units, year_built, unit_band,
  requests_per_res_unit, building_age FROM profile_full ORDER BY total_requests DESC, bbl LIMIT 10"""
    ),
    "top_repeat_pairs": _report("SELECT * FROM repeats ORDER BY request_count DESC, bbl, complaint_type LIMIT 10"),
    "property_risk_watchlist": _report(
        """SELECT s.bbl, s.total_requests, s.repeated_requests, s.top_repeated_type, s.repeat_share, p.activity_ratio,
  p.peer_percentile, p.unit_band FROM g_summary s JOIN g_peers p ON s.bbl = p.bbl WHERE p.is_unusually_high"""
    ),
    "borough_service_scorecard": _report(
        """SELECT b.borough, b.requests, r.avg_monthly_median_hours,
  COALESCE((SELECT count(*) FROM g_summary s WHERE s.borough IS NOT DISTINCT FROM b.borough), 0) AS repeat_properties,
  COALESCE((SELECT count(*) FROM g_peers p WHERE p.is_unusually_high
    AND (CASE WHEN p.peer_borough <> 'UNKNOWN' THEN p.peer_borough END) IS NOT DISTINCT FROM b.borough), 0)
    AS flagged_properties
FROM g_per_borough b LEFT JOIN g_borough_resolution r ON b.borough IS NOT DISTINCT FROM r.borough"""
    ),
}


# ------------------------------------------------------------------ streams (their final state)

LATEST_REVISIONS = f"""WITH r AS (
  SELECT *, NULLIF(TRIM(unique_key, ' '), '') AS key FROM request_revisions
), k AS (SELECT * FROM r WHERE key IS NOT NULL),
latest AS (
  SELECT key, arg_max(revision_id, (exported_at, revision_id)) AS revision_id, max(exported_at) AS exported_at,
    arg_max_null(status, (exported_at, revision_id)) AS status_text,
    arg_max_null(closed_date, (exported_at, revision_id)) AS closed_text,
    count(DISTINCT revision_id) AS revisions
  FROM k GROUP BY key
), cleaned AS (SELECT *, NULLIF(TRIM(status_text, ' '), '') AS status_raw FROM latest)
SELECT key AS unique_key, revision_id, exported_at, {STATUS_CASE} AS status,
  {_parse("NULLIF(TRIM(closed_text, ' '), '')")} AS closed_at, revisions
FROM cleaned"""

def _relifecycle(source: str, as_of: str) -> str:
    """The lifecycle CTE chain over ``source`` against another instant, as CTEs u_lc0 .. u_lifecycle."""
    start = FIELDS_CTE.index("lc0 AS (")
    end = FIELDS_CTE.index("accepted_ids AS (")
    chain = FIELDS_CTE[start:end].rstrip().rstrip(",")
    for name in ("lifecycle", "lc3", "lc2", "lc1", "lc0"):
        chain = chain.replace(f"{name} AS (", f"u_{name} AS (").replace(f"FROM {name}\n", f"FROM u_{name}\n")
    chain = chain.replace("FROM fields\n", f"FROM {source}\n").replace(AS_OF, f"TIMESTAMP '{as_of}'")
    return chain


UPSERT_REQUEST_REVISIONS = _with(
    """,
rev AS (
  SELECT NULLIF(TRIM(unique_key, ' '), '') AS key, revision_id, exported_at, status, closed_date, agency
  FROM request_revisions
),
latest AS (
  SELECT key, arg_max(revision_id, (exported_at, revision_id)) AS r_id,
    arg_max_null(status, (exported_at, revision_id)) AS r_status,
    arg_max_null(closed_date, (exported_at, revision_id)) AS r_closed,
    arg_max_null(agency, (exported_at, revision_id)) AS r_agency
  FROM rev WHERE key IS NOT NULL GROUP BY key
),
merged AS (
  SELECT a.request_id, a.request_id_status, a.fp, a.request_id_raw, a.created_date,
    CASE WHEN l.key IS NOT NULL THEN l.r_status ELSE a.status END AS status,
    CASE WHEN l.key IS NOT NULL THEN l.r_closed ELSE a.closed_date END AS closed_date,
    CASE WHEN l.key IS NOT NULL THEN l.r_agency ELSE a.agency END AS agency,
    l.r_id AS applied_revision_id
  FROM accepted a LEFT JOIN latest l ON a.request_id = l.key
),
"""
    + _relifecycle("merged", "2026-12-31 23:59:59")
    + """
SELECT request_id, status_c AS status, closed_at, NULLIF(UPPER(TRIM(agency, ' ')), '') AS agency, resolution_hours,
  lifecycle_quality_status, applied_revision_id
FROM u_lifecycle"""
)


STREAM_SQL = {
    "upsert_request_revisions": UPSERT_REQUEST_REVISIONS,
    "stream_demand_by_area_month": DEMAND_BY_AREA_MONTH,
    "stream_request_revisions": LATEST_REVISIONS,
}


# ------------------------------------------------------------------ published table counts

_GOLD_COUNT_SOURCES = {
}

_GOLD_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows FROM {cte}" for name, cte in _GOLD_COUNT_SOURCES.items()
)

JOB_SQL = {
    "build_gold": _report(_GOLD_COUNTS),
    "gold_table_counts": _report("SELECT 'requests' AS table_name, count(*) AS rows FROM silver\nUNION ALL\n" + _GOLD_COUNTS),
    "gold_sql_views": _report(_GOLD_COUNTS.replace("AS table_name", "AS view_name")),
    "refresh_all": _report(
        "SELECT 'silver' AS layer, 'requests' AS table_name, count(*) AS rows FROM silver\nUNION ALL\n"
        "SELECT 'quarantine', 'request_fields', count(*) FROM lifecycle "
        "WHERE request_id_status <> 'valid' OR copy_rank > 1\nUNION ALL\n"
        "SELECT 'quarantine', 'request_lifecycle', count(*) FROM accepted_ids WHERE lifecycle_quality_status IN "
        "('missing_created_at', 'invalid_created_at', 'created_at_before_1900', 'future_created_at')\nUNION ALL\n"
        "SELECT 'quarantine', 'lots', count(*) FROM lots_tagged WHERE quality_reason IS NOT NULL\nUNION ALL\n"
        + _GOLD_COUNTS.replace("SELECT '", "SELECT 'gold' AS layer, '")
    ),
}

# ------------------------------------------------------------------ monitoring

_UNUSABLE = "('missing_created_at', 'invalid_created_at', 'created_at_before_1900', 'future_created_at')"


def _place(address: str) -> str:
    return f"NULLIF(TRIM(UPPER(regexp_replace({address}, ' +', ' ', 'g')), ' '), '')"


def _cleaned_fields(source: str) -> str:
    """The request field rules over another source of raw requests, as CTEs h_fields0 .. h_fields."""
    chain = FIELDS_CTE[: FIELDS_CTE.index("lc0 AS (")].strip().rstrip(",")
    chain = chain.replace("FROM service_requests r", f"FROM {source} r").replace(_fingerprint() + " AS fp", "NULL AS fp")
    for name in ("fields0", "fields1", "fields"):
        chain = chain.replace(f"{name} AS (", f"h_{name} AS (").replace(f"FROM {name}\n", f"FROM h_{name}\n")
    return chain


REQUEST_STATE_HISTORY = _with(
    f""", exported AS (SELECT *, NULL AS incident_zip, NULL AS problem_detail, NULLIF(TRIM(status, ' '), '') AS status_raw
  FROM request_reexports QUALIFY row_number() OVER (PARTITION BY TRIM(unique_key, ' '), exported_at ORDER BY revision_id DESC) = 1),
{_cleaned_fields('exported')},
later AS (SELECT request_id, exported_at, {STATUS_CASE} AS status, {_parse("NULLIF(TRIM(closed_date, ' '), '')")} AS closed,
  agency_c, complaint_type, borough_c, community_board_c, bbl_c FROM h_fields),
states AS (SELECT request_id, NULL::TIMESTAMP AS valid_from, status_c AS status, closed_at, agency_c AS agency, complaint_type,
    borough_c AS borough, community_board_c AS community_board, bbl_c AS bbl FROM accepted
  UNION ALL SELECT request_id, exported_at, status, CASE WHEN closed >= TIMESTAMP '1900-01-01' THEN closed END, agency_c, complaint_type,
    borough_c, community_board_c, bbl_c FROM later WHERE request_id IN (SELECT request_id FROM accepted)),
coded AS (SELECT *, concat_ws('|', COALESCE(status, chr(30)), COALESCE(closed_at::VARCHAR, chr(30)), COALESCE(agency, chr(30)),
    COALESCE(complaint_type, chr(30)), COALESCE(borough, chr(30)), COALESCE(community_board, chr(30)), COALESCE(bbl, chr(30))) AS code FROM states),
changed AS (SELECT * FROM coded QUALIFY code IS DISTINCT FROM lag(code) OVER (PARTITION BY request_id ORDER BY valid_from NULLS FIRST))
SELECT request_id, valid_from, lead(valid_from) OVER (PARTITION BY request_id ORDER BY valid_from NULLS FIRST) AS valid_to,
  status, closed_at, agency, complaint_type, borough, community_board, bbl FROM changed"""
)

MONITORING_SQL = {
    "quarantine_reasons_by_month": _with(
        f""", reasons AS (SELECT request_year, request_month,
    CASE WHEN request_id_status <> 'valid' THEN request_id_status || '_request_id' WHEN copy_rank > 1 THEN 'duplicate_request_id'
         WHEN lifecycle_quality_status IN {_UNUSABLE} THEN lifecycle_quality_status END AS quality_reason
  FROM lifecycle)
SELECT quality_reason, request_year, request_month, count(*) AS rows FROM reasons WHERE quality_reason IS NOT NULL GROUP BY ALL"""
    ),
    "unmatched_lot_keys": _with(
        """SELECT bbl, count(*) AS requests FROM silver
WHERE bbl IS NOT NULL AND bbl NOT IN (SELECT lot_bbl FROM lots_tagged WHERE lot_bbl IS NOT NULL) GROUP BY bbl"""
    ),
    "suggest_missing_lot_keys": _with(
        f""", places AS (SELECT {_place('address')} AS place, lot_borough, count(*) AS lots, min(lot_bbl) AS lot_bbl
  FROM lots_tagged WHERE quality_reason IS NULL GROUP BY ALL)
SELECT request_id, COALESCE(lots, 0) AS candidates, CASE WHEN lots = 1 THEN lot_bbl END AS suggested_bbl,
  CASE WHEN {_place('incident_address')} IS NULL THEN 'no_address' WHEN lots IS NULL THEN 'no_lot'
       WHEN lots = 1 THEN 'suggested' ELSE 'ambiguous' END AS outcome
FROM accepted LEFT JOIN places ON {_place('incident_address')} = place AND borough_c = lot_borough WHERE bbl_c IS NULL"""
    ),
    "incidents_from_requests": _with(
        """, spans AS (SELECT bbl, complaint_type, created_at, status, CASE WHEN resolution_hours IS NOT NULL THEN closed_at END AS closed
  FROM matched WHERE complaint_type IS NOT NULL),
reached AS (SELECT *, max(COALESCE(closed, created_at)) OVER (PARTITION BY bbl, complaint_type ORDER BY created_at
  RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS reach FROM spans),
numbered AS (SELECT *, count(DISTINCT CASE WHEN reach IS NULL OR created_at > reach THEN created_at END)
  OVER (PARTITION BY bbl, complaint_type ORDER BY created_at) AS incident FROM reached)
SELECT bbl, complaint_type, min(created_at) AS started_at, max(created_at) AS last_request, max(closed) AS ended_at,
  count(*) AS requests, count(*) FILTER (WHERE status <> 'Closed') AS num_unresolved
FROM numbered GROUP BY bbl, complaint_type, incident"""
    ),
    "request_state_history": REQUEST_STATE_HISTORY,
    "backlog_by_agency_month": _with(
        """, counted AS (SELECT agency, date_trunc('month', created_at) AS opened,
    CASE WHEN resolution_hours IS NOT NULL THEN date_trunc('month', closed_at) END AS resolved
  FROM silver WHERE resolution_hours IS NOT NULL OR status <> 'Closed'),
months AS (SELECT agency, unnest(generate_series(min(opened)::TIMESTAMP, TIMESTAMP '2026-10-01', INTERVAL 1 MONTH)) AS m FROM counted GROUP BY agency)
SELECT m.agency, CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month, count(*) FILTER (WHERE opened = m) AS opened,
  count(*) FILTER (WHERE resolved = m) AS resolved, count(*) FILTER (WHERE opened <= m AND (resolved IS NULL OR resolved > m)) AS open_at_end
FROM months m JOIN counted c ON m.agency IS NOT DISTINCT FROM c.agency GROUP BY m.agency, m.m"""
    ),
    "due_date_results": _with(
        f""", due AS (SELECT *, {_parse('due_date')} AS due_at, status_c IS NOT NULL AND status_c <> 'Closed' AS unresolved FROM accepted),
results AS (SELECT agency_c AS agency, complaint_type, count(*) AS with_due_date,
    count(*) FILTER (WHERE resolution_hours IS NOT NULL AND closed_at <= due_at) AS closed_on_time,
    count(*) FILTER (WHERE resolution_hours IS NOT NULL AND closed_at > due_at) AS closed_late,
    count(*) FILTER (WHERE resolution_hours IS NULL AND unresolved AND due_at < {AS_OF}) AS open_overdue,
    count(*) FILTER (WHERE resolution_hours IS NULL AND unresolved AND due_at >= {AS_OF}) AS open_not_due,
    count(*) FILTER (WHERE resolution_hours IS NULL AND NOT unresolved) AS unknown
  FROM due WHERE due_at >= TIMESTAMP '1900-01-01 00:00:00' GROUP BY ALL)
SELECT *, CASE WHEN closed_on_time + closed_late > 0
  THEN (20000 * closed_late + closed_on_time + closed_late) // (2 * (closed_on_time + closed_late)) / 100.0 END AS pct_late FROM results"""
    ),
}


REFERENCE_SQL = {
    **MONITORING_SQL,
    **RULE_SQL,
    **JOB_SQL,
    **STREAM_SQL,
    **PROFILE_SQL,
    **REPORT_SQL,
    "quarantine_request_ids": QUARANTINE_REQUEST_IDS,
    "dedupe_requests": DEDUPE_REQUESTS,
    "requests_per_borough": REQUESTS_PER_BOROUGH,
    "match_coverage": MATCH_COVERAGE,
}


def reference_sql() -> dict[str, str]:
    return dict(REFERENCE_SQL)
