"""DuckDB reference queries for the geography jobs."""

from lotwise.plans.sql_terms import (
    ACCOUNTS,
    ACCOUNTS_IN_AREAS,
    AREAS,
    MAX_PREDICTIONS,
    OUTLINED_PARCELS,
    PADDED_EXTENT,
    bounds,
    containment,
    json_or_null,
    number,
    with_coordinates,
    trim_whitespace,
)

REPROJECT_POINTS = f"SELECT objectid, parcel_number, x, y, lng, lat FROM {with_coordinates('property_roll')}"

ZIP_EXTENTS = f"""
SELECT zip_code, count(*) AS property_count, {PADDED_EXTENT}
FROM {with_coordinates(ACCOUNTS)} WHERE zip_code <> '' GROUP BY zip_code
"""

_NAMED_BOUNDARIES = f"""(
    SELECT boundary_id, first(text ORDER BY preference NULLS LAST, written) AS area_name
    FROM (
        SELECT boundary_id, {trim_whitespace("(a.value ->> '$')")} AS text, a.id AS written,
            list_position(CASE kind
                WHEN 'neighborhood' THEN ['MAPNAME', 'NAME', 'name']
                WHEN 'census' THEN ['NAMELSAD10', 'NAME10', 'TRACTCE10', 'GEOID10']
                WHEN 'zipcode' THEN ['code', 'CODE', 'ZIP_CODE', 'ZIPCODE']
            END, a.key) AS preference
        FROM boundaries, json_each({json_or_null("attributes")}) a
        WHERE a.type NOT IN ('OBJECT', 'ARRAY') AND text <> ''
    )
    GROUP BY boundary_id HAVING area_name <> 'Unknown'
)"""

BOUNDARY_NAMES = rf"""
WITH menu AS (
    SELECT kind, area_name, count(*) AS feature_count, min(boundary_id) AS boundary_id,
        try_cast(regexp_extract(area_name, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AS DOUBLE) AS leading_number
    FROM {_NAMED_BOUNDARIES} JOIN boundaries USING (boundary_id) GROUP BY kind, area_name
)
SELECT kind, area_name,
    row_number() OVER (PARTITION BY kind ORDER BY leading_number NULLS LAST, lower(area_name), area_name) AS seq,
    feature_count, boundary_id, {bounds("outline")}
FROM menu JOIN {AREAS} USING (kind, boundary_id)
"""

ASSIGN_PROPERTY_AREAS = f"""
SELECT property_id, boundary_id, kind FROM {ACCOUNTS_IN_AREAS} JOIN boundaries USING (boundary_id)
"""

ZIP_MISMATCHES = f"""
SELECT property_id, location, zip_code, min(area_name) AS area_zip
FROM ({ASSIGN_PROPERTY_AREAS}) JOIN {_NAMED_BOUNDARIES} USING (boundary_id) JOIN {ACCOUNTS} USING (property_id)
WHERE kind = 'zipcode'
GROUP BY property_id, location, zip_code HAVING count(*) FILTER (area_name = zip_code) = 0
"""

AREA_VALUE_SUMMARY = f"""
SELECT boundary_id, kind, count(property_id) AS property_count,
    sum(value) FILTER (value > 0) AS total_value, median(value) FILTER (value > 0) AS median_value,
    count(predicted) AS estimated_count, avg(predicted) AS mean_predicted
FROM boundaries
LEFT JOIN {ACCOUNTS_IN_AREAS} USING (boundary_id)
LEFT JOIN (SELECT property_id, {number("market_value")} AS value FROM {ACCOUNTS}) USING (property_id)
LEFT JOIN {MAX_PREDICTIONS} USING (property_id)
GROUP BY ALL
"""

LOCATE_MAP_TAPS = f"""
WITH taps AS (SELECT DISTINCT * FROM map_requests WHERE kind = 'tap'), lots AS {OUTLINED_PARCELS}
SELECT request_id, objectid, brt_id, address
FROM {containment("taps", "request_id", "lots", "objectid")} JOIN lots USING (objectid)
"""

LINK_ACCOUNTS_TO_PARCELS = f"""
WITH accounts AS (SELECT property_id, lng, lat FROM {with_coordinates(ACCOUNTS)}), lots AS {OUTLINED_PARCELS},
unnamed AS (FROM accounts ANTI JOIN lots ON brt_id = property_id),
links AS (
    SELECT brt_id AS property_id, objectid, 'id' AS method FROM lots
    UNION ALL SELECT property_id, objectid, 'point' FROM {containment("unnamed", "property_id", "lots", "objectid")}
)
SELECT property_id, coalesce(method, 'none') AS linked_by, min(objectid) AS parcel_objectid,
    count(objectid) AS parcel_count
FROM accounts LEFT JOIN links USING (property_id) GROUP BY ALL
"""

GROUP_PARCEL_BLOCKS = f"""
WITH RECURSIVE lots AS {OUTLINED_PARCELS},
corners AS (SELECT objectid, unnest(flatten(flatten(outline))) AS corner FROM lots),
touching AS (SELECT DISTINCT a.objectid, b.objectid AS other FROM corners a JOIN corners b USING (corner)),
reached AS (
    FROM touching
    UNION SELECT reached.objectid, touching.other FROM reached JOIN touching ON touching.objectid = reached.other
)
SELECT objectid, block_id, count(*) OVER block AS parcel_count, avg(predicted) OVER block AS block_value
FROM (SELECT objectid, min(other) AS block_id FROM reached GROUP BY objectid)
JOIN lots USING (objectid) LEFT JOIN {MAX_PREDICTIONS} ON property_id = brt_id
WINDOW block AS (PARTITION BY block_id)
"""
