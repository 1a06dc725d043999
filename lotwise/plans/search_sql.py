"""DuckDB reference queries for the search jobs."""

from lotwise.plans.sql_terms import (
    ACCOUNTS,
    ACCOUNTS_IN_AREAS,
    MAX_PREDICTIONS,
    LATEST_ASSESSMENTS,
    OUTLINED_PARCELS,
    PADDED_EXTENT,
    containment,
    json_or_null,
    leading_integer,
    number,
    with_coordinates,
    words,
)

_SEARCHES = "(SELECT DISTINCT * FROM address_searches)"
_DIRECTIONALS = "('N', 'S', 'E', 'W', 'NE', 'NW', 'SE', 'SW')"


def _with_address_keys(relation: str, address: str) -> str:
    return f"""(
        WITH split AS (SELECT *, {words(address)} AS tokens FROM {relation}),
        numbered AS (SELECT *, if(regexp_matches(tokens[1], '^[0-9]'), tokens[1], '') AS house_number FROM split),
        rest AS (SELECT *, if(house_number <> '', tokens[2:], tokens) AS others FROM numbered),
        street AS (SELECT *, if(len(others) > 1, others[:-2], others) AS parts FROM rest),
        named AS (SELECT *, [p FOR p IN parts IF upper(p) NOT IN {_DIRECTIONALS}] AS names FROM street)
        SELECT *, coalesce(upper(array_to_string(if(len(names) > 0, names, parts), ' ')), '') AS street_name FROM named
    )"""


def _with_first_match(relation: str, address: str, partition_key: str) -> str:
    return f"""(
        FROM (
            SELECT q.*, hit,
                row_number() OVER (PARTITION BY {partition_key} ORDER BY parcel_number NULLS LAST, objectid) AS hit_no
            FROM {_with_address_keys(relation, address)} q
            LEFT JOIN (
                SELECT DISTINCT objectid, parcel_number, house_number, location, zip_code, owner_1, market_value
                FROM property_roll
            ) hit ON hit.house_number = nullif(q.house_number, '') AND contains(location, nullif(street_name, ''))
        )
        WHERE hit_no <= 5
        WINDOW same_zip_first AS (PARTITION BY {partition_key} ORDER BY if(hit.zip_code = nullif(zip_code, ''), 0, 1), hit_no)
        QUALIFY row_number() OVER same_zip_first = 1
    )"""


def _items(app: str, json_path: str) -> str:
    return f"""(
        SELECT search_id, generate_subscripts(items, 1) AS place, unnest(items) AS item
        FROM (SELECT *, json_extract({json_or_null("response")}, '{json_path}[*]') AS items FROM {_SEARCHES})
        WHERE app = '{app}'
    )"""


def _normalised(text: str) -> str:
    return f"upper(array_to_string({words(text)}, ' '))"


ADDRESS_KEYS = f"SELECT search_id, house_number, street_name FROM {_with_address_keys(_SEARCHES, 'address_text')}"

MATCH_ADDRESSES = f"""
SELECT search_id, hit.objectid AS objectid, coalesce(hit.parcel_number, '') AS parcel_number,
    coalesce(hit.owner_1, '') AS owner_1, coalesce(hit.location, address_text, '') AS location,
    coalesce(nullif(hit.zip_code, ''), zip_code, '') AS zip_code, {leading_integer("hit.market_value")} AS market_value
FROM {_with_first_match(_SEARCHES, "address_text", "search_id")}
"""

# DuckDB's edit distance counts bytes, so map each pair's characters to single-byte codes first.
SUGGEST_ADDRESSES = f"""
WITH typed AS (SELECT search_id, {_normalised("address_text")} AS asked FROM {_SEARCHES} WHERE asked <> ''),
known AS (
    SELECT {_normalised("location")} AS location, count(DISTINCT nullif(parcel_number, '')) AS account_count
    FROM property_roll GROUP BY 1
),
pairs AS (
    SELECT *, list_distinct(string_split(asked || location, '')) AS alphabet
    FROM typed JOIN known ON split_part(asked, ' ', 1) = split_part(location, ' ', 1)
),
coded AS (
    SELECT *, [
        array_to_string([chr(list_position(alphabet, c)) FOR c IN string_split(t, '')], '') FOR t IN [asked, location]
    ] AS codes
    FROM pairs
)
SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY distance, location) AS seq,
    location, distance, account_count
FROM (SELECT *, levenshtein(codes[1], codes[2])::INT AS distance FROM coded)
WHERE distance <= 2
QUALIFY seq <= 8
"""

_CANDIDATES = f"""(
    SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY place) AS seq,
        coalesce(
            nullif(item ->> '$.attributes.StAddr', ''), nullif(split_part(item ->> 'address', ',', 1), ''),
            item ->> 'address', ''
        ) AS street,
        coalesce(item ->> '$.attributes.Postal', '') AS zip_code,
        (item ->> '$.location.x')::DOUBLE AS lng, (item ->> '$.location.y')::DOUBLE AS lat
    FROM {_items("reviewer", "$.candidates")}
    WHERE place <= 8 AND (item ->> 'score')::DOUBLE >= 50 AND json_type(item -> 'location') = 'OBJECT'
)"""

RANK_GEOCODE_CANDIDATES = f"""
SELECT search_id, seq, street, zip_code, lng, lat,
    coalesce(hit.parcel_number, '') AS parcel_number, {leading_integer("hit.market_value")} AS market_value
FROM {_with_first_match(_CANDIDATES, "if(seq <= 3, street, '')", "search_id, seq")}
"""

_LOCATED_MATCHES = f"""(
    SELECT *, (item ->> '$.coordinates.x')::DOUBLE AS lng, (item ->> '$.coordinates.y')::DOUBLE AS lat
    FROM {_items("owner", "$.result.addressMatches")} WHERE lng IS NOT NULL AND lat IS NOT NULL
)"""

FLATTEN_ADDRESS_MATCHES = f"""
SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY place) AS seq,
    item ->> 'matchedAddress' AS matched_address,
    coalesce(nullif(split_part(matched_address, ',', 1), ''), matched_address) AS street,
    coalesce(item ->> '$.addressComponents.zip', '') AS zip_code, lng, lat
FROM {_LOCATED_MATCHES} WHERE place <= 8
"""

OWNER_ADDRESS_LOOKUP = f"""
WITH points AS (FROM {_LOCATED_MATCHES} WHERE place = 1),
found AS (
    SELECT search_id, first(nullif(brt_id, '') ORDER BY objectid) AS property_id
    FROM {containment("points", "search_id", OUTLINED_PARCELS, "objectid")} JOIN parcels USING (objectid)
    GROUP BY search_id
)
SELECT search_id,
    CASE WHEN lng IS NULL THEN 'no_match' WHEN found.search_id IS NULL THEN 'no_parcel' ELSE 'found' END AS status,
    property_id, predicted AS predicted_value, value AS market_value
FROM {_SEARCHES} LEFT JOIN points USING (search_id) LEFT JOIN found USING (search_id)
LEFT JOIN {MAX_PREDICTIONS} USING (property_id) LEFT JOIN {LATEST_ASSESSMENTS} USING (property_id)
WHERE app = 'owner'
"""

_MATCHES = f"""(
    SELECT filter_id, a.*
    FROM saved_filters f
    JOIN (
        SELECT property_id, location, lng, lat, {number("market_value")} AS value,
            coalesce({leading_integer("market_value")}, 0) AS whole_value
        FROM {with_coordinates(ACCOUNTS)}
    ) a ON contains(lower(coalesce(location, '')), lower(coalesce(address_text, '')))
    LEFT JOIN {ACCOUNTS_IN_AREAS} inside ON inside.property_id = a.property_id AND inside.boundary_id = f.boundary_id
    WHERE f.boundary_id IS NOT DISTINCT FROM inside.boundary_id
        AND (min_value IS NULL OR value >= min_value) AND (max_value IS NULL OR value <= max_value)
)"""

FILTER_PROPERTIES = f"""
SELECT filter_id, row_number() OVER (PARTITION BY filter_id ORDER BY property_id) AS seq,
    property_id, location, value AS market_value
FROM {_MATCHES} QUALIFY seq <= 100
"""

SELECTION_STATS = f"""
SELECT filter_id, count(property_id) AS property_count,
    coalesce(floor(avg(whole_value) + 0.5), 0)::BIGINT AS avg_value, {PADDED_EXTENT}
FROM saved_filters LEFT JOIN {_MATCHES} USING (filter_id)
GROUP BY filter_id
"""
