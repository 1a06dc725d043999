"""Reusable DuckDB SQL fragments for the ``*_sql`` modules.

Those modules define the expected output of each job, favouring readability over performance. They
share no logic with the Spark code, so the tests can use them as an independent reference implementation.
"""

from __future__ import annotations

SPACE = r"[ \t\r\n]"
_NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_DATE = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3])(:[0-5]\d)?)?)?"
_CSV_FIELD = r'(?:"(?:[^"]|"")*"?|[^",\r\n][^,\r\n]*)?'
_CSV_LINE = f"{_CSV_FIELD}(?:,{_CSV_FIELD})*"


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing whitespace."""
    return f"trim({text}, ' ' || chr(9) || chr(13) || chr(10))"


def finite_or_null(value: str) -> str:
    """Return the double if its magnitude is below 1e15, otherwise null."""
    return f"(CASE WHEN abs({value}) < 1e15 THEN {value} END)"


def number(text: str) -> str:
    """Parse a string as a double, returning null if invalid."""
    return finite_or_null(
        f"try_cast(regexp_extract({text}, '^{SPACE}*({_NUMBER}){SPACE}*$', 1) AS DOUBLE)"
    )


def leading_integer(text: str) -> str:
    """Parse the leading integer of a string, returning null if there is none."""
    return (
        finite_or_null(
            f"try_cast(regexp_extract({text}, '^{SPACE}*([+-]?[0-9]+)', 1) AS DOUBLE)"
        )
        + "::BIGINT"
    )


def parse_utc_timestamp(text: str) -> str:
    """Parse a string as a UTC timestamp, returning null if invalid."""
    text = trim_whitespace(text)
    local_timestamp = (
        f"try_cast(regexp_extract({text}, '^.{{10}}(.[0-9:.]+)?') AS TIMESTAMP)"
    )
    offset = f"regexp_extract({text}, ':[0-9.]+([+-])(..):?(.*)', ['sign', 'hours', 'minutes'])"
    offset_minutes = (
        f"('0' || {offset}.hours)::INT * 60 + ('0' || {offset}.minutes)::INT"
    )
    return f"""(
        CASE WHEN regexp_full_match({text}, '{_DATE}') AND {text} NOT LIKE '0000%'
        THEN {local_timestamp} - to_minutes(({offset_minutes}) * if({offset}.sign = '-', -1, 1)) END
    )"""


def words(text: str) -> str:
    """Split a string into a list of whitespace-delimited tokens."""
    return rf"regexp_extract_all(coalesce({text}, ''), '[^ \t\r\n]+')"


def bin_start(value: str) -> str:
    """Return the lower bound of the value's $50,000 bin."""
    return f"(floor({value} / 50000) * 50000 + 0.0)"


def _valid_outline_or_null(polygons: str) -> str:
    return f"""list_filter([{polygons}], lambda polygons: len(polygons) > 0 AND list_bool_and([
        len(rings) > 0 AND list_bool_and([
            len(ring) >= 4 AND ring[1] = ring[-1]
            AND list_bool_and([len(v) = 2 AND abs(v[1]) <= 180 AND abs(v[2]) <= 85 FOR v IN ring])
            FOR ring IN rings
        ]) FOR rings IN polygons
    ]))[1]"""


def wkt_outline(text: str) -> str:
    """Parse WKT into nested lists of polygons, rings and ``[x, y]`` vertices, returning null if invalid."""
    with_vertex_pairs = f"regexp_replace({trim_whitespace(text)}, '({_NUMBER}){SPACE}+({_NUMBER})', '(\\1,\\2)', 'g')"
    nested_lists = f"translate({with_vertex_pairs}, '()', '[]')"
    return _valid_outline_or_null(f"""try_cast(CASE
            WHEN {trim_whitespace(text)} LIKE 'POLYGON%' THEN '[' || substr({nested_lists}, 8) || ']'
            WHEN {trim_whitespace(text)} LIKE 'MULTIPOLYGON%' THEN substr({nested_lists}, 13)
        END AS DOUBLE[][][][])""")


def json_or_null(text: str) -> str:
    """Parse a string as JSON, returning null if invalid."""
    return f"(CASE WHEN json_valid({text}) THEN {text} END)::JSON"


def geojson_outline(geometry: str) -> str:
    """Parse a GeoJSON geometry into the same structure as ``wkt_outline``."""
    return _valid_outline_or_null(f"""CASE {geometry} ->> 'type'
            WHEN 'Polygon' THEN [try_cast({geometry} -> 'coordinates' AS DOUBLE[][][])]
            WHEN 'MultiPolygon' THEN try_cast({geometry} -> 'coordinates' AS DOUBLE[][][][])
        END""")


def vertex_count(outline: str) -> str:
    """Count the vertices in an outline."""
    return f"len(flatten(flatten({outline})))"


def bounds(outline: str) -> str:
    """Return an outline's bounding box as west, south, east and north columns."""
    sides = {
        "west": ("min", 1),
        "south": ("min", 2),
        "east": ("max", 1),
        "north": ("max", 2),
    }
    return ", ".join(
        f"list_{agg_func}([v[{axis}] FOR v IN flatten(flatten({outline}))]) AS {side}"
        for side, (agg_func, axis) in sides.items()
    )


def containment(points: str, point_key: str, outlines: str, outline_key: str) -> str:
    """Return the key pairs from a point-in-polygon join of (``lng``, ``lat``) to ``outline``, using ray casting."""
    return f"""(
        WITH polygons AS (
            SELECT {outline_key}, generate_subscripts(outline, 1) AS polygon, unnest(outline) AS rings FROM {outlines}
        ),
        rings AS (SELECT {outline_key}, polygon, unnest(rings) AS ring FROM polygons),
        ends AS (SELECT {outline_key}, polygon, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM rings),
        edges AS (
            SELECT {outline_key}, polygon, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2 FROM ends
            UNION ALL SELECT {outline_key}, polygon, b[1], b[2], a[1], a[2] FROM ends
        )
        SELECT DISTINCT p.{point_key}, e.{outline_key}
        FROM {points} p JOIN (FROM edges WHERE y1 < y2) e ON y1 <= lat AND lat < y2
        WHERE lng < x1 + (lat - y1) * (x2 - x1) / (y2 - y1)
        GROUP BY p.{point_key}, e.{outline_key}, polygon
        HAVING count(*) % 2 = 1
    )"""


def covering_tiles(outlines: str, key: str) -> str:
    """Return the key, z, x and y of every tile that intersects the bounding box of an ``outline``."""

    def lng_to_tile_x(lng: str) -> str:
        return f"floor(({lng} + 180) / 360 * 2 ** z)::BIGINT"

    def lat_to_tile_y(lat: str) -> str:
        return f"floor((1 - asinh(tan(radians({lat}))) / pi()) / 2 * 2 ** z)::BIGINT"

    return f"""(
        SELECT {key}, z::INT AS z, x, unnest(generate_series({lat_to_tile_y("north")}, {lat_to_tile_y("south")})) AS y
        FROM (
            SELECT *, unnest(generate_series({lng_to_tile_x("west")}, {lng_to_tile_x("east")})) AS x
            FROM (SELECT {key}, {bounds("outline")}, unnest(generate_series(12, 18)) AS z FROM {outlines})
        )
    )"""


def field(name: str) -> str:
    """Extract a field from a ``CSV_LINES`` row by header name."""
    return f"list_reverse(fields)[list_position(list_reverse(header), '{name}')]"


def attribute(name: str) -> str:
    """Extract a named attribute from a ``FEATURES`` row as a string."""
    return f"(feature -> 'properties' ->> [k FOR k IN json_keys(feature -> 'properties') IF lower(k) = '{name}'][-1])"


def typed(relation: str) -> str:
    """Add parsed ``value``, ``assessed_at`` and ``tax_year`` columns to assessment rows."""
    return f"""(
        SELECT *, year(assessed_at) AS tax_year
        FROM (SELECT *, {number("market_value")} AS value, {parse_utc_timestamp("assessment_date")} AS assessed_at FROM {relation})
    )"""


def yearly_assessments(relation: str) -> str:
    """Select the latest valid ``assessed_value`` for each account and tax year."""
    return f"""(
        SELECT tax_year, property_id, value AS assessed_value
        FROM {typed(relation)}
        WHERE property_id <> '' AND value > 0 AND tax_year IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY property_id, tax_year ORDER BY assessed_at DESC, value DESC) = 1
    )"""


ACCOUNTS = """(
    SELECT parcel_number AS property_id, * FROM property_roll WHERE parcel_number <> ''
    QUALIFY row_number() OVER (PARTITION BY parcel_number ORDER BY objectid DESC) = 1
)"""

HOMES = f"""(
    SELECT *, coalesce(price > 5000 AND price < 2000000 AND left(sale_date, 4) >= '2010', false) AS is_sale
    FROM (SELECT *, {number("total_livable_area")} AS area, {number("sale_price")} AS price FROM property_roll)
    WHERE category_code IN ('1', '2', '3') AND area > 100
)"""
SALES = f"(FROM {HOMES} WHERE is_sale)"

TYPED_ASSESSMENTS = typed("assessments")
YEARLY_ASSESSMENTS = yearly_assessments("assessments")

LATEST_ASSESSMENTS = f"""(
    SELECT property_id, market_value, market_value_date, {number("market_value")} AS value
    FROM assessments WHERE property_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY property_id
        ORDER BY market_value_date DESC NULLS LAST, value DESC NULLS LAST, market_value DESC NULLS LAST
    ) = 1
)"""

OBSERVATIONS = f"""(
    FROM (
        SELECT property_id, year(coalesce({parse_utc_timestamp("market_value_date")}, assessed_at)) AS year, value AS market_value
        FROM {TYPED_ASSESSMENTS}
    )
    WHERE property_id <> '' AND year IS NOT NULL AND market_value > 0
)"""

ESTIMATES = (
    f"(SELECT *, {finite_or_null('predicted_value')} AS predicted FROM value_estimates)"
)
MAX_PREDICTIONS = f"(SELECT property_id, max(predicted) AS predicted FROM {ESTIMATES} WHERE property_id <> '' GROUP BY ALL)"

PARCELS = f"(SELECT *, {wkt_outline('geog')} AS outline FROM parcels)"
OUTLINED_PARCELS = (
    f"(SELECT DISTINCT ON (objectid) * FROM {PARCELS} WHERE outline IS NOT NULL)"
)
AREAS = f"""(
    SELECT *, {geojson_outline("geometry")} AS outline
    FROM (SELECT *, {json_or_null("geojson")} AS geometry FROM boundaries)
)"""
MAP_PAIRS = f"""(
    SELECT property_id, predicted AS predicted_value, predicted_at, market_value, outline
    FROM {ESTIMATES} e JOIN {LATEST_ASSESSMENTS} l USING (property_id) JOIN {PARCELS} p ON p.brt_id = e.property_id
)"""

# One row per record in each CSV file. The header has record number 0.
CSV_LINES = f"""(
    SELECT *, len(fields) = len(header) AND NOT regexp_full_match(written[-1], '"(?:[^"]|"")*') AS sound
    FROM (
        SELECT *, first([lower(f) FOR f IN fields]) OVER (PARTITION BY file_id ORDER BY record_no) AS header
        FROM (
            SELECT *, regexp_extract_all(',' || line, ',({_CSV_FIELD})', 1) AS written,
                [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f) FOR f IN written] AS fields
            FROM (
                SELECT file_id, dataset, landed_at,
                    generate_subscripts(lines, 1) - 1 AS record_no, unnest(lines) AS line
                FROM (
                    SELECT *, [l FOR l IN regexp_extract_all(body, '{_CSV_LINE}') IF l <> ''] AS lines
                    FROM raw_files WHERE dataset IN ('properties', 'assessments')
                )
            )
        )
    )
)"""
VALID_RECORDS = f"(FROM {CSV_LINES} WHERE record_no > 0 AND sound)"
DELIVERED_ASSESSMENTS = f"""(
    SELECT file_id, record_no, {field("parcel_number")} AS property_id, {field("market_value")} AS market_value,
        {field("market_value_date")} AS market_value_date, {field("assessment_date")} AS assessment_date
    FROM {VALID_RECORDS} WHERE dataset = 'assessments'
)"""

FEATURES = f"""(
    SELECT file_id, landed_at, generate_subscripts(features, 1) AS feature_no, unnest(features) AS feature
    FROM (SELECT *, json_extract({json_or_null("body")}, '$.features[*]') AS features FROM raw_files)
    WHERE dataset = 'parcels'
)"""
DELIVERED_PARCELS = f"""(
    SELECT *, {attribute("parcel_id")} AS parcel_id, {geojson_outline("(feature -> 'geometry')")} AS outline
    FROM {FEATURES}
    WHERE parcel_id <> ''
)"""


def with_coordinates(relation: str) -> str:
    """Parse ``shape`` into ``x`` and ``y`` in feet, and reproject to ``lng`` and ``lat`` by Snyder's iteration."""
    point_pattern = f"(?s)^{SPACE}*(?:.*;)? *POINT *\\( *([^ ]+) +([^ ]+) *\\){SPACE}*$"
    x, y = (
        number(f"regexp_extract(shape, '{point_pattern}', {group})") for group in (1, 2)
    )
    e = "sqrt(2 / 298.257222101::DOUBLE - 1 / 298.257222101::DOUBLE ** 2)"
    lat_1 = "radians(40 + 58 / 60)"
    lat_2 = "radians(39 + 56 / 60)"
    lat_0 = "radians(39 + 20 / 60)"

    def eccentricity_factor(lat: str) -> str:
        return f"((1 - {e} * sin({lat})) / (1 + {e} * sin({lat}))) ** ({e} / 2)"

    def m(lat: str) -> str:
        return f"(cos({lat}) / sqrt(1 - ({e} * sin({lat})) ** 2))"

    def t(lat: str) -> str:
        return f"(tan(pi() / 4 - {lat} / 2) / {eccentricity_factor(lat)})"

    return f"""(
        WITH cone AS (
            SELECT ln({m(lat_1)} / {m(lat_2)}) / ln({t(lat_1)} / {t(lat_2)}) AS n,
                6378137 * {m(lat_1)} / (n * {t(lat_1)} ** n) AS af, af * {t(lat_0)} ** n AS rho0
        ),
        feet AS (SELECT *, {x} + 0 * {y} AS x, {y} + 0 * {x} AS y FROM {relation}),
        polar AS (
            SELECT *, x * 1200 / 3937 - 600000 AS dx, rho0 - y * 1200 / 3937 AS dy,
                (sqrt(dx * dx + dy * dy) / af) ** (1 / n) AS t
            FROM feet, cone
        )
        SELECT *, degrees(atan2(dx, dy) / n) - 77.75 AS lng,
            list_reduce(range(9)::DOUBLE[], lambda phi, step: pi() / 2 - 2 * atan(t * {eccentricity_factor("phi")})) AS angle,
            degrees(angle) AS lat
        FROM polar
    )"""


ACCOUNTS_IN_AREAS = containment(
    with_coordinates(ACCOUNTS), "property_id", AREAS, "boundary_id"
)
PADDED_EXTENT = """
    min(lng) - 0.15 * (max(lng) - min(lng)) AS west, min(lat) - 0.15 * (max(lat) - min(lat)) AS south,
    max(lng) + 0.15 * (max(lng) - min(lng)) AS east, max(lat) + 0.15 * (max(lat) - min(lat)) AS north
"""
