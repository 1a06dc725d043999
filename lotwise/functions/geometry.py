"""Point and polygon geometries as nested columns, with WKT and GeoJSON conversions.

An *outline* is ``struct<type, polygons>``. ``type`` is ``Polygon`` or ``MultiPolygon``, and ``polygons`` is nested
as polygon, ring, ``struct<x, y>``, where x is longitude. A polygon's first ring is its shell and the rest are
holes. Every ring is closed and has at least four vertices; it may have either winding order and may self-intersect.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotwise.functions.columns import ColumnOrName, as_column, let, record
from lotwise.functions.parsing import (
    NUMBER,
    finite,
    parse_json_object,
    full_match_pattern,
)
from lotwise.functions.projection import square_feet_per_square_degree
from lotwise.functions.text import WHITESPACE_PATTERN, or_null

MAX_LNG, MAX_LAT = 180, 85
GEOJSON_TYPES = (
    "Polygon",
    "MultiPolygon",
    "Point",
    "MultiPoint",
    "LineString",
    "MultiLineString",
)
# Keep coordinates as a JSON string because their nesting depth depends on the geometry type.
GEOJSON_GEOMETRY = "struct<type:string,coordinates:string,geometries:array<struct<type:string,coordinates:string>>>"


def _wkt_list_pattern(item_pattern: str) -> str:
    # Possessive quantifiers keep the regex engine from recursing once per vertex.
    return rf"\({WHITESPACE_PATTERN}*+{item_pattern}(?:{WHITESPACE_PATTERN}*+,{WHITESPACE_PATTERN}*+{item_pattern})*+{WHITESPACE_PATTERN}*+\)"


_POLYGON = _wkt_list_pattern(
    _wkt_list_pattern(f"{NUMBER}{WHITESPACE_PATTERN}++{NUMBER}")
)
_WKT_POLYGONAL = full_match_pattern(
    f"POLYGON{WHITESPACE_PATTERN}*+{_POLYGON}|MULTIPOLYGON{WHITESPACE_PATTERN}*+{_wkt_list_pattern(_POLYGON)}"
)
_WKT_POINT = full_match_pattern(rf"(?s:.*;)? *+POINT *+\( *+({NUMBER} ++{NUMBER}) *+\)")
EMPTY_POINT_PATTERN = full_match_pattern(r"(?s:.*;)? *+(?:POINT EMPTY)?")


def point_from_wkt(text: ColumnOrName) -> Column:
    """Parse ``POINT(x y)``, with an optional prefix such as ``SRID=2272;``, into ``struct<x, y>``; null if invalid."""

    def validate_point(point: Column) -> Column:
        return F.when(
            finite(point["x"]).isNotNull() & finite(point["y"]).isNotNull(), point
        )

    pair = or_null(F.regexp_extract(text, _WKT_POINT, 1))
    return let(let(pair, _parse_vertex), validate_point)


def point_to_wkt(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Format coordinates as ``POINT(x y)``; null if either coordinate is null."""
    x = as_column(x).cast("string")
    y = as_column(y).cast("string")
    return F.concat(F.lit("POINT("), x, F.lit(" "), y, F.lit(")"))


def _parse_vertex(pair: Column) -> Column:
    x, y = (
        F.substring_index(F.trim(pair), " ", index).try_cast("double")
        for index in (1, -1)
    )
    return record(x=x, y=y)


def _is_valid_ring(ring: Column) -> Column:
    def is_in_bounds(values: Column, limit: int) -> Column:
        return (F.array_min(values) >= -limit) & (F.array_max(values) <= limit)

    is_closed = F.element_at(ring, 1) == F.element_at(ring, -1)
    return (
        (F.size(ring) >= 4)
        & is_closed
        & is_in_bounds(ring["x"], MAX_LNG)
        & is_in_bounds(ring["y"], MAX_LAT)
    )


def outline_from_wkt(text: ColumnOrName) -> Column:
    """The outline that a two-dimensional WKT ``POLYGON`` or ``MULTIPOLYGON`` describes, else null."""
    text = as_column(text)

    def parse_rings(polygon: Column) -> Column:
        ring_texts = F.filter(
            F.split(polygon, r"\)"), lambda fragment: fragment.contains("(")
        )
        return F.transform(
            ring_texts,
            lambda ring: F.transform(
                F.split(F.substring_index(ring, "(", -1), ","), _parse_vertex
            ),
        )

    def build_outline_if_valid(polygons: Column) -> Column:
        geometry_type = F.when(is_multi, "MultiPolygon").when(~is_multi, "Polygon")
        return F.when(
            F.forall(F.flatten(polygons), _is_valid_ring),
            record(type=geometry_type, polygons=polygons),
        )

    # Once the regex has validated the text, simple splits parse it much more cheaply than further regex matching.
    is_multi = F.substring_index(text, "(", 1).contains("MULTI")
    normalized_wkt = reduce(
        lambda acc, char: F.replace(acc, F.lit(char), F.lit(" ")), "\t\r\n", text
    )
    polygons = F.when(is_multi, F.split(normalized_wkt, r"\) *\) *,")).otherwise(
        F.array(normalized_wkt)
    )
    return F.when(
        text.rlike(_WKT_POLYGONAL),
        let(F.transform(polygons, parse_rings), build_outline_if_valid),
    )


def geojson_to_wkt(geometry: Column) -> Column:
    """Convert a parsed ``GEOJSON_GEOMETRY`` of any type to WKT without validating or changing its coordinates."""

    def parenthesize(text: Column) -> Column:
        return F.concat(F.lit("("), text, F.lit(")"))

    def member_to_wkt(member: Column) -> Column:
        wkt_keywords = F.create_map(
            *(
                F.lit(name)
                for geometry_type in GEOJSON_TYPES
                for name in (geometry_type, geometry_type.upper())
            )
        )
        spaced_coords = F.regexp_replace(member["coordinates"], r"(?<=[0-9]),", " ")
        unwrapped_coords = F.regexp_replace(
            spaced_coords, r"(?!\A)\[([^\[\]]++)\]", "$1"
        )
        body = F.replace(
            F.replace(unwrapped_coords, F.lit("["), F.lit("(")), F.lit("]"), F.lit(")")
        )
        has_z = member["coordinates"].rlike(r"\A\[++[^,\]]++,[^,\]]++,")
        separator = F.when(has_z, " Z ").otherwise(" ")
        return F.concat(
            F.try_element_at(wkt_keywords, member["type"]),
            separator,
            F.coalesce(body, F.lit("()")),
        )

    members = parenthesize(
        F.concat_ws(",", F.transform(geometry["geometries"], member_to_wkt))
    )
    collection = F.concat(F.lit("GEOMETRYCOLLECTION "), members)
    wkt = F.when(geometry["type"] == "GeometryCollection", collection).otherwise(
        member_to_wkt(geometry)
    )
    return F.replace(wkt, F.lit("()"), F.lit("EMPTY"))


def wkt_vertex_count(text: ColumnOrName) -> Column:
    """Count the vertices in a WKT string, whether or not it is a valid outline."""
    return F.regexp_count(text, F.lit(rf"[(,]{WHITESPACE_PATTERN}*+[-+.0-9]")).cast(
        "bigint"
    )


def outline_from_geojson(text: ColumnOrName) -> Column:
    """Parse a GeoJSON ``Polygon`` or ``MultiPolygon`` into an outline; null for any other input."""
    return let(
        let(parse_json_object(text, GEOJSON_GEOMETRY), geojson_to_wkt), outline_from_wkt
    )


def polygons_to_geojson(outline: ColumnOrName) -> Column:
    """Serialize an outline to a GeoJSON string."""
    outline = as_column(outline)
    polygons = map_rings(
        outline["polygons"],
        lambda ring: F.zip_with(ring["x"], ring["y"], lambda x, y: F.array(x, y)),
    )
    coordinates = F.when(
        outline["type"] == "Polygon", F.to_json(polygons[0])
    ).otherwise(F.to_json(polygons))
    return F.concat(
        F.lit('{"type":"'),
        outline["type"],
        F.lit('","coordinates":'),
        coordinates,
        F.lit("}"),
    )


def map_rings(polygons: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to every ring of every polygon."""
    return F.transform(polygons, lambda rings: F.transform(rings, func))


def map_edges(ring: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Apply ``func(start, end)`` to every edge of a closed ring."""
    edge_count = F.greatest(F.size(ring) - 1, F.lit(0))
    return F.zip_with(F.slice(ring, 1, edge_count), F.slice(ring, 2, edge_count), func)


def get_rings(outline: ColumnOrName) -> Column:
    """Return all rings of an outline, including both shells and holes."""
    return F.flatten(as_column(outline)["polygons"])


def get_vertices(outline: ColumnOrName) -> Column:
    """Return all vertices of an outline, including each ring's closing vertex."""
    return F.flatten(get_rings(outline))


def vertex_count(outline: ColumnOrName) -> Column:
    """Count the vertices in an outline; null if the outline is null."""
    return F.array_size(get_vertices(outline)).cast("bigint")


def bounding_box(outline: ColumnOrName) -> dict[str, Column]:
    """Return an outline's bounding box as ``west``, ``south``, ``east`` and ``north`` columns."""
    vertices = get_vertices(outline)
    x, y = vertices["x"], vertices["y"]
    return {
        "west": F.array_min(x),
        "south": F.array_min(y),
        "east": F.array_max(x),
        "north": F.array_max(y),
    }


def array_sum(values: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def turn(origin: Column, first: Column, second: Column) -> Column:
    """Return the 2D cross product (twice the signed triangle area), positive for a turn from the x to the y axis."""
    x, y = origin["x"], origin["y"]
    return (first["x"] - x) * (second["y"] - y) - (first["y"] - y) * (second["x"] - x)


def _signed_area(ring: Column) -> Column:
    """Compute a ring's shoelace area relative to its first vertex, to preserve precision for small rings."""
    return array_sum(map_edges(ring, lambda start, end: turn(ring[0], start, end))) / 2


def geodetic_area_sqft(outline: ColumnOrName) -> Column:
    """Compute shell minus hole area in square feet, scaling each ring at its mid-latitude and ignoring winding order."""

    def compute_ring_area(ring: Column, index: Column) -> Column:
        mid_lat = (F.array_min(ring["y"]) + F.array_max(ring["y"])) / 2
        return (
            F.abs(_signed_area(ring))
            * square_feet_per_square_degree(mid_lat)
            * F.when(index == 0, 1).otherwise(-1)
        )

    return array_sum(
        F.flatten(
            F.transform(
                as_column(outline)["polygons"],
                lambda rings: F.transform(rings, compute_ring_area),
            )
        )
    )
