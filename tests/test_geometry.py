import json
import math
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lotwise.functions import geometry
from lotwise.functions.projection import EPSG_2272, METERS_PER_SURVEY_FOOT
from lotwise.operators.ingest import core_parcels
from lotwise.operators.outline_checks import audit_geometry
from lotwise.operators.roll import extract_points
from lotwise.plans import sql_terms
from lotwise.plans.maps import parcel_features
from tests.awkward_tables import ODD_OUTLINES, geojson, square, wkt
from tests.plane_geometry import is_self_intersecting, signed_area, random_star_ring
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    evaluate,
    make_df,
    collect_rows,
    table,
)

POLYGON_WITH_HOLE = [[square(0, 0), square(0.2, 0.2, 0.5)]]
MULTIPOLYGON = [[square(0, 0), square(0.2, 0.2, 0.5)], [square(3, 3)]]


def to_state_plane(lng: float, lat: float) -> tuple[float, float]:
    """Project longitude and latitude to State Plane feet using Snyder's equations 15-1 to 15-10."""
    e = math.sqrt(0.00669438002290)
    phi_1, phi_2, phi_origin, phi = map(
        math.radians, (40 + 58 / 60, 39 + 56 / 60, 39 + 20 / 60, lat)
    )

    def m(angle: float) -> float:
        return math.cos(angle) / math.sqrt(1 - (e * math.sin(angle)) ** 2)

    def t(angle: float) -> float:
        return math.tan(math.pi / 4 - angle / 2) / (
            (1 - e * math.sin(angle)) / (1 + e * math.sin(angle))
        ) ** (e / 2)

    n = math.log(m(phi_1) / m(phi_2)) / math.log(t(phi_1) / t(phi_2))
    rho, rho_origin = (
        6378137 * m(phi_1) / n * (t(angle) / t(phi_1)) ** n
        for angle in (phi, phi_origin)
    )
    theta = n * math.radians(lng + 77.75)
    return (600_000 + rho * math.sin(theta)) / METERS_PER_SURVEY_FOOT, (
        rho_origin - rho * math.cos(theta)
    ) / METERS_PER_SURVEY_FOOT


def test_reprojection_inverts_the_forward_projection(spark):
    rng = random.Random(1)
    points = [(-77.75, 39 + 20 / 60)] + [
        (rng.uniform(-81, -74), rng.uniform(38, 43)) for _ in range(50)
    ]
    projected_df = make_df(
        spark, "x double, y double", [to_state_plane(*point) for point in points]
    )

    assert to_state_plane(*points[0]) == pytest.approx((1_968_500, 0))
    assert_same_rows(
        projected_df.select(*EPSG_2272.to_degrees(F.col("x"), F.col("y"))),
        points,
        tolerance=1e-13,
    )


def test_point_from_wkt_accepts_prefix_and_whitespace(spark):
    wkt_strings = ["POINT(1 2)", " SRID=2272;POINT ( 1.0  2e0 ) ", "a;b;POINT(+1 2.)"]
    assert (
        evaluate(spark, geometry.point_from_wkt, wkt_strings)
        == [{"x": 1.0, "y": 2.0}] * 3
    )


def test_blank_shapes_are_null_and_malformed_shapes_raise_only_in_strict_mode(spark):
    blank_df = make_df(
        spark,
        "shape string",
        [(None,), ("",), (" ",), ("POINT EMPTY",), ("SRID=2272;POINT EMPTY",)],
    )
    malformed_df = make_df(
        spark, "shape string", [("POINT(x y)",), ("POINT(1 2 3)",), ("POINT(1e20 2)",)]
    )

    assert collect_rows(extract_points(blank_df, strict=True)) == [(None, None)] * 5
    assert collect_rows(extract_points(malformed_df)) == [(None, None)] * 3
    with pytest.raises(PySparkException, match="not a point"):
        extract_points(malformed_df, strict=True).collect()


def test_outlines_round_trip_through_wkt_and_geojson(spark):
    long_ring = [
        list(vertex)
        for vertex in random_star_ring(
            random.Random(2), 0.00001, -0.00001, 0.0001, 20_000
        )
    ]
    shapes = [[[square(0, 0)]], POLYGON_WITH_HOLE, MULTIPOLYGON, [[long_ring]]]
    serializers_by_parser = {
        geometry.outline_from_wkt: wkt,
        geometry.outline_from_geojson: lambda shape: json.dumps(geojson(shape)),
    }
    for parse, serialize in serializers_by_parser.items():
        geojson_strings = evaluate(
            spark,
            lambda text: geometry.polygons_to_geojson(parse(text)),
            list(map(serialize, shapes)),
        )
        assert list(map(json.loads, geojson_strings)) == list(map(geojson, shapes))


def test_outline_from_wkt_ignores_extra_whitespace_and_takes_type_from_keyword(spark):
    wkt_strings = [
        "MULTIPOLYGON(((0 0,1 0,1 1,0 0)))",
        "\nMULTIPOLYGON\t( ( (-0  0.0 ,\r\n1e0\t0, +1. 1 , 0 0 ) ) ) ",
    ]
    ring = [{"x": x, "y": y} for x, y in [(0, 0), (1, 0), (1, 1), (0, 0)]]
    assert (
        evaluate(spark, geometry.outline_from_wkt, wkt_strings)
        == [{"type": "MultiPolygon", "polygons": [[ring]]}] * 2
    )


def test_outline_from_wkt_returns_null_for_invalid_input(spark):
    ring = "(0 0, 1 0, 1 1, 0 0)"
    invalid_wkt = [
        *ODD_OUTLINES,
        f"POLYGON (({ring}))",
        f"MULTIPOLYGON ({ring})",
        f"MULTIPOLYGON (({ring}), EMPTY)",
    ]
    invalid_wkt += [
        f"POLYGON ({ring}, (0 0, 1 1))",
        f"POLYGON ({ring}) x",
        "POLYGON ((0 0 0, 1 0 0, 1 1 0, 0 0 0))",
    ]
    assert evaluate(spark, geometry.outline_from_wkt, invalid_wkt) == [None] * len(
        invalid_wkt
    )


def test_core_parcels_raises_on_malformed_outline_in_strict_mode(spark):
    valid_df = table(spark, "parcels", [{"geog": ""}, {"geog": wkt(POLYGON_WITH_HOLE)}])
    assert core_parcels(valid_df, strict=True).toArrow().num_rows == 2
    with pytest.raises(PySparkException, match="not an outline"):
        core_parcels(
            table(spark, "parcels", [{"geog": "POLYGON ((0 0"}]), strict=True
        ).collect()


def test_geojson_to_wkt_converts_any_geometry_type(spark):
    point = {"type": "Point", "coordinates": [1, 2.5]}
    cases = [
        (point, "POINT (1 2.5)", 1),
        (
            {"type": "LineString", "coordinates": [[1, 2], [-3, 4]]},
            "LINESTRING (1 2,-3 4)",
            2,
        ),
        (
            {"type": "Polygon", "coordinates": [[[1, 2], [3, 4]], []]},
            "POLYGON ((1 2,3 4),EMPTY)",
            2,
        ),
        ({"type": "Polygon", "coordinates": [[[1, 2, 3]]]}, "POLYGON Z ((1 2 3))", 1),
        ({"type": "Polygon", "coordinates": []}, "POLYGON EMPTY", 0),
        ({"type": "Polygon"}, "POLYGON EMPTY", 0),
        (
            {"type": "GeometryCollection", "geometries": [point]},
            "GEOMETRYCOLLECTION (POINT (1 2.5))",
            1,
        ),
        ({"type": "Blob", "coordinates": [1, 2]}, None, None),
        (None, None, None),
    ]
    geometries, expected_wkt, vertex_counts = map(list, zip(*cases))

    def convert_to_wkt(text):
        return geometry.geojson_to_wkt(F.from_json(text, geometry.GEOJSON_GEOMETRY))

    assert (
        evaluate(spark, convert_to_wkt, list(map(json.dumps, geometries)))
        == expected_wkt
    )
    assert evaluate(spark, geometry.wkt_vertex_count, expected_wkt) == vertex_counts


def test_parcel_features_preserve_all_rows_and_coordinates(spark, data_dir):
    reference_rows = (
        connect_duckdb(data_dir)
        .sql(f"SELECT objectid, outline FROM {sql_terms.PARCELS}")
        .fetchall()
    )
    features = collect_rows(
        parcel_features(spark, data_dir).select("objectid", "geometry")
    )

    assert len(features) == len(reference_rows)
    assert {object_id: text and json.loads(text) for object_id, text in features} == {
        object_id: outline and geojson(outline) for object_id, outline in reference_rows
    }


@pytest.mark.parametrize("short_ring", [4, 32])
def test_geometry_audit_matches_brute_force_edge_check(spark, short_ring):
    rng = random.Random(3)
    shapes = []
    for _ in range(60):
        shell = random_star_ring(
            rng, -75.2, rng.uniform(39.8, 41), 0.002, rng.choice([6, 9, 40, 150])
        )
        if rng.random() < 0.5:
            index = rng.randrange(1, len(shell) - 3)
            shell[index], shell[index + 2] = shell[index + 2], shell[index]
        shapes.append(rng.choice([[[shell]], [[shell], POLYGON_WITH_HOLE[0]]]))
    parcels = [
        {"objectid": str(object_id), "geog": wkt(shape), "gross_area": 5e5}
        for object_id, shape in enumerate(shapes)
    ]

    def build_expected_row(object_id: int, shape: list) -> tuple:
        if any(is_self_intersecting(ring) for rings in shape for ring in rings):
            return str(object_id), "self_crossing", None, None
        ring_areas = [
            [
                abs(signed_area([to_state_plane(*vertex) for vertex in ring]))
                for ring in rings
            ]
            for rings in shape
        ]
        area = sum(
            shell_area - sum(hole_areas) for shell_area, *hole_areas in ring_areas
        )
        return str(object_id), "ok", area, 5e5 / area

    expected = [
        build_expected_row(object_id, shape) for object_id, shape in enumerate(shapes)
    ]
    assert {status for _, status, _, _ in expected} == {"ok", "self_crossing"}
    assert_same_rows(
        audit_geometry(table(spark, "parcels", parcels * 2), short_ring),
        expected,
        tolerance=2e-4,
    )


@pytest.mark.parametrize("short_ring", [3, 32])
def test_geometry_audit_classifies_edge_cases(spark, short_ring):
    expected_statuses = {
        None: "missing",
        "": "missing",
        "POLYGON EMPTY": "missing",
        "POLYGON ((0 0, 1 0, 1 1, 0 1))": "malformed",
        "POLYGON ((0 0, 1 1, 1 0, 0 1, 0 0))": "self_crossing",
        "POLYGON ((0 0, 2 0, 2 2, 1 0, 0 2, 0 0))": "ok",
        "POLYGON ((0 0, 2 0, 2 2, 0 0), (1 -1, 1.5 1, 1.6 -1, 1 -1))": "ok",
        "POLYGON ((0 0, 0 1, 0 2, 0 0))": "ok",
    }
    parcels_df = table(
        spark,
        "parcels",
        [{"geog": text, "gross_area": 1.0} for text in expected_statuses],
    )
    audit_rows = sorted(collect_rows(audit_geometry(parcels_df, short_ring)))

    assert [row[1] for row in audit_rows] == list(expected_statuses.values())
    assert audit_rows[-1][2:] == (0.0, None)
