import random
import time
from itertools import chain

import numpy as np
import pyarrow as pa
import pytest

from lotwise.operators import overlaps
from lotwise.operators.outline_checks import audit_geometry
from lotwise.operators.overlaps import (
    compute_intersection_areas,
    find_overlapping_parcels,
)
from lotwise.plans import audits, sql_terms
from tests.awkward_tables import square, wkt
from tests.plane_geometry import is_inside
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    executed_plan,
    collect_rows,
    table,
)


def column(shapes: list) -> pa.Array:
    return pa.array(
        [
            [[[{"x": x, "y": y} for x, y in ring] for ring in rings] for rings in shape]
            for shape in shapes
        ]
    )


def test_grid_overlap_search_matches_brute_force(spark, data_dir):
    outlines_sql = f"SELECT DISTINCT objectid, outline FROM {sql_terms.PARCELS} WHERE outline IS NOT NULL ORDER BY 1"
    object_ids, shapes = zip(*connect_duckdb(data_dir).sql(outlines_sql).fetchall())
    vertex_arrays = [np.array(list(chain(*chain(*shape)))) for shape in shapes]
    bbox_min, bbox_max = (
        np.array([agg_fn(vertices, axis=0) for vertices in vertex_arrays])
        for agg_fn in (np.min, np.max)
    )
    indices_a, indices_b = np.nonzero(
        np.triu(
            ((bbox_min[:, None] <= bbox_max) & (bbox_min <= bbox_max[:, None])).all(2),
            1,
        )
    )

    outlines = column(shapes)
    areas = compute_intersection_areas([outlines])
    overlap_areas = compute_intersection_areas(
        [outlines.take(indices_a), outlines.take(indices_b)]
    )
    expected = [
        (
            object_ids[a],
            object_ids[b],
            float(overlap_area / areas[a]),
            float(overlap_area / areas[b]),
        )
        for a, b, overlap_area in zip(indices_a, indices_b, overlap_areas)
        if overlap_area > 0 and overlap_area >= 0.01 * min(areas[a], areas[b])
    ]
    assert expected
    overlaps_df = audits.parcel_overlaps(spark, data_dir).select(
        "objectid_a", "objectid_b", "share_a", "share_b"
    )
    assert_same_rows(overlaps_df, expected, 1e-6)


def test_intersection_area_of_self_intersecting_outlines_matches_point_sampling():
    rng = random.Random(22)

    def make_random_shape() -> list:
        rings = [
            [(rng.random(), rng.random()) for _ in range(rng.randint(3, 7))]
            for _ in range(3)
        ]
        closed_rings = [[*ring, ring[0]] for ring in rings]
        return rng.choice(
            [
                [closed_rings[:1]],
                [closed_rings[:2]],
                [closed_rings[:2], closed_rings[2:]],
            ]
        )

    pairs = [(make_random_shape(), make_random_shape()) for _ in range(12)]
    points = [((i + 0.5) / 8000, i * 0.618034 % 1) for i in range(8000)]

    def is_in_both(x: float, y: float, pair: tuple) -> bool:
        return all(any(is_inside(x, y, rings) for rings in shape) for shape in pair)

    estimated_areas = [
        np.mean([is_in_both(x, y, pair) for x, y in points]) for pair in pairs
    ]
    np.testing.assert_allclose(
        compute_intersection_areas([column(shapes) for shapes in zip(*pairs)]),
        estimated_areas,
        atol=0.003,
    )


def test_overlaps_report_area_shares_and_exclude_touching_parcels(spark):
    shapes = {
        "a": [[square(0, 0)]],
        "a copy": [[square(0, 0)]],
        "a reversed": [[square(0, 0)[::-1]]],
        "touches": [[square(1, 0)]],
        "quarter": [[square(1.5, 0.5)]],
        "sliver": [[square(2.495, 0.5)]],
        "park": [[square(10, 0, 200), square(20, 10, 100)]],
        "in hole": [[square(30, 30)]],
        "in park": [[[square(12, 2, 2)[index] for index in (0, 2, 1, 3, 0)]]],
    }
    rows = [
        {"objectid": name, "brt_id": name.upper(), "geog": wkt(shape)}
        for name, shape in shapes.items()
    ]
    overlaps_df = find_overlapping_parcels(
        table(
            spark, "parcels", [*rows, *rows, {"geog": None}, {"geog": "POLYGON EMPTY"}]
        )
    )

    expected = [
        ("a", "a copy", 1.0, 1.0),
        ("a", "a reversed", 1.0, 1.0),
        ("a copy", "a reversed", 1.0, 1.0),
        ("quarter", "touches", 0.25, 0.25),
        ("in park", "park", 1.0, 2 / 30_000),
    ]
    actual = collect_rows(overlaps_df)
    assert_same_rows(
        [row[:6] for row in actual],
        [(a, b, a.upper(), b.upper(), *shares) for a, b, *shares in expected],
        1e-6,
    )
    assert min(actual)[6] == pytest.approx(
        audit_geometry(table(spark, "parcels", rows[:1])).first().area_sqft
    )


def test_large_polygon_is_not_shuffled_with_each_candidate_pair(spark, monkeypatch):
    monkeypatch.setattr(overlaps, "PAIRS_PER_SLICE", 5)
    park = {
        "objectid": "park",
        "geog": wkt(
            [[square(0, 0, 200), *(square(4 * n, 100, 2) for n in range(1, 41))]]
        ),
    }
    lots = [
        {"objectid": f"lot {n}", "geog": wkt([[square(3 * n, 50)]])}
        for n in range(1, 31)
    ]
    overlaps_df = find_overlapping_parcels(
        table(spark, "parcels", [park, *lots])
    ).select("objectid_a", "share_a", "share_b")

    assert_same_rows(
        overlaps_df, [(lot["objectid"], 1.0, 1 / 39_840) for lot in lots], 1e-8
    )
    post_join_plan = (
        executed_plan(overlaps_df).partition("MapInArrow")[2].partition("Join")[0]
    )
    assert "polygons_b" in post_join_plan and "Exchange" not in post_join_plan


def test_geometry_audit_handles_2000_vertex_comb_polygon_within_time_limit(spark):
    zigzag_vertices = [
        vertex for i in range(1000) for vertex in ((i, 0), (i + 5000, 5000))
    ]
    valid_ring = [*zigzag_vertices, (1000, 0), (0, -1), zigzag_vertices[0]]
    self_intersecting_ring = [
        (x + 3 * (index == 1501), y) for index, (x, y) in enumerate(valid_ring)
    ]
    parcels = [
        {"geog": wkt([[[(x / 1e5, y / 1e5) for x, y in ring]]])}
        for ring in (valid_ring, self_intersecting_ring)
    ]

    start = time.monotonic()
    audit_rows = sorted(audit_geometry(table(spark, "parcels", parcels)).collect())
    assert [row.status for row in audit_rows] == ["ok", "self_crossing"]
    assert time.monotonic() - start < 60
