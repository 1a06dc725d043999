import math
import random

import pytest

from lotwise.operators import comparables, grouping
from lotwise.operators.comparables import find_nearest_sales
from lotwise.operators.ingest import select_parcel_polygons
from lotwise.operators.spatial import (
    compute_extents,
    explode_point_cells,
    locate_points,
    find_candidate_parcels,
)
from tests.awkward_tables import square, wkt
from tests.plane_geometry import is_inside, random_star_ring
from tests.support import assert_same_rows, make_df, table


def run_locate_points(spark, points: list, shapes: list, fewer_points: bool = False):
    parcels = table(
        spark,
        "parcels",
        [
            {"objectid": str(key), "geog": wkt(shape)}
            for key, shape in enumerate(shapes)
        ],
    )
    points_df = make_df(spark, "lng double, lat double", points)
    return locate_points(
        points_df, select_parcel_polygons(parcels), fewer_points=fewer_points
    )


@pytest.mark.parametrize("fewer_points", [False, True])
def test_locates_points_in_polygons_of_varying_size(spark, fewer_points):
    rng = random.Random(4)
    shapes, points = [], []
    for radius in [1e-5, 2e-4, 3e-3, 0.05, 0.7, 9, 40] * 3:
        x, y = rng.uniform(-radius, radius), rng.uniform(-radius, radius)
        shell = random_star_ring(rng, x, y, radius, rng.choice([5, 16, 300]))
        hole = random_star_ring(rng, x, y, radius / 4, 7)
        shapes.append(
            [[shell, hole], [random_star_ring(rng, x + radius / 2, y, radius / 2, 6)]]
        )
        points += [
            (x + rng.uniform(-radius, radius), y + rng.uniform(-radius, radius))
            for _ in range(25)
        ] + shell[:4]

    expected = [
        (*point, str(key))
        for point in points
        for key, shape in enumerate(shapes)
        if any(is_inside(*point, rings) for rings in shape)
    ]
    invalid_points = [(None, 0.0), (0.0, None), (float("nan"), 0.0), (1e300, 0.0)]
    assert_same_rows(
        run_locate_points(spark, points + invalid_points, shapes, fewer_points),
        expected,
    )


def test_point_on_shared_boundary_belongs_to_northeast_parcel(spark):
    corners = [(0, 0), (1, 0), (1, 1), (0, 1), (0, 0)]
    parcels = [
        [[[(x + dx, y + dy) for dx, dy in corners]]] for y in (0, 1) for x in (0, 1)
    ]
    zero_area_parcel = [[[(0, 1), (1, 1), (2, 1), (0, 1)]]]
    points = [(1.0, 0.5), (0.5, 1.0), (1.0, 1.0), (0.0, 0.0), (2.0, 0.5), (0.5, 2.0)]
    expected = [(1.0, 0.5, "1"), (0.5, 1.0, "2"), (1.0, 1.0, "3"), (0.0, 0.0, "0")]
    assert_same_rows(
        run_locate_points(spark, points, [*parcels, zero_area_parcel]), expected
    )


def test_candidate_parcels_are_filtered_by_bounding_box(spark):
    rings = {
        "tapped": square(0, 0),
        "around it": square(-5, -5, 20),
        "next door": square(1, 0),
        "far": square(90, 0),
    }
    parcels = table(
        spark,
        "parcels",
        [{"objectid": name, "geog": wkt([[ring]])} for name, ring in rings.items()],
    )
    points = make_df(
        spark, "lng double, lat double", [square(0.9, 0.5)[0], (None, None)]
    )
    assert_same_rows(
        find_candidate_parcels(explode_point_cells(points), parcels).select("objectid"),
        [("tapped",), ("around it",)],
    )


def test_extents_skip_failed_geocodes(spark):
    rows = [
        ("a", -76.0, 40.0),
        ("a", -75.0, 42.0),
        ("a", 0.0, 50.0),
        ("a", -90.0, None),
        ("b", None, None),
    ]
    extents = compute_extents(
        make_df(spark, "name string, lng double, lat double", rows),
        ["name"],
        padding=0.15,
    )
    assert_same_rows(
        extents,
        [("a", 4, -76.15, 39.7, -74.85, 42.3), ("b", 1, None, None, None, None)],
    )


@pytest.mark.parametrize("listed_per_cell", [6, 48])
def test_nearest_sales_are_exact_in_sparse_and_dense_areas(spark, listed_per_cell):
    rng = random.Random(5)
    points = [(rng.uniform(-4000, 4000), rng.uniform(-4000, 4000)) for _ in range(150)]
    points += [(rng.gauss(0, 20), rng.gauss(0, 20)) for _ in range(200)]
    points += [(700 + rng.random() * 0.3, 10 + rng.random() * 0.3) for _ in range(150)]
    points += [(300.0, 300.0)] * 60 + [
        (9000.0, 0.0),
        (10_000.49, 0.0),
        (9000.0, 1000.5),
    ] * 4
    homes = [
        (
            f"{key:04d}",
            x,
            y,
            rng.choice("1112"),
            rng.choice([1, 90_000 + key, 90_000 + key]),
        )
        for key, (x, y) in zip(rng.sample(range(5000), len(points)), points)
    ]
    common_fields = {"total_livable_area": "900", "sale_date": "2020-01-01"}
    roll = [
        {
            "parcel_number": key,
            "shape": f"POINT({x} {y})",
            "category_code": category,
            "sale_price": str(price),
        }
        | common_fields
        for key, x, y, category, price in homes
    ]

    expected = []
    for key, x, y, category, _ in homes:
        candidates = [
            home
            for home in homes
            if home[3] == category and home[4] > 1 and home[0] != key
        ]
        ranked = sorted(
            (math.floor(math.dist((x, y), home[1:3]) + 0.5), home[0], float(home[4]))
            for home in candidates
        )
        nearest = [sale for sale in ranked[:5] if sale[0] <= 1000]
        expected += [
            (key, rank, sale_key, feet, price)
            for rank, (feet, sale_key, price) in enumerate(nearest, 1)
        ]
    assert_same_rows(
        find_nearest_sales(
            table(spark, "property_roll", roll), listed_per_cell=listed_per_cell
        ),
        expected,
    )


def test_homes_are_not_exploded_by_cell_before_join(spark, monkeypatch):
    original_lookup, row_counts = grouping.lookup, []

    def spy_lookup(df, *args):
        row_counts.append(df.count())
        return original_lookup(df, *args)

    for module in (comparables, grouping):
        monkeypatch.setattr(module, "lookup", spy_lookup)
    sale_fields = {
        "category_code": "1",
        "total_livable_area": "900",
        "sale_date": "2020-01-01",
        "sale_price": "90000",
    }
    roll = [
        sale_fields
        | {"parcel_number": str(n), "shape": f"POINT({n % 20 * 30} {n // 20 * 30})"}
        for n in range(400)
    ]
    assert (
        find_nearest_sales(
            table(spark, "property_roll", roll), listed_per_cell=100
        ).count()
        == 2000
    )
    assert max(row_counts) == 400
