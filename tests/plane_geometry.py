"""Unoptimized reference geometry implementations for validating the Spark expressions."""

from __future__ import annotations

import math
import random
from itertools import combinations, pairwise

Ring = list[tuple[float, float]]


def random_star_ring(
    rng: random.Random, x: float, y: float, radius: float, n_vertices: int
) -> Ring:
    """Generate a closed, non-self-intersecting ring with vertices ``radius / 2`` to ``radius`` away from (x, y)."""
    ring = []
    for index in range(n_vertices):
        angle = math.tau * (index + rng.random() * 0.8) / n_vertices
        distance = radius * rng.uniform(0.5, 1)
        ring.append(
            (
                round(x + distance * math.cos(angle), 9),
                round(y + distance * math.sin(angle), 9),
            )
        )
    return [*ring, ring[0]][:: rng.choice([1, -1])]


def signed_area(ring: Ring) -> float:
    translated = [(x - ring[0][0], y - ring[0][1]) for x, y in ring]
    return sum(x1 * y2 - x2 * y1 for (x1, y1), (x2, y2) in pairwise(translated)) / 2


def is_inside(x: float, y: float, rings: list[Ring]) -> bool:
    edges = (
        sorted(edge, key=lambda vertex: vertex[1])
        for ring in rings
        for edge in pairwise(ring)
    )
    return (
        sum(
            y1 <= y < y2 and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)
            for (x1, y1), (x2, y2) in edges
        )
        % 2
        == 1
    )


def distance_to_border(x: float, y: float, rings: list[Ring]) -> float:
    def distance_to_edge(start: complex, end: complex) -> float:
        projection = (
            ((complex(x, y) - start) / (end - start)).real if start != end else 0
        )
        return abs(start + (end - start) * min(max(projection, 0), 1) - complex(x, y))

    return min(
        distance_to_edge(complex(*start), complex(*end))
        for ring in rings
        for start, end in pairwise(ring)
    )


def is_self_intersecting(ring: Ring) -> bool:
    def separates_endpoints(line: tuple, edge: tuple) -> bool:
        return math.prod(signed_area([*line, vertex, line[0]]) for vertex in edge) < 0

    return any(
        separates_endpoints(a, b) and separates_endpoints(b, a)
        for a, b in combinations(pairwise(ring), 2)
    )


def to_tile_coordinates(ring: Ring, z: int, x: int, y: int) -> Ring:
    def to_mercator_y(lat: float) -> float:
        return 0.5 - math.log(math.tan(math.pi / 4 + math.radians(lat) / 2)) / math.tau

    return [
        (((lng / 360 + 0.5) * 2**z - x) * 4096, (to_mercator_y(lat) * 2**z - y) * 4096)
        for lng, lat in ring
    ]


def box_tiles(polygons: list[list[Ring]], zooms: range) -> list[tuple[int, int, int]]:
    tiles = []
    for z in zooms:
        coords = to_tile_coordinates(
            [vertex for rings in polygons for ring in rings for vertex in ring], z, 0, 0
        )
        columns, rows = (
            range(int(min(axis) // 4096), int(max(axis) // 4096) + 1)
            for axis in zip(*coords)
        )
        tiles += [(z, x, y) for x in columns for y in rows]
    return tiles


def area_in_tile(ring: Ring) -> float:
    """Return the signed area of a ring within the 0..4096 tile extent by clamping outside points to the boundary."""
    clamped = []
    for start, end in pairwise(ring):
        crossings = [
            (boundary - a) / (b - a)
            for a, b in zip(start, end)
            if a != b
            for boundary in (0, 4096)
        ]
        for fraction in sorted(
            fraction for fraction in [0, 1, *crossings] if 0 <= fraction <= 1
        ):
            clamped.append(
                tuple(
                    min(max(a + (b - a) * fraction, 0), 4096)
                    for a, b in zip(start, end)
                )
            )
    return signed_area(clamped)
