"""Parcel overlap detection: a grid join on bounding boxes, followed by an exact intersection area calculation."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions.columns import record, with_columns_no_pushdown
from lotwise.functions.geometry import bounding_box, vertex_count
from lotwise.functions.projection import square_feet_per_square_degree
from lotwise.operators.grouping import HotKeys, lookup, salted_lookup
from lotwise.operators.ingest import with_polygons
from lotwise.operators.spatial import (
    CELL_COLUMNS,
    CELL_SIZES,
    choose_cell_size,
    explode_box_cells,
)
from lotwise.sources.storage import (
    hash_repartition,
    materialize,
    materialize_with_count,
)

MIN_SHARE = 0.01
# An outline with more candidate pairs than this is a hot key, and its pairs are spread across tasks.
PAIRS_PER_SLICE = 500
_VERTICES_AT_ONCE = 20_000
# Tolerance in degrees (about 0.0001 mm) within which edges are treated as coincident.
_NOISE = 1e-12


def find_overlapping_parcels(
    parcels: DataFrame, min_share: float = MIN_SHARE
) -> DataFrame:
    """Return pairs of distinct parcels whose intersection covers at least ``min_share`` of either parcel.

    An outline's interior is the union of its polygons, each filled using the even-odd rule. Stacked parcels
    share an outline, so each pair of distinct outlines is measured once and only the overlapping pairs are
    joined back to parcels.
    """
    digest = F.unhex(F.sha2("geog", 256)).alias("shape")
    outlines = with_polygons(
        hash_repartition(parcels.select("geog"), "geog").distinct()
    ).filter(F.isnotnull("outline"))
    with_bbox = with_columns_no_pushdown(
        outlines,
        _box=record(**bounding_box("outline")),
        vertices=vertex_count("outline"),
    )
    with_area = _with_area(
        with_bbox.select(digest, "_box", "vertices", "outline.polygons"),
        "area",
        "polygons",
    )
    with_id = with_area.filter(F.col("area") > 0).withColumn(
        "number", F.monotonically_increasing_id()
    )
    shapes, max_cell_size = materialize_with_count(
        with_id, F.coalesce(F.max(choose_cell_size()), F.lit(CELL_SIZES[0]))
    )

    def prepare_join_side(rows: DataFrame, suffix: str) -> DataFrame:
        return rows.toDF(*(name + suffix for name in rows.columns)).hint("merge")

    # Only the outline with fewer vertices is shuffled per pair. A large one, e.g. a park, is shuffled once per salt.
    pairs = materialize(
        _find_overlapping_boxes(
            shapes.select("number", "vertices", "_box"), max_cell_size
        )
    )
    geometries = shapes.drop("_box", "vertices")
    with_geometry_a = lookup(
        pairs, prepare_join_side(geometries, "_a"), ["number_a"], "inner"
    )
    hot_keys = HotKeys.of(pairs, ["number_b"], PAIRS_PER_SLICE)
    with_geometries = hot_keys.lookup(
        with_geometry_a, prepare_join_side(geometries, "_b"), "inner", ["number_a"]
    )
    intersections = _with_area(with_geometries, "common", "polygons_a", "polygons_b")
    shares = (
        F.least(F.col("common") / F.col(f"area_{side}"), F.lit(1.0)).alias(
            f"share_{side}"
        )
        for side in "ab"
    )
    shape_pairs = intersections.select("shape_a", "shape_b", *shares, "common", "lat")
    mid_lat = (F.col("_box.south") + F.col("_box.north")) / 2
    self_pairs = shapes.select(
        "shape", "shape", F.lit(1.0), F.lit(1.0), "area", mid_lat
    )
    overlaps = shape_pairs.filter(F.greatest("share_a", "share_b") >= min_share).union(
        self_pairs
    )

    parcel_ids = parcels.select(digest, "objectid", "brt_id").distinct()
    for suffix in ("_a", "_b"):
        overlaps = lookup(
            overlaps, prepare_join_side(parcel_ids, suffix), [f"shape{suffix}"], "inner"
        )
    is_ordered = F.col("objectid_a") < F.col("objectid_b")

    def order_pair(name: str) -> list[Column]:
        sides = f"{name}_a", f"{name}_b"
        return [
            F.when(is_ordered, F.col(column)).otherwise(F.col(other)).alias(column)
            for column, other in (sides, sides[::-1])
        ]

    area = (F.col("common") * square_feet_per_square_degree(F.col("lat"))).alias(
        "overlap_sqft"
    )
    deduplicated = overlaps.filter(is_ordered | (F.col("shape_a") != F.col("shape_b")))
    return deduplicated.select(
        *order_pair("objectid"), *order_pair("brt_id"), *order_pair("share"), area
    )


def _find_overlapping_boxes(boxes: DataFrame, max_cell_size: float) -> DataFrame:
    """Return one ``(number_a, number_b, lat)`` row per pair of shapes with overlapping bounding boxes.

    Each shape is indexed on the grid that fits its size, and probes that grid and every coarser one up to
    ``max_cell_size``. To avoid duplicates, a pair is emitted only from the cell containing the south-west
    corner of the boxes' intersection. ``lat`` is the mid-latitude of that intersection. The first shape in
    a pair has no more ``vertices`` than the second.
    """
    shapes = boxes.select(
        F.struct("vertices", "number").alias("shape"),
        "_box",
        choose_cell_size().alias("home"),
    )
    sizes = [size for size in CELL_SIZES if size <= max_cell_size]
    probes = shapes.withColumn("_size", F.explode(F.lit(sizes))).filter(
        F.col("_size") >= F.col("home")
    )
    grid_index = explode_box_cells(
        shapes.withColumnRenamed("home", "_size")
    ).withColumnsRenamed({"shape": "other", "_box": "box"})
    candidates = salted_lookup(
        explode_box_cells(probes), grid_index.hint("merge"), CELL_COLUMNS, "inner"
    )

    west, south = (
        F.greatest(f"_box.{side}", f"box.{side}") for side in ("west", "south")
    )
    east, north = (F.least(f"_box.{side}", f"box.{side}") for side in ("east", "north"))
    size = F.col("_size")
    is_reference_cell = (F.floor(west / size) == F.col("_column")) & (
        F.floor(south / size) == F.col("_row")
    )
    is_canonical_order = (F.col("home") < size) | (F.col("shape") < F.col("other"))
    pairs = candidates.filter(
        (west < east) & (south < north) & is_reference_cell & is_canonical_order
    )
    shape_ids = (
        selector("shape", "other")["number"] for selector in (F.least, F.greatest)
    )
    return pairs.select(*shape_ids, (south + north) / 2).toDF(
        "number_a", "number_b", "lat"
    )


def _with_area(rows: DataFrame, name: str, *polygons: str) -> DataFrame:
    def append_area(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_ids = (
                sum(_vertex_counts(batch[column]) for column in polygons).cumsum()
                // _VERTICES_AT_ONCE
            )
            for start, stop in pairwise(
                [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(batch)]
            ):
                chunk = batch.slice(start, stop - start)
                yield chunk.append_column(
                    name,
                    pa.array(
                        compute_intersection_areas(
                            [chunk[column] for column in polygons]
                        )
                    ),
                )

    return rows.mapInArrow(append_area, rows.withColumn(name, F.lit(0.0)).schema)


class _Edges(NamedTuple):
    """Edges oriented west to east, each with its row index, outline index within the row, and polygon index."""

    rows: np.ndarray
    outlines: np.ndarray
    polygons: np.ndarray
    wests: np.ndarray
    easts: np.ndarray

    @classmethod
    def of(cls, polygons: pa.ListArray, outline: int) -> _Edges:
        """Extract the edges from one outline column. Vertical edges span no slab and are dropped."""
        rings = polygons.flatten().flatten()
        xy = np.column_stack(rings.flatten().flatten())
        ring_ids = _parent_indices(rings)
        starts = np.flatnonzero(
            (ring_ids[:-1] == ring_ids[1:]) & (xy[:-1, 0] != xy[1:, 0])
        )
        is_westward = xy[starts, 0] > xy[starts + 1, 0]
        polygon_ids = _parent_indices(polygons.flatten())[ring_ids[starts]]
        endpoints = xy[starts + is_westward], xy[starts + ~is_westward]
        return cls(
            _parent_indices(polygons)[polygon_ids],
            np.full(len(starts), outline),
            polygon_ids,
            *endpoints,
        )

    def shared_spans(
        self, row_count: int, outline_count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each edge's longitude range, clipped to the range shared by all outlines in its row."""
        lows, highs = (
            np.full((row_count, outline_count), initial)
            for initial in (np.inf, -np.inf)
        )
        wests, easts = self.wests[:, 0], self.easts[:, 0]
        np.minimum.at(lows, (self.rows, self.outlines), wests)
        np.maximum.at(highs, (self.rows, self.outlines), easts)
        return np.maximum(wests, lows.max(axis=1)[self.rows]), np.minimum(
            easts, highs.min(axis=1)[self.rows]
        )

    def heights(self, edge_ids: np.ndarray, x: np.ndarray) -> np.ndarray:
        """Interpolate the latitudes of the given edges at longitudes ``x``."""
        (west, west_lat), (east, east_lat) = (
            self.wests[edge_ids].T,
            self.easts[edge_ids].T,
        )
        return west_lat + (east_lat - west_lat) * ((x - west) / (east - west))


def compute_intersection_areas(outlines: list[pa.ListArray]) -> np.ndarray:
    """Compute the intersection area of each row's outlines, in square degrees.

    Uses slab decomposition: the plane is split into vertical slabs at every vertex, and again wherever two
    edges cross within a slab. The edges then divide each slab into trapezoids, each entirely inside or outside
    any given outline. Only the longitude range shared by all outlines is processed, so intersecting a small
    lot with a large park touches few of the park's edges.
    """
    edges = _Edges(
        *map(
            np.concatenate,
            zip(*(_Edges.of(column, i) for i, column in enumerate(outlines))),
        )
    )
    west, east = edges.shared_spans(len(outlines[0]), len(outlines))
    in_range = west < east
    edges = _Edges(*(values[in_range] for values in edges))
    # Complex numbers sort by real part, then imaginary part, which gives a composite (row, longitude) sort key.
    west_keys, east_keys = (
        edges.rows + 1j * longitudes[in_range] for longitudes in (west, east)
    )
    cuts = []
    refined_cuts = np.union1d(west_keys, east_keys)
    if not len(refined_cuts):
        return np.zeros(len(outlines[0]))
    while len(refined_cuts) > len(cuts):
        cuts = refined_cuts
        first_slab = np.searchsorted(cuts, west_keys)
        slab_counts = np.searchsorted(cuts, east_keys) - first_slab
        edge_ids = np.arange(len(first_slab)).repeat(slab_counts)
        slab_ids = (first_slab + slab_counts - slab_counts.cumsum())[
            edge_ids
        ] + np.arange(len(edge_ids))
        left_y = edges.heights(edge_ids, cuts.imag[slab_ids])
        right_y = edges.heights(edge_ids, cuts.imag[slab_ids + 1])
        order = np.lexsort((left_y + right_y, slab_ids))
        edge_ids, slab_ids, left_y, right_y = (
            edge_ids[order],
            slab_ids[order],
            left_y[order],
            right_y[order],
        )

        left_gap = np.diff(left_y)
        right_gap = np.diff(right_y)
        widths = np.diff(cuts.imag)[slab_ids[:-1]]
        crossings = np.flatnonzero(
            (slab_ids[:-1] == slab_ids[1:])
            & (np.minimum(left_gap, right_gap) < -_NOISE)
        )
        offsets = (
            widths[crossings]
            * left_gap[crossings]
            / (left_gap[crossings] - right_gap[crossings])
        )
        refined_cuts = np.union1d(cuts, cuts[slab_ids[crossings]] + 1j * offsets)

    # From south to north, a polygon's edges alternate between entry and exit, and their count per slab is even.
    depth_deltas = np.empty(len(edge_ids), np.int64)
    depth_deltas[np.lexsort((edges.polygons[edge_ids], edges.outlines[edge_ids]))] = (
        1 - 2 * (np.arange(len(edge_ids)) % 2)
    )
    depths = [
        (depth_deltas * (edges.outlines[edge_ids] == outline)).cumsum()[:-1]
        for outline in range(len(outlines))
    ]
    heights = (left_gap + right_gap) / 2
    is_inside = np.all(depths, axis=0) & (heights > _NOISE)
    return np.bincount(
        edges.rows[edge_ids[:-1]], heights * widths * is_inside, len(outlines[0])
    )


def _vertex_counts(polygons: pa.ListArray) -> np.ndarray:
    ring_rows = _parent_indices(polygons)[_parent_indices(polygons.flatten())]
    return np.bincount(
        ring_rows,
        polygons.flatten().flatten().value_lengths().to_numpy(),
        len(polygons),
    )


def _parent_indices(list_array: pa.ListArray) -> np.ndarray:
    return np.arange(len(list_array)).repeat(list_array.value_lengths().to_numpy())
