"""Validation of parcel outlines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions.columns import let, record
from lotwise.functions.geometry import geodetic_area_sqft, map_edges, get_rings, turn
from lotwise.functions.parsing import finite
from lotwise.functions.text import is_non_empty
from lotwise.operators.grouping import lookup
from lotwise.operators.ingest import with_polygons
from lotwise.sources.storage import hash_repartition, materialize

# Rings with more vertices than this are split into chunks of this many edges and compared across tasks.
SHORT_RING_THRESHOLD = 32
# Areas below this many square feet are floating-point noise from a degenerate ring and are treated as zero.
ZERO_AREA_TOLERANCE = 1e-5


def audit_geometry(
    parcels: DataFrame, short_ring_threshold: int = SHORT_RING_THRESHOLD
) -> DataFrame:
    """Return each distinct parcel's ``status`` and, if valid, its measured area and stated-to-measured area ratio."""
    geog = F.col("geog")
    status = F.col("status")
    area = F.col("area")
    rings = get_rings("outline")
    self_intersects = F.exists(
        rings,
        lambda ring: (F.size(ring) <= short_ring_threshold)
        & let(_ring_edges(ring), _any_edges_cross),
    )
    initial_status = (
        F.when(~is_non_empty(geog) | (geog == "POLYGON EMPTY"), "missing")
        .when(F.isnull("outline"), "malformed")
        .when(self_intersects, "self_crossing")
        .otherwise("ok")
    )
    checked = materialize(
        with_polygons(
            parcels.select("objectid", "gross_area", "geog").distinct()
        ).select(
            "objectid",
            "gross_area",
            initial_status.alias("status"),
            geodetic_area_sqft("outline").alias("area"),
            F.filter(rings, lambda ring: F.size(ring) > short_ring_threshold).alias(
                "long_rings"
            ),
        )
    )
    long_rings = checked.select(
        "objectid", F.posexplode("long_rings").alias("ring_no", "ring")
    )
    long_ring_failures = _find_self_intersecting_parcels(
        long_rings, max(short_ring_threshold, 1)
    ).withColumn("verdict", F.lit("self_crossing"))
    audited = checked.join(long_ring_failures, "objectid", "left").withColumn(
        "status", F.coalesce("verdict", status)
    )
    measured_area = F.when(
        status == "ok", F.when(F.abs(area) < ZERO_AREA_TOLERANCE, 0.0).otherwise(area)
    )
    ratio = F.try_divide(finite("gross_area"), measured_area)
    return audited.select(
        "objectid", status, measured_area.alias("area_sqft"), ratio.alias("area_ratio")
    )


def _ring_edges(ring: Column) -> Column:
    return map_edges(ring, lambda start, end: record(start=start, end=end))


def _edge_bounds(edge: Column, axis: str) -> tuple[Column, Column]:
    endpoints = edge["start"][axis], edge["end"][axis]
    return F.least(*endpoints), F.greatest(*endpoints)


def _edges_cross(edge_a: Column, edge_b: Column) -> Column:
    """Return whether two edges intersect at a single point interior to both."""

    def bounds_overlap(axis: str) -> Column:
        (low_a, high_a), (low_b, high_b) = _edge_bounds(edge_a, axis), _edge_bounds(
            edge_b, axis
        )
        return (low_a < high_b) & (low_b < high_a)

    def separates(line: Column, edge: Column) -> Column:
        start_side, end_side = (
            F.signum(turn(line["start"], line["end"], edge[end]))
            for end in ("start", "end")
        )
        return start_side * end_side < 0

    return (
        bounds_overlap("x")
        & bounds_overlap("y")
        & separates(edge_a, edge_b)
        & separates(edge_b, edge_a)
    )


def _any_edges_cross(edges: Column) -> Column:
    def crosses_later_edge(edge: Column, index: Column) -> Column:
        return F.exists(
            F.slice(edges, index + 3, F.size(edges)),
            lambda later_edge: _edges_cross(edge, later_edge),
        )

    return F.array_contains(F.transform(edges, crosses_later_edge), True)


def _find_self_intersecting_parcels(rings: DataFrame, chunk_size: int) -> DataFrame:
    """Return the IDs of parcels with a self-intersecting ring.

    Each ring is split into chunks of consecutive edges, and only chunks with overlapping bounding boxes are
    compared. Each edge belongs to exactly one chunk, so no edge pair is generated twice.
    """
    ring_key = ["objectid", "ring_no"]
    edges = F.col("edges")
    chunk_start = F.explode(
        F.sequence(F.lit(1), F.size("ring") - 1, F.lit(chunk_size))
    ).alias("first")
    chunk = F.slice("ring", F.col("first"), chunk_size + 1)
    bbox = record(
        **{
            axis: record(low=F.array_min(chunk[axis]), high=F.array_max(chunk[axis]))
            for axis in "xy"
        }
    )
    chunks = rings.select("*", chunk_start).select(
        *ring_key, "first", bbox.alias("box"), _ring_edges(chunk).alias("edges")
    )

    later_chunks = chunks.toDF(
        *ring_key, "later_first", "later_box", "later_edges"
    ).hint("merge")
    pairs = lookup(chunks, later_chunks, ring_key, "inner").filter(
        F.col("first") <= F.col("later_first")
    )
    for axis in "xy":
        bounds = F.col("box")[axis]
        later_bounds = F.col("later_box")[axis]
        pairs = pairs.filter(
            (bounds["low"] < later_bounds["high"])
            & (later_bounds["low"] < bounds["high"])
        )

    pairs = hash_repartition(pairs, *ring_key, "first", "later_first").select(
        "*", F.posexplode(edges).alias("place", "edge")
    )
    remaining_edges = F.slice(edges, F.col("place") + 2, chunk_size)
    candidates = F.when(
        F.col("first") == F.col("later_first"), remaining_edges
    ).otherwise(F.col("later_edges"))
    edge_pairs = pairs.select(
        "objectid", "edge", F.explode(candidates).alias("partner")
    )
    return (
        edge_pairs.filter(_edges_cross(F.col("edge"), F.col("partner")))
        .select("objectid")
        .distinct()
    )
