"""The point-in-polygon join, and parcel jobs based on it or on shared vertices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions.columns import let, record, with_columns_no_pushdown
from lotwise.functions.geometry import (
    MAX_LAT,
    MAX_LNG,
    bounding_box,
    map_edges,
    map_rings,
    vertex_count,
    get_vertices,
)
from lotwise.functions.text import is_non_empty
from lotwise.operators.gaps import get_max_predictions
from lotwise.operators.graph import connected_components
from lotwise.operators.grouping import lookup
from lotwise.operators.ingest import select_parcel_polygons, with_polygons
from lotwise.operators.roll import get_latest_accounts, with_coordinates
from lotwise.sources.storage import broadcast_if_small, materialize

# Grid cell sizes in degrees, from a few lots to a region. Each outline uses the finest grid on which it spans
# at most ``CELL_SPAN`` cells, which limits join fan-out for both large parks and dense blocks of row houses.
CELL_SIZES = (2.0**-11, 2.0**-8, 2.0**-5, 2.0**-2, 2.0)
CELL_SPAN = 4
CELL_COLUMNS = ["_size", "_column", "_row"]
# Outlines with more vertices than this have their edges indexed by horizontal band.
SMALL_OUTLINE_VERTICES = 16


def locate_points(
    points: DataFrame, outlines: DataFrame, *, fewer_points: bool = False
) -> DataFrame:
    """Join each point (``lng``, ``lat``) to every row whose ``outline`` contains it.

    Uses ray casting: a point is inside if an eastward ray crosses an odd number of edges of any one polygon.
    Edges include only their southern endpoint, so a point on a shared border belongs to exactly one side.
    Candidate pairs come from an equi-join on grid cells, and a point is only tested against edges near its
    latitude.

    The outlines are broadcast if small enough. With ``fewer_points``, the points are considered instead.
    """
    cells = _build_grid_index(outlines)
    probes = explode_point_cells(points)
    larger, smaller = (cells, probes) if fewer_points else (probes, cells)
    pairs = lookup(larger, broadcast_if_small(smaller), CELL_COLUMNS, "inner")
    return pairs.filter(_is_in_outline()).select(
        *points.columns, *outlines.drop("outline").columns
    )


def _is_in_outline() -> Column:
    lng, lat = F.col("lng"), F.col("lat")

    def crosses_ray(edge: Column) -> Column:
        low, high = edge["low"], edge["high"]
        crossing_lng = low["x"] + (lat - low["y"]) * (high["x"] - low["x"]) / (
            high["y"] - low["y"]
        )
        return (low["y"] <= lat) & (lat < high["y"]) & (lng < crossing_lng)

    candidate_edges = F.coalesce(
        F.col("_bands")[_band_index(lat) - _first_band()], _northward_edges("_polygons")
    )
    return F.when(
        _is_in_box(),
        F.exists(
            candidate_edges, lambda edges: F.size(F.filter(edges, crosses_ray)) % 2 == 1
        ),
    )


def choose_cell_size() -> Column:
    """Return the smallest of ``CELL_SIZES`` that fits the bounding box in the ``_box`` column."""
    bbox = F.col("_box")
    extent = F.greatest(bbox["east"] - bbox["west"], bbox["north"] - bbox["south"])
    return F.coalesce(
        *(F.when(extent <= CELL_SPAN * size, size) for size in CELL_SIZES),
        F.lit(CELL_SIZES[-1]),
    )


def explode_box_cells(boxes: DataFrame) -> DataFrame:
    """Explode each row into the grid cells (``CELL_COLUMNS``) of size ``_size`` that its ``_box`` touches."""
    for index_column, sides in {
        "_column": ("west", "east"),
        "_row": ("south", "north"),
    }.items():
        bounds = (F.floor(F.col("_box")[side] / F.col("_size")) for side in sides)
        boxes = boxes.withColumn(index_column, F.explode(F.sequence(*bounds)))
    return boxes


def explode_point_cells(points: DataFrame) -> DataFrame:
    """Explode each valid point into one row per grid size, with the cell that contains it."""
    lng = F.col("lng")
    lat = F.col("lat")
    size = F.col("_size")
    return (
        points.filter((F.abs(lng) <= MAX_LNG) & (F.abs(lat) <= MAX_LAT))
        .withColumn("_size", F.explode(F.lit(list(CELL_SIZES))))
        .withColumns({"_column": F.floor(lng / size), "_row": F.floor(lat / size)})
    )


def _is_in_box() -> Column:
    lng = F.col("lng")
    lat = F.col("lat")
    bbox = F.col("_box")
    return (
        (bbox["west"] <= lng)
        & (lng <= bbox["east"])
        & (bbox["south"] <= lat)
        & (lat < bbox["north"])
    )


def _build_grid_index(outlines: DataFrame) -> DataFrame:
    """Return one row per outline and bounding box cell, with its ``_polygons`` or, if large, the cell's ``_bands``."""
    south = F.col("_box.south")
    north = F.col("_box.north")
    num_vertices = vertex_count("outline")
    is_banded = F.col("_top_band") > 0
    with_bbox = with_columns_no_pushdown(
        outlines.filter(F.col("outline").isNotNull()),
        _box=record(**bounding_box("outline")),
        _top_band=F.when(
            num_vertices > SMALL_OUTLINE_VERTICES, F.ceil(F.sqrt(num_vertices))
        ).otherwise(0),
    )

    def with_band_range(edge: Column) -> Column:
        return record(
            edge=edge,
            first=_band_index(edge["low"]["y"]),
            last=_band_index(edge["high"]["y"]),
        )

    def group_edges_by_band(polygons: Column) -> Column:
        def get_band_edges(band: Column) -> Column:
            return F.transform(
                polygons,
                lambda edges: F.filter(
                    edges, lambda e: band.between(e.first, e.last)
                ).edge,
            )

        return F.transform(F.sequence(F.lit(0), "_top_band"), get_band_edges)

    edge_ranges = F.transform(
        _northward_edges("outline.polygons"),
        lambda edges: F.transform(edges, with_band_range),
    )
    indexed = with_columns_no_pushdown(
        with_bbox.filter(north > south),
        _size=choose_cell_size(),
        _polygons=F.when(~is_banded, F.col("outline.polygons")),
        _bands=F.when(is_banded, let(edge_ranges, group_edges_by_band)),
    )
    last_band = _band_index(F.least((F.col("_row") + 1) * F.col("_size"), north))
    cell_bands = F.slice("_bands", _first_band() + 1, last_band - _first_band() + 1)
    return explode_box_cells(indexed.drop("outline")).withColumn("_bands", cell_bands)


def _first_band() -> Column:
    return _band_index(F.greatest(F.col("_row") * F.col("_size"), F.col("_box.south")))


def _band_index(lat: Column) -> Column:
    south = F.col("_box.south")
    north = F.col("_box.north")
    return F.floor((lat - south) / (north - south) * F.col("_top_band")).cast("int")


def _northward_edges(polygons: str) -> Column:
    """Return each polygon's edges as ``struct<low, high>``, so the arithmetic is independent of ring orientation."""

    def orient_edge(start: Column, end: Column) -> Column:
        return F.when(start["y"] <= end["y"], record(low=start, high=end)).otherwise(
            record(low=end, high=start)
        )

    return F.transform(
        map_rings(polygons, lambda ring: map_edges(ring, orient_edge)),
        lambda rings: F.flatten(rings),
    )


def find_candidate_parcels(probes: DataFrame, parcels: DataFrame) -> DataFrame:
    """Return the parcels whose bounding box contains at least one probe point.

    ``probes`` is the output of ``explode_point_cells``. Only bounding boxes and geometry hashes are shuffled.
    """
    hashed = parcels.withColumn("_shape", F.xxhash64("geog"))
    boxes = with_columns_no_pushdown(
        with_polygons(hashed).filter(F.isnotnull("outline")),
        _box=record(**bounding_box("outline")),
    )
    cells = explode_box_cells(
        boxes.select("_shape", "_box", choose_cell_size().alias("_size"))
    )
    matches = lookup(cells, probes, CELL_COLUMNS, "inner").filter(_is_in_box())
    return lookup(
        hashed,
        broadcast_if_small(matches.select("_shape").distinct()),
        ["_shape"],
        "left_semi",
    ).drop("_shape")


def join_containing_parcels(
    points: DataFrame, parcels: DataFrame, *columns: str
) -> DataFrame:
    """Join each point to the ``objectid`` and ``columns`` of every distinct parcel that contains it.

    Parcels are prefiltered by bounding box. Popular locations are queried repeatedly and stacked parcels
    share an outline, so coordinates and outlines are both deduplicated before the point-in-polygon test.
    Only the matches are joined back to points and parcels.
    """
    digest = F.sha2("geog", 256).alias("digest")
    probes = broadcast_if_small(
        explode_point_cells(points.select("lng", "lat").distinct())
    )
    candidates = materialize(
        find_candidate_parcels(probes, parcels.select("objectid", *columns, "geog"))
    )
    outlines = with_polygons(candidates.select("geog").distinct()).select(
        digest, "outline"
    )
    matches = lookup(_build_grid_index(outlines), probes, CELL_COLUMNS, "inner").filter(
        _is_in_outline()
    )
    matches = matches.select("lng", "lat", "digest")
    matched_parcels = lookup(
        candidates.select("objectid", *columns, digest).distinct(),
        matches,
        ["digest"],
        "inner",
    ).drop("digest")
    return lookup(points, matched_parcels, ["lng", "lat"], "inner")


def join_first_containing_parcel(points: DataFrame, parcels: DataFrame) -> DataFrame:
    """Add to each point the ``parcel_count`` of containing parcels, and the first one's ``objectid`` and ``brt_id``.

    All three columns are null if no parcel contains the point. Parcels that share an outline are aggregated
    before the join, which avoids pairing every unit in a tower with each of its stacked parcels.
    """
    first = F.col("first")
    count = F.col("parcel_count")
    by_outline = (
        parcels.select("objectid", "brt_id", "geog")
        .distinct()
        .groupBy("geog")
        .agg(
            F.min(F.struct("objectid", "brt_id")).alias("first"),
            F.count("*").alias("parcel_count"),
        )
    )
    matches = locate_points(
        points.select("lng", "lat").distinct(),
        with_polygons(by_outline).drop("geog"),
        fewer_points=True,
    )
    by_point = matches.groupBy("lng", "lat").agg(
        F.min(first).alias("first"), F.sum(count).alias("parcel_count")
    )
    return lookup(
        points, by_point.select("lng", "lat", "first.*", count), ["lng", "lat"]
    )


def link_accounts(roll: DataFrame, parcels: DataFrame) -> DataFrame:
    """Link each account to a parcel with an outline, matching on ``brt_id`` and falling back to point-in-polygon."""
    parcels_with_id = select_parcel_polygons(
        parcels.filter(is_non_empty("brt_id")), "brt_id"
    )
    by_id = parcels_with_id.groupBy(F.col("brt_id").alias("property_id")).agg(
        F.min("objectid").alias("objectid"), F.count("*").alias("parcel_count")
    )
    accounts = materialize(
        get_latest_accounts(roll, "shape").join(by_id, "property_id", "left")
    )
    is_linked = F.col("objectid").isNotNull()
    by_point = join_first_containing_parcel(
        with_coordinates(accounts.filter(~is_linked).select("property_id", "shape")),
        parcels,
    )

    def select_links(df: DataFrame, method: str) -> DataFrame:
        return df.select(
            "property_id",
            F.when(is_linked, method).otherwise("none").alias("linked_by"),
            F.col("objectid").alias("parcel_objectid"),
            F.coalesce("parcel_count", F.lit(0)).alias("parcel_count"),
        )

    return select_links(accounts.filter(is_linked), "id").unionByName(
        select_links(by_point, "point")
    )


def compute_parcel_blocks(parcels: DataFrame, predictions: DataFrame) -> DataFrame:
    """For each parcel with an outline, return its block and the block's mean predicted value.

    A block is a connected component of parcels that share vertices. Parcels at a vertex are linked to the one
    with the lowest ID rather than pairwise, which gives the same components with one edge per parcel.
    """
    distinct_vertices = F.array_distinct(get_vertices("outline")).alias("corners")
    nodes = materialize(
        select_parcel_polygons(parcels, "brt_id").select(
            F.col("objectid").alias("node"), "brt_id", distinct_vertices
        )
    )
    vertices = nodes.select("node", F.inline("corners"))
    by_vertex = vertices.groupBy("x", "y").agg(
        F.min("node").alias("other"), F.count("*").alias("parcels")
    )
    edges = lookup(
        vertices, by_vertex.filter(F.col("parcels") > 1), ["x", "y"], "inner"
    )

    parcel_blocks = nodes.join(connected_components(edges), "node", "left").select(
        F.col("node").alias("objectid"),
        F.coalesce("component", "node").alias("block_id"),
        F.col("brt_id").alias("property_id"),
    )
    block_stats = (
        lookup(parcel_blocks, get_max_predictions(predictions), ["property_id"])
        .groupBy("block_id")
        .agg(
            F.count("*").alias("parcel_count"),
            F.avg("predicted_value").alias("block_value"),
        )
    )
    return lookup(parcel_blocks.drop("property_id"), block_stats, ["block_id"])


def extent_columns(padding: float = 0.0) -> list[Column]:
    """Return aggregates for the ``lng``/``lat`` bounding box, expanded on each side by ``padding`` times its size.

    A coordinate of zero marks a failed geocode, so such points are skipped like null ones.
    """
    is_geocoded = (F.col("lng") != 0) & (F.col("lat") != 0)
    bounds = {}
    for axis, low, high in (("lng", "west", "east"), ("lat", "south", "north")):
        value = F.when(is_geocoded, F.col(axis))
        margin = (F.max(value) - F.min(value)) * padding
        bounds[low], bounds[high] = F.min(value) - margin, F.max(value) + margin
    return [bounds[name].alias(name) for name in ("west", "south", "east", "north")]


def compute_extents(
    points: DataFrame, group_keys: Sequence[str], padding: float = 0.0
) -> DataFrame:
    """Compute each group's row count and the bounding box that the map zooms to."""
    return points.groupBy(*group_keys).agg(
        F.count("*").alias("property_count"), *extent_columns(padding)
    )
