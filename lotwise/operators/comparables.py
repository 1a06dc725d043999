"""Find the nearest recent sales for each home with an exact k-nearest-neighbour join at any density.

Sales are indexed in grid cells as wide as the search radius, and each cell lists only its first few sales by
account number. Each home computes distances to the listed sales in the surrounding cells, then searches a
finer grid only in cells whose unlisted sales could improve its result. Dense areas therefore need a few extra
iterations over their own homes, but never a cross join of their homes and sales.

Cell lists are grouped by patch of neighbouring cells before the join, so each iteration shuffles a home once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions.columns import let, record, with_columns_no_pushdown
from lotwise.operators.grouping import HotKeys, lookup, top_k
from lotwise.operators.roll import (
    SALE_RULES,
    SaleRules,
    get_latest_accounts,
    extract_points,
    select_homes,
)
from lotwise.sources.storage import materialize, materialize_with_count

LISTED_PER_CELL = 48
# Each iteration splits a cell into SUBDIVISION x SUBDIVISION subcells.
SUBDIVISION = 4
# Cells below this size in feet list all their sales, which guarantees termination.
SMALLEST_CELL = 0.001

_SITE = ["category_code", "x", "y"]
_CELL = ["category_code", "column", "row"]
_PATCH = ["category_code", "patch"]


def find_nearest_sales(
    roll: DataFrame,
    k: int = 5,
    radius_ft: int = 1000,
    rules: SaleRules = SALE_RULES,
    listed_per_cell: int = LISTED_PER_CELL,
) -> DataFrame:
    """Return each home's ``k`` nearest sales in the same category within ``radius_ft``, excluding its own.

    Distances are rounded to whole feet, and ties are broken by account number.
    """
    columns = ("category_code", "shape")
    latest_accounts = get_latest_accounts(
        roll, *columns, "total_livable_area", "sale_price", "sale_date"
    )
    homes = extract_points(
        select_homes(latest_accounts, "property_id", *columns, rules=rules)
    )
    homes = materialize(homes.filter(F.col("x").isNotNull()))

    # Homes at the same site share neighbours. Keep k + 1 because a home may match its own sale.
    sales = top_k(
        homes.filter(F.col("sale_price").isNotNull()), _SITE, ["property_id"], k + 1
    ).drop("seq")
    neighbours = _nearest(
        homes.select(*_SITE).distinct(), sales, k + 1, radius_ft, listed_per_cell
    )

    comparables = F.slice(
        F.filter("found", lambda sale: sale["comparable_id"] != F.col("property_id")),
        1,
        k,
    )
    joined = lookup(homes, neighbours.hint("merge"), _SITE)
    pairs = joined.select(
        "property_id", F.posexplode(comparables).alias("place", "sale")
    )
    seq = (F.col("place") + 1).cast("bigint").alias("seq")
    return pairs.select(
        "property_id", seq, "sale.comparable_id", "sale.distance_ft", "sale.sale_price"
    )


def _nearest(
    sites: DataFrame, sales: DataFrame, k: int, radius: int, listed_per_cell: int
) -> DataFrame:
    """Return each site with a ``found`` array of its ``k`` nearest sales, sorted by distance."""
    size = radius + 0.5
    initial_cells = _grid_cells_in_square(
        F.floor(F.col("x") / size) - 1, F.floor(F.col("y") / size) - 1, 3
    )
    empty_neighbours = F.array().cast(
        "array<struct<distance_ft:bigint,comparable_id:string,sale_price:double>>"
    )
    active_sites = materialize(sites).select(
        *_SITE, empty_neighbours.alias("found"), initial_cells.alias("cells")
    )
    is_active = F.size("cells") > 0
    result = None
    while True:
        indexed_sales = sales.withColumns(
            {"column": F.floor(F.col("x") / size), "row": F.floor(F.col("y") / size)}
        )
        cells = materialize(
            _aggregate_cells(
                indexed_sales, listed_per_cell if size >= SMALLEST_CELL else None
            )
        )
        searched, active_count = materialize_with_count(
            _search_cells(active_sites, cells, size, k, radius), F.count_if(is_active)
        )
        completed = searched.filter(~is_active).drop("cells")
        result = completed if result is None else result.unionByName(completed)
        if not active_count:
            return result
        sales = materialize(
            lookup(
                indexed_sales,
                cells.filter("has_more").select(*_CELL).hint("merge"),
                _CELL,
                "left_semi",
            )
        )
        active_sites = searched.filter(is_active)
        size = size / SUBDIVISION


def _grid_cells_in_square(first_column: Column, first_row: Column, side: int) -> Column:
    def cell_at(index: Column) -> Column:
        return record(
            column=first_column + index % side, row=first_row + F.floor(index / side)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(side * side - 1)), cell_at)


def _aggregate_cells(indexed_sales: DataFrame, limit: int | None) -> DataFrame:
    """Return each cell's first ``limit`` sales, a ``has_more`` flag and the bounding ``box`` of all its sales."""
    top_sales = (
        indexed_sales
        if limit is None
        else top_k(indexed_sales, _CELL, ["property_id"], limit)
    )
    sale = F.struct("property_id", "x", "y", "sale_price")
    cell_sales = top_sales.groupBy(*_CELL).agg(
        F.sort_array(F.collect_list(sale)).alias("sales")
    )
    bbox = record(west=F.min("x"), south=F.min("y"), east=F.max("x"), north=F.max("y"))
    cell_stats = indexed_sales.groupBy(*_CELL).agg(
        F.count("*").alias("sale_count"), bbox.alias("box")
    )
    has_more = F.col("sale_count") > F.size("sales")
    return cell_sales.join(cell_stats, _CELL).select(
        *_CELL, "sales", "box", has_more.alias("has_more")
    )


def _with_nearby_cells(
    active_sites: DataFrame, cells: DataFrame, size: float
) -> DataFrame:
    """Replace each site's ``cells`` with ``nearby``, the contents of all cells requested by sites in its patch."""
    patch = F.xxhash64(
        "category_code", *(F.floor(F.col(axis) / (size * SUBDIVISION)) for axis in "xy")
    )
    sites = active_sites.withColumn("patch", patch)
    requested_cells = sites.select(*_PATCH, F.inline("cells")).distinct()
    nearby = F.collect_list(
        F.struct("column", "row", "sales", "box", "has_more")
    ).alias("nearby")
    patches = (
        lookup(requested_cells, cells.hint("merge"), _CELL, "inner")
        .groupBy(*_PATCH)
        .agg(nearby)
    )
    return HotKeys.of(sites, _PATCH).lookup(
        sites.drop("cells"), patches.hint("merge"), spread_by=["x", "y"]
    )


def _search_cells(
    active_sites: DataFrame, cells: DataFrame, size: float, k: int, radius: int
) -> DataFrame:
    """Update each site's neighbours from the sales listed in its ``cells`` and select the subcells to search next."""
    kth_nearest = F.get("found", k - 1)
    search_radius = F.coalesce(kth_nearest["distance_ft"], F.lit(radius))

    def contains_site(cell: Column) -> Column:
        return (cell["column"] == F.floor(F.col("x") / size)) & (
            cell["row"] == F.floor(F.col("y") / size)
        )

    def update_neighbours(
        sites: DataFrame, cell_filter: Callable[[Column], Column]
    ) -> DataFrame:
        selected_cells = F.filter("nearby", cell_filter)
        candidates = with_columns_no_pushdown(
            sites, sales=F.flatten(selected_cells["sales"]), reach=search_radius
        )
        nearest = F.slice(
            F.array_distinct(F.sort_array(F.concat("found", _nearest_candidates(k)))),
            1,
            k,
        )
        return with_columns_no_pushdown(candidates, found=F.coalesce(nearest, "found"))

    # An unlisted sale is no closer than the bounding box and has a higher account number than the last listed sale.
    def needs_refinement(cell: Column) -> Column:
        lower_bound = record(
            distance_ft=_distance_to_box(cell["box"]),
            comparable_id=F.element_at(cell["sales"], -1)["property_id"],
        )
        cutoff = record(
            distance_ft=kth_nearest["distance_ft"],
            comparable_id=kth_nearest["comparable_id"],
        )
        return cell["has_more"] & F.when(
            kth_nearest.isNull(), lower_bound["distance_ft"] <= radius
        ).otherwise(lower_bound < cutoff)

    def subdivide(cell: Column) -> Column:
        return _grid_cells_in_square(
            cell["column"] * SUBDIVISION, cell["row"] * SUBDIVISION, SUBDIVISION
        )

    # Allow one extra foot for rounding at cell boundaries.
    def is_within_radius(cell: Column) -> Column:
        side = size / SUBDIVISION
        west = cell["column"] * side
        south = cell["row"] * side
        return (
            _distance_to_box(
                record(west=west, south=south, east=west + side, north=south + side)
            )
            <= search_radius + 1
        )

    # Search the site's own cell first, since its sales shrink the radius enough to prune most other cells.
    updated = update_neighbours(
        _with_nearby_cells(active_sites, cells, size), contains_site
    )
    updated = update_neighbours(
        updated,
        lambda cell: (_distance_to_box(cell["box"]) <= search_radius)
        & ~contains_site(cell),
    )
    next_cells = F.filter(
        F.flatten(F.transform(F.filter("nearby", needs_refinement), subdivide)),
        is_within_radius,
    )
    return updated.select(
        *_SITE, "found", F.coalesce(next_cells, F.array()).alias("cells")
    )


def _distance_to_box(bbox: Column) -> Column:
    """Return the distance from a site to a bounding box, rounded to whole feet."""

    def axis_distance(axis: str, low: str, high: str) -> Column:
        return F.greatest(bbox[low] - F.col(axis), F.col(axis) - bbox[high], F.lit(0))

    return _rounded_distance_ft(
        _squared_distance(
            axis_distance("x", "west", "east"), axis_distance("y", "south", "north")
        )
    )


def _nearest_candidates(k: int) -> Column:
    """Return a site's ``k`` nearest candidate ``sales`` within its search radius, ``reach``.

    Numbers sort much faster than structs, so the squared distances are sorted first to find a cutoff.
    """

    def squared_distance_to(sale: Column) -> Column:
        return _squared_distance(sale["x"] - F.col("x"), sale["y"] - F.col("y"))

    def to_comparable(sale: Column) -> Column:
        distance_ft = _rounded_distance_ft(squared_distance_to(sale))
        return record(
            distance_ft=distance_ft,
            comparable_id=sale["property_id"],
            sale_price=sale["sale_price"],
        )

    def prune_candidates(squared_distances: Column) -> Column:
        cutoff_ft = F.least(
            _rounded_distance_ft(F.get(F.sort_array(squared_distances), k - 1)), "reach"
        )
        return let(
            (cutoff_ft + 1) ** 2,
            lambda limit: F.filter(
                "sales", lambda _, index: squared_distances[index] < limit
            ),
        )

    nearest = F.slice(
        F.sort_array(
            F.transform(
                let(F.transform("sales", squared_distance_to), prune_candidates),
                to_comparable,
            )
        ),
        1,
        k,
    )
    return F.filter(nearest, lambda sale: sale["distance_ft"] <= F.col("reach"))


def _squared_distance(east: Column, north: Column) -> Column:
    return east**2 + north**2


def _rounded_distance_ft(squared_distance: Column) -> Column:
    return F.floor(F.sqrt(squared_distance) + 0.5)
