"""Geospatial jobs: reproject account locations, join them to areas and parcels, and group parcels into blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.functions.text import is_non_empty
from lotwise.operators import areas, spatial
from lotwise.operators.roll import get_latest_accounts, with_coordinates
from lotwise.operators.selections import MAP_PADDING
from lotwise.sources.tables import read_table, read_tables

__all__ = [
    "reproject_points",
    "zip_extents",
    "boundary_names",
    "assign_property_areas",
    "zip_mismatches",
    "area_value_summary",
    "locate_map_taps",
    "link_accounts_to_parcels",
    "group_parcel_blocks",
]


def reproject_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each roll record's coordinates in state plane feet and in degrees, or null if it has no point."""
    return with_coordinates(
        read_table(spark, data_dir, "property_roll").select(
            "objectid", "parcel_number", "shape"
        )
    )


def zip_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and padded bounding box of the accounts in each ZIP code on the roll."""
    accounts = get_latest_accounts(
        read_table(spark, data_dir, "property_roll"), "zip_code", "shape"
    ).filter(is_non_empty("zip_code"))
    return spatial.compute_extents(
        with_coordinates(accounts), ["zip_code"], MAP_PADDING
    )


def boundary_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the named areas of each boundary layer in menu order, with the extent to zoom to."""
    return areas.list_area_names(read_table(spark, data_dir, "boundaries"))


def assign_property_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account to every neighbourhood, census tract and ZIP area whose polygon contains its point."""
    roll, boundaries = read_tables(spark, data_dir, "property_roll", "boundaries")
    return areas.spatial_join_areas(get_latest_accounts(roll, "shape"), boundaries)


def zip_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List accounts whose ZIP code does not match their containing ZIP area, which the price model would misvalue."""
    return areas.zip_mismatches(
        *read_tables(spark, data_dir, "property_roll", "boundaries")
    )


def area_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the accounts' market and predicted values by area."""
    return areas.aggregate_area_values(
        *read_tables(spark, data_dir, "property_roll", "boundaries", "value_estimates")
    )


def locate_map_taps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all parcels that contain the location of each map tap."""
    requests, parcels = read_tables(spark, data_dir, "map_requests", "parcels")
    taps = (
        requests.filter(F.col("kind") == "tap")
        .select("request_id", "lng", "lat")
        .distinct()
    )
    return spatial.join_containing_parcels(taps, parcels, "brt_id", "address").drop(
        "lng", "lat"
    )


def link_accounts_to_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match accounts to parcels by ID, falling back to location, so that flats and unlinked lots appear on the map."""
    return spatial.link_accounts(
        *read_tables(spark, data_dir, "property_roll", "parcels")
    )


def group_parcel_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent parcels into blocks with a mean predicted value, for zooms at which lots are too small to see."""
    return spatial.compute_parcel_blocks(
        *read_tables(spark, data_dir, "parcels", "value_estimates")
    )
