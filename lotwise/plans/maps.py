"""Map jobs: parcel features as a table and as GeoJSON, colour classes, and vector tiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.functions.geometry import polygons_to_geojson
from lotwise.operators import tiling
from lotwise.operators.assessments import (
    is_valid_assessment,
    get_latest_tax_year_values,
    typed,
)
from lotwise.operators.ingest import select_parcel_polygons, with_polygons
from lotwise.operators.value_classes import classify, fit_breaks
from lotwise.plans.publishing import publish_features, published_features
from lotwise.plans.tile_publishing import publish_listed_tiles, publish_tiles
from lotwise.plans.valuation import read_predictions
from lotwise.sources.tables import read_table, read_tables
from lotwise.sources.warehouse import Warehouse

__all__ = [
    "property_tile_table",
    "parcel_features",
    "export_property_tile_info",
    "assign_tiles",
    "clip_tile_features",
    "generate_map_tiles",
    "publish_address_tiles",
    "value_classes",
    "fit_value_breaks",
]


def property_tile_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    predictions_from: str | None = None,
) -> DataFrame:
    """Build ``derived/property_tile_info``: each mapped parcel's address, geometry, prediction and current value."""
    parcels, assessments = read_tables(spark, data_dir, "parcels", "assessments")
    predictions = read_predictions(spark, data_dir, predictions_from)
    tile_info = tiling.tile_table(
        parcels,
        predictions,
        get_latest_tax_year_values(typed(assessments).filter(is_valid_assessment())),
    )
    return (
        Warehouse(spark, output_dir)
        .table("derived/property_tile_info")
        .replace(tile_info)
    )


def parcel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every parcel row with a GeoJSON ``geometry`` column, for tools that do not read WKT."""
    parcels = with_polygons(read_table(spark, data_dir, "parcels"))
    return parcels.withColumn("geometry", polygons_to_geojson("outline")).drop(
        "geog", "outline"
    )


def export_property_tile_info(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    predictions_from: str | None = None,
) -> DataFrame:
    """Export valued parcels as GeoJSON collections to ``exports/property_tile_info`` and return their features."""
    warehouse = Warehouse(spark, output_dir)
    publish_features(_read_valued_parcels(spark, data_dir, predictions_from), warehouse)
    properties_schema = "property_id string, predicted_value double, predicted_at string, market_value string"
    return published_features(warehouse).select(
        F.inline(F.array(F.from_json("properties", properties_schema))),
        F.get_json_object("geometry", "$.type").alias("geometry_type"),
        F.regexp_count("geometry", F.lit(r"[0-9]\]"))
        .cast("bigint")
        .alias("vertex_count"),
        "geometry",
    )


def assign_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tiles that intersect each parcel's bounding box at zoom levels 12 to 18."""
    return tiling.touched_tiles(
        select_parcel_polygons(read_table(spark, data_dir, "parcels")), ["objectid"]
    )


def clip_tile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip parcels to tiles in integer tile coordinates, dropping features smaller than one square unit."""
    clipped_features = tiling.tile_pieces(
        select_parcel_polygons(read_table(spark, data_dir, "parcels")), ["objectid"]
    )
    return clipped_features.filter(F.col("clipped_area") >= 1)


def generate_map_tiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    predictions_from: str | None = None,
) -> DataFrame:
    """Publish valued parcels as a new tile pyramid under ``public/maps`` and report each tile's contents."""
    return publish_tiles(
        _read_valued_parcels(spark, data_dir, predictions_from),
        Warehouse(spark, output_dir),
    )


def publish_address_tiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    predictions_from: str | None = None,
) -> DataFrame:
    """Tile ``derived/property_tile_info`` under ``public/address_maps``, so that a clicked parcel shows its address.

    Return a status per parcel and tile: ``drawn``, ``dropped`` (to limit tile size) or ``vanished``.
    """
    warehouse = Warehouse(spark, output_dir)
    tile_info = property_tile_table(spark, data_dir, warehouse.root, predictions_from)
    return publish_listed_tiles(
        with_polygons(tile_info).drop("geog"), "objectid", warehouse, "address_maps"
    )


def value_classes(
    spark: SparkSession, data_dir: str, predictions_from: str | None = None
) -> DataFrame:
    """Assign a value class and map colour to each predicted value."""
    return classify(
        read_predictions(spark, data_dir, predictions_from).select(
            "property_id", "predicted_value"
        )
    )


def fit_value_breaks(
    spark: SparkSession, data_dir: str, predictions_from: str | None = None
) -> DataFrame:
    """Refit the map's six colour classes to the predicted values, starting from the fixed breaks."""
    return fit_breaks(read_predictions(spark, data_dir, predictions_from))


def _read_valued_parcels(
    spark: SparkSession, data_dir: str, predictions_from: str | None
) -> DataFrame:
    parcels, assessments = read_tables(spark, data_dir, "parcels", "assessments")
    predictions = read_predictions(spark, data_dir, predictions_from)
    return tiling.valued_parcels(predictions, with_polygons(parcels), assessments)
