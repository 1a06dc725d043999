"""Name extraction, spatial joins and value aggregations for neighbourhoods, census tracts and ZIP areas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions.columns import let, record, with_columns_no_pushdown
from lotwise.functions.geometry import bounding_box, outline_from_geojson
from lotwise.functions.parsing import parse_json_object, number
from lotwise.functions.text import trim_whitespace
from lotwise.operators.gaps import get_max_predictions
from lotwise.operators.grouping import exact_medians
from lotwise.operators.roll import get_latest_accounts, with_coordinates
from lotwise.operators.spatial import locate_points
from lotwise.sources.storage import materialize

# Name attributes for each boundary layer in priority order, and the placeholder for unnamed areas.
NAME_ATTRIBUTES = {
    "neighborhood": ("MAPNAME", "NAME", "name"),
    "census": ("NAMELSAD10", "NAME10", "TRACTCE10", "GEOID10"),
    "zipcode": ("code", "CODE", "ZIP_CODE", "ZIPCODE"),
}
UNNAMED = "Unknown"


def parse_area_polygons(boundaries: DataFrame) -> DataFrame:
    """Replace ``geojson`` with the parsed ``outline``, which is null if the geometry is not a valid polygon."""
    return with_columns_no_pushdown(
        boundaries, outline=outline_from_geojson("geojson")
    ).drop("geojson")


def list_area_names(
    boundaries: DataFrame,
    name_attributes: Mapping[str, Sequence[str]] = NAME_ATTRIBUTES,
) -> DataFrame:
    """List each layer's distinct area names in order, with the bounding box of each name's first feature.

    Names that start with a number come first, in numeric order.
    """
    name = F.col("area_name")
    named_areas = with_columns_no_pushdown(
        parse_area_polygons(boundaries), area_name=_area_name(name_attributes)
    ).filter(name != UNNAMED)
    areas = named_areas.groupBy("kind", name).agg(
        F.count("*").alias("feature_count"),
        F.min(record(boundary_id="boundary_id", **bounding_box("outline"))).alias(
            "first"
        ),
    )
    leading_number = F.regexp_substr(
        name, F.lit(r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)")
    ).try_cast("double")
    layer_window = Window.partitionBy("kind").orderBy(
        leading_number.asc_nulls_last(), F.lower(name), name
    )
    return areas.select(
        "kind",
        name,
        F.row_number().over(layer_window).cast("bigint").alias("seq"),
        "feature_count",
        "first.*",
    )


def _area_name(name_attributes: Mapping[str, Sequence[str]]) -> Column:
    """Return the first non-empty scalar attribute, trying the layer's preferred keys and then source order."""

    def stringify_entry(entry: Column) -> Column:
        is_nested = F.schema_of_variant(entry["value"]).rlike(r"\A(?:OBJECT|ARRAY)")
        return record(
            key=entry["key"],
            text=F.when(~is_nested, trim_whitespace(entry["value"].try_cast("string"))),
        )

    def select_name(candidates: Column) -> Column:
        def filter_by_key(key: Column) -> Column:
            return F.filter(candidates, lambda attribute: attribute["key"] == key)

        keys = (
            F.when(F.col("kind") == kind, F.lit(list(names)))
            for kind, names in name_attributes.items()
        )
        preferred = F.flatten(F.transform(F.coalesce(*keys), filter_by_key))
        return F.coalesce(F.get(preferred, 0), F.get(candidates, 0))["text"]

    attributes = F.transform(
        F.map_entries(parse_json_object("attributes", "map<string,variant>")),
        stringify_entry,
    )
    return let(
        F.filter(attributes, lambda attribute: attribute["text"] != ""), select_name
    )


def spatial_join_areas(df: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Join each row to every area containing its ``shape``, replacing that column with ``boundary_id`` and ``kind``."""
    polygons = parse_area_polygons(boundaries.select("boundary_id", "kind", "geojson"))
    return locate_points(with_coordinates(df).drop("x", "y"), polygons).drop(
        "lng", "lat"
    )


def zip_mismatches(roll: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Return accounts inside named ZIP areas that all differ from their ``zip_code``, with the lowest such ZIP."""
    zip_areas = boundaries.filter(F.col("kind") == "zipcode")
    named_areas = with_columns_no_pushdown(
        zip_areas, area_zip=_area_name(NAME_ATTRIBUTES)
    ).filter(F.col("area_zip") != UNNAMED)
    points = with_coordinates(
        get_latest_accounts(roll, "location", "zip_code", "shape")
    )
    return (
        locate_points(
            points, parse_area_polygons(named_areas.select("area_zip", "geojson"))
        )
        .groupBy("property_id", "location", "zip_code")
        .agg(
            F.min("area_zip").alias("area_zip"),
            F.bool_or(F.equal_null("area_zip", "zip_code")).alias("agrees"),
        )
        .filter(~F.col("agrees"))
        .drop("agrees")
    )


def aggregate_area_values(
    roll: DataFrame, boundaries: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Compute account counts, total and median market value, and mean predicted value for every area."""
    market_value = F.col("market_value")
    account_values = (
        with_columns_no_pushdown(
            get_latest_accounts(roll, "shape", "market_value"),
            market_value=number(market_value),
        )
        .join(get_max_predictions(predictions), "property_id", "left")
        .select(
            "shape",
            F.when(market_value > 0, market_value).alias("market_value"),
            "predicted_value",
        )
    )
    area_accounts = materialize(
        spatial_join_areas(account_values, boundaries).drop("kind")
    )
    area_stats = area_accounts.groupBy("boundary_id").agg(
        F.count("*").alias("property_count"),
        F.sum(market_value).alias("total_value"),
        F.count("predicted_value").alias("estimated_count"),
        F.avg("predicted_value").alias("mean_predicted"),
    )
    metric_cols = (
        "property_count",
        "total_value",
        "median_value",
        "estimated_count",
        "mean_predicted",
    )
    return (
        boundaries.join(area_stats, "boundary_id", "left")
        .join(
            exact_medians(area_accounts, ["boundary_id"], median_value=market_value),
            "boundary_id",
            "left",
        )
        .select("boundary_id", "kind", *metric_cols)
        .fillna(0, ["property_count", "estimated_count"])
    )
