"""Parse raw files into prepared rows and transform them into the core tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions.columns import (
    nested_literal,
    let,
    record,
    with_columns_no_pushdown,
)
from lotwise.functions.geometry import (
    GEOJSON_GEOMETRY,
    geojson_to_wkt,
    outline_from_wkt,
    point_to_wkt,
)
from lotwise.functions.parsing import number, whole_number
from lotwise.functions.text import is_non_empty
from lotwise.operators.assessments import typed
from lotwise.operators.roll import with_coordinates
from lotwise.sources.csv_files import csv_records
from lotwise.sources.geojson import collection_features
from lotwise.sources.schemas import CSV_COLUMNS, PARCEL_ATTRIBUTES

FILE_COLUMNS = ["file_id", "file_name", "landed_at"]


def parse_csv_records(raw_files: DataFrame, dataset: str, *columns: str) -> DataFrame:
    """Parse a dataset's CSV records, including malformed ones. ``columns`` defaults to all expected columns."""
    files = raw_files.filter(F.col("dataset") == dataset).select(*FILE_COLUMNS, "body")
    return csv_records(files, columns or CSV_COLUMNS[dataset])


def parse_parcel_files(raw_files: DataFrame) -> DataFrame:
    """Parse parcel files into one prepared row per feature, with its 1-based position in the file as ``feature_no``.

    A file that is not a GeoJSON collection produces a single row with a null ``feature_no``, so one pass
    yields both the parcels and the files to quarantine.
    """
    files = raw_files.filter(F.col("dataset") == "parcels").select(
        *FILE_COLUMNS, "body"
    )
    parsed_files = with_columns_no_pushdown(files, features=collection_features("body"))
    features = parsed_files.filter(~F.array_size("features").eqNullSafe(0)).select(
        *FILE_COLUMNS, F.posexplode_outer("features").alias("place", "feature")
    )
    feature_fields = features.select(
        *FILE_COLUMNS,
        (F.col("place") + 1).cast("bigint").alias("feature_no"),
        F.json_tuple("feature", "properties", "geometry").alias(
            "properties", "geometry"
        ),
    )
    return normalize_parcels(feature_fields)


def normalize_parcels(features: DataFrame) -> DataFrame:
    """Replace the JSON strings ``properties`` and ``geometry`` with the schema's attributes and WKT ``geog``.

    Attribute names are lowercased before matching. If names collide, the last value is used.
    """
    converters = {"string": F.col, "bigint": whole_number, "double": number}

    def extract_attributes(attributes: Column) -> Column:
        def select_values(reversed_entries: Column) -> Column:
            def get_value(name: Column) -> Column:
                return F.get(
                    reversed_entries["values"],
                    (F.array_position(reversed_entries["names"], name) - 1).cast("int"),
                )

            return F.transform(
                nested_literal(list(PARCEL_ATTRIBUTES), "array<string>"), get_value
            )

        names = F.transform(F.map_keys(attributes), lambda name: F.lower(name))
        return let(
            record(names=F.reverse(names), values=F.reverse(F.map_values(attributes))),
            select_values,
        )

    passthrough_columns = [
        name for name in features.columns if name not in ("properties", "geometry")
    ]
    parsed = with_columns_no_pushdown(
        features,
        properties=let(
            F.from_json("properties", "map<string,string>"), extract_attributes
        ),
        geog=let(F.from_json("geometry", GEOJSON_GEOMETRY), geojson_to_wkt),
    )
    flattened = parsed.selectExpr(
        "*",
        *(
            f"properties[{index}] AS {name}"
            for index, name in enumerate(PARCEL_ATTRIBUTES)
        ),
    )
    attributes = (
        converters[data_type](name).alias(name)
        for name, data_type in PARCEL_ATTRIBUTES.items()
    )
    return flattened.select(*passthrough_columns, *attributes, "geog")


def reproject_properties(roll: DataFrame, *, strict: bool = False) -> DataFrame:
    """Replace ``shape``, a point in state plane feet, with ``geog``, the same point as WKT in degrees."""
    reprojected = with_coordinates(roll, strict=strict)
    return reprojected.withColumn("geog", point_to_wkt("lng", "lat")).drop(
        "x", "y", "lng", "lat"
    )


def core_properties(source: DataFrame) -> DataFrame:
    """Prepend ``parcel_number`` as ``property_id`` to the source columns, without cleaning or deduplicating."""
    return source.select(F.col("parcel_number").alias("property_id"), "*")


def core_assessments(source: DataFrame) -> DataFrame:
    """Key assessments by ``property_id`` and add parsed ``assessed_value`` and ``tax_year``, keeping the raw strings."""
    return typed(source.withColumnRenamed("parcel_number", "property_id")).drop(
        "assessed_at"
    )


def core_parcels(source: DataFrame, *, strict: bool = False) -> DataFrame:
    """Prepend ``parcel_id`` as ``property_id`` to the attributes and parse the WKT ``geog`` into ``outline``.

    The join key for accounts is ``brt_id``; ``parcel_id`` is the water utility's own identifier. Invalid
    polygon WKT is kept in ``rejected_geog``, or fails the job if ``strict`` is set.
    """
    geog = F.col("geog")
    rejected = (
        F.raise_error(F.concat(F.lit("not an outline: "), geog)).cast("string")
        if strict
        else geog
    )
    parsed = with_polygons(source.select(F.col("parcel_id").alias("property_id"), "*"))
    return parsed.withColumn(
        "rejected_geog", F.when(is_non_empty(geog) & F.isnull("outline"), rejected)
    ).drop("geog")


def with_polygons(parcels: DataFrame) -> DataFrame:
    """Add ``outline``, parsed from ``geog``, or null if ``geog`` is not valid polygon WKT."""
    return with_columns_no_pushdown(parcels, outline=outline_from_wkt("geog"))


def select_parcel_polygons(parcels: DataFrame, *columns: str) -> DataFrame:
    """Select ``objectid``, ``columns`` and ``outline`` for each distinct parcel with a non-null ``outline``."""
    deduplicated = parcels.select(
        *dict.fromkeys(["objectid", *columns, "geog"])
    ).distinct()
    return (
        with_polygons(deduplicated)
        .filter(F.col("outline").isNotNull())
        .select("objectid", *columns, "outline")
    )
