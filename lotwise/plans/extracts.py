"""Initial load: create the jobs' input tables from the publishers' full extracts."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotwise.functions.parsing import to_utc_ntz
from lotwise.operators.ingest import normalize_parcels
from lotwise.sources.csv_files import read_raw_csv
from lotwise.sources.geojson import read_geojson
from lotwise.sources.schemas import INPUT_TABLES


def import_roll(spark: SparkSession, csv_path: str, data_dir: str) -> None:
    """Create ``property_roll`` from the property CSV extract."""
    _create_table(read_raw_csv(spark, csv_path), data_dir, "property_roll")


def import_assessments(spark: SparkSession, csv_path: str, data_dir: str) -> None:
    """Create ``assessments`` from the assessment history CSV extract, setting ``received_at`` to the current time."""
    df = read_raw_csv(spark, csv_path).withColumnRenamed("parcel_number", "property_id")
    _create_table(
        df.withColumn("received_at", to_utc_ntz(F.current_timestamp())),
        data_dir,
        "assessments",
    )


def import_parcels(
    spark: SparkSession,
    geojson_path: str,
    data_dir: str,
    *,
    feature_per_line: bool = False,
) -> None:
    """Create ``parcels`` from the parcel map's GeoJSON."""
    _create_table(
        normalize_parcels(
            read_geojson(spark, geojson_path, feature_per_line=feature_per_line)
        ),
        data_dir,
        "parcels",
    )


def import_boundaries(
    spark: SparkSession, geojson_paths: Mapping[str, str], data_dir: str
) -> None:
    """Create ``boundaries`` from one GeoJSON file per kind of area. IDs are assigned in feature order."""
    layers = (
        read_geojson(spark, path).withColumn("kind", F.lit(kind))
        for kind, path in geojson_paths.items()
    )
    features = reduce(DataFrame.union, layers).withColumnsRenamed(
        {"properties": "attributes", "geometry": "geojson"}
    )
    _create_table(
        features.withColumn("boundary_id", F.monotonically_increasing_id()),
        data_dir,
        "boundaries",
    )


def _create_table(df: DataFrame, data_dir: str, table_name: str) -> None:
    """Write ``df`` with the declared schema, filling missing columns with null. Fails if the table already exists."""
    df.to(StructType.fromDDL(INPUT_TABLES[table_name])).write.parquet(
        f"{data_dir}/{table_name}.parquet"
    )
