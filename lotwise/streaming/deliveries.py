"""Streaming jobs that maintain tables derived from delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.functions.geometry import vertex_count
from lotwise.functions.text import is_non_empty
from lotwise.operators.deliveries import DELIVERY_ORDER, merged_rows, never_delivered
from lotwise.operators.grouping import top_row_per_group
from lotwise.operators.ingest import (
    FILE_COLUMNS,
    parse_parcel_files,
    parse_csv_records,
    with_polygons,
)
from lotwise.sources.storage import materialize
from lotwise.sources.tables import read_table, read_tables, spread, stream_table
from lotwise.sources.warehouse import Warehouse
from lotwise.streaming.runner import run_available_now
from lotwise.valuation.features import home_features, filter_sold_homes
from lotwise.valuation.fitting import fit_model
from lotwise.valuation.model import LinearModel

__all__ = ["stream_parcel_deliveries", "stream_score_properties"]

DELIVERY_MODEL = "delivery_price_model"


def stream_parcel_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each parcel's latest feature by landing time into ``live/parcels``, regardless of processing order.

    The table stores all attributes and the geometry; only the main columns are returned. Unreadable files
    and features without a parcel ID are written to ``quarantine/parcel_deliveries``.
    """
    warehouse = Warehouse(spark, output_dir)
    target = warehouse.table("live/parcels")
    key = ["parcel_id"]
    quarantine = warehouse.table("quarantine/parcel_deliveries")
    if not target.exists():
        initial = top_row_per_group(
            read_table(spark, data_dir, "parcels").filter(is_non_empty("parcel_id")),
            key,
            ["objectid"],
        )
        target.replace(
            never_delivered(with_polygons(initial)).withColumn(
                "delivery_count", F.lit(0).cast("bigint")
            )
        )

    def upsert_batch(files: DataFrame, batch_id: int) -> None:
        features = materialize(
            with_polygons(parse_parcel_files(spread(files, "file_id")))
        )
        reason = (
            F.when(F.isnull("feature_no"), "unreadable")
            .otherwise("no_parcel_id")
            .alias("reason")
        )
        quarantine.append(
            features.filter(~is_non_empty("parcel_id")).select(
                *FILE_COLUMNS, "feature_no", reason
            ),
            batch_id,
        )

        valid_features = features.filter(is_non_empty("parcel_id")).withColumnRenamed(
            "feature_no", "record_no"
        )
        updates = valid_features.withColumn("delivery_count", F.lit(1))
        total = F.sum("delivery_count")
        target.upsert(
            merged_rows(
                target.read(), updates, key, DELIVERY_ORDER, delivery_count=total
            ),
            key,
            batch_id,
        )

    run_available_now(
        stream_table(spark, data_dir, "raw_files", files_per_batch),
        "append",
        upsert_batch,
        warehouse,
        "parcels",
    )
    output_columns = (
        "parcel_id",
        "file_id",
        "delivery_count",
        "objectid",
        "brt_id",
        "address",
        "owner1",
    )
    return target.read().select(
        *output_columns, vertex_count("outline").alias("vertex_count")
    )


def stream_score_properties(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score every home in each property delivery and append the predictions to ``live/delivered_values``.

    The first run fits and saves a model on all sales in the property roll; later runs reuse it.
    """
    warehouse = Warehouse(spark, output_dir)
    roll, census = read_tables(spark, data_dir, "property_roll", "census_zip")
    if not LinearModel.is_stored(warehouse, DELIVERY_MODEL):
        fit_model(filter_sold_homes(home_features(roll, census))).save(
            warehouse, DELIVERY_MODEL
        )
    model = LinearModel.load(warehouse, DELIVERY_MODEL)
    schema = (
        "file_id bigint, record_no bigint, property_id string, predicted_value double"
    )
    target = warehouse.table("live/delivered_values", schema=schema)

    def score_batch(files: DataFrame, batch_id: int) -> None:
        records = parse_csv_records(spread(files, "file_id"), "properties")
        homes = home_features(records.filter("sound"), census, "file_id", "record_no")
        target.append(
            model.predict(homes).select(
                "file_id", "record_no", "property_id", "predicted_value"
            ),
            batch_id,
        )

    deliveries = stream_table(spark, data_dir, "raw_files", files_per_batch)
    run_available_now(deliveries, "append", score_batch, warehouse, "delivered_values")
    return target.read()
