"""Jobs that merge weekly deliveries into warehouse tables and report the resulting changes.

The first merge initializes the target table from the input table, and later merges update it incrementally.
Merges are idempotent, and the result does not depend on how files are ordered or batched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.functions.text import is_non_empty
from lotwise.operators.assessments import (
    YEARLY_KEY,
    YEARLY_RANK,
    latest,
    typed,
    yearly_values,
)
from lotwise.operators.deliveries import (
    DELIVERY_ORDER,
    change_log,
    merged_rows,
    never_delivered,
    parcels_after,
)
from lotwise.operators.grouping import lookup
from lotwise.operators.ingest import FILE_COLUMNS, parse_parcel_files, parse_csv_records
from lotwise.operators.roll import get_latest_accounts
from lotwise.operators.tiling import TILE, parcels_on_tiles, stale_tiles, valued_parcels
from lotwise.plans.tile_publishing import publish_tiles
from lotwise.plans.valuation import read_predictions
from lotwise.sources.schemas import ROLL_COLUMNS
from lotwise.sources.storage import broadcast_if_small, materialize
from lotwise.sources.tables import read_table, read_tables
from lotwise.sources.warehouse import Warehouse

__all__ = [
    "upsert_property_roll",
    "merge_assessment_deliveries",
    "roll_change_log",
    "stale_map_tiles",
    "rebuild_stale_tiles",
]


def upsert_property_roll(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert property deliveries into ``core/accounts``, keeping the latest record for each account.

    The target table stores all columns. The result contains the main columns and whether each account was
    ``kept``, ``replaced`` or ``inserted``. Invalid records are written to ``quarantine/roll_deliveries``.
    """
    warehouse = Warehouse(spark, output_dir)
    target = warehouse.table("core/accounts")
    merge_key = ["property_id"]
    if not target.exists():
        initial_accounts = get_latest_accounts(
            read_table(spark, data_dir, "property_roll"), *ROLL_COLUMNS
        )
        target.replace(
            never_delivered(initial_accounts).withColumn(
                "on_starting_roll", F.lit(True)
            )
        )

    records = parse_csv_records(read_table(spark, data_dir, "raw_files"), "properties")
    valid_records = _validate_and_quarantine(
        records, warehouse, "roll_deliveries", no_account=~is_non_empty("parcel_number")
    )
    incoming = valid_records.withColumn("property_id", F.col("parcel_number"))
    on_starting_roll = F.col("on_starting_roll")
    target.upsert(
        merged_rows(
            target.read(),
            incoming,
            merge_key,
            DELIVERY_ORDER,
            on_starting_roll=F.max(on_starting_roll),
        ),
        merge_key,
    )

    outcome = (
        F.when(F.isnull("file_id"), "kept")
        .when(on_starting_roll, "replaced")
        .otherwise("inserted")
    )
    output_columns = (
        "objectid",
        "location",
        "zip_code",
        "owner_1",
        "market_value",
        "sale_price",
        "sale_date",
        "garage_spaces",
    )
    return target.read().select(
        "property_id", outcome.alias("outcome"), "file_id", *output_columns
    )


def merge_assessment_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge delivered assessments into ``core/yearly_values``; an older assessment never overwrites a newer one.

    The result reports whether each yearly value was ``kept``, ``updated`` or ``inserted``. Invalid records
    are written to ``quarantine/assessment_deliveries``.
    """
    warehouse = Warehouse(spark, output_dir)
    value = F.col("assessed_value")
    starting_value = F.col("starting_value")
    target = warehouse.table("core/yearly_values")
    if not target.exists():
        target.replace(
            yearly_values(read_table(spark, data_dir, "assessments")).withColumn(
                "starting_value", value
            )
        )

    records = parse_csv_records(read_table(spark, data_dir, "raw_files"), "assessments")
    incoming = _validate_and_quarantine(
        typed(records.withColumnRenamed("parcel_number", "property_id")),
        warehouse,
        "assessment_deliveries",
        no_account=~is_non_empty("property_id"),
        no_date=F.isnull("assessed_at"),
        no_value=value.isNull() | (value <= 0),
    )
    merged = merged_rows(
        target.read(),
        incoming,
        YEARLY_KEY,
        YEARLY_RANK,
        starting_value=F.max(starting_value),
    )
    target.upsert(merged, YEARLY_KEY)

    outcome = (
        F.when(starting_value.isNull(), "inserted")
        .when(starting_value != value, "updated")
        .otherwise("kept")
    )
    return target.read().select(*YEARLY_KEY, value, outcome.alias("outcome"))


def roll_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each delivered record's changes to an account's ownership, value, sale, use, size or condition."""
    return change_log(*read_tables(spark, data_dir, "property_roll", "raw_files"))


def stale_map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find map tiles that need rebuilding because they cover a delivered parcel's current or previous geometry."""
    return stale_tiles(
        read_table(spark, data_dir, "parcels"),
        _read_delivered_outlines(spark, data_dir),
    )


def rebuild_stale_tiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    predictions_from: str | None = None,
) -> DataFrame:
    """Apply parcel deliveries to the published map by rebuilding only the stale tiles."""
    parcels, assessments = read_tables(spark, data_dir, "parcels", "assessments")
    parcel_updates = _read_delivered_outlines(spark, data_dir)
    stale_tile_keys = materialize(stale_tiles(parcels, parcel_updates).select(TILE))
    current_parcels = parcels_after(
        parcels.select("parcel_id", "brt_id", "geog"), parcel_updates
    )
    affected_parcels = materialize(
        parcels_on_tiles(current_parcels, stale_tile_keys).select(
            "brt_id", "outline", "last_zoom"
        )
    )

    affected_ids = broadcast_if_small(
        affected_parcels.select(F.col("brt_id").alias("property_id")).distinct()
    )
    predictions = lookup(
        read_predictions(spark, data_dir, predictions_from),
        affected_ids,
        ["property_id"],
        "left_semi",
    )
    # The history can be heavily skewed towards one account, so reduce it to the latest row per account before joining.
    assessments = lookup(
        latest(assessments), affected_ids, ["property_id"], "left_semi"
    )
    features = valued_parcels(predictions, affected_parcels, assessments, "last_zoom")
    return publish_tiles(features, Warehouse(spark, output_dir), only=stale_tile_keys)


def _read_delivered_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    features = parse_parcel_files(read_table(spark, data_dir, "raw_files")).filter(
        is_non_empty("parcel_id")
    )
    return materialize(
        features.select(
            "parcel_id", "brt_id", "geog", "landed_at", "file_id", "feature_no"
        )
    )


def _validate_and_quarantine(
    records: DataFrame,
    warehouse: Warehouse,
    quarantine_table: str,
    **rejection_rules: Column,
) -> DataFrame:
    """Return well-formed records that match no rejection rule. Quarantine the rest with the first matching reason."""
    rejection_rules = {"unsound": ~F.col("sound"), **rejection_rules}
    checked = records.withColumn(
        "reason",
        F.coalesce(
            *(
                F.when(condition, reason)
                for reason, condition in rejection_rules.items()
            )
        ),
    )
    checked = materialize(
        checked.withColumn("record", F.when(F.isnotnull("reason"), F.col("record")))
    )
    rejected = checked.filter(F.isnotnull("reason")).select(
        *FILE_COLUMNS, "record_no", "reason", "record"
    )
    warehouse.table(f"quarantine/{quarantine_table}").upsert(
        rejected, ["file_id", "record_no"]
    )
    return checked.filter(F.isnull("reason"))
