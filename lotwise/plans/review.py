"""Assessment review jobs: prediction-to-assessment comparisons, review queues, and views of the property roll.

Predictions come from the external valuer by default. Set ``predictions_from`` to read the price model's
predictions from that warehouse instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.operators import gaps, roll
from lotwise.operators.comparables import find_nearest_sales
from lotwise.plans.valuation import (
    INPUTS_TABLE,
    read_predictions,
    store_predictions,
    store_price_model,
)
from lotwise.sources.storage import materialize
from lotwise.sources.tables import read_table, read_tables, spread
from lotwise.sources.warehouse import Warehouse
from lotwise.valuation.features import home_features

__all__ = [
    "review_gaps",
    "property_cards",
    "assessment_changes",
    "owner_summaries",
    "gap_distribution",
    "review_queue",
    "review_current_assessments",
    "review_sample",
    "property_listing",
    "lookup_properties",
    "zip_peers",
    "nearest_comparable_sales",
    "account_lineage",
]


def review_gaps(
    spark: SparkSession, data_dir: str, predictions_from: str | None = None
) -> DataFrame:
    """Compute the gap between each account's latest market value and its prediction, in dollars and percent."""
    return gaps.compute_market_gaps(
        *_read_predictions_and_assessments(spark, data_dir, predictions_from)
    )


def property_cards(
    spark: SparkSession, data_dir: str, predictions_from: str | None = None
) -> DataFrame:
    """Format the market value, predicted value and signed gap for the map's property card."""
    return gaps.format_gap_cards(review_gaps(spark, data_dir, predictions_from))


def assessment_changes(
    spark: SparkSession, data_dir: str, predictions_from: str | None = None
) -> DataFrame:
    """Compute how each account's value would change if its prediction replaced its latest assessment."""
    return gaps.assessment_changes(
        *_read_predictions_and_assessments(spark, data_dir, predictions_from)
    )


def owner_summaries(
    spark: SparkSession, data_dir: str, predictions_from: str | None = None
) -> DataFrame:
    """Build owner-facing summaries of how far each prediction is above or below the market value."""
    return gaps.owner_summaries(
        *_read_predictions_and_assessments(spark, data_dir, predictions_from)
    )


def gap_distribution(
    spark: SparkSession, data_dir: str, predictions_from: str | None = None
) -> DataFrame:
    """Count accounts in $50,000 bins of the gap between their latest market value and their prediction."""
    return gaps.gap_distribution(
        *_read_predictions_and_assessments(spark, data_dir, predictions_from)
    )


def review_queue(
    spark: SparkSession, data_dir: str, predictions_from: str | None = None
) -> DataFrame:
    """Return the top 100 accounts per ZIP code by absolute gap between latest assessment and prediction."""
    return gaps.review_queue(
        read_table(spark, data_dir, "property_roll"),
        *_read_predictions_and_assessments(spark, data_dir, predictions_from),
    )


def review_current_assessments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build ``derived/assessment_review`` from the price model's predictions, ranked by gap within each ZIP code."""
    warehouse = Warehouse(spark, output_dir)
    property_roll, census, assessments = read_tables(
        spark, data_dir, "property_roll", "census_zip", "assessments"
    )
    features = materialize(
        home_features(spread(property_roll, "objectid"), census, "objectid")
    )
    store_price_model(features, warehouse)
    predictions = (
        store_predictions(features, warehouse)
        .select("objectid", "predicted_value")
        .dropDuplicates(["objectid"])
    )
    inputs = (
        warehouse.table(INPUTS_TABLE)
        .read()
        .select("objectid", "property_id", "zip_code")
        .distinct()
    )
    ranked_gaps = gaps.rank_gaps(inputs.join(predictions, "objectid"), assessments)
    return warehouse.table("derived/assessment_review").replace(ranked_gaps)


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic 2% sample of accounts for manual review, stratified by ZIP code and category."""
    return roll.stratified_sample(read_table(spark, data_dir, "property_roll"))


def property_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the full property roll for publication: account, address, value, ZIP code and short building type."""
    return roll.build_listing(
        spread(read_table(spark, data_dir, "property_roll"), "objectid")
    )


def lookup_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join deduplicated detail requests to the current account records, dropping requests for unknown accounts."""
    requests = read_table(spark, data_dir, "map_requests").filter(
        F.col("kind") == "detail"
    )
    distinct_requests = requests.select("request_id", "parcel_number").distinct()
    return roll.lookup_property_details(
        distinct_requests, read_table(spark, data_dir, "property_roll")
    )


def zip_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each account, return the top five other accounts in its ZIP code by market value."""
    return roll.zip_peers(read_table(spark, data_dir, "property_roll"))


def nearest_comparable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each home's five nearest recent sales in the same category within 1000 feet, as evidence for appeals."""
    return find_nearest_sales(read_table(spark, data_dir, "property_roll"))


def account_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each account through its splits to its root account, so history can be tracked across renumbering."""
    return roll.resolve_lineage(read_table(spark, data_dir, "property_roll"))


def _read_predictions_and_assessments(
    spark: SparkSession, data_dir: str, predictions_from: str | None
) -> tuple[DataFrame, DataFrame]:
    return read_predictions(spark, data_dir, predictions_from), read_table(
        spark, data_dir, "assessments"
    )
