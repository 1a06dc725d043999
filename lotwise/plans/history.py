"""Assessment history jobs: yearly values per account, published time series and summary statistics for the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.operators import assessments, sketches
from lotwise.plans.publishing import HISTORY_TABLE, publish_histories
from lotwise.sources.tables import read_table, spread
from lotwise.sources.warehouse import Warehouse

__all__ = [
    "tax_year_assessments",
    "latest_assessment",
    "year_over_year_changes",
    "assessment_observations",
    "export_property_history",
    "lookup_history",
    "approx_value_quantiles",
    "approx_distinct_properties",
    "heavy_accounts",
]


def tax_year_assessments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build ``derived/tax_year_assessments`` with the latest assessed value per account and tax year."""
    yearly_values = assessments.yearly_values(
        read_table(spark, data_dir, "assessments")
    ).drop("assessed_at")
    return (
        Warehouse(spark, output_dir)
        .table("derived/tax_year_assessments")
        .replace(yearly_values)
    )


def latest_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest assessment for each account, comparing dates as strings for consistency with the map."""
    return assessments.latest(read_table(spark, data_dir, "assessments"))


def year_over_year_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's change in value since its previous assessed year, skipping over missing years."""
    return assessments.year_over_year(
        assessments.yearly_values(read_table(spark, data_dir, "assessments"))
    )


def assessment_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed year and value of each assessment that is valid for an account's public history."""
    return assessments.select_history_observations(
        read_table(spark, data_dir, "assessments")
    )


def export_property_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each account's history as ``public/property_history/{id}.json``, and list the files' entries."""
    warehouse = Warehouse(spark, output_dir)
    publish_histories(
        spread(
            read_table(spark, data_dir, "assessments"), "property_id", "market_value"
        ),
        warehouse,
    )
    return assessments.explode_history_pages(warehouse.table(HISTORY_TABLE).read())


def lookup_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each account with a detail request; ``seq`` is 0 for accounts with no history."""
    requests = read_table(spark, data_dir, "map_requests").filter(
        F.col("kind") == "detail"
    )
    return assessments.get_requested_histories(
        requests.withColumnRenamed("parcel_number", "property_id"),
        read_table(spark, data_dir, "assessments"),
    ).withColumnRenamed("property_id", "parcel_number")


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and six other percentiles of assessed value for every tax year."""
    return sketches.compute_value_quantiles(read_table(spark, data_dir, "assessments"))


def approx_distinct_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct accounts per bin, per year and across all years."""
    return sketches.distinct_properties(read_table(spark, data_dir, "assessments"))


def heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top ten accounts by assessment row count, which skew the bins and inflate history files."""
    return sketches.heavy_accounts(read_table(spark, data_dir, "assessments"))
