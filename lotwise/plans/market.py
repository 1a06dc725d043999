"""Market studies: value trends and assessment-to-sale-price ratios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwise.operators import market
from lotwise.operators.assessments import join_assessments_as_of_sale, yearly_values
from lotwise.sources.tables import read_table, read_tables

__all__ = [
    "zip_value_trends",
    "sales_ratio_study",
    "ratio_by_price_decile",
    "assessment_at_sale",
    "trim_sale_outliers",
    "time_adjust_sales",
]


def zip_value_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total assessed value, median value and like-for-like growth by ZIP code and tax year."""
    assessments, roll = read_tables(spark, data_dir, "assessments", "property_roll")
    return market.compute_zip_trends(yearly_values(assessments), roll)


def sales_ratio_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales ratio statistics per ZIP code: assessment level, uniformity (COD) and vertical equity (PRD)."""
    return market.compute_ratio_study(
        market.compute_sale_ratios(read_table(spark, data_dir, "property_roll"))
    )


def ratio_by_price_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales ratios by price decile to check for regressive assessments."""
    return market.compute_ratio_by_decile(
        market.compute_sale_ratios(read_table(spark, data_dir, "property_roll"))
    )


def assessment_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each account's latest sale to its assessment as of the sale date."""
    return join_assessments_as_of_sale(
        *read_tables(spark, data_dir, "property_roll", "assessments")
    )


def trim_sale_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim price-per-square-foot outliers in each ZIP code to catch typos that the fixed price limits miss."""
    return market.trim_outliers(read_table(spark, data_dir, "property_roll"))


def time_adjust_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust recent sale prices to the end of the assessment year using each ZIP code's market trend."""
    return market.time_adjusted_sales(read_table(spark, data_dir, "property_roll"))
