"""Streaming jobs that maintain tables derived from the assessment feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.operators.assessments import is_valid_assessment, latest, typed
from lotwise.operators.distributions import tax_year_bins
from lotwise.operators.gaps import get_max_predictions
from lotwise.operators.grouping import salted_lookup
from lotwise.sources.storage import materialize
from lotwise.sources.tables import read_table, stream_table
from lotwise.sources.warehouse import Warehouse
from lotwise.streaming.runner import run_available_now, deduplicate_stream

__all__ = [
    "stream_tax_year_bins",
    "stream_latest_assessment",
    "stream_weekly_intake",
    "stream_value_alerts",
]

LATE_AFTER_DAYS = 30
# Alert when the assessed value is more than this many times the predicted value, or vice versa.
ALERT_FACTOR = 2


def stream_tax_year_bins(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update ``live/tax_year_bins``, deduplicating redelivered rows."""
    warehouse = Warehouse(spark, output_dir)
    feed = stream_table(spark, data_dir, "assessments", files_per_batch).drop(
        "received_at"
    )
    target = warehouse.table("live/tax_year_bins", schema=tax_year_bins(feed).schema)

    def merge_counts(batch_df: DataFrame, batch_id: int) -> None:
        bins = (
            tax_year_bins(batch_df)
            .union(target.read())
            .groupBy("tax_year", "upper_bound", "lower_bound")
        )
        target.replace(
            bins.agg(F.sum("property_count").alias("property_count")), batch_id
        )

    run_available_now(
        deduplicate_stream(feed), "update", merge_counts, warehouse, "tax_year_bins"
    )
    return target.read()


def stream_latest_assessment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep each account's latest assessment current in ``live/latest_assessments``, whatever the arrival order."""
    warehouse = Warehouse(spark, output_dir)
    feed = stream_table(spark, data_dir, "assessments", files_per_batch)
    updates = latest(
        feed, row_count=F.count("*"), last_received_at=F.max("received_at")
    )
    target = warehouse.table("live/latest_assessments", schema=updates.schema)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        target.upsert(batch_df, ["property_id"], batch_id)

    run_available_now(updates, "update", upsert_batch, warehouse, "latest_assessments")
    return target.read()


def stream_weekly_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update ``live/weekly_intake`` with weekly volume and invalid and late row counts. Weeks start on Monday."""
    warehouse = Warehouse(spark, output_dir)
    feed = typed(stream_table(spark, data_dir, "assessments", files_per_batch))
    is_late = F.col("received_at") > F.col("assessed_at") + F.make_dt_interval(
        F.lit(LATE_AFTER_DAYS)
    )
    weekly_stats = feed.groupBy(
        F.trunc(F.col("received_at").cast("date"), "week").alias("week_start")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(~is_valid_assessment()).alias("unusable_count"),
        F.count_if(is_valid_assessment() & is_late).alias("late_count"),
        F.sum(
            F.when(is_valid_assessment(), F.col("assessed_value")).otherwise(0.0)
        ).alias("total_value"),
    )
    target = warehouse.table("live/weekly_intake", schema=weekly_stats.schema)
    run_available_now(
        weekly_stats, "complete", target.replace, warehouse, "weekly_intake"
    )
    return target.read()


def stream_value_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append assessments that are more than double or less than half the prediction to ``live/value_alerts``.

    Only tax years in or after the year of the latest prediction are checked. Alerts are deduplicated.
    """
    warehouse = Warehouse(spark, output_dir)
    estimates = read_table(spark, data_dir, "value_estimates")
    market = F.col("market_value")
    predicted = F.col("predicted_value")
    predictions = materialize(get_max_predictions(estimates).filter(predicted > 0))
    min_tax_year = estimates.select(F.year(F.max("predicted_at"))).collect()[0][0]

    alert_key = ["property_id", "tax_year", "market_value"]
    feed = typed(stream_table(spark, data_dir, "assessments", files_per_batch))
    candidates = feed.filter(
        is_valid_assessment() & (F.col("tax_year") >= min_tax_year)
    )
    candidates = candidates.withColumn("market_value", F.col("assessed_value")).select(
        alert_key
    )

    schema = "property_id string, tax_year bigint, market_value double, predicted_value double, pct double"
    target = warehouse.table("live/value_alerts", schema=schema)
    is_outlier = (market > predicted * ALERT_FACTOR) | (
        market < predicted / ALERT_FACTOR
    )

    def append_new_alerts(batch_df: DataFrame, batch_id: int) -> None:
        joined = salted_lookup(
            batch_df.distinct(), predictions, ["property_id"], "inner"
        )
        alerts = joined.filter(is_outlier).withColumn(
            "pct", (market - predicted) / predicted * 100
        )
        target.append(alerts.join(target.read(), alert_key, "left_anti"), batch_id)

    run_available_now(
        candidates, "append", append_new_alerts, warehouse, "value_alerts"
    )
    return target.read()
