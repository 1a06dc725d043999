"""Price model jobs: feature preparation, training, scoring and reporting."""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.functions.parsing import to_utc_ntz
from lotwise.operators.roll import sales
from lotwise.sources.storage import materialize
from lotwise.sources.tables import read_table, read_tables, spread
from lotwise.sources.warehouse import Warehouse
from lotwise.valuation import estimates, features, reports
from lotwise.valuation.features import LABEL, is_held_out, filter_sold_homes
from lotwise.valuation.fitting import fit_model
from lotwise.valuation.model import LinearModel

__all__ = [
    "assessment_inputs",
    "training_set",
    "split_training",
    "encode_features",
    "train_price_model",
    "predict_current_assessments",
    "price_model_terms",
    "evaluate_model",
    "feature_correlations",
    "compare_feature_sets",
    "prediction_intervals",
    "explain_predictions",
    "model_equity_by_income",
    "challenger_price_model",
]

logger = logging.getLogger(__name__)

PRICE_MODEL = "home_price_model"
INPUTS_TABLE = "derived/assessment_inputs"
PREDICTIONS_TABLE = "derived/current_assessments"


def read_predictions(
    spark: SparkSession, data_dir: str, predictions_from: str | None
) -> DataFrame:
    """Read model predictions from the ``predictions_from`` warehouse, or the external ``value_estimates`` if None."""
    if predictions_from is None:
        return read_table(spark, data_dir, "value_estimates")
    predictions = Warehouse(spark, predictions_from).table(PREDICTIONS_TABLE).read()
    return predictions.select(
        "property_id",
        "predicted_value",
        to_utc_ntz("predicted_at").alias("predicted_at"),
    )


def store_price_model(homes: DataFrame, warehouse: Warehouse) -> None:
    """Fit the price model on the training set, save it, and log R-squared for the training and holdout sets."""
    split_sales = filter_sold_homes(homes).withColumn("held_out", is_held_out())
    model = fit_model(split_sales.filter(~F.col("held_out")))
    model.save(warehouse, PRICE_MODEL)
    for metrics in reports.evaluate(model, split_sales).collect():
        logger.info(
            "price model on %(sale_count)d %(subset)s sales: R² %(r2)s",
            metrics.asDict(),
        )


def store_predictions(homes: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the homes as assessment inputs, score them with the saved model, and overwrite the predictions."""
    model = LinearModel.load(warehouse, PRICE_MODEL)
    inputs = warehouse.table(INPUTS_TABLE).replace(homes.drop(LABEL))
    predictions = estimates.current_assessments(
        model, inputs, at=datetime.now(timezone.utc)
    )
    return warehouse.table(PREDICTIONS_TABLE).replace(predictions)


def assessment_inputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build ``derived/assessment_inputs``: the ten model features of every home, sold or not."""
    inputs = _read_home_features(spark, data_dir, "objectid").drop(LABEL)
    return (
        Warehouse(spark, output_dir)
        .table(INPUTS_TABLE)
        .replace(inputs)
        .drop("objectid")
    )


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select recent residential sales at market prices, with the ten model features."""
    return filter_sold_homes(_read_home_features(spark, data_dir))


def split_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag 20% of sales as the holdout set. Each account's assignment is stable across weekly runs."""
    home_sales = sales(
        read_table(spark, data_dir, "property_roll"), "objectid", "parcel_number"
    )
    return home_sales.select(
        "objectid", F.col("parcel_number").alias("property_id")
    ).withColumn("held_out", is_held_out())


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every home's features numerically, using category levels and imputation means fitted on the sales."""
    homes = _materialize_home_features(spark, data_dir, "objectid")
    return features.encode_features(
        filter_sold_homes(homes), homes.drop("property_id", LABEL).distinct()
    )


def train_price_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the price model, and return every sale with its fitted price from the saved model."""
    warehouse = Warehouse(spark, output_dir)
    homes = _materialize_home_features(spark, data_dir, "objectid")
    store_price_model(homes, warehouse)
    scored_sales = LinearModel.load(warehouse, PRICE_MODEL).predict(
        filter_sold_homes(homes), "fitted_price"
    )
    return scored_sales.select(
        "objectid",
        "property_id",
        LABEL,
        is_held_out().alias("held_out"),
        "fitted_price",
    )


def predict_current_assessments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build ``derived/current_assessments`` by scoring every home with the saved price model.

    If the warehouse has no model yet, one is trained first.
    """
    warehouse = Warehouse(spark, output_dir)
    homes = _materialize_home_features(spark, data_dir, "objectid")
    if not LinearModel.is_stored(warehouse, PRICE_MODEL):
        store_price_model(homes, warehouse)
    return store_predictions(homes, warehouse)


def price_model_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the terms of the model fitted on all sales, so that predictions can be reproduced by hand."""
    return fit_model(filter_sold_homes(_read_home_features(spark, data_dir))).terms(
        spark
    )


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the price model on the training and holdout sets."""
    split_sales = filter_sold_homes(
        _materialize_home_features(spark, data_dir)
    ).withColumn("held_out", is_held_out())
    return reports.evaluate(
        fit_model(split_sales.filter(~F.col("held_out"))), split_sales
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the price and nine candidate features to find useful or redundant ones."""
    homes = _read_home_features(
        spark, data_dir, "number_of_bedrooms", "number_of_rooms", "year_built"
    )
    return reports.correlations(reports.candidate_features(filter_sold_homes(homes)))


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the price model with feature groups removed or added to measure each group's contribution."""
    return reports.compare_feature_sets(
        filter_sold_homes(
            _read_home_features(spark, data_dir, "sale_date", "year_built")
        )
    )


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a predicted value and a 90% prediction interval for every home."""
    homes = _materialize_home_features(spark, data_dir, "objectid")
    intervals = estimates.with_intervals(
        fit_model(filter_sold_homes(homes)), filter_sold_homes(homes), homes
    )
    return intervals.select(
        "objectid", "predicted_value", "lower_value", "upper_value"
    ).distinct()


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose every home's prediction into feature contributions in dollars, so that an owner can check it."""
    homes = _materialize_home_features(spark, data_dir, "objectid")
    return reports.explain(
        fit_model(filter_sold_homes(homes)), homes, ["objectid"]
    ).distinct()


def model_equity_by_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the price model's errors across lower- and higher-income ZIP codes."""
    all_sales = filter_sold_homes(_materialize_home_features(spark, data_dir))
    return reports.equity_by_income(fit_model(all_sales), all_sales)


def challenger_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every home with a challenger model that uses the same features and never predicts a negative price."""
    homes = _materialize_home_features(spark, data_dir, "objectid").withColumn(
        "held_out", F.isnotnull(LABEL) & is_held_out()
    )
    predictions = estimates.with_challenger_value(
        filter_sold_homes(homes).filter(~F.col("held_out")), homes
    )
    return predictions.select("objectid", "held_out", "predicted_value").distinct()


def _read_home_features(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return features.home_features(
        *read_tables(spark, data_dir, "property_roll", "census_zip"), *columns
    )


def _materialize_home_features(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Materialize the home features, so that jobs that both fit and score parse them only once."""
    roll, census = read_tables(spark, data_dir, "property_roll", "census_zip")
    return materialize(
        features.home_features(spread(roll, "parcel_number"), census, *columns)
    )
