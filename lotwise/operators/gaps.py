"""Compare predicted values with assessed values.

Each audience has its own formula. Assessors see market value minus prediction, the dashboard shows the
change from the last tax year, and owners see prediction minus market value. The formulas differ in sign,
percentage base and which values they treat as valid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions.parsing import finite
from lotwise.functions.text import dollars, is_non_empty, signed_percent
from lotwise.operators.assessments import (
    get_latest_tax_year_values,
    get_latest_values,
    typed,
)
from lotwise.operators.distributions import BIN_WIDTH, bin_start
from lotwise.operators.grouping import salted_lookup, top_k, with_exclusive_prefix_sum
from lotwise.operators.roll import get_latest_accounts


def get_max_predictions(predictions: DataFrame) -> DataFrame:
    """Return ``(property_id, predicted_value)`` with each account's maximum finite prediction, or null if none."""
    with_ids = predictions.filter(is_non_empty("property_id"))
    return with_ids.groupBy("property_id").agg(
        F.max(finite("predicted_value")).alias("predicted_value")
    )


def compute_market_gaps(predictions: DataFrame, assessments: DataFrame) -> DataFrame:
    """Subtract each prediction for an assessed account from its latest market value, if both are non-zero."""
    predicted = finite("predicted_value")
    market = F.col("market_value")
    delta_columns = _delta_columns(
        F.when(predicted != 0, predicted), F.when(market != 0, market)
    )
    return _with_market_value(predictions, assessments).withColumns(delta_columns)


def format_gap_cards(gaps: DataFrame) -> DataFrame:
    """Format the output of ``compute_market_gaps`` as display strings for the map's property cards."""
    return gaps.select(
        "property_id",
        dollars(finite("predicted_value")).alias("predicted_text"),
        dollars("market_value").alias("market_text"),
        dollars("delta", plus="+").alias("delta_text"),
        signed_percent("pct").alias("pct_text"),
        "delta_sign",
    )


def assessment_changes(predictions: DataFrame, assessments: DataFrame) -> DataFrame:
    """Compute the change from each predicted account's latest dated assessment to its maximum prediction."""
    valid_assessments = (
        typed(assessments)
        .filter(is_non_empty("property_id"))
        .dropna(subset=["assessed_at", "assessed_value"])
    )
    joined = get_max_predictions(predictions).join(
        get_latest_tax_year_values(valid_assessments), "property_id", "left"
    )
    return joined.select(
        "property_id",
        "tax_year",
        F.col("assessed_value").alias("tax_year_value"),
        F.col("predicted_value").alias("current_value"),
    ).withColumns(_delta_columns(F.col("tax_year_value"), F.col("current_value")))


def owner_summaries(predictions: DataFrame, assessments: DataFrame) -> DataFrame:
    """Report how far each prediction for an assessed account is above or below its market value.

    Owners are only shown positive values. Signed percentages round half toward positive infinity, so -12.5%
    is shown as 12% below.
    """
    predicted = F.col("predicted_value")
    market = F.col("market_value")
    display_values = _with_market_value(predictions, assessments).withColumns(
        {
            "predicted_value": F.when(finite(predicted) > 0, predicted),
            "market_value": F.when(market > 0, market),
        }
    )
    difference = predicted - market
    return display_values.withColumns(
        {
            "direction": F.when(difference >= 0, "above").when(difference < 0, "below"),
            "amount": F.floor(F.abs(difference)),
            "pct": F.abs(F.floor(difference / market * 100 + 0.5)),
        }
    )


def gap_distribution(
    predictions: DataFrame, assessments: DataFrame, bin_width: int = BIN_WIDTH
) -> DataFrame:
    """Bin accounts by market value minus prediction and return the count and mean gap per bin."""
    predicted = F.col("predicted_value")
    market = F.col("market_value")
    account_values = _join_account_values(predictions, assessments).filter(
        (predicted != 0) & (market != 0)
    )
    bins = account_values.groupBy(
        bin_start(market - predicted, bin_width).alias("lower_bound")
    ).agg(
        F.count("*").alias("property_count"),
        F.avg(market - predicted).alias("mean_gap"),
    )
    return bins.select(
        "lower_bound",
        (F.col("lower_bound") + bin_width).alias("upper_bound"),
        "property_count",
        "mean_gap",
    )


def review_queue(
    roll: DataFrame, predictions: DataFrame, assessments: DataFrame, limit: int = 100
) -> DataFrame:
    """Return the top ``limit`` accounts per ZIP by absolute gap between market value and prediction."""
    predicted = F.col("predicted_value")
    market = F.col("market_value")
    account_values = _join_account_values(predictions, assessments).filter(
        (predicted > 0) & (market > 0)
    )
    addresses = get_latest_accounts(roll, "zip_code", "location").filter(
        is_non_empty("zip_code")
    )
    gaps = addresses.join(account_values, "property_id").withColumns(
        _delta_columns(predicted, market)
    )
    return top_k(
        gaps, ["zip_code"], [F.abs("delta").desc(), "property_id"], limit
    ).select(
        "zip_code",
        "seq",
        "property_id",
        "location",
        "market_value",
        "predicted_value",
        "delta",
        "pct",
    )


def rank_gaps(homes: DataFrame, assessments: DataFrame) -> DataFrame:
    """Add each predicted home's latest ``market_value``, gap, and rank ``seq`` by absolute gap within its ZIP.

    Homes with a null or zero value are kept with a null gap and rank. Ties are broken by ``objectid``.
    """
    predicted = F.col("predicted_value")
    market = F.col("market_value")
    delta_columns = _delta_columns(
        F.when(predicted != 0, predicted), F.when(market != 0, market)
    )
    gaps = (
        salted_lookup(homes, get_latest_values(assessments), ["property_id"])
        .withColumns(delta_columns)
        .drop("delta_sign")
    )
    has_gap = F.col("delta").isNotNull()
    with_sort_key = gaps.withColumn("closeness", -F.abs("delta"))
    ranked = with_exclusive_prefix_sum(
        with_sort_key, ["zip_code"], ["closeness", "objectid"], has_gap.cast("int")
    )
    return ranked.select(
        *gaps.columns, F.when(has_gap, F.col("before") + 1).alias("seq")
    )


def _with_market_value(predictions: DataFrame, assessments: DataFrame) -> DataFrame:
    predicted_values = predictions.select("property_id", "predicted_value")
    return salted_lookup(
        predicted_values, get_latest_values(assessments), ["property_id"], "inner"
    )


def _join_account_values(predictions: DataFrame, assessments: DataFrame) -> DataFrame:
    return get_max_predictions(predictions).join(
        get_latest_values(assessments), "property_id"
    )


def _delta_columns(base: Column, value: Column) -> dict[str, Column]:
    delta = value - base
    return {
        "delta": delta,
        "pct": F.try_divide(delta, base) * 100,
        "delta_sign": F.signum(delta).cast("int"),
    }
