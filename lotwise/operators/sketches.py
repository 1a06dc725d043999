"""Single-pass summaries of the assessment history that use a fixed amount of memory per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions.text import is_non_empty
from lotwise.operators.assessments import (
    is_valid_assessment,
    typed,
    filter_positive_values,
)
from lotwise.operators.distributions import BIN_WIDTH, bin_start

PERCENTILES = (1, 10, 25, 50, 75, 90, 99)
# Every scan task emits one sketch per bin. Salting spreads the merge of each bin's sketches over this many tasks.
MERGE_PARTITIONS = 64


def compute_value_quantiles(
    assessments: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 2000,
) -> DataFrame:
    """Compute approximate percentiles of assessed value per tax year, with rank error at most ``1 / accuracy``."""
    sketch = F.percentile_approx(
        "assessed_value", [percentile / 100 for percentile in percentiles], accuracy
    )
    valid = filter_positive_values(assessments).filter(F.col("tax_year").isNotNull())
    by_year = valid.groupBy("tax_year").agg(
        sketch.alias("assessed_value"), F.count("*").alias("row_count")
    )
    quantiles = F.arrays_zip(
        F.lit(list(percentiles)).alias("percentile"), "assessed_value"
    )
    return by_year.select("tax_year", F.inline(quantiles), "row_count")


def distinct_properties(
    assessments: DataFrame, bin_width: int = BIN_WIDTH, log_size: int = 14
) -> DataFrame:
    """Count rows and estimate distinct accounts per tax year and bin, per tax year, and overall.

    A theta sketch keeps the ``2 ** log_size`` smallest hashes of the IDs, so its estimate depends only on
    which IDs occur. It is exact below that size and has a standard error of 0.8% at the default. The rows
    are sketched once, by bin, and the totals are unions of those sketches.
    """
    valid = typed(assessments).filter(is_valid_assessment())
    salt = F.spark_partition_id() % MERGE_PARTITIONS
    binned = valid.withColumns(
        {"lower_bound": bin_start("assessed_value", bin_width), "salt": salt}
    )
    bins = binned.groupBy("tax_year", "lower_bound", "salt").agg(
        F.count("*").alias("rows"),
        F.theta_sketch_agg("property_id", log_size).alias("ids"),
    )
    # A rollup over empty input has no grand total row. Add an empty bin with a null tax year to guarantee one.
    empty_bin = valid.limit(0).agg(
        F.count("*").alias("rows"),
        F.theta_sketch_agg("property_id", log_size).alias("ids"),
    )
    totals = bins.unionByName(empty_bin, allowMissingColumns=True).rollup(
        "tax_year", "lower_bound"
    )
    estimate = F.theta_sketch_estimate(F.theta_union_agg("ids", log_size)).alias(
        "distinct_properties"
    )
    totals = totals.agg(
        F.sum("rows").alias("row_count"),
        estimate,
        F.grouping("tax_year").alias("is_overall"),
    )
    return totals.filter((F.col("row_count") > 0) | (F.col("is_overall") == 1)).drop(
        "is_overall"
    )


def heavy_accounts(assessments: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` accounts by row count, along with the total row count across all accounts.

    Counts are exact. Partial aggregation runs before the shuffle, so heavy hitters are the cheapest per row.
    """
    with_id = assessments.filter(is_non_empty("property_id"))
    counts = with_id.groupBy("property_id").agg(F.count("*").alias("estimated_rows"))
    sort_order = [F.desc("estimated_rows"), "property_id"]
    return (
        counts.orderBy(*sort_order)
        .limit(k)
        .select(
            F.row_number()
            .over(Window.orderBy(*sort_order))
            .cast("bigint")
            .alias("seq"),
            "property_id",
            "estimated_rows",
            counts.select(F.sum("estimated_rows")).scalar().alias("total_rows"),
        )
    )
