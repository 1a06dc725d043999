"""Market analysis: value trends and assessment-to-sale-price ratio studies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions.columns import let, record, with_columns_no_pushdown
from lotwise.functions.geometry import array_sum
from lotwise.functions.parsing import instant, number
from lotwise.functions.text import is_non_empty
from lotwise.operators.grouping import (
    HotKeys,
    exact_medians,
    lookup,
    split_by_group_size,
    with_exclusive_prefix_sum,
)
from lotwise.operators.roll import SaleRules, get_latest_accounts, sales
from lotwise.sources.storage import (
    broadcast_if_small,
    hash_repartition,
    materialize,
    materialize_with_count,
)

# ZIPs with more sales than this use distributed trimming, with one scan per pass.
TRIM_LIMIT = 20_000
# Prevents floating-point error from removing values exactly on the outlier threshold.
_TOLERANCE = 1e-9


def time_adjusted_sales(
    roll: DataFrame, years: range = range(2010, 2026), min_months: int = 24
) -> DataFrame:
    """Return each distinct sale in ``years`` with its price adjusted to December of the final year.

    The trend is the least-squares slope of log price per square foot by month. A ZIP with sales in at least
    ``min_months`` distinct months uses its own trend. All other sales fall back to the citywide trend.
    """
    distinct_sales = sales(
        roll,
        "objectid",
        "parcel_number",
        "zip_code",
        "sale_date",
        rules=SaleRules(first_year=""),
    ).distinct()
    dated_sales = with_columns_no_pushdown(
        distinct_sales, sold_at=instant("sale_date")
    ).filter(F.year("sold_at").between(years[0], years[-1]))
    dated_sales = materialize(
        dated_sales.withColumn(
            "months_ago", (years[-1] - F.year("sold_at")) * 12 + 12 - F.month("sold_at")
        )
    )

    months_ago = F.col("months_ago")
    slope = F.regr_slope(
        F.log(F.col("sale_price") / F.col("livable_area")), -months_ago
    )
    month_count = F.size(F.collect_set(months_ago))
    by_zip = dated_sales.filter(is_non_empty("zip_code")).groupBy("zip_code")
    zip_trends = by_zip.agg(
        F.when(month_count >= min_months, slope).alias("own_trend")
    ).dropna()
    trend = F.coalesce(
        "own_trend",
        dated_sales.select(F.when(month_count > 1, slope)).scalar(),
        F.lit(0.0),
    )
    with_trends = HotKeys.of(dated_sales, ["zip_code"]).lookup(dated_sales, zip_trends)
    return with_trends.select(
        "objectid",
        F.col("parcel_number").alias("property_id"),
        "zip_code",
        "sale_price",
        months_ago,
        F.when(F.isnull("own_trend"), "city").otherwise("zip").alias("basis"),
        trend.alias("monthly_trend"),
    ).withColumn(
        "adjusted_price",
        F.col("sale_price") * F.exp(F.col("monthly_trend") * months_ago),
    )


def compute_zip_trends(yearly_values: DataFrame, roll: DataFrame) -> DataFrame:
    """Compute the tax base, median value and median year-over-year growth per ZIP and tax year.

    Growth only includes accounts valued in both years.
    """
    value = F.col("assessed_value")
    year_window = Window.partitionBy("property_id").orderBy("tax_year")
    growth = F.when(
        F.lag("tax_year").over(year_window) == F.col("tax_year") - 1,
        value / F.lag(value).over(year_window),
    )
    account_zips = get_latest_accounts(roll, "zip_code").filter(
        is_non_empty("zip_code")
    )
    group_keys = ["zip_code", "tax_year"]
    values = materialize(
        yearly_values.withColumn("growth", growth)
        .join(account_zips, "property_id")
        .select(*group_keys, value, "growth")
    )

    totals = values.groupBy(*group_keys).agg(
        F.count("*").alias("property_count"),
        F.sum(value).alias("total_value"),
        F.count("growth").alias("paired_count"),
    )
    medians = exact_medians(
        values, group_keys, median_value=value, median_growth="growth"
    )
    return totals.join(medians, group_keys).select(
        *group_keys,
        "property_count",
        "total_value",
        "median_value",
        "paired_count",
        "median_growth",
    )


def compute_sale_ratios(roll: DataFrame) -> DataFrame:
    """Return ``(zip_code, sale_price, market_value, ratio)`` for each distinct sale with a positive market value."""
    distinct_sales = (
        sales(roll, "objectid", "zip_code", "market_value")
        .drop("livable_area")
        .distinct()
    )
    valid_sales = with_columns_no_pushdown(
        distinct_sales, market_value=number("market_value")
    ).filter(F.col("market_value") > 0)
    ratio = F.col("market_value") / F.col("sale_price")
    return valid_sales.select(
        "zip_code", "sale_price", "market_value", ratio.alias("ratio")
    )


def compute_ratio_study(ratios: DataFrame) -> DataFrame:
    """Compute the assessment level, uniformity (``cod``) and regressivity (``prd``) per ZIP.

    ``cod`` is the coefficient of dispersion around the median ratio and ``prd`` the price-related
    differential, the two standard measures of a sales ratio study.
    """
    ratio = F.col("ratio")
    median = F.col("median_ratio")
    zip_ratios = materialize(ratios.filter(is_non_empty("zip_code")))
    medians = broadcast_if_small(
        exact_medians(zip_ratios, ["zip_code"], median_ratio=ratio)
    )
    with_medians = lookup(zip_ratios, medians, ["zip_code"])
    study = with_medians.groupBy("zip_code").agg(
        F.count("*").alias("sale_count"),
        F.max(median).alias("median_ratio"),
        F.avg(ratio).alias("mean_ratio"),
        (F.sum("market_value") / F.sum("sale_price")).alias("weighted_ratio"),
        F.try_divide(F.avg(F.abs(ratio - median)) * 100, F.max(median)).alias("cod"),
    )
    return study.withColumn("prd", F.try_divide("mean_ratio", "weighted_ratio"))


def compute_ratio_by_decile(ratios: DataFrame) -> DataFrame:
    """Compute the median ratio and the share of over-assessed homes per sale price decile.

    Equal prices share a decile, so only the distinct prices are ranked.
    """
    ratios = materialize(ratios.drop("zip_code"))
    price_counts = with_exclusive_prefix_sum(
        ratios.groupBy("sale_price").count(), [], ["sale_price"], "count"
    )
    decile = (
        F.floor(F.col("before") * 10 / ratios.select(F.count("*")).scalar()) + 1
    ).cast("int")
    deciles = broadcast_if_small(
        price_counts.select("sale_price", decile.alias("decile"))
    )
    with_deciles = lookup(ratios, deciles, ["sale_price"], "inner")
    decile_stats = with_deciles.groupBy("decile").agg(
        F.count("*").alias("sale_count"),
        F.min("sale_price").alias("min_price"),
        F.max("sale_price").alias("max_price"),
        F.avg((F.col("market_value") > F.col("sale_price")).cast("int")).alias(
            "over_share"
        ),
    )
    return decile_stats.join(
        exact_medians(with_deciles, ["decile"], median_ratio="ratio"), "decile"
    ).select(
        "decile", "sale_count", "min_price", "max_price", "median_ratio", "over_share"
    )


def trim_outliers(
    roll: DataFrame, num_stddevs: float = 3.0, limit: int = TRIM_LIMIT
) -> DataFrame:
    """Summarize each ZIP's sales after iterative sigma clipping on log price per square foot.

    Each pass removes sales more than ``num_stddevs`` standard deviations from the mean of the remaining sales,
    until a pass removes none. ``rounds`` counts the passes that removed at least one sale.
    """
    distinct_sales = (
        sales(roll, "objectid", "zip_code").filter(is_non_empty("zip_code")).distinct()
    )
    prices = materialize(
        distinct_sales.select(
            "zip_code", (F.col("sale_price") / F.col("livable_area")).alias("price")
        )
    )
    small_groups, large_groups = split_by_group_size(prices, ["zip_code"], limit)
    trimmed = _trim_with_arrays(small_groups, num_stddevs)
    return (
        trimmed
        if large_groups is None
        else trimmed.unionByName(_trim_with_aggregations(large_groups, num_stddevs))
    )


def _trim_with_arrays(prices: DataFrame, num_stddevs: float) -> DataFrame:
    """Run all trimming passes in one expression, for ZIPs whose sales fit in an array.

    The retained values form a contiguous slice of the sorted array.
    """

    def trim_slice(state: Column, log_prices: Column) -> Column:
        def trim_around_mean(mean: Column) -> Column:
            def apply_threshold(threshold: Column) -> Column:
                below_count = F.size(
                    F.filter(log_prices, lambda log_price: mean - log_price > threshold)
                )
                outlier_count = below_count + F.size(
                    F.filter(log_prices, lambda log_price: log_price - mean > threshold)
                )
                passes = state["passes"] + (outlier_count > 0).cast("int")
                return record(
                    start=state["start"] + below_count,
                    length=state["length"] - outlier_count,
                    passes=passes,
                )

            variance = array_sum(
                F.transform(log_prices, lambda log_price: (log_price - mean) ** 2)
            ) / F.size(log_prices)
            return let(F.sqrt(variance) * num_stddevs + _TOLERANCE, apply_threshold)

        return let(array_sum(log_prices) / F.size(log_prices), trim_around_mean)

    def run_pass(state: Column, pass_index: Column) -> Column:
        next_state = let(
            F.slice("measures", state["start"], state["length"]),
            lambda log_prices: trim_slice(state, log_prices),
        )
        return F.when(state["passes"] == pass_index, next_state).otherwise(state)

    count = F.size("prices")
    final_state = F.col("kept")
    initial_state = record(start=F.lit(1), length=count, passes=F.lit(0))
    zip_prices = (
        hash_repartition(prices, "zip_code")
        .groupBy("zip_code")
        .agg(F.sort_array(F.collect_list("price")).alias("prices"))
    )
    zip_prices = with_columns_no_pushdown(
        zip_prices, measures=F.transform("prices", lambda price: F.log(price))
    )
    return with_columns_no_pushdown(
        zip_prices,
        kept=F.aggregate(F.sequence(F.lit(0), count - 1), initial_state, run_pass),
    ).select(
        "zip_code",
        count.cast("bigint").alias("sale_count"),
        final_state["length"].cast("bigint").alias("kept_count"),
        final_state["passes"].alias("rounds"),
        F.element_at("prices", final_state["start"]).alias("min_price_sqft"),
        F.element_at("prices", final_state["start"] + final_state["length"] - 1).alias(
            "max_price_sqft"
        ),
    )


def _trim_with_aggregations(prices: DataFrame, num_stddevs: float) -> DataFrame:
    """Trim outliers with one aggregation per pass, keeping only each ZIP's log price bounds between passes."""
    log_price = F.log("price")
    threshold = F.stddev_pop(log_price) * num_stddevs + _TOLERANCE
    aggregates = [
        F.count("*").alias("kept_count"),
        F.min("price").alias("min_price_sqft"),
        F.max("price").alias("max_price_sqft"),
        F.greatest(F.avg(log_price) - threshold, F.min(log_price)).alias("low"),
        F.least(F.avg(log_price) + threshold, F.max(log_price)).alias("high"),
    ]
    log_min = F.log("min_price_sqft")
    log_max = F.log("max_price_sqft")
    has_outliers = (log_min < log_max) & (
        (F.col("low") > log_min) | (F.col("high") < log_max)
    )

    zip_stats = prices.groupBy("zip_code").agg(
        F.count("*").alias("sale_count"), *aggregates
    )
    result, passes = None, 0
    while True:
        zip_stats, active_count = materialize_with_count(
            zip_stats, F.count_if(has_outliers)
        )
        converged = (
            zip_stats.filter(~has_outliers)
            .drop("low", "high")
            .withColumn("rounds", F.lit(passes))
        )
        result = converged if result is None else result.unionByName(converged)
        if not active_count:
            return result
        bounds = zip_stats.filter(has_outliers).select(
            "zip_code", "sale_count", "low", "high"
        )
        inliers = lookup(prices, bounds, ["zip_code"], "inner").filter(
            log_price.between(F.col("low"), F.col("high"))
        )
        zip_stats = inliers.groupBy("zip_code", "sale_count").agg(*aggregates)
        passes = passes + 1
