"""Parse assessments and derive each account's latest value, yearly values and full history.

The three date rules intentionally differ. Tax years come from ``assessment_date``. The published history
prefers ``market_value_date``. The "latest" row is selected by comparing ``market_value_date`` as a string.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions.columns import with_columns_no_pushdown
from lotwise.functions.parsing import instant, number, extract_year
from lotwise.functions.text import is_non_empty
from lotwise.operators.grouping import (
    GROUP_LIMIT,
    HotKeys,
    top_row_per_group,
    salted_lookup,
    split_by_group_size,
    with_exclusive_prefix_sum,
)
from lotwise.operators.roll import SALE_RULES, SaleRules, get_latest_accounts
from lotwise.sources.storage import materialize

YEARLY_KEY = ["tax_year", "property_id"]
# Keep the latest assessment per account and year, breaking ties by the larger value.
YEARLY_RANK = ["assessed_at", "assessed_value"]


def typed(assessments: DataFrame) -> DataFrame:
    """Add ``assessed_value``, ``assessed_at`` and ``tax_year``, each null if its source string fails to parse."""
    parsed = with_columns_no_pushdown(
        assessments,
        assessed_value=number("market_value"),
        assessed_at=instant("assessment_date"),
    )
    return parsed.withColumn("tax_year", extract_year("assessed_at"))


def filter_positive_values(assessments: DataFrame) -> DataFrame:
    """Keep rows with a positive value, adding ``assessed_value`` and ``tax_year`` if missing. The core table has both."""
    is_typed = {"assessed_value", "tax_year"} <= set(assessments.columns)
    return (assessments if is_typed else typed(assessments)).filter(
        F.col("assessed_value") > 0
    )


def assessed_value(assessments: DataFrame) -> Column:
    """Return ``market_value`` as a number, reusing the parsed ``assessed_value`` column if present."""
    return (
        F.col("assessed_value")
        if "assessed_value" in assessments.columns
        else number("market_value")
    )


def is_valid_assessment() -> Column:
    """Check whether a parsed row has an account ID, a date and a positive value. The result is never null."""
    value = F.col("assessed_value")
    return (
        is_non_empty("property_id")
        & F.col("assessed_at").isNotNull()
        & value.isNotNull()
        & (value > 0)
    )


def latest(assessments: DataFrame, **totals: Column) -> DataFrame:
    """Return the raw ``market_value`` and ``market_value_date`` of each account's latest row, even if malformed.

    Rows are ranked by date string, then numeric value, then value string, all descending. This is a single
    aggregation, so it also supports streaming. ``totals`` are additional aggregates computed per account.
    """
    sort_key = F.struct(
        "market_value_date", assessed_value(assessments).alias("amount"), "market_value"
    )
    grouped = assessments.filter(is_non_empty("property_id")).groupBy("property_id")
    aggregated = grouped.agg(
        F.max(sort_key).alias("latest"),
        *(expr.alias(name) for name, expr in totals.items()),
    )
    return aggregated.select(
        "property_id", "latest.market_value", "latest.market_value_date", *totals
    )


def get_latest_values(assessments: DataFrame) -> DataFrame:
    """Return ``(property_id, market_value)`` from each account's latest row. Non-numeric values become null."""
    return with_columns_no_pushdown(
        latest(assessments).drop("market_value_date"),
        market_value=number("market_value"),
    )


def yearly_values(assessments: DataFrame) -> DataFrame:
    """Return the latest valid ``(tax_year, property_id, assessed_at, assessed_value)`` per account and year."""
    valid_assessments = (
        typed(assessments)
        .filter(is_valid_assessment())
        .select(*YEARLY_KEY, *YEARLY_RANK)
    )
    return top_row_per_group(valid_assessments, YEARLY_KEY, YEARLY_RANK)


def get_latest_tax_year_values(df: DataFrame) -> DataFrame:
    """Return ``(property_id, tax_year, assessed_value)`` for each account's latest assessment. Expects parsed rows."""
    latest_rows = top_row_per_group(
        df.select("property_id", *YEARLY_RANK), ["property_id"], YEARLY_RANK
    )
    return latest_rows.select(
        "property_id", extract_year("assessed_at").alias("tax_year"), "assessed_value"
    )


def year_over_year(yearly: DataFrame) -> DataFrame:
    """Compute the change from each account's previous available year. Expects at most one row per account and year."""
    account_window = Window.partitionBy("property_id").orderBy("tax_year")
    lagged = yearly.select(
        "property_id",
        "tax_year",
        "assessed_value",
        F.lag("tax_year").over(account_window).alias("previous_year"),
        F.lag("assessed_value").over(account_window).alias("previous_value"),
    )
    delta = F.col("assessed_value") - F.col("previous_value")
    return lagged.filter(F.col("previous_year").isNotNull()).withColumns(
        {"delta": delta, "pct": delta / F.col("previous_value") * 100}
    )


def join_assessments_as_of_sale(
    roll: DataFrame, assessments: DataFrame, rules: SaleRules = SALE_RULES
) -> DataFrame:
    """Join each account's last market sale to the latest assessment as of the sale and compute their ratio.

    Each account has one sale, so this as-of join reduces to an equi-join followed by an aggregation.
    """
    sales = with_columns_no_pushdown(
        get_latest_accounts(roll, "sale_date", "sale_price"),
        sold_at=instant("sale_date"),
        sale_price=number("sale_price"),
    ).filter(F.col("sold_at").isNotNull() & rules.is_market_price(F.col("sale_price")))
    valid_assessments = (
        typed(assessments)
        .filter(is_valid_assessment())
        .select("property_id", *YEARLY_RANK)
    )
    joined = HotKeys.of(assessments, ["property_id"]).lookup(
        valid_assessments, sales.select("property_id", "sold_at"), "inner"
    )
    values_at_sale = get_latest_tax_year_values(
        joined.filter(F.col("assessed_at") <= F.col("sold_at"))
    )
    return sales.join(values_at_sale, "property_id", "left").select(
        "property_id",
        extract_year("sold_at").alias("sale_year"),
        "sale_price",
        "tax_year",
        "assessed_value",
        (F.col("assessed_value") / F.col("sale_price")).alias("ratio"),
    )


def history_year() -> Column:
    """Return the published history year from ``market_value_date``, falling back to ``assessment_date``."""
    return extract_year(
        F.coalesce(instant("market_value_date"), instant("assessment_date"))
    )


def select_history_observations(assessments: DataFrame) -> DataFrame:
    """Select ``(property_id, year, market_value)`` for rows eligible for the published history."""
    rows_with_id = assessments.filter(is_non_empty("property_id"))
    parsed = with_columns_no_pushdown(
        rows_with_id, year=history_year(), market_value=assessed_value(rows_with_id)
    )
    valid_rows = parsed.filter(F.col("year").isNotNull() & (F.col("market_value") > 0))
    return valid_rows.select("property_id", "year", "market_value")


def paginate_history(
    df: DataFrame,
    page_size: int = GROUP_LIMIT,
    parse: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Paginate each account's observations, sorted by year and value, as ``(property_id, skipped, entries)``.

    ``entries`` holds at most ``page_size`` observations and ``skipped`` counts those on earlier pages.
    Nearly every account fits on one page. Longer histories are run-length encoded, assigned offsets in
    parallel and split into pages, so no single task has to hold one in full.

    ``df`` is scanned multiple times. For raw input, ``parse`` converts rows to observations, only once per row.
    """
    entry = F.struct("year", "market_value")
    small_groups, large_groups = split_by_group_size(df, ["property_id"], page_size)
    pages = (
        parse(small_groups)
        .groupBy("property_id")
        .agg(
            F.lit(0).cast("bigint").alias("skipped"),
            F.sort_array(F.collect_list(entry)).alias("entries"),
        )
    )
    if large_groups is None:
        return pages

    entry_counts = (
        parse(large_groups).groupBy("property_id", "year", "market_value").count()
    )
    runs = with_exclusive_prefix_sum(
        entry_counts, ["property_id"], ["year", "market_value"], "count", limit=None
    )
    start = F.col("before")
    end = F.col("before") + F.col("count")
    page_offset = F.col("skipped")
    paged = runs.withColumn(
        "skipped",
        F.explode(F.sequence(start - start % page_size, end - 1, F.lit(page_size))),
    )
    repeat_count = (
        F.least(end, page_offset + page_size) - F.greatest(start, page_offset)
    ).cast("int")
    page_runs = F.sort_array(
        F.collect_list(F.struct(entry.alias("entry"), repeat_count.alias("copies")))
    )
    entries = F.flatten(
        F.transform(page_runs, lambda run: F.array_repeat(run["entry"], run["copies"]))
    )
    return pages.unionByName(
        paged.groupBy("property_id", "skipped").agg(entries.alias("entries"))
    )


def explode_history_pages(pages: DataFrame) -> DataFrame:
    """Explode pages into one ``(property_id, seq, year, market_value)`` row per entry, with a 1-based ``seq``."""
    entries = pages.select(
        "property_id", "skipped", F.posexplode("entries").alias("place", "entry")
    )
    return entries.select(
        "property_id", (F.col("skipped") + F.col("place") + 1).alias("seq"), "entry.*"
    )


def get_requested_histories(requests: DataFrame, assessments: DataFrame) -> DataFrame:
    """Return the history entries for each requested ``property_id``, or one row with ``seq`` 0 if it has none."""
    requested_ids = (
        requests.filter(is_non_empty("property_id")).select("property_id").distinct()
    )
    observations = materialize(
        select_history_observations(
            salted_lookup(assessments, requested_ids, ["property_id"], "left_semi")
        )
    )
    unmatched_ids = requested_ids.join(
        observations.select("property_id").distinct(), "property_id", "left_anti"
    )
    return explode_history_pages(paginate_history(observations)).unionByName(
        unmatched_ids.withColumn("seq", F.lit(0).cast("bigint")),
        allowMissingColumns=True,
    )
