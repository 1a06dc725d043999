"""Tests for sketches, stratified sampling, class breaks and the dashboard's worked examples."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from statistics import geometric_mean

import pytest
from pyspark.sql import functions as F

from lotwise.operators import gaps
from lotwise.operators.audits import profile_columns
from lotwise.operators.roll import stratified_sample
from lotwise.operators.sketches import PERCENTILES, distinct_properties
from lotwise.operators.value_classes import VALUE_BREAKS, fit_breaks
from lotwise.plans import history, sql_terms
from tests.support import assert_same_rows, connect_duckdb, make_df, collect_rows, table


def make_bins(spark, rows: list[tuple]):
    bins = make_df(
        spark, "tax_year bigint, lower_bound double, property_count bigint", rows
    )
    return bins.withColumn("upper_bound", F.col("lower_bound") + 50_000)


def test_quantiles_are_within_rank_error(spark, data_dir):
    valid_assessments = (
        f"{sql_terms.TYPED_ASSESSMENTS} WHERE value > 0 AND tax_year > 0"
    )
    query = f"SELECT tax_year, list(value ORDER BY value) FROM {valid_assessments} GROUP BY tax_year"
    values_by_year = dict(connect_duckdb(data_dir).sql(query).fetchall())
    quantiles = collect_rows(history.approx_value_quantiles(spark, data_dir))

    assert sorted(row[:2] for row in quantiles) == [
        (year, pct) for year in sorted(values_by_year) for pct in PERCENTILES
    ]
    for year, percentile, estimate, count in quantiles:
        assert count == len(values_by_year[year])
        assert (
            bisect_left(values_by_year[year], estimate)
            <= (percentile / 100 + 0.001) * count + 1
        )
        assert (
            bisect_right(values_by_year[year], estimate)
            >= (percentile / 100 - 0.001) * count - 1
        )


def test_distinct_counts_are_exact_for_small_groups(spark, data_dir):
    query = f"""
        SELECT tax_year, {sql_terms.bin_start("value")} AS bin, count(*), count(DISTINCT property_id)
        FROM {sql_terms.TYPED_ASSESSMENTS} WHERE value > 0 AND tax_year > 0 AND property_id <> '' GROUP BY ROLLUP (tax_year, bin)
    """
    assert_same_rows(
        history.approx_distinct_properties(spark, data_dir),
        connect_duckdb(data_dir).sql(query).fetchall(),
    )


def test_distinct_estimates_are_accurate_and_unaffected_by_duplicates_or_partitioning(
    spark,
):
    assessments = spark.range(120_000, numPartitions=1).select(
        F.col("id").cast("string").alias("property_id"),
        (F.col("id") % 2 * 50_000 + 1).cast("string").alias("market_value"),
        F.lit("2024-01-01").alias("assessment_date"),
    )
    baseline, with_duplicates = (
        distinct_properties(df).drop("row_count")
        for df in (assessments, assessments.union(assessments).repartition(5))
    )

    assert_same_rows(with_duplicates, collect_rows(baseline))
    assert sorted(row[2] for row in collect_rows(baseline)) == pytest.approx(
        [60_000, 60_000, 120_000, 120_000], rel=0.03
    )


def test_stratified_sample_has_exact_sizes_and_is_deterministic_per_seed(spark):
    strata = (
        [("70201", "1")] * 5000
        + [("70201", "2")] * 51
        + [(None, "1"), ("", "1")] * 25
        + [("x", None)]
    )
    roll = [
        {"parcel_number": f"{key:05d}", "zip_code": z, "category_code": c}
        for key, (z, c) in enumerate(strata)
    ]
    sample = collect_rows(
        stratified_sample(
            table(spark, "property_roll", [*roll, *roll[:99], {"parcel_number": ""}])
        )
    )

    stratum_sizes = {
        ("70201", "1"): 5000,
        ("70201", "2"): 51,
        ("", "1"): 50,
        ("x", ""): 1,
    }
    assert sorted((*row[:3], row[4]) for row in sample) == sorted(
        (*stratum, seq + 1, size)
        for stratum, size in stratum_sizes.items()
        for seq in range(math.ceil(size / 50))
    )
    assert len({row[3] for row in sample}) == len(sample)
    assert sum(row[5] for row in sample) == len(roll)
    assert all(
        10 < count < 40
        for count in Counter(
            int(row[3]) // 1250 for row in sample if row[4] == 5000
        ).values()
    )

    reversed_roll = table(spark, "property_roll", roll[::-1])
    assert_same_rows(stratified_sample(reversed_roll, slice_size=7), sample)
    assert set(collect_rows(stratified_sample(reversed_roll, seed=1))) != set(sample)


@pytest.mark.parametrize(("spread", "cells"), [(1.0, 1024), (1.0, 16), (0.05, 16)])
def test_fitted_breaks_match_reference_kmeans(spark, spread, cells):
    rng = random.Random(18)
    values = [rng.lognormvariate(12, spread) for _ in range(3000)] + [200_000.0] * 1500

    breaks = list(map(float, VALUE_BREAKS))
    for _ in range(20):
        classes = [
            [value for value in values if bisect_right(breaks, value) == index]
            for index in range(6)
        ]
        centroids = [members and geometric_mean(members) for members in classes]
        adjacent_centroids = zip(centroids, centroids[1:], breaks)
        breaks = [
            math.sqrt(low * high) if low and high else old_break
            for low, high, old_break in adjacent_centroids
        ]
    class_sizes = Counter(bisect_right(breaks, value) for value in values)
    expected = zip(
        range(1, 7),
        [None, *breaks],
        [*breaks, None],
        (class_sizes[index] for index in range(6)),
    )

    predictions = make_df(
        spark,
        "predicted_value double",
        [(value,) for value in [*values, 0.5, -1.0, None, math.inf]],
    )
    assert_same_rows(fit_breaks(predictions, cells=cells), expected)


def test_gap_cards_and_owner_summaries_use_different_baselines(spark):
    values = {
        "a": (2000.0, "2500"),
        "b": (175.0, "200"),
        "c": (-100.0, "-150"),
        "d": (0.0, "5"),
        "e": (None, "n/a"),
    }
    predictions = make_df(
        spark,
        "property_id string, predicted_value double",
        [(k, v[0]) for k, v in values.items()],
    )
    assessments = table(
        spark,
        "assessments",
        [{"property_id": k, "market_value": v[1]} for k, v in values.items()],
    )

    expected_cards = [
        ("a", "$2,000", "$2,500", "+$500", "+25.0%", 1),
        ("b", "$175", "$200", "+$25", "+14.3%", 1),
        ("c", "-$100", "-$150", "-$50", "+50.0%", -1),
        ("d", "$0", "$5", "—", "—", None),
        ("e", "—", "—", "—", "—", None),
    ]
    assert_same_rows(
        gaps.format_gap_cards(gaps.compute_market_gaps(predictions, assessments)),
        expected_cards,
    )
    summaries = (
        gaps.owner_summaries(predictions, assessments)
        .select("property_id", "direction", "amount", "pct")
        .dropna()
    )
    assert_same_rows(summaries, [("a", "below", 500, 20), ("b", "below", 25, 12)])


def test_profile_columns_handles_empty_table(spark):
    assert collect_rows(profile_columns(make_df(spark, "name string", []))) == [
        ("name", 0, 0, 0, 0, 0, None, None, None)
    ]
