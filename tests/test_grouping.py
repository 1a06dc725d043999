import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lotwise.operators.grouping import (
    top_row_per_group,
    exact_medians,
    lookup,
    top_k,
    with_lag,
    with_exclusive_prefix_sum,
)
from lotwise.sources.storage import MAX_BROADCAST_ROWS, broadcast_if_small
from tests.support import assert_same_rows, configured, executed_plan, make_df

# Thresholds that make a few thousand rows behave like a table that is too large to broadcast.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(6)
    keys = ["hot"] * 4 + [None] * 2 + list("abcdef")
    return [
        (rng.choice(keys), position, rng.randrange(1, 9))
        for position in [None, *rng.sample(range(9999), 600)]
    ]


def sort_rows(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: -1 if row[1] is None else row[1])


def test_lookup_uses_skew_join_between_aggregations_on_the_join_key(spark):
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    facts_df = spark.range(60_000, numPartitions=8).select(
        skewed_key, F.sha1(F.col("id").cast("string")).alias("payload")
    )
    with configured(spark, LARGE_TABLE_SETTINGS):
        joined_df = lookup(facts_df, facts_df.groupBy("key").count(), ["key"])
        totals_df = joined_df.groupBy("key").agg(
            F.sum("count").alias("n"), F.max("payload").alias("last")
        )
        result_df = totals_df.agg(F.sum("n"), F.max("last"))
        assert result_df.collect()[0][0] == 20_000**2 + 40_000
    assert "skew=true" in executed_plan(result_df)


@pytest.mark.parametrize(
    ("size", "join"),
    [(MAX_BROADCAST_ROWS, "Broadcast"), (MAX_BROADCAST_ROWS + 1, "SortMerge")],
)
def test_broadcast_if_small_uses_actual_size_instead_of_estimate(spark, size, join):
    exploded_df = spark.range(1).select(
        F.explode(F.sequence(F.col("id"), F.col("id") + size - 1)).alias("id")
    )
    joined_df = lookup(spark.range(5), broadcast_if_small(exploded_df), ["id"], "inner")

    assert len(joined_df.collect()) == 5
    assert [
        strategy
        for strategy in ("Broadcast", "SortMerge")
        if strategy in executed_plan(joined_df)
    ] == [join]


def test_lookup_matches_null_keys_only_when_null_safe(spark):
    left_df = make_df(spark, "key double", [(None,), (-0.0,)])
    right_df = make_df(spark, "key double, value bigint", [(None, 1), (0.0, 2)])

    assert_same_rows(lookup(left_df, right_df, ["key"]), [(None, None), (0.0, 2)])
    assert_same_rows(
        lookup(left_df, right_df, ["key"], null_safe=True), [(None, 1), (0.0, 2)]
    )
    with pytest.raises(TypeError, match="key"):
        lookup(make_df(spark, "key bigint", []), right_df, ["key"])


def test_top_row_per_group_ranks_nulls_last(spark):
    df = make_df(
        spark,
        "key string, rank bigint, name string",
        [("a", None, "x"), ("a", -5, "y"), ("b", None, "z")],
    )
    assert_same_rows(
        top_row_per_group(df, ["key"], ["rank"], size=F.count("*")),
        [("a", -5, "y", 2), ("b", None, "z", 1)],
    )


def test_top_k_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100, numPartitions=4).withColumn("key", F.col("id") % 2)
    top_df = top_k(df, ["key"], [F.desc("id")], 2)

    assert_same_rows(top_df, [(98, 0, 1), (96, 0, 2), (99, 1, 1), (97, 1, 2)])
    assert "row_number(), 2, Partial" in executed_plan(top_df)


@pytest.mark.parametrize(("by", "limit"), [(["key"], 1000), (["key"], 70), ([], 1000)])
def test_exclusive_prefix_sum_is_independent_of_partitioning(spark, rows, by, limit):
    totals, expected = defaultdict(int), []
    for key, position, weight in sort_rows(rows):
        expected.append((key, position, weight, totals[key if by else ""]))
        totals[key if by else ""] += weight

    weighted_df = make_df(spark, "key string, place bigint, weight bigint", rows)
    assert_same_rows(
        with_exclusive_prefix_sum(weighted_df, by, ["place"], "weight", limit), expected
    )


@pytest.mark.parametrize("limit", [1000, 70])
def test_lag_carries_values_across_partition_boundaries(spark, rows, limit):
    previous_by_key, expected = {}, []
    for key, position, value in sort_rows(rows):
        expected.append((key, position, value, previous_by_key.get(key)))
        previous_by_key[key] = value

    df = make_df(spark, "key string, place bigint, value bigint", rows)
    assert_same_rows(with_lag(df, ["key"], ["place"], "value", limit), expected)


@pytest.mark.parametrize("accuracy", [10, 100, 10_000])
def test_medians_are_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = random.Random(7)
    groups = {
        str(size): [rng.lognormvariate(0, 3) for _ in range(size)]
        for size in [*range(1, 40), 5000, 5001]
    }
    groups |= {
        None: [1.0] * 500 + [2.0] * 500,
        "ties": [float(rng.randrange(3)) for _ in range(999)],
    }
    rows = [
        (key, value, None if key == "ties" else -value)
        for key, values in groups.items()
        for value in values
    ]
    df = make_df(
        spark,
        "key string, a double, b double",
        [*rng.sample(rows, len(rows)), ("blank", None, None)],
    )

    medians = {key: statistics.median(values) for key, values in groups.items()}
    expected = [
        (key, median, None if key == "ties" else -median)
        for key, median in medians.items()
    ]
    assert_same_rows(
        exact_medians(df, ["key"], accuracy, first="a", second="b"),
        expected,
        tolerance=1e-15,
    )


def test_broadcast_if_small_skips_data_that_is_small_only_on_disk(spark):
    wide_df = spark.range(100).withColumn(
        "texts", F.array_repeat(F.struct(F.repeat(F.lit("x"), 1000)), 1000)
    )
    assert "SortMergeJoin" in executed_plan(
        spark.range(100).join(broadcast_if_small(wide_df), "id")
    )
