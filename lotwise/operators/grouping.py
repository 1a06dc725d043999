"""Skew-tolerant joins, ranks and medians that scale even when one key holds a third of all rows.

A plain window or ``collect_list`` sends a whole group to one task. These operators either reduce each
group before the shuffle or split it across multiple tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lotwise.functions.columns import ColumnOrName, as_column
from lotwise.sources.storage import (
    broadcast_if_small,
    materialize,
    materialize_with_count,
)

# Maximum number of rows from one group assigned to a single task.
GROUP_LIMIT = 100_000
# Maximum number of keys to salt. Any remaining key holds less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 100_000
# Inverse rank error of the quantile sketch used to bound the median.
SKETCH_ACCURACY = 10_000


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Equi-join two DataFrames, allowing skewed keys in ``rows``, or on either side of an inner join.

    Unless a side is broadcast, adaptive query execution (AQE) splits skewed partitions. It only does so when
    both sides come directly from a shuffle and nothing downstream reuses the partitioning, which rules out
    the common case of a table just grouped by the join key. Adding a hash of the key to the join condition
    gives this join its own partitioning.
    """
    left_types = dict(rows.dtypes)
    right_types = dict(table.dtypes)
    if mismatched := [key for key in on if left_types[key] != right_types[key]]:
        raise TypeError(f"join keys differ in type: {', '.join(mismatched)}")

    key_aliases = {key: f"_other_{key}" for key in on}
    seed = F.lit(f"{how} {table.columns}")
    conditions = [
        F.xxhash64(seed, *key_aliases) == F.xxhash64(seed, *key_aliases.values())
    ]
    for key, right_key in key_aliases.items():
        conditions.append(
            F.equal_null(key, right_key)
            if null_safe
            else F.col(key) == F.col(right_key)
        )
    return rows.join(table.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


class HotKeys:
    """Detect keys with more than ``limit`` rows (default ``GROUP_LIMIT``) and salt them in joins.

    ``key_counts`` holds the key columns and ``count``. Unlike ``lookup``, salted joins do not rely on AQE,
    which cannot split the output of a single map task. Only key hashes are broadcast; a hash collision with
    a hot key just causes the other key to be salted too.
    """

    def __init__(self, key_counts: DataFrame, limit: int | None = None) -> None:
        self.keys = [name for name in key_counts.columns if name != "count"]
        count = F.col("count")
        limit = limit or GROUP_LIMIT
        hot_keys = (
            key_counts.filter(count > limit).orderBy(count.desc()).limit(MAX_HOT_KEYS)
        )
        salt_counts = dict(
            hot_keys.select(F.xxhash64(*self.keys), F.ceil(count / limit)).collect()
        )
        salt_table = pa.table(
            {"_key_hash": list(salt_counts), "_slices": list(salt_counts.values())}
        )
        self._slices = (
            F.broadcast(key_counts.sparkSession.createDataFrame(salt_table))
            if salt_counts
            else None
        )

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], limit: int | None = None
    ) -> HotKeys:
        """Detect hot keys by counting ``rows`` per key. Only the key columns are read."""
        return cls(rows.groupBy(*keys).count(), limit)

    def lookup(
        self,
        rows: DataFrame,
        table: DataFrame,
        how: str = "left",
        spread_by: Sequence[str] = (),
    ) -> DataFrame:
        """Join on the keys, salting hot keys in ``rows`` and replicating their ``table`` rows for each salt value.

        The salt is a hash of ``spread_by``, or of all columns, so it is deterministic across task retries.
        """
        if self._slices is None:
            return lookup(rows, table, self.keys, how)
        salt_count = F.coalesce("_slices", F.lit(1))
        salted = self._with_slice(
            rows, F.pmod(F.xxhash64(*(spread_by or rows.columns)), salt_count)
        )
        replicated = self._with_slice(
            table, F.explode(F.sequence(F.lit(0), salt_count - 1))
        )
        return lookup(salted, replicated, [*self.keys, "_slice"], how).drop("_slice")

    def _with_slice(self, df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.join(
            self._slices, F.xxhash64(*self.keys) == F.col("_key_hash"), "left"
        )
        return with_salt_counts.withColumn("_slice", salt).drop("_key_hash", "_slices")


def salted_lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Count the keys in ``rows``, then run ``lookup`` with the hot keys salted across tasks."""
    return HotKeys.of(rows, on).lookup(rows, table, how)


def top_row_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    rank_by: Sequence[ColumnOrName],
    **aggregates: Column,
) -> DataFrame:
    """Return the row with the highest ``rank_by`` values in each group. Nulls rank lowest.

    ``aggregates`` are computed over the whole group and added as columns, replacing any with the same name.
    """
    value_columns = [
        name for name in rows.columns if name not in keys and name not in aggregates
    ]
    top_row = F.max_by(F.struct(*value_columns), F.struct(*rank_by)).alias("_best")
    grouped = rows.groupBy(*keys).agg(
        top_row, *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return grouped.select(*keys, "_best.*", *aggregates)


def top_k(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in ``seq``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000 by default), Spark also applies
    the limit before the shuffle, so each task shuffles at most ``k`` rows of a skewed group.
    """
    ranked = rows.withColumn(
        "seq", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col("seq") <= k).withColumn(
        "seq", F.col("seq").cast("bigint")
    )


def split_by_group_size(
    rows: DataFrame, keys: Sequence[str], limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of groups with at most ``limit`` rows, and those of larger groups (``None`` if there are none)."""
    oversized = rows.groupBy(*keys).count().filter(F.col("count") > limit).select(*keys)
    large_keys, large_count = materialize_with_count(oversized, F.count("*"))
    if not large_count:
        return rows, None
    return (
        lookup(rows, large_keys, keys, "left_anti", null_safe=True),
        lookup(rows, large_keys, keys, "left_semi", null_safe=True),
    )


def with_exclusive_prefix_sum(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weight: ColumnOrName,
    limit: int | None = GROUP_LIMIT,
) -> DataFrame:
    """Add ``before``, the sum of ``weight`` over the group's preceding rows. ``order_by`` must have no ties.

    Groups with more than ``limit`` rows are split across tasks. Pass ``None`` if all are known to be large.
    """

    def exclusive_sum(value: Column, window: WindowSpec) -> Column:
        return (
            F.sum(value).over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            - value
        )

    def add_offset(local_sum: Column, offset: Column) -> Column:
        return local_sum + F.coalesce(offset, F.lit(0))

    return _with_preceding_window(
        rows,
        keys,
        order_by,
        as_column(weight),
        "before",
        exclusive_sum,
        F.sum,
        add_offset,
        limit,
    )


def with_lag(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: ColumnOrName,
    limit: int = GROUP_LIMIT,
) -> DataFrame:
    """Add ``previous``, the non-null ``value`` of the group's preceding row. ``order_by`` must have no ties."""

    def lag_value(value: Column, window: WindowSpec) -> Column:
        return F.lag(value).over(window)

    def last_value(value: Column) -> Column:
        return F.max_by(value, F.struct(*order_by))

    return _with_preceding_window(
        rows,
        keys,
        order_by,
        as_column(value),
        "previous",
        lag_value,
        last_value,
        F.coalesce,
        limit,
    )


def _with_preceding_window(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    name: str,
    window_fn: Callable[[Column, WindowSpec], Column],
    aggregate_fn: Callable[[Column], Column],
    combine_fn: Callable[[Column, Column], Column],
    limit: int | None,
) -> DataFrame:
    """Add a column computed by a window function over each group's preceding rows.

    Large groups are range-partitioned. ``window_fn`` runs within each partition, then again across the
    per-partition results of ``aggregate_fn``; ``combine_fn`` merges the two results.
    """

    def apply_partitioned(df: DataFrame) -> DataFrame:
        partitioned = materialize(
            df.repartitionByRange(*keys, *order_by).withColumn(
                "_slice", F.spark_partition_id()
            )
        )
        summaries = partitioned.groupBy(*keys, "_slice").agg(
            aggregate_fn(value).alias("_summary")
        )
        prefix = window_fn(
            F.col("_summary"), Window.partitionBy(*keys).orderBy("_slice")
        )
        prefixes = broadcast_if_small(
            summaries.select(*keys, "_slice", prefix.alias("_carried"))
        )
        local_results = partitioned.withColumn(
            name,
            window_fn(value, Window.partitionBy(*keys, "_slice").orderBy(*order_by)),
        )
        joined = lookup(local_results, prefixes, [*keys, "_slice"], null_safe=True)
        return joined.withColumn(name, combine_fn(F.col(name), F.col("_carried"))).drop(
            "_slice", "_carried"
        )

    if not keys or limit is None:
        return apply_partitioned(rows)
    small_groups, large_groups = split_by_group_size(materialize(rows), keys, limit)
    result = small_groups.withColumn(
        name, window_fn(value, Window.partitionBy(*keys).orderBy(*order_by))
    )
    return (
        result
        if large_groups is None
        else result.unionByName(apply_partitioned(large_groups))
    )


def exact_medians(
    rows: DataFrame,
    keys: Sequence[str],
    accuracy: int = SKETCH_ACCURACY,
    **measures: ColumnOrName,
) -> DataFrame:
    """Return one row per group that has values, with the exact median of each finite measure under its name.

    A quantile sketch first bounds the median of each large group. Values outside the bounds only need to be
    counted, so only the distinct values in about a thousandth of the group are shuffled and sorted.
    ``rows`` is scanned twice.
    """
    group_keys = [*keys, "_measure"]
    value = F.col("_value")
    bounds = F.col("_bracket")
    count = F.col("count")
    values = rows.select(
        *keys, F.posexplode(F.array(*measures.values())).alias("_measure", "_value")
    )
    values = values.filter(value.isNotNull())

    margin = min(4 / accuracy, 0.5)
    sketch = F.percentile_approx(value, [0.5 - margin, 0.5 + margin], accuracy)
    quantiles = values.groupBy(*group_keys).agg(
        sketch.alias("_bracket"), F.count("*").alias("count")
    )
    group_bounds = broadcast_if_small(
        quantiles.filter(count * margin > 1).drop("count")
    )
    clamped = F.least(F.greatest(value, bounds[0]), bounds[1]).alias("_value")
    value_counts = (
        lookup(values, group_bounds, group_keys, null_safe=True)
        .groupBy(*group_keys, clamped)
        .count()
    )

    value_window = Window.partitionBy(*group_keys).orderBy(value)
    ranked = value_counts.repartition(*keys).withColumns(
        {
            "_through": F.sum(count).over(value_window),
            "_size": F.sum(count).over(Window.partitionBy(*group_keys)),
        }
    )
    cumulative_count = F.col("_through")
    group_size = F.col("_size")
    median_rows = ranked.filter(
        (cumulative_count * 2 >= group_size)
        & ((cumulative_count - count) * 2 <= group_size)
    )
    medians = (
        F.avg(F.when(F.col("_measure") == index, value)).alias(name)
        for index, name in enumerate(measures)
    )
    return median_rows.groupBy(*keys).agg(*medians)
