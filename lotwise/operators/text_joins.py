"""Substring and edit-distance joins implemented as equi-joins.

Both joins use a blocking key, such as the house number of an address. In blocks with few search strings,
each one is compared with every text in the block. Skewed blocks are joined on substrings instead, so the
cost scales with the number of candidate matches rather than all pairs. Neither strategy misses a match.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions.columns import nested_literal
from lotwise.operators.grouping import lookup
from lotwise.sources.storage import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    materialize_with_count,
    task_count,
)

# Maximum number of search strings per block for direct pairwise comparison. Up to roughly this size,
# that is cheaper than shuffling each text once per substring.
DIRECT_NEEDLES = 512
DIRECT_TYPED_TEXTS = 32
# Number of text segments in each join key of the edit-distance join.
KEY_SEGMENTS = 3
# Approximate number of join keys that each task generates from its search strings.
KEYS_PER_TASK = 1_000_000

_LAYOUTS_TYPE = "array<struct<growth:int,places:array<int>,shifts:array<int>>>"


def join_containing(
    texts: DataFrame,
    needles: DataFrame,
    block: Sequence[str],
    direct_limit: int = DIRECT_NEEDLES,
) -> DataFrame:
    """Join rows within each block where the ``text`` column contains ``needle`` as a literal substring.

    In skewed blocks, each text is exploded into all substrings whose length matches a needle in the block.
    In other blocks, both sides use the empty string as the substring key.
    """
    text = F.col("text")
    needle = F.col("needle")
    length = F.col("_length")
    start = F.col("_start")
    skewed_blocks = _find_skewed_blocks(
        needles, block, direct_limit, F.collect_set(F.length(needle)).alias("_lengths")
    )

    last_start = F.when(length > 0, F.length(text) - length + 1).otherwise(1)
    substrings = (
        lookup(texts, skewed_blocks, block)
        .withColumn("_length", F.explode(F.coalesce("_lengths", F.lit([0]))))
        .withColumn(
            "_start",
            F.explode(F.when(last_start > 0, F.sequence(F.lit(1), last_start))),
        )
        .select(*texts.columns, start, F.substr(text, start, length).alias("_piece"))
    )
    substring_key = F.when(F.isnull("_lengths"), "").otherwise(needle).alias("_piece")
    keyed_needles = broadcast_if_small(
        lookup(needles, skewed_blocks, block).select(*needles.columns, substring_key)
    )
    is_first_match = F.when(F.col("_piece") == "", text.contains(needle)).otherwise(
        F.instr(text, needle) == start
    )
    return (
        lookup(substrings, keyed_needles, [*block, "_piece"], "inner")
        .filter(is_first_match)
        .drop("_piece", "_start")
    )


def join_similar(
    texts: DataFrame,
    queries: DataFrame,
    block: Sequence[str],
    max_edits: int,
    direct_limit: int = DIRECT_TYPED_TEXTS,
) -> DataFrame:
    """Fuzzy-join ``texts`` to ``queries`` by block where ``text`` and ``typed`` are at most ``max_edits`` apart.

    Returns distinct pairs with their Levenshtein ``distance``. In skewed blocks, each text is split into
    ``max_edits + KEY_SEGMENTS`` segments. The edits leave at least ``KEY_SEGMENTS`` segments unchanged, so every
    combination of that many is a join key. Each query generates keys at all offsets to which the edits could have
    shifted those segments (based on Li, Deng, Wang and Feng 2011, "Pass-Join").
    """
    queries = queries.select(*block, "typed").distinct()
    skewed_blocks = _find_skewed_blocks(
        queries, block, direct_limit, F.lit(True).alias("_crowded")
    )
    segment_count = max_edits + KEY_SEGMENTS

    def add_join_keys(
        df: DataFrame, column: str, edit_layouts: list[dict]
    ) -> DataFrame:
        layouts = nested_literal(edit_layouts, _LAYOUTS_TYPE)
        layout = F.col("_layout")
        length = F.length(column) - layout["growth"]
        segments = []
        for i in range(KEY_SEGMENTS):
            start, end = (
                (length * (layout["places"][i] + offset) / segment_count).cast("int")
                for offset in (0, 1)
            )
            segments.append(
                F.substr(column, start + layout["shifts"][i] + 1, end - start)
            )
        # The layout is null in non-skewed blocks, so all their texts get the same key.
        exploded = df.withColumn(
            "_layout", F.explode_outer(F.when(F.col("_crowded"), layouts))
        )
        return exploded.withColumn(
            "_key", F.xxhash64(length, layout["places"], *segments)
        ).drop("_layout", "_crowded")

    # A query explodes into dozens of keys. Size the tasks by key count, without collecting the keys in one task.
    text_layouts, query_layouts = (
        _enumerate_edit_layouts(segment_count, max_edits, deltas)
        for deltas in ([0], [-1, 0, 1])
    )
    key_count_expr = F.count("*") + F.count("_crowded") * (len(query_layouts) - 1)
    flagged_queries, key_count = materialize_with_count(
        lookup(queries, skewed_blocks, block), key_count_expr
    )
    if key_count <= MAX_BROADCAST_ROWS:
        keyed_queries = broadcast_if_small(
            add_join_keys(flagged_queries, "typed", query_layouts)
        )
    else:
        num_partitions = max(
            task_count(queries.sparkSession), key_count // KEYS_PER_TASK
        )
        keyed_queries = add_join_keys(
            flagged_queries.repartition(num_partitions, *block, "typed"),
            "typed",
            query_layouts,
        ).hint("merge")
    candidates = lookup(
        add_join_keys(lookup(texts, skewed_blocks, block), "text", text_layouts),
        keyed_queries,
        [*block, "_key"],
        "inner",
    )
    scored = candidates.select(
        *texts.columns,
        "typed",
        F.levenshtein("typed", "text", max_edits).alias("distance"),
    )
    return scored.filter(F.col("distance") >= 0).distinct()


def _find_skewed_blocks(
    queries: DataFrame, block: Sequence[str], limit: int, agg_expr: Column
) -> DataFrame:
    """Aggregate blocks with over ``limit`` queries. These are few, so broadcasting them keeps hot keys distributed."""
    block_stats = queries.groupBy(*block).agg(agg_expr, F.count("*").alias("_searches"))
    return broadcast_if_small(
        block_stats.filter(F.col("_searches") > limit).drop("_searches")
    )


def _enumerate_edit_layouts(
    segment_count: int, max_edits: int, length_deltas: Sequence[int]
) -> list[dict]:
    """List the possible layouts of unedited segments when each edit changes the length by one of ``length_deltas``.

    A layout holds the net length change (``growth``), the unedited segment indices (``places``) and their offsets
    (``shifts``). Multiple edits in one segment shift the rest just as single edits in adjacent segments would.
    """
    layouts = set()
    for edited in combinations(range(segment_count), max_edits):
        unedited = tuple(index for index in range(segment_count) if index not in edited)
        for deltas in product(length_deltas, repeat=max_edits):
            shifts = tuple(
                sum(delta for i, delta in zip(edited, deltas) if i < index)
                for index in unedited
            )
            layouts.add((sum(deltas), unedited, shifts))
    return [
        dict(growth=net_delta, places=unedited, shifts=shifts)
        for net_delta, unedited, shifts in sorted(layouts)
    ]
