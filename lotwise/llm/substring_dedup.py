"""Exact substring deduplication using prefix-partitioned suffix trees.

The full suffix tree of the corpus is never built. Following Mansour et al., "ERA" (2011), it is partitioned into
subtrees by variable-length prefixes. Small subtrees are packed into groups that fit in task memory, and each group
is built and searched independently. See ``suffix_trees`` for suffix sampling and repeat detection.

1. Count prefixes. A suffix with a unique prefix is a leaf near the root and is not shuffled.
2. Extract the words around the remaining suffixes as segments and shuffle them into groups by prefix.
3. If a prefix is too frequent for one group, reindex its segments with double the prefix length.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.llm.documents import (
    BATCH_BYTES,
    ROW_KEY,
    ROW_KEY_SCHEMA,
    WORD_PATTERN,
    Batches,
    attach_results,
    build_keyed_batch,
    select_keyed_texts,
    map_text_batches,
    to_single_batch,
    sanitized_text,
)
from lotwise.llm.suffix_trees import Segments, find_segments, find_repeated_spans
from lotwise.llm.words import Words
from lotwise.operators.grouping import HotKeys, lookup
from lotwise.sources.storage import (
    broadcast_if_small,
    materialize,
    materialize_with_count,
    broadcast_if_small_with_count,
    task_count,
)

WINDOW = 35
GROUP_BYTES = 8 * 2**20
_FIRST_PREFIX_LENGTH = 9


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW, *, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Add ``n_words``, ``n_removed``, ``kept_text`` and the ``removed`` word spans ``(start, stop)``.

    A word is removed if it belongs to a sequence of ``window`` words that also occurs at another position in any
    document, including its own. Duplicates are detected on the original input and every occurrence is removed.
    ``kept_text`` contains the remaining words joined by single spaces.

    Null texts have no words, and nothing is removed from texts shorter than ``window`` words. Duplicate rows
    count as repeats of each other. ``group_bytes`` does not affect the result.
    """
    spans = find_repeated_passages(docs, window, group_bytes=group_bytes)
    spans_by_row = spans.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("removed")
    )
    # Stage the word array in kept_text to avoid a temporary column that could collide with the caller's columns.
    words = F.col("kept_text")
    removed = F.col("removed")
    word_columns = {
        "kept_text": F.regexp_extract_all(sanitized_text(), F.lit(WORD_PATTERN), 0)
    }
    annotated_df = attach_results(docs, spans_by_row).withColumns(
        word_columns | {"removed": F.coalesce(removed, F.array())}
    )

    def slice_words(start: Column, stop: Column) -> Column:
        return F.slice(words, start.cast("int") + 1, (stop - start).cast("int"))

    zero = F.lit(0).cast("bigint")
    n_words = F.size(words).cast("bigint")
    kept_slices = F.zip_with(
        F.array_prepend(removed["stop"], zero),
        F.array_append(removed["start"], n_words),
        slice_words,
    )
    n_removed = F.aggregate(
        removed, zero, lambda acc, span: acc + span["stop"] - span["start"]
    )
    kept_text = F.concat_ws(" ", F.flatten(kept_slices))
    return annotated_df.withColumns(
        {"n_words": n_words, "n_removed": n_removed, "kept_text": kept_text}
    )


def find_repeated_passages(
    docs: DataFrame, window: int = WINDOW, *, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Return the maximal zero-based word spans covered by repeats, as ``(doc_id, text_hash, start, stop)``."""
    if window < 1:
        raise ValueError("a window has at least one word")
    prefix_length = min(_FIRST_PREFIX_LENGTH, window)
    pending_df = _with_branching_prefixes(
        select_keyed_texts(docs), window, prefix_length
    ).withColumn("start", F.lit(0))
    span_dfs, n_tasks = [], task_count(docs.sparkSession)
    while pending_df is not None:
        segments, total_bytes = materialize_with_count(
            _split_into_segments(pending_df, window, prefix_length),
            F.sum(F.octet_length("text")),
        )
        leaves = segments.filter(F.col("text").isNotNull())
        bytes_per_task = max((total_bytes or 0) // n_tasks, group_bytes // 64)
        within_limit_df, pending_df = _split_oversized_subtrees(
            leaves, min(bytes_per_task, group_bytes // 4)
        )
        group_count = max(math.ceil(2 * (total_bytes or 0) / group_bytes), 4 * n_tasks)
        span_dfs += [
            segments.filter("has_twin"),
            _search_subtrees(within_limit_df, window, group_count),
        ]
        if pending_df is not None and prefix_length == window:
            span_dfs.append(_find_duplicate_leaves(pending_df))
            break
        prefix_length = min(2 * prefix_length, window)
    return _merge_spans(
        reduce(
            DataFrame.union,
            (spans.select(*ROW_KEY, "start", "stop") for spans in span_dfs),
        )
    )


def _with_branching_prefixes(
    texts: DataFrame, window: int, prefix_length: int
) -> DataFrame:
    """Keep texts with a prefix shared by multiple indexed suffixes, and add those prefixes as ``branching``."""

    def count_prefixes(batches: Batches) -> Batches:
        for batch in batches:
            segments = find_segments(Words(batch["text"]), window, prefix_length)
            prefix_table = pa.table(
                {"owner": segments.owners, "prefix": segments.prefixes}
            )
            counts = to_single_batch(
                prefix_table.group_by(["owner", "prefix"]).aggregate(
                    [([], "count_all")]
                )
            )
            yield build_keyed_batch(
                batch,
                counts["owner"],
                prefix=counts["prefix"],
                count=counts["count_all"],
            )

    suffixes = materialize(
        map_text_batches(
            texts, count_prefixes, f"{ROW_KEY_SCHEMA}, prefix bigint, count bigint"
        )
    )
    prefix_counts = materialize(
        suffixes.groupBy("prefix")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") > 1)
    )
    # The prefix table grows with the corpus, so skip the broadcast size check.
    branching = HotKeys(prefix_counts).lookup(
        suffixes.drop("count"), prefix_counts.hint("merge"), "left_semi"
    )
    prefixes_by_row = branching.groupBy(*ROW_KEY).agg(
        F.collect_set("prefix").alias("branching")
    )
    return lookup(
        texts, broadcast_if_small(prefixes_by_row), ROW_KEY, "inner", null_safe=True
    )


def _split_into_segments(
    texts: DataFrame, window: int, prefix_length: int
) -> DataFrame:
    """Split texts into segments. Each text begins at word offset ``start`` in its document.

    Identical segments within a batch are flagged as full duplicates (``has_twin``). Only the first keeps its
    text and becomes a leaf, so copies of a common passage do not cause skew in its subtree.
    """

    def split_batches(batches: Batches) -> Batches:
        for batch in batches:
            words = Words(batch["text"])
            segments = find_segments(words, window, prefix_length)
            if "branching" in batch.column_names:
                is_branching = np.isin(
                    segments.prefixes, batch["branching"].flatten().to_numpy()
                )
                segments = Segments(*(column[is_branching] for column in segments))
            encoded = words.joined(
                segments.starts, segments.lengths
            ).dictionary_encode()
            codes = encoded.indices.to_numpy()
            _, first_indices, counts = np.unique(
                codes, return_index=True, return_counts=True
            )
            starts = (
                segments.starts
                + (batch["start"].to_numpy() - words.offsets[:-1])[segments.owners]
            )
            yield build_keyed_batch(
                batch,
                segments.owners,
                start=starts,
                stop=starts + segments.lengths,
                lead=segments.leads,
                prefix=segments.prefixes,
                has_twin=counts[codes] > 1,
                text=encoded.dictionary.take(
                    pa.array(codes, mask=first_indices[codes] != np.arange(len(codes)))
                ),
            )

    schema = "start bigint, stop bigint, lead bigint, prefix bigint, has_twin boolean, text string"
    # Longer prefixes increase segment overlap and therefore output size, so use smaller input batches.
    batch_bytes = BATCH_BYTES * (window - prefix_length + 2) // (window + 1)
    return map_text_batches(
        texts, split_batches, f"{ROW_KEY_SCHEMA}, {schema}", batch_bytes
    )


def _split_oversized_subtrees(
    leaves: DataFrame, max_subtree_bytes: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the leaves of subtrees within the size limit, and those of oversized subtrees (or ``None``)."""
    subtree_sizes = leaves.groupBy("prefix").agg(
        F.sum(F.octet_length("text")).alias("load")
    )
    oversized, n_oversized = broadcast_if_small_with_count(
        subtree_sizes.filter(F.col("load") > max_subtree_bytes).select("prefix")
    )
    if not n_oversized:
        return leaves, None
    return lookup(leaves, oversized, ["prefix"], "left_anti"), lookup(
        leaves, oversized, ["prefix"], "left_semi"
    )


def _search_subtrees(leaves: DataFrame, window: int, group_count: int) -> DataFrame:
    def search_group(group: pa.Table) -> pa.Table:
        batch = to_single_batch(group)
        starts, stops = find_repeated_spans(
            Words(batch["text"]), batch["lead"].to_numpy(), window
        )
        matches = np.flatnonzero(starts < stops)
        offsets = batch["start"].to_numpy()
        return pa.table(
            build_keyed_batch(
                batch,
                matches,
                start=(offsets + starts)[matches],
                stop=(offsets + stops)[matches],
            )
        )

    grouped = leaves.select(
        *ROW_KEY,
        "start",
        "lead",
        "text",
        F.pmod("prefix", F.lit(group_count)).alias("group"),
    )
    return grouped.groupBy("group").applyInArrow(
        search_group, f"{ROW_KEY_SCHEMA}, start bigint, stop bigint"
    )


def _find_duplicate_leaves(leaves: DataFrame) -> DataFrame:
    """Find duplicate leaves by counting. When the prefix spans the whole window, each subtree is a single node."""
    duplicate_counts = broadcast_if_small(
        leaves.groupBy("text").count().filter(F.col("count") > 1)
    )
    return HotKeys(duplicate_counts).lookup(leaves, duplicate_counts, "left_semi")


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    window_spec = Window.partitionBy(*ROW_KEY).orderBy("start")
    previous_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = spans.groupBy(*ROW_KEY, "start").agg(F.max("stop").alias("stop"))
    flagged_df = spans.withColumn(
        "opens", F.coalesce(F.col("start") > previous_max_stop, F.lit(True))
    )
    numbered_df = flagged_df.withColumn(
        "passage", F.count_if("opens").over(window_spec)
    )
    passages = numbered_df.groupBy(*ROW_KEY, "passage").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop")
    )
    return passages.drop("passage")
