"""Per-document sums of term values, where each term's value is computed once for the whole corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.documents import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    Batches,
    build_keyed_batch,
    map_text_batches,
    to_single_batch,
    sanitized_text,
)
from lotwise.llm.ragged import matrix_to_list_array

# Limits on the broadcast part of the vocabulary (the head): number of terms and bytes per term.
MAX_HEAD_TERMS = 500_000
MAX_HEAD_TERM_BYTES = 64
# Large batches amortize the cost of matching against the whole head and listing each batch's distinct terms.
_BATCH_BYTES = 6 * 2**20

# Factory called once per task to create the function that splits texts into terms.
Splitter = Callable[[], Callable[[pa.Array], pa.ListArray]]
# Computes one number from each text's list of terms.
Measure = Callable[[pa.ListArray], np.ndarray]


def count_terms(docs: DataFrame, splitter: Splitter, **subsets: Column) -> DataFrame:
    """Return each distinct ``term`` with its total ``count`` and one count column per named subset of texts.

    Counts are pre-aggregated per batch and per task before the shuffle.
    """
    subset_names = list(subsets)

    def count_batch_terms(batches: Batches) -> Batches:
        split = splitter()
        for batch in batches:
            terms = split(batch["text"])
            encoded, lengths = (
                terms.flatten().dictionary_encode(),
                terms.value_lengths().to_numpy(),
            )
            codes = encoded.indices.to_numpy()
            codes_by_subset = {"count": codes} | {
                name: codes[np.asarray(batch[name]).repeat(lengths)]
                for name in subset_names
            }
            counts = {
                name: np.bincount(subset_codes, minlength=len(encoded.dictionary))
                for name, subset_codes in codes_by_subset.items()
            }
            yield pa.record_batch({"term": encoded.dictionary, **counts})

    flags = (
        F.coalesce(condition, F.lit(False)).alias(name)
        for name, condition in subsets.items()
    )
    schema = ", ".join(
        ["term string", "count bigint", *(f"{name} bigint" for name in subset_names)]
    )
    partial_counts = map_text_batches(
        docs.select(sanitized_text().alias("text"), *flags),
        count_batch_terms,
        schema,
        _BATCH_BYTES,
    )
    return partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("count", *subset_names))
    )


def sum_over_terms(
    texts: DataFrame,
    splitter: Splitter,
    vocabulary: DataFrame,
    head_terms: int,
    **measures: Measure,
) -> DataFrame:
    """Join term frequencies to the materialized ``vocabulary`` ``(term, count, *values)`` and sum per text.

    Returns one row per distinct ``ROW_KEY``, with ``n_terms`` and the sum of each value column as a double.
    Any ``measures`` are computed in the same pass and returned as columns of the same name.

    The ``head_terms`` most frequent terms would be hot keys in the join, so they are broadcast and joined
    map-side. Only the frequencies of the remaining (tail) terms are shuffled. The size of the head does not
    affect the result.
    """
    value_columns = vocabulary.drop("term", "count").columns
    in_head = _is_frequent(vocabulary, head_terms) & (
        F.octet_length("term") <= MAX_HEAD_TERM_BYTES
    )
    head = to_single_batch(vocabulary.filter(in_head).drop("count").toArrow())

    def join_head(batches: Batches) -> Batches:
        split = splitter()
        for batch in batches:
            yield from _join_head(batch, split(batch["text"]), head, measures.values())

    schema = f"{ROW_KEY_SCHEMA}, term string, frequency bigint, subtotals array<double>"
    # Subtotal rows have a null term, so give them an evenly distributed join key. Accidental matches are ignored.
    join_key = F.coalesce("term", F.hex(F.xxhash64(*ROW_KEY)))
    partials_df = map_text_batches(texts, join_head, schema, _BATCH_BYTES).withColumn(
        "term", join_key
    )
    joined_df = partials_df.join(
        vocabulary.filter(~in_head).drop("count").hint("merge"), "term", "left"
    )

    frequency = F.col("frequency")
    n_copies = F.count("subtotals")
    tail_values = {
        name: frequency * F.col(name) for name in value_columns
    } | dict.fromkeys(measures, F.lit(0))
    contributions = {
        name: F.coalesce(F.col("subtotals")[index], tail_values[name])
        for index, name in enumerate(tail_values)
    }
    sums = (
        (F.sum(contribution) / n_copies).alias(name)
        for name, contribution in contributions.items()
    )
    return joined_df.groupBy(*ROW_KEY).agg(
        (F.sum(frequency) / n_copies).cast("bigint").alias("n_terms"), *sums
    )


def _is_frequent(vocabulary: DataFrame, limit: int) -> Column:
    """Return a predicate for at most ``limit`` top terms, using a power-of-two count threshold to avoid a sort."""
    log_count = F.floor(F.log2("count"))
    remaining, min_bucket = limit, 64
    for bucket, n_terms in sorted(
        vocabulary.groupBy(log_count).count().collect(), reverse=True
    ):
        remaining -= n_terms
        if remaining < 0:
            break
        min_bucket = bucket
    return log_count >= min_bucket


def _join_head(
    batch: pa.RecordBatch,
    terms: pa.ListArray,
    head: pa.RecordBatch,
    measures: Iterable[Measure],
) -> Batches:
    """For each text, emit one subtotal row for its head terms and one row per distinct tail term."""
    encoded = terms.flatten().dictionary_encode()
    pairs = (
        terms.value_parent_indices().to_numpy().astype(np.int64) << 32
        | encoded.indices.to_numpy()
    )
    pairs, frequencies = np.unique(pairs, return_counts=True)
    parent_indices = pairs >> 32
    codes = pairs & 0xFFFFFFFF
    positions = (
        pc.index_in(encoded.dictionary, head["term"]).fill_null(-1).to_numpy()[codes]
    )
    head_indices = np.flatnonzero(positions >= 0)
    tail_indices = np.flatnonzero(positions < 0)
    head_parents = parent_indices[head_indices]
    head_frequencies = frequencies[head_indices]
    head_positions = positions[head_indices]

    def sum_per_text(values: np.ndarray | int) -> np.ndarray:
        return np.bincount(head_parents, head_frequencies * values, len(batch)).astype(
            np.float64
        )

    sums = (
        sum_per_text(values.to_numpy().take(head_positions))
        for values in head.drop_columns("term").columns
    )
    subtotals = matrix_to_list_array(
        np.column_stack([*sums, *(measure(terms) for measure in measures)])
    )
    null_terms = pa.nulls(len(batch), encoded.dictionary.type)
    null_subtotals = pa.nulls(len(tail_indices), subtotals.type)
    yield build_keyed_batch(
        batch,
        term=null_terms,
        frequency=sum_per_text(1).astype(np.int64),
        subtotals=subtotals,
    )
    tail_terms = encoded.dictionary.take(codes[tail_indices])
    yield build_keyed_batch(
        batch,
        parent_indices[tail_indices],
        term=tail_terms,
        frequency=frequencies[tail_indices],
        subtotals=null_subtotals,
    )
