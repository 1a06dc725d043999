"""Fit a context-mixing language model: tasks count and train on every text, and Spark aggregates the results."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.context_counts import (
    MAX_HEAD_KEYS,
    CountTable,
    CountLookup,
    count_contexts,
    split_into_chunks,
    lookup_context_counts,
)
from lotwise.llm.context_mixing import BranchLookup, Mixer, SymbolSequences
from lotwise.llm.documents import Batches, select_keyed_texts, map_text_batches
from lotwise.llm.terms import count_terms
from lotwise.llm.text_symbols import (
    MAX_COMMON_WORD_BYTES,
    END,
    FIRST_COMMON_WORD,
    SPELLING_TREE_BITS,
    lower_cased_words,
    extract_spelling_symbols,
    word_leaf_ids,
    extract_word_symbols,
)
from lotwise.sources.storage import materialize

MAX_COMMON_WORDS = 4096

# Chunk sizes in bytes for texts and for words to spell. They bound the decisions a task holds in memory.
TEXT_CHUNK_BYTES, WORD_CHUNK_BYTES = 2**20, 2**18


class Predictor(NamedTuple):
    """A fitted model for one symbol type: its context counts and an initial mixer."""

    table: CountTable
    mixer: Mixer


class ContextModel(NamedTuple):
    """A fitted model: the common words that have dedicated symbols, a word predictor and a spelling predictor.

    Counts are stored in scratch tables, so the model is only valid while those tables exist.
    """

    common_words: pa.Array
    words: Predictor
    spellings: Predictor


def fit_context_model(
    docs: DataFrame,
    vocabulary: DataFrame | None = None,
    *,
    head_keys: int = MAX_HEAD_KEYS,
) -> ContextModel:
    """Count the decisions of all texts per context, and fit the initial mixer weights.

    ``vocabulary`` is an optional, already materialized ``(term, count)`` table of the lowercased words.
    The vocabulary and context counts grow with the corpus and stay distributed. At most ``head_keys`` keys per
    predictor are broadcast; this limit does not affect the fitted model. Both mixers are trained on executors,
    using all texts regardless of length.

    Duplicate rows are each counted. With no training text, byte probabilities are roughly uniform.
    """
    texts = select_keyed_texts(docs).withColumn("weight", F.lit(1))
    if vocabulary is None:
        vocabulary = materialize(count_terms(texts, lambda: lower_cased_words))
    terms = vocabulary.select(
        F.col("term").alias("text"), F.col("count").alias("weight")
    )
    return fit_and_lookup_counts(texts, terms, head_keys)[0]


def fit_and_lookup_counts(
    texts: DataFrame, terms: DataFrame, head_keys: int
) -> tuple[ContextModel, CountLookup, CountLookup]:
    """Fit a model on keyed ``texts`` and their vocabulary ``terms``, and return it with both joined to its counts.

    In both inputs, ``weight`` is the number of times a ``text`` counts in training. Training and scoring need
    the same joins, so scoring-only rows can be included with a weight of zero.
    """
    words = terms.filter(F.col("weight") > 0).select(
        "text", F.col("weight").alias("count")
    )
    frequent_words = words.filter(
        (F.col("count") > 4) & (F.octet_length("text") <= MAX_COMMON_WORD_BYTES)
    )
    common_words = materialize(
        frequent_words.orderBy(F.desc("count"), "text").limit(MAX_COMMON_WORDS)
    ).toArrow()["text"]
    common_words = common_words.combine_chunks().sort()

    def encode_words(strings: pa.Array) -> SymbolSequences:
        return extract_word_symbols(lower_cased_words(strings), common_words)

    def encode_spellings(strings: pa.Array) -> SymbolSequences:
        return extract_spelling_symbols(strings, common_words)

    word_counts, spelling_counts = _compute_leaf_counts(words, common_words)
    word_counts[0, END] = texts.agg(F.sum("weight")).first()[0] or 0
    text_chunks = split_into_chunks(texts, TEXT_CHUNK_BYTES)
    term_chunks = split_into_chunks(terms, WORD_CHUNK_BYTES)
    lookups = (
        lookup_context_counts(
            text_chunks,
            count_contexts(text_chunks, encode_words, word_counts, head_keys),
        ),
        lookup_context_counts(
            term_chunks,
            count_contexts(term_chunks, encode_spellings, spelling_counts, head_keys),
        ),
    )
    return (
        ContextModel(
            common_words,
            *(Predictor(lookup.table, _fit_mixer(lookup)) for lookup in lookups),
        ),
        *lookups,
    )


def _fit_mixer(count_lookup: CountLookup) -> Mixer:
    """Train one mixer per chunk and average their parameters, weighted by training symbol count.

    Training uses leave-one-out counts that exclude the text or word occurrence being predicted. Otherwise
    target leakage would make the longest context always appear correct.
    """
    coding = count_lookup.table.coding

    def train_chunk(
        batch: pa.RecordBatch, symbols: SymbolSequences, branch_lookup: BranchLookup
    ) -> pa.RecordBatch:
        sample_weights = batch["weight"].to_numpy()
        mixer = Mixer.untrained()
        symbol_count = int(sample_weights @ symbols.leaves.lengths())
        train_rows = np.flatnonzero(sample_weights > 0)
        mixer.learn(
            coding.value.decisions(
                symbols, branch_lookup, leave_out=True, rows=train_rows
            ),
            sample_weights[train_rows],
        )
        params = np.append(*mixer).astype(float)
        return pa.record_batch(
            {
                "place": np.arange(len(params)),
                "value": params,
                "share": [symbol_count] * len(params),
            }
        )

    chunk_params = count_lookup.map(
        train_chunk, "place bigint, value double, share bigint"
    ).filter(F.col("share") > 0)
    weighted_mean = F.sum(F.col("value") * F.col("share")) / F.sum("share")
    indices, means = chunk_params.groupBy("place").agg(weighted_mean).toArrow().columns
    weights, corrections = Mixer.untrained()
    params = np.append(weights, corrections)
    params[indices.to_numpy()] = means.to_numpy()
    return Mixer(params[: weights.size].reshape(weights.shape), params[weights.size :])


def _compute_leaf_counts(
    words: DataFrame, common_words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Compute leaf frequencies for the word tree and the spelling trees from ``(text, count)`` rows."""
    word_leaf_count = FIRST_COMMON_WORD + len(common_words)
    leaf_count = word_leaf_count + 2**SPELLING_TREE_BITS * 256

    def count_leaves(batches: Batches) -> Batches:
        totals = np.zeros(leaf_count, np.int64)
        for batch in batches:
            word_counts = batch["count"].to_numpy()
            spelling_leaves = extract_spelling_symbols(
                batch["text"], common_words
            ).leaves
            np.add.at(totals, word_leaf_ids(batch["text"], common_words), word_counts)
            np.add.at(
                totals[word_leaf_count:],
                spelling_leaves.values,
                word_counts.repeat(spelling_leaves.lengths()),
            )
        yield pa.record_batch(
            {"leaf": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    leaves, totals = (
        map_text_batches(words, count_leaves, "leaf bigint, count bigint")
        .groupBy("leaf")
        .sum("count")
        .toArrow()
        .columns
    )
    counts = np.bincount(leaves.to_numpy(), totals.to_numpy(), leaf_count)
    return counts[None, :word_leaf_count], counts[word_leaf_count:].reshape(-1, 256)
