"""Score texts by their likelihood under a language model fitted on the corpus."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.context_counts import (
    MAX_HEAD_KEYS,
    CountLookup,
    split_into_chunks,
    lookup_context_counts,
)
from lotwise.llm.context_mixing import BranchLookup, SymbolSequences
from lotwise.llm.documents import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    attach_results,
    build_keyed_batch,
    select_keyed_texts,
    row_key_columns,
    sanitized_text,
)
from lotwise.llm.lm_fitting import (
    TEXT_CHUNK_BYTES,
    WORD_CHUNK_BYTES,
    ContextModel,
    fit_and_lookup_counts,
)
from lotwise.llm.terms import MAX_HEAD_TERMS, sum_over_terms, count_terms
from lotwise.llm.text_symbols import lower_cased_words
from lotwise.operators.grouping import lookup
from lotwise.sources.storage import materialize

_SCORE_COLUMNS = ("score", "n_bytes", "bits_per_byte")


def score_texts(docs: DataFrame, model: ContextModel) -> DataFrame:
    """Add ``score`` (the text's log10 probability), ``n_bytes`` (the bytes scored) and ``bits_per_byte``.

    Texts are scored with A-Z lowercased, one space between words, and a one-byte end marker. A null or empty
    text is scored as just the end marker. The word mixer updates online, always after predicting, and resets
    for each text, so a score depends only on the model and that text.
    """
    vocabulary = materialize(count_terms(docs, lambda: lower_cased_words))
    texts = select_keyed_texts(docs).withColumn("weight", F.lit(0))
    words = vocabulary.withColumnRenamed("term", "text").withColumn("weight", F.lit(0))
    word_lookup = lookup_context_counts(
        split_into_chunks(texts, TEXT_CHUNK_BYTES), model.words.table
    )
    spelling_lookup = lookup_context_counts(
        split_into_chunks(words, WORD_CHUNK_BYTES), model.spellings.table
    )
    scores = _compute_scores(
        select_keyed_texts(docs), model, word_lookup, spelling_lookup, MAX_HEAD_TERMS
    )
    return attach_results(docs, scores.select(*ROW_KEY, *_SCORE_COLUMNS))


def total_bits_per_byte(scored: DataFrame, *group_columns: str) -> DataFrame:
    """Aggregate ``bits_per_byte`` over the output of ``score_texts``, overall or per group."""
    total_bits = F.sum(F.col("bits_per_byte") * F.col("n_bytes"))
    return scored.groupBy(*group_columns).agg(
        F.try_divide(total_bits, F.sum("n_bytes")).alias("bits_per_byte")
    )


def fit_and_score(
    docs: DataFrame,
    is_held_out: Column,
    *,
    smoothing: float = 0.1,
    head_terms: int = MAX_HEAD_TERMS,
    head_keys: int = MAX_HEAD_KEYS,
) -> DataFrame:
    """Fit a model on the documents that are not held out, then add the ``score_texts`` columns and a baseline.

    ``base_score`` is the log10 probability under a unigram model with exact counts. Its tokens are the lowercased
    words and one end marker per text. A token seen ``c`` times among ``N`` training tokens, ``V`` of them distinct,
    has probability ``(c + smoothing) / (N + smoothing * (V + 1))``. Also adds ``n_tokens``, ``n_known`` (tokens
    with ``c > 0``) and ``train_tokens`` (``N``). Documents where ``is_held_out`` is null are used for training.
    """
    is_held_out = F.coalesce(is_held_out, F.lit(False))
    train_count = F.col("seen")
    train_docs = docs.filter(~is_held_out)
    vocabulary = materialize(
        count_terms(docs, lambda: lower_cased_words, seen=~is_held_out)
    )

    vocab_size, word_count = vocabulary.agg(
        F.count_if(train_count > 0), F.coalesce(F.sum(train_count), F.lit(0))
    ).first()
    end_count = train_docs.count()
    end_is_known = int(end_count > 0)
    unseen_log_prob = math.log10(
        smoothing
        / (word_count + end_count + smoothing * (vocab_size + end_is_known + 1))
    )
    baseline_columns = F.log10(train_count / smoothing + 1).alias("gain"), F.signum(
        train_count
    ).alias("known")
    terms = vocabulary.select(
        F.col("term").alias("text"),
        train_count.alias("weight"),
        "count",
        *baseline_columns,
    )
    texts = docs.select(
        *row_key_columns(),
        sanitized_text().alias("text"),
        (~is_held_out).cast("int").alias("weight"),
    )
    model, word_lookup, spelling_lookup = fit_and_lookup_counts(texts, terms, head_keys)

    n_tokens = F.col("n_terms") + 1
    scores = _compute_scores(
        select_keyed_texts(docs), model, word_lookup, spelling_lookup, head_terms
    ).select(
        *ROW_KEY,
        n_tokens.alias("n_tokens"),
        (F.col("known").cast("bigint") + end_is_known).alias("n_known"),
        F.lit(word_count + end_count).cast("bigint").alias("train_tokens"),
        (
            n_tokens * unseen_log_prob
            + F.col("gain")
            + math.log10(end_count / smoothing + 1)
        ).alias("base_score"),
        *_SCORE_COLUMNS,
    )
    return attach_results(docs, scores)


def _compute_scores(
    texts: DataFrame,
    model: ContextModel,
    word_lookup: CountLookup,
    spelling_lookup: CountLookup,
    head_terms: int,
) -> DataFrame:
    """Return model scores for each distinct row, plus the sums of any per-term values in ``spelling_lookup``."""
    word_coding = model.words.table.coding
    word_mixer = model.words.mixer
    spelling_coding = model.spellings.table.coding
    spelling_mixer = model.spellings.mixer

    def score_words(
        batch: pa.RecordBatch, symbols: SymbolSequences, branch_lookup: BranchLookup
    ) -> pa.RecordBatch:
        return build_keyed_batch(
            batch,
            wording=word_mixer.adaptive_costs(
                word_coding.value.decisions(symbols, branch_lookup)
            ),
        )

    def score_spellings(
        batch: pa.RecordBatch, symbols: SymbolSequences, branch_lookup: BranchLookup
    ) -> pa.RecordBatch:
        costs = spelling_mixer.symbol_costs(
            spelling_coding.value.decisions(symbols, branch_lookup)
        )
        costs_by_word = np.bincount(symbols.leaves.owners(), costs, len(batch)).astype(
            float
        )
        return batch.append_column("spelling", pa.array(costs_by_word))

    word_costs = word_lookup.map(score_words, f"{ROW_KEY_SCHEMA}, wording double")
    spelling_costs = spelling_lookup.map(
        score_spellings, f"{spelling_lookup.chunks.schema.toDDL()}, spelling double"
    ).drop("weight")
    term_values = spelling_costs.withColumnRenamed("text", "term").withColumn(
        "size", F.octet_length("term") + 1
    )
    doc_totals = sum_over_terms(
        texts, lambda: lower_cased_words, term_values, head_terms
    )
    doc_totals = lookup(
        doc_totals, word_costs.hint("merge"), ROW_KEY, "left", null_safe=True
    )

    nats = F.col("wording") + F.col("spelling")
    n_bytes = F.greatest(F.col("size").cast("bigint"), F.lit(1))
    score_exprs = -nats / math.log(10), n_bytes, nats / math.log(2) / n_bytes
    return doc_totals.withColumns(dict(zip(_SCORE_COLUMNS, score_exprs)))
