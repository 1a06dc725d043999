"""Quality filtering with a Bradley-Terry ranker trained on pairwise preferences and thresholded at a quantile."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.documents import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    Batches,
    attach_results,
    build_keyed_batch,
    select_keyed_texts,
    map_text_batches,
    without,
)
from lotwise.llm.text_features import (
    FEATURE_COUNT,
    MEASURE_COUNT,
    extract_text_features,
)
from lotwise.operators.grouping import lookup, with_exclusive_prefix_sum
from lotwise.sources.storage import (
    broadcast_if_small,
    materialize,
    materialize_with_count,
)

# Size limits for the ranker's training sample. Features take about 1.5 KB per document.
MAX_DOCUMENTS = 8_000
MAX_PAIRS = 100_000

# Knots for the piecewise-linear encoding of each text statistic, so both low and high values can be penalized.
_KNOT_QUANTILES = (0, 0.01, 0.03, 0.1, 0.3, 0.5, 0.7, 0.9, 0.97, 0.99, 1)
_L2_PENALTY = 1e-3
_ITERATIONS = 400
_BATCH_BYTES = 2**19


class Ranker(NamedTuple):
    """Bradley-Terry model in which a text's strength is the dot product of ``weights`` and its features.

    A text with strength ``a`` is preferred to one with strength ``b`` with odds ``exp(a - b)``.
    """

    knots: np.ndarray
    weights: np.ndarray

    def strengths(self, texts: pa.Array) -> np.ndarray:
        """Return each text's strength, which depends only on that text and not on the rest of the batch."""
        return (
            _build_design_matrix(extract_text_features(texts), self.knots)
            * self.weights
        ).sum(1, np.float64)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    reject_share: float | None = None,
    max_documents: int = MAX_DOCUMENTS,
) -> DataFrame:
    """Add ``strength``, a ``score`` from 0 to 1, and ``predicted``, which is 1 if the score is at least 0.5.

    ``labels`` has ``doc_id`` and ``quality`` (1 for high quality, 0 for low). The ranker is trained on
    positive/negative pairs drawn from at most ``max_documents`` documents. The score is the probability of
    outranking a document exactly at the threshold. The threshold is the ``reject_share`` quantile of all
    strengths. By default, it is the quantile of the labelled documents' strengths at their negative label rate.

    Scores depend only on text, and null text is treated as empty. Equal strengths get the same prediction.
    Null labels and labels for unknown documents are ignored. Conflicting labels are resolved by majority vote,
    with ties treated as unlabelled. If either class is missing, every score is 0.5.
    """
    return attach_results(
        docs,
        _compute_scores(docs, labels, reject_share, max_documents).dropDuplicates(
            list(ROW_KEY)
        ),
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    reject_share: float | None = None,
    max_documents: int = MAX_DOCUMENTS,
) -> DataFrame:
    """Return the documents that ``score_quality`` predicts to be high quality, unchanged."""
    return without(
        docs,
        _compute_scores(docs, labels, reject_share, max_documents).filter(
            F.col("predicted") == 0
        ),
    )


def _compute_scores(
    docs: DataFrame, labels: DataFrame, reject_share: float | None, max_documents: int
) -> DataFrame:
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    votes = (
        labels.groupBy(doc_id)
        .agg(F.avg(F.col("quality").cast("int")).alias("vote"))
        .filter(F.col("vote") != 0.5)
    )
    matched_votes = lookup(
        votes, docs.select(doc_id).distinct(), ["doc_id"], "left_semi"
    )
    majority_labels = broadcast_if_small(
        matched_votes.select("doc_id", (F.col("vote") > 0.5).alias("is_good"))
    )

    ranker = fit_ranker(
        docs,
        preferences_from_labels(majority_labels, max_documents),
        max_documents=max_documents,
    )
    strengths = materialize(rank_texts(docs, ranker))
    if reject_share is None:
        labelled = lookup(strengths, majority_labels, ["doc_id"], "inner")
        negative_rate = labelled.agg(F.avg((~F.col("is_good")).cast("int"))).first()[0]
        threshold = strength_quantile(labelled, negative_rate or 0.0)
    else:
        threshold = strength_quantile(strengths, reject_share)
    scored = strengths.withColumn(
        "score", 1 / (1 + F.exp(threshold - F.col("strength")))
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def preferences_from_labels(
    labels: DataFrame, max_documents: int = MAX_DOCUMENTS
) -> DataFrame:
    """Sample reproducible random ``(winner, loser)`` pairs from ``(doc_id, is_good)`` rows.

    Each class contributes at most half of ``max_documents``, and each document is paired with about 24 others.
    """
    rng = np.random.default_rng(0)
    positives, negatives = (
        labels.filter(condition)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_documents // 2)
        .toArrow()["doc_id"]
        .to_numpy()
        for condition in (F.col("is_good"), ~F.col("is_good"))
    )
    pair_count = (
        min(24 * max(len(positives), len(negatives)), MAX_PAIRS)
        if len(positives) and len(negatives)
        else 0
    )
    winners, losers = (
        rng.permutation(np.resize(np.sort(ids), pair_count))
        for ids in (positives, negatives)
    )
    return labels.sparkSession.createDataFrame(
        pa.table({"winner": winners, "loser": losers})
    )


def fit_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    *,
    max_documents: int = MAX_DOCUMENTS,
    max_pairs: int = MAX_PAIRS,
) -> Ranker:
    """Fit a ranker to ``(winner, loser)`` id pairs by minimizing logistic loss on their feature differences.

    Pairs are sampled in hash order, up to ``max_pairs`` pairs or ``max_documents`` distinct documents. Pairs
    with a null or unknown id are ignored. If several rows share an id, only one of their texts is used.
    """
    sampled = preferences.select(
        *(F.col(side).cast("bigint") for side in ("winner", "loser"))
    ).dropna()
    sampled = sampled.orderBy(F.xxhash64("winner", "loser")).limit(max_pairs).toArrow()
    pairs = np.column_stack([side.to_numpy() for side in sampled.columns])
    first_occurrences = np.sort(np.unique(pairs, return_index=True)[1])[:max_documents]
    ids, features = _sample_features(docs, pairs.ravel()[first_occurrences])
    return fit_pairwise_ranker(
        features, np.searchsorted(ids, pairs[np.isin(pairs, ids).all(1)])
    )


def _sample_features(docs: DataFrame, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted ids that exist in ``docs`` and a feature matrix with one row per id."""
    requested_ids = docs.sparkSession.createDataFrame(pa.table({"doc_id": ids}))

    def featurize_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield build_keyed_batch(
                batch,
                features=[
                    row.tobytes() for row in extract_text_features(batch["text"])
                ],
            )

    texts = select_keyed_texts(docs).join(
        F.broadcast(requested_ids), "doc_id", "left_semi"
    )
    featurized = map_text_batches(
        texts, featurize_batches, f"{ROW_KEY_SCHEMA}, features binary", _BATCH_BYTES
    )
    sample = (
        featurized.groupBy("doc_id").agg(F.min_by("features", "text_hash")).collect()
    )
    matched_ids, rows = zip(*sorted(sample)) if sample else ((), ())
    return np.array(matched_ids, np.int64), np.frombuffer(
        b"".join(rows), np.float16
    ).reshape(-1, FEATURE_COUNT)


def fit_pairwise_ranker(features: np.ndarray, pairs: np.ndarray) -> Ranker:
    """Fit a ranker to row index pairs using accelerated gradient descent. With no pairs, all weights are 0."""
    text_stats = (
        features[:, :MEASURE_COUNT].astype(float)
        if len(features)
        else np.zeros((1, MEASURE_COUNT))
    )
    knots = np.quantile(text_stats, _KNOT_QUANTILES, axis=0).astype(np.float32)
    design = _build_design_matrix(features, knots)
    weights = np.zeros(design.shape[1], np.float32)
    if not len(pairs):
        return Ranker(knots, weights)
    winners, losers = np.ascontiguousarray(pairs.T)

    def compute_margins(weights: np.ndarray) -> np.ndarray:
        strengths = design @ weights
        return strengths[winners] - strengths[losers]

    def average_differences(pair_weights: np.ndarray) -> np.ndarray:
        """Average the weighted pairwise feature differences without materializing them."""
        row_weights = np.bincount(winners, pair_weights, len(design)) - np.bincount(
            losers, pair_weights, len(design)
        )
        return (row_weights / len(pairs)).astype(np.float32) @ design

    # Estimate the maximum curvature of the loss by power iteration to choose a safe step size.
    direction = np.random.default_rng(0).standard_normal(len(weights), np.float32)
    for _ in range(20):
        direction = average_differences(
            compute_margins(direction / (np.linalg.norm(direction) or 1))
        )
    curvature = float(np.linalg.norm(direction)) / 4 + _L2_PENALTY
    momentum = (curvature**0.5 - _L2_PENALTY**0.5) / (curvature**0.5 + _L2_PENALTY**0.5)

    lookahead = weights
    for _ in range(_ITERATIONS):
        misrank_probs = (1 - np.tanh(compute_margins(lookahead) / 2)) / 2
        next_weights = (
            lookahead
            + (average_differences(misrank_probs) - _L2_PENALTY * lookahead) / curvature
        )
        weights, lookahead = next_weights, next_weights + momentum * (
            next_weights - weights
        )
    return Ranker(knots, weights)


def _build_design_matrix(features: np.ndarray, knots: np.ndarray) -> np.ndarray:
    basis = (features[:, None, :MEASURE_COUNT] - knots[:-1]) / np.maximum(
        np.diff(knots, axis=0), 1e-3
    )
    return np.hstack(
        [
            basis.clip(0, 1).reshape(len(features), knots[1:].size),
            features[:, MEASURE_COUNT:],
        ]
    )


def rank_texts(docs: DataFrame, ranker: Ranker) -> DataFrame:
    """Return ``(doc_id, text_hash, strength)`` for every row."""

    def score_batches(batches: Batches) -> Batches:
        return (
            build_keyed_batch(batch, strength=ranker.strengths(batch["text"]))
            for batch in batches
        )

    return map_text_batches(
        select_keyed_texts(docs),
        score_batches,
        f"{ROW_KEY_SCHEMA}, strength double",
        _BATCH_BYTES,
    )


def strength_quantile(df: DataFrame, fraction: float) -> float:
    """Return the exact ``strength`` quantile: the midpoint between the lowest ``fraction`` of rows and the rest."""
    if not 0 <= fraction <= 1:
        raise ValueError("a share lies between 0 and 1")
    value_counts, total = materialize_with_count(
        df.groupBy("strength").count(), F.sum("count")
    )
    rank = round(fraction * (total or 0))
    ranked = with_exclusive_prefix_sum(value_counts, [], ["strength"], "count")
    boundary_rows = ranked.filter(
        F.lit(rank).between(F.col("before"), F.col("before") + F.col("count"))
    )
    return boundary_rows.agg(F.avg("strength")).first()[0] or 0.0
