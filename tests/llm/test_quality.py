import random

import numpy as np
import pyarrow as pa
import pytest

from lotwise.llm import jobs
from lotwise.llm.quality import (
    drop_low_quality,
    fit_pairwise_ranker,
    fit_ranker,
    score_quality,
    strength_quantile,
)
from lotwise.llm.text_features import extract_text_features
from tests.llm.corpus import (
    edge_case_rows,
    documents,
    random_prose,
    read_sample_table,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df, collect_rows


def labels(spark, rows: list[tuple]):
    return make_df(spark, "doc_id bigint, quality bigint", rows)


def add_noise(rng: random.Random, text: str, noise_rate: float) -> str:
    # Simulate low-quality text: uppercase a fraction of the words and append "!!" to them.
    return " ".join(
        f"{word.upper()}!!" if rng.random() < noise_rate else word
        for word in text.split()
    )


def test_fitted_win_odds_match_pairwise_preferences():
    texts = pa.array(["a plain sentence of text.", "SHOUTED!! WORDS!!"])
    clean_strength, noisy_strength = fit_pairwise_ranker(
        extract_text_features(texts), np.array([[0, 1]] * 3 + [[1, 0]])
    ).strengths(texts)
    assert np.exp(clean_strength - noisy_strength) == pytest.approx(3, rel=0.02)


def test_ranker_learns_quality_order_from_pairwise_preferences(spark):
    rng = random.Random(12)
    rows = [
        (doc_id, add_noise(rng, random_prose(rng, 200), doc_id / 100))
        for doc_id in range(100)
    ]
    pairs = [sorted(rng.sample(range(100), 2)) for _ in range(600)] + [
        (None, 1),
        (1, 999),
    ]
    ranker = fit_ranker(
        documents(spark, rows),
        make_df(spark, "winner bigint, loser bigint", pairs),
        max_documents=80,
    )

    unseen_texts = pa.array(
        [
            add_noise(rng, random_prose(rng, 200), noise_rate)
            for noise_rate in (0, 0.3, 0.6, 0.9)
        ]
    )
    assert (np.diff(ranker.strengths(unseen_texts)) < 0).all()
    assert ranker.strengths(unseen_texts[2:3]) == ranker.strengths(unseen_texts)[2]


@pytest.mark.parametrize(
    ("share", "quantile"), [(0, 1.0), (0.2, 1.5), (0.4, 2.0), (0.8, 5.0)]
)
def test_strength_quantile_is_exact_and_does_not_split_ties(spark, share, quantile):
    assert (
        strength_quantile(
            make_df(spark, "strength double", zip([2.0, 8.0, 2.0, 1.0, 2.0])), share
        )
        == quantile
    )


def test_predicts_held_out_labels(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_sample_table(sample_dir, "labels")
    }
    scored = jobs.quality_scores(spark, sample_dir).collect()
    assert len(scored) == len(read_sample_table(sample_dir, "documents"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    for label, min_recall in ((1, 0.97), (0, 0.85)):
        is_correct = [
            row.predicted == label
            for row in scored
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) >= min_recall


def test_scoring_respects_reject_share_with_edge_case_rows_and_labels(spark):
    rng = random.Random(13)
    rows = [
        (100 + index, add_noise(rng, random_prose(rng, 80), index % 2))
        for index in range(24)
    ] + edge_case_rows()
    label_rows = [(100 + index, 1 - index % 2) for index in range(24)]
    label_rows += [
        (100, 1),
        (100, 0),
        (9, 1),
        (4, 0),
        (4, 1),
        (5, None),
        (None, 0),
        (999, 0),
    ]
    docs = with_clashing_columns(documents(spark, rows), "score", "quality")
    scored = collect_rows(
        score_quality(docs, labels(spark, label_rows), reject_share=0.25).select(
            "doc_id", "text", "score"
        )
    )

    assert_same_rows([row[:2] for row in scored], rows)
    assert len({(text or "", score) for _, text, score in scored}) == len(
        {text or "" for _, text in rows}
    )
    rejected_ids = [doc_id for doc_id, _, score in scored if score < 0.5]
    assert len(rejected_ids) == 10 and all(
        doc_id > 100 and doc_id % 2 for doc_id in rejected_ids
    )


@pytest.mark.parametrize(
    ("rows", "votes"), [([], [(1, 1)]), ([(1, "a"), (2, None)], [(1, 0)])]
)
def test_keeps_all_rows_when_a_label_class_is_missing(spark, rows, votes):
    assert_same_rows(
        drop_low_quality(documents(spark, rows), labels(spark, votes)), rows
    )
