import random
from itertools import combinations

import numpy as np
import pytest

from lotwise.llm import near_dedup
from lotwise.llm.near_dedup import drop_near_duplicates, group_near_duplicates
from lotwise.llm.ragged import Ragged, lengths_to_offsets
from lotwise.llm.similarity_sketch import JaccardSimilarity, compute_fill_sketches
from lotwise.operators import grouping
from tests.llm.corpus import (
    edge_case_rows,
    documents,
    lower_ascii,
    random_prose,
    with_clashing_columns,
    words_of,
)
from tests.support import assert_same_rows


def brute_force(rows: list[tuple], similarity: JaccardSimilarity) -> list[tuple]:
    def build_shingles(words: list[str]) -> set[tuple]:
        return set(
            zip(*(words[start:] for start in range(min(similarity.width, len(words)))))
        )

    shingle_sets = [build_shingles(words_of(lower_ascii(text))) for _, text in rows]
    groups = [{index} for index in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= similarity.percent * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            merged = groups[i] | groups[j]
            for member in merged:
                groups[member] = merged
    component_ids = [
        min((rows[m][0] for m in group if rows[m][0] is not None), default=None)
        for group in groups
    ]
    return [
        (doc_id, len(shingles), component_id, doc_id == component_id)
        for (doc_id, _), shingles, component_id in zip(
            rows, shingle_sets, component_ids
        )
    ]


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("size", [1, 4, 40, 2000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(size):
    elements = np.random.default_rng(5).integers(
        0, 2**63, (200, size + size // 4), np.uint64
    )
    offsets = lengths_to_offsets(np.full(200, size))
    subsets = elements[:, :size], elements[:, -size:]
    left_sketches, right_sketches = (
        compute_fill_sketches(Ragged(subset.ravel(), offsets), 120)
        for subset in subsets
    )
    match_rate = (left_sketches == right_sketches).mean(1)
    jaccard = (size - size // 4) / (size + size // 4)

    assert (left_sketches != 2**64 - 1).all()
    assert match_rate.mean() == pytest.approx(jaccard, abs=0.015)
    assert match_rate.std() <= 1.15 * (jaccard * (1 - jaccard) / 120) ** 0.5


def test_handles_edge_case_rows_transitive_matches_and_threshold_boundary(spark):
    words = [f"w{index}" for index in range(400)]
    chain = [
        (100 + step, " ".join(words[100 + 6 * step :][:100])) for step in range(20)
    ]
    at_threshold = [(50, " ".join(words[:22])), (51, " ".join(words[:19]).upper())]
    below_threshold = [(52, " ".join(words[30:51])), (53, " ".join(words[30:48]))]
    rows = [*edge_case_rows(), *chain, *at_threshold, *below_threshold]
    similarity = JaccardSimilarity(3, 85)

    expected = brute_force(rows, similarity)
    assert {(119, 98, 100, False), (51, 17, 50, False), (53, 16, 53, True)} < set(
        expected
    )
    grouped_df = group_near_duplicates(
        with_clashing_columns(documents(spark, rows), "node", "kept"), similarity
    )
    assert_same_rows(
        grouped_df.select("doc_id", "n_shingles", "component_id", "kept"), expected
    )


def test_large_groups_and_shared_passages_match_brute_force_with_small_slices(
    spark, monkeypatch
):
    rng, filter_calls = random.Random(6), []
    original = random_prose(rng, 150)
    passage = random_prose(rng, 100)
    texts = [apply_random_edits(rng, original, rng.randint(0, 5)) for _ in range(90)]
    texts += [f"{passage} {random_prose(rng, rng.randint(10, 30))}" for _ in range(120)]
    texts += [apply_random_edits(rng, text, 1) for text in rng.sample(texts, 60)]
    rows = list(enumerate(rng.sample(texts, len(texts))))

    candidate_filter = near_dedup._EdgeFinder._hopeful
    monkeypatch.setattr(
        near_dedup._EdgeFinder,
        "_hopeful",
        lambda *args: filter_calls.append(True) or candidate_filter(*args),
    )
    monkeypatch.setattr(grouping, "GROUP_LIMIT", 30)
    grouped_df = group_near_duplicates(documents(spark, rows), slice_shingles=1500)
    assert_same_rows(grouped_df.drop("text"), brute_force(rows, JaccardSimilarity()))
    assert filter_calls


def test_drop_near_duplicates_keeps_one_unchanged_row_per_group(spark):
    rng = random.Random(7)
    text = random_prose(rng, 200)
    other_text = random_prose(rng, 200)
    rows = [
        (1, text),
        (1, text),
        (2, apply_random_edits(rng, text, 2)),
        (3, other_text),
        (4, None),
        (5, None),
        (None, other_text),
    ]
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(documents(spark, rows), "row", "stays")
    )
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "row"),
        [(*rows[index], "mine") for index in (0, 3, 4, 5)],
    )


def test_empty_input_produces_no_groups(spark):
    assert (
        group_near_duplicates(documents(spark, [])).select("component_id").collect()
        == []
    )
