import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lotwise.llm.substring_dedup import remove_repeated_passages
from lotwise.llm.suffix_trees import SuffixTree, find_segments, find_repeated_spans
from lotwise.llm.words import Words
from tests.llm.corpus import (
    edge_case_rows,
    documents,
    random_prose,
    with_clashing_columns,
    words_of,
)
from tests.support import assert_same_rows, collect_rows


def covered_words(texts: list[str | None], window: int) -> list[set[int]]:
    doc_ngrams = [
        list(zip(*(words[start:] for start in range(window))))
        for words in map(words_of, texts)
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    return [
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        for ngrams in doc_ngrams
    ]


def assert_matches_brute_force(
    spark, rows: list[tuple], window: int, **options
) -> None:
    expected = []
    for (doc_id, text), removed_indices in zip(
        rows, covered_words([text for _, text in rows], window)
    ):
        words = words_of(text)
        expected.append(
            (
                doc_id,
                len(words),
                len(removed_indices),
                " ".join(
                    word for i, word in enumerate(words) if i not in removed_indices
                ),
            )
        )
    docs = with_clashing_columns(
        documents(spark, rows), "removed", "kept_text", "start", "prefix"
    )
    deduplicated_df = remove_repeated_passages(docs, window, **options)
    assert_same_rows(
        deduplicated_df.select("doc_id", "n_words", "n_removed", "kept_text"), expected
    )


def test_suffix_tree_groups_suffixes_by_common_prefix():
    tree = SuffixTree(
        np.array([[1, 2, 3], [7, 2, 3], [1, 2, 4], [1, 2, 3], [1, 300, 3]], np.int32)
    )
    groups = [
        [np.flatnonzero(nodes == nodes[0]).tolist()]
        for nodes in map(tree.nodes_at, range(4))
    ]
    assert groups == [[[0, 1, 2, 3, 4]], [[0, 2, 3, 4]], [[0, 2, 3]], [[0, 3]]]


@pytest.mark.parametrize(
    ("window", "prefix_length"), [(1, 1), (8, 1), (10, 3), (12, 12)]
)
def test_sparse_suffix_tree_repeats_match_brute_force(window, prefix_length):
    rng = random.Random(8)
    for _ in range(40):
        texts = [
            " ".join(rng.choices("ab", k=length))
            for length in (60, 0, 5, rng.randrange(80))
        ]
        words = Words(pa.array(texts))
        segments = find_segments(words, window, prefix_length)
        spans = find_repeated_spans(
            Words(words.joined(segments.starts, segments.lengths)),
            segments.leads,
            window,
        )

        actual = [set() for _ in texts]
        for doc_index, segment_start, start, stop in zip(
            segments.owners, segments.starts, *spans
        ):
            actual[doc_index] |= set(
                np.arange(start, stop) + segment_start - words.offsets[doc_index]
            )
        assert actual == covered_words(texts, window)


def test_handles_edge_case_rows_and_passages_at_length_threshold(spark):
    rng = random.Random(9)
    at_threshold = random_prose(rng, 35)
    below_threshold = random_prose(rng, 34)
    intra_doc_repeat = random_prose(rng, 60)
    rows = [
        *edge_case_rows(),
        (20, f"first {at_threshold} second {below_threshold} third"),
        (21, f"{below_threshold} fourth\n{at_threshold.replace(' ', '  ')}"),
        (22, f"{intra_doc_repeat} between {intra_doc_repeat}"),
        (23, "again " * 36),
        (24, "once " * 35),
        (25, intra_doc_repeat.upper()),
    ]
    assert_matches_brute_force(spark, rows, 35)


def test_extending_skewed_prefixes_does_not_change_result(spark):
    rng = random.Random(10)
    shared_words = random_prose(rng, 45).split()
    prefixes = [random_prose(rng, 12) for _ in range(40)]
    texts = [
        f"{rng.choice(prefixes)} {' '.join(shared_words[: rng.randint(12, 45)])} {random_prose(rng, 25)}"
        for _ in range(80)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), 30, group_bytes=1600)


def test_overlapping_repeats_are_reported_as_one_span(spark):
    rows = [(1, "a b c d e x f g h"), (2, "a b c y c d e y f g h")]
    spans = dict(
        collect_rows(
            remove_repeated_passages(documents(spark, rows), 3).select(
                "doc_id", "removed"
            )
        )
    )
    assert spans[1] == [{"start": 0, "stop": 5}, {"start": 6, "stop": 9}]


def test_empty_input_produces_no_passages(spark):
    assert_matches_brute_force(spark, [], 35)
