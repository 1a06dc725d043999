import random
import re
from collections import defaultdict

import numpy as np
import pytest

from lotwise.llm import exact_dedup
from lotwise.llm.exact_dedup import (
    drop_exact_duplicates,
    first_occurrences,
    group_exact_duplicates,
)
from tests.llm.corpus import (
    edge_case_rows,
    documents,
    random_prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows


def brute_force(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return [
        (doc_id, ids[0], len(ids), index == 0)
        for ids in groups.values()
        for index, doc_id in enumerate(ids)
    ]


def test_hash_table_compares_full_text_on_collision(monkeypatch):
    monkeypatch.setattr(exact_dedup.xxhash, "xxh3_64_intdigest", lambda text: 2**64 - 1)
    assert first_occurrences(
        np.array([b"a", b"b", b"", b"a", b"ab", b""], object)
    ).tolist() == [0, 1, 2, 0, 4, 2]


def test_groups_edge_case_rows_and_keeps_one_per_group(spark):
    rows = [
        *edge_case_rows(),
        (20, "one\tTWO"),
        (21, " one TWO"),
        (22, "one TWO"),
        (23, " "),
    ]
    grouped_df = group_exact_duplicates(
        with_clashing_columns(documents(spark, rows), "kept", "bucket", "payload")
    )
    expected = [(*row, "mine") for row in brute_force(rows)]
    assert_same_rows(
        grouped_df.select("doc_id", "keep_id", "group_size", "kept", "bucket"), expected
    )


def test_splits_oversized_buckets_to_bound_hash_table_size(spark, monkeypatch):
    rng = random.Random(4)
    texts = [random_prose(rng, 12) for _ in range(150)]
    rows = list(enumerate(rng.choices(texts, [100] + [1] * 149, k=1200)))

    def bounded_first_occurrences(texts: np.ndarray) -> np.ndarray:
        if len(texts) > 50:
            raise MemoryError(f"a table of {len(texts)} records")
        return first_occurrences(texts)

    monkeypatch.setattr(exact_dedup, "first_occurrences", bounded_first_occurrences)
    assert_same_rows(
        group_exact_duplicates(documents(spark, rows), bucket_bytes=3000),
        brute_force(rows),
    )


@pytest.mark.parametrize(
    ("rows", "kept"),
    [([(2, "a b"), (1, "a\n b"), (1, "a\n b"), (3, None)], [1, 3]), ([], [])],
)
def test_drop_exact_duplicates_leaves_retained_rows_unchanged(spark, rows, kept):
    assert_same_rows(
        drop_exact_duplicates(documents(spark, rows)), [rows[index] for index in kept]
    )
