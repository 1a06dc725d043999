import random
from string import punctuation

import pytest

from lotwise.llm import jobs
from lotwise.llm.decontamination import (
    BLOCK_BYTES,
    drop_contaminated,
    find_benchmark_matches,
    mark_contaminated,
)
from tests.llm.corpus import (
    edge_case_rows,
    documents,
    random_prose,
    read_sample_table,
    with_clashing_columns,
    words_of,
)
from tests.support import assert_same_rows, make_df


def shingles(text: str | None) -> set[tuple]:
    words = words_of(
        (text or "").lower().translate(dict.fromkeys(map(ord, punctuation), " "))
    )
    return set(zip(*(words[start:] for start in range(5))))


def brute_force(
    rows: list[tuple], items: list[tuple], percent: int = 80
) -> list[tuple]:
    shingled_items = [(item_id, shingles(text)) for item_id, text in items]
    return [
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for doc_id, doc_shingles in ((doc_id, shingles(text)) for doc_id, text in rows)
        for item_id, item_shingles in shingled_items
        if item_shingles
        and 100 * len(item_shingles & doc_shingles) >= percent * len(item_shingles)
    ]


def benchmark(spark, items: list[tuple]):
    return make_df(spark, "item_id bigint, text string", items)


@pytest.mark.parametrize(("percent", "block_bytes"), [(80, BLOCK_BYTES), (50, 6000)])
def test_finds_full_and_partial_matches_of_varying_length_in_long_documents(
    spark, percent, block_bytes
):
    rng = random.Random(11)
    items = list(
        enumerate(
            random_prose(rng, length)
            for length in [5, 6, 9, 13, 20, 21, 36, 37, 70, 400] * 3
        )
    )
    rows = []
    for doc_id in range(300):
        words = rng.choice(items)[1].split()
        excerpt = " ".join(words[: round(len(words) * rng.uniform(0.4, 1.2))])
        prefix, suffix = (random_prose(rng, rng.choice([0, 3, 50, 1500])) for _ in "ab")
        rows.append(
            (
                doc_id,
                f"{prefix} {rng.choice([str, str.upper])(excerpt.replace(',', ' ;'))} {suffix}",
            )
        )

    docs = documents(spark, rows)
    expected = brute_force(rows, items, percent)
    assert 100 < len(expected) < 280
    matches_df = find_benchmark_matches(
        docs, benchmark(spark, items), percent=percent, block_bytes=block_bytes
    )
    assert_same_rows(matches_df.drop("text_hash"), expected)


def test_marks_and_drops_contaminated_edge_case_rows(spark):
    rows = edge_case_rows()
    duplicate_text, long_text = rows[8][1], rows[6][1]
    items = [
        (1, None),
        (2, ""),
        (3, "one two"),
        (5, duplicate_text),
        (4, duplicate_text),
        (6, duplicate_text[:150]),
        (None, long_text[-400:]),
    ]
    docs = with_clashing_columns(documents(spark, rows), "item_id", "n_items")

    expected_flags = {9: (True, 2, 4), 7: (True, 1, None)}
    marked_df = mark_contaminated(docs, benchmark(spark, items)).select(
        "doc_id", "contaminated", "n_items", "item_id"
    )
    assert_same_rows(
        marked_df,
        [(doc_id, *expected_flags.get(doc_id, (False, 0, None))) for doc_id, _ in rows],
    )
    clean_df = drop_contaminated(docs, benchmark(spark, items)).select(
        "doc_id", "text", "item_id"
    )
    assert_same_rows(
        clean_df, [(*row, "mine") for row in rows if row[0] not in expected_flags]
    )


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [(1, "a b c d e")]), ([(1, "a b c d e")], []), ([(1, "a")], [(1, "a " * 6)])],
)
def test_drops_nothing_without_documents_items_or_shingles(spark, rows, items):
    assert_same_rows(
        drop_contaminated(documents(spark, rows), benchmark(spark, items)), rows
    )


def test_contamination_job_matches_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_table(sample_dir, "documents")
    ]
    items = [
        (row["item_id"], row["text"])
        for row in read_sample_table(sample_dir, "benchmark")
    ]
    contaminated_ids = {doc_id for doc_id, _, _ in brute_force(rows, items)}
    flagged_df = jobs.benchmark_contamination(spark, sample_dir).select(
        "doc_id", "contaminated"
    )
    assert contaminated_ids
    assert_same_rows(
        flagged_df, [(doc_id, doc_id in contaminated_ids) for doc_id, _ in rows]
    )
