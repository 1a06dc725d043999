import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lotwise.llm.source_mixing import mix_sources, plan_mix
from tests.llm.corpus import edge_case_rows, with_clashing_columns, words_of
from tests.support import assert_same_rows, make_df, collect_rows

COLUMNS = "doc_id bigint, text string, source string"


def test_weights_cycle_in_code_point_order_and_excess_is_redistributed(spark):
    # Z (weight 5) is capped at 30. Its excess pushes é (also weight 5) over its cap. The other three split the rest 2:1:2.
    sizes = {"Z": 10, "a": 400, "b": 290, "é": 150, None: 150}
    targets = {"Z": 30.0, "a": 208.0, "b": 104.0, "é": 450.0, None: 208.0}
    sources = [source for source, size in sizes.items() for _ in range(size // 2)]
    docs = make_df(
        spark,
        COLUMNS,
        [(doc_id, "two\twords", source) for doc_id, source in enumerate(sources)],
    )
    plan = plan_mix(docs, (5, 2, 1)).collect()

    expected = [(source, sizes[source], targets[source]) for source in sources]
    assert_same_rows(
        [(row.source, row.source_size, row.target) for row in plan], expected
    )
    assert all(row.copies - int(row.rate) in (0, 1) and row.copies <= 3 for row in plan)
    for source, target in targets.items():
        assert sum(
            row.size * row.copies for row in plan if row.source == source
        ) == pytest.approx(target, rel=0.04)


def test_single_draw_samples_extra_copy_at_fractional_rate_regardless_of_partitioning(
    spark,
):
    docs = make_df(
        spark,
        COLUMNS,
        [(doc_id, "same", "ab"[doc_id % 2]) for doc_id in range(8000)]
        + [(-1, "", "c")],
    )
    options = {"weights": {"a": 13, "b": 7}, "size": F.length("text"), "draws": 1}
    mixed_rows = collect_rows(mix_sources(docs, **options))

    copy_counts = Counter(doc_id for doc_id, _, _ in mixed_rows)
    assert Counter(
        copy_counts[doc_id] for doc_id in range(0, 8000, 2)
    ) == pytest.approx({1: 2800, 2: 1200}, abs=100)
    assert Counter(
        copy_counts[doc_id] for doc_id in range(1, 8000, 2)
    ) == pytest.approx({0: 1200, 1: 2800}, abs=100)
    assert -1 not in copy_counts
    assert_same_rows(mix_sources(docs.repartition(3), **options), mixed_rows)


def test_edge_case_rows_are_planned_and_replicated_unchanged(spark):
    rng = random.Random(14)
    rows = [
        (*row, rng.choice(["a", "", None]) if words_of(row[1]) else "wordless")
        for row in edge_case_rows()
    ]
    docs = with_clashing_columns(
        make_df(spark, COLUMNS, rows), "size", "copies", "document", "seed"
    )

    plan_df = plan_mix(docs, (1,), budget_share=5.0).select(
        "doc_id", "size", "copies", "seed"
    )
    assert_same_rows(
        plan_df,
        [
            (row[0], len(words_of(row[1])), 3 * (row[2] != "wordless"), "mine")
            for row in rows
        ],
    )
    mixed_df = mix_sources(docs, (1,), budget_share=5.0)
    assert mixed_df.columns == docs.columns
    assert_same_rows(
        mixed_df.select("doc_id", "text", "source"),
        [row for row in rows if row[2] != "wordless"] * 3,
    )


def test_empty_input_produces_empty_mix(spark):
    assert mix_sources(make_df(spark, COLUMNS, []), (5, 2, 1)).collect() == []
