"""Test each pipeline stage in isolation on edge-case rows with conflicting column names."""

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    edge_case_rows,
    documents,
    reference_token_ids,
    with_clashing_columns,
    words_of,
    write_corpus,
)
from tests.support import collect_rows

ROWS = edge_case_rows()
TEXTS = dict(ROWS)


@pytest.fixture
def docs(spark) -> DataFrame:
    """Return edge-case documents where only IDs 1 to 3, which contain no words, have a non-null source."""
    df = documents(spark, ROWS).withColumn(
        "source", F.when(F.col("doc_id").between(1, 3), "blank")
    )
    return with_clashing_columns(
        df, "score", "kept", "row", "item_id", "size", "copies", "document", "start"
    )


def kept(result_df: DataFrame, input_df: DataFrame) -> Counter:
    """Count (doc_id, text) pairs in a stage's output, asserting that its schema and rows come from the input."""
    rows = collect_rows(result_df)
    assert result_df.dtypes == input_df.dtypes
    assert set(rows) <= set(collect_rows(input_df))
    return Counter(row[:2] for row in rows)


def test_quality_filter_keeps_all_rows_without_matching_negative_labels(
    spark, docs, tmp_path
):
    input_dir = write_corpus(tmp_path, [], [(7, 1), (9, None), (None, 0), (404, 0)], [])
    assert kept(
        corpus_pipeline.filter_quality(spark, docs, input_dir), docs
    ) == Counter(ROWS)


def test_deduplication_drops_identical_null_id_and_case_variant_duplicates(
    spark, docs, tmp_path
):
    duplicates = Counter(
        [(9, TEXTS[9]), (None, TEXTS[-(2**63)]), (2**63 - 1, "One two")]
    )
    assert (
        kept(corpus_pipeline.deduplicate(spark, docs, str(tmp_path)), docs)
        == Counter(ROWS) - duplicates
    )


def test_decontamination_matches_on_text_not_id(spark, docs, tmp_path):
    leaked_texts = [TEXTS[9], TEXTS[10], TEXTS[-(2**63)]]
    items = [*zip([1, 1, None], leaked_texts), (2, None), (3, ""), (4, "one two")]
    result_df = corpus_pipeline.decontaminate(
        spark, docs, write_corpus(tmp_path, [], [], items)
    )
    assert kept(result_df, docs) == Counter(
        row for row in ROWS if row[1] not in leaked_texts
    )


def test_mixing_reallocates_budget_from_zero_word_source_to_null_source(
    spark, docs, tmp_path
):
    assert not any(words_of(TEXTS[doc_id]) for doc_id in (1, 2, 3))
    result_df = corpus_pipeline.mix(spark, docs, str(tmp_path))
    assert kept(result_df, docs) == Counter(
        row for row in ROWS if row[0] not in (1, 2, 3)
    )


def test_tokenizes_every_row_with_contiguous_offsets(spark, docs, tmp_path):
    output_rows = sorted(
        corpus_pipeline.tokenize(spark, docs, str(tmp_path)).collect(),
        key=lambda row: row.start,
    )
    lengths = [
        (doc_id, len(ids) + 1)
        for (doc_id, _), ids in zip(ROWS, reference_token_ids(text for _, text in ROWS))
    ]

    assert Counter((row.doc_id, row.n_tokens) for row in output_rows) == Counter(
        lengths
    )
    assert [row.doc_id for row in output_rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in ROWS if doc_id),
    ]
    assert [row.start for row in output_rows] == [
        0,
        *accumulate(row.n_tokens for row in output_rows[:-1]),
    ]
