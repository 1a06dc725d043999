"""Test jobs against their SQL equivalents and run the pipeline end to end."""

import random
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from lotwise.llm import jobs, jobs_sql
from tests.llm.corpus import (
    edge_case_rows,
    reference_token_ids,
    random_prose,
    write_corpus,
)
from tests.support import assert_same_table, collect_rows


def connect_to_documents(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect(config={"temp_directory": ""})
    connection.read_parquet(str(Path(data_dir, "documents.parquet"))).create_view(
        "documents"
    )
    return connection


@pytest.mark.parametrize(
    "name", ["exact_duplicates", "near_duplicates", "repeated_passages"]
)
def test_job_matches_reference_sql(spark, sample_dir, name):
    expected = connect_to_documents(sample_dir).sql(getattr(jobs_sql, name.upper()))
    assert_same_table(
        getattr(jobs, name)(spark, sample_dir).toArrow(), expected.to_arrow_table()
    )


def test_word_count_baseline_matches_sql_and_model_outperforms_it_on_held_out_data(
    spark, sample_dir
):
    scored = jobs.language_model_scores(spark, sample_dir).toArrow()
    connection = connect_to_documents(sample_dir)
    is_held_out = [
        zlib.crc32(str(doc_id).encode()) % 10 == 0
        for doc_id in scored["doc_id"].to_pylist()
    ]
    connection.register(
        "folds", pa.table({"doc_id": scored["doc_id"], "held_out": is_held_out})
    )
    expected = connection.sql(jobs_sql.WORD_COUNT_SCORES).to_arrow_table()

    assert_same_table(scored.select(expected.column_names), expected)
    held_out = scored.filter(is_held_out).to_pandas()
    assert held_out["base_score"].sum() < held_out["score"].sum() < 0


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(19)
    benchmark_text = random_prose(rng, 30)
    clean = {doc_id: random_prose(rng, 200) for doc_id in range(100, 160)}
    # Synthetic low-quality text: uppercase words with exclamation marks.
    low_quality = {
        doc_id: random_prose(rng, 200).upper().replace(" ", "!! ")
        for doc_id in range(200, 220)
    }
    duplicate_or_contaminated = {
        300: clean[100],
        301: f"{clean[101]} and more",
        302: f"{random_prose(rng, 90)} {benchmark_text} {random_prose(rng, 90)}",
    }
    docs = [
        (doc_id, text, "ab"[doc_id >= 130], "mine")
        for doc_id, text in (clean | low_quality | duplicate_or_contaminated).items()
    ]
    docs += [(doc_id, text, None, None) for doc_id, text in edge_case_rows()]
    labels = [(doc_id, int(doc_id in clean)) for doc_id in [*clean, *low_quality][::2]]

    input_dir = write_corpus(
        tmp_path, docs, labels, [(1, benchmark_text), (None, None)]
    )
    output_rows = collect_rows(
        corpus_pipeline.run(spark, input_dir, str(tmp_path / "shards"))
    )

    copy_counts = Counter(doc_id for doc_id, *_ in output_rows)
    assert copy_counts.keys().isdisjoint([*low_quality, *duplicate_or_contaminated])
    assert (
        all(1 <= copy_counts[doc_id] <= 3 for doc_id in range(100, 130))
        and max(copy_counts.values()) > 1
    )
    checksums = dict(
        zip(
            clean,
            (
                zlib.crc32(np.array([*ids, 0], "<u4"))
                for ids in reference_token_ids(clean.values())
            ),
        )
    )
    assert all(
        checksum == checksums[doc_id]
        for doc_id, _, _, checksum in output_rows
        if doc_id in clean
    )
    assert sum(
        path.stat().st_size for path in tmp_path.glob("shards/*.ids")
    ) == 2 * sum(row[2] for row in output_rows)


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, [], [], [])).collect() == []
    )
