import io
import math
import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from lotwise.llm import jobs, tokenizing
from lotwise.llm.elias_fano import EliasFano
from lotwise.llm.token_shards import ShardIndex, read_token_shards, write_token_shards
from lotwise.llm.tokenizing import TokenizerFile
from lotwise.sources.assets import AssetFolder
from tests.llm.corpus import (
    edge_case_rows,
    documents,
    reference_token_ids,
    read_sample_table,
    tokenizer_path,
    tokenizer_edge_cases,
    with_clashing_columns,
)
from tests.support import collect_rows

RNG = np.random.default_rng(2)


@pytest.mark.parametrize(
    "values",
    [
        [],
        [0],
        [5] * 700,
        [0, 2**64 - 1],
        list(range(1000)),
        [*range(300), *range(2**40, 2**40 + 300)],
        RNG.integers(0, 3000, 5000).cumsum().tolist(),
    ],
)
def test_elias_fano_select_returns_stored_values(values):
    stream = io.BytesIO(EliasFano.encode(values).to_bytes() + b"next")
    ranks = RNG.permutation(len(values))
    assert EliasFano.read(stream).select(ranks).tolist() == [
        values[rank] for rank in ranks
    ]
    assert stream.read() == b"next"


def test_elias_fano_encoded_size_is_near_optimal():
    values = RNG.integers(1, 2000, 100_000).cumsum()
    bits_per_value = 8 * len(EliasFano.encode(values).to_bytes()) / len(values)
    assert bits_per_value < math.log2(values[-1] / len(values)) + 2.2 < 13


def test_elias_fano_rejects_unsorted_values_and_out_of_range_ranks():
    with pytest.raises(ValueError, match="ascending"):
        EliasFano.encode([2, 1])
    with pytest.raises(IndexError):
        EliasFano.encode([1, 2]).select([2])


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_chunk_encoding_matches_reference_tokenizer(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_CHUNKS", 50)
    rng = random.Random(3)
    encode = TokenizerFile(tokenizer_path(name)).encoder()
    for _ in range(5):
        texts = tokenizer_edge_cases(rng, 1000)
        assert encode(
            pa.array(["skipped", *texts])[1:]
        ).to_pylist() == reference_token_ids(texts, name)


def test_edge_case_rows_round_trip_in_order_across_shards(spark, tmp_path):
    rows = edge_case_rows()
    path = tmp_path / "token files"
    docs = with_clashing_columns(documents(spark, rows), "shard", "start")
    manifest = sorted(
        write_token_shards(docs, str(path), end_id=70_000, shard_tokens=100).collect()
    )
    stored = sorted(
        collect_rows(read_token_shards(spark, str(path))), key=lambda row: row[1]
    )

    expected = [
        (doc_id, [*ids, 70_000])
        for (doc_id, _), ids in zip(rows, reference_token_ids(text for _, text in rows))
    ]
    actual = [
        (doc_id, np.frombuffer(ids, "<u4").tolist()) for doc_id, _, _, ids in stored
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert [doc_id for doc_id, _ in actual] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id),
    ]
    assert [row[1] for row in stored] == [0, *accumulate(row[2] for row in stored[:-1])]

    assert len(manifest) > 3
    assert b"".join(
        (path / f"{shard.shard}.ids").read_bytes() for shard in manifest
    ) == b"".join(row[3] for row in stored)
    index = ShardIndex.from_bytes((path / f"{manifest[0].shard}.idx").read_bytes())
    (start,), (stop,) = index.spans(np.array([0]))
    assert (
        np.memmap(path / f"{manifest[0].shard}.ids", "<u4", "r")[start:stop].tolist()
        == actual[0][1]
    )


def test_job_matches_reference_tokenizer_after_task_retries(
    spark, small_data_dir, monkeypatch
):
    original_writer = AssetFolder.writer

    def make_flaky_writer(folder: AssetFolder):
        def fail_after_partial_write(name, content):
            original_writer(folder)(name, [next(iter(content))[:6]])
            raise OSError("stopped on purpose")

        return (
            original_writer(folder)
            if TaskContext.get().attemptNumber()
            else fail_after_partial_write
        )

    monkeypatch.setattr(AssetFolder, "writer", make_flaky_writer)
    rows = sorted(
        (row["doc_id"], row["text"])
        for row in read_sample_table(small_data_dir, "documents")
    )
    encoded = [
        np.array([*ids, 0], "<u4")
        for ids in reference_token_ids(text for _, text in rows)
    ]
    starts = accumulate(map(len, encoded), initial=0)
    expected = [
        (row[0], start, len(ids), zlib.crc32(ids))
        for row, start, ids in zip(rows, starts, encoded)
    ]
    assert sorted(collect_rows(jobs.token_files(spark, small_data_dir))) == expected


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert write_token_shards(documents(spark, []), str(tmp_path / "new")).count() == 0
    assert read_token_shards(spark, str(tmp_path / "new")).count() == 0


def test_rejects_overwrite_and_detects_truncated_shards(spark, tmp_path):
    docs = documents(spark, [(1, "some words")])
    path = tmp_path / "new"
    write_token_shards(docs, str(path))
    with pytest.raises(FileExistsError):
        write_token_shards(docs, str(path))

    (ids_path,) = path.glob("*.ids")
    assert np.fromfile(ids_path, "<u2").tolist() == [
        *reference_token_ids(["some words"])[0],
        0,
    ]
    ids_path.write_bytes(ids_path.read_bytes()[:-2])
    with pytest.raises(PySparkException, match="length that its index states"):
        read_token_shards(spark, str(path)).collect()
