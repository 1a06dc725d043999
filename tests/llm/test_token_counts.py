import random

import pyarrow as pa
import pytest

from lotwise.llm import jobs
from lotwise.llm.token_counts import count_tokens
from lotwise.llm.tokenizing import TokenizerFile
from tests.llm.corpus import (
    edge_case_rows,
    documents,
    reference_token_ids,
    read_sample_table,
    tokenizer_path,
    tokenizer_edge_cases,
    with_clashing_columns,
)
from tests.support import assert_same_rows


def test_batch_pre_tokens_and_subword_counts_match_reference_tokenizer():
    texts = tokenizer_edge_cases(random.Random(23), 20_000)
    tokenizer = TokenizerFile()
    pre_tokenized = tokenizer.pre_tokenizer()(pa.array(texts))
    reference = tokenizer.load().pre_tokenizer
    for text, pre_tokens in zip(texts, pre_tokenized.to_pylist()):
        if "<|endoftext|>" not in text:
            assert pre_tokens == [
                text[start:stop]
                for _, (start, stop) in reference.pre_tokenize_str(text)
            ]

    subword_counts = pa.ListArray.from_arrays(
        pre_tokenized.offsets, tokenizer.piece_counter()(pre_tokenized.flatten())
    )
    assert list(map(sum, subword_counts.to_pylist())) == list(
        map(len, reference_token_ids(texts))
    )
    assert tokenizer.pre_tokenizer()(pa.array(["", ""])).to_pylist() == [[], []]


@pytest.mark.parametrize(
    ("name", "head_terms"), [("byte_bpe_50k.json", 40), ("word_bpe_49k.json", 0)]
)
def test_edge_case_token_counts_match_reference_tokenizer(spark, name, head_terms):
    rows = edge_case_rows()
    docs = with_clashing_columns(documents(spark, rows), "N_TOKENS", "term", "total")
    counts_df = count_tokens(docs, tokenizer_path(name), head_terms=head_terms)

    lengths = map(len, reference_token_ids((text for _, text in rows), name))
    expected = [(doc_id, length, "mine") for (doc_id, _), length in zip(rows, lengths)]
    assert_same_rows(counts_df.select("doc_id", "n_tokens", "text_hash"), expected)


def test_job_counts_bytes_and_tokens(spark, small_data_dir):
    rows = read_sample_table(small_data_dir, "documents")
    lengths = map(len, reference_token_ids(row["text"] for row in rows))
    expected = [
        (row["doc_id"], len(row["text"].encode()), length, length > 512)
        for row, length in zip(rows, lengths)
    ]
    assert_same_rows(jobs.token_counts(spark, small_data_dir), expected)


def test_empty_input_produces_no_counts(spark):
    assert count_tokens(documents(spark, [])).select("n_tokens").collect() == []
