"""Exact token counts without encoding full documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.documents import ROW_KEY, Batches, attach_results, select_keyed_texts
from lotwise.llm.terms import MAX_HEAD_TERMS, sum_over_terms, count_terms
from lotwise.llm.tokenizing import TokenizerFile
from lotwise.sources.storage import materialize


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    *,
    head_terms: int = MAX_HEAD_TERMS,
) -> DataFrame:
    """Add ``n_tokens``, each text's encoded length without special tokens, truncation or padding.

    A tokenizer splits text into pre-tokens, then splits each pre-token into subwords independently. Subword
    counts are therefore computed once per distinct pre-token, joined to the documents' pre-token frequencies,
    and summed. An added token that appears in a text counts as one token, matching the tokenizer library.

    Null or empty texts have 0 tokens. Duplicate rows and rows that share an id are counted independently.
    """
    texts = select_keyed_texts(docs)
    tokenizer = TokenizerFile(tokenizer_path)
    vocabulary = materialize(
        _count_subwords(count_terms(docs, tokenizer.pre_tokenizer), tokenizer)
    )
    sums = sum_over_terms(texts, tokenizer.pre_tokenizer, vocabulary, head_terms)
    return attach_results(
        docs, sums.select(*ROW_KEY, F.col("pieces").cast("bigint").alias("n_tokens"))
    )


def _count_subwords(pre_tokens: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    def add_subword_counts(batches: Batches) -> Batches:
        count_subwords = tokenizer.piece_counter()
        return (
            batch.append_column("pieces", count_subwords(batch["term"]))
            for batch in batches
        )

    return pre_tokens.mapInArrow(
        add_subword_counts, "term string, count bigint, pieces int"
    )
