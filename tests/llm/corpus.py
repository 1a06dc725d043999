"""Small synthetic corpora and the edge-case rows that every operator must handle."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support import arrow_schema, make_df

COMMON_WORDS = ["the", "of", "and", "to", "in", "a", "is", "that"]
SYLLABLES = ["an", "re", "tion", "th", "er", "ou", "ble", "ing", "st", "ly", "é", "en"]


def random_prose(rng: random.Random, num_words: int) -> str:
    """Generate text from random pseudo-words mixed with common words and punctuation."""

    def generate_word() -> str:
        stem = (
            rng.choice(COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        )
        return stem + rng.choices(["", ",", "."], [20, 1, 2])[0]

    return " ".join(generate_word() for _ in range(num_words))


def tokenizer_edge_cases(rng: random.Random, count: int) -> list[str]:
    """Generate short texts that mix whitespace variants, contractions, Unicode scripts and the special token."""
    spaces = " \n\t\r\x0b\x1c\x85\xa0\u2003\u2028\u3000\u180e\u200b"
    pieces = [
        *spaces,
        " ",
        "  ",
        *"aé1²Ⅷ.''sldà中\u0301\x00\U0001f642",
        "re",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    return ["".join(rng.choices(pieces, k=rng.randrange(30))) for _ in range(count)]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", rows).coalesce(3)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank and very long texts, unusual characters, null and duplicate IDs, and duplicate rows."""
    rng = random.Random(1)
    duplicate_text = random_prose(rng, 50)
    shared_text = random_prose(rng, 45)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "One"),
        (5, "one  TWO"),
        (
            6,
            "Ünï\xa0code \u2003 \x85 it's\x1c 12345 \U0001f642\n\n <|endoftext|>x<|endoftext|> \x00 end  ",
        ),
        (7, random_prose(rng, 40_000)),
        (8, "x" * 30_000),
        (9, duplicate_text),
        (9, duplicate_text),
        (10, random_prose(rng, 20)),
        (10, random_prose(rng, 60)),
        (None, shared_text),
        (None, None),
        (-(2**63), shared_text),
        (2**63 - 1, "One two"),
    ]


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with the operators' internal column names, plus one whose name needs quoting."""
    return df.withColumns(
        {name: F.lit("mine") for name in ("text_hash", "_row", "count", "a.b", *names)}
    )


def write_corpus(
    output_dir: Path,
    docs: list[tuple],
    labels: list[tuple],
    benchmark_items: list[tuple],
) -> str:
    tables = {
        "documents": ("doc_id bigint, text string, source string, copies string", docs),
        "labels": ("doc_id bigint, quality bigint", labels),
        "benchmark": ("item_id bigint, text string", benchmark_items),
    }
    for name, (ddl, rows) in tables.items():
        schema = arrow_schema(ddl)
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def read_sample_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_token_ids(
    texts: Iterable[str | None], name: str = "byte_bpe_50k.json"
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
