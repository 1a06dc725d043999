"""From raw documents to token shards for training: filter, deduplicate, decontaminate, mix and tokenise.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages but
the last preserve the input schema, regardless of column names. Every stage processes texts of any length
without truncation, treats null text as empty, and returns no rows for empty input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lotwise.llm.decontamination import drop_contaminated
from lotwise.llm.jobs import SOURCE_WEIGHTS, read_corpus_table, store_tokens
from lotwise.llm.near_dedup import drop_near_duplicates
from lotwise.llm.quality import drop_low_quality
from lotwise.llm.source_mixing import mix_sources
from lotwise.sources.storage import materialize_with_cleanup
from lotwise.sources.tables import spread


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality ranker trained on ``labels``.

    Filtering depends only on the text, so identical texts and duplicate rows get the same result, with or without
    an id. Null labels are ignored. If either the positive or the negative class is missing, nothing is dropped.
    """
    return drop_low_quality(
        spread(docs, "doc_id"), read_corpus_table(spark, sf_dir, "labels")
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per connected component of near-duplicates (80% similarity on five-word shingles).

    The smallest ``doc_id`` is kept, with nulls ordered last. Duplicate rows are kept at most once. Texts with no
    words never match as near-duplicates.
    """
    return drop_near_duplicates(spread(docs, "doc_id"))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item.

    Duplicate rows get the same result, and rows with a shared or null id are evaluated on their own text. Texts
    and items shorter than five words never match. If the benchmark is empty, nothing is dropped.
    """
    return drop_contaminated(
        spread(docs, "doc_id"), read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the target source weights. Copies keep their ``doc_id``.

    Null is treated as a separate source and ordered last. Sources with no words are excluded. Duplicate rows all
    count towards their source's size, and each gets the same number of copies, at most three.
    """
    return mix_sources(spread(docs, "doc_id"), SOURCE_WEIGHTS)


def tokenize(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token shards and return each document's offset, length and checksum, read back from the files.

    All rows are written, including duplicates, ordered by ``doc_id`` with nulls first. Ties are broken by a hash
    of the text. Empty text is encoded as just the end-of-document token.
    """
    return store_tokens(docs, output_dir)


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet.

    Shards are written to the new directory ``output_dir``. If it is omitted, they last until the application exits.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *preprocessing_stages, (_, final_stage) = STAGES
    for _, stage in preprocessing_stages:
        docs = materialize_with_cleanup(partial(stage, spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir, output_dir)
