"""Jobs that run the text operators on a directory of Parquet tables, returning one row per document or conversation.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality), ``benchmark`` (item_id, text)
and ``conversations`` (conv_id, turn, role, text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.chat_formatting import audit_formatted, format_conversations
from lotwise.llm.decontamination import mark_contaminated
from lotwise.llm.documents import sanitized_text
from lotwise.llm.exact_dedup import group_exact_duplicates, normalized_text
from lotwise.llm.lm_scoring import fit_and_score
from lotwise.llm.near_dedup import group_near_duplicates
from lotwise.llm.quality import score_quality
from lotwise.llm.similarity_sketch import JaccardSimilarity
from lotwise.llm.source_mixing import plan_mix
from lotwise.llm.substring_dedup import remove_repeated_passages
from lotwise.llm.token_counts import count_tokens
from lotwise.llm.token_shards import read_token_shards, write_token_shards
from lotwise.sources.storage import Location, new_scratch_path
from lotwise.sources.tables import spread

__all__ = [
    "benchmark_contamination",
    "chat_sequences",
    "exact_duplicates",
    "language_model_scores",
    "near_duplicates",
    "quality_scores",
    "repeated_passages",
    "source_mix",
    "token_counts",
    "token_files",
]

CONTEXT_LIMIT = 512
SOURCE_WEIGHTS = (5, 2, 1)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning if there are too few files to use all cores."""
    return spread(read_corpus_table(spark, data_dir, "documents"), "doc_id")


def _assign_fold(count: int) -> Column:
    """Assign each document to one of ``count`` folds. A null id hashes as an empty string, giving fold 0."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % count


def token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as token shards, then read back each document's offset, length and checksum."""
    return store_tokens(read_corpus_table(spark, data_dir, "documents"), output_dir)


def store_tokens(docs: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Like ``token_files``, for any documents. Without ``output_dir``, shards are deleted on application exit."""
    spark = docs.sparkSession
    path = output_dir or new_scratch_path(spark, "tokens")
    write_token_shards(docs, path)
    if not output_dir:
        Location(spark, path).discard_at_exit()
    return read_token_shards(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a context-mixing model and a unigram baseline, holding out a tenth from both."""
    docs = read_documents(spark, data_dir).withColumn("held_out", _assign_fold(10) == 0)
    scored = fit_and_score(docs, F.col("held_out"))
    count_columns = ("n_tokens", "n_known", "train_tokens")
    return scored.select(
        "doc_id", "held_out", *count_columns, "base_score", "score", "bits_per_byte"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, and report the match count and best match."""
    flagged = mark_contaminated(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    return flagged.select("doc_id", "contaminated", "n_items", "item_id", "containment")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for quality, holding out a third of the labels."""
    is_held_out = _assign_fold(3) == 1
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    scored = score_quality(read_documents(spark, data_dir), labels)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens of each document, and flag those that exceed the training context length."""
    docs = read_documents(spark, data_dir).withColumn(
        "n_bytes", F.octet_length(sanitized_text()).cast("bigint")
    )
    over_limit = (F.col("n_tokens") > CONTEXT_LIMIT).alias("over_limit")
    return count_tokens(docs).select("doc_id", "n_bytes", "n_tokens", over_limit)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a corpus-sized mix using ``SOURCE_WEIGHTS``, and report the number of words sampled per document."""
    plan = plan_mix(read_documents(spark, data_dir), SOURCE_WEIGHTS)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at 85% or higher Jaccard similarity on three-word shingles."""
    grouped = group_near_duplicates(
        read_documents(spark, data_dir), JaccardSimilarity(width=3, percent=85)
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by their whitespace-normalized text, and report its SHA-256 digest."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", F.sha2(normalized_text(), 256).alias("text_sha256")
    )
    return group_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def chat_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all conversations for training, and audit the output by reading it back."""
    return audit_formatted(
        format_conversations(read_corpus_table(spark, data_dir, "conversations"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every repeated passage of 35 words or more, and report the SHA-256 digest of the remaining text."""
    cleaned = remove_repeated_passages(read_documents(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )
