"""Exact deduplication by Grace hashing: partition until a bucket fits in memory, then compare full texts."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.documents import to_single_batch, sanitized_text
from lotwise.operators.grouping import lookup
from lotwise.sources.storage import (
    materialize,
    broadcast_if_small_with_count,
    task_count,
)

BUCKET_BYTES = 16 * 2**20
# Matches whitespace other than a single space. Skipping single spaces avoids most replacements.
_UNEVEN_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_RECORD_OVERHEAD = 100
_VERDICT = ("keep_id", "group_size", "kept")


def normalized_text() -> Column:
    """Return the text with each run of ASCII whitespace collapsed to one space."""
    return F.regexp_replace(sanitized_text(), _UNEVEN_SPACE, " ")


def group_exact_duplicates(
    docs: DataFrame, *, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Group rows by ``normalized_text`` and replace ``text`` with ``keep_id``, ``group_size`` and ``kept``.

    Exactly one row per group is kept: the one with the smallest ``doc_id``, nulls last. This also applies to
    identical rows, which all count toward ``group_size``. Null and empty texts form one group, and
    whitespace-only texts form another. Hashes only assign records to buckets; equality is always checked on
    the full text. No task holds much more than ``bucket_bytes`` of text, or a few very large texts.
    """
    payload = F.struct("*").dropFields("text", *_VERDICT)
    return _group_duplicates(docs, payload, bucket_bytes).select("payload.*", *_VERDICT)


def drop_exact_duplicates(
    docs: DataFrame, *, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return the rows that ``group_exact_duplicates`` keeps, unchanged."""
    return (
        _group_duplicates(docs, F.struct("*"), bucket_bytes // 2)
        .filter("kept")
        .select("payload.*")
    )


def _group_duplicates(docs: DataFrame, payload: Column, bucket_bytes: int) -> DataFrame:
    records = docs.select(
        payload.alias("payload"),
        normalized_text().alias("text"),
        F.col("doc_id").cast("bigint").alias("keep_id"),
        F.lit(1).cast("bigint").alias("group_size"),
    )
    # Normalization never lengthens a text, so the raw size is an upper bound and is cheaper to compute.
    total_bytes = _total_load(docs, bucket_bytes)
    # Also cap buckets for load balancing: one that fits in memory can still skew the work across tasks.
    balanced_bucket_bytes = max(
        2 * total_bytes // task_count(docs.sparkSession), bucket_bytes // 32
    )
    return _resolve_duplicates(
        records, total_bytes, min(bucket_bytes, balanced_bucket_bytes), depth=0
    )


def _record_load(bucket_bytes: int) -> Column:
    """Estimate a record's size in bytes, capped so that several copies of even a huge text fit in one bucket."""
    return F.least(
        F.octet_length(sanitized_text()) + _RECORD_OVERHEAD,
        F.lit(max(bucket_bytes // 16, 1)),
    )


def _total_load(records: DataFrame, bucket_bytes: int) -> int:
    return records.agg(F.sum(_record_load(bucket_bytes))).first()[0] or 0


def _resolve_duplicates(
    records: DataFrame, total_bytes: int, bucket_bytes: int, depth: int
) -> DataFrame:
    """Return the ``payload`` and deduplication result of each record ``(payload, text, keep_id, group_size)``.

    Records are hash partitioned into buckets that are half full on average, and each bucket that fits is
    deduplicated with a hash table. Oversized buckets are spilled to shared storage and repartitioned with a new
    hash. Rehashing cannot separate copies of the same text, so before spilling, a bucket is salted into slices
    that fit, and each slice emits one representative per text. The representative's result is then joined back
    to the records it represents.
    """
    fan_out = max(
        math.ceil(2 * total_bytes / bucket_bytes), 4 * task_count(records.sparkSession)
    )
    bucketed = records.withColumn(
        "bucket", F.pmod(F.xxhash64(F.lit(depth), "text"), F.lit(fan_out))
    )
    slice_counts = bucketed.groupBy("bucket").agg(
        F.ceil(F.sum(_record_load(bucket_bytes)) / bucket_bytes).alias("slices")
    )
    overflow_buckets, overflow_count = broadcast_if_small_with_count(
        slice_counts.filter(F.col("slices") > 1)
    )

    in_memory_records = (
        lookup(bucketed, overflow_buckets, ["bucket"], "left_anti")
        if overflow_count
        else bucketed
    )
    in_memory_results = _deduplicate_buckets(
        in_memory_records, keep_texts=False
    ).select("payload", *_VERDICT)
    if not overflow_count:
        return in_memory_results

    # Salt by origin to separate even rows with the same id. The salt is stable across task retries.
    salt = F.xxhash64("keep_id", "payload" if depth else F.spark_partition_id())
    salted = lookup(
        bucketed.withColumn("origin", salt), overflow_buckets, ["bucket"], "inner"
    )
    salted = salted.withColumn(
        "bucket", F.pmod("origin", "slices") * fan_out + F.col("bucket")
    )
    spill = materialize(
        _deduplicate_buckets(salted.drop("origin", "slices"), keep_texts=True)
    )

    representatives = spill.filter("kept").select(
        F.struct("bucket", "entry").alias("payload"), "text", *_VERDICT[:2]
    )
    recursive_results = _resolve_duplicates(
        representatives,
        _total_load(representatives, bucket_bytes),
        bucket_bytes,
        depth + 1,
    )
    pending = spill.select(
        "payload", "bucket", "entry", F.col("kept").alias("was_passed_on")
    )
    spill_results = lookup(
        pending,
        recursive_results.select("payload.*", *_VERDICT).hint("merge"),
        ["bucket", "entry"],
    )
    spill_results = spill_results.withColumn(
        "kept", F.col("kept") & F.col("was_passed_on")
    )
    return in_memory_results.unionByName(spill_results.select("payload", *_VERDICT))


def _deduplicate_buckets(records: DataFrame, keep_texts: bool) -> DataFrame:
    """Deduplicate each bucket independently.

    Equal texts share an ``entry``. Only kept rows retain their text, and only if ``keep_texts`` is set.
    """

    def deduplicate_bucket(bucket: pa.Table) -> pa.Table:
        rows = to_single_batch(bucket.sort_by("keep_id"))
        first_indices = first_occurrences(
            rows["text"].cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        )
        is_first = first_indices == np.arange(len(rows))
        group_sizes = np.zeros(len(rows), np.int64)
        np.add.at(group_sizes, first_indices, rows["group_size"].to_numpy())
        texts = rows["text"].take(
            pa.array(first_indices, mask=~(is_first & keep_texts))
        )
        result_columns = {
            "keep_id": rows["keep_id"].take(first_indices),
            "group_size": group_sizes[first_indices],
            "kept": is_first,
        }
        join_keys = {"bucket": rows["bucket"], "entry": first_indices}
        return pa.table(
            {"payload": rows["payload"], "text": texts, **result_columns, **join_keys}
        )

    schema_placeholders = {
        "text": F.lit(None).cast("string"),
        "kept": F.lit(True),
        "entry": F.col("bucket"),
    }
    return records.groupBy("bucket").applyInArrow(
        deduplicate_bucket, records.withColumns(schema_placeholders).schema
    )


def first_occurrences(texts: np.ndarray) -> np.ndarray:
    """Return the index of each byte string's first occurrence, using open addressing with linear probing."""
    mask = 2 ** (2 * len(texts)).bit_length() - 1
    table = [-1] * (mask + 1)
    first_indices = np.empty(len(texts), np.int64)
    for index, text in enumerate(texts):
        slot = xxhash.xxh3_64_intdigest(text) & mask
        while table[slot] >= 0 and texts[table[slot]] != text:
            slot = (slot + 1) & mask
        if table[slot] < 0:
            table[slot] = index
        first_indices[index] = table[slot]
    return first_indices
