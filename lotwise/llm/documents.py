"""Helpers for applying Arrow batch functions to texts and joining the results back to their source rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import lotwise
from lotwise.llm.ragged import lengths_to_offsets
from lotwise.operators.grouping import lookup
from lotwise.session import apply_default_settings
from lotwise.sources.storage import broadcast_if_small

# Pickle functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(lotwise)

# Ids may be null or duplicated, so the row key combines the id with a hash of the text.
ROW_KEY = ("doc_id", "text_hash")
ROW_KEY_SCHEMA = "doc_id bigint, text_hash bigint"
# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Bytes of text per batch. A batch function's arrays use tens of times as much memory.
BATCH_BYTES = 2 * 2**20
# Spark's default limit is 64 MB, and the executor and its worker each hold several copies of a batch.
_ARROW_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(3 * BATCH_BYTES)}

Batches = Iterator[pa.RecordBatch]


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def row_key_columns() -> list[Column]:
    """Return the expressions that compute a document's ``ROW_KEY`` columns."""
    return [
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(sanitized_text()).alias("text_hash"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only ``ROW_KEY`` and the sanitized text, to avoid conflicts with other columns."""
    return docs.select(*row_key_columns(), sanitized_text().alias("text"))


def map_text_batches(
    texts: DataFrame,
    func: Callable[[Batches], Batches],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Run ``mapInArrow`` on batches of at most ``batch_bytes`` of ``text``, excluding each batch's last row."""
    return map_bounded_batches(
        texts, func, schema, lambda batch: pc.binary_length(batch["text"]), batch_bytes
    )


def map_bounded_batches(
    rows: DataFrame,
    func: Callable[[Batches], Batches],
    schema: StructType | str,
    row_bytes: Callable[[pa.RecordBatch], pa.Array],
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Run ``mapInArrow`` on batches whose ``row_bytes`` sum to at most ``batch_bytes``, excluding the last row."""
    apply_default_settings(rows.sparkSession, _ARROW_DEFAULTS)

    def split_batches(batches: Batches) -> Batches:
        reuse_freed_memory()
        for batch in filter(len, batches):
            byte_offsets = lengths_to_offsets(row_bytes(batch).to_numpy())[:-1]
            split_points = np.flatnonzero(np.diff(byte_offsets // batch_bytes)) + 1
            for start, stop in pairwise([0, *split_points, len(batch)]):
                yield batch.slice(start, stop - start)

    return rows.mapInArrow(lambda batches: func(split_batches(batches)), schema)


def reuse_freed_memory() -> None:
    """Make the worker reuse freed array memory across batches to avoid page faults.

    The C allocator raises its threshold for returning memory directly to the OS (the mmap threshold) to the
    size of the largest freed block, up to 32 MiB. Arrow is then set to allocate from the same heap.
    """
    np.empty(31 * 2**20, np.uint8)
    pa.set_memory_pool(pa.system_memory_pool())


def build_keyed_batch(
    source: pa.RecordBatch, rows: np.ndarray | None = None, **columns: object
) -> pa.RecordBatch:
    """Build a batch from ``columns`` and the keys of the given ``rows`` of ``source`` (all rows by default)."""
    keys = {
        name: source[name] if rows is None else source[name].take(rows)
        for name in ROW_KEY
    }
    return pa.record_batch(keys | columns)


def to_single_batch(table: pa.Table) -> pa.RecordBatch:
    """Combine a table's chunks into a single record batch."""
    return pa.record_batch(
        {name: table[name].combine_chunks() for name in table.column_names}
    )


def attach_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results``, which must have at most one row per ``ROW_KEY``. Unmatched documents get nulls."""
    result_columns = [name for name in results.columns if name not in ROW_KEY]
    return _join_on_row_key(docs.drop(*result_columns), results, "left").select(
        "_row.*", *result_columns
    )


def without(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose ``ROW_KEY`` is not in ``excluded``, unchanged (a left anti join)."""
    return _join_on_row_key(docs, excluded.select(*ROW_KEY), "left_anti").select(
        "_row.*"
    )


def _join_on_row_key(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    keyed_docs = docs.select(*row_key_columns(), F.struct("*").alias("_row"))
    return lookup(keyed_docs, broadcast_if_small(results), ROW_KEY, how, null_safe=True)
