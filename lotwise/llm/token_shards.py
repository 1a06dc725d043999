"""Binary token id shards for a training data loader, with Elias-Fano encoded document boundaries.

A shard folder contains:

- ``<shard>.ids``: the concatenated token ids of consecutive documents, as little-endian uint16, or uint32
  if the vocabulary requires it. The file has no header, so it can be memory-mapped.
- ``<shard>.idx``: a header followed by the Elias-Fano encoded document boundaries and document ids.
  Each boundary takes about 13 bits, compared with 64 in a plain offset table.
- ``manifest``: a Parquet table listing the shards and their global token offsets. It is written last, and
  shards that it does not list are ignored.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.documents import ROW_KEY, Batches, select_keyed_texts, map_text_batches
from lotwise.llm.elias_fano import EliasFano
from lotwise.llm.ragged import Ragged, lengths_to_offsets, run_start_mask
from lotwise.llm.tokenizing import TOKENIZER_BATCH_BYTES, TokenizerFile
from lotwise.operators.grouping import with_exclusive_prefix_sum
from lotwise.sources.assets import AssetFolder
from lotwise.sources.storage import Location, hash_repartition, materialize

SHARD_TOKENS = 2**26
_READ_TOKENS = 2**21
_MAGIC = b"LWTOKEN1"
# Header fields: magic bytes, bytes per token id, number of leading null doc_ids, and first non-null doc_id.
_HEADER = "<8sIIq"


class ShardIndex(NamedTuple):
    """The contents of an ``.idx`` file. Document indices are zero-based within each shard."""

    id_bytes: int
    unnamed: int
    first_doc_id: int
    boundaries: EliasFano
    doc_id_distances: EliasFano

    @classmethod
    def build(cls, doc_ids: pa.Array, lengths: np.ndarray, id_bytes: int) -> ShardIndex:
        """Build an index from documents sorted by ascending id, nulls first."""
        non_null_ids = doc_ids.drop_null().to_numpy()
        distances = EliasFano.encode((non_null_ids - non_null_ids[:1]).view(np.uint64))
        first_doc_id = int(non_null_ids[0]) if len(non_null_ids) else 0
        return cls(
            id_bytes,
            doc_ids.null_count,
            first_doc_id,
            EliasFano.encode(lengths_to_offsets(lengths)),
            distances,
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> ShardIndex:
        """Deserialize an index produced by ``to_bytes``."""
        if not content.startswith(_MAGIC):
            raise ValueError("this is not the index of a token shard")
        stream = io.BytesIO(content)
        _, *header = struct.unpack(_HEADER, stream.read(struct.calcsize(_HEADER)))
        return cls(*header, EliasFano.read(stream), EliasFano.read(stream))

    def to_bytes(self) -> bytes:
        """Serialize the index in the ``.idx`` file format."""
        header = struct.pack(
            _HEADER, _MAGIC, self.id_bytes, self.unnamed, self.first_doc_id
        )
        return header + self.boundaries.to_bytes() + self.doc_id_distances.to_bytes()

    def spans(self, doc_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and stop token offsets of the given documents in the ``.ids`` file."""
        select = self.boundaries.select
        return select(doc_indices).astype(np.int64), select(doc_indices + 1).astype(
            np.int64
        )

    def doc_ids(self, doc_indices: np.ndarray) -> pa.Array:
        """Return the ``doc_id`` for each document index."""
        has_id = doc_indices >= self.unnamed
        ids = np.full(len(doc_indices), self.first_doc_id, np.int64)
        ids[has_id] += self.doc_id_distances.select(
            doc_indices[has_id] - self.unnamed
        ).view(np.int64)
        return pa.array(ids, mask=~has_id)


class _ShardSegment(NamedTuple):
    """Consecutive encoded documents assigned to the same shard."""

    shard: int
    doc_ids: pa.Array
    lengths: np.ndarray
    ids: np.ndarray


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | None = None,
    *,
    end_id: int = 0,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Encode each text, append ``end_id``, and write the token ids to the new folder ``path`` in ``doc_id`` order.

    Returns the manifest ``(shard, n_documents, n_tokens, index_bytes, first_token)``. Each task streams one
    range partition to its own files, rolling over to a new shard after about ``shard_tokens`` tokens. Documents
    are never split. Task retries are idempotent: they overwrite their files with identical content.

    A null or empty text is encoded as just ``end_id``. Null ids sort first. Duplicate rows are preserved, and rows
    that share an id are ordered by text hash. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    if Location(spark, path).exists():
        raise FileExistsError(f"token shards need a new folder: {path}")
    folder = _get_shard_folder(spark, path)
    tokenizer = TokenizerFile(tokenizer_path)
    id_bytes = 2 if max(end_id, *tokenizer.load().get_vocab().values()) < 2**16 else 4

    def encode_segments(batches: Batches) -> Iterator[_ShardSegment]:
        encode, tokens_written = tokenizer.encoder(), 0
        for batch in batches:
            encoded = Ragged.of_lists(encode(batch["text"]))
            token_ids = np.insert(
                encoded.values.astype(f"<u{id_bytes}"), encoded.offsets[1:], end_id
            )
            offsets = lengths_to_offsets(encoded.lengths() + 1)
            shard_ids = (tokens_written + offsets[:-1]) // shard_tokens
            for start, stop in pairwise(
                [*np.flatnonzero(run_start_mask(shard_ids)), len(batch)]
            ):
                # Copy the ids with take(). A slice would keep the whole batch's texts in memory.
                doc_ids = batch["doc_id"].take(np.arange(start, stop))
                doc_offsets = offsets[start : stop + 1]
                yield _ShardSegment(
                    shard_ids[start],
                    doc_ids,
                    np.diff(doc_offsets),
                    token_ids[doc_offsets[0] : doc_offsets[-1]],
                )
            tokens_written += len(token_ids)

    def write_partition(batches: Batches) -> Batches:
        for shard_id, segments in groupby(
            encode_segments(batches), lambda segment: segment.shard
        ):
            yield _write_shard(
                folder,
                f"{TaskContext.get().partitionId():07d}-{shard_id:06d}",
                segments,
                id_bytes,
            )

    sorted_df = (
        select_keyed_texts(docs)
        .repartitionByRange(*ROW_KEY)
        .sortWithinPartitions(*ROW_KEY)
    )
    schema = "shard string, n_documents bigint, n_tokens bigint, index_bytes bigint"
    shards = materialize(
        map_text_batches(sorted_df, write_partition, schema, TOKENIZER_BATCH_BYTES)
    )
    manifest = with_exclusive_prefix_sum(
        shards, [], ["shard"], "n_tokens"
    ).withColumnRenamed("before", "first_token")
    manifest.write.parquet(f"{path}/manifest")
    return spark.read.parquet(f"{path}/manifest")


def _write_shard(
    folder: AssetFolder, name: str, segments: Iterator[_ShardSegment], id_bytes: int
) -> pa.RecordBatch:
    doc_ids, lengths = [], []

    def iter_token_bytes() -> Iterator[bytes]:
        for segment in segments:
            doc_ids.append(segment.doc_ids)
            lengths.append(segment.lengths)
            yield segment.ids.tobytes()

    write = folder.writer()
    n_tokens = write(f"{name}.ids", iter_token_bytes()) // id_bytes
    index = ShardIndex.build(
        pa.concat_arrays(doc_ids), np.concatenate(lengths), id_bytes
    )
    counts = {"n_documents": index.boundaries.size - 1, "n_tokens": n_tokens}
    index_bytes = write(f"{name}.idx", [index.to_bytes()])
    return pa.RecordBatch.from_pylist(
        [{"shard": name, **counts, "index_bytes": index_bytes}]
    )


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read token shards into one row per document: ``(doc_id, start, n_tokens, ids)``.

    ``start`` is the document's global token offset across all shards. ``ids`` is a binary column of little-endian
    uint32 token ids, including the end id. Reading fails if a file's length does not match its index.
    """
    folder = _get_shard_folder(spark, path)

    def read_shards(batches: Batches) -> Batches:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(folder, **shard)

    shards = spark.read.parquet(f"{path}/manifest").select(
        F.col("shard").alias("name"), "first_token"
    )
    return hash_repartition(shards, "name").mapInArrow(
        read_shards, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _read_shard(folder: AssetFolder, name: str, first_token: int) -> Batches:
    with folder.open(f"{name}.idx") as stream:
        index = ShardIndex.from_bytes(stream.read())
    doc_indices = np.arange(index.boundaries.size - 1)
    starts, stops = index.spans(doc_indices)
    with folder.open(f"{name}.ids") as stream:
        if stream.size() != stops[-1] * index.id_bytes:
            raise ValueError(
                f"{name}.ids does not have the length that its index states"
            )
        for chunk in np.split(
            doc_indices, np.flatnonzero(run_start_mask(starts // _READ_TOKENS))[1:]
        ):
            lengths = stops[chunk] - starts[chunk]
            token_ids = np.frombuffer(
                stream.read(lengths.sum() * index.id_bytes), f"<u{index.id_bytes}"
            ).astype("<u4")
            packed_ids = (
                Ragged(token_ids.view(np.uint8), lengths_to_offsets(lengths) * 4)
                .to_strings()
                .view(pa.binary())
            )
            span_columns = {"start": starts[chunk] + first_token, "n_tokens": lengths}
            yield pa.record_batch(
                {"doc_id": index.doc_ids(chunk), **span_columns, "ids": packed_ids}
            )


def _get_shard_folder(spark: SparkSession, path: str) -> AssetFolder:
    uri = Location(spark, path).uri()
    return AssetFolder(uri, f"{uri}/_staging")
