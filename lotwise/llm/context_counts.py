"""A language model's context counts as a Spark table, and the join that looks them up for each text.

The table is partitioned into blocks by context hash, and the texts into chunks. Both grow in number with the
corpus, not in size. Each chunk sends each block one request: a packed row of all its distinct keys in that block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import batched, groupby, pairwise
from operator import call, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotwise.llm.context_mixing import (
    CONTEXT_COUNT,
    BranchLookup,
    SymbolCoding,
    SymbolSequences,
)
from lotwise.llm.count_packing import (
    pack_branches,
    pack_counts,
    pack_keys,
    unpack_branches,
    unpack_counts,
    unpack_keys,
)
from lotwise.llm.count_trees import (
    KeyCounts,
    CountTree,
    unique_with_inverse,
    find_hashes,
)
from lotwise.llm.documents import Batches, reuse_freed_memory, to_single_batch
from lotwise.llm.ragged import Ragged, lengths_to_offsets, run_start_mask
from lotwise.sources.storage import materialize

# Maximum number of (context, symbol) keys in the head, the broadcast part of a table.
MAX_HEAD_KEYS = 2**20
# A block fills at most 1 / _HEAD_SHARDS of the head, so that most of its keys are stored in a single row.
_HEAD_SHARDS = 8
# Target number of counted keys per block, including duplicates.
_KEYS_PER_BLOCK = 2**22
# Approximate number of keys looked up per batch, regardless of how many chunks query the block.
_LOOKUP_BATCH_KEYS = 2**18
# Maximum waves, and target chunks per wave. Chunks are joined in waves so only one wave's shuffle files are on disk.
_WAVES, _WAVE_CHUNKS = 4, 48
# Maximum chunks per task, maximum blocks per task, and chunks per counting batch.
_TASK_CHUNKS = 16
_TASK_BLOCKS = 4
_COUNTED_CHUNKS = 3

SymbolExtractor = Callable[[pa.Array], SymbolSequences]


class ChunkedRows(NamedTuple):
    """Rows of the given ``schema``, stored as one packed row per chunk. Each wave runs as ``task_count`` tasks."""

    packed: DataFrame
    schema: StructType
    wave_count: int
    task_count: int

    def waves(self) -> list[DataFrame]:
        """Return one ``(chunk, content)`` DataFrame per wave."""
        return [
            self.packed.filter(F.col("wave") == wave).drop("wave")
            for wave in range(self.wave_count)
        ]


class CountTable(NamedTuple):
    """Symbol counts per context, with the most frequent contexts in ``head`` and all others in ``rest``."""

    coding: Broadcast[SymbolCoding]
    symbols_of: SymbolExtractor
    head: Broadcast[CountTree]
    head_roots: Broadcast[np.ndarray]
    rest: DataFrame
    block_count: int


class CountLookup(NamedTuple):
    """Chunked rows, with each wave's materialized lookup responses (``answers``) for keys outside the table's head."""

    table: CountTable
    chunks: ChunkedRows
    answers: list[DataFrame]

    def map(
        self,
        func: Callable[[pa.RecordBatch, SymbolSequences, BranchLookup], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each chunk's rows, symbols and whole-chunk count lookup, and materialize the result."""
        coding, extract_symbols, head, head_roots, _, block_count = self.table

        def lookup_branches(responses: list[bytes], keys: np.ndarray) -> Ragged:
            is_tail = _is_tail_context(coding.value, head_roots.value, keys)
            branches = coding.value.branches(head.value, keys, np.flatnonzero(~is_tail))
            tail_indices = np.flatnonzero(is_tail)
            tail_keys = keys.take(tail_indices)
            parts = zip(
                responses,
                (span for _, span in _iter_block_slices(tail_keys, block_count)),
                strict=True,
            )
            unpack_branches(
                parts, branches, tail_indices, coding.value.fork_depths(tail_keys)
            )
            return branches

        def map_chunks(batches: Batches) -> Batches:
            for _, chunk_rows in groupby(_iter_rows(batches), itemgetter("chunk")):
                packed_rows, *responses = map(itemgetter("content"), chunk_rows)
                batch = _deserialize_batches([packed_rows])
                yield func(
                    batch,
                    extract_symbols(batch["text"]),
                    partial(lookup_branches, responses),
                )

        result_dfs = []
        for chunks_df, responses_df in zip(self.chunks.waves(), self.answers):
            combined_df = chunks_df.unionByName(responses_df, allowMissingColumns=True)
            combined_df = combined_df.repartitionById(
                self.chunks.task_count,
                (F.col("chunk") / self.chunks.wave_count).cast("int"),
            )
            # A chunk's data row has a null block, so it sorts before its responses.
            result_dfs.append(
                materialize(
                    combined_df.sortWithinPartitions("chunk", "block").mapInArrow(
                        map_chunks, schema
                    )
                )
            )
        return reduce(DataFrame.union, result_dfs)


def split_into_chunks(df: DataFrame, chunk_bytes: int) -> ChunkedRows:
    """Materialize rows in chunks of about ``chunk_bytes`` of ``text``, merging duplicates by summing ``weight``.

    Every later pass reads these chunks, so the individual rows are shuffled only once.
    """
    key_columns = df.drop("weight").columns
    chunk_count = (
        df.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    ) // chunk_bytes + 1
    wave_count = min(-(-chunk_count // _WAVE_CHUNKS), _WAVES)
    task_count = _task_count(df, -(-chunk_count // wave_count), _TASK_CHUNKS)

    def pack_chunk(chunk: pa.Table) -> pa.Table:
        reuse_freed_memory()
        chunk_id = chunk["chunk"][0].as_py()
        sorted_chunk = chunk.sort_by([("text", "ascending"), ("weight", "ascending")])
        content = _serialize_batch(to_single_batch(sorted_chunk.drop_columns("chunk")))
        return pa.table(
            {"wave": [chunk_id % wave_count], "chunk": [chunk_id], "content": [content]}
        )

    df = df.withColumn(
        "chunk", F.pmod(F.xxhash64(*key_columns), F.lit(chunk_count)).cast("int")
    )
    # Each file holds chunks from a single wave, so scans of the other waves skip it.
    partitioned_df = df.repartitionById(wave_count * task_count, "chunk")
    deduplicated_df = partitioned_df.groupBy("chunk", *key_columns).agg(
        F.sum("weight").alias("weight")
    )
    packed_df = deduplicated_df.groupBy("chunk").applyInArrow(
        pack_chunk, "wave bigint, chunk bigint, content binary"
    )
    return ChunkedRows(
        materialize(packed_df),
        deduplicated_df.drop("chunk").schema,
        wave_count,
        task_count,
    )


def count_contexts(
    chunks: ChunkedRows,
    extract_symbols: SymbolExtractor,
    leaf_counts: np.ndarray,
    max_head_keys: int,
) -> CountTable:
    """Count the symbols of each ``text`` per context, weighted by ``weight``. ``leaf_counts`` gives their totals."""
    sc = chunks.packed.sparkSession.sparkContext
    local_coding = SymbolCoding.fit(leaf_counts)
    coding = sc.broadcast(_serialize_coding(local_coding))
    serialize = partial(_serialize_counts, local_coding.symbol_bits)
    block_count = max(
        CONTEXT_COUNT * int(leaf_counts.sum()) // _KEYS_PER_BLOCK + 1,
        4 * sc.defaultParallelism,
    )

    def compute_partial_counts(batches: Batches) -> Batches:
        for payloads in batched(
            map(itemgetter("content"), _iter_rows(batches)), _COUNTED_CHUNKS
        ):
            batch = _deserialize_batches(payloads).select(["text", "weight"])
            batch = batch.filter(pc.greater(batch["weight"], 0))
            keys, amounts = coding.value.tally(
                extract_symbols(batch["text"]), batch["weight"].to_numpy()
            )
            rows = [
                {"block": block, **serialize(keys[span], amounts[span])}
                for block, span in _iter_block_slices(keys, block_count)
            ]
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    def merge_partial_counts(batches: Batches) -> Batches:
        for block, block_rows in groupby(_iter_rows(batches), itemgetter("block")):
            keys, amounts = counts = KeyCounts.of(*_concat_counts(block_rows))
            magnitudes = _count_bit_lengths(
                coding.value, counts, max_head_keys // _HEAD_SHARDS
            )
            for magnitude in np.flatnonzero(np.bincount(magnitudes)).tolist():
                indices = np.flatnonzero(magnitudes == magnitude)
                row = {
                    "block": block,
                    "magnitude": magnitude,
                    "size": len(indices),
                    **serialize(keys[indices], amounts[indices]),
                }
                yield pa.RecordBatch.from_pylist([row])

    partial_counts_df = chunks.packed.mapInArrow(
        compute_partial_counts, "block bigint, keys binary, amounts binary"
    )
    schema = "block bigint, magnitude bigint, size bigint, keys binary, amounts binary"
    partitioned_df = _repartition_by_block(
        partial_counts_df, block_count
    ).sortWithinPartitions("block")
    counts_df = materialize(partitioned_df.mapInArrow(merge_partial_counts, schema))

    cutoff = _find_magnitude_cutoff(
        counts_df.groupBy("magnitude").sum("size").collect(), max_head_keys
    )
    head = read_counts(
        counts_df.filter(F.col("magnitude") >= cutoff).toArrow().to_pylist()
    )
    roots = local_coding.roots(head.keys)
    head_broadcasts = sc.broadcast(_serialize_head(local_coding, head)), sc.broadcast(
        roots[run_start_mask(roots)]
    )
    tail_df = counts_df.filter(F.col("magnitude") < cutoff).select(
        "block", "keys", "amounts"
    )
    return CountTable(coding, extract_symbols, *head_broadcasts, tail_df, block_count)


def lookup_context_counts(chunks: ChunkedRows, table: CountTable) -> CountLookup:
    """Join the contexts of each ``text`` to ``table``.

    The head's contexts would be hot keys in this join, so they are looked up map-side to avoid skew. The
    result does not depend on the size of the head.
    """
    coding, extract_symbols, _, head_roots, tail_df, block_count = table

    def build_requests(batches: Batches) -> Batches:
        for row in _iter_rows(batches):
            keys = coding.value.keys(
                extract_symbols(_deserialize_batches([row["content"]])["text"])
            ).ravel()
            keys = np.sort(
                keys.compress(_is_tail_context(coding.value, head_roots.value, keys))
            )
            keys, symbol_bits = (
                keys.compress(run_start_mask(keys)),
                coding.value.symbol_bits,
            )
            if requests := {
                block: pack_keys(keys[span], symbol_bits)
                for block, span in _iter_block_slices(keys, block_count)
            }:
                chunk_ids = [row["chunk"]] * len(requests)
                yield pa.record_batch(
                    {
                        "block": list(requests),
                        "chunk": chunk_ids,
                        "keys": list(requests.values()),
                    }
                )

    def process_requests(batches: Batches) -> Batches:
        for block, block_rows in groupby(_iter_rows(batches), itemgetter("block")):
            counts = read_counts([])
            for is_count_row, rows in groupby(
                block_rows, lambda row: row["chunk"] is None
            ):
                if is_count_row:
                    counts = read_counts(rows)
                else:
                    tree = coding.value.tree(counts)
                    yield from (
                        _build_lookup_responses(coding.value, tree, block, requests)
                        for requests in _iter_lookup_requests(rows)
                    )

    response_dfs = []
    for wave_df in chunks.waves():
        requests_df = wave_df.mapInArrow(
            build_requests, "block bigint, chunk bigint, keys binary"
        )
        combined_df = _repartition_by_block(
            tail_df.unionByName(requests_df, allowMissingColumns=True), block_count
        )
        # A block's count rows have a null chunk, so they sort before its requests.
        combined_df = combined_df.sortWithinPartitions("block", "chunk")
        response_dfs.append(
            materialize(
                combined_df.mapInArrow(
                    process_requests, "block bigint, chunk bigint, content binary"
                )
            )
        )
    return CountLookup(table, chunks, response_dfs)


def read_counts(rows: Iterable[dict]) -> KeyCounts:
    """Unpack and merge count table rows. Each row must be sorted by key, and no key may appear in two rows."""
    keys, amounts = _concat_counts(rows)
    order = np.argsort(keys, kind="stable")
    return KeyCounts(keys.take(order), amounts.take(order))


class _PickleByValue:
    """Unpickles as ``content``. Classes are pickled by value, so executors do not need this package installed."""

    def __init__(self, content: object) -> None:
        self.content = content

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self.content),)


class _BuildOnUnpickle:
    """Unpickles as the result of ``make()``. Keeps broadcasts compact, since every executor stores them on disk."""

    def __init__(self, make: Callable[[], object]) -> None:
        self.make = make

    def __reduce__(self) -> tuple:
        return call, (_PickleByValue(self.make),)


def _serialize_coding(coding: SymbolCoding) -> _BuildOnUnpickle:
    content = cloudpickle.dumps(coding)
    compressed = pa.compress(content, "zstd", asbytes=True)
    size = len(content)
    return _BuildOnUnpickle(
        lambda: cloudpickle.loads(pa.decompress(compressed, size, "zstd"))
    )


def _serialize_head(coding: SymbolCoding, head: KeyCounts) -> _BuildOnUnpickle:
    rows = [_serialize_counts(coding.symbol_bits, *head)] if len(head.keys) else []
    fork_depths = coding.fork_depths(head.keys)
    return _BuildOnUnpickle(lambda: CountTree.of(read_counts(rows), fork_depths))


def _serialize_counts(
    symbol_bits: int, keys: np.ndarray, amounts: np.ndarray
) -> dict[str, bytes]:
    return {"keys": pack_keys(keys, symbol_bits), "amounts": pack_counts(amounts)}


def _task_count(df: DataFrame, part_count: int, parts_per_task: int) -> int:
    """Return the task count for equal-sized parts, rounded up to a multiple of the cores, at most ``part_count``."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return min(-(-part_count // (parts_per_task * cores)) * cores, part_count)


def _repartition_by_block(df: DataFrame, block_count: int) -> DataFrame:
    return df.repartitionById(
        _task_count(df, block_count, _TASK_BLOCKS), F.col("block").cast("int")
    )


def _concat_counts(rows: Iterable[dict]) -> tuple[np.ndarray, np.ndarray]:
    keys = [np.empty(0, np.uint64)]
    amounts = [np.empty(0, np.int64)]
    for row in rows:
        keys.append(unpack_keys(row["keys"]))
        amounts.append(unpack_counts(row["amounts"], np.int64))
    return np.concatenate(keys), np.concatenate(amounts)


def _count_bit_lengths(
    coding: SymbolCoding, counts: KeyCounts, max_keys: int
) -> np.ndarray:
    """Return each key's magnitude: the bit length of its context's total, or zero if outside the top ``max_keys``."""
    bounds = np.append(
        np.flatnonzero(run_start_mask(coding.roots(counts.keys))), len(counts.keys)
    )
    magnitudes = np.frexp(np.diff(lengths_to_offsets(counts.amounts).take(bounds)))[
        1
    ].astype(np.uint8)
    sizes = np.diff(bounds)
    magnitudes *= magnitudes >= _find_magnitude_cutoff(
        enumerate(np.bincount(magnitudes, sizes)), max_keys
    )
    return magnitudes.repeat(sizes)


def _find_magnitude_cutoff(histogram: Iterable[tuple[int, int]], capacity: int) -> int:
    """Return the lowest magnitude such that the ``(magnitude, size)`` buckets at or above it fit in ``capacity``."""
    cutoff = 64
    for magnitude, size in sorted(histogram, reverse=True):
        capacity -= size
        if capacity < 0:
            break
        cutoff = magnitude
    return cutoff


def _is_tail_context(
    coding: SymbolCoding, head_roots: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Return a mask of the keys whose context is not in the head."""
    return find_hashes(head_roots, coding.roots(keys)) < 0


def _iter_block_slices(
    keys: np.ndarray, block_count: int
) -> Iterator[tuple[int, slice]]:
    """Range-partition the sorted ``keys``, yielding ``(block, slice)`` for each non-empty block."""
    blocks = (keys >> 32) * np.uint64(block_count) >> 32
    bounds = [*np.flatnonzero(run_start_mask(blocks)).tolist(), len(keys)]
    return (
        (int(blocks[start]), slice(start, stop)) for start, stop in pairwise(bounds)
    )


def _iter_rows(batches: Batches) -> Iterator[dict]:
    reuse_freed_memory()
    return (row for batch in batches for row in batch.to_pylist())


def _iter_lookup_requests(rows: Iterable[dict]) -> Iterator[dict[int, np.ndarray]]:
    """Yield batches of requests, each mapping chunk IDs to their requested keys."""
    requests, key_count = {}, 0
    for row in rows:
        requests[row["chunk"]] = keys = unpack_keys(row["keys"])
        key_count += len(keys)
        if key_count >= _LOOKUP_BATCH_KEYS:
            yield requests
            requests, key_count = {}, 0
    if requests:
        yield requests


def _build_lookup_responses(
    coding: SymbolCoding, tree: CountTree, block: int, requests: dict[int, np.ndarray]
) -> pa.RecordBatch:
    keys = np.concatenate(list(requests.values()))
    offsets = lengths_to_offsets([len(chunk_keys) for chunk_keys in requests.values()])
    fork_depths = coding.fork_depths(keys)
    fork_depths[offsets[:-1]] = -1
    keys, inverse = unique_with_inverse(keys)
    payloads = pack_branches(
        coding.branches(tree, keys), Ragged(inverse, offsets), fork_depths
    )
    return pa.record_batch(
        {
            "block": [block] * len(requests),
            "chunk": list(requests),
            "content": list(payloads),
        }
    )


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_batches(payloads: Iterable[bytes]) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return to_single_batch(
        pa.concat_tables(
            pa.ipc.open_stream(payload, options=options).read_all()
            for payload in payloads
        )
    )
