"""Detect benchmark contamination in training documents with size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is close to zero between a short item and a long document. Following
Zhu et al., "LSH Ensemble" (2016), items are therefore partitioned by size, and each partition converts the
containment threshold into its own Jaccard threshold. Documents are sketched in overlapping windows of
twice the partition's size, so that threshold does not decrease with document length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.documents import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    attach_results,
    build_keyed_batch,
    select_keyed_texts,
    map_text_batches,
    to_single_batch,
    sanitized_text,
    without,
)
from lotwise.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_start_mask,
)
from lotwise.llm.words import Words, random_keys
from lotwise.operators.grouping import with_exclusive_prefix_sum
from lotwise.sources.storage import materialize, materialize_with_count

# Bytes of benchmark text indexed and broadcast per block. A larger benchmark needs one corpus scan per block.
BLOCK_BYTES = 16 * 2**20
_FILTER_SIZE = 2**22


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    width: int = 5,
    percent: int = 80,
    miss_rate: float = 1e-6,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find documents that contain at least ``percent`` percent of a benchmark item's shingles.

    Returns ``(doc_id, text_hash, item_id, containment)``. Shingles are ``width`` words, ignoring case and ASCII
    punctuation. Every candidate is verified against all shingles of the document, so there are no false
    positives. A contiguous copy is missed with probability at most ``miss_rate``; the false negative rate is
    somewhat higher for a copy scattered across the document.

    ``benchmark`` must have ``item_id`` and ``text``. Items that are null or shorter than one shingle never
    match. Items with identical text are deduplicated to their smallest id. Duplicate documents each produce
    their own match.
    """
    if not (0 < percent <= 100 and width > 0):
        raise ValueError(
            "the containment must be from 1 to 100 percent, on shingles of at least one word"
        )
    texts = select_keyed_texts(docs)

    def search_block(block: DataFrame) -> DataFrame:
        index = _BenchmarkIndex(
            to_single_batch(block.toArrow()), width, percent, miss_rate
        )
        schema = f"{ROW_KEY_SCHEMA}, item_id bigint, containment double"
        return materialize(
            map_text_batches(texts, lambda batches: map(index.search, batches), schema)
        )

    return reduce(
        DataFrame.union,
        map(search_block, _iter_benchmark_blocks(benchmark, block_bytes)),
    )


def mark_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Add ``contaminated``, ``n_items``, and the ``item_id`` and ``containment`` of the best match, if any.

    Ties are broken by the smallest item id. ``options`` are passed to ``find_benchmark_matches``.
    """
    matches = find_benchmark_matches(docs, benchmark, **options).distinct()
    best_item_id = F.min_by(
        "item_id", F.struct(-F.col("containment"), "item_id")
    ).alias("item_id")
    max_containment = F.max("containment").alias("containment")
    match_summary = matches.groupBy(*ROW_KEY).agg(
        F.count("*").alias("n_items"), best_item_id, max_containment
    )
    contamination_columns = {
        "contaminated": F.col("n_items").isNotNull(),
        "n_items": F.coalesce("n_items", F.lit(0)),
    }
    return attach_results(docs, match_summary).withColumns(contamination_columns)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return the documents with no match, unchanged. ``options`` are passed to ``find_benchmark_matches``."""
    return without(docs, find_benchmark_matches(docs, benchmark, **options))


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[DataFrame]:
    """Yield deduplicated items in blocks of at most ``block_bytes`` of text, excluding each block's last item."""
    deduped = benchmark.groupBy(sanitized_text().alias("text")).agg(
        F.min("item_id").cast("bigint").alias("item_id")
    )
    items, total_bytes = materialize_with_count(
        deduped, F.coalesce(F.sum(F.octet_length("text")), F.lit(0))
    )
    if total_bytes <= block_bytes:
        yield items
        return
    items_with_offsets = materialize(
        with_exclusive_prefix_sum(items, [], ["text"], F.octet_length("text"))
    )
    for start in range(0, total_bytes, block_bytes):
        block = items_with_offsets.filter(
            F.col("before").between(start, start + block_bytes - 1)
        )
        if not block.isEmpty():
            yield block


def _compute_shingles(texts: pa.Array, width: int) -> Ragged:
    data, offsets = Ragged.of_bytes(pc.utf8_lower(texts))
    normalized = data.tobytes().translate(
        bytes.maketrans(punctuation.encode(), b" " * len(punctuation))
    )
    return Words(
        Ragged(np.frombuffer(normalized, np.uint8), offsets).to_strings()
    ).shingles(width)


def _iter_hash_permutations(
    shingles: np.ndarray, hash_count: int
) -> Iterator[np.ndarray]:
    """Yield the shingles hashed by each of the first ``hash_count`` functions of a fixed 32-bit hash family."""
    truncated = shingles.astype(np.uint32)
    for multiplier, addend in random_keys(hash_count).view(np.uint32).reshape(-1, 2):
        yield truncated * (multiplier | 1) + addend


class _MinHashPartition:
    """MinHash signatures of the items whose shingle count is in ``(size / 2, size]``."""

    def __init__(
        self,
        size: int,
        items: np.ndarray,
        shingle_sets: Ragged,
        percent: int,
        miss_rate: float,
    ) -> None:
        min_set_size = int(shingle_sets.lengths().min())
        min_overlap = min_set_size * percent / 100
        min_jaccard = min_overlap / (2 * size + min_set_size - min_overlap)
        self.size = size
        self.hash_count = math.ceil(math.log(miss_rate, 1 - min_jaccard))

        minhashes = [
            np.minimum.reduceat(hashes, shingle_sets.offsets[:-1])
            for hashes in _iter_hash_permutations(shingle_sets.values, self.hash_count)
        ]
        self._items = items.astype(np.int32)[np.argsort(minhashes)]
        self._minima = np.sort(minhashes)
        self._may_hold = np.zeros(
            min(2 ** (64 * self._minima.size).bit_length(), _FILTER_SIZE), bool
        )
        self._may_hold[self._minima % len(self._may_hold)] = True

    def candidates(self, shingles: Ragged) -> np.ndarray:
        """Return ``document << 32 | item`` for pairs where a document window and the item share a MinHash value."""
        stride_counts = -(-shingles.lengths() // self.size)
        window_docs = lengths_to_parent_indices(stride_counts)
        starts = (
            shingles.offsets[window_docs] + concat_ranges(0, stride_counts) * self.size
        )
        next_strides = np.minimum(
            np.arange(len(window_docs)) + 1,
            lengths_to_offsets(stride_counts)[window_docs + 1] - 1,
        )

        pairs = np.empty(0, np.int64)
        for hashes, item_minhashes, items in zip(
            _iter_hash_permutations(shingles.values, self.hash_count),
            self._minima,
            self._items,
        ):
            stride_minhashes = np.minimum.reduceat(hashes, starts)
            window_minhashes = np.minimum(
                stride_minhashes, stride_minhashes[next_strides]
            )
            filter_hits = np.flatnonzero(
                self._may_hold.take(window_minhashes & (len(self._may_hold) - 1))
            )
            doc_indices, values = np.divmod(
                np.unique(
                    window_docs[filter_hits] << 32 | window_minhashes[filter_hits]
                ),
                2**32,
            )
            match_starts = np.searchsorted(item_minhashes, values.astype(np.uint32))
            match_counts = (
                np.searchsorted(item_minhashes, values.astype(np.uint32), "right")
                - match_starts
            )
            pairs = np.union1d(
                pairs,
                np.repeat(doc_indices, match_counts) << 32
                | items[concat_ranges(match_starts, match_counts)],
            )
        return pairs


class _BenchmarkIndex:
    """Index of one benchmark block, with MinHash partitions for search and shingle sets for verification."""

    def __init__(
        self, items: pa.RecordBatch, width: int, percent: int, miss_rate: float
    ) -> None:
        self._width = width
        self._percent = percent
        self._ids = items["item_id"]
        self._sets = _compute_shingles(items["text"], width).distinct()
        lengths = self._sets.lengths()
        self._partitions = []
        for size in {
            2 ** (length - 1).bit_length() for length in lengths.tolist() if length
        }:
            members = np.flatnonzero((lengths > size // 2) & (lengths <= size))
            self._partitions.append(
                _MinHashPartition(
                    size, members, self._sets.take(members), percent, miss_rate
                )
            )

    def search(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return the verified matches for a batch of documents."""
        shingles = _compute_shingles(batch["text"], self._width)
        candidates = [partition.candidates(shingles) for partition in self._partitions]
        doc_indices, items = np.divmod(
            np.sort(np.concatenate([np.empty(0, np.int64), *candidates])), 2**32
        )

        overlaps, item_sizes = np.zeros((2, len(items)), np.int64)
        for start, stop in pairwise(
            [*np.flatnonzero(run_start_mask(doc_indices)), len(items)]
        ):
            item_shingles = self._sets.take(items[start:stop])
            doc_shingles = np.sort(shingles.take(doc_indices[start : start + 1]).values)
            is_in_doc = (
                doc_shingles.take(
                    np.searchsorted(doc_shingles, item_shingles.values), mode="clip"
                )
                == item_shingles.values
            )
            overlaps[start:stop], item_sizes[start:stop] = (
                np.diff(lengths_to_offsets(is_in_doc)[item_shingles.offsets]),
                item_shingles.lengths(),
            )
        hits = np.flatnonzero(100 * overlaps >= self._percent * item_sizes)
        containment = overlaps[hits] / item_sizes[hits]
        return build_keyed_batch(
            batch,
            doc_indices[hits],
            item_id=self._ids.take(items[hits]),
            containment=containment,
        )
