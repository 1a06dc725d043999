"""Symbol counts per context, indexed so that a batch of keys can be looked up with few searches."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from lotwise.llm.ragged import lengths_to_offsets, run_start_mask

# Batch size chosen so that the arrays fit in the CPU cache.
RUN = 2**15
# Maximum number of low bits in which keys of the same context can differ.
_SYMBOL_BITS = 13


class KeyCounts(NamedTuple):
    """Sorted distinct ``SymbolCoding.keys`` and their counts."""

    keys: np.ndarray
    amounts: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, amounts: np.ndarray) -> KeyCounts:
        """Sum ``amounts`` by key."""
        keys, order = sort_with_indices(keys)
        bounds = np.append(np.flatnonzero(run_start_mask(keys)), len(keys))
        return cls(
            keys.take(bounds[:-1]),
            np.diff(lengths_to_offsets(amounts.take(order)).take(bounds)),
        )


class CountTree(NamedTuple):
    """``KeyCounts`` with the internal nodes (forks) where the paths of a context's symbols diverge.

    ``above`` holds the parent edge ``fork << 1 | bit`` of each key and then of each fork, or -1 if it has no parent.
    A fork is ``depths[fork]`` steps from the root, and ``others[edge]`` is the total count of the sibling subtree.
    """

    keys: np.ndarray
    amounts: np.ndarray
    above: np.ndarray
    depths: np.ndarray
    others: np.ndarray

    @classmethod
    def of(cls, counts: KeyCounts, fork_depths: np.ndarray) -> CountTree:
        """Build the tree bottom-up by merging adjacent subtrees, given the ``SymbolCoding.fork_depths`` of the keys."""
        key_count = len(counts.keys)
        next_fork = 0
        fork_count = np.count_nonzero(fork_depths >= 0)
        parent_edges = np.full(key_count + fork_count, -1, np.int32)
        depths = np.empty(fork_count, np.int8)
        sibling_counts = np.empty((fork_count, 2), np.float32)
        context_offsets = np.append(np.flatnonzero(fork_depths < 0), key_count)
        for batch in (
            slice(bounds[0], bounds[-1])
            for bounds in iter_offset_batches(context_offsets, RUN)
        ):
            prefix_sums = lengths_to_offsets(counts.amounts[batch])
            batch_depths = fork_depths[batch]
            # The first and last keys of a completed subtree point to each other, and the first points to its root.
            ends = np.arange(len(batch_depths))
            roots = np.arange(batch.start, batch.stop)
            for depth in range(batch_depths.max(), -1, -1):
                (splits,) = (batch_depths == depth).nonzero()
                forks = slice(next_fork, next_fork := next_fork + len(splits))
                lows = ends.take(splits - 1)
                highs = ends.take(splits)
                split_sums = prefix_sums.take(splits)
                sibling_counts[forks, 0], sibling_counts[forks, 1] = prefix_sums[
                    1:
                ].take(highs) - split_sums, split_sums - prefix_sums.take(lows)
                edges = np.arange(2 * forks.start, 2 * next_fork, 2, np.int32)
                (
                    parent_edges[roots.take(lows)],
                    parent_edges[roots.take(splits)],
                    depths[forks],
                ) = (edges, edges + 1, depth)
                ends[lows], ends[highs], roots[lows] = (
                    highs,
                    lows,
                    np.arange(key_count + forks.start, key_count + next_fork),
                )
        return cls(
            counts.keys, counts.amounts, parent_edges, depths, sibling_counts.ravel()
        )

    def climb(
        self, rows: np.ndarray, labels: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Walk up from the keys at ``rows``, yielding labels, fork depths and sibling counts while ancestors remain."""
        edges = self.above.take(rows)
        fork_parent_edges = self.above[len(self.keys) :]
        while len(active := (edges >= 0).nonzero()[0]):
            if len(active) < len(edges):
                edges = edges.take(active)
                labels = labels.take(active)
            edges = edges.astype(np.int64)
            forks = edges >> 1
            yield labels, self.depths.take(forks).astype(np.int64), self.others.take(
                edges
            )
            edges = fork_parent_edges.take(forks)


def iter_slices(total: int, batch_size: int = RUN) -> Iterator[slice]:
    """Split ``range(total)`` into slices of at most ``batch_size`` elements."""
    return (
        slice(start, min(start + batch_size, total))
        for start in range(0, total, batch_size)
    )


def iter_offset_batches(offsets: np.ndarray, batch_size: int) -> Iterator[np.ndarray]:
    """Split ``offsets`` into batches of whole lists with about ``batch_size`` values, covering all non-empty lists."""
    bounds = np.unique(
        offsets.searchsorted([*range(0, offsets[-1], batch_size), offsets[-1]])
    )
    return (offsets[first : last + 1] for first, last in pairwise(bounds.tolist()))


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted ``keys`` and their original indices.

    Sorting plain integers is several times as fast as ``argsort``, so some hash bits of each key are dropped to
    make room for its index. A merge sort then fixes the few keys that this leaves out of order.
    """
    if not len(keys):
        return keys, np.empty(0, np.int64)
    index_bits = len(keys).bit_length()
    base_key = keys.min() >> _SYMBOL_BITS << _SYMBOL_BITS
    dropped_bits = max(int(keys.max() - base_key).bit_length() + index_bits - 64, 0)
    packed = np.arange(len(keys), dtype=np.uint64)
    for batch in iter_slices(len(keys)):
        contexts = keys[batch] - base_key >> _SYMBOL_BITS + dropped_bits << _SYMBOL_BITS
        packed[batch] |= (contexts | keys[batch] & 2**_SYMBOL_BITS - 1) << index_bits
    packed.sort()
    packed &= 2**index_bits - 1
    order = packed.view(np.int64)
    keys = keys.take(order)
    fixup_order = np.argsort(keys, kind="stable")
    return keys.take(fixup_order), order.take(fixup_order)


def unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ``keys`` and the index of each input key among them."""
    keys, order = sort_with_indices(keys)
    is_new = run_start_mask(keys)
    inverse = np.empty(len(keys), np.min_scalar_type(len(keys)))
    inverse[order] = is_new.cumsum(dtype=inverse.dtype) - 1
    return keys.compress(is_new), inverse


def find_hashes(sorted_hashes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the first index of each of the ``hashes`` in ``sorted_hashes``, or -1 if absent.

    Hashes are uniformly distributed, so their highest bits select the bucket where a linear search starts.
    """
    shift = 64 - min(len(sorted_hashes).bit_length() + 4, 20)
    bucket_offsets = lengths_to_offsets(
        np.bincount(
            (sorted_hashes >> shift).view(np.int64), minlength=2 ** (64 - shift)
        )
    )
    padded = np.append(sorted_hashes, ~np.uint64(0))
    indices = np.empty(len(hashes), np.int64)
    for batch in iter_slices(len(hashes)):
        batch_hashes = hashes[batch]
        positions = bucket_offsets.take((batch_hashes >> shift).view(np.int64))
        pending = np.flatnonzero(padded.take(positions) < batch_hashes)
        while len(pending):
            positions[pending] += 1
            pending = pending[padded.take(positions[pending]) < batch_hashes[pending]]
        indices[batch] = np.where(
            (padded.take(positions) == batch_hashes) & (positions < len(sorted_hashes)),
            positions,
            -1,
        )
    return indices
