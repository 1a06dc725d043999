"""Sparse word-level suffix trees: suffix sampling and repeated window detection.

Only *anchor* suffixes are indexed. A window's anchor is its minimizer: the position of the ``prefix_length``-word
n-gram with the smallest hash (Grabowski and Raniszewski, "Sampling the suffix array with minimizers", 2015).
Identical windows have the same anchor offset, so their anchor suffixes share a prefix and
belong to the same subtree. Adjacent windows usually share an anchor, and together form a *segment*.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from lotwise.llm.ragged import run_start_mask
from lotwise.llm.words import Words


class Segments(NamedTuple):
    """Per-segment arrays of text index, start word offset, length, word count before the anchor, and prefix hash."""

    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    leads: np.ndarray
    prefixes: np.ndarray


def find_segments(words: Words, window: int, prefix_length: int) -> Segments:
    """Group all windows by anchor. Every window belongs to exactly one segment."""
    prefixes = words.run_hashes(prefix_length)
    # Pack the position into the low bits so the minimum also gives its index, with ties resolved to the leftmost.
    minimizers = prefixes >> 32 << 32 | np.arange(len(prefixes), dtype=np.uint64)
    n_covered = 1
    n_candidates = window - prefix_length + 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_covered += step

    window_starts = words.window_starts(window).values
    anchors = (minimizers[window_starts] & 0xFFFFFFFF).view(np.int64)
    first_indices = np.flatnonzero(run_start_mask(anchors))
    starts = window_starts[first_indices]
    anchors = anchors[first_indices]
    lengths = np.diff(first_indices, append=len(window_starts)) + window - 1
    parent_indices = np.searchsorted(words.offsets, starts, "right") - 1
    return Segments(
        parent_indices,
        starts,
        lengths,
        anchors - starts,
        prefixes[anchors].view(np.int64),
    )


class SuffixTree:
    """A compacted trie of symbol rows, stored as sorted leaves and their longest common prefix (LCP) array."""

    def __init__(self, suffixes: np.ndarray) -> None:
        self._leaves = np.argsort(suffixes.view(f"V{suffixes.strides[0]}").ravel())
        sorted_suffixes = suffixes[self._leaves]
        mismatches = sorted_suffixes[1:] != sorted_suffixes[:-1]
        self._branch_depths = np.where(
            mismatches.any(1), mismatches.argmax(1), suffixes.shape[1]
        )

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return the id of the shallowest node at least ``depth`` symbols deep on each suffix's path."""
        node_ids = np.zeros(len(self._leaves), np.int64)
        node_ids[self._leaves[1:]] = np.cumsum(self._branch_depths < depth)
        return node_ids


def find_repeated_spans(
    segments: Words, left_lengths: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word span covered by repeated windows in each segment. Start equals stop if there are none.

    Each internal node in the tree of anchor suffixes is a right-maximal repeat. A second tree, built from the
    reversed words before each anchor, gives its extension to the left. A window starting ``lookback`` words
    before its anchor is repeated if another leaf shares both its node at depth ``window - lookback`` in the
    forward tree and its node at depth ``lookback`` in the backward tree. Symbols identify words exactly,
    so hash collisions cannot affect the result.
    """
    symbols = segments.symbols()
    anchors = segments.offsets[:-1] + left_lengths
    right_lengths = segments.counts - left_lengths
    steps = np.arange(window)

    def build_tree(positions: np.ndarray, lengths: np.ndarray) -> SuffixTree:
        return SuffixTree(
            np.where(steps < lengths[:, None], symbols.take(positions, mode="clip"), -1)
        )

    forward = build_tree(anchors[:, None] + steps, right_lengths)
    backward = build_tree(anchors[:, None] - 1 - steps, left_lengths)
    starts, stops = np.zeros((2, len(left_lengths)), np.int64)
    for lookback in range(left_lengths.max() + 1):
        leaves = np.flatnonzero(
            (lookback <= left_lengths) & (window - lookback <= right_lengths)
        )
        node_ids = (
            forward.nodes_at(window - lookback) * len(left_lengths)
            + backward.nodes_at(lookback)
        )[leaves]
        _, leaf_to_node, leaf_counts = np.unique(
            node_ids, return_inverse=True, return_counts=True
        )
        repeated = leaves[leaf_counts[leaf_to_node] > 1]
        # All windows in a segment contain its anchor, so their union is contiguous.
        starts[repeated] = left_lengths[repeated] - lookback
        stops[repeated] = np.maximum(stops[repeated], starts[repeated] + window)
    return starts, stops
