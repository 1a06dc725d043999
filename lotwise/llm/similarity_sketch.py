"""Shingling, similarity sketches, and exact Jaccard comparison within a bounded-size group.

The sketch follows Dahlgaard, Knudsen and Thorup, "Fast similarity sketching" (2017).
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lotwise.llm.ragged import Ragged, lengths_to_offsets
from lotwise.llm.words import Words, random_keys, mix64

_EMPTY = np.iinfo(np.uint64).max
_VALUE_BITS = 48


class JaccardSimilarity(NamedTuple):
    """Matches texts whose sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    Each LSH band has ``band_rows`` coordinates. The band count is chosen so that a pair exactly at the threshold
    shares no band with probability ``miss_rate``. This false negative rate drops quickly for more similar pairs.
    """

    width: int = 5
    percent: int = 80
    band_rows: int = 5
    miss_rate: float = 1e-6

    def band_count(self) -> int:
        """Return the number of bands needed to keep the false negative rate within ``miss_rate``."""
        if not (0 < self.percent <= 100 and self.width > 0):
            raise ValueError(
                "the similarity must be from 1 to 100 percent, on shingles of at least one word"
            )
        band_mismatch_prob = 1 - (self.percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_rate, band_mismatch_prob))
            if band_mismatch_prob
            else 1
        )

    def sets(self, texts: pa.Array) -> Ragged:
        """Return each text's distinct shingle hashes after ASCII lowercasing.

        A text with at least one word but fewer than ``width`` words is treated as a single shingle.
        """
        words = Words(pc.ascii_lower(texts))
        shingles = words.shingles(self.width)
        is_short = (words.counts > 0) & (words.counts < self.width)
        short_texts = words.joined(words.offsets[:-1][is_short], words.counts[is_short])
        short_text_hashes = np.array(
            [xxhash.xxh3_64_intdigest(text.as_buffer()) for text in short_texts],
            np.uint64,
        )
        values = np.insert(
            shingles.values, shingles.offsets[:-1][is_short], short_text_hashes
        )
        return Ragged(
            values, lengths_to_offsets(shingles.lengths() + is_short)
        ).distinct()

    def buckets(self, sets: Ragged) -> np.ndarray:
        """Return the LSH bucket keys, with one row per set and one hash per band of its sketch."""
        band_count = self.band_count()
        coordinates = compute_fill_sketches(sets, band_count * self.band_rows).reshape(
            -1, band_count, self.band_rows
        )
        keys = random_keys(band_count)
        for row in range(self.band_rows):
            keys = mix64(keys + coordinates[:, :, row])
        return keys.view(np.int64)

    def merge_linked(
        self, sets: Ragged, buckets: Ragged, labels: np.ndarray
    ) -> np.ndarray:
        """Merge the component ``labels`` of sets that share a bucket and meet the threshold, keeping the smallest.

        Sets already in the same component are not compared, so a group of near-duplicates takes one pass.
        """
        shingle_bits = _build_shared_bitsets(sets)
        bucket_bits = _build_shared_bitsets(buckets)
        sizes = sets.lengths()
        labels = labels.copy()
        candidates = np.flatnonzero(
            100 * np.bitwise_count(shingle_bits).sum(1, np.int64)
            >= self.percent * sizes
        )
        for start, row in enumerate(candidates[:-1], 1):
            other_rows = candidates[start:][labels[candidates[start:]] != labels[row]]
            if not len(other_rows):
                continue
            other_rows = other_rows[
                _intersection_sizes(bucket_bits, row, other_rows) > 0
            ]
            overlaps = _intersection_sizes(shingle_bits, row, other_rows)
            matches = other_rows[
                100 * overlaps
                >= self.percent * (sizes[row] + sizes[other_rows] - overlaps)
            ]
            if len(matches):
                labels_to_merge = np.append(labels[matches], labels[row])
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        return labels


def compute_fill_sketches(sets: Ragged, size: int) -> np.ndarray:
    """Compute a sketch of ``size`` coordinates for each set.

    Two sketches match on a coordinate with probability equal to the Jaccard similarity of their sets, and the
    fraction of matching coordinates satisfies Chernoff bounds.

    Each round hashes every element to a bin and a value. A bin keeps the minimum value from the first round
    that fills it. A set is complete once all its bins are filled, which takes one round for a large set. After
    ``size`` rounds, each further round assigns all elements to a single bin, so only empty sets end up with
    empty bins.
    """
    if 2 * size >= 2 ** (64 - _VALUE_BITS):
        raise ValueError(
            f"a sketch of {size} coordinates is too large; use fewer rows per band"
        )
    lengths = sets.lengths()
    sketches = np.full((len(lengths), size), _EMPTY)
    active_rows = np.flatnonzero(lengths)
    elements = sets.values
    bin_offsets = sets.owners() * size
    for round_index, key in enumerate(random_keys(2 * size)):
        if not len(active_rows):
            break
        hashes = mix64(elements + key)
        bins = (
            ((hashes & 0xFFFFFFFF) * size >> 32).view(np.int64)
            if round_index < size
            else round_index - size
        )
        values = hashes >> (64 - _VALUE_BITS) | np.uint64(round_index << _VALUE_BITS)
        np.minimum.at(sketches.reshape(-1), bin_offsets + bins, values)
        has_empty_bin = (sketches[active_rows] == _EMPTY).any(1)
        if not has_empty_bin.all():
            is_active = np.repeat(has_empty_bin, lengths[active_rows])
            active_rows = active_rows[has_empty_bin]
            elements = elements[is_active]
            bin_offsets = bin_offsets[is_active]
    return sketches


def _build_shared_bitsets(sets: Ragged) -> np.ndarray:
    """Encode each set as a bitset row, using only elements that appear in more than one set."""
    codes = pa.array(sets.values).dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    shared_mask = is_shared[codes]
    bit_indices = lengths_to_offsets(is_shared)[codes[shared_mask]]
    bitsets = np.zeros(
        (len(sets.offsets) - 1, np.count_nonzero(is_shared) // 64 + 1), np.uint64
    )
    word_indices = sets.owners()[shared_mask] * bitsets.shape[1] + (bit_indices >> 6)
    np.bitwise_or.at(
        bitsets.reshape(-1),
        word_indices,
        np.uint64(1) << (bit_indices & 63).astype(np.uint64),
    )
    return bitsets


def _intersection_sizes(
    bitsets: np.ndarray, row: int, other_rows: np.ndarray
) -> np.ndarray:
    word_indices = np.flatnonzero(bitsets[row])
    return np.bitwise_count(
        bitsets[other_rows[:, None], word_indices] & bitsets[row, word_indices]
    ).sum(1, np.int64)
