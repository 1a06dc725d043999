"""Feature extraction for the quality ranker: text statistics and byte and word histograms."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotwise.llm.ragged import Ragged, lengths_to_parent_indices
from lotwise.llm.words import Words

WORD_BUCKETS = 512

_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".",
    b",",
    string.punctuation.encode().translate(None, b".,"),
    b"\n",
)
_SHORT_WORD_BYTES = 3
_REPEAT_WIDTHS = (1, 2, 5)
MEASURE_COUNT = len(_BYTE_CLASSES) + len(_REPEAT_WIDTHS) + 4
FEATURE_COUNT = MEASURE_COUNT + 256 + WORD_BUCKETS


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return ``FEATURE_COUNT`` finite float16 features for each full text. Empty texts produce all zeros.

    The first ``MEASURE_COUNT`` are summary statistics: text length, word length, the fractions of short words,
    the most frequent word and each character class, and n-gram repetition ratios. The rest are the square
    roots of the relative frequencies of each byte and each word hash bucket.
    """
    text_bytes = Ragged.of_bytes(texts)
    words = Words(pc.ascii_lower(texts))
    parent_indices = lengths_to_parent_indices(words.counts)
    word_counts = np.maximum(words.counts, 1)
    byte_freqs = _normalized_histograms(
        text_bytes.owners(), text_bytes.values, len(texts), 256
    )
    word_freqs = _normalized_histograms(
        parent_indices,
        (words.hashes() % WORD_BUCKETS).view(np.int64),
        len(texts),
        WORD_BUCKETS,
    )
    word_lengths = pc.binary_length(words.flat).to_numpy()

    def compute_repetition_ratio(width: int) -> np.ndarray:
        shingles = words.shingles(width)
        return (shingles.lengths() - shingles.distinct().lengths()) / word_counts

    measures = [
        np.log1p(words.counts),
        np.log1p(np.bincount(parent_indices, word_lengths, len(texts)) / word_counts),
        np.bincount(parent_indices, word_lengths <= _SHORT_WORD_BYTES, len(texts))
        / word_counts,
        word_freqs.max(1),
        *(byte_freqs[:, list(byte_class)].sum(1) for byte_class in _BYTE_CLASSES),
        *map(compute_repetition_ratio, _REPEAT_WIDTHS),
    ]
    return np.column_stack(
        [*measures, np.sqrt(byte_freqs), np.sqrt(word_freqs)]
    ).astype(np.float16)


def _normalized_histograms(
    parent_indices: np.ndarray, bin_indices: np.ndarray, n_rows: int, n_bins: int
) -> np.ndarray:
    counts = np.bincount(
        parent_indices * n_bins + bin_indices, minlength=n_rows * n_bins
    ).reshape(n_rows, n_bins)
    return counts / np.maximum(counts.sum(1, keepdims=True), 1)
