"""Split batches of texts into words and shingles, with 64-bit hashes that are deterministic across tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lotwise.llm.ragged import Ragged, list_offsets, lengths_to_offsets, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit hash with full avalanche."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def random_keys(count: int) -> np.ndarray:
    """Return the first ``count`` values of a fixed pseudo-random sequence."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into words on ASCII whitespace."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return pa.ListArray.from_arrays(list_offsets(word_lists), word_lists.flatten())


class Words:
    """The words of a batch of texts, flattened and indexed consecutively across the batch."""

    def __init__(self, texts: pa.Array) -> None:
        word_lists = split_words(texts)
        self.flat = word_lists.flatten()
        self.offsets = list_offsets(word_lists)
        self.counts = np.diff(self.offsets)
        self._encoded = self.flat.dictionary_encode()
        self._hashes: np.ndarray | None = None

    def symbols(self) -> np.ndarray:
        """Return each word's dictionary index, which uniquely identifies that word within this batch."""
        return self._encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return the 64-bit hash of each word."""
        if self._hashes is None:
            self._hashes = hash_strings(self._encoded.dictionary).take(self.symbols())
        return self._hashes

    def run_hashes(self, ngram_size: int) -> np.ndarray:
        """Return the hash of the n-gram starting at each word, ignoring text boundaries."""
        padded = np.concatenate([self.hashes(), np.zeros(ngram_size, np.uint64)])
        hashes = self.hashes().copy()
        for offset in range(1, ngram_size):
            hashes *= GOLDEN_GAMMA
            hashes += padded[offset : offset + len(hashes)]
        return mix64(hashes)

    def window_starts(self, ngram_size: int) -> Ragged:
        """Return, for each text, the start indices of the n-grams that fit entirely within it."""
        counts = np.maximum(self.counts - ngram_size + 1, 0)
        return Ragged(
            concat_ranges(self.offsets[:-1], counts), lengths_to_offsets(counts)
        )

    def shingles(self, ngram_size: int) -> Ragged:
        """Return each text's shingle hashes in order. Texts with fewer than ``ngram_size`` words have none."""
        starts = self.window_starts(ngram_size)
        return Ragged(self.run_hashes(ngram_size)[starts.values], starts.offsets)

    def joined(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Join the words in each of the given spans with single spaces."""
        spans = pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), self.flat.take(concat_ranges(starts, lengths))
        )
        return pc.binary_join(spans, pa.scalar(" ", self.flat.type))
