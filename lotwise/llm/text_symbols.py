"""Encode texts as symbols for context mixing, using only ASCII-lowercased words and an end-of-text marker.

As in dictionary-based text compressors, a common word is a single symbol. Any other word is encoded as its first
byte's symbol, with the rest spelled out byte by byte. Spellings are independent of the surrounding text, so the
cost of each is computed once for the whole corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotwise.llm.context_mixing import SymbolSequences
from lotwise.llm.count_trees import find_hashes, iter_slices
from lotwise.llm.ragged import Ragged, list_offsets, lengths_to_offsets, concat_ranges
from lotwise.llm.words import GOLDEN_GAMMA, random_keys, mix64, split_words

# Leaf ids in the word tree: the 256 possible first bytes, the end-of-text marker, then the common words.
END = 256
FIRST_COMMON_WORD = END + 1
# Each spelled byte is a leaf in a tree selected by hashing the previous two bytes.
SPELLING_TREE_BITS = 11
# Word hashes only cover the first and last eight bytes, which limits the length of a common word.
MAX_COMMON_WORD_BYTES = 16


def lower_cased_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into the ASCII-lowercased words used as model input."""
    return split_words(pc.ascii_lower(texts))


def word_leaf_ids(words: pa.Array, common_words: pa.Array) -> np.ndarray:
    """Return each word's leaf id in the word tree."""
    word_bytes = Ragged.of_bytes(words)
    return _leaves(word_bytes, _hashes(word_bytes), common_words)


def _leaves(words: Ragged, hashes: np.ndarray, common_words: pa.Array) -> np.ndarray:
    common_hashes, common_indices = np.unique(
        _hashes(Ragged.of_bytes(common_words)), return_index=True
    )
    common_leaf_ids = np.append(common_indices + FIRST_COMMON_WORD, 0).take(
        find_hashes(common_hashes, hashes)
    )
    return np.maximum(common_leaf_ids, words.values.take(words.offsets[:-1]))


def _hashes(words: Ragged) -> np.ndarray:
    uint64_windows = np.ndarray(
        len(words.values), "<u8", np.pad(words.values, (0, 8)), strides=(1,)
    )
    hashes = np.empty(len(words.offsets) - 1, np.uint64)
    for chunk in iter_slices(len(hashes), 2**14):
        starts = words.offsets[chunk]
        stops = words.offsets[1:][chunk]
        lengths = (stops - starts).view(np.uint64)
        prefixes = uint64_windows[starts] << 64 - 8 * np.minimum(lengths, 8)
        suffixes = prefixes.copy()
        long_word_indices = np.flatnonzero(lengths > 8)
        suffixes[long_word_indices] = uint64_windows[stops.take(long_word_indices) - 8]
        hashes[chunk] = mix64(mix64(prefixes) + suffixes + lengths)
    return hashes


def extract_word_symbols(
    word_lists: pa.ListArray, common_words: pa.Array
) -> SymbolSequences:
    """Encode each text's ``lower_cased_words`` as symbols, followed by the end-of-text marker.

    The contexts are the previous two words, the previous word, and that word's last byte combined with the text's
    most recent non-ASCII byte. These two bytes indicate sentence boundaries and hint at the language.
    """
    words = Ragged.of_bytes(word_lists.flatten())
    offsets = list_offsets(word_lists)
    hashes = _hashes(words)
    non_ascii_bytes = np.zeros(len(hashes), np.uint8)
    continuation_indices = np.flatnonzero(words.values & 0xC0 == 0x80)
    non_ascii_bytes[
        np.searchsorted(words.offsets, continuation_indices, "right") - 1
    ] = words.values[continuation_indices]
    sequence_offsets = offsets + np.arange(len(offsets))
    positions = concat_ranges(sequence_offsets[:-1], np.diff(offsets))

    def lag(values: np.ndarray, fill_value: int) -> np.ndarray:
        shifted = np.full(sequence_offsets[-1], fill_value, values.dtype)
        shifted[1:][positions] = values
        return shifted

    order1_context = lag(hashes | 1, 0)
    order2_context = (
        order1_context
        + np.roll(order1_context, 1) * (order1_context != 0) * GOLDEN_GAMMA
    )
    previous_non_ascii = lag(non_ascii_bytes, 1)
    run_starts = np.flatnonzero(previous_non_ascii != 0)
    latest_non_ascii = (
        previous_non_ascii[run_starts]
        .astype(np.uint64)
        .repeat(np.diff(run_starts, append=len(previous_non_ascii)))
    )
    byte_context = latest_non_ascii << 8 | lag(
        words.values.take(words.offsets[1:] - 1), 0
    )

    leaves = np.full(sequence_offsets[-1], END)
    leaves[positions] = _leaves(words, hashes, common_words)
    return SymbolSequences(
        Ragged(leaves, sequence_offsets),
        np.stack([order2_context, order1_context, byte_context]),
    )


def extract_spelling_symbols(
    words: pa.Array, common_words: pa.Array
) -> SymbolSequences:
    """Encode each word's bytes after the first, followed by a space. Common words produce no symbols.

    The contexts are the word prefix seen so far, its last four bytes and its last three bytes.
    """
    word_bytes = Ragged.of_bytes(
        pc.if_else(word_leaf_ids(words, common_words) > END, "", words)
    )
    byte_values = word_bytes.values
    lengths = word_bytes.lengths()
    positions = concat_ranges(0, lengths)
    next_bytes = np.roll(byte_values, -1)
    next_bytes[word_bytes.offsets[1:][lengths > 0] - 1] = ord(" ")

    last_bytes = byte_values.astype(np.uint32)
    for _ in range(3):
        last_bytes[1:] = last_bytes[:-1] * (positions[1:] > 0) << 8 | byte_values[1:]
    # A word's hash sums one random key per (position, byte) pair, so a cumulative sum gives every prefix hash.
    cumulative_sums = np.zeros(len(byte_values) + 1, np.uint64)
    random_keys(32 * 256).take(positions % 32 << 8 | byte_values).cumsum(
        out=cumulative_sums[1:]
    )
    prefix_hashes = cumulative_sums[1:] - cumulative_sums[
        word_bytes.offsets[:-1]
    ].repeat(lengths)

    tree_ids = (last_bytes & 0xFFFF) * np.uint32(0x85EBCA6B) >> 32 - SPELLING_TREE_BITS
    leaves = Ragged(tree_ids << 8 | next_bytes, word_bytes.offsets)
    return SymbolSequences(
        leaves, np.stack([prefix_hashes, last_bytes, last_bytes & 0xFFFFFF])
    )
