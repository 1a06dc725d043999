"""Vectorized byte-level pre-tokenization for batches of text.

Text is split into runs of letters, numbers, whitespace and other characters. The last character of a whitespace
run is split off, and joins the following run if it is a plain space. English contractions are separate pre-tokens.
"""

from __future__ import annotations

import re
import sys
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel, PreTokenizer

from lotwise.llm.ragged import Ragged

_CONTRACTION = "'(?:s|t|re|ve|m|ll|d)"
# One representative per character class: letter, number, other and whitespace.
_CHAR_CLASSES = "a1!\n"
_UNKNOWN_CLASS = len(_CHAR_CLASSES)
# Non-ASCII code points classified as whitespace in any Unicode version.
_UNICODE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    0x180E,
    *range(0x2000, 0x200C),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:]) for code in _UNICODE_SPACES
]


def bytes_to_unicode() -> np.ndarray:
    """Map bytes to vocabulary characters: visible ones to themselves, the rest to consecutive code points from 256."""
    symbols = np.arange(256, dtype="<u2")
    is_remapped = ~np.isin(symbols, list(map(ord, ByteLevel.alphabet())))
    symbols[is_remapped] = 256 + np.arange(np.count_nonzero(is_remapped))
    return symbols


def utf8_char_offsets(data: np.ndarray) -> np.ndarray:
    """Return the byte offset of each UTF-8 character, followed by the end offset."""
    return np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))


def find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets in UTF-8 text where ASCII whitespace follows a non-whitespace character.

    The pre-tokenizer never looks across these boundaries, so each side can be tokenized independently.
    """
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    candidate_offsets = np.flatnonzero(is_space[1:] & (data[:-1] > 0x20)) + 1
    suffixes = (
        data[np.maximum(candidate_offsets - 2, 0)].astype(np.int32) << 8
        | data[candidate_offsets - 1]
    )
    return candidate_offsets[~np.isin(suffixes, _UNICODE_SPACE_SUFFIXES, kind="table")]


class ByteLevelSplitter:
    """Splits texts like ``pre_tokenizer``, but into plain text. Each ``added_token_pattern`` match is one pre-token.

    Character classes are inferred from ``pre_tokenizer`` and cached, so results match regardless of its Unicode version.
    """

    def __init__(
        self, pre_tokenizer: PreTokenizer, added_token_pattern: re.Pattern
    ) -> None:
        self._library = pre_tokenizer
        self._added = added_token_pattern
        self._kinds = np.full(sys.maxunicode + 1, _UNKNOWN_CLASS, np.uint8)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = Ragged.of_bytes(texts)
        batch_text = data.tobytes().decode()
        byte_offsets = utf8_char_offsets(data)
        split_offsets = byte_offsets[
            np.flatnonzero(
                self._cuts(batch_text, np.searchsorted(byte_offsets, offsets).tolist())
            )
        ]
        return pa.ListArray.from_arrays(
            np.searchsorted(split_offsets, offsets),
            Ragged(data, split_offsets).to_strings(),
        )

    def _cuts(self, batch_text: str, text_offsets: list[int]) -> np.ndarray:
        """Return a boolean mask over character positions marking each pre-token start and the end of the text."""
        text_spans = pairwise(text_offsets) if self._added.search(batch_text) else ()
        added_token_spans = [
            match.span()
            for span in text_spans
            for match in self._added.finditer(batch_text, *span)
        ]
        is_hard_boundary = np.zeros(len(batch_text) + 1, bool)
        is_hard_boundary[
            text_offsets + [offset for span in added_token_spans for offset in span]
        ] = True

        code_points = np.frombuffer(batch_text.encode("utf-32-le"), "<u4")
        char_classes = self._kinds_of(code_points)
        is_whitespace = char_classes == _CHAR_CLASSES.index("\n")
        is_last_whitespace = (
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_hard_boundary[1:-1]
        )
        split_mask = is_hard_boundary.copy()
        split_mask[1:-1] |= (char_classes[:-1] != char_classes[1:]) & ~(
            is_last_whitespace & (code_points[:-1] == ord(" "))
        )
        split_mask[:-2] |= is_last_whitespace

        for start, stop in map(re.Match.span, re.finditer(_CONTRACTION, batch_text)):
            if split_mask[start] and not (
                is_hard_boundary[start + 1] or is_hard_boundary[stop - 1]
            ):
                split_mask[start + 1], split_mask[stop] = False, True
        for start, stop in added_token_spans:
            split_mask[start + 1 : stop] = False
        return split_mask

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        char_classes = self._kinds.take(code_points)
        cache_misses = np.unique(code_points[char_classes == _UNKNOWN_CLASS]).tolist()
        for code_point in cache_misses:
            self._kinds[code_point] = [
                len(self._library.pre_tokenize_str(class_char + chr(code_point)))
                for class_char in _CHAR_CLASSES
            ].index(1)
        return self._kinds.take(code_points) if cache_misses else char_classes
