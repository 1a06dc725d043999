"""Compact binary encodings of keys, counts and branches, used to store and shuffle a language model's tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from lotwise.llm.count_trees import iter_slices
from lotwise.llm.ragged import Ragged, concat_ranges

# Counts at or above this value are stored at full width, separately from the single-byte counts.
_OVERFLOW_MARKER = 255


def pack_keys(keys: np.ndarray, symbol_bits: int) -> bytes:
    """Pack sorted keys as symbols and delta-encoded contexts, leaving the deltas' random low bytes uncompressed."""
    contexts = keys >> symbol_bits
    symbols = keys.astype(np.uint16) & 2**symbol_bits - 1
    deltas = contexts[1:] - contexts[:-1]
    change_indices = (deltas != 0).nonzero()[0]
    deltas = deltas.take(change_indices).astype("<u8", copy=False)
    width = (
        (int(contexts[-1] - contexts[0]) // max(len(deltas), 1)).bit_length() + 2
    ) // 8
    # The highest bit of a symbol flags the start of a new context.
    symbols[1:][change_indices] |= 2**15
    fields = np.concatenate(
        [symbols & 0x7F, symbols >> 7 & 0x7F | symbols >> 15 << 7, deltas >> 8 * width]
    )
    header = (
        bytes([symbol_bits, width])
        + int(contexts[0]).to_bytes(8)
        + len(deltas).to_bytes(4)
    )
    return (
        header
        + deltas.view(np.uint8).reshape(-1, 8).T[:width].copy().tobytes()
        + pack_counts(fields)
    )


def unpack_keys(packed: bytes) -> np.ndarray:
    """Decode the output of ``pack_keys``."""
    symbol_bits = packed[0]
    width = packed[1]
    delta_count = int.from_bytes(packed[10:14])
    fields = unpack_counts(packed[14 + width * delta_count :], np.uint64)
    key_count = (len(fields) - delta_count) // 2
    low_bits = fields[:key_count]
    high_bits = fields[key_count : 2 * key_count]
    deltas = np.empty(delta_count + 1, "<u8")
    deltas[0], deltas[1:] = (
        int.from_bytes(packed[2:10]),
        fields[2 * key_count :] << 8 * width,
    )
    for byte_index in range(width):
        deltas.view(np.uint8)[8 + byte_index :: 8] = np.frombuffer(
            packed, np.uint8, delta_count, 14 + byte_index * delta_count
        )
    return (
        (deltas.cumsum() << symbol_bits).take((high_bits >> 7).view(np.int64).cumsum())
        | (high_bits & 0x7F) << 7
        | low_bits
    )


def pack_counts(counts: np.ndarray) -> bytes:
    """Pack counts as compressed single bytes, storing the few that overflow separately at full width."""
    overflow_indices = (counts >= _OVERFLOW_MARKER).nonzero()[0]
    small_counts = counts.astype(np.uint8)
    overflow_counts = counts.take(overflow_indices)
    small_counts[overflow_indices] = _OVERFLOW_MARKER
    width = np.min_scalar_type(overflow_counts.max(initial=0)).itemsize
    header = len(counts).to_bytes(4) + len(overflow_counts).to_bytes(4) + bytes([width])
    return (
        header
        + overflow_counts.astype(f"<u{width}").tobytes()
        + pa.compress(small_counts, "zstd", asbytes=True)
    )


def unpack_counts(packed: bytes, dtype: type) -> np.ndarray:
    """Decode the output of ``pack_counts``."""
    overflow_counts = np.frombuffer(
        packed, f"<u{packed[8]}", int.from_bytes(packed[4:8]), 9
    )
    small_counts = np.frombuffer(
        pa.decompress(
            packed[9 + overflow_counts.nbytes :], int.from_bytes(packed[:4]), "zstd"
        ),
        np.uint8,
    )
    counts = small_counts.astype(dtype)
    if len(overflow_counts):
        counts[(small_counts == _OVERFLOW_MARKER).nonzero()[0]] = overflow_counts
    return counts


def pack_branches(
    branches: Ragged, requests: Ragged, fork_depths: np.ndarray
) -> Iterator[bytes]:
    """Yield the packed ``branches`` for each list of indices in ``requests``, given the ``fork_depths`` of their keys.

    Omits the path prefix that a key shares with the previous key, and any trailing zero sibling counts.
    """
    values = branches.values
    starts = branches.offsets[:-1]
    ends = branches.offsets[1:] - 1
    trimmed_lengths = np.empty(len(starts), np.int8)
    leaf_counts = values.take(ends)
    for batch in iter_slices(len(starts), 2**13):
        batch_start = starts[batch.start]
        flags = (values[batch_start : branches.offsets[batch.stop]] != 0).view(np.uint8)
        flags[ends[batch] - batch_start] = 2
        flagged = np.flatnonzero(flags != 0)
        trimmed_lengths[batch] = (
            np.append(-1, flagged).take(np.flatnonzero(flags.take(flagged) == 2))
            + (batch_start + 1)
            - starts[batch]
        )

    for span in map(slice, requests.offsets[:-1], requests.offsets[1:]):
        indices = requests.values[span].astype(np.int64)
        prefix_lengths = np.maximum(fork_depths[span], 0)
        suffix_lengths = np.maximum(trimmed_lengths.take(indices) - prefix_lengths, 0)
        sibling_counts = values.take(
            concat_ranges(starts.take(indices) + prefix_lengths, suffix_lengths)
        )
        yield pack_counts(
            np.concatenate(
                [suffix_lengths, leaf_counts.take(indices), sibling_counts]
            ).astype(np.int64)
        )


def unpack_branches(
    parts: Iterable[tuple[bytes, slice]],
    branches: Ragged,
    rows: np.ndarray,
    fork_depths: np.ndarray,
) -> None:
    """Fill the zero-initialized ``rows`` of ``branches`` from the ``pack_branches`` output for each slice of them."""
    values = branches.values
    starts = branches.offsets.take(rows)
    ends = branches.offsets[1:].take(rows) - 1
    suffix_starts = starts + np.maximum(fork_depths, 0)
    for packed, span in parts:
        fields = unpack_counts(packed, np.float32)
        key_count = span.stop - span.start
        values[ends[span]] = fields[key_count : 2 * key_count]
        values[
            concat_ranges(suffix_starts[span], fields[:key_count].astype(np.int64))
        ] = fields[2 * key_count :]

    target_rows = np.flatnonzero(fork_depths > 0)
    for depth in range(fork_depths.max(initial=0)):
        target_rows = target_rows.compress(fork_depths.take(target_rows) > depth)
        source_rows = np.maximum.accumulate(
            (target_rows - 1) * (np.diff(target_rows, prepend=-1) > 1)
        )
        values[depth:][starts.take(target_rows)] = values[depth:].take(
            starts.take(source_rows)
        )
