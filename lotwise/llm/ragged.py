"""Ragged arrays for batch text processing: variable-length lists stored as a flat array plus offsets."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Ragged(NamedTuple):
    """A ragged array in which list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> Ragged:
        """Build a ragged array from a numeric Arrow list array."""
        return cls(lists.flatten().to_numpy(), list_offsets(lists))

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> Ragged:
        """Return a zero-copy view of the bytes in an Arrow string array, which must not contain nulls."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        bounds = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def to_strings(self) -> pa.Array:
        """Convert the byte lists to an Arrow string array. This is the inverse of ``of_bytes``."""
        offsets = pa.py_buffer(self.offsets.astype(np.int32))
        return pa.StringArray.from_buffers(
            len(self.offsets) - 1, offsets, pa.py_buffer(self.values)
        )

    def lengths(self) -> np.ndarray:
        """Return the length of each list."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the parent list index of each value."""
        return lengths_to_parent_indices(self.lengths())

    def lists(self) -> list[np.ndarray]:
        """Return a view of each list."""
        return [
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        ]

    def take(self, indices: np.ndarray) -> Ragged:
        """Select the lists at the given indices."""
        return self.taker()(indices)

    def taker(self) -> Callable[[np.ndarray], Ragged]:
        """Return a reusable ``take`` function. Arrow copies each list as one block rather than value by value."""
        item_size = self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(self.offsets * item_size),
            pa.py_buffer(self.values.view(np.uint8)),
        ]
        blocks = pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        )

        def take(indices: np.ndarray) -> Ragged:
            data, offsets = Ragged.of_bytes(blocks.take(indices))
            return Ragged(data.view(self.values.dtype), offsets // item_size)

        return take

    def distinct(self) -> Ragged:
        """Return a copy with each list sorted and deduplicated."""
        sorted_lists = Ragged(self.values.copy(), self.offsets)
        for values in sorted_lists.lists():
            values.sort()
        is_run_start = run_start_mask(sorted_lists.values)
        is_run_start[self.offsets[:-1][self.lengths() > 0]] = True
        return Ragged(
            sorted_lists.values[is_run_start],
            lengths_to_offsets(is_run_start)[self.offsets],
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the list offsets into ``lists.flatten()``, treating null lists as empty."""
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Repeat each list's index once per element of that list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    row_count, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(row_count + 1, dtype=np.int32) * width, matrix.ravel()
    )
