"""Context mixing, based on Mahoney, "Adaptive weighing of context models for lossless data compression" (2005).

A symbol is predicted one binary decision at a time. Each of several contexts has its own slot that counts
the past outcomes of that decision, and a small logistic mixer combines the slots' predictions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from lotwise.llm.count_trees import (
    KeyCounts,
    CountTree,
    unique_with_inverse,
    iter_slices,
    sort_with_indices,
    iter_offset_batches,
)
from lotwise.llm.ragged import Ragged, lengths_to_offsets, concat_ranges, run_start_mask
from lotwise.llm.words import random_keys, mix64

CONTEXT_COUNT = 3
# Number of symbols in a sequence before the first mixer update, and between later updates.
FIRST_STEP, LATER_STEPS = 256, 1024
# Batch sizes for symbols and training steps, chosen so that the arrays fit in the CPU cache.
_SYMBOL_RUN, _STEP_RUN = 2**13, 64

# A slot's state is its log-odds in these units, with its confidence in the two lowest bits.
_STATE_UNIT = 1 / 1024
_CONFIDENCE_STEPS = (1, 4, 64)
_PRIOR_COUNT = 0.4
_CONFIDENCES = np.arange(4, dtype=np.uint8)[:, None]
_NUM_GATES = 2 * len(_CONFIDENCES)
_APM_BINS = 32
_MAX_LOG_ODDS = np.float32(15.9)
_LEARNING_RATE = 0.25
# Pseudo-count of decisions that damps updates to weights with few observations in a step.
_DAMPING = 200


class SymbolSequences(NamedTuple):
    """Sequences of symbols, each a leaf of a coding tree, with one row of hashes per context."""

    leaves: Ragged
    contexts: np.ndarray

    def take(self, rows: np.ndarray) -> SymbolSequences:
        """Return the sequences at the given indices."""
        positions = concat_ranges(
            self.leaves.offsets[rows], self.leaves.lengths()[rows]
        )
        return SymbolSequences(self.leaves.take(rows), self.contexts[:, positions])


class BinaryDecisions(NamedTuple):
    """Per-context ``states`` and outcome ``bits``, with offsets grouping them by symbol and the symbols by sequence."""

    states: np.ndarray
    bits: np.ndarray
    symbol_offsets: np.ndarray
    sequence_offsets: np.ndarray


# Returns ``SymbolCoding.branches`` for sorted distinct keys, regardless of where the counts are stored.
BranchLookup = Callable[[np.ndarray], Ragged]


class SymbolCoding(NamedTuple):
    """Maps symbols to binary decisions and to the keys they are counted under in each context.

    A symbol is a path in a Shannon-Fano tree. This minimizes the number of decisions, and without an informative
    context, even odds already give each symbol its overall frequency. ``ranks`` numbers the leaves from left to right,
    and ``paths`` lists the steps ``split << 1 | bit`` for each rank, with ``split`` leaves of the tree to the left.

    A *key* is a context hash with a rank in its lowest bits. The keys under any branch are therefore contiguous,
    and all decision counts can be derived from the symbol counts. The path of a rank has ``lengths[rank]`` steps, and
    shares a prefix of ``shared[power, rank]`` steps with the path of ``rank + 2**power``.
    """

    paths: Ragged
    ranks: np.ndarray
    tree_size: int
    lengths: np.ndarray
    shared: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray) -> SymbolCoding:
        """Build the coding from the corpus leaf frequencies ``counts[tree, symbol]``.

        Each tree's leaves are sorted by descending weight, and every range is bisected by weight until one leaf
        remains. If there are several trees, their size must be a power of two.
        """
        tree_size = counts.shape[1]
        prefix_lengths = np.zeros(((tree_size - 1).bit_length(), counts.size), np.int8)
        lows = np.arange(0, counts.size, tree_size)
        by_weight = (np.argsort(-counts, kind="stable") + lows[:, None]).ravel()
        cum_weights = np.append(
            0, np.cumsum(counts.ravel()[by_weight] + max(counts.sum() * 1e-12, 0.01))
        )
        midpoints = (cum_weights[:-1] + cum_weights[1:]) / 2

        levels = []
        lengths = np.zeros(counts.size, np.int64)
        highs = lows + tree_size
        while len(lows):
            splits = np.searchsorted(
                midpoints, (cum_weights[lows] + cum_weights[highs]) / 2
            ).clip(lows + 1, highs - 1)
            steps = (2 * (splits % tree_size)[:, None] + [0, 1]).ravel()
            lows = np.column_stack([lows, splits]).ravel()
            highs = np.column_stack([splits, highs]).ravel()
            prefix_lengths[0, splits - 1] = len(levels)
            levels.append((lows, highs - lows, steps))
            lengths[lows[highs - lows == 1]] = len(levels)
            lows, highs = np.stack([lows, highs])[:, highs - lows > 1]

        paths = Ragged(np.empty(lengths.sum(), np.uint16), lengths_to_offsets(lengths))
        for depth, (lows, sizes, steps) in enumerate(levels):
            paths.values[paths.offsets[concat_ranges(lows, sizes)] + depth] = (
                steps.repeat(sizes)
            )
        for power, range_minima in enumerate(prefix_lengths[:-1]):
            prefix_lengths[power + 1] = np.minimum(
                range_minima, np.roll(range_minima, -(2**power))
            )
        return cls(
            paths,
            np.argsort(by_weight).astype(np.uint32),
            tree_size,
            lengths.astype(np.int8),
            prefix_lengths,
        )

    @property
    def symbol_bits(self) -> int:
        """The number of low bits in which keys of the same context can differ."""
        return len(self.shared)

    def keys(self, symbols: SymbolSequences) -> np.ndarray:
        """Return the key of each symbol, with one row per context."""
        keys = np.empty(symbols.contexts.shape, np.uint64)
        salts = random_keys(CONTEXT_COUNT)[:, None]
        for batch in iter_slices(keys.shape[1], _SYMBOL_RUN):
            ranks = self.ranks.take(symbols.leaves.values[batch]).astype(np.uint64)
            keys[:, batch] = (
                mix64(symbols.contexts[:, batch] + salts) & ~self._rank_mask() | ranks
            )
        return keys

    def roots(self, keys: np.ndarray) -> np.ndarray:
        """Return the lowest possible key in each key's context."""
        return keys & ~np.uint64(2**self.symbol_bits - 1)

    def tally(self, symbols: SymbolSequences, sample_weights: np.ndarray) -> KeyCounts:
        """Count each symbol per context, weighted by its sequence's entry in ``sample_weights``."""
        keys = self.keys(symbols).ravel()
        if (sample_weights != 1).any():
            return KeyCounts.of(
                keys,
                np.tile(sample_weights.repeat(symbols.leaves.lengths()), CONTEXT_COUNT),
            )
        keys.sort()
        starts = np.flatnonzero(run_start_mask(keys))
        return KeyCounts(keys.take(starts), np.diff(starts, append=len(keys)))

    def fork_depths(self, keys: np.ndarray) -> np.ndarray:
        """Return the length of the path prefix each key shares with the previous key, or -1 if the contexts differ."""
        depths = np.full(len(keys), -1, np.int8)
        for batch in iter_slices(len(keys) - 1):
            depths[1:][batch] = self._shared_steps(keys[batch], keys[1:][batch])
        return depths

    def tree(self, counts: KeyCounts) -> CountTree:
        """Build a tree from ``counts`` that can be reused across calls to ``branches``."""
        return CountTree.of(counts, self.fork_depths(counts.keys))

    def branches(
        self,
        counts: KeyCounts | CountTree,
        keys: np.ndarray,
        rows: np.ndarray | None = None,
    ) -> Ragged:
        """Return, for each of the sorted ``keys``, the sibling branch count at each path step, then its leaf count.

        If ``rows`` is given, only the keys at those indices are looked up and all others get zeros.
        """
        tree = counts if isinstance(counts, CountTree) else self.tree(counts)
        offsets = lengths_to_offsets(self.lengths.take(self._ranks_in(keys)) + 1)
        values = np.zeros(offsets[-1], np.float32)
        rows = np.arange(len(keys)) if rows is None else rows
        for batch in iter_slices(len(rows) if len(tree.keys) else 0, _SYMBOL_RUN):
            nearest, prefix_lengths = self._nearest(tree.keys, keys.take(rows[batch]))
            matched = np.flatnonzero(prefix_lengths >= 0)
            nearest = nearest.take(matched)
            starts = offsets.take(rows[batch].take(matched))
            # An unseen key diverges from its nearest key at some step, where that key's whole subtree is the sibling.
            stops = starts + prefix_lengths.take(matched)
            values[stops] = tree.amounts.take(nearest).astype(np.float32)
            for indices, depths, sibling_counts in tree.climb(
                nearest, np.arange(len(matched))
            ):
                np.add.at(
                    values,
                    np.minimum(starts.take(indices) + depths, stops.take(indices)),
                    sibling_counts,
                )
        return Ragged(values, offsets)

    def decisions(
        self,
        symbols: SymbolSequences,
        lookup_branches: BranchLookup,
        leave_out: bool = False,
        rows: np.ndarray | None = None,
    ) -> BinaryDecisions:
        """Compute each decision's context states. ``leave_out`` excludes one copy of its sequence from the counts.

        ``rows`` selects the sequences to process. ``lookup_branches`` is called once, with the keys of all sequences.
        """
        keys = self.keys(symbols)
        sequence_offsets = symbols.leaves.offsets
        unique_keys, inverse = unique_with_inverse(keys.ravel())
        branches = lookup_branches(unique_keys)
        inverse = inverse.reshape(keys.shape)
        rows = np.arange(len(sequence_offsets) - 1) if rows is None else rows
        sizes = np.diff(sequence_offsets)[rows]
        sequence_offsets, positions = lengths_to_offsets(sizes), concat_ranges(
            sequence_offsets[rows], sizes
        )
        lengths = self.lengths.take(self._ranks_in(keys[0].take(positions)))
        offsets = lengths_to_offsets(lengths)
        states = np.empty((CONTEXT_COUNT, offsets[-1]), np.int16)
        bits = np.empty(offsets[-1], np.uint8)

        for bounds in iter_offset_batches(sequence_offsets, _SYMBOL_RUN):
            # Sort by descending path length, so the symbols that reach any given depth form a prefix.
            order = np.argsort(-lengths[bounds[0] : bounds[-1]], kind="stable")
            batch_positions = positions[bounds[0] :].take(order)
            output_offsets = offsets[bounds[0] :].take(order)
            starts = branches.offsets.take(inverse.take(batch_positions, axis=1))
            levels = _BranchesByDepth.of(
                branches.values, starts, lengths[bounds[0] :].take(order)
            )
            if leave_out:
                # Salt the contexts per sequence, so many sequences can be counted separately in one pass.
                salts = (random_keys(len(bounds) - 1) & ~self._rank_mask()).repeat(
                    np.diff(bounds)
                )
                self._leave_out(
                    levels,
                    (keys.take(batch_positions, axis=1) ^ salts.take(order)).ravel(),
                )
            path_starts = self.paths.offsets.take(
                self._ranks_in(keys[0].take(batch_positions))
            )
            for depth, level_bits, level_states in levels.decide(
                self.paths.values, path_starts
            ):
                for row, values in zip((bits, *states), (level_bits, *level_states)):
                    row[depth:][output_offsets[: len(level_bits)]] = values
        return BinaryDecisions(
            states, bits.astype(np.float32), offsets, sequence_offsets
        )

    def _leave_out(self, levels: _BranchesByDepth, keys: np.ndarray) -> None:
        """Subtract the counts contributed by ``keys`` from ``levels`` in place."""
        keys, order = sort_with_indices(keys)
        starts = np.flatnonzero(is_new := run_start_mask(keys))
        tree = self.tree(
            KeyCounts(keys.take(starts), np.diff(starts, append=len(keys)))
        )
        rows = is_new.cumsum() - 1
        np.subtract.at(
            levels.stayed.ravel(), order, tree.amounts.astype(np.float32).take(rows)
        )
        for columns, depths, sibling_counts in tree.climb(rows, order):
            np.subtract.at(
                levels.left.ravel(), depths * len(keys) + columns, sibling_counts
            )

    def _nearest(
        self, known_keys: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and length of the longest prefix match in ``known_keys`` for each of the sorted ``keys``."""
        first, last = known_keys.searchsorted(keys[[0, -1]])
        insertion_points = first + known_keys[first:last].searchsorted(keys)
        nearest = np.minimum(insertion_points, len(known_keys) - 1)
        depths = self.lengths.take(self._ranks_in(keys))
        unseen = np.flatnonzero(known_keys.take(nearest) != keys)
        neighbours = np.maximum(insertion_points[unseen] - 1, 0), nearest[unseen]
        prev_depths, next_depths = (
            self._shared_steps(known_keys.take(rows), keys[unseen])
            for rows in neighbours
        )
        nearest[unseen], depths[unseen] = np.where(
            prev_depths > next_depths, *neighbours
        ), np.maximum(prev_depths, next_depths)
        return nearest, depths

    def _shared_steps(self, keys: np.ndarray, other_keys: np.ndarray) -> np.ndarray:
        """Return the common path prefix length of each key pair, or -1 for equal keys or different contexts."""
        prefix_lengths = np.full(len(keys), -1, np.int8)
        rows = np.flatnonzero((keys ^ other_keys) - 1 < 2**self.symbol_bits - 1)
        rank_pairs = self._ranks_in(keys.take(rows)), self._ranks_in(
            other_keys.take(rows)
        )
        lows = np.minimum(*rank_pairs)
        highs = np.maximum(*rank_pairs)
        powers = (np.frexp(np.arange(self.tree_size))[1] - np.int64(1)).take(
            highs - lows
        )
        starts = powers * len(self.ranks)
        prefix_lengths[rows] = np.minimum(
            self.shared.take(starts + lows),
            self.shared.take(starts + highs - (1 << powers)),
        )
        return prefix_lengths

    def _rank_mask(self) -> np.uint64:
        return np.uint64(2 ** (len(self.ranks) - 1).bit_length() - 1)

    def _ranks_in(self, keys: np.ndarray) -> np.ndarray:
        return (keys & self._rank_mask()).view(np.int64)


class _BranchesByDepth(NamedTuple):
    """Sibling counts ``left[depth, context]`` and on-path counts ``stayed[context]`` for a batch of symbols.

    Only the first ``sizes[depth]`` symbols reach a given depth.
    """

    left: np.ndarray
    stayed: np.ndarray
    sizes: list[int]

    @classmethod
    def of(
        cls, values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> _BranchesByDepth:
        """Gather the branch counts at ``starts`` in ``values``, for paths sorted by descending ``lengths``."""
        sizes = (len(lengths) - np.bincount(lengths).cumsum()[:-1]).tolist()
        sibling_counts = np.empty((len(sizes), *starts.shape), np.float32)
        path_counts = np.empty(starts.shape, np.float32)
        for context, context_starts in enumerate(starts):
            path_counts[context] = values.take(context_starts + lengths)
            for depth, size in enumerate(sizes):
                values[depth:].take(
                    context_starts[:size],
                    out=sibling_counts[depth, context, :size],
                    mode="clip",
                )
        return cls(sibling_counts, path_counts, sizes)

    def decide(
        self, paths: np.ndarray, path_starts: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(depth, bits, states)`` from the leaves up, for symbols whose ``paths`` begin at ``path_starts``."""
        for depth, size in reversed(list(enumerate(self.sizes))):
            sibling_counts = self.left[depth, :, :size]
            path_counts = self.stayed[:, :size]
            bits = paths[depth:].take(path_starts[:size]).astype(np.uint8) & 1
            is_zero = (1 - bits).astype(np.float32)
            is_one = bits.astype(np.float32)
            yield depth, bits, _compute_slot_states(
                path_counts * is_zero + sibling_counts * is_one,
                path_counts * is_one + sibling_counts * is_zero,
            )
            path_counts += sibling_counts


def encode_slot_states(counts: np.ndarray) -> np.ndarray:
    """Encode each slot's log-odds and confidence in 16 bits, given ``counts[..., bit]``."""
    return _compute_slot_states(counts[..., 0], counts[..., 1])


def _compute_slot_states(zero_counts: np.ndarray, one_counts: np.ndarray) -> np.ndarray:
    zero_counts = zero_counts.clip(0, np.inf)
    one_counts = one_counts.clip(0, np.inf)
    log_odds = np.log((one_counts + _PRIOR_COUNT) / (zero_counts + _PRIOR_COUNT)).clip(
        -16, 16
    )
    states = (log_odds * (1 / _STATE_UNIT)).astype(np.int16) & ~3
    totals = zero_counts + one_counts
    states += sum(
        (totals >= threshold).view(np.int8) for threshold in _CONFIDENCE_STEPS
    )
    return states


class Mixer(NamedTuple):
    """Gated logistic mixing followed by an adaptive probability map (APM), both trained online.

    The confidence of each of the first two contexts activates one gate, and the ``weights`` of the active gates
    are summed. This lets the mixer rely on a long context when it has been seen often. ``corrections`` then adds
    a learned offset to the mixed log-odds, based on the bin they fall in.
    """

    weights: np.ndarray
    corrections: np.ndarray

    @classmethod
    def untrained(cls) -> Mixer:
        """Create a mixer that averages its inputs."""
        weights = np.full((CONTEXT_COUNT, _NUM_GATES), 0.5 / CONTEXT_COUNT, np.float32)
        return cls(weights, np.zeros(_APM_BINS, np.float32))

    def copy(self) -> Mixer:
        """Return an independent copy of this mixer."""
        return Mixer(self.weights.copy(), self.corrections.copy())

    def step(
        self,
        states: np.ndarray,
        bits: np.ndarray,
        learn: bool = True,
        sample_weights: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the log loss in nats of each bit, given the contexts' ``states``.

        With ``learn``, the mixer is updated after predicting, weighting each bit by ``sample_weights`` (default 1).
        """
        inputs, gates = _inputs_and_gates(states)
        log_odds, bins = self._predict(inputs, gates)
        odds = np.exp(log_odds)
        if learn:
            self._update(
                inputs,
                gates,
                bins,
                odds,
                bits,
                np.ones_like(bits) if sample_weights is None else sample_weights,
            )
        return np.log1p(odds) - bits * log_odds

    def learn(self, decisions: BinaryDecisions, sample_weights: np.ndarray) -> None:
        """Train on each decision, weighted by its sequence's entry in ``sample_weights``.

        Every mini-batch samples evenly across the sequences, so later ones have no more influence than earlier ones.
        """
        states, bits, offsets, sequence_offsets = decisions
        sample_weights = sample_weights.astype(np.float32).repeat(
            np.diff(offsets[sequence_offsets])
        )
        step_count = -(-(len(offsets) - 1) // FIRST_STEP)
        for batch_states, *bits_and_weights in zip(
            *(
                _deinterleave(values, step_count)
                for values in (states, bits, sample_weights)
            )
        ):
            inputs, gates = _inputs_and_gates(batch_states)
            log_odds, bins = self._predict(inputs, gates)
            self._update(inputs, gates, bins, np.exp(log_odds), *bits_and_weights)

    def adaptive_costs(self, decisions: BinaryDecisions) -> np.ndarray:
        """Return the log loss in nats of each sequence, adapting a fresh copy of the mixer online for each one."""
        states, bits, offsets, sequence_offsets = decisions
        costs = np.zeros(len(sequence_offsets) - 1)
        for sequence, (first, end) in enumerate(pairwise(sequence_offsets.tolist())):
            mixer = self.copy()
            bounds = offsets[
                [first, *range(first + FIRST_STEP, end, LATER_STEPS), end]
            ].tolist()
            for start, stop in pairwise(bounds):
                costs[sequence] += mixer.step(
                    states[:, start:stop], bits[start:stop], learn=stop < bounds[-1]
                ).sum()
        return costs

    def symbol_costs(self, decisions: BinaryDecisions) -> np.ndarray:
        """Return the log loss in nats of each symbol, without updating the mixer."""
        (states, bits, offsets, _), costs = decisions, [[]]
        for batch in iter_slices(len(offsets) - 1, _SYMBOL_RUN):
            span = slice(offsets[batch.start], offsets[batch.stop])
            bit_costs = self.step(states[:, span], bits[span], learn=False)
            costs.append(np.add.reduceat(bit_costs, offsets[batch] - span.start))
        return np.concatenate(costs)

    def _predict(
        self, inputs: np.ndarray, gates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        terms = self.weights @ gates
        terms *= inputs
        log_odds = reduce(np.add, terms).clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS)
        bins = (log_odds + _APM_BINS // 2).astype(np.int64)
        log_odds += self.corrections.take(bins)
        return log_odds, bins

    def _update(
        self,
        inputs: np.ndarray,
        gates: np.ndarray,
        bins: np.ndarray,
        odds: np.ndarray,
        bits: np.ndarray,
        sample_weights: np.ndarray,
    ) -> None:
        (weights, corrections), errors = (
            self,
            (bits - odds / (1 + odds)) * sample_weights,
        )
        weights += (
            (inputs * errors)
            @ gates.T
            * (_LEARNING_RATE / (gates @ sample_weights + _DAMPING))
        )
        corrections += np.bincount(bins, errors, _APM_BINS) / (
            sample_weights.sum() + _DAMPING
        )


def _inputs_and_gates(states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inputs = states.astype(np.float32)
    inputs *= _STATE_UNIT
    return inputs, (states[:2, None].astype(np.uint8) & 3 == _CONFIDENCES).reshape(
        _NUM_GATES, -1
    ).astype(np.float32)


def _deinterleave(values: np.ndarray, stride: int) -> Iterator[np.ndarray]:
    """Yield ``values[..., start::stride]`` for each ``start``, copying adjacent slices together for cache locality."""
    if not stride:
        return
    *shape, size = values.shape
    row_count, remainder = divmod(size, stride)
    matrix = values[..., : size - remainder].reshape(*shape, row_count, stride)
    tail = values[..., size - remainder :]
    for batch in iter_slices(stride, _STEP_RUN):
        transposed = np.empty(
            (*shape, batch.stop - batch.start, row_count + 1), values.dtype
        )
        transposed[..., :-1] = matrix[..., batch].copy().swapaxes(-1, -2)
        transposed[..., : tail[..., batch].shape[-1], -1] = tail[..., batch]
        for start in range(batch.start, batch.stop):
            yield transposed[
                ..., start - batch.start, : row_count + (start < remainder)
            ]
