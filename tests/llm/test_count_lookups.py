import numpy as np
import pytest

from lotwise.llm.context_mixing import SymbolCoding, SymbolSequences
from lotwise.llm.count_packing import (
    pack_branches,
    pack_counts,
    pack_keys,
    unpack_branches,
    unpack_counts,
    unpack_keys,
)
from lotwise.llm.count_trees import (
    KeyCounts,
    unique_with_inverse,
    find_hashes,
    iter_offset_batches,
)
from lotwise.llm.ragged import Ragged


def generate_random_keys(
    coding: SymbolCoding, rng: np.random.Generator, size: int
) -> np.ndarray:
    leaves = Ragged(rng.zipf(1.2, size) % len(coding.ranks), np.array([0, size]))
    return coding.keys(
        SymbolSequences(leaves, rng.zipf(1.5, (3, size)).astype(np.uint64))
    ).ravel()


@pytest.fixture(params=[(1, 300), (1, 4353), (4, 256)])
def coding(request) -> SymbolCoding:
    return SymbolCoding.fit(
        np.floor(10 ** np.random.default_rng(1).uniform(-2, 12, request.param))
    )


@pytest.mark.parametrize("counted", [0, 1, 2000])
def test_branch_counts_match_brute_force_for_seen_and_unseen_keys(
    coding, counted, monkeypatch
):
    def get_path(key: np.uint64) -> list[int]:
        rank = int(key) % 2 ** (len(coding.ranks) - 1).bit_length()
        return coding.paths.values[
            slice(*coding.paths.offsets[rank : rank + 2])
        ].tolist()

    monkeypatch.setattr("lotwise.llm.count_trees.RUN", 50)
    rng = np.random.default_rng(2)
    counts = KeyCounts.of(
        generate_random_keys(coding, rng, counted), rng.integers(1, 1000, 3 * counted)
    )
    keys = np.unique(generate_random_keys(coding, rng, 200))
    for key, actual in zip(keys, coding.branches(counts, keys).lists(), strict=True):
        expected = np.zeros(len(get_path(key)) + 1)
        same_root = coding.roots(counts.keys) == coding.roots(key)
        for other_key, count in zip(counts.keys[same_root], counts.amounts[same_root]):
            expected[len({*get_path(key)} & {*get_path(other_key)})] += count
        np.testing.assert_array_equal(actual, expected)


def test_packed_branches_round_trip(coding):
    rng = np.random.default_rng(3)
    counts = KeyCounts.of(
        generate_random_keys(coding, rng, 20_000), rng.integers(1, 300, 60_000)
    )
    keys = np.unique(generate_random_keys(coding, rng, 20_000))
    branches = coding.branches(counts, keys)
    fork_depths = coding.fork_depths(keys)
    row_indices = np.arange(len(keys))
    (packed,) = pack_branches(
        branches, Ragged(row_indices, np.array([0, len(keys)])), fork_depths
    )

    unpacked = Ragged(np.zeros_like(branches.values), branches.offsets)
    unpack_branches([(packed, slice(0, len(keys)))], unpacked, row_indices, fork_depths)
    np.testing.assert_array_equal(unpacked.values, branches.values)
    assert len(packed) < np.count_nonzero(branches.values)


@pytest.mark.parametrize("symbol_bits", [8, 13])
def test_packed_keys_and_counts_round_trip(symbol_bits):
    random_keys = np.unique(
        np.random.default_rng(4).integers(0, 2**64, 5000, np.uint64)
    )
    for keys in (
        [0],
        [2**64 - 1],
        [0, 2**64 - 1],
        [5, 6, 7],
        [*range(0, 10**6, 999), 2**63],
        random_keys,
    ):
        keys = np.array(keys, np.uint64)
        np.testing.assert_array_equal(unpack_keys(pack_keys(keys, symbol_bits)), keys)
        np.testing.assert_array_equal(unpack_counts(pack_counts(keys), np.uint64), keys)
    assert unpack_counts(pack_counts(np.arange(300)), np.int64).tolist() == list(
        range(300)
    )


def test_unique_and_lookup_distinguish_keys_differing_only_in_middle_bits():
    rng = np.random.default_rng(5)
    keys = (
        rng.choice(np.array([0, 2**64 - 2**24], np.uint64), 5000)
        | rng.integers(0, 2**9, 5000, np.uint64) << 12
    )
    unique_keys, inverse = unique_with_inverse(keys)
    np.testing.assert_array_equal(unique_keys, np.unique(keys))
    np.testing.assert_array_equal(unique_keys[inverse], keys)
    np.testing.assert_array_equal(find_hashes(unique_keys, keys), inverse)
    for known_keys in (unique_keys, unique_keys[:0]):
        assert (find_hashes(known_keys, np.append(keys + 1, ~np.uint64(0))) == -1).all()


def test_offset_batches_never_split_a_list():
    offsets = np.array([0, 0, 1, 9, 10, 10, 11])
    assert [batch.tolist() for batch in iter_offset_batches(offsets, 3)] == [
        [0, 0, 1, 9],
        [9, 10, 10, 11],
    ]
    assert not list(iter_offset_batches(np.array([0, 0]), 3))
