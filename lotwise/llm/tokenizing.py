"""Batch tokenization with a ``tokenizers`` file, caching results for previously seen words."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Sequence
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from lotwise.llm.byte_level import ByteLevelSplitter, bytes_to_unicode, find_word_ends
from lotwise.llm.ragged import Ragged, list_offsets, lengths_to_offsets

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Each batch is matched against the task's entire chunk cache, so larger batches amortize that cost.
TOKENIZER_BATCH_BYTES = 3 * 2**20
MAX_REMEMBERED_CHUNKS = 500_000

# Sentinel for an added token in a list of pre-tokens. Real pre-tokens are never empty.
_ADDED_TOKEN = ""
_PRE_TOKENS_PER_CALL = 32

BatchFunction = Callable[[pa.Array], pa.ListArray]


class TokenizerFile:
    """The contents of a tokenizer JSON file, serialized with each task so executors need no local copy.

    ``path`` defaults to ``DEFAULT_TOKENIZER`` in the ``TOKENIZER_DIR`` directory. Any ``special_tokens``
    missing from the file are assigned the next available ids, in order.
    """

    def __init__(
        self, path: str | None = None, special_tokens: Sequence[str] = ()
    ) -> None:
        self._json = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        ).read_text("utf-8")
        if special_tokens:
            tokenizer = self.load()
            tokenizer.add_special_tokens(list(special_tokens))
            self._json = tokenizer.to_str()
        config = json.loads(self._json)
        added_tokens = config["added_tokens"]
        self.added_strings = [token["content"] for token in added_tokens]
        self._added_match_plainly = not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or (token["normalized"] and config["normalizer"])
            for token in added_tokens
        )
        self.is_byte_level = _is_plain_byte_level(config)
        self._divider = (
            _find_unmerged_byte(config["model"]) if self.is_byte_level else None
        )
        added_are_visible_ascii = all(
            re.fullmatch("[!-~]+", string) for string in self.added_strings
        )
        self._works_by_chunk = (
            self._divider is not None
            and self._added_match_plainly
            and added_are_visible_ascii
        )

    def load(self) -> Tokenizer:
        """Load the tokenizer with truncation and padding disabled, single-threaded by default."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _load_for_distinct_words(self) -> Tokenizer:
        """Like ``load``, but disable the model's word cache, which is pure overhead on deduplicated input."""
        tokenizer = self.load()
        if resize_cache := getattr(tokenizer.model, "_resize_cache", None):
            resize_cache(0)
        return tokenizer

    def encoder(self) -> BatchFunction:
        """Return a batch encoder whose token ids match ``tokenizers`` with ``add_special_tokens=False``."""
        if not self._works_by_chunk:
            return partial(_encode, self.load())
        tokenizer = self._load_for_distinct_words()
        splitter = ByteLevelSplitter(
            tokenizer.pre_tokenizer, re.compile(alternation_pattern(self.added_strings))
        )
        encode = _make_pre_token_encoder(tokenizer, self._divider)

        def encode_chunks(chunks: pa.Array) -> pa.ListArray:
            pre_tokens = splitter(chunks)
            dict_array = pre_tokens.flatten().dictionary_encode()
            return _concat_list_groups(
                encode(dict_array.dictionary).take(dict_array.indices),
                list_offsets(pre_tokens),
            )

        return _ChunkCache(encode_chunks)

    def encoder_with_offsets(
        self,
    ) -> Callable[[pa.Array], tuple[pa.ListArray, np.ndarray]]:
        """Like ``encoder``, plus each token's byte span in the concatenated texts. Byte-level tokenizers only."""
        encode = self.encoder()
        byte_lengths = _token_byte_lengths(self.load())

        def encode_with_offsets(texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
            ids = encode(texts)
            byte_offsets = lengths_to_offsets(
                byte_lengths.take(ids.flatten().to_numpy())
            )
            return ids, np.column_stack([byte_offsets[:-1], byte_offsets[1:]])

        return encode_with_offsets

    def pre_tokenizer(self) -> BatchFunction:
        """Return a function that splits texts into the pre-tokens that ``tokenizers`` passes to its model."""
        if not self._added_match_plainly:
            raise ValueError(
                "pre-tokens are not defined for added tokens that strip or are normalised"
            )
        tokenizer = self.load()
        normalizer = tokenizer.normalizer
        splitter = tokenizer.pre_tokenizer
        added_token_pattern = re.compile(alternation_pattern(self.added_strings))
        if self._works_by_chunk:
            return ByteLevelSplitter(splitter, added_token_pattern)

        def pre_tokenize(text: str) -> list[str]:
            pre_tokens = []
            for segment in added_token_pattern.split(text):
                segment = normalizer.normalize_str(segment) if normalizer else segment
                pieces = (
                    splitter.pre_tokenize_str(segment)
                    if splitter
                    else [(segment, None)]
                )
                pre_tokens += chain(
                    (piece for piece, _ in pieces if piece), [_ADDED_TOKEN]
                )
            return pre_tokens[:-1]

        return lambda texts: pa.array(
            map(pre_tokenize, to_python_strings(texts)), pa.list_(pa.string())
        )

    def piece_counter(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that counts the tokens in each distinct pre-token from ``pre_tokenizer``."""
        tokenizer = self._load_for_distinct_words()
        if self._works_by_chunk:
            encode = _make_pre_token_encoder(tokenizer, self._divider)
            return lambda pre_tokens: encode(pre_tokens).value_lengths()

        def count_tokens(pre_token: str) -> int:
            return (
                1
                if pre_token == _ADDED_TOKEN
                else len(tokenizer.model.tokenize(pre_token))
            )

        return lambda pre_tokens: pa.array(
            map(count_tokens, to_python_strings(pre_tokens)), pa.int32()
        )


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    ids = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in to_python_strings(texts)
    )
    return pa.array(
        [np.array(token_ids, np.uint32) for token_ids in ids], pa.list_(pa.uint32())
    )


def _make_pre_token_encoder(tokenizer: Tokenizer, separator: int) -> BatchFunction:
    """Build a function that encodes pre-tokens as token ids. Mutates the byte-level ``tokenizer``.

    Pre-tokenizing again, or making one call per pre-token, would double the runtime. Pre-tokens are
    batched instead, delimited by a ``separator`` byte that appears in no BPE merge.
    """
    byte_lengths = _token_byte_lengths(tokenizer)
    symbols = bytes_to_unicode()
    tokenizer.pre_tokenizer = None

    def encode(pre_tokens: pa.Array) -> pa.ListArray:
        data, offsets = Ragged.of_bytes(pre_tokens)
        joined = (
            symbols.take(np.insert(data, offsets[1:], separator))
            .tobytes()
            .decode("utf-16-le")
        )
        starts = offsets + np.arange(len(offsets))
        batches = (
            joined[start:stop]
            for start, stop in pairwise(
                [*starts[:-1:_PRE_TOKENS_PER_CALL], len(joined)]
            )
        )
        encoded = (
            tokenizer.encode_batch_fast([batch], add_special_tokens=False)[0].ids
            for batch in batches
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        id_offsets = np.searchsorted(lengths_to_offsets(byte_lengths.take(ids)), starts)
        return pa.ListArray.from_arrays(
            id_offsets - np.arange(len(id_offsets)), np.delete(ids, id_offsets[1:] - 1)
        )

    return encode


def _concat_list_groups(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``group_offsets``."""
    return pa.ListArray.from_arrays(list_offsets(lists)[group_offsets], lists.flatten())


def to_python_strings(texts: pa.Array) -> np.ndarray:
    """Convert an Arrow string array to a NumPy array of Python strings."""
    return texts.to_numpy(zero_copy_only=False)


def alternation_pattern(literals: list[str]) -> str:
    """Build a regex that matches any of the literals, longest first. It never matches if the list is empty."""
    return "|".join(map(re.escape, sorted(literals, key=len, reverse=True))) or "(?!)"


def _is_plain_byte_level(config: dict) -> bool:
    """Check whether the config describes a lossless byte-level BPE with standard pre-tokenization."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        not config["normalizer"]
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(symbol in model["vocab"] for symbol in ByteLevel.alphabet())
    )


def _find_unmerged_byte(model: dict) -> int | None:
    """Return a control byte that appears in no merged token, or ``None`` if there is none."""
    merged = set("".join(token for token in model["vocab"] if len(token) > 1))
    return next(
        (
            byte
            for byte, symbol in enumerate(bytes_to_unicode()[:0x20])
            if chr(symbol) not in merged
        ),
        None,
    )


def _token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray:
    vocabulary = tokenizer.get_vocab()
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        lengths[token_id] = len(token.content.encode())
    return lengths


class _ChunkCache:
    """Memoizes a batch function by splitting texts with ``find_word_ends`` and computing only uncached chunks."""

    def __init__(self, compute: BatchFunction) -> None:
        self._compute = compute
        self._chunks = pa.array([], pa.string())
        self._results = compute(self._chunks)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = Ragged.of_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = is_boundary[find_word_ends(data)] = True
        chunk_offsets = np.flatnonzero(is_boundary)

        num_cached = len(self._chunks)
        encoded = pa.concat_arrays(
            [self._chunks, Ragged(data, chunk_offsets).to_strings()]
        ).dictionary_encode()
        results = pa.concat_arrays(
            [self._results, self._compute(encoded.dictionary[num_cached:])]
        )
        # Frequent chunks tend to appear early, so keep the earliest entries when the cache is full.
        self._chunks, self._results = (
            encoded.dictionary[:MAX_REMEMBERED_CHUNKS],
            results[:MAX_REMEMBERED_CHUNKS],
        )

        return _concat_list_groups(
            results.take(encoded.indices[num_cached:]),
            np.searchsorted(chunk_offsets, text_offsets),
        )
