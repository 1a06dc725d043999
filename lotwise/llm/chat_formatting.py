"""Format conversations as training sequences, with loss masks aligned using token offsets."""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Iterator
from functools import cache
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lotwise.llm.byte_level import utf8_char_offsets
from lotwise.llm.chat_template import DELIMITERS, ChatTemplate
from lotwise.llm.documents import Batches, map_bounded_batches, sanitized_text
from lotwise.llm.ragged import Ragged, list_offsets, concat_ranges
from lotwise.llm.tokenizing import TokenizerFile, to_python_strings
from lotwise.operators.grouping import lookup, with_exclusive_prefix_sum
from lotwise.sources.storage import hash_repartition, broadcast_if_small_with_count

PART_BYTES = 2**19
_TURN_OVERHEAD = 32
_AUDIT_BATCH_SIZE = 1024

_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "formatted": pa.string(),
        "token_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)
_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_tokens": pa.int64(),
        "loss_tokens": pa.int64(),
    }
)


def format_conversations(
    turns: DataFrame,
    tokenizer_path: str | None = None,
    *,
    trained_roles: Collection[str] = ("assistant",),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Convert ``(conv_id, turn, role, text)`` rows to ``(conv_id, part, formatted, token_ids, loss_mask, is_whole)``.

    Each conversation is rendered in full and encoded once. The template's delimiters are added to the byte-level
    tokenizer as special tokens, so no token crosses a turn boundary and the loss mask covers exactly the text
    of the ``trained_roles``.

    To avoid task skew, conversations larger than ``part_bytes`` are split into several rows at turn boundaries.
    Concatenating their strings, ids and masks in ``part`` order gives the same result as the unsplit conversation.

    Turns are ordered by ``turn``, nulls last, then by role and text. Duplicate rows are kept. A null role or text
    is treated as empty, and rows with a null id form one conversation. Other columns are ignored.
    """
    tokenizer_file = TokenizerFile(tokenizer_path, DELIMITERS)
    if not tokenizer_file.is_byte_level:
        raise ValueError(
            "chat formatting needs a byte-level tokenizer, whose tokens spell out the text"
        )
    template = ChatTemplate(tokenizer_file.added_strings)

    def encode_batches(batches: Batches) -> Batches:
        get_encoder = cache(tokenizer_file.encoder_with_offsets)
        for batch in batches:
            formatted, loss_spans = _render_conversations(
                batch, template, trained_roles
            )
            ids, token_spans = get_encoder()(formatted)
            mask = pa.ListArray.from_arrays(
                list_offsets(ids), overlap_mask(token_spans, loss_spans)
            )
            yield pa.record_batch(
                [batch["conv_id"], batch["part"], formatted, ids, mask],
                schema=_FORMATTED_SCHEMA,
            )

    def encode_parts(parts_df: DataFrame, is_whole: bool) -> DataFrame:
        grouped = hash_repartition(
            parts_df, "conv_id", *([] if is_whole else ["part"])
        ).groupBy("conv_id", "part")
        aggregated_df = grouped.agg(
            F.sort_array(F.collect_list(F.struct(*sort_cols))).alias("turns"),
            F.sum(turn_bytes).alias("size"),
        )
        formatted_df = map_bounded_batches(
            aggregated_df,
            encode_batches,
            from_arrow_schema(_FORMATTED_SCHEMA),
            itemgetter("size"),
        )
        return formatted_df.withColumn("is_whole", F.lit(is_whole))

    sort_cols = ["unnumbered", "turn", "role", "text"]
    normalized_df = turns.select(
        F.col("conv_id").cast("bigint"),
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        F.coalesce(F.make_valid_utf8(F.col("role").cast("string")), F.lit("")).alias(
            "role"
        ),
        sanitized_text().alias("text"),
    )
    turn_bytes = F.octet_length("role") + F.octet_length("text") + _TURN_OVERHEAD
    sizes_df = normalized_df.groupBy("conv_id").agg(F.sum(turn_bytes).alias("size"))
    oversized_ids_df, oversized_count = broadcast_if_small_with_count(
        sizes_df.where(F.col("size") > part_bytes).select("conv_id")
    )
    unsplit_df = (
        lookup(
            normalized_df, oversized_ids_df, ["conv_id"], "left_anti", null_safe=True
        )
        if oversized_count
        else normalized_df
    )
    encoded_unsplit_df = encode_parts(
        unsplit_df.withColumn("part", F.lit(0).cast("bigint")), is_whole=True
    )
    if not oversized_count:
        return encoded_unsplit_df
    oversized_df = lookup(
        normalized_df, oversized_ids_df, ["conv_id"], "left_semi", null_safe=True
    )
    with_offsets_df = with_exclusive_prefix_sum(
        oversized_df, ["conv_id"], sort_cols, turn_bytes, limit=None
    )
    return encoded_unsplit_df.union(
        encode_parts(
            with_offsets_df.withColumn("part", F.floor(F.col("before") / part_bytes)),
            is_whole=False,
        )
    )


def _render_conversations(
    batch: pa.RecordBatch, template: ChatTemplate, trained_roles: Collection[str]
) -> tuple[pa.Array, np.ndarray]:
    """Render each row's ``turns`` as a string, and return the ``trained_roles`` byte spans in the concatenated batch."""
    turns = batch["turns"].flatten()
    messages = list(
        zip(
            to_python_strings(turns.field("role")),
            to_python_strings(turns.field("text")),
        )
    )
    rendered, loss_spans, char_offset = [], [], 0
    for part, (turn_start, turn_end) in zip(
        batch["part"].to_pylist(), pairwise(list_offsets(batch["turns"]).tolist())
    ):
        part_text, spans = template.render(
            messages[turn_start:turn_end], opens=part == 0
        )
        for (role, _), (start, stop) in zip(messages[turn_start:turn_end], spans):
            if role in trained_roles:
                loss_spans.append((char_offset + start, char_offset + stop))
        rendered.append(part_text)
        char_offset += len(part_text)
    formatted = pa.array(rendered, pa.string())
    return formatted, utf8_char_offsets(Ragged.of_bytes(formatted).values).take(
        np.array(loss_spans, np.int64)
    )


def overlap_mask(token_spans: ArrayLike, turn_spans: ArrayLike) -> np.ndarray:
    """Return a mask of tokens that overlap any turn, using two binary searches per turn. Both inputs must be sorted."""
    tokens, turns = (
        np.asarray(spans, np.int64).reshape(-1, 2)
        for spans in (token_spans, turn_spans)
    )
    turns = turns[turns[:, 0] < turns[:, 1]]
    starts = np.searchsorted(tokens[:, 1], turns[:, 0], "right")
    ends = np.searchsorted(tokens[:, 0], turns[:, 1], "left")
    mask = np.zeros(len(tokens), bool)
    mask[concat_ranges(starts, ends - starts)] = True
    return mask


def audit_formatted(
    formatted_df: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Compute per-conversation counts and checksums for the training data produced by ``format_conversations``.

    ``n_turns`` and ``turns_sha256`` (over role, newline, text, newline for each turn) come from parsing the
    formatted string. ``loss_chars`` and ``loss_sha256`` cover the ids selected by the loss mask, decoded and
    unescaped. Partial digests cannot be merged, so a split conversation's parts stream through one task in order.
    """
    tokenizer_file = TokenizerFile(tokenizer_path, DELIMITERS)
    template = ChatTemplate(tokenizer_file.added_strings)

    def iter_audit_records(batches: Batches) -> Iterator[dict]:
        get_tokenizer = cache(tokenizer_file.load)
        columns = ("formatted", "token_ids", "loss_mask")
        rows = (
            row
            for batch in batches
            for row in zip(batch["conv_id"].to_pylist(), *batch.select(columns).columns)
        )
        for conv_id, parts in groupby(rows, itemgetter(0)):
            totals = np.zeros(5, np.int64)
            turns_digest = hashlib.sha256()
            loss_digest = hashlib.sha256()
            for _, part_text, ids, mask in parts:
                part_text = part_text.as_py()
                loss_ids = ids.values.filter(mask.values).to_numpy().tolist()
                messages = template.parse(part_text)
                loss_text = template.unescape(
                    get_tokenizer().decode(loss_ids, skip_special_tokens=False)
                )
                turns_digest.update(
                    "".join(f"{role}\n{text}\n" for role, text in messages).encode()
                )
                loss_digest.update(loss_text.encode())
                totals += (
                    len(messages),
                    len(loss_text),
                    len(part_text),
                    len(ids),
                    len(loss_ids),
                )
            counts = dict(
                zip(
                    (
                        "n_turns",
                        "loss_chars",
                        "formatted_chars",
                        "n_tokens",
                        "loss_tokens",
                    ),
                    totals.tolist(),
                )
            )
            digests = {
                "turns_sha256": turns_digest.hexdigest(),
                "loss_sha256": loss_digest.hexdigest(),
            }
            yield {"conv_id": conv_id, **counts, **digests}

    def audit_batches(batches: Batches) -> Batches:
        return (
            pa.RecordBatch.from_pylist(list(rows), _AUDIT_SCHEMA)
            for rows in batched(iter_audit_records(batches), _AUDIT_BATCH_SIZE)
        )

    def run_audit(df: DataFrame) -> DataFrame:
        schema = from_arrow_schema(_AUDIT_SCHEMA)
        return map_bounded_batches(
            df,
            audit_batches,
            schema,
            lambda batch: pc.binary_length(batch["formatted"]),
        )

    split_df = (
        formatted_df.where(~F.col("is_whole"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return run_audit(formatted_df.where("is_whole")).union(run_audit(split_df))
