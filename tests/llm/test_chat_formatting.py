"""Tests for chat formatting. The chat turns defined here are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from lotwise.llm import jobs
from lotwise.llm.chat_formatting import (
    PART_BYTES,
    audit_formatted,
    format_conversations,
    overlap_mask,
)
from lotwise.llm.chat_template import DELIMITERS, ChatTemplate
from lotwise.llm.tokenizing import TokenizerFile
from tests.llm.corpus import (
    edge_case_rows,
    reference_token_ids,
    read_sample_table,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df

COLUMNS = "conv_id bigint, turn bigint, role string, text string"
TEXT_FRAGMENTS = [
    *DELIMITERS,
    "<|endoftext|>",
    "\\",
    "[",
    "<",
    "/s>",
    "INST]",
    " ",
    "\n",
    "é🙂",
    "ok",
]


def random_adversarial_text(rng: random.Random) -> str:
    return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(8)))


def expected_audit(rows: list[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    audits = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        turns_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        )
        audits.append(
            (conv_id, len(turns), turns_digest, len(assistant_text), loss_digest)
        )
    return audits


def test_template_escapes_special_tokens_in_text_and_roles():
    rng = random.Random(15)
    template = ChatTemplate(["<|endoftext|>"])
    for _ in range(2000):
        turns = [
            (
                rng.choice(
                    ["user", "assistant", "system", random_adversarial_text(rng)]
                ),
                random_adversarial_text(rng),
            )
            for _ in range(3)
        ]
        formatted, spans = template.render(turns)
        assert template.parse(formatted) == turns
        assert "<|endoftext|>" not in formatted
        assert [template.unescape(formatted[start:stop]) for start, stop in spans] == [
            text for _, text in turns
        ]


def test_overlap_mask_selects_tokens_overlapping_a_turn():
    token_spans = [(0, 2), (2, 3), (2, 3), (3, 7), (7, 9), (9, 12)]
    assert overlap_mask(token_spans, [(2, 3), (5, 5), (8, 10)]).tolist() == [
        False,
        True,
        True,
        False,
        True,
        True,
    ]


def test_renders_encodes_and_masks_conversation(spark):
    rows = [(1, 1, "assistant", " Yes </s>"), (1, 0, "user", "Well?")]
    (row,) = format_conversations(make_df(spark, COLUMNS, rows)).collect()
    question_ids, answer_ids = reference_token_ids(["Well?", r" Yes <\/s>"])
    special_ids = {name: 50_257 + index for index, name in enumerate(DELIMITERS)}

    assert row.formatted == r"<s>[INST]Well?[/INST][REPLY] Yes <\/s></s>"
    prompt_ids = [
        special_ids["<s>"],
        special_ids["[INST]"],
        *question_ids,
        special_ids["[/INST]"],
        special_ids["[REPLY]"],
    ]
    assert row.token_ids == [*prompt_ids, *answer_ids, special_ids["</s>"]]
    assert row.loss_mask == [False] * len(prompt_ids) + [True] * len(answer_ids) + [
        False
    ]


def test_token_ids_and_loss_mask_match_reference_tokenizer(spark):
    rng = random.Random(17)
    texts = [text or "" for _, text in edge_case_rows()] + [
        random_adversarial_text(rng) for _ in range(600)
    ]
    rows = [
        (index // 4, index, rng.choice(["assistant", "user", "tool"]), text)
        for index, text in enumerate(texts)
    ]
    tokenizer_file = TokenizerFile(special_tokens=DELIMITERS)
    reference_tokenizer = tokenizer_file.load()
    template = ChatTemplate(tokenizer_file.added_strings)
    # Disable the post-processor, which may trim whitespace from the offsets.
    reference_tokenizer.post_processor = None

    formatted_rows = format_conversations(make_df(spark, COLUMNS, rows)).collect()
    assert len(formatted_rows) == rows[-1][0] + 1
    for row in formatted_rows:
        turns = [
            (role, text) for conv_id, _, role, text in rows if conv_id == row.conv_id
        ]
        rendered, spans = template.render(turns)
        encoding = reference_tokenizer.encode(rendered, add_special_tokens=False)
        assistant_spans = [
            span for span, (role, _) in zip(spans, turns) if role == "assistant"
        ]
        mask = [
            any(start <= token_start < stop for start, stop in assistant_spans)
            for token_start, _ in encoding.offsets
        ]
        assert (row.formatted, row.token_ids, row.loss_mask) == (
            rendered,
            encoding.ids,
            mask,
        )


def test_loss_mask_is_all_false_without_assistant_turns(spark):
    (row,) = format_conversations(
        make_df(spark, COLUMNS, [(1, 0, "user", "Anyone?")])
    ).collect()
    assert row.loss_mask == [False] * len(row.token_ids)


@pytest.mark.parametrize("part_bytes", [PART_BYTES, 300])
def test_edge_case_turns_round_trip(spark, part_bytes):
    rng = random.Random(16)
    texts = [text for _, text in edge_case_rows()] + [
        random_adversarial_text(rng) for _ in range(100)
    ]
    roles = ["assistant", "assistant", "user", "system", "tool", None]
    rows = [
        (
            rng.choice([None, *range(20)]),
            rng.choice([None, *range(5)]),
            rng.choice(roles),
            text,
        )
        for text in texts
    ]
    rows += rows[-9:]
    turns_df = with_clashing_columns(
        make_df(spark, COLUMNS, rows), "part", "turns", "before"
    )
    audit_df = audit_formatted(format_conversations(turns_df, part_bytes=part_bytes))
    assert_same_rows(audit_df.select(audit_df.columns[:5]), expected_audit(rows))


def test_concatenated_parts_match_unsplit_conversation(spark):
    turns_df = make_df(
        spark,
        COLUMNS,
        [
            (1, turn, ["user", "assistant"][turn % 2], f"turn {turn} ")
            for turn in range(200)
        ],
    )
    (unsplit,) = format_conversations(turns_df).collect()
    parts = sorted(format_conversations(turns_df, part_bytes=1000).collect())

    assert len(parts) > 5 and not any(part.is_whole for part in parts)
    for column in ("formatted", "token_ids", "loss_mask"):
        assert [item for part in parts for item in part[column]] == list(
            unsplit[column]
        )


def test_job_round_trips_sample_data_and_empty_input(spark, small_data_dir):
    rows = [
        tuple(row.values())
        for row in read_sample_table(small_data_dir, "conversations")
    ]
    audit_df = jobs.chat_sequences(spark, small_data_dir)
    assert_same_rows(audit_df.select(audit_df.columns[:5]), expected_audit(rows))
    assert (
        audit_formatted(format_conversations(make_df(spark, COLUMNS, []))).collect()
        == []
    )
