"""Tests for chat formatting and turn order validation. All chat turns defined here are synthetic."""

import hashlib
import random
from collections import defaultdict
from dataclasses import replace

import pytest

from metercast.llm.chat import (
    INSTRUCTION_TEMPLATE,
    RoleFormat,
    build_chat_segments,
    format_conversations,
    validate_turn_order,
)
from metercast.llm.queries import compute_chat_digests, read_table
from tests.comparison import frame, values
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_text_with_special_tokens_round_trips(spark, data_dir):
    rng = random.Random(0)
    fragments = [*INSTRUCTION_TEMPLATE.marks, "\\", "<", "[", "/s>", "$1", "\n", "x"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=6)) for _ in range(600)),
    ]
    roles = ["user", "assistant", "assistant", "system", None, "[SAYS]\\"]
    rows = [
        (-1 - i % 2, i - 100, rng.choice(roles), text) for i, text in enumerate(texts)
    ]
    rows += map(tuple, read_table(spark, data_dir, "conversations").collect())
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(rows, key=lambda row: row[1]):
        conversations[conv_id].append((role or "", text or ""))

    digests_df = compute_chat_digests(
        with_conflicting_columns(frame(spark, TURNS_SCHEMA, rows))
    )
    assert "Python" not in digests_df._jdf.queryExecution().executedPlan().toString()
    for row in digests_df.collect():
        turns = conversations.pop(row.conv_id)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert row[1:5] == (
            len(turns),
            digest(transcript),
            len(assistant_text),
            digest(assistant_text),
        )
    assert not conversations


def test_formats_conversation_with_null_and_duplicate_turns(spark):
    rows = [
        (None, None, "assistant", "b</s>"),
        (None, 3, "user", None),
        (None, 3, "user", None),
    ]
    row = format_conversations(frame(spark, TURNS_SCHEMA, rows)).first()
    assert row.text == r"<s>[INST][/INST][INST][/INST][REPLY]b<\/s></s>"
    assert [segment.text for segment in row.segments if segment.loss] == [r"b<\/s>"]
    assert (row.conv_id, row.state, row.valid, row.n_accepted) == (
        None,
        "rejected",
        False,
        1,
    )


def test_state_machine_validates_turn_order_within_and_across_blocks(spark):
    expected = {
        "ua": ("answered", True, 2),
        "suau": ("asked", False, 4),
        "au": ("rejected", False, 0),
        "uasua": ("rejected", False, 2),
        "uta": ("rejected", False, 1),
        "s" + "ua" * 400: ("answered", True, 801),
        "ua" * 128 + "a" + "ua" * 200: ("rejected", False, 256),
    }
    rows = [
        (conv_id, turn, ROLES[role])
        for conv_id, order in enumerate(expected)
        for turn, role in enumerate(order)
    ]
    assert [
        row[1:] for row in values(validate_turn_order(frame(spark, TURNS_SCHEMA, rows)))
    ] == list(expected.values())


def test_custom_template_produces_one_row_per_segment(strained_spark):
    roles = {
        "user": RoleFormat("<|user|>", "<|end|>"),
        "tool": RoleFormat("<|tool|>", "<|end|>", True, loss_on_closing=True),
    }
    transitions = {"open": {"user": "called"}, "called": {"tool": "open"}}
    template = replace(
        INSTRUCTION_TEMPLATE,
        roles=roles,
        transitions=transitions,
        accepting=frozenset({"open"}),
    )
    segments_df = build_chat_segments(
        frame(
            strained_spark,
            TURNS_SCHEMA,
            [(1, 999, "tool", "4"), (1, 0, "user", "<|end|>")],
        ),
        template,
    )
    assert [row[3:] for row in values(segments_df)] == [
        ("<|user|>", False, True),
        (r"<\|end|>", False, True),
        ("<|end|>", False, True),
        ("<|tool|>", False, True),
        ("4", True, True),
        ("<|end|>", True, True),
    ]


@pytest.mark.parametrize(
    "role",
    [
        RoleFormat("[INST]", "[/X]"),
        RoleFormat("[X]", "\n"),
        RoleFormat("[X]", "][X"),
        RoleFormat("[X]", "<s>"),
    ],
)
def test_rejects_ambiguous_templates(role):
    with pytest.raises(ValueError):
        replace(INSTRUCTION_TEMPLATE, stranger=role)


def test_empty_input_returns_no_conversations(spark):
    assert compute_chat_digests(frame(spark, TURNS_SCHEMA, [])).isEmpty()
