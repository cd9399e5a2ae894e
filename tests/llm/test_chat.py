"""Tests for chat formatting. All chat turns are synthetic."""

import random
from hashlib import sha256
from itertools import groupby

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, prose, with_conflicting_columns
from tests.support.build import make_df
from tests.support.compare import sort_rows, collect_rows
from tillbook.llm.chat import (
    TURN_END,
    TURN_START,
    format_conversations,
    parse_turns,
    digest_conversations,
)
from tillbook.llm.tables import read_corpus_table

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TEXT_FRAGMENTS = [
    TURN_START,
    TURN_END,
    "<|endoftext|>",
    "<",
    "|",
    "\\",
    "<\\|",
    "\n",
    "é🙂",
    "assistant",
]


def expected_digests(turns: list[tuple]) -> list[tuple]:
    """Return each conversation's ID, turn count, digest, and assistant text length and digest."""
    sorted_turns = sort_rows(
        (c, n is None, n, role or "", text or "") for c, n, role, text in turns
    )
    result = []
    for conv_id, group in groupby(sorted_turns, lambda turn: turn[0]):
        messages = [turn[3:] for turn in group]
        conv_hash = sha256(
            "".join(f"{role}\n{text}\n" for role, text in messages).encode()
        )
        assistant_text = "".join(text for role, text in messages if role == "assistant")
        assistant_hash = sha256(assistant_text.encode())
        result.append(
            (
                conv_id,
                len(messages),
                conv_hash.hexdigest(),
                len(assistant_text),
                assistant_hash.hexdigest(),
            )
        )
    return result


def make_edge_case_turns() -> list[tuple]:
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(TEXT_FRAGMENTS, k=n % 9)) for n in range(400)),
    ]
    roles = ["user", "assistant", "assistant", "system", None, f"a b+%\n{TURN_END}"]
    conv_ids = [None, 1, 1, 1, *range(2, 12)]
    turn_numbers = [None, *range(-2, 20)]
    turns = [
        (rng.choice(conv_ids), rng.choice(turn_numbers), rng.choice(roles), text)
        for text in texts
    ]
    return [
        *turns,
        *turns[:30],
        (50, 0, "assistant", prose("long", 500_000)),
        (51, 0, "user", ""),
    ]


def test_applies_chat_template_and_loss_mask(spark):
    turns = [
        (1, 2, "assistant", "é<|x"),
        (1, 1, "user", "🙂 a\\b"),
        (2, 1, "user", None),
    ]
    formatted_df = format_conversations(
        make_df(spark, TURNS_SCHEMA, turns), learn_turn_end=True
    )
    (_, text, [(start, end)]), user_only_row = collect_rows(
        formatted_df, "conv_id", "text", "loss_spans"
    )
    assert (
        text
        == "<|im_start|>user\n🙂 a\\b<|im_end|>\n<|im_start|>assistant\né<\\|x<|im_end|>\n"
    )
    assert text[start:end] == "é<\\|x<|im_end|>"
    assert parse_turns(text) == [("user", "🙂 a\\b"), ("assistant", "é<|x")]
    assert user_only_row == (2, "<|im_start|>user\n<|im_end|>\n", [])


@pytest.mark.parametrize("part_bytes", [8 << 20, 2000])
def test_edge_case_turns_round_trip_with_and_without_splitting(
    spark, many_partitions, part_bytes
):
    turns = make_edge_case_turns()
    turns_df = with_conflicting_columns(make_df(spark, TURNS_SCHEMA, turns))
    formatted_df = format_conversations(turns_df, part_bytes=part_bytes)
    assert [
        row[:5] for row in collect_rows(digest_conversations(formatted_df))
    ] == expected_digests(turns)
    parts = collect_rows(formatted_df, "conv_id", "text")
    assert sum(text.count("<|") for _, text in parts) == 2 * len(turns)
    assert (sum(conv_id == 1 for conv_id, _ in parts) > 1) == (part_bytes == 2000)


def test_empty_input_returns_no_conversations(spark):
    assert digest_conversations(
        format_conversations(make_df(spark, TURNS_SCHEMA, []))
    ).isEmpty()


def test_sample_conversations_round_trip(spark, sample_dir):
    turns_df = read_corpus_table(spark, sample_dir, "conversations")
    assert [
        row[:5]
        for row in collect_rows(digest_conversations(format_conversations(turns_df)))
    ] == expected_digests(collect_rows(turns_df))
