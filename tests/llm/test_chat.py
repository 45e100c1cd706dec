"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random

from postloom.llm.chat import format_conversations, masked_texts, parse_turns
from postloom.llm.queries import chat_round_trip
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_consecutive_turns_with_same_role_share_block(spark):
    turns = [
        (1, 2, "assistant", "😀 </turn>"),
        (1, 0, "user", "Hi"),
        (1, 1, "user", "a < b"),
    ]
    turns.append((1, 3, "assistant", None))
    (row,) = format_conversations(make_df(spark, turns, TURNS_SCHEMA)).collect()
    assert row.text == (
        "<turn>user<text>Hi<text>a < b</turn>\n<turn>assistant<text>😀 <\\/turn><text></turn>\n"
    )
    assert [tuple(span) for span in row.loss_spans] == [(58, 10), (74, 0)]


def test_arbitrary_texts_and_roles_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        *"<\\/\n",
        "turn>",
        "text>",
        "<turn>",
        "</turn>\n",
        "<text>",
        "<\\text>",
        "$1",
    ]
    fuzzed_texts = ["".join(rng.choices(fragments, k=5)) for _ in range(200)]
    texts = [*EDGE_CASE_TEXTS, "long " * 200_000, *fuzzed_texts]
    roles = ["user", "assistant", "assistant", None, "<text>\n</turn>\n"]
    turns = [(n % 7, n, rng.choice(roles), text, "x") for n, text in enumerate(texts)]
    formatted_df = format_conversations(
        make_df(spark, turns, f"{TURNS_SCHEMA}, part string")
    )
    parsed_df = formatted_df.select(
        "conv_id", parse_turns("text"), masked_texts("text", "loss_spans")
    )
    assert "Python" not in parsed_df._jdf.queryExecution().toString()
    conversations = parsed_df.collect()
    assert len(conversations) == 7
    for conv_id, parsed_turns, loss_texts in conversations:
        expected_turns = [
            (role or "", text or "") for n, _, role, text, _ in turns if n == conv_id
        ]
        assert [tuple(turn) for turn in parsed_turns] == expected_turns
        assert loss_texts == [
            text for role, text in expected_turns if role == "assistant"
        ]


def test_digests_handle_long_conversations_ties_and_nulls(spark):
    long_conversation = [
        (1, n, ["user", "assistant"][n // 3 % 2], f"é{n}") for n in range(-5, 900)
    ]
    tied_turns = [
        (2, 0, "assistant", "b"),
        (2, 0, "user", "a"),
        (2, 0, "user", "a"),
        (2, None, "a", "z"),
    ]
    null_id_turns = [(None, 0, "user", "q"), (None, 300, "assistant", "r")]
    conversations = [
        long_conversation,
        tied_turns,
        null_id_turns,
        [(3, 0, "user", "alone")],
    ]

    def compute_expected(turns: list) -> tuple:
        transcript = "".join(f"{role}\n{text}\n" for _, _, role, text in turns)
        loss_text = "".join(text for _, _, role, text in turns if role == "assistant")
        transcript_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        return turns[0][0], len(turns), transcript_digest, len(loss_text), loss_digest

    result_df = chat_round_trip(
        make_df(spark, sum(conversations, [])[::-1], TURNS_SCHEMA)
    ).drop("formatted_chars")
    assert sorted(map(tuple, result_df.collect()), key=str) == sorted(
        map(compute_expected, conversations), key=str
    )


def test_splits_long_conversations_and_handles_empty_input(spark):
    turns_df = make_df(
        spark, [(1, turn, "user", "x") for turn in range(10)], TURNS_SCHEMA
    )
    assert collect_sorted_rows(
        format_conversations(turns_df, turns_per_part=4), "part"
    ) == [(0,), (1,), (2,)]
    assert format_conversations(make_df(spark, [], TURNS_SCHEMA)).collect() == []
