"""Tests that formatted conversations round-trip exactly. All turns are synthetic."""

import hashlib
import re
from random import Random

import pytest
from pyspark.sql import functions as F

from oddslens.llm.chat_digests import compute_transcript_digests
from oddslens.llm.chat_format import (
    CONTROL_STRINGS,
    format_conversations,
    extract_masked_texts,
    parse_turns,
)
from oddslens.llm.tables import SCHEMAS
from tests.building import frame
from tests.comparing import get_query_plan
from tests.llm.corpus import with_clashing_columns

TEXT_FRAGMENTS = [
    *CONTROL_STRINGS,
    *"<[\\\\|>/\n$🙂",
    "<|end|>\n",
    "<|start|>",
    "<\\|",
    "s>",
    "INST]",
    "hi",
]


def formatted(spark, rows, **options):
    turns = with_clashing_columns(frame(spark, SCHEMAS["conversations"], rows))
    return format_conversations(turns, **options)


def read_parts(parts):
    text = F.col("formatted")
    turns = parse_turns(text, F.col("open_role"))
    parsed = parts.withColumns(
        {"turns": turns, "loss": extract_masked_texts(text, "loss_spans")}
    )
    return parsed.orderBy("conv_id", F.asc_nulls_last("part")).collect()


def test_merges_consecutive_same_role_turns_into_one_block(spark):
    rows = [(1, 2, "assistant", "é</s>"), (1, 0, "user", "a"), (1, 1, "user", "b")]
    (result,) = formatted(spark, rows).collect()
    assert result.formatted == (
        "<|start|>user<|message|>a<|next|>b<|end|>\n<|start|>assistant<|message|>é<\\/s><|end|>\n"
    )
    assert [
        result.formatted[start:][:length] for start, length in result.loss_spans
    ] == ["é<\\/s>"]


def test_adversarial_texts_and_roles_round_trip_without_marker_injection(spark):
    rng = Random(0)
    roles = ["user", "assistant", "assistant", "", "<|message|>", "tool<"]
    conversations = [
        [
            (rng.choice(roles), "".join(rng.choices(TEXT_FRAGMENTS, k=i % 9)))
            for i in range(n_turns)
        ]
        for n_turns in [*range(1, 13)] * 25
    ]
    rows = [
        (n, i, *turn)
        for n, conversation in enumerate(conversations)
        for i, turn in enumerate(conversation)
    ]
    rng.shuffle(rows)
    for conversation, result in zip(
        conversations, read_parts(formatted(spark, rows)), strict=True
    ):
        assert list(map(tuple, result.turns)) == conversation
        assert result.loss == [
            text for role, text in conversation if role == "assistant"
        ]
        segments = re.split(r"<\|(?:start|message|next|end)\|>", result.formatted)
        assert not any(
            control in text for text in segments for control in CONTROL_STRINGS
        )


def test_handles_nulls_ties_duplicates_and_very_long_text(spark):
    long_text = "<" + "\\" * 1_000_000
    expected = [
        ("", "c"),
        *[("user", text) for text in "aab"],
        ("assistant", ""),
        ("x", long_text),
    ]
    rows = [
        (None, None, "x", long_text),
        (None, 1, "assistant", None),
        (None, 0, None, "c"),
    ]
    rows += [(None, 0, "user", text) for text in "baa"]
    parts = read_parts(formatted(spark, rows))
    assert [(part.conv_id, part.part) for part in parts] == [(None, 0)]
    assert [tuple(turn) for part in parts for turn in part.turns] == expected


def test_splits_long_conversation_into_bounded_parts(spark):
    rows = [(1, i, ("user", "assistant")[i % 3 > 0], str(i)) for i in range(250)]
    parts = read_parts(formatted(spark, rows, turns_per_part=100))
    assert [len(part.turns) for part in parts] == [100, 100, 50]
    assert [tuple(turn) for part in parts for turn in part.turns] == [
        row[2:] for row in rows
    ]


def test_consecutive_same_role_turns_stay_in_one_block_across_parts(spark):
    rows = [(1, 1023, "user", "a"), (1, 1024, "user", "b"), (1, 9000, "user", "c")]
    parts = formatted(spark, [*rows, (1, None, "user", "d")], turns_per_part=1).orderBy(
        "part"
    )
    assert "".join(part.formatted for part in parts.collect()) == (
        "<|start|>user<|message|>a<|next|>b<|next|>c<|next|>d<|end|>\n"
    )


def test_part_size_does_not_affect_text_or_loss_mask(spark):
    rng = Random(0)
    roles = ["assistant", "assistant", None, "<|next|>"]
    rows = [
        (
            conv_id,
            rng.randrange(40),
            rng.choice(roles),
            rng.choice(["", *TEXT_FRAGMENTS]),
        )
        for conv_id in [None, *range(20)] * 25
    ]
    conversations, parts = (
        read_parts(formatted(spark, rows, turns_per_part=n)) for n in (40, 3)
    )
    for conversation in conversations:
        conversation_parts = [
            part for part in parts if part.conv_id == conversation.conv_id
        ]
        assert (
            "".join(part.formatted for part in conversation_parts)
            == conversation.formatted
        )
        assert [
            turn for part in conversation_parts for turn in part.turns
        ] == conversation.turns
        assert [
            text for part in conversation_parts for text in part.loss
        ] == conversation.loss


@pytest.mark.usefixtures("tiny_slices")
def test_many_null_and_tied_turn_indices_yield_bounded_parts_and_one_digest(spark):
    conversation = [
        (("assistant", "user")[i // 25_000 % 2], f"{i // 2:05}") for i in range(100_000)
    ]
    rows = [
        (None, 7 if i < 50_000 else None, *turn) for i, turn in enumerate(conversation)
    ]
    turns = frame(
        spark, SCHEMAS["conversations"], [*rows[::-1], (1, 0, "user", "short")]
    )
    parts = format_conversations(turns).where("conv_id IS NULL")
    n_turns = F.regexp_count("formatted", F.lit(r"<\|(message|next)\|>"))
    assert [n for (n,) in parts.orderBy("part").select(n_turns).collect()] == [
        1024
    ] * 97 + [672]

    result = (
        compute_transcript_digests(turns, turns_per_part=64)
        .where("conv_id IS NULL")
        .first()
    )
    transcript = "".join(f"{role}\n{text}\n" for role, text in conversation)
    assert result.turns_sha256 == hashlib.sha256(transcript.encode()).hexdigest()
    assert (result.n_turns, result.loss_chars) == (100_000, 250_000)


def test_formatting_uses_at_most_one_shuffle_and_no_python_udfs(spark):
    plan = get_query_plan(formatted(spark, [(1, 0, "user", "a")]), "simple")
    assert plan.count("Exchange") <= 1
    assert not re.search("Python|Pandas|Arrow", plan)
    assert formatted(spark, []).isEmpty()
