"""Test chat formatting against a brute-force comparison of all conversations. All turns are synthetic."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest

from feedlake.llm.chat import ChatTemplate, format_chats
from tests.llm.corpus import make_df, sorted_rows

TURNS = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
PLAIN_TEMPLATE = ChatTemplate("[", "]", ".", trained_role="bot")


@pytest.mark.parametrize("turns_per_part", [1024, 3])
def test_drops_duplicate_and_prefix_conversations(spark, turns_per_part):
    rng = random.Random(3)
    messages = [("user", "hi"), ("bot", "hi"), ("bot", "é🌶"), ("use", "rhi")]
    chats = {
        conv_id: rng.choices(messages, k=rng.randint(1, 6)) for conv_id in range(400)
    }
    rows = [
        (conv_id, turn_number, *turn)
        for conv_id, turns in chats.items()
        for turn_number, turn in zip(
            sorted(rng.sample(range(-2, 12), len(turns))), turns, strict=True
        )
    ]
    expected = {}
    for conv_id, turns in chats.items():
        duplicate_ids = [other_id for other_id in chats if chats[other_id] == turns]
        if conv_id == duplicate_ids[0] and not any(
            chat[: len(turns)] == turns != chat for chat in chats.values()
        ):
            text = "".join(f"[{role}]{content}." for role, content in turns)
            expected[conv_id, len(duplicate_ids)] = [
                text,
                [f"{content}." for role, content in turns if role == "bot"],
            ]

    actual = defaultdict(lambda: ["", []])
    turns_df = make_df(spark, rng.sample(rows, len(rows)), TURNS)
    for conv_id, _, num_copies, _, text, spans in sorted_rows(
        format_chats(turns_df, PLAIN_TEMPLATE, turns_per_part)
    ):
        actual[conv_id, num_copies][0] += text
        actual[conv_id, num_copies][1] += [text[start:stop] for start, stop in spans]
    assert actual == expected


@pytest.mark.usefixtures("as_if_large")
def test_large_conversation_is_hashed_in_chunks_and_rendered_in_bounded_parts(spark):
    texts = [f"{i:04d}" for i in range(2500)]
    rows = [(1, 10**12 * i, "bot", text) for i, text in enumerate(texts[:2000])]
    rows += [(2, None, "bot", text) for text in texts] + [
        (3, 10**12 * i, "user", "hi") for i in range(2)
    ]
    result = sorted_rows(format_chats(make_df(spark, rows, TURNS), PLAIN_TEMPLATE))
    assert [row[:4] for row in result] == [
        (2, 0, 1, 1024),
        (2, 1, 1, 1024),
        (2, 2, 1, 452),
        (3, 0, 1, 2),
    ]
    assert "".join(row[4] for row in result[:3]) == "".join(
        f"[bot]{text}." for text in texts
    )


def test_handles_nulls_duplicate_turns_and_long_texts(spark):
    long_text = "w" * 500_000
    rows = [
        (1, 1, "bot", "b"),
        (1, 1, "bot", "b"),
        (1, 1, "bot", "a"),
        (1, None, None, None),
    ]
    rows += [
        (None, 0, "user", "lost"),
        (2, 0, "user", long_text + "x"),
        (3, 0, "user", long_text + "y"),
    ]
    assert sorted_rows(format_chats(make_df(spark, rows, TURNS), PLAIN_TEMPLATE)) == [
        (1, 0, 1, 3, "[].[bot]a.[bot]b.", [(8, 10), (15, 17)]),
        (2, 0, 1, 1, f"[user]{long_text}x.", []),
        (3, 0, 1, 1, f"[user]{long_text}y.", []),
    ]


def test_default_template_and_empty_input(spark):
    assert (
        format_chats(make_df(spark, [(1, 0, "user", "hi")], TURNS)).first().text
        == "<|im_start|>user\nhi<|im_end|>\n"
    )
    assert format_chats(make_df(spark, [], TURNS)).collect() == []
