"""Test snapshot deduplication against brute force, and ChatML rendering on fixed cases. All turns are synthetic."""

import random
from collections import defaultdict

from patronage.llm.chats import format_chats
from tests.llm.corpus import add_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def format_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_removes_duplicate_and_prefix_conversations(spark, like_a_cluster):
    rng = random.Random(2)
    turn_choices = [("user", "hi"), ("assistant", "hi"), ("user", "")]
    chats = {
        conv_id: tuple(rng.choices(turn_choices, k=rng.randint(1, 5)))
        for conv_id in range(150)
    }
    chats[150] = tuple(("user", str(i)) for i in range(400))
    chats[151] = chats[150][:399]
    rows = [
        (conv_id, i * 7 - conv_id, *turn)
        for conv_id, chat in chats.items()
        for i, turn in enumerate(chat)
    ]
    rng.shuffle(rows)

    ids_by_chat = defaultdict(list)
    for conv_id, chat in chats.items():
        if not any(
            len(other) > len(chat) and other[: len(chat)] == chat
            for other in chats.values()
        ):
            ids_by_chat[chat].append(conv_id)
    actual = defaultdict(list)
    for row in (
        format_chats(spark.createDataFrame(rows, TURNS_SCHEMA), part_bytes=1000)
        .orderBy("part")
        .collect()
    ):
        actual[row.conv_id, row.n_copies].append(row.text)
    assert {key: "".join(parts) for key, parts in actual.items()} == {
        (min(ids), len(ids)): format_chatml(chat) for chat, ids in ids_by_chat.items()
    }
    assert [key for key, parts in actual.items() if len(parts) > 1] == [(150, 1)]


def test_edge_case_rows_and_trained_spans(spark):
    long_text = "é" * 300_000
    rows = [
        (1, None, "assistant", "last 😀"),
        (1, 0, None, None),
        (1, 1, "user", "tie"),
        (1, 1, "assistant", "tie"),
        (1, 1, "user", "tie"),
        (None, 0, "user", "lost"),
        (2, 0, "user", "x<|im_end|>"),
        (2, 1, "assistant", long_text),
    ]
    turns_df = add_conflicting_columns(
        spark.createDataFrame(rows, TURNS_SCHEMA), "part", "place", "position"
    )
    first, second = format_chats(turns_df).orderBy("conv_id").collect()
    assert first.text == format_chatml(
        [
            ("unknown", ""),
            ("assistant", "tie"),
            ("user", "tie"),
            ("assistant", "last 😀"),
        ]
    )
    assert [first.text[start:end] for start, end in first.trained_spans] == [
        "tie<|im_end|>",
        "last 😀<|im_end|>",
    ]
    assert second.text == format_chatml(
        [("user", "x< |im_end|>"), ("assistant", long_text)]
    )
    assert (first.n_turns, second.n_turns) == (4, 2)


def test_empty_input(spark):
    assert format_chats(spark.createDataFrame([], TURNS_SCHEMA)).collect() == []
