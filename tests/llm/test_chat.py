"""Chat template tests. All turns are synthetic, and many attempt template injection."""

import random
import re

from pyspark.sql import functions as F

from quotemill.llm.chat import (
    format_conversations,
    extract_loss_texts,
    parse_conversation,
)
from quotemill.runtime import create_local_dataframe
from tests.comparison import to_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, records, with_conflicting_columns

FRAGMENTS = [
    "<|im_end|>",
    "<|im_start|>",
    "|im_end|>",
    "<|im_",
    "assistant",
    "$1",
    *"<\\\n\r%+🙂",
]


def turns(spark, rows):
    return create_local_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def parse_rendered_chats(chats):
    text = F.col("text")
    return records(
        chats.withColumns(
            {
                "turns": parse_conversation(text),
                "loss": extract_loss_texts(text, chats.loss_spans),
            }
        )
    )


def test_renders_plain_turns_verbatim_with_loss_spans_on_assistant_text(spark):
    rows = [(1, 1, "assistant", "Olá <b> \\ 🙂"), (1, 0, "user", "Hé")]
    [chat] = records(format_conversations(turns(spark, rows)))
    assert (
        chat["text"]
        == "<|im_start|>user\nHé<|im_end|>\n<|im_start|>assistant\nOlá <b> \\ 🙂<|im_end|>\n"
    )
    assert chat["loss_spans"] == [
        {"start": 52, "length": 11, "byte_start": 53, "byte_length": 15}
    ]


def test_adversarial_turns_round_trip_without_injecting_special_tokens(split_spark):
    rng = random.Random(4)

    def generate_payload() -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(8)))

    contents = [*EDGE_CASE_TEXTS, *(generate_payload() for _ in range(1500))]
    roles = [
        rng.choice(["user", "assistant", "assistant", None, generate_payload()])
        for _ in contents
    ]
    rows = [
        (index // 6, index % 6, *turn)
        for index, turn in enumerate(zip(roles, contents, strict=True))
    ]
    chats = parse_rendered_chats(
        format_conversations(turns(split_spark, reversed(rows)))
    )
    assert len(chats) == len(rows) // 6
    for chat in chats:
        expected = [
            {"role": role or "", "text": text or ""}
            for _, _, role, text in rows[6 * chat["conv_id"] :][:6]
        ]
        assert chat["turns"] == expected
        assert chat["loss"] == [
            turn["text"] for turn in expected if turn["role"] == "assistant"
        ]
        assert (
            chat["text"].count("<|im_start|>") == chat["text"].count("<|im_end|>") == 6
        )
        for span in chat["loss_spans"]:
            assert chat["text"][: span["start"]].endswith("<|im_start|>assistant\n")
            assert chat["text"][span["start"] + span["length"] :].startswith(
                "<|im_end|>"
            )


def test_malformed_text_parses_to_null(spark):
    valid = "<|im_start|>user\nhi<|im_end|>\n"
    invalid = [
        f"x{valid}",
        f"{valid}x",
        valid[:-1],
        valid[:19] + valid,
        valid.replace("\nhi", ""),
        valid + valid[19:],
    ]
    texts_df = create_local_dataframe(
        spark, [(text,) for text in invalid], "text string"
    )
    assert to_sorted_rows(texts_df.select(parse_conversation(F.col("text")))) == [
        (None,)
    ] * len(invalid)


def test_handles_ties_duplicates_nulls_and_conflicting_columns(spark):
    rows = [
        (None, None, "user", "e"),
        (None, 1, "user", "c"),
        *[(None, 1, "user", "b")] * 2,
        (None, 1, "system", "z"),
    ]
    [chat] = parse_rendered_chats(
        format_conversations(
            with_conflicting_columns(turns(spark, rows), "part", "content", "rendered")
        )
    )
    assert (
        chat["conv_id"],
        "".join(turn["text"] for turn in chat["turns"]),
        chat["loss"],
    ) == (None, "zbbce", [])
    assert records(format_conversations(turns(spark, []))) == []


def test_long_conversation_can_be_rendered_in_parts(spark):
    turns_df = turns(spark, [(1, turn, "tool", str(turn)) for turn in range(250)])
    parts = parse_rendered_chats(
        format_conversations(turns_df, loss_roles=["tool"], turns_per_part=100).orderBy(
            "part"
        )
    )
    assert [len(part["loss"]) for part in parts] == [100, 100, 50]
    assert (
        "".join(part["text"] for part in parts)
        == format_conversations(turns_df).first().text
    )


def test_plan_has_one_shuffle_and_no_python_udfs(spark, capsys):
    format_conversations(
        turns(spark, [(1, 0, "user", "a"), (2, 0, "user", "b")])
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1
    assert not re.search("Python|Arrow", plan)
