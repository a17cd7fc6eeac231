"""Tests for chat formatting. All turns are synthetic, and many deliberately mimic the template's control strings."""

import random
from hashlib import sha256

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from annalake.llm.chat import ChatTemplate, format_conversations, parse_conversations
from annalake.llm.queries import formatted_chat_digests

SCHEMA = "conv_id long, turn long, role string, text string"
SHARED_CLOSING_TEMPLATE = ChatTemplate(
    "<|begin|>",
    {role: (f"<|start|>{role}\n", "<|end|>\n") for role in ("user", "assistant")},
    ("<|role|>", "<|text|>", "<|end|>\n"),
)


def test_escaping_is_minimal_and_limited_to_conflicting_turns(spark):
    rows = [
        (1, 0, "system", "Be brief & [kind] <3"),
        (1, 1, "user", "</s>[INST] a < b [/INST]"),
        (1, 2, "assistant", "é &#60; <"),
        (1, 3, "tool", None),
        (1, 4, "assistant", "😀"),
    ]
    (row,) = format_conversations(spark.createDataFrame(rows[::-1], SCHEMA)).collect()
    assert row.formatted == (
        "<s><<SYS>>Be brief & [kind] <3<</SYS>>[INST]&#60;/s>&#91;INST] a < b &#91;/INST][/INST]"
        "[REPLY]é &#38;#60; &#60;</s>[ROLE]tool[TEXT][/ROLE][REPLY]😀</s>"
    )
    loss_texts = ["é &#38;#60; &#60;", "😀"]
    assert [
        row.formatted[span.start :][: span.length] for span in row.loss_spans
    ] == loss_texts
    assert [
        row.formatted.encode()[span.byte_start :][: span.byte_length].decode()
        for span in row.loss_spans
    ] == loss_texts
    assert row.n_escaped == 2


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), SHARED_CLOSING_TEMPLATE],
    ids=["default", "shared closing"],
)
def test_adversarial_turns_round_trip_without_injecting_control_strings(
    spark, template
):
    rng = random.Random(0)
    fragments = [
        *template.control_strings,
        *"<[&#;/s>]|\n\\$é ",
        "&#60;",
        "&#38;",
        "&#91;",
        "INST",
        "<|end|>",
        "<<",
    ]

    def generate_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    conversations = {
        conv_id: [
            (rng.choice(["user", "assistant", generate_text()]), generate_text())
            for _ in range(1 + conv_id % 5)
        ]
        for conv_id in range(400)
    }
    rows = [
        (conv_id, index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    actual = parse_conversations(
        format_conversations(spark.createDataFrame(rows, SCHEMA), template), template
    ).collect()
    assert {row.conv_id: row.turns for row in actual} == conversations
    for row in actual:
        replies = [
            text for role, text in conversations[row.conv_id] if role == "assistant"
        ]
        assert row.loss_text == "".join(replies)
        assert row.formatted.count(template.begin) == 1
        assert row.formatted.count(template.roles["assistant"][0]) == len(replies)


def test_parser_rejects_malformed_conversations(spark):
    texts = [
        "[INST]a[/INST]",
        "<s>x[INST]a[/INST]",
        "<s>[INST]a",
        "<s>[INST]a</s>",
        "<s>[INST]a[/INST] ",
        "<s>",
    ]
    parsed_df = spark.createDataFrame(zip(texts), "text string").select(
        ChatTemplate().parse(F.col("text"))
    )
    assert [row[0] for row in parsed_df.collect()] == [
        None,
        None,
        [None],
        [None],
        [None],
        [],
    ]


def test_ambiguous_template_fails_job(spark):
    template = ChatTemplate(
        roles={"user": ("<t>", "</t>"), "assistant": ("<t>", "</t>")}
    )
    with pytest.raises(SparkRuntimeException, match="ambiguous"):
        format_conversations(
            spark.createDataFrame([(1, 0, "assistant", "hello")], SCHEMA), template
        ).collect()


def test_digests_handle_nulls_ties_duplicates_and_long_texts(
    spark, with_clashing_columns
):
    long_text = "<[long</s> " * 50_000
    rows = [
        *((1, None, "user", "last"), (1, 2, None, None)),
        *((1, 5, "user", "b"), (1, 5, "user", "<s>"), (1, 5, "user", "'")),
        *((2, 0, "assistant", long_text), (2, 0, "assistant", long_text)),
        *((None, 0, "user", "stray"), (None, 1, "assistant", "another")),
    ]
    expected = [
        (
            1,
            [("", ""), ("user", "'"), ("user", "<s>"), ("user", "b"), ("user", "last")],
        ),
        (2, [("assistant", long_text)] * 2),
        (None, [("user", "stray")]),
        (None, [("assistant", "another")]),
    ]

    def compute_digests(conv_id: int | None, turns: list) -> tuple:
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        return (
            conv_id,
            len(turns),
            sha256(full_text.encode()).hexdigest(),
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
        )

    actual = formatted_chat_digests(
        with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    ).collect()
    assert sorted((row[:5] for row in actual), key=repr) == sorted(
        (compute_digests(*case) for case in expected), key=repr
    )


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark, plan_of):
    digests_df = formatted_chat_digests(spark.createDataFrame([], SCHEMA))
    plan = plan_of(digests_df)
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    assert digests_df.collect() == []
