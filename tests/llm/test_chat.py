"""Tests for building and parsing chat training examples. All conversations are synthetic."""

import random
import re
from itertools import groupby

from pyspark.sql import functions as F

from riverloom.llm import chat, jobs
from tests.llm.support import (
    collect_rows_by_key,
    read_sample_rows,
    with_clashing_columns,
)


def create_conversations_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    )


def test_emits_one_example_per_reply_with_all_preceding_turns(spark):
    turns = [
        ("system", "s"),
        ("user", "q1"),
        ("assistant", "a😀"),
        ("user", "q2"),
        ("assistant", "a2"),
        ("user", "q3"),
    ]
    conversations_df = create_conversations_df(
        spark,
        [(1, n, *turn) for n, turn in enumerate(turns)][::-1] + [(2, 0, "user", "x")],
    )
    first, second = sorted(chat.expand_prefix_targets(conversations_df).collect())
    assert (
        first.text
        == "### System: s</turn>\n### User: q1</turn>\n### Assistant: a😀</turn>\n"
    )
    assert second.text == first.text + "### User: q2</turn>\n### Assistant: a2</turn>\n"
    assert [row.text[row.loss_start : row.loss_end] for row in (first, second)] == [
        "a😀",
        "a2",
    ]
    assert [(row.example, row.n_turns) for row in (first, second)] == [(0, 3), (1, 5)]


def test_turn_delimiters_in_content_are_escaped_and_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        "\\",
        "#",
        "###",
        "### Assistant: ",
        "</turn>",
        "</turn>\n",
        "<\\/turn>",
        "\n",
        ": ",
        "$1",
        "x",
        "😀",
        " ",
    ]
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        "Assistant",
        "@",
        "a: b:",
        "</turn>\n",
        "",
        "\\",
    ]
    conversations = {
        conv_id: [
            (rng.choice(roles), "".join(rng.choices(fragments, k=n % 7)))
            for n in range(conv_id % 20 + 1)
        ]
        for conv_id in range(120)
    }
    rows = [
        (conv_id, index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    examples_df = chat.expand_prefix_targets(
        create_conversations_df(spark, rows), keep_unanswered=True, block_examples=2
    )
    for row in examples_df.select(
        "*", chat.parse_turns(F.col("text")).alias("turns")
    ).collect():
        assert row.text.count("###") == row.text.count("</turn>") == row.n_turns
        assert list(map(tuple, row.turns)) == conversations[row.conv_id][: row.n_turns]
    actual = {
        row.conv_id: (list(map(tuple, row.turns)), row.trained)
        for row in chat.parse_examples(examples_df).collect()
    }
    replies = {
        key: "".join(text for role, text in turns if role == "assistant")
        for key, turns in conversations.items()
    }
    assert actual == {
        conv_id: (turns, replies[conv_id]) for conv_id, turns in conversations.items()
    }


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "é#\\" * 200_000
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, "user", None),
        (1, 0, None, "tie"),
        (None, 0, "assistant", "lost"),
    ]
    rows += [(1, 1, "assistant", "twice")] * 2 + [(2, 0, "assistant", long_text)]
    actual = collect_rows_by_key(
        chat.parse_examples(
            chat.expand_prefix_targets(create_conversations_df(spark, rows))
        ),
        "conv_id",
    )
    expected = [
        ("", "tie"),
        ("user", ""),
        ("assistant", "twice"),
        ("assistant", "twice"),
        ("assistant", "last"),
    ]
    assert [(turn["role"], turn["text"]) for turn in actual[1]["turns"]] == expected
    assert {conv_id: row["trained"] for conv_id, row in actual.items()} == {
        1: "twicetwicelast",
        2: long_text,
    }
    assert (
        chat.parse_examples(
            chat.expand_prefix_targets(create_conversations_df(spark, []))
        ).count()
        == 0
    )


def test_long_conversation_is_expanded_across_partitions(spark, many_partitions):
    turns_df = spark.range(600).selectExpr(
        "1 AS conv_id", "id AS turn", "'assistant' AS role", "'a' AS text"
    )
    partition_counts = (
        chat.expand_prefix_targets(turns_df)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(row["count"] for row in partition_counts) == 600
        and len(partition_counts) > 4
    )


def test_job_emits_one_example_per_reply_without_python_udfs(
    spark, sample, assert_native
):
    examples_df = jobs.chat_examples(spark, sample)
    assert_native(chat.parse_examples(examples_df))
    assert examples_df.count() == sum(
        row["role"] == "assistant" for row in read_sample_rows(sample, "conversations")
    )


def test_job_matches_turn_by_turn_reference(spark, sample):
    def escape_text(text):
        return re.sub(
            "#(?=##)",
            r"#\\",
            (text or "").replace("\\", "\\\\").replace("</turn>", "<\\/turn>"),
        )

    turns = sorted(
        read_sample_rows(sample, "conversations"),
        key=lambda row: (row["conv_id"], row["turn"]),
    )
    expected = []
    for conv_id, conversation in groupby(turns, lambda row: row["conv_id"]):
        text = ""
        for row in conversation:
            start = len(text := f"{text}### {row['role'].title()}: ")
            end = len(text := text + escape_text(row["text"]))
            text += "</turn>\n"
            expected += [(conv_id, text, start, end)] * (row["role"] == "assistant")
    examples_df = jobs.chat_examples(spark, sample).select(
        "conv_id", "text", "loss_start", "loss_end"
    )
    assert sorted(examples_df.collect()) == expected
