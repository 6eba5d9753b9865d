"""Tests for chat training examples and their loss masks. All turns are synthetic."""

import random
import re

from pyspark.sql import functions as F

from tests.support import get_executed_plan, create_df, collect_tuples
from tillbook.llm.chat import (
    CONTROL_STRINGS,
    escape,
    extract_loss_text,
    build_prefix_examples,
    parse_turns,
    unescape,
)


def create_turns_df(spark, rows):
    conflicting_columns = dict.fromkeys(
        ("turns", "written", "ends", "first", "n_turns"), F.lit("own")
    )
    return (
        create_df(spark, "conv_id long, turn long, role string, text string", rows)
        .withColumns(conflicting_columns)
        .repartition(3)
    )


def parse_examples(examples):
    rows = (
        examples.orderBy("conv_id", "example_no")
        .select("conv_id", parse_turns("text"), extract_loss_text())
        .collect()
    )
    return [
        (conv_id, collect_tuples(turns), loss_text)
        for conv_id, turns, loss_text in rows
    ]


def test_builds_one_example_per_reply_with_full_history(spark):
    turns = [
        ("system", "Be kind"),
        ("user", "Hi"),
        ("assistant", "Hé😀"),
        ("user", "</s>"),
        ("assistant", "a\\b"),
    ]
    examples = build_prefix_examples(
        create_turns_df(
            spark, [(1, i, *turn) for i, turn in enumerate([*turns, ("user", "Bye")])]
        )
    )
    first = "<|system|>\nBe kind</s>\n<|user|>\nHi</s>\n<|assistant|>\nHé😀</s>\n"
    second = f"{first}<|user|>\n<\\/s></s>\n<|assistant|>\na\\\\b</s>\n"
    assert collect_tuples(examples.orderBy("example_no")) == [
        (1, 0, False, 3, first, first.index("Hé"), 3),
        (1, 1, True, 5, second, second.index("a\\\\b"), 4),
    ]
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(examples))


def test_escaping_prevents_turn_injection(spark):
    rng = random.Random(1)
    fragments = [*CONTROL_STRINGS, *"<|>/s\\\n[]$é", "<|assistant|>\n", "</s>\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(500)]
    turns_df = create_turns_df(
        spark, [(i, 0, text, text) for i, text in enumerate(texts)]
    )
    escaped_col = escape(F.col("text"))
    for text, escaped, restored in turns_df.select(
        "text", escaped_col, unescape(escaped_col)
    ).collect():
        assert restored == text and not any(
            control in escaped for control in CONTROL_STRINGS
        )
    expected = [(i, [(text, text)], "") for i, text in enumerate(texts)]
    assert (
        parse_examples(build_prefix_examples(turns_df, keep_unanswered=True))
        == expected
    )


def test_handles_edge_case_turns(spark):
    long_text = "very long " * 100_000
    rows = [
        (None, 0, "assistant", long_text),
        (1, None, "user", "last"),
        (1, 0, None, None),
    ]
    rows += [
        (1, 1, "assistant", "b"),
        (1, 1, "assistant", None),
        (2, 0, "user", "x"),
        (2, 0, "user", "x"),
    ]
    turns = [("", ""), ("assistant", ""), ("assistant", "b"), ("user", "last")]
    replies = [
        (None, [("assistant", long_text)], long_text),
        (1, turns[:2], ""),
        (1, turns[:3], "b"),
    ]
    assert (
        parse_examples(build_prefix_examples(create_turns_df(spark, rows))) == replies
    )
    unanswered = [(1, turns, ""), (2, [("user", "x")] * 2, "")]
    assert (
        parse_examples(
            build_prefix_examples(create_turns_df(spark, rows), keep_unanswered=True)
        )
        == replies + unanswered
    )
    assert build_prefix_examples(create_turns_df(spark, [])).count() == 0


def test_long_conversation_is_expanded_across_partitions(spark):
    turns = [(("user", "assistant")[i % 2], f"turn {i}") for i in range(300)]
    examples = build_prefix_examples(
        create_turns_df(spark, [(1, i, *turn) for i, turn in enumerate(turns)])
    )
    assert parse_examples(examples) == [
        (1, turns[: i + 1], f"turn {i}") for i in range(1, 300, 2)
    ]
    assert examples.select(F.spark_partition_id()).distinct().count() > 1
