"""Chat formatting by prefix-target expansion.

Each assistant turn becomes a separate example. All preceding turns form its context, and the loss mask
covers only that reply, so each reply is trained on exactly once and with exactly its original context.
Only built-in functions are used.

A turn is formatted as ``<|role|>``, a line feed, its text, ``</s>`` and a line feed. To prevent text from
injecting a turn, a backslash is inserted after the first character of every control string, and existing
backslashes are doubled. `unescape` and `parse_turns` reverse this.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.documents import text_or_empty
from tillbook.primitives.grouping import repartition_for_explode

ROLE_START = "<|"
ROLE_END = "|>\n"
TURN_END = "</s>\n"
# The template's delimiters, plus strings that common tokenizers map to control tokens.
CONTROL_STRINGS = (
    "<|",
    "|>",
    "</s>",
    "<s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
)
EXAMPLES_PER_TASK = 32


def build_prefix_examples(
    turns: DataFrame, target_role: str = "assistant", *, keep_unanswered: bool = False
) -> DataFrame:
    """Build one training example per reply from rows of `conv_id`, `turn`, `role` and `text`.

    Returns `conv_id`, `example_no` (zero-based), `is_last`, `n_turns`, the formatted `text`, and the loss mask as
    `loss_start` (zero-based) and `loss_length`, in code points. With `keep_unanswered`, a conversation that
    does not end with a reply produces one extra example, with all its turns and an empty mask.

    Turns are ordered by `turn`, nulls last, then by role and text. A null role or text is treated as empty,
    duplicate rows are separate turns, and rows with a null `conv_id` form one conversation. A conversation must
    fit in one row, since its last example contains all of it. Examples from long conversations are split across
    tasks. Text is never truncated, other columns are ignored, and empty input produces an empty result.
    """
    role = text_or_empty("role")
    turn_struct = F.struct(
        F.col("turn").isNull(),
        "turn",
        role.alias("role"),
        text_or_empty().alias("text"),
    )
    grouped = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(turn_struct)).alias("turns")
    )

    def get_example_end(turn: Column, index: Column) -> Column:
        is_end = (turn["role"] == target_role) | (
            F.lit(keep_unanswered) & (index == F.size("turns") - 1)
        )
        return F.when(
            is_end,
            F.struct(
                (index + 1).alias("n_turns"),
                (turn["role"] == target_role).alias("trained"),
            ),
        )

    conversations = grouped.select(
        "conv_id",
        F.transform("turns", _format_turn).alias("written"),
        F.array_compact(F.transform("turns", get_example_end)).alias("ends"),
    )
    n_examples = F.size("ends")
    offset = F.col("first")
    offsets = F.explode(F.sequence(F.lit(0), n_examples - 1, F.lit(EXAMPLES_PER_TASK)))
    long_conv_chunks = repartition_for_explode(
        conversations.filter(n_examples > EXAMPLES_PER_TASK).withColumn(
            "first", offsets
        ),
        "conv_id",
        "first",
    )
    chunks = (
        conversations.filter(n_examples <= EXAMPLES_PER_TASK)
        .withColumn("first", F.lit(0))
        .union(long_conv_chunks)
    )
    examples = chunks.select(
        "*",
        F.posexplode(F.slice("ends", offset + 1, EXAMPLES_PER_TASK)).alias(
            "place", "end"
        ),
    )

    n_turns = F.col("end.n_turns")
    template_length = F.length(
        _format_turn(
            F.struct(F.lit(target_role).alias("role"), F.lit("").alias("text"))
        )
    )
    reply_length = F.when(
        F.col("end.trained"),
        F.length(F.element_at("written", n_turns)) - template_length,
    ).otherwise(0)
    formatted = examples.select(
        "conv_id",
        (offset + F.col("place")).alias("example_no"),
        (offset + F.col("place") == n_examples - 1).alias("is_last"),
        n_turns,
        F.array_join(F.slice("written", 1, n_turns), "").alias("text"),
        reply_length.alias("loss_length"),
    )
    loss_start = F.length("text") - len(TURN_END) - F.col("loss_length")
    return formatted.select(
        *formatted.columns[:-1], loss_start.alias("loss_start"), "loss_length"
    )


def escape(text: Column) -> Column:
    control_patterns = [
        f"{re.escape(control[0])}(?={re.escape(control[1:])})"
        for control in CONTROL_STRINGS
    ]
    first_characters = re.escape(
        "".join(sorted({control[0] for control in CONTROL_STRINGS}))
    )
    return F.regexp_replace(
        text, rf"(?=[\\{first_characters}])(?:\\|{'|'.join(control_patterns)})", r"$0\\"
    )


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def extract_loss_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape(F.substring("text", F.col("loss_start") + 1, F.col("loss_length")))


def parse_turns(text: Column | str) -> Column:
    """Parse a formatted example into the original `role` and `text` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role, content = (
            F.split_part(turn, F.lit(ROLE_END), F.lit(part)) for part in (1, 2)
        )
        role = F.substr(role, F.lit(len(ROLE_START) + 1))
        return F.struct(unescape(role).alias("role"), unescape(content).alias("text"))

    return F.transform(
        F.filter(F.split(text, re.escape(TURN_END)), lambda turn: turn != ""),
        parse_turn,
    )


def _format_turn(turn: Column) -> Column:
    return F.concat(
        F.lit(ROLE_START),
        escape(turn["role"]),
        F.lit(ROLE_END),
        escape(turn["text"]),
        F.lit(TURN_END),
    )
