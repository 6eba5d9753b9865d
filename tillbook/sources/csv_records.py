"""Read CSV files as line-numbered records, keeping large files splittable across tasks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.csv_fields import continues_quoted_field, ends_inside_quotes
from tillbook.primitives.grouping import lookup_join
from tillbook.primitives.ordered import (
    Ordering,
    RunningAggregate,
    running_max,
    running_sum,
)
from tillbook.primitives.scratch import materialize


def read_csv_records(
    spark: SparkSession, path: str, *, multi_line: bool = False
) -> DataFrame:
    """Read the records of a file or directory with the `CSV_RECORDS` schema.

    By default each line is one record, so an unmatched quote cannot corrupt subsequent records. With
    `multi_line`, a field that starts with a quote may contain any number of line breaks.
    """
    if not multi_line:
        return add_line_numbers(with_file_metadata(spark.read.text(path)))
    records_df = _join_continued_lines(
        add_line_numbers(with_file_metadata(spark.read.text(path, lineSep="\n")))
    )
    return records_df.withColumn(
        "record_text", F.regexp_replace("record_text", r"\r\z", "")
    )


def has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    return (
        not spark.read.text(path).filter(ends_inside_quotes(F.col("value"))).isEmpty()
    )


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Return each line of a batch or streaming text source with its file path and file split start offset."""
    return text_df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("record_text"),
    )


def add_line_numbers(df: DataFrame) -> DataFrame:
    """Add per-file line numbers to the output of `with_file_metadata` without sorting the lines.

    One task reads each split sequentially, so its lines get consecutive IDs. A line's number is its
    position in the split plus the line count of the file's preceding splits.
    """
    lines_df = materialize(df.withColumn("record_id", F.monotonically_increasing_id()))
    split_stats_df = lines_df.groupBy("file_name", "split").agg(
        F.count("*").alias("lines"), F.max("record_id").alias("last_id")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_name").orderBy("split"))
    offsets_df = split_stats_df.withColumn("shift", last_line_no - F.col("last_id"))
    line_no = (F.col("record_id") + F.col("shift")).cast("int").alias("line_no")
    joined_df = lookup_join(lines_df, materialize(offsets_df), ["file_name", "split"])
    return joined_df.select("record_id", "file_name", line_no, "record_text")


def _join_continued_lines(lines_df: DataFrame) -> DataFrame:
    """Concatenate the lines of each multiline record, keeping its first line number."""
    if lines_df.filter(ends_inside_quotes(F.col("record_text"))).isEmpty():
        return lines_df
    multiline_df = materialize(_find_multiline_record_lines(lines_df))
    join_keys = ["file_name", "line_no"]
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "record_text")))[
        "record_text"
    ]
    merged_df = (
        lookup_join(lines_df, multiline_df, join_keys)
        .groupBy("file_name", "start")
        .agg(
            F.min("record_id").alias("record_id"),
            F.array_join(sorted_lines, "\n").alias("record_text"),
        )
    )
    return lookup_join(lines_df, multiline_df, join_keys, "left_anti").unionByName(
        merged_df.withColumnRenamed("start", "line_no")
    )


def _find_multiline_record_lines(lines_df: DataFrame) -> DataFrame:
    """Map each line of a multiline record to the record's first line number, `start`.

    Each line is parsed twice: as the start of a record and as the continuation of a quoted field. If both
    parses end in the same quote state, the line resets the state regardless of earlier lines. Otherwise it
    preserves or toggles the state. Whether a line starts inside quotes therefore follows from the last reset
    and the number of toggles since, both computed with running aggregates. Lines without a quote cannot
    change the state and are excluded from this calculation.

    If a quoted field is unterminated, or its closing quote is not at a field boundary, its lines stay separate.
    """
    text, opens_quote, is_valid_continuation, stays_quoted = map(
        F.col, ("record_text", "opens", "continues", "stays")
    )
    quote_states_df = (
        lines_df.filter(text.contains('"'))
        .withColumns(
            {
                "opens": ends_inside_quotes(text),
                "continues": continues_quoted_field(text),
            }
        )
        .withColumn(
            "stays",
            F.when(
                is_valid_continuation, ends_inside_quotes(F.concat(F.lit('"'), text))
            ).otherwise(opens_quote),
        )
        .select(
            "file_name", "line_no", opens_quote, is_valid_continuation, stays_quoted
        )
    )
    line_ordering = Ordering(["file_name"], ["line_no"])

    def add_preceding_aggregates(
        partitioned_df: DataFrame, **aggregates: RunningAggregate
    ) -> DataFrame:
        return materialize(
            line_ordering.accumulate(partitioned_df, inclusive=False, **aggregates)
        )

    toggle_counts_df = add_preceding_aggregates(
        line_ordering.split(quote_states_df),
        flips=running_sum((opens_quote & ~stays_quoted).cast("int")),
    )
    state_reset = F.when(
        opens_quote == stays_quoted,
        F.struct("line_no", (opens_quote.cast("int") + F.col("flips")).alias("state")),
    )
    last_reset_df = add_preceding_aggregates(
        toggle_counts_df, settled=running_max(state_reset)
    )
    continues_record = (
        (F.zeroifnull("settled.state") + F.col("flips")) % 2 == 1
    ) & is_valid_continuation
    record_starts_df = add_preceding_aggregates(
        last_reset_df,
        start=running_max(F.when(opens_quote & ~continues_record, F.col("line_no"))),
    )
    last_lines_df = record_starts_df.filter(continues_record & ~stays_quoted)
    return last_lines_df.select(
        "file_name", "start", F.explode(F.sequence("start", "line_no")).alias("line_no")
    )
