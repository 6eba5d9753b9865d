"""Skew-resistant aggregations and joins, for data dominated by a single key or row."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.rows import named
from tillbook.session import get_shuffle_partitions

COPIES_PER_CHUNK = 10_000


def count_copies(df: DataFrame) -> DataFrame:
    """Deduplicate rows, treating nulls as equal, and count the occurrences of each in `copies`."""
    return df.groupBy(*map(named, df.columns)).agg(F.count("*").alias("copies"))


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to a lookup table that has few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small, and otherwise splits
    skewed partitions across tasks. It skips the split when an aggregate just before or after the join
    shares the join's partitioning. Wrapping the join keys in a no-op expression prevents that sharing.
    """
    wrapped_keys = {key: F.greatest(key, key) for key in on}
    return df.join(lookup_df.withColumns(wrapped_keys), list(on), how).withColumns(
        wrapped_keys
    )


def repartition_for_explode(
    df: DataFrame, *keys: Column | str, at_least: int = 1
) -> DataFrame:
    """Repartition before an explode, to the larger of the session's shuffle partition count and `at_least`.

    The partition count is explicit, because AQE would otherwise coalesce partitions based on their
    size before the explode.
    """
    return df.repartition(max(at_least, get_shuffle_partitions(df.sparkSession)), *keys)


def expand_copies(counts: DataFrame, chunk: int = COPIES_PER_CHUNK) -> DataFrame:
    """Invert `count_copies`: repeat each row `copies` times, numbering them in `copy_no` from 1.

    Large counts are split into chunks that are expanded in parallel.
    """
    start, copies = F.col("_start"), F.col("copies")
    chunks = counts.filter(copies > 0).withColumn(
        "_start", F.explode(F.sequence(F.lit(1), copies, F.lit(chunk)))
    )
    copy_numbers = F.sequence(start, F.least(start + (chunk - 1), copies))
    return (
        repartition_for_explode(chunks, *chunks.columns)
        .withColumn("copy_no", F.explode(copy_numbers))
        .drop("_start", "copies")
    )


def most_frequent(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the most frequent non-null value per key: the smallest on a tie, or null if there is none.

    Values are counted first, so unlike with the built-in `mode`, no task holds all values of a key.
    """
    counts = df.groupBy(*keys, column).agg(F.count(column).alias("_rows"))
    mode = F.min(F.struct(-F.col("_rows"), column))
    return counts.groupBy(*keys).agg(mode[column].alias(column))


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with their 1-based rank in `place`.

    Spark also applies the limit within each task before the shuffle, so the task that ranks a large
    group receives at most `n` rows from each map task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= n)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
