"""Exact deduplication by deterministic block naming (Karp, Miller and Rosenberg, STOC 1972).

Texts are split into fixed-size blocks, and sorting assigns each distinct block an integer id (its `name`).
Adjacent ids are paired and the pairs are assigned ids in the same way, halving each document until one id
remains. Two documents get the same final id if and only if their texts are equal: hashes are used only
for partitioning, never to test equality. The text is shuffled once, in rows of
bounded size, and only built-in functions are used.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.documents import (
    WHITE_SPACE,
    id_sort_key,
    filter_kept_documents,
    select_keyed_texts,
)
from tillbook.primitives.grouping import lookup_join, union_all
from tillbook.primitives.scratch import materialize, materialize_and_release_shuffle
from tillbook.session import get_shuffle_partitions

BLOCK_BYTES = 1024
SORT_BUCKETS = 2**24
SKEW_MIN_COPIES = 256


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group documents whose texts are identical after removing ASCII whitespace.

    Returns one row per input row: `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` (of the text
    without whitespace) and `text_hash`. Each group keeps the row with the most code points, breaking ties
    by smallest id. Null, empty and blank texts form one group. Rows with the same id and text each
    count towards the group size and get the same `kept` flag. Null ids sort last.
    Text is never truncated, other columns are ignored, and empty input produces an empty result.
    """
    text_ids = materialize(_assign_text_ids(docs, block_bytes))
    sort_key = F.struct(-F.col("n_chars"), id_sort_key("key.doc_id"), "key")
    groups = text_ids.groupBy("level", "name").agg(
        F.count("*").alias("group_size"), F.min(sort_key)["key"].alias("keeper")
    )
    return lookup_join(text_ids, groups, ["level", "name"]).select(
        "key.doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("key") == F.col("keeper")).alias("kept"),
        "text_sha256",
        "key.text_hash",
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the kept row of each `find_exact_duplicates` group, preserving all columns."""
    return filter_kept_documents(docs, find_exact_duplicates(docs, block_bytes))


def remove_white_space(text: Column | str) -> Column:
    for char in WHITE_SPACE:
        text = F.replace(text, F.lit(char))
    return text


def assign_value_ids(df: DataFrame) -> DataFrame:
    """Replace `value` with an integer id, `name`, that two rows share if and only if their values are equal.

    Rows are bucketed by value and sorted within each bucket; the id combines the bucket and the rank.
    Skewed values are salted by `key` and `position` to spread their rows over several buckets, and are then
    mapped to the smallest id assigned to that value.
    """
    passthrough_cols = [column for column in df.columns if column != "value"]
    skewed_values = _find_skewed_values(df)
    df = df.withColumn("value_hash", F.xxhash64("value"))
    if skewed_values:
        salt_counts = df.sparkSession.range(1).select(F.inline(F.array(*skewed_values)))
        df = df.join(F.broadcast(salt_counts), "value_hash", "left")
    else:
        df = df.withColumn("parts", F.lit(None).cast("int"))

    salt = F.pmod(F.xxhash64("key", "position"), "parts")
    bucketed = df.withColumn(
        "bucket", F.pmod(F.xxhash64("value_hash", salt), F.lit(SORT_BUCKETS))
    )
    window = Window.partitionBy("bucket").orderBy("value")
    value_id = F.dense_rank().over(window).cast("long") * SORT_BUCKETS + F.col("bucket")
    is_representative = F.col("parts").isNotNull() & (
        F.rank().over(window) == F.row_number().over(window)
    )
    with_ids = materialize_and_release_shuffle(
        bucketed.select(
            *passthrough_cols,
            value_id.alias("name"),
            F.when(is_representative, F.col("value")).alias("value"),
        )
    )
    if not skewed_values:
        return with_ids.drop("value")

    min_id = F.min("name").over(Window.partitionBy("value"))
    canonical_ids = with_ids.filter(F.col("value").isNotNull()).select(
        "name", min_id.alias("agreed")
    )
    return with_ids.join(F.broadcast(canonical_ids), "name", "left").select(
        *passthrough_cols, F.coalesce("agreed", "name").alias("name")
    )


def _find_skewed_values(df: DataFrame) -> list[Column]:
    """Return the `value_hash` and salt count (`parts`) of each value too frequent to sort in a single task.

    With P partitions, only the P most frequent values can fill more than one partition. The list has at most
    P entries and 2P salts, which bounds both broadcasts in `assign_value_ids`.
    """
    n_partitions = get_shuffle_partitions(df.sparkSession)
    counts = (
        df.groupBy(F.xxhash64("value")).count().filter(F.col("count") > SKEW_MIN_COPIES)
    )
    most_frequent = counts.orderBy(F.desc("count")).take(n_partitions)
    rows_per_salt = max(
        SKEW_MIN_COPIES, sum(count for _, count in most_frequent) / n_partitions
    )
    return [
        F.expr(
            f"struct({value_hash}L AS value_hash, {math.ceil(count / rows_per_salt)} AS parts)"
        )
        for value_hash, count in most_frequent
        if count > rows_per_salt
    ]


def _assign_text_ids(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Identify each input row's text by its final id (`name`) and the `level` at which only that id remained."""
    levels = [assign_value_ids(_blocks(docs, block_bytes))]
    first_blocks = levels[0].filter(F.col("position") == 0)
    max_blocks = first_blocks.agg(F.max("width")).first()[0] or 1
    for _ in range((max_blocks - 1).bit_length()):
        levels.append(
            assign_value_ids(_pair_adjacent_ids(levels[-1].filter(F.col("width") > 1)))
        )

    final_ids = [
        ids.filter(F.col("width") == 1).withColumn("level", F.lit(level))
        for level, ids in enumerate(levels)
    ]
    columns = "key", "n_chars", "text_sha256", "level", "name"
    if len(levels) == 1:
        return final_ids[0].select(*columns)
    multi_block = lookup_join(
        first_blocks.filter(F.col("width") > 1).drop("name"),
        union_all(final_ids[1:]),
        ["key"],
    )
    return final_ids[0].select(*columns).union(multi_block.select(*columns))


def _blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Split each text into `width` blocks (at least one). The first block holds the document's metadata."""
    if block_bytes < 1:
        raise ValueError("a block needs at least one byte")
    body, position = F.col("body"), F.col("position")
    texts = select_keyed_texts(docs).select(
        "key",
        F.length("text").alias("n_chars"),
        remove_white_space("text").cast("binary").alias("body"),
    )
    n_blocks = F.greatest(F.ceil(F.length(body) / block_bytes).cast("int"), F.lit(1))
    return texts.withColumn(
        "position", F.explode(F.sequence(F.lit(0), n_blocks - 1))
    ).select(
        "key",
        position,
        n_blocks.alias("width"),
        F.substring(body, position * block_bytes + 1, F.lit(block_bytes)).alias(
            "value"
        ),
        F.when(position == 0, F.col("n_chars")).alias("n_chars"),
        F.when(position == 0, F.sha2(body, 256)).alias("text_sha256"),
    )


def _pair_adjacent_ids(ids: DataFrame) -> DataFrame:
    """Group adjacent ids into pairs. A trailing unpaired id is padded with -1, which is never a valid id."""
    left, right = (
        F.max(F.when(F.col("side") == side, F.col("name")).otherwise(-1))
        for side in (0, 1)
    )
    reindexed = ids.withColumns(
        {
            "side": F.col("position") % 2,
            "position": F.expr("position div 2"),
            "width": F.expr("(width + 1) div 2"),
        }
    )
    pair = F.struct(left.alias("left"), right.alias("right"))
    return reindexed.groupBy("key", "position", "width").agg(pair.alias("value"))
