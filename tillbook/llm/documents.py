"""Helpers for building document keys and filtering document tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.primitives.grouping import top_per_group
from tillbook.primitives.scratch import materialize

# Word delimiters: space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\v\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def document_key() -> Column:
    """Build a document's join `key`. It is a struct so that it matches even when the id is null."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ).alias("key")


def result_key() -> Column:
    """Build the same `key` as `document_key` from an operator's result columns."""
    return F.struct("doc_id", "text_hash").alias("key")


def id_sort_key(doc_id: Column | str) -> Column:
    """Return a numeric sort key that orders ids with nulls last."""
    return F.coalesce(doc_id, F.lit(2**63 - 1))


def text_or_empty(text: Column | str = "text") -> Column:
    return F.coalesce(text, F.lit(""))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's `key` and `text`, replacing null text with an empty string."""
    return docs.select(document_key(), text_or_empty().alias("text"))


def filter_kept_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the rows of `docs` marked as `kept` in `keep_flags`, preserving all columns.

    Rows with the same id and text are deduplicated, keeping the first by its other columns cast to a string. The
    text is shuffled at most once, and not at all if the dropped keys are few enough for Spark to broadcast.
    """
    keyed_docs = docs.select(document_key(), F.struct("*").alias("row"))
    key_counts = keep_flags.groupBy(result_key(), "kept").count()
    dropped_or_duplicated = materialize(
        key_counts.filter(~F.col("kept") | (F.col("count") > 1))
    )
    if not dropped_or_duplicated.filter("kept").isEmpty():
        keyed_docs = top_per_group(
            keyed_docs, ["key"], [F.col("row").dropFields("text").cast("string")], 1
        )
    return (
        keyed_docs.join(dropped_or_duplicated, "key", "left")
        .filter(F.coalesce("kept", F.lit(True)))
        .select("row.*")
    )
