"""Helpers for building small document tables. All texts are synthetic."""

import random

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "value",
    "name",
    "text_hash",
    "position",
    "weight",
    "kept",
    "place",
    "bits",
    "a.b",
)


def generate_text(seed, num_words):
    rng = random.Random(seed)
    syllables = "ba ko mi tu ré ön sha lem vi dor pa ñu".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def create_documents_df(spark, rows, num_partitions=3):
    """Create a DataFrame from (id, text[, source]) rows, adding columns that collide with internal column names."""
    extra_schema = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMN_NAMES)
    padded_rows = [
        (*row, "web")[:3] + tuple(f"own {name}" for name in CONFLICTING_COLUMN_NAMES)
        for row in rows
    ]
    return create_df(
        spark, f"{DOCUMENTS_SCHEMA}, {extra_schema}", padded_rows
    ).repartition(num_partitions)


def make_edge_case_rows(long_text_words=30_000):
    """Return rows with nulls, blanks, exact and near duplicates, repeated rows and ids, Unicode and a very long text."""
    base_text = generate_text("story", 300)
    long_text = generate_text("long", long_text_words)
    return [
        (1, base_text, "web"),
        (2, base_text.replace(" ", " \t"), "web"),
        (3, base_text.upper(), "books"),
        (4, f"{base_text} end", "books"),
        (5, None, None),
        (6, "", "web"),
        (7, " \n\v\f\r\t", "web"),
        (8, "one", None),
        (9, "two words 😀 漢字 <|endoftext|>", "web"),
        (10, long_text, "books"),
        (11, f"{long_text[:-1]}#", "books"),
        (12, "la " * 500, "web"),
        (13, generate_text(13, 40), "web"),
        (13, generate_text(13, 40), "web"),
        (14, generate_text(14, 40), "web"),
        (14, generate_text(15, 45), "books"),
        (None, base_text, "web"),
        (None, generate_text(16, 60), None),
        (-(2**62), generate_text(17, 25), "web"),
    ]


def nulls_last(doc_id):
    return (doc_id is None, doc_id or 0)
