"""Test substring deduplication against SQL and brute-force references."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    create_documents_df,
    nulls_last,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, connect_duckdb, collect_tuples
from tillbook.llm import queries
from tillbook.llm.documents import WORD
from tillbook.llm.substring_dedup import (
    SubstringDedupConfig,
    remove_duplicate_substrings,
)
from tillbook.llm.super_kmers import Windows


def reference_substring_dedup(rows, width):
    tokenized_docs = [(row[0], re.findall(WORD, row[1] or "")) for row in rows]
    first_occurrence = {}
    results = []
    for doc_id, words in tokenized_docs:
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            position = (nulls_last(doc_id), start)
            first_occurrence[window] = min(
                position, first_occurrence.get(window, position)
            )
    for doc_id, words in tokenized_docs:
        starts = range(len(words) - width + 1)
        duplicate_starts = [
            start
            for start in starts
            if first_occurrence[tuple(words[start : start + width])]
            < (nulls_last(doc_id), start)
        ]
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        results.append(
            (
                doc_id,
                len(words),
                len(removed_indices),
                [word for i, word in enumerate(words) if i not in removed_indices],
            )
        )
    return results


def assert_matches_reference(spark, rows, config):
    deduplicated_rows = remove_duplicate_substrings(
        create_documents_df(spark, rows), config
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, re.findall(WORD, row.text))
        for row in deduplicated_rows
    ]
    assert_same_rows(actual, reference_substring_dedup(rows, config.window_words))


def test_query_matches_reference_sql(spark, medium_tables):
    with connect_duckdb(medium_tables) as connection:
        expected = connection.sql(queries.TEXTS_WITHOUT_REPEATS_SQL).fetchall()
    assert_same_rows(queries.texts_without_repeats(spark, medium_tables), expected)


def test_preserves_whitespace_in_remaining_text(spark):
    docs_df = create_documents_df(
        spark, [(1, "a b c d"), (2, " x\n\na  b\tc y\nz b c d")]
    )
    assert collect_tuples(
        remove_duplicate_substrings(docs_df, SubstringDedupConfig(3, 1)).orderBy(
            "doc_id"
        )
    ) == [
        (1, 4, 0, [], "a b c d"),
        (2, 9, 6, [(1, 4), (6, 9)], " x\n\ny\nz "),
    ]


def test_edge_case_rows_match_reference(spark, as_on_a_cluster):
    passage = generate_text("passage", 20).split()
    boundary_rows = [
        (30, " ".join(passage)),
        (31, f"x {' '.join(passage[:19])} y"),
        (32, f"x {' '.join(passage)} y"),
    ]
    assert_matches_reference(
        spark, make_edge_case_rows() + boundary_rows, SubstringDedupConfig()
    )


@pytest.mark.parametrize(
    "windowing",
    [
        SubstringDedupConfig(6, 1, 100),
        SubstringDedupConfig(7, 3, 50),
        SubstringDedupConfig(1, 1, 200),
    ],
)
def test_splitting_skewed_buckets_preserves_results(spark, windowing):
    rng = random.Random(1)
    rows = [
        (doc_id, " ".join(rng.choices("abcd", k=rng.randint(0, 60))))
        for doc_id in range(150)
    ]
    assert_matches_reference(
        spark, rows + [(200 + i, rows[7][1]) for i in range(80)], windowing
    )


def test_hash_collisions_do_not_cause_false_duplicates(monkeypatch):
    monkeypatch.setattr(
        Windows, "_hashes", lambda self, numbers: np.zeros(len(self.at), np.uint64)
    )
    batch = pa.record_batch(
        {"doc_order": [2, 1], "text_hash": [0, 0], "text": ["a b c a b", "b c d"]}
    )
    assert Windows.of_texts(batch, 2).repeated().tolist() == [
        False,
        True,
        False,
        True,
        False,
        False,
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, "too short"), (2, "too short")]]
)
def test_handles_input_without_a_full_window(spark, rows):
    assert_matches_reference(spark, rows, SubstringDedupConfig())
