"""Tests for exact deduplication against SQL and brute-force reference implementations."""

import re
from collections import Counter
from hashlib import sha256
from itertools import product

import pytest

from tests.llm.corpora import (
    create_documents_df,
    nulls_last,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, connect_duckdb, get_executed_plan
from tillbook.llm import exact_dedup, queries
from tillbook.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates


def reference_exact_duplicates(rows):
    dedup_keys = [b"".join((row[1] or "").encode().split()) for row in rows]
    ranked = sorted(
        zip(dedup_keys, rows, strict=True),
        key=lambda pair: (-len(pair[1][1] or ""), nulls_last(pair[1][0])),
    )
    canonical_rows = dict(reversed(ranked))
    group_sizes = Counter(dedup_keys)
    return [
        (
            row[0],
            canonical_rows[key][0],
            group_sizes[key],
            row[:2] == canonical_rows[key][:2],
            sha256(key).hexdigest(),
        )
        for key, row in zip(dedup_keys, rows, strict=True)
    ]


def test_query_matches_reference_sql(spark, medium_tables):
    with connect_duckdb(medium_tables) as connection:
        expected = connection.sql(queries.EXACT_DUPLICATE_GROUPS_SQL).fetchall()
    actual = queries.exact_duplicate_groups(spark, medium_tables)
    assert_same_rows(actual, expected)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(actual))


def test_handles_edge_case_rows(spark, as_on_a_cluster):
    rows = make_edge_case_rows()
    docs = create_documents_df(spark, rows)
    expected = reference_exact_duplicates(rows)
    assert_same_rows(find_exact_duplicates(docs).drop("text_hash"), expected)
    canonical_rows = {
        row for row, result in zip(rows, expected, strict=True) if result[3]
    }
    assert_same_rows(
        drop_exact_duplicates(docs, block_bytes=65_536),
        create_documents_df(spark, list(canonical_rows)),
    )


@pytest.mark.parametrize("block_bytes", [1, 3])
def test_distinct_texts_sharing_all_blocks_stay_in_separate_groups(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(exact_dedup, "SORT_BUCKETS", 2)
    texts = [
        "".join(letters)
        for length in range(6)
        for letters in product("aé ", repeat=length)
    ]
    rows = list(enumerate(texts))
    assert_same_rows(
        find_exact_duplicates(create_documents_df(spark, rows), block_bytes).drop(
            "text_hash"
        ),
        reference_exact_duplicates(rows),
    )


def test_skewed_duplicate_group_resolves_to_single_group(spark):
    common_text = generate_text("common", 30)
    rows = [
        (i, common_text if i % 3 else f"{common_text} {i % 500}") for i in range(6_000)
    ]
    assert_same_rows(
        find_exact_duplicates(create_documents_df(spark, rows), block_bytes=64).drop(
            "text_hash"
        ),
        reference_exact_duplicates(rows),
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(create_documents_df(spark, [])).count() == 0
