"""Test SimHash fingerprints, close pairs and clusters against brute-force references."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.corpora import (
    create_documents_df,
    nulls_last,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, create_df, read_table_rows, collect_tuples
from tillbook.llm.clusters import find_clusters
from tillbook.llm.documents import WORD
from tillbook.llm.queries import near_duplicate_groups
from tillbook.llm.simhash import drop_near_duplicates, find_near_duplicates
from tillbook.llm.vantage_trees import (
    SearchConfig,
    find_close_pairs,
    assign_shards,
    find_spanning_edges,
)


def reference_simhash(text):
    words = re.findall(
        WORD, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(edges):
    components = {}
    for src, dst in edges:
        if components.setdefault(src, {src}) is not components.setdefault(dst, {dst}):
            smaller, larger = sorted((components[src], components[dst]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components


def reference_near_duplicates(rows):
    fingerprints = [reference_simhash(row[1]) for row in rows]
    indices = range(len(rows))
    components = reference_connected_components(
        (i, j)
        for i in indices
        for j in indices
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 3
    )
    return [
        (
            rows[i][0],
            f"{fingerprints[i]:016x}",
            min((rows[j][0] for j in components[i]), key=nulls_last),
        )
        for i in indices
    ]


def generate_clustered_fingerprints():
    """Generate random fingerprints with neighbours within Hamming distance 5; a third form one dense cluster."""
    rng = np.random.default_rng(5)

    def flip_random_bits(bits, max_flips):
        for _ in range(max_flips):
            bits = bits ^ (rng.integers(0, 5, len(bits)) > 0).astype(
                np.int64
            ) << rng.integers(0, 64, len(bits))
        return bits

    base_fingerprints = rng.integers(-(2**63), 2**63, 2_000)
    return np.unique(
        np.concatenate(
            [
                base_fingerprints,
                flip_random_bits(base_fingerprints, 5),
                flip_random_bits(np.zeros(2_000, np.int64), 7),
            ]
        )
    )


def reference_close_pairs(fingerprints, max_distance):
    left, right = np.nonzero(
        np.triu(
            np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
            <= max_distance,
            1,
        )
    )
    return list(
        zip(fingerprints[left].tolist(), fingerprints[right].tolist(), strict=True)
    )


def create_fingerprints_df(spark, fingerprints):
    return create_df(spark, "bits long", [(value,) for value in fingerprints.tolist()])


def test_query_matches_brute_force(spark, small_tables):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(small_tables, "documents")
    ]
    assert_same_rows(
        near_duplicate_groups(spark, small_tables), reference_near_duplicates(rows)
    )


def test_deduplicates_edge_cases_and_transitive_matches(spark, as_on_a_cluster):
    words = generate_text("drift", 1_300).split()
    rows = make_edge_case_rows(40_000) + [
        (100 + step, " ".join(words[2 * step :][:1_000]), "web") for step in range(100)
    ]
    docs_df = create_documents_df(spark, rows)
    expected = reference_near_duplicates(rows)
    assert_same_rows(
        find_near_duplicates(docs_df).select("doc_id", "fingerprint", "component_id"),
        expected,
    )
    chain = [
        int(fingerprint, 16)
        for _, fingerprint, component_id in expected
        if component_id == 100
    ]
    assert max((fingerprint ^ chain[0]).bit_count() for fingerprint in chain) > 3

    retained_rows = {
        row
        for row, (doc_id, _, component_id) in zip(rows, expected, strict=True)
        if doc_id == component_id
    }
    assert_same_rows(
        drop_near_duplicates(docs_df), create_documents_df(spark, list(retained_rows))
    )


@pytest.mark.parametrize(
    "search",
    [
        SearchConfig(),
        SearchConfig(trees=1, shard_size=1_500),
        SearchConfig(5, trees=4, shard_size=600),
    ],
)
def test_vantage_trees_find_all_close_pairs(spark, search):
    fingerprints = generate_clustered_fingerprints()
    assert sorted(
        collect_tuples(
            find_close_pairs(create_fingerprints_df(spark, fingerprints), search)
        )
    ) == reference_close_pairs(fingerprints, search.max_distance)


def test_oversized_shard_is_split_using_members_as_vantage_points(spark):
    fingerprints = np.unique(np.random.default_rng(1).integers(0, 2**32, 4_000))
    fingerprints_df = create_fingerprints_df(spark, fingerprints)
    search = SearchConfig(shard_size=2_500)
    assert (
        assign_shards(fingerprints_df, search)
        .groupBy("node")
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 2_500
    )
    assert (
        sorted(collect_tuples(find_close_pairs(fingerprints_df, search)))
        == reference_close_pairs(fingerprints, 3)
        != []
    )


def test_spanning_edges_preserve_components_with_bounded_task_size(spark):
    fingerprints = generate_clustered_fingerprints()
    clusters_df = find_clusters(
        find_spanning_edges(create_fingerprints_df(spark, fingerprints)),
        links_per_task=400,
    )
    assert reference_connected_components(
        collect_tuples(clusters_df)
    ) == reference_connected_components(reference_close_pairs(fingerprints, 3))


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).count() == 0
