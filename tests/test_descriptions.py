"""Test text similarity and product code families against brute-force reference implementations."""

import random
import re
import string
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    create_df,
    measure_shuffle_bytes,
    read_table_rows,
    collect_tuples,
)
from tillbook.functions.text import WHITE_SPACE
from tillbook.operators import similarity
from tillbook.operators.similarity import generate_candidate_pairs, find_similar_texts
from tillbook.primitives.components import connected_components
from tillbook.queries.products import product_code_families, similar_descriptions


def reference_similar_pairs(descriptions, threshold=0.8):
    to_upper = str.maketrans(string.ascii_lowercase, string.ascii_uppercase)
    texts = {
        re.sub(f"[{WHITE_SPACE}]+", " ", text).strip(" ").translate(to_upper)
        for text in descriptions
        if text
    }
    ngrams = {
        text: {text[start : start + 3] for start in range(len(text) - 2)}
        for text in sorted(texts)
        if len(text) > 2
    }
    scored = (
        (a, b, len(ngrams[a] & ngrams[b]) / len(ngrams[a] | ngrams[b]))
        for a, b in combinations(ngrams, 2)
    )
    return {pair for pair in scored if pair[2] >= threshold}


def assert_high_recall(actual, expected):
    assert len(actual) == len(set(actual))
    assert set(actual) <= expected
    assert len(actual) >= 0.98 * len(expected) > 0


def reference_connected_components(edges):
    """Map each node to the smallest node in its connected component."""
    neighbours, components = defaultdict(set), {}
    for source, target in edges:
        neighbours[source].add(target)
        neighbours[target].add(source)
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in components:
                components[node] = root
                stack += neighbours[node]
    return components


def test_similar_descriptions(spark, each_tables):
    expected = reference_similar_pairs(
        row["description"] for row in read_table_rows(each_tables, "staged_lines")
    )
    assert_high_recall(
        collect_tuples(similar_descriptions(spark, each_tables)), expected
    )


def test_similarity_handles_templated_and_long_texts(spark):
    rng = random.Random(2)

    def random_text(length):
        return "".join(rng.choices(string.ascii_uppercase, k=length))

    templated = [
        f"HAND PAINTED ENAMEL CAMPING MUG WITH A LID, SERIES {random_text(rng.randint(4, 10))}"
        for _ in range(300)
    ]
    prefix = random_text(2_000)
    texts = [
        *templated,
        prefix + random_text(2_000),
        prefix + random_text(2_000),
        prefix,
        prefix + "!",
        "AB",
        None,
    ]
    pairs_df = find_similar_texts(
        create_df(spark, "title string", [(text,) for text in texts]), "title"
    )
    assert_high_recall(collect_tuples(pairs_df), reference_similar_pairs(texts))


def test_connected_components_on_long_chain_and_star_graphs(spark):
    chain = list(range(300))
    random.Random(4).shuffle(chain)
    edges = [
        *pairwise(chain),
        *((1_000, leaf) for leaf in range(1_001, 1_200)),
        (2_000, 2_001),
        (2_001, 2_000),
    ]
    actual = collect_tuples(
        connected_components(
            create_df(
                spark, "source int, target int", [*edges, (9_999, 9_999), (5, None)]
            )
        )
    )
    assert reference_connected_components(actual) == reference_connected_components(
        edges
    )
    assert len({component for _, component in actual}) == 3


def test_product_code_families(spark, each_tables):
    edges = []
    for row in read_table_rows(each_tables, "raw_lines"):
        code, description = (
            (row[name] or "").strip(WHITE_SPACE)
            for name in ("stock_code", "description")
        )
        if (
            code
            and description
            and (row["quantity"] or 0) > 0
            and (row["unit_price"] or 0) > 0
        ):
            edges.append((("code", code), ("description", description)))
    families = {
        name: root
        for (kind, name), (_, root) in reference_connected_components(edges).items()
        if kind == "code"
    }
    sizes = Counter(families.values())
    assert_same_rows(
        product_code_families(spark, each_tables),
        [(code, root, sizes[root]) for code, root in families.items()],
    )


def test_skewed_bucket_is_split_across_tasks_without_duplicate_pairs(
    spark, as_on_a_cluster
):
    df = spark.range(300).select("id", F.sequence(F.lit(1), F.lit(500)).alias("grams"))
    pairs = (
        generate_candidate_pairs(df, Fraction("0.8"), bands=4)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert sorted(row[:2] for row in pairs) == list(combinations(range(300), 2))
    assert max(Counter(row.task for row in pairs).values()) < len(pairs) / 3


def test_templated_bucket_is_split_without_missing_or_duplicate_pairs(spark):
    """Texts 2n and 2n + 1 are identical. Other pairs share only the template, which drives most bucket assignments."""
    start = 1_000 * (F.expr("id div 2") + 1)
    df = spark.range(3_000).withColumn(
        "grams", F.concat(F.sequence(start, start + 12), F.lit(list(range(40))))
    )
    assert_same_rows(
        generate_candidate_pairs(df, Fraction("0.8"), bands=6),
        [(i, i + 1) for i in range(0, 3_000, 2)],
    )


def test_false_positive_candidates_are_pruned_early(spark):
    """Texts 0 and 1 are identical. Each remaining text shares two thirds of its trigrams with 19 others."""
    size, bands = 2_000, 32
    shared = 100 * F.expr("id div 20")
    unique = -100 * F.greatest("id", F.lit(1))
    df = spark.range(size).withColumn(
        "grams",
        F.concat(F.sequence(shared, shared + 31), F.sequence(unique, unique + 7)),
    )
    pairs, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: generate_candidate_pairs(df, Fraction("0.8"), bands).collect()
    )
    assert_same_rows(pairs, [(0, 1)])
    assert shuffle_bytes < 40 * size * bands


def test_pairs_are_unique_across_small_large_and_unscreened_buckets(spark, monkeypatch):
    """Use 40 near-duplicates so that bucket sizes range from a few texts to nearly all, depending on the band."""
    monkeypatch.setattr(similarity, "SCREENED_TEXTS", 24)
    texts = [
        f"HAND PAINTED ENAMEL CAMPING MUG, NO {number:03}"
        for number in range(0, 280, 7)
    ]
    pairs_df = find_similar_texts(
        create_df(spark, "title string", [(text,) for text in texts]), "title"
    )
    assert_high_recall(collect_tuples(pairs_df), reference_similar_pairs(texts))
