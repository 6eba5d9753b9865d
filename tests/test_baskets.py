"""Test co-occurrence, frequent itemsets and centrality against brute-force enumeration of pairs and subsets."""

import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    create_df,
    measure_shuffle_bytes,
    read_table_rows,
)
from tillbook.operators.baskets import find_frequent_itemsets
from tillbook.operators.centrality import compute_pagerank
from tillbook.primitives.basket_sums import BasketSums
from tillbook.primitives.cooccurrence import Cooccurrence
from tillbook.queries.products import anchor_product_rank

CODES = [f"{number:05d}" for number in range(40)]


def make_mixed_baskets():
    """Generate narrow baskets, two identical wide ones, wide ones that merging cannot shrink, and one with all codes."""
    rng = random.Random(3)
    narrow_baskets = [rng.sample(CODES[:30], rng.randint(1, 4)) for _ in range(40)]
    return [
        *narrow_baskets,
        CODES[25:],
        CODES[25:],
        *(rng.sample(CODES[:25], 12) for _ in range(3)),
        CODES,
        ["alone"],
    ]


def create_basket_items_df(spark, baskets):
    rows = [
        (str(basket_id), code, 1)
        for basket_id, basket in enumerate(baskets)
        for code in basket
    ]
    return create_df(spark, "basket string, item string, weight int", rows)


def count_cooccurrences(baskets):
    return Counter(pair for basket in baskets for pair in product(basket, repeat=2))


def reference_ranks(baskets):
    edges = {
        pair: count
        for pair, count in count_cooccurrences(baskets).items()
        if pair[0] != pair[1]
    }
    index = {
        code: position
        for position, code in enumerate(sorted({code for code, _ in edges}))
    }
    weights = np.zeros((len(index), len(index)))
    for (src, dst), count in edges.items():
        weights[index[src], index[dst]] = count
    scores = np.linalg.solve(
        np.eye(len(index)) - 0.85 * weights / weights.sum(axis=0),
        np.full(len(index), 0.15 / len(index)),
    )
    return [
        (code, np.count_nonzero(weights[position]), float(scores[position]))
        for code, position in index.items()
    ]


@pytest.fixture(scope="module", params=[4, 100], ids=["wide", "narrow"])
def cooccurrence(spark, request):
    return Cooccurrence(
        create_basket_items_df(spark, make_mixed_baskets()), max_width=request.param
    )


def test_pair_counts_match_brute_force(cooccurrence):
    expected = [
        (*pair, count)
        for pair, count in count_cooccurrences(make_mixed_baskets()).items()
        if count >= 3
    ]
    assert_same_rows(cooccurrence.pairs(at_least=3), expected)


def test_best_partners_returns_top_cooccurring_items(cooccurrence):
    counts = count_cooccurrences(make_mixed_baskets())
    expected = []
    for code in CODES:
        ranked_items = sorted(
            (-count, other)
            for (item, other), count in counts.items()
            if item == code and count >= 2
        )
        expected += [(code, other, -count) for count, other in ranked_items[:3]]
    assert_same_rows(cooccurrence.best_partners(places=3, at_least=2), expected)


def test_reach_counts_distinct_cooccurring_items(cooccurrence):
    assert_same_rows(
        cooccurrence.reach(),
        Counter(code for code, _ in count_cooccurrences(make_mixed_baskets())).items(),
    )


def test_full_catalogue_baskets_avoid_pair_explosion(spark):
    num_items = 100_000
    items_df = spark.range(2 * num_items).selectExpr(
        "string(id % 2) AS basket", "id div 2 AS item", "1 AS weight"
    )
    cooccurrences = Cooccurrence(items_df)
    assert_same_rows(
        cooccurrences.reach().groupBy("reach").count(), [(num_items, num_items)]
    )
    assert_same_rows(
        cooccurrences.best_partners(2).groupBy("other", "together").count(),
        [(0, 2, num_items), (1, 2, num_items)],
    )


def test_frequent_itemsets_respect_size_limit(spark):
    baskets = [*make_mixed_baskets(), *[CODES[:8]] * 3]
    counts = Counter(
        itemset
        for basket in baskets
        for size in (2, 3, 4)
        for itemset in combinations(sorted(basket), size)
    )
    expected = [
        (*(*itemset, None, None)[:4], count, count / len(baskets))
        for itemset, count in counts.items()
        if count >= 4
    ]
    assert_same_rows(
        find_frequent_itemsets(
            create_basket_items_df(spark, baskets), min_baskets=4, max_width=10
        ),
        expected,
    )


def test_anchor_product_rank_matches_exact_pagerank(spark, small_tables):
    product_codes = {
        row["stock_code"]
        for row in read_table_rows(small_tables, "products")
        if row["is_product"] == 1
    }
    baskets = {}
    for row in read_table_rows(small_tables, "invoice_items"):
        baskets.setdefault(row["invoice_no"], set()).update(
            {row["stock_code"]} & product_codes
        )
    assert_same_rows(
        anchor_product_rank(spark, small_tables), reference_ranks(baskets.values())
    )


def test_pagerank_on_star_graph_with_disconnected_pair(spark):
    baskets = [*(["hub", code] for code in CODES[:5]), ["left", "right"], ["alone"]]
    assert_same_rows(
        compute_pagerank(create_basket_items_df(spark, baskets)),
        reference_ranks(baskets),
    )


@pytest.mark.parametrize("widest", [6, 40], ids=["thin tail", "wide"])
def test_hub_and_non_hub_counts_match_brute_force(spark, monkeypatch, widest):
    monkeypatch.setattr("tillbook.primitives.cooccurrence.HUB_BASKETS", 8)
    rng = random.Random(6)
    codes = [*CODES, *(f"{code}B" for code in CODES)]
    baskets = [
        *([rng.choice(codes[-3:]), *rng.sample(codes[:-3], 3)] for _ in range(90)),
        codes[:widest],
    ]
    baskets += baskets[:10]
    cooccurrences = Cooccurrence(create_basket_items_df(spark, baskets), max_width=4)
    expected_counts = count_cooccurrences(baskets)
    assert_same_rows(
        cooccurrences.pairs(at_least=1),
        [(*pair, count) for pair, count in expected_counts.items()],
    )
    assert_same_rows(
        cooccurrences.reach(), Counter(code for code, _ in expected_counts).items()
    )


def test_pairs_that_occur_once_are_not_shuffled(spark):
    num_items, basket_size = 10_000, 200
    cooccurrences = Cooccurrence(
        spark.range(num_items).selectExpr(
            f"id div {basket_size} AS basket", "id AS item", "1 AS weight"
        )
    )
    (reach, pairs), shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: (cooccurrences.reach().collect(), cooccurrences.pairs(2).collect()),
    )
    assert_same_rows(reach, [(item, basket_size) for item in range(num_items)])
    assert not pairs
    assert shuffle_bytes < 2 * num_items * basket_size


def test_basket_sums_do_not_shuffle_baskets(spark, as_on_a_cluster):
    rng = random.Random(7)
    baskets = [rng.sample(range(100), 10) for _ in range(10_000)]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    expected = Counter()
    for basket_id, item in rows:
        expected[item] += sum(baskets[basket_id])
    values_df = spark.range(101).selectExpr("int(id) AS item", "double(id) AS value")
    with BasketSums(
        create_df(spark, "basket int, item int", rows), block_lines=9_000
    ) as basket_sums:
        actual, shuffle_bytes = measure_shuffle_bytes(
            spark, basket_sums.around(values_df).collect
        )
    assert_same_rows(actual, expected.items())
    assert shuffle_bytes < 2 * len(rows)
