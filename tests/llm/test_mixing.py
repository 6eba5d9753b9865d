"""Tests that source weights meet their targets and that sampling follows the weights."""

import math
import re
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import create_documents_df, make_edge_case_rows, generate_text
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    create_df,
    read_table_rows,
    collect_tuples,
)
from tillbook.llm.mixing import (
    MixtureConfig,
    mix_sources,
    resample_sources,
    add_temperature_weights,
)
from tillbook.llm.queries import tempered_mix

SIZES = [90_000, 9_000, 900, 100]
SOURCES = ["web"] * 600 + ["books"] * 100 + [None] * 40
ROWS = [(i, generate_text(i, 5 + i % 30), source) for i, source in enumerate(SOURCES)]


def entropy(masses):
    return -sum(mass / sum(masses) * math.log2(mass / sum(masses)) for mass in masses)


def weights(spark, **options):
    totals = create_df(spark, "tokens long", [(size,) for size in SIZES])
    weight_rows = (
        add_temperature_weights(totals, MixtureConfig(**options))
        .orderBy(F.desc("tokens"))
        .collect()
    )
    scaled_sizes = [size ** weight_rows[0].exponent for size in SIZES]
    assert [row.weight for row in weight_rows] == pytest.approx(
        [mass / sum(scaled_sizes) for mass in scaled_sizes]
    )
    return weight_rows


def test_exponent_achieves_target_entropy(spark):
    weight_rows = weights(spark, target_entropy=1.5, max_repeats=1_000)
    assert entropy([row.weight for row in weight_rows]) == pytest.approx(1.5, abs=1e-5)
    assert sum(row.budget for row in weight_rows) == pytest.approx(sum(SIZES), abs=2)


def test_max_repeats_takes_precedence_over_target_entropy(spark):
    assert weights(spark, target_entropy=1.9, max_repeats=4)[-1].budget == 400
    with pytest.raises(ValueError, match="cannot fill"):
        weights(spark, budget=500_000, max_repeats=4)


@pytest.mark.parametrize(("target", "exponent"), [(5.0, 0.0), (0.1, 1.0)])
def test_unreachable_target_clamps_exponent(spark, target, exponent):
    assert (
        weights(spark, target_entropy=target, max_repeats=math.inf)[0].exponent
        == exponent
    )


def test_samples_documents_evenly_to_fill_each_source_budget(spark, as_on_a_cluster):
    config = MixtureConfig(block_tokens=200)
    mixed = mix_sources(create_documents_df(spark, ROWS), config)
    total_tokens = sum(len(text.split()) + 1 for _, text, _ in ROWS)
    by_source = defaultdict(list)
    for row in mixed.orderBy("position").collect():
        by_source[row.source].append(row)
    for source, sampled in by_source.items():
        budget = round(sampled[0].weight * total_tokens)
        assert [row.position for row in sampled] == [
            0,
            *accumulate(row.n_tokens for row in sampled),
        ][:-1]
        assert (
            sampled[-1].position < budget <= sampled[-1].position + sampled[-1].n_tokens
        )
        counts_by_id = Counter(row.doc_id for row in sampled)
        sample_counts = [
            counts_by_id[doc_id]
            for doc_id, _, doc_source in ROWS
            if doc_source == source
        ]
        assert max(sample_counts) - min(sample_counts) <= 1 and max(sample_counts) <= 4

    first_epoch, second_epoch = (
        [row.doc_id for row in by_source[None] if row.epoch == epoch]
        for epoch in (0, 1)
    )
    assert (
        first_epoch != second_epoch
        and sorted(first_epoch) == sorted(second_epoch)
        and len(by_source["web"]) < 500
    )
    assert_same_rows(
        mixed, mix_sources(create_documents_df(spark, ROWS[::-1], 1), config)
    )
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(mixed))


def test_sampling_respects_seed_and_custom_token_counts(spark):
    def sample_with_seed(seed):
        mixed = resample_sources(
            create_documents_df(spark, ROWS),
            MixtureConfig(evenness=1, budget=90, seed=seed),
            F.lit(None),
        )
        return mixed.select("doc_id", "source").collect()

    sample_a = sample_with_seed(1)
    sample_b = sample_with_seed(2)
    assert Counter(row.source for row in sample_a) == {
        "web": 30,
        "books": 30,
        None: 30,
    } and set(sample_a) != set(sample_b)


def test_preserves_columns_of_edge_case_rows(spark):
    docs = create_documents_df(spark, make_edge_case_rows())
    assert_same_rows(resample_sources(docs, MixtureConfig(evenness=0)), docs)
    assert set(collect_tuples(resample_sources(docs))) <= set(collect_tuples(docs))
    assert mix_sources(create_documents_df(spark, [])).count() == 0


def test_query_rebalances_sources(spark, medium_tables):
    before, after = Counter(), Counter()
    for row in read_table_rows(medium_tables, "documents"):
        before[row["source"]] += len(row["text"].encode().split()) + 1
    for row in tempered_mix(spark, medium_tables).collect():
        after[row.source] += row.n_tokens
    assert (
        entropy(after.values()) > entropy(before.values())
        and 1 <= after.total() / before.total() < 1.05
    )


def test_query_returns_sampled_documents_unchanged(spark, small_tables):
    input_rows = read_table_rows(small_tables, "documents")
    sampled = set(
        collect_tuples(tempered_mix(spark, small_tables).select(*input_rows[0]))
    )
    assert sampled and sampled <= {tuple(row.values()) for row in input_rows}
