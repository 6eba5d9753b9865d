"""Test that the primitives return exact results and distribute work across tasks under key skew."""

import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_executed_plan, create_df
from tillbook.primitives.grouping import (
    expand_copies,
    lookup_join,
    most_frequent,
    top_per_group,
)
from tillbook.primitives.ordered import (
    RANGE,
    Ordering,
    as_of_join,
    running_count,
    running_max,
    running_sum,
)
from tillbook.primitives.quantiles import compute_medians
from tillbook.session import configured

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def generate_skewed_rows(num_rows=600):
    rng = random.Random(5)
    keys = ["heavy"] * 6 + [None, None, "a", "b", "z"]
    return [
        (rng.choice(keys), position, rng.choice([None, *range(-20, 40)]))
        for position in range(num_rows)
    ]


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_span_range_boundaries(spark, keys, inclusive):
    groups, expected = defaultdict(list), []
    for key, position, value in generate_skewed_rows():
        group = groups[key if keys else None]
        group.append(value)
        window = group if inclusive else group[:-1]
        non_null = [value for value in window if value is not None]
        expected.append(
            (
                key,
                position,
                value,
                len(window),
                sum(non_null),
                max(non_null, default=None),
            )
        )
    df = create_df(
        spark, "key string, position int, value int", generate_skewed_rows()[::-1]
    )
    actual_df = Ordering(keys, ["position"]).scan(
        df,
        inclusive=inclusive,
        rows_so_far=running_count(),
        total=running_sum("value"),
        peak=running_max("value"),
    )
    assert_same_rows(actual_df, expected)


def test_skewed_key_is_split_into_ranges(spark):
    df = create_df(spark, "key string, position int, value int", generate_skewed_rows())
    range_sizes = Counter(
        row[RANGE] for row in Ordering(["key"], ["position"]).split(df).collect()
    )
    assert max(range_sizes.values()) < len(generate_skewed_rows()) / 5


def test_as_of_join_finds_latest_event(spark):
    events = [(key, value, position) for key, position, value in generate_skewed_rows()]
    probes = [
        (key, time)
        for key in ("heavy", "a", "unknown", None)
        for time in (-30, -20, 0, 0, 7, 99, None)
    ]

    def find_latest(key, time):
        matches = [
            (ts, tie)
            for k, ts, tie in events
            if None not in (key, time, ts) and k == key and ts <= time
        ]
        return max(matches, default=(None, None))

    joined_df = as_of_join(
        create_df(spark, "key string, time int", probes),
        create_df(spark, "key string, time int, tie int", events),
        ["key"],
        "time",
        "tie",
    )
    assert_same_rows(
        joined_df.select("key", "time", "latest.*"),
        [(*probe, *find_latest(*probe)) for probe in probes],
    )


def test_medians_are_exact(spark):
    groups = defaultdict(list)
    for key, _, value in [*generate_skewed_rows(), ("pair", 0, 1), ("pair", 0, 2)]:
        groups[key].append(value)
    df = create_df(
        spark,
        "key string, value int",
        [(key, value) for key, values in groups.items() for value in values],
    )
    expected = [
        (key, statistics.median(v for v in values if v is not None))
        for key, values in groups.items()
        if key
    ]
    assert_same_rows(compute_medians(df, ["key"], "value", "median"), expected)


def test_expand_copies_distributes_large_counts_across_tasks(spark):
    counts_df = create_df(
        spark,
        "key string, copies long",
        [("heavy", 1_005), ("single", 1), ("none", 0), ("owed", -2)],
    )
    expanded = (
        expand_copies(counts_df, chunk=10)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert sorted(row[:2] for row in expanded) == [
        *(("heavy", number) for number in range(1, 1_006)),
        ("single", 1),
    ]
    assert max(Counter(row.task for row in expanded).values()) < 300


def test_most_frequent_skips_nulls_and_breaks_ties_by_value(spark):
    df = create_df(
        spark,
        "key int, value string",
        [
            (1, "b"),
            (1, "a"),
            (1, None),
            (1, None),
            (2, None),
            (3, "z"),
            (3, "z"),
            (3, "a"),
        ],
    )
    assert_same_rows(
        most_frequent(df, ["key"], "value"), [(1, "a"), (2, None), (3, "z")]
    )


def test_lookup_join_applies_skew_optimization_between_aggregations(spark):
    df = spark.range(0, 200_000, numPartitions=8).select(
        F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("key"), "id"
    )
    joined_df = (
        lookup_join(df, df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.sum(F.col("id") * F.col("count")).alias("sum"))
    )
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with configured(spark, skew_conf):
        assert "skew=true" in get_executed_plan(joined_df.agg(F.max("sum")))


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(1_000).withColumn("key", F.col("id") % 2)
    assert "Partial" in get_executed_plan(top_per_group(df, ["key"], [F.desc("id")], 3))
