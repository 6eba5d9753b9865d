"""Evaluate data quality rules: count failures and find the failing rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.aggregates import total, sum_if
from tillbook.functions.money import percent
from tillbook.functions.rows import explode_rows
from tillbook.operators.rules import (
    ERROR,
    FunctionalDependency,
    AllowedValues,
    Rule,
    Unique,
)
from tillbook.primitives.grouping import (
    count_copies,
    expand_copies,
    lookup_join,
    union_all,
)

PASS, WARN, FAIL = "PASS", "WARN", "FAIL"
STATUS_COUNTS = {PASS: "passed", WARN: "warnings", FAIL: "errors"}


def _has_own_key(rule: Rule) -> bool:
    return isinstance(rule.expects, FunctionalDependency) or (
        isinstance(rule.expects, Unique) and bool(rule.expects.columns)
    )


def _has_uniqueness_rule(rules: Sequence[Rule]) -> bool:
    return any(isinstance(rule.expects, Unique) for rule in rules)


def quality_report(
    df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Return the row counts, pass rate and status of each rule, optionally grouped by the `by` columns.

    Rules share a single pass over the data; only those with their own key or allowed values add another. The
    status is based on the failure count, so failures are reported even when the pass rate rounds to 100%.
    """
    if not rules or len({rule.name for rule in rules}) < len(rules):
        raise ValueError("give at least one rule, and each rule a name of its own")
    scans = [
        (_count_by_key(df, rule.expects, by), [rule])
        for rule in rules
        if _has_own_key(rule)
    ]
    scans += [
        (_count_by_value(df, rule.expects, by), [rule])
        for rule in rules
        if isinstance(rule.expects, AllowedValues)
    ]
    if shared_rules := [
        rule
        for rule in rules
        if not (_has_own_key(rule) or isinstance(rule.expects, AllowedValues))
    ]:
        counts_df = (
            _count_by_key(df, Unique(), by)
            if _has_uniqueness_rule(shared_rules)
            else df.withColumn("copies", F.lit(1))
        )
        scans.append((counts_df, shared_rules))
    failure_counts = union_all(
        [_count_failures(counts_df, scan_rules, by) for counts_df, scan_rules in scans]
    )
    checked = F.col("rows_checked")
    failed = F.col("rows_failed")
    status = (
        F.when(failed == 0, PASS).when(F.col("severity") == ERROR, FAIL).otherwise(WARN)
    )
    return failure_counts.withColumns(
        {"pass_rate": percent(checked - failed, checked), "status": status}
    )


def _count_by_key(
    df: DataFrame, expectation: Unique | FunctionalDependency, by: Sequence[str]
) -> DataFrame:
    """Count the total rows (`copies`) and passing rows (`allowed`) per key."""
    if isinstance(expectation, Unique):
        group_keys = dict.fromkeys([*by, *(expectation.columns or df.columns)])
        return count_copies(df.select(*group_keys)).withColumn("allowed", F.lit(1))
    group_keys = dict.fromkeys([*by, expectation.key])
    allowed_count = F.when(F.col(expectation.key).isNull(), F.sum("copies")).otherwise(
        F.max("copies")
    )
    value_counts = count_copies(
        df.select(*group_keys, F.col(expectation.column).alias("_value"))
    )
    return value_counts.groupBy(*group_keys).agg(
        F.sum("copies").alias("copies"), allowed_count.alias("allowed")
    )


def _count_by_value(
    df: DataFrame, expectation: AllowedValues, by: Sequence[str]
) -> DataFrame:
    """Count the total rows (`copies`) and passing rows (`allowed`) per value. Each value is looked up once."""
    value_counts = _flag_allowed_values(
        count_copies(df.select(*by, F.expr(expectation.value).alias("_value"))),
        expectation,
        "_listed",
    )
    return value_counts.withColumn(
        "allowed", F.when(F.col("_listed"), F.col("copies")).otherwise(0)
    )


def _flag_allowed_values(
    df: DataFrame, expectation: AllowedValues, flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether `_value` is null or in the allowed values table."""
    allowed_df = (
        df.sparkSession.read.parquet(expectation.table)
        .toDF("_value")
        .distinct()
        .withColumn(flag_col, F.lit(True))
    )
    return lookup_join(df, allowed_df, ["_value"], "left").withColumn(
        flag_col, F.coalesce(flag_col, F.isnull("_value"))
    )


def _count_failures(
    counts_df: DataFrame, rules: Sequence[Rule], by: Sequence[str]
) -> DataFrame:
    row_count = F.col("copies")
    excess_count = total(F.col("copies") - F.col("allowed"))
    rule_results = explode_rows(
        {
            "rule_name": rule.name,
            "dimension": rule.dimension,
            "severity": rule.severity,
            "rows_checked": total(row_count),
            "rows_failed": (
                sum_if(~rule.expects, row_count)
                if isinstance(rule.expects, Column)
                else excess_count
            ),
        }
        for rule in rules
    )
    return counts_df.groupBy(*by).agg(rule_results)


def report_sort_keys(rules: Sequence[Rule]) -> list[Column]:
    """Return sort keys for a quality report: error severity first, then the order of `rules`."""
    return [
        F.col("severity") != ERROR,
        F.array_position(F.lit([rule.name for rule in rules]), F.col("rule_name")),
    ]


def count_by_status(report: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count a quality report's `rules` in total and by status: `passed`, `warnings` and `errors`."""
    counts = [
        F.count_if(F.col("status") == status).alias(name)
        for status, name in STATUS_COUNTS.items()
    ]
    return report.groupBy(*by).agg(F.count("*").alias("rules"), *counts)


def label_failures(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add `failed_rules` to each row: the comma-separated names of the rules it fails, or an empty string.

    One row in each set of duplicates passes a uniqueness rule. Rules keyed on a subset of columns are
    rejected because they cannot determine which row should pass.
    """
    if any(map(_has_own_key, rules)):
        raise ValueError("rows cannot be labelled by a rule with a key of its own")
    if _has_uniqueness_rule(rules):
        counts_df = count_copies(df)
        duplicates_df = expand_copies(
            counts_df.withColumn("copies", F.col("copies") - 1)
        )
        flagged_df = union_all(
            [
                counts_df.withColumn("_repeat", F.lit(False)),
                duplicates_df.withColumn("_repeat", F.lit(True)),
            ]
        )
    else:
        flagged_df = df
    failure_labels = []
    for index, rule in enumerate(rules):
        expectation = (
            ~F.col("_repeat") if isinstance(rule.expects, Unique) else rule.expects
        )
        if isinstance(expectation, AllowedValues):
            flagged_df = _flag_allowed_values(
                flagged_df.withColumn("_value", F.expr(expectation.value)),
                expectation,
                f"_listed_{index}",
            )
            expectation = F.col(f"_listed_{index}")
        failure_labels.append(F.when(~expectation, rule.name))
    return flagged_df.select(
        *df.columns, F.concat_ws(",", *failure_labels).alias("failed_rules")
    )


def find_failing_rows(df: DataFrame, rule: Rule) -> DataFrame:
    """Return the rows that a quality report counts as failures of `rule`."""
    return (
        label_failures(df, [rule])
        .filter(F.col("failed_rules") != "")
        .drop("failed_rules")
    )
