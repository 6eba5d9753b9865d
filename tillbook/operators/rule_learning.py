"""Infer data quality rules from a trusted reference table. Every proposed rule passes on all of its rows."""

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    DateType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tillbook.functions.aggregates import sum_if
from tillbook.functions.rows import named, explode_rows
from tillbook.functions.text import strip, anchor_pattern
from tillbook.operators.quality import quality_report
from tillbook.operators.rules import WARNING, rule_from_fields
from tillbook.primitives.grouping import lookup_join
from tillbook.primitives.scratch import new_work_folder
from tillbook.session import run_concurrently

# Minimum average number of rows per distinct value (or pattern) required to infer an allowlist for a column.
MIN_ROWS_PER_ALLOWED_VALUE = 20

# Allowlists up to this size are inlined in the rule. Longer ones are referenced as lookup tables.
MAX_INLINE_VALUES = 50

# Maps each pattern symbol to its regex character class. A symbol represents a run of such characters.
PATTERN_CHAR_CLASSES = {"9": "[0-9]", "A": "[A-Z]", "a": "[a-z]", "-": "[^0-9A-Za-z]"}


@dataclass(frozen=True)
class RuleProposal:
    """An inferred rule with a human-readable `definition` for review.

    `check` holds the rule file field that defines the check; see `rules.rule_from_fields`.
    """

    kind: str
    column: str
    definition: str
    check: dict[str, str | list[str]]

    @property
    def name(self) -> str:
        suffix = (
            f"_on_{self.check['determined'][1]}" if "determined" in self.check else ""
        )
        return f"{self.column.replace('*', 'row')}_{self.kind}{suffix}"

    @property
    def fields(self) -> dict[str, str | list[str]]:
        """The rule's fields, with warning severity so that it cannot fail the pipeline until promoted."""
        return {
            "name": self.name,
            **self.check,
            "severity": WARNING,
            "dimension": self.kind,
        }


def propose_rules(
    reference_df: DataFrame, allowlist_dir: str | None = None
) -> list[RuleProposal]:
    """Infer completeness, range, allowed value, pattern, functional dependency and uniqueness rules.

    Only statistics per column or column pair and short allowlists are collected to the driver. Longer
    allowlists are stored as tables in the new directory `allowlist_dir`, by default under the shared folder.
    """
    allowlist_dir = allowlist_dir or new_work_folder(
        reference_df.sparkSession, "rule-lists"
    )
    stats, allowlists, dependencies, distinct_count = run_concurrently(
        reference_df.sparkSession,
        [
            lambda: _collect_column_stats(reference_df),
            lambda: _write_allowed_values(reference_df, allowlist_dir),
            lambda: _infer_functional_dependencies(reference_df),
            reference_df.distinct().count,
        ],
    )
    proposals = []
    for field in reference_df.schema:
        if stats[field.name].filled:
            proposals += _propose_column_rules(
                field, stats[field.name], stats["*"], allowlists
            )
    if distinct_count == stats["*"]:
        proposals.append(
            RuleProposal("unique", "*", "no row occurs twice", {"unique": []})
        )
    return proposals + dependencies


def proposals_to_toml(proposals: list[RuleProposal]) -> str:
    """Serialize proposals to editable TOML that `rules.rules_from_toml` can load."""
    tables = [
        "".join(
            f"{key} = {json.dumps(value, ensure_ascii=False)}\n"
            for key, value in proposal.fields.items()
        )
        for proposal in proposals
    ]
    return "\n".join(f"[[rule]]\n{table}" for table in tables)


def evaluate_proposals(proposals: list[RuleProposal], df: DataFrame) -> DataFrame:
    """Evaluate proposals against new data and return a quality report that includes their definitions."""
    position = F.array_position(
        F.lit([proposal.name for proposal in proposals]), F.col("rule_name")
    ).cast("int")
    return quality_report(
        df, [rule_from_fields(**proposal.fields) for proposal in proposals]
    ).select(
        "rule_name",
        F.col("dimension").alias("kind"),
        F.element_at(
            F.lit([proposal.column for proposal in proposals]), position
        ).alias("column_name"),
        F.element_at(
            F.lit([proposal.definition for proposal in proposals]), position
        ).alias("definition"),
        "rows_checked",
        "rows_failed",
        "pass_rate",
        "status",
    )


def _is_text(field: StructField) -> bool:
    return isinstance(field.dataType, StringType)


def _has_range(field: StructField) -> bool:
    return isinstance(
        field.dataType, NumericType | DateType | TimestampType | TimestampNTZType
    )


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _propose_column_rules(
    field: StructField, stats: Row, row_count: int, allowlists: dict
) -> list[RuleProposal]:
    column, proposals = f"`{field.name}`", []

    def add_sql_rule(kind: str, definition: str, condition: str) -> None:
        proposals.append(
            RuleProposal(kind, field.name, definition, {"expects": condition})
        )

    def get_eligible_allowlist(kind: str) -> Row | None:
        allowlist = allowlists.get((field.name, kind))
        return (
            allowlist
            if allowlist and stats.filled >= MIN_ROWS_PER_ALLOWED_VALUE * allowlist.size
            else None
        )

    def add_lookup_rule(kind: str, definition: str, value: str, allowlist: Row) -> None:
        proposals.append(
            RuleProposal(
                kind, field.name, definition, {"listed": [value, allowlist.table]}
            )
        )

    if stats.filled == row_count:
        add_sql_rule("complete", "is never null", f"{column} IS NOT NULL")
    if _has_range(field):
        low, high = (
            f"CAST({_sql_literal(bound)} AS {field.dataType.simpleString()})"
            for bound in (stats.low, stats.high)
        )
        add_sql_rule(
            "range",
            f"lies from {stats.low} to {stats.high}",
            f"{column} BETWEEN {low} AND {high}",
        )
    if _is_text(field):
        add_sql_rule(
            "length",
            f"has {stats.low} to {stats.high} characters",
            f"len({column}) BETWEEN {stats.low} AND {stats.high}",
        )
        if stats.trimmed:
            add_sql_rule(
                "trimmed",
                "has no white space at its ends",
                rf"{column} NOT RLIKE r'(?U)\A\s|\s\z'",
            )
    values = get_eligible_allowlist("value")
    patterns = get_eligible_allowlist("shape")
    if values and values.spelled:
        literals = ", ".join(map(_sql_literal, values.spelled))
        add_sql_rule(
            "values",
            f"is one of: {'; '.join(values.spelled)}",
            f"{column} IN ({literals})",
        )
        return proposals
    if values:
        add_lookup_rule(
            "values", f"is one of {values.size} listed values", column, values
        )
    if patterns and patterns.spelled:
        regex = "|".join(
            "".join(f"{PATTERN_CHAR_CLASSES[symbol]}+" for symbol in pattern)
            for pattern in patterns.spelled
        )
        add_sql_rule(
            "pattern", f"matches {regex}", f"{column} RLIKE r'{anchor_pattern(regex)}'"
        )
    elif patterns:
        add_lookup_rule(
            "pattern",
            f"has one of {patterns.size} listed shapes",
            _text_pattern_sql(column),
            patterns,
        )
    return proposals


def _collect_column_stats(reference_df: DataFrame) -> Row:
    """Collect the row count (as ``*``) and each column's non-null count and min/max value or length."""

    def build_stats_struct(field: StructField) -> Column:
        value = F.col(field.name)
        stats = {"filled": F.count(value)}
        if _has_range(field):
            stats |= {
                "low": F.min(value).cast("string"),
                "high": F.max(value).cast("string"),
            }
        if _is_text(field):
            length = F.length(value)
            stats |= {
                "low": F.min(length),
                "high": F.max(length),
                "trimmed": F.every(strip(value) == value),
            }
        return F.struct(*[stat.alias(name) for name, stat in stats.items()]).alias(
            field.name
        )

    return reference_df.agg(
        F.count("*").alias("*"), *map(build_stats_struct, reference_df.schema)
    ).first()


def _text_pattern_sql(text: str) -> str:
    """Build SQL that derives a string's pattern by replacing each run of a character class with its symbol."""
    for symbol, char_class in PATTERN_CHAR_CLASSES.items():
        text = f"regexp_replace({text}, '{char_class}+', '{symbol}')"
    return text


def _write_allowed_values(
    reference_df: DataFrame, allowlist_dir: str
) -> dict[tuple[str, str], Row]:
    """Write the distinct values and patterns of each string column to Parquet.

    Returns, keyed by column and kind, each allowlist's `size`, `table` path and, if short, inline values (`spelled`).
    """
    text_columns = [field.name for field in reference_df.schema if _is_text(field)]
    if not text_columns:
        return {}
    texts = (
        reference_df.select(
            F.posexplode(F.array(*map(named, text_columns))).alias("position", "text")
        )
        .dropna()
        .distinct()
    )
    entries = explode_rows(
        [
            {"kind": "value", "choice": F.col("text")},
            {"kind": "shape", "choice": F.expr(_text_pattern_sql("text"))},
        ]
    )
    distinct_entries = texts.select("position", entries).distinct()
    partition_columns = ["position", "kind"]
    distinct_entries.write.partitionBy(*partition_columns).parquet(allowlist_dir)
    stored_entries = reference_df.sparkSession.read.schema(
        distinct_entries.schema
    ).parquet(allowlist_dir)
    sizes = stored_entries.groupBy(*partition_columns).agg(F.count("*").alias("size"))
    inline_entries = lookup_join(
        stored_entries,
        sizes.filter(F.col("size") <= MAX_INLINE_VALUES),
        partition_columns,
        "left_semi",
    )
    inline_lists = inline_entries.groupBy(*partition_columns).agg(
        F.sort_array(F.collect_list("choice")).alias("spelled")
    )
    table_path = F.concat(
        F.lit(allowlist_dir),
        F.format_string("/position=%d/kind=%s", *partition_columns),
    )
    metadata = sizes.join(inline_lists, partition_columns, "left").withColumn(
        "table", table_path
    )
    return {(text_columns[row.position], row.kind): row for row in metadata.collect()}


def _infer_functional_dependencies(reference_df: DataFrame) -> list[RuleProposal]:
    """Infer functional dependencies, testing all column pairs in a single grouping.

    A key qualifies only if most of its rows share their value with another row, since a near-unique key
    would determine every column by chance. Constant columns are excluded as trivially dependent.
    """
    columns = [
        field.name
        for field in reference_df.schema
        if isinstance(field.dataType, AtomicType)
    ]
    keys = [
        field.name
        for field in reference_df.schema
        if _is_text(field) or _has_range(field)
    ]
    if not keys:
        return []
    hashed = reference_df.select(
        *[
            F.when(F.col(name).isNotNull(), F.xxhash64(name)).alias(name)
            for name in columns
        ]
    )
    groups = (
        hashed.select(
            explode_rows({"_key": key, "_value": F.col(key)} for key in keys),
            *map(F.zeroifnull, columns),
        )
        .toDF("_key", "_value", *columns)
        .dropna(subset="_value")
        .groupBy("_key", "_value")
        .agg(
            F.count("*").alias("_rows"),
            *[F.when(F.min(c) == F.max(c), F.min(c)).alias(c) for c in columns],
        )
    )
    row_count = F.col("_rows")
    dependency_flags = groups.groupBy("_key").agg(
        (2 * sum_if(row_count > 1, row_count) > F.sum(row_count)).alias("_repeats"),
        *[
            (F.every(F.col(name).isNotNull()) & (F.min(name) != F.max(name))).alias(
                name
            )
            for name in columns
        ],
    )
    return [
        RuleProposal(
            "dependency",
            name,
            f"has one value per {row['_key']}",
            {"determined": [name, row["_key"]]},
        )
        for row in sorted(
            dependency_flags.filter("_repeats").collect(), key=lambda row: row["_key"]
        )
        for name in columns
        if name != row["_key"] and row[name]
    ]
