"""Data quality rule definitions and severity levels."""

import tomllib
from dataclasses import dataclass
from functools import reduce
from operator import and_
from pathlib import Path

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.errors import TillbookError
from tillbook.functions.dates import timestamp_ntz_literal
from tillbook.functions.money import line_amount
from tillbook.functions.text import is_blank, full_match
from tillbook.settings import DEFAULTS, Settings

ERROR, WARNING = "error", "warning"


@dataclass(frozen=True)
class Unique:
    """Uniqueness check on `columns`, or on all columns if empty. In a group of n duplicates, n - 1 rows fail."""

    columns: tuple[str, ...] = ()


@dataclass(frozen=True)
class FunctionalDependency:
    """Check that each non-null `key` maps to one value of `column`. Rows without the key's most frequent value fail."""

    column: str
    key: str


@dataclass(frozen=True)
class AllowedValues:
    """Check that the SQL expression `value` is null or exists in the single-column Parquet table at `table`."""

    value: str
    table: str


@dataclass(frozen=True, eq=False)
class Rule:
    """A named expectation. An error stops the pipeline; a warning is only reported.

    As with an SQL CHECK constraint, a row fails a boolean `expects` only if it is false, not null.
    """

    name: str
    expects: Column | Unique | FunctionalDependency | AllowedValues
    severity: str = ERROR
    dimension: str = "Validity"

    def __post_init__(self) -> None:
        if self.severity not in (ERROR, WARNING):
            raise ValueError(
                f"severity of {self.name} must be {ERROR!r} or {WARNING!r}, not {self.severity!r}"
            )


def not_null(*columns: str) -> Column:
    return reduce(and_, [F.col(column).isNotNull() for column in columns])


def not_blank(column: str) -> Column:
    return ~is_blank(column)


def at_most(value: Column, limit: Column) -> Column:
    """Check that `value` does not exceed `limit`. A null on either side passes; otherwise NaN fails."""
    return F.when(
        value.isNotNull() & limit.isNotNull(), (value <= limit) & ~F.isnan(limit)
    )


def within(column: str, low: float, high: float) -> Column:
    """Check that `column` is between `low` and `high`, inclusive. Null passes and NaN fails."""
    return F.col(column).between(low, high)


def rule_from_fields(
    name: str,
    expects: str | None = None,
    unique: list[str] | None = None,
    determined: list[str] | None = None,
    listed: list[str] | None = None,
    **metadata: str,
) -> Rule:
    """Build a rule from config fields: exactly one of four checks, plus an optional severity and dimension.

    `expects` is a Spark SQL condition, `unique` lists the columns for `Unique`, `determined` the
    column and key for `FunctionalDependency`, and `listed` the value and table for `AllowedValues`.
    """
    match expects, unique, determined, listed:
        case str(), None, None, None:
            return Rule(name, F.expr(expects), **metadata)
        case None, list(), None, None:
            return Rule(name, Unique(tuple(unique)), **metadata)
        case None, None, [column, key], None:
            return Rule(name, FunctionalDependency(column, key), **metadata)
        case None, None, None, [value, table]:
            return Rule(name, AllowedValues(value, table), **metadata)
    raise TillbookError(
        f"rule {name} needs exactly one of expects, unique, determined and listed"
    )


def rules_from_toml(path: str) -> list[Rule]:
    """Load rules from a TOML file of ``[[rule]]`` tables, each holding the arguments of `rule_from_fields`."""
    return [
        rule_from_fields(**fields)
        for fields in tomllib.loads(Path(path).read_text("utf-8")).get("rule", [])
    ]


def sales_rules(settings: Settings = DEFAULTS) -> list[Rule]:
    """Return the twelve data quality rules for a staging file of cleaned sales."""
    quantity = F.col("quantity")
    price = F.col("unit_price")
    has_required_values = not_null(
        "invoice_no", "stock_code", "quantity", "unit_price", "invoice_date"
    )
    is_total_consistent = (
        100 * F.abs(F.col("line_total") - line_amount())
        <= settings.total_tolerance_cents
    )
    in_date_range = F.col("invoice_date").between(
        timestamp_ntz_literal(settings.earliest_date),
        timestamp_ntz_literal(settings.latest_date),
    )
    is_product_code = full_match("stock_code", settings.product_code_pattern)
    max_quantity = settings.max_quantity
    max_price = settings.max_unit_price
    return [
        Rule("required_columns_not_null", has_required_values, ERROR, "Completeness"),
        Rule("quantity_positive", quantity > 0, ERROR, "Validity"),
        Rule("unit_price_positive", price > 0, ERROR, "Validity"),
        Rule(
            "invoice_no_six_digits",
            full_match("invoice_no", settings.invoice_pattern),
            ERROR,
            "Validity",
        ),
        Rule("no_duplicate_rows", Unique(), ERROR, "Uniqueness"),
        Rule("line_total_consistent", is_total_consistent, ERROR, "Consistency"),
        Rule("invoice_date_in_range", in_date_range, ERROR, "Plausibility"),
        Rule("country_not_empty", not_blank("country"), ERROR, "Completeness"),
        Rule(
            f"quantity_at_most_{max_quantity}",
            quantity <= max_quantity,
            WARNING,
            "Plausibility",
        ),
        Rule(
            f"unit_price_at_most_{max_price}",
            price <= max_price,
            WARNING,
            "Plausibility",
        ),
        Rule("stock_code_looks_like_product", is_product_code, WARNING, "Validity"),
        Rule("customer_id_present", not_null("customer_id"), WARNING, "Completeness"),
    ]
