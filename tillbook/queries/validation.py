"""Data quality queries on staging data: reports, quarantine, failing rows per rule, and rule suggestions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import month_of
from tillbook.functions.text import full_match
from tillbook.operators import distributions, quality, rule_learning
from tillbook.operators.rules import (
    WARNING,
    Rule,
    Unique,
    at_most,
    not_blank,
    not_null,
    sales_rules,
    within,
)
from tillbook.plans.validate import QUARANTINE, quarantine, validate
from tillbook.primitives.grouping import union_all
from tillbook.primitives.scratch import new_work_folder
from tillbook.queries.results import cast_decimals_to_double, add_label_columns
from tillbook.session import run_concurrently
from tillbook.sources.tables import read_table, read_tables


def validate_stage_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate `staged_lines` and `suspect_lines`, and return both saved reports even if validation fails."""
    report_dir = new_work_folder(spark, "validate")

    def validate_source(source: str) -> DataFrame:
        result = validate(
            read_table(spark, data_dir, source), sales_rules(), f"{report_dir}/{source}"
        )
        return add_label_columns(result.findings, source=source)

    reports = run_concurrently(
        spark,
        [
            partial(validate_source, source)
            for source in ("staged_lines", "suspect_lines")
        ],
    )
    return cast_decimals_to_double(union_all(reports))


def quality_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failures in `suspect_lines` by rule and month, to show when an issue occurred."""
    lines_df = read_table(spark, data_dir, "suspect_lines").withColumn(
        "month", month_of("invoice_date")
    )
    return cast_decimals_to_double(
        quality.quality_report(lines_df, sales_rules(), by=["month"]).drop(
            "dimension", "severity"
        )
    )


def quarantine_failed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split `suspect_lines` into valid and quarantined outputs, and return the quarantined rows."""
    outputs = quarantine(
        read_table(spark, data_dir, "suspect_lines"),
        sales_rules(),
        new_work_folder(spark, "quarantine"),
    )
    return cast_decimals_to_double(
        outputs.read(QUARANTINE).drop("has_customer", "invoice_month")
    )


def custom_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard quality report for the `lineitem` shipment table, using custom rules."""
    rules = [
        Rule("shipdate_present", not_null("l_shipdate")),
        Rule("flag_not_blank", not_blank("l_returnflag")),
        Rule("status_pattern", full_match("l_linestatus", "[A-Z]")),
        Rule("quantity_in_range", within("l_quantity", 1, 50)),
        Rule("line_key_unique", Unique(("l_orderkey", "l_linenumber"))),
        Rule("price_in_range", within("l_extendedprice", 0, 100_000), WARNING),
        Rule(
            "tax_within_discount", at_most(F.col("l_tax"), F.col("l_discount")), WARNING
        ),
    ]
    return cast_decimals_to_double(
        quality.quality_report(read_table(spark, data_dir, "lineitem"), rules).drop(
            "dimension"
        )
    )


def suggest_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer quality rules from `staged_lines` and evaluate them against `suspect_lines`."""
    baseline_df, suspect_df = read_tables(
        spark, data_dir, "staged_lines", "suspect_lines"
    )
    return cast_decimals_to_double(
        rule_learning.evaluate_proposals(
            rule_learning.propose_rules(baseline_df), suspect_df
        )
    )


def compute_quantity_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an upper quantity limit per stock code from its sales, excluding outliers by sigma clipping."""
    return distributions.compute_sigma_clipped_limits(
        read_table(spark, data_dir, "invoice_items")
    )


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rules that pass, warn or fail on `suspect_lines`."""
    return quality.count_by_status(
        quality.quality_report(
            read_table(spark, data_dir, "suspect_lines"), sales_rules()
        )
    )


def _find_failing_lines(
    spark: SparkSession, data_dir: str, rule_name: str
) -> DataFrame:
    (rule,) = [rule for rule in sales_rules() if rule.name == rule_name]
    return cast_decimals_to_double(
        quality.find_failing_rows(read_table(spark, data_dir, "suspect_lines"), rule)
    )


def find_lines_missing_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suspect lines missing an invoice number, stock code, quantity, unit price or invoice date."""
    return _find_failing_lines(spark, data_dir, "required_columns_not_null")


def find_lines_with_non_positive_quantity(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return suspect lines with a zero or negative quantity."""
    return _find_failing_lines(spark, data_dir, "quantity_positive")


def find_lines_with_non_positive_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suspect lines with a zero or negative unit price."""
    return _find_failing_lines(spark, data_dir, "unit_price_positive")


def find_lines_with_malformed_invoice_no(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return suspect lines whose invoice number is not six digits."""
    return _find_failing_lines(spark, data_dir, "invoice_no_six_digits")


def find_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate suspect lines, excluding the first occurrence of each."""
    return _find_failing_lines(spark, data_dir, "no_duplicate_rows")


def find_lines_with_total_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suspect lines whose total differs from quantity times unit price by more than one cent."""
    return _find_failing_lines(spark, data_dir, "line_total_consistent")


def find_lines_outside_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suspect lines whose invoice date is outside the valid date range."""
    return _find_failing_lines(spark, data_dir, "invoice_date_in_range")


def find_lines_missing_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suspect lines whose country is null or blank."""
    return _find_failing_lines(spark, data_dir, "country_not_empty")


def find_lines_above_quantity_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suspect lines that exceed the quantity limit."""
    return _find_failing_lines(spark, data_dir, "quantity_at_most_10000")


def find_lines_above_price_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suspect lines that exceed the unit price limit."""
    return _find_failing_lines(spark, data_dir, "unit_price_at_most_1000")


def find_lines_with_non_product_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suspect lines whose stock code does not match the product code pattern."""
    return _find_failing_lines(spark, data_dir, "stock_code_looks_like_product")


def find_lines_missing_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suspect lines without a customer ID."""
    return _find_failing_lines(spark, data_dir, "customer_id_present")
