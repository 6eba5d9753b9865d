import statistics

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df, create_lines_df
from tillbook.operators import quality, rule_learning
from tillbook.operators.distributions import compute_sigma_clipped_limits
from tillbook.operators.rules import (
    ERROR,
    FunctionalDependency,
    Rule,
    Unique,
    rules_from_toml,
    sales_rules,
)
from tillbook.plans.validate import PASSED, quarantine
from tillbook.queries import validation
from tillbook.queries.directory import all_queries
from tillbook.settings import Settings
from tillbook.sources.tables import read_table

# Rule name -> (overrides to a valid line that must fail the rule, overrides that must pass it).
CASES = {
    "required_columns_not_null": (
        [{"quantity": None}, {"stock_code": None}],
        [{"customer_id": None, "description": None}],
    ),
    "quantity_positive": ([{"quantity": 0}], [{"quantity": None}]),
    "unit_price_positive": ([{"unit_price": "0"}], [{"unit_price": None}]),
    "invoice_no_six_digits": (
        [{"invoice_no": bad} for bad in ("12345", "1234567", None)],
        [{"invoice_no": "000001"}],
    ),
    "no_duplicate_rows": ([{}, {}], [{}, {"country": "Spain"}]),
    "line_total_consistent": (
        [{"line_total": "5.02"}],
        [{"line_total": "4.99"}, {"line_total": None}],
    ),
    "invoice_date_in_range": (
        [
            {"invoice_date": "2010-11-30 23:59:59"},
            {"invoice_date": "2011-12-10 00:00:00"},
        ],
        [
            {"invoice_date": "2010-12-01 00:00:00"},
            {"invoice_date": "2011-12-09 23:59:59"},
        ],
    ),
    "country_not_empty": (
        [{"country": blank} for blank in (None, "", "\t")],
        [{"country": "Unspecified"}],
    ),
    "quantity_at_most_10000": ([{"quantity": 10_001}], [{"quantity": 10_000}]),
    "unit_price_at_most_1000": ([{"unit_price": "1000.01"}], [{"unit_price": "1000"}]),
    "stock_code_looks_like_product": (
        [{"stock_code": "10001ABC"}, {"stock_code": None}],
        [{"stock_code": "10001ab"}],
    ),
    "customer_id_present": ([{"customer_id": None}], [{"customer_id": 0}]),
}


@pytest.mark.parametrize("name", CASES)
def test_rule_boundary_values(spark, name):
    (rule,) = [rule for rule in sales_rules() if rule.name == name]
    invalid, valid = CASES[name]
    assert_same_rows(
        quality.find_failing_rows(create_lines_df(spark, *invalid, *valid), rule),
        create_lines_df(spark, *invalid),
    )


def test_failing_row_queries_match_report_counts(spark, odd_tables):
    report = quality.quality_report(
        read_table(spark, odd_tables, "suspect_lines"), sales_rules()
    ).collect()
    rule_queries = [
        query for name, query in all_queries().items() if name.startswith("lines_")
    ]
    assert [query(spark, odd_tables).count() for query in rule_queries] == [
        row.rows_failed for row in report
    ]


def test_rule_thresholds_come_from_settings(spark):
    report = quality.quality_report(
        create_lines_df(spark, {}),
        sales_rules(Settings(max_quantity=1, latest_date="2011-01-01")),
    )
    failed_rules = report.filter("rows_failed > 0").select("rule_name", "status")
    assert_same_rows(
        failed_rules,
        [("invoice_date_in_range", "FAIL"), ("quantity_at_most_1", "WARN")],
    )


def test_status_uses_failure_count_not_rounded_pass_rate(spark):
    report = quality.quality_report(
        spark.range(100_000), [Rule("positive", F.col("id") > 0)]
    )
    assert_same_rows(
        report.select("rows_failed", "pass_rate", "status"), [(1, 100, "FAIL")]
    )


def test_functional_dependency_and_unique_key_rules(spark):
    df = create_df(
        spark,
        "code string, name string",
        [("a", "x"), ("a", "x"), ("a", None), (None, "x"), (None, "y")],
    )
    rules = [
        Rule("one_name", FunctionalDependency("name", key="code")),
        Rule("one_row", Unique(("code",))),
    ]
    assert_same_rows(
        quality.quality_report(df, rules).select("rule_name", "rows_failed"),
        [("one_name", 1), ("one_row", 3)],
    )
    with pytest.raises(ValueError, match="key of its own"):
        quality.label_failures(df, rules)


def test_non_quarantined_rows_pass_all_error_rules(spark, odd_tables, tmp_path):
    outputs = quarantine(
        read_table(spark, odd_tables, "suspect_lines"), sales_rules(), str(tmp_path)
    )
    report = quality.quality_report(outputs.read(PASSED), sales_rules()).collect()
    assert all(
        row.rows_checked > 0 and row.rows_failed == 0
        for row in report
        if row.severity == ERROR
    )
    assert any(row.status == "WARN" for row in report)


def test_proposed_rules_pass_on_reference_data(spark, each_tables):
    reference_df = read_table(spark, each_tables, "staged_lines")
    report = rule_learning.evaluate_proposals(
        rule_learning.propose_rules(reference_df), reference_df
    ).collect()
    assert report and {row.status for row in report} == {"PASS"}


def test_proposed_rules_detect_violations_in_suspect_lines(spark, medium_tables):
    failed_rules = {
        row.rule_name
        for row in validation.suggest_quality_rules(spark, medium_tables).collect()
        if row.rows_failed
    }
    assert {
        "quantity_range",
        "invoice_no_pattern",
        "country_values",
        "country_dependency_on_invoice_no",
        "row_unique",
    } <= failed_rules


@pytest.mark.parametrize("values_per_pass", [2, 1_000])
def test_sigma_clipping_iterates_until_convergence(spark, values_per_pass):
    quantities = {
        "cascade": [*[1] * 300, *[2] * 100, 30, 31, 32, 1_000, 10**6, 10**18],
        "on_the_limit": [*[1] * 16, 18],
        "just_beyond": [*[1] * 17, 2],
        "constant": [7, 7, 0, -7],
    }
    items = create_df(
        spark,
        "stock_code string, quantity long",
        [(code, q) for code, values in quantities.items() for q in values],
    )
    inliers = quantities["cascade"][:400]
    expected = [
        (
            "cascade",
            400,
            6,
            4,
            statistics.mean(inliers) + 4 * statistics.pstdev(inliers),
        ),
        ("on_the_limit", 17, 0, 0, 18.0),
        ("just_beyond", 17, 1, 1, 1.0),
        ("constant", 2, 0, 0, 7.0),
    ]
    assert_same_rows(
        compute_sigma_clipped_limits(items, values_per_pass=values_per_pass), expected
    )


@pytest.mark.parametrize("choices", [50, 51, 200])
def test_allowed_values_rule_is_learned_and_applied_at_any_cardinality(
    spark, tmp_path, choices
):
    reference_df = spark.range(20 * choices).select(
        F.format_string("shop %03d", F.col("id") % choices).alias("shop")
    )
    (tmp_path / "rules.toml").write_text(
        rule_learning.proposals_to_toml(rule_learning.propose_rules(reference_df))
    )
    (rule,) = [
        rule
        for rule in rules_from_toml(str(tmp_path / "rules.toml"))
        if rule.name == "shop_values"
    ]
    new_df = create_df(
        spark,
        "shop string",
        [("shop 000",), (f"shop {choices - 1:03d}",), (None,), *[("shop 999",)] * 2],
    )
    assert_same_rows(
        quality.quality_report(new_df, [rule]).select("rows_checked", "rows_failed"),
        [(5, 2)],
    )
    assert_same_rows(quality.find_failing_rows(new_df, rule), [("shop 999",)] * 2)
