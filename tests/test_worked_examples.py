"""Query tests for ties, nulls and boundary values, using synthetic tables small enough to verify by hand.

Each row is specified as overrides of a valid default line: 2 red mugs (10001) at 2.50 on invoice 500001
for customer 1, France, dated 2011-02-10 10:00.
"""

import math
from datetime import date, datetime, timedelta

import pytest

from tests.support import assert_same_rows, create_df, collect_tuples, write_tables
from tillbook.queries.directory import all_queries

SOLD_AT = datetime(2011, 2, 10, 10)


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: all_queries()[name](
        spark, write_tables(tmp_path, **tables)
    )


def make_rows_with_values(column, *values, **overrides):
    return [{column: value} | overrides for value in values]


def sales(*orders):
    """Build invoice and item rows for single-line orders given as (date, amount[, overrides]) tuples."""
    rows = [
        {"invoice_no": str(index), "invoice_date": invoice_date, "line_total": amount}
        | dict(*overrides)
        for index, (invoice_date, amount, *overrides) in enumerate(orders)
    ]
    return {"invoices": rows, "invoice_items": rows}


def make_refund(invoice_date, amount, **overrides):
    return {
        "invoice_no": "C1",
        "invoice_date": invoice_date,
        "quantity": -1,
        "line_total": amount,
    } | overrides


def test_profiles_report_on_uncleaned_feed(run):
    feed = [
        *[{"customer_id": None}] * 3,
        {
            "invoice_no": "C1",
            "quantity": -4,
            "unit_price": 0,
            "description": " ",
            "invoice_date": "1/2/2011 9:05",
        },
        {
            "invoice_no": " C2",
            "quantity": 0,
            "unit_price": None,
            "country": "France ",
            "invoice_date": "soon",
        },
        {"invoice_no": None, "quantity": None, "description": None, "stock_code": "m"},
    ]
    nulls_df = run("profile_nulls", raw_lines=feed).filter("null_count > 0")
    single_nulls = [
        (name, 1, 16.67)
        for name in ("invoice_no", "description", "quantity", "unit_price")
    ]
    assert_same_rows(nulls_df, [*single_nulls, ("customer_id", 3, 50)])
    assert collect_tuples(run("profile_duplicates")) == [(2, 33.33)]
    assert_same_rows(
        run("profile_numeric"), [("quantity", -4, 2, 0.4), ("unit_price", 0, 2.5, 2)]
    )
    assert collect_tuples(run("profile_anomalies")) == [(1, 1, 1)]
    assert collect_tuples(run("profile_date_range")) == [
        (datetime(2011, 1, 2, 9, 5), SOLD_AT)
    ]
    assert_same_rows(
        run("profile_distinct"), [("customer_id", 1), ("stock_code", 2), ("country", 2)]
    )
    metrics = {
        (row.metric, row.column_name): row.value
        for row in run("profile_raw_feed").collect()
    }
    assert (
        metrics["duplicate_rows", "*"],
        metrics["null_count", "customer_id"],
        metrics["mean", "quantity"],
    ) == (2, 3, 0.4)


def test_rejections_count_distinct_lines_by_first_reason(run):
    feed = make_rows_with_values(
        "description", "", " ", None, quantity=-1, unit_price=0
    )
    feed += [
        {"unit_price": 0},
        {"quantity": -1},
        {"quantity": -1, "invoice_no": "C1"},
        {"quantity": 0},
    ]
    reasons = [
        ("missing_description", 2),
        ("negative_quantity_not_cancellation", 1),
        ("price_zero_or_negative", 1),
    ]
    assert collect_tuples(run("clean_reject_reasons", raw_lines=feed)) == reasons
    expected_audit = [
        ("rejected_negative_quantity", *reason_count)
        for reason_count in [(None, 3), *reasons[:2]]
    ]
    assert_same_rows(run("clean_audit").filter("row_count > 0"), expected_audit)


def test_missing_description_is_imputed_with_mode_breaking_ties_alphabetically(run):
    feed = make_rows_with_values("description", "B", "B", "A") + [
        {"description": None},
        {"description": "", "unit_price": 0},
    ]
    result_df = run(
        "repair_missing_descriptions",
        raw_lines=[*feed, {"description": None, "stock_code": "2"}],
    )
    expected = [
        ("A", "recovered"),
        ("A", "price_zero_or_negative"),
        (None, "missing_description"),
    ]
    assert_same_rows(result_df.select("description", "outcome"), expected)


def test_single_nonconforming_value_widens_inferred_csv_type(run):
    lines = ["header", '1,1,NA,1,x,1,"",x', "2,2 ,,-2,x,2.5,7,x", "too,short"]
    records = [
        {"record_id": i, "file_name": "f", "line_no": i, "record_text": line}
        for i, line in enumerate(lines, 1)
    ]
    inferred = {
        row.column_name: row[2:]
        for row in run("infer_csv_types", csv_records=records).collect()
    }
    assert [
        inferred[name]
        for name in (
            "stock_code",
            "description",
            "quantity",
            "unit_price",
            "customer_id",
        )
    ] == [
        ("text", 2, 0),
        ("empty", 2, 2),
        ("integer", 2, 0),
        ("decimal", 2, 0),
        ("integer", 2, 1),
    ]


def test_drift_requires_previous_calendar_month(run):
    staged = make_rows_with_values(
        "quantity", 1, 1, 2, 4, invoice_date="2011-01-05"
    ) + make_rows_with_values("quantity", 2, 3, None)
    result_df = run(
        "drift_by_month", staged_lines=[*staged, {"invoice_date": "2011-04-01"}]
    )
    assert_same_rows(
        result_df,
        [("quantity", "2011-02", 2, 4, 0.5), ("unit_price", "2011-02", 3, 4, 0)],
    )


def test_quality_report_groups_undated_lines_under_null_month(run):
    result_df = run(
        "quality_by_month",
        suspect_lines=[{}, {}, {"customer_id": None}, {"invoice_date": None}],
    )
    assert result_df.count() == 24
    assert_same_rows(
        result_df.filter("status != 'PASS'"),
        [
            ("2011-02", "no_duplicate_rows", 3, 1, 66.67, "FAIL"),
            ("2011-02", "customer_id_present", 3, 1, 66.67, "WARN"),
            (None, "required_columns_not_null", 1, 1, 0, "FAIL"),
        ],
    )


def test_custom_rules_use_inclusive_bounds_and_allow_null_but_not_nan(
    spark, run, tmp_path
):
    key_ddl = "l_orderkey long, l_linenumber int, l_shipdate timestamp_ntz, l_returnflag string, l_linestatus string"
    measure_ddl = (
        "l_quantity double, l_extendedprice double, l_tax double, l_discount double"
    )
    rows = [
        (1, None, SOLD_AT, "R", "O", 50.0, 0.0, 0.1, 0.1),
        (1, None, SOLD_AT, " ", "O\n", None, 100_000.01, None, math.nan),
        (2, 1, SOLD_AT, "R", None, math.nan, 1.0, 0.0, math.nan),
    ]
    create_df(spark, f"{key_ddl}, {measure_ddl}", rows).write.parquet(
        f"{tmp_path}/lineitem.parquet"
    )
    single_failures = [
        (name, 1, "FAIL")
        for name in ("flag_not_blank", "quantity_in_range", "line_key_unique")
    ]
    single_failures += [
        (name, 1, "WARN") for name in ("price_in_range", "tax_within_discount")
    ]
    result_df = run("custom_rule_report").select("rule_name", "rows_failed", "status")
    assert_same_rows(
        result_df,
        [
            ("shipdate_present", 0, "PASS"),
            ("status_pattern", 2, "FAIL"),
            *single_failures,
        ],
    )


def test_invoice_consistency_counts_null_customer_and_allows_exactly_one_hour(run):
    lines = make_rows_with_values(
        "invoice_date", "2011-02-10 10:00", "2011-02-10 11:00", None
    )
    lines += make_rows_with_values(
        "customer_id", 1, None, invoice_no="2"
    ) + make_rows_with_values("country", "a", "b", invoice_no=None)
    result_df = run(
        "check_invoice_consistency", suspect_lines=lines + [{"invoice_no": "3"}] * 2
    )
    assert_same_rows(
        result_df, [("500001", 3, 1, 1, 3600, False), ("2", 2, 2, 1, 0, True)]
    )


def test_diff_matches_lines_one_to_one_even_when_totals_match(run):
    staged = make_rows_with_values("invoice_no", "same", "copy", "swap", "new") + [
        {"invoice_no": "new", "line_total": None}
    ]
    stored = make_rows_with_values("invoice_no", "same", "copy", "copy", "other") + [
        {"invoice_no": "swap", "stock_code": "2"}
    ]
    assert_same_rows(
        run("diff_staged_against_stored", staged_lines=staged, invoice_items=stored),
        [
            ("same", 0, 0, 0, "same"),
            ("copy", 0, 1, -5, "different"),
            ("swap", 1, 1, 0, "different"),
            ("new", 2, 0, 5, "not_stored"),
        ],
    )


def test_non_products_are_selected_by_is_product_flag(run):
    products = make_rows_with_values(
        "stock_code", "m", "M", "10002", is_product=0, description=None
    ) + [{"stock_code": "POST"}]
    assert collect_tuples(run("list_non_products", products=products)) == [
        ("10002", None),
        ("M", None),
        ("m", None),
    ]


def test_write_offs_are_valued_at_median_price(run):
    feed = make_rows_with_values(
        "unit_price", 1, 2, 4, 9, None
    ) + make_rows_with_values("quantity", -1, -1, -4)
    feed += [
        {"quantity": -3, "stock_code": None, "invoice_date": None},
        {"quantity": -7, "invoice_no": "C1"},
    ]
    result_df = run("stock_write_offs", raw_lines=feed)
    assert_same_rows(
        result_df, [("10001", "2011-02", 2, 5, 15), (None, None, 1, 3, None)]
    )


def test_gap_detection_uses_only_valid_sale_invoice_numbers(run):
    feed = make_rows_with_values(
        "invoice_no",
        "000009",
        " 000010",
        "000010",
        "000012",
        "C000013",
        "00014",
        None,
        "999999",
    )
    assert_same_rows(
        run("invoice_number_gaps", raw_lines=feed),
        [(11, 11, 1), (13, 999_998, 999_986)],
    )


def test_lateness_uses_first_arrival_of_each_line(run):
    arrivals = make_rows_with_values(
        "received_at", "2011-02-10 12:59", "2011-03-01"
    ) + [{"invoice_date": None}]
    arrivals.append({"quantity": 3, "received_at": "2011-02-11 10:00"})
    assert collect_tuples(run("delivery_lateness", arriving_lines=arrivals)) == [
        ("2011-02", 2, 2, 24, 24, 24)
    ]


def test_single_order_on_low_volume_weekday_does_not_alert(run):
    orders_by_day = {day: 0 if day % 7 == 5 else 10 for day in range(35)} | {
        30: 0,
        31: 31,
        32: 30,
        33: 1,
    }
    start_date = datetime(2011, 1, 3)
    staged = [
        {
            "invoice_no": f"{day}-{order}",
            "invoice_date": start_date + timedelta(day),
            "quantity": line,
        }
        for day, count in orders_by_day.items()
        for order in range(count)
        for line in range(20)
    ]
    alerts_df = run("daily_volume_alerts", staged_lines=staged).dropna()
    assert_same_rows(
        alerts_df,
        [(date(2011, 2, 2), 0, 200, "low"), (date(2011, 2, 3), 620, 200, "high")],
    )


@pytest.mark.parametrize("huge_day", [3, 23])
def test_outlier_invoice_does_not_suppress_low_volume_alert(run, huge_day):
    start_date = datetime(2011, 1, 3)
    staged = [
        {
            "invoice_no": f"{day}-{line % 10}",
            "invoice_date": start_date + timedelta(day),
        }
        for day in range(35)
        for line in range(0 if day == 30 else 50)
    ]
    staged += [
        {"invoice_no": "huge", "invoice_date": start_date + timedelta(huge_day)}
    ] * 1_000
    assert_same_rows(
        run("daily_volume_alerts", staged_lines=staged).dropna(),
        [(date(2011, 2, 2), 0, 50, "low")],
    )


def test_most_frequent_country_spelling_is_canonical(run):
    result_df = run(
        "country_spellings",
        raw_lines=make_rows_with_values(
            "country", "eire", "eire", " Eire", "Spain", "SPAIN", None
        ),
    )
    assert_same_rows(
        result_df,
        [
            ("eire", "eire", 2),
            (" Eire", "eire", 1),
            ("Spain", "SPAIN", 1),
            ("SPAIN", "SPAIN", 1),
        ],
    )


def test_refund_is_attributed_to_latest_prior_sale(run):
    refunds = [
        make_refund("2011-02-01", -1),
        make_refund("2011-03-09", -2),
        make_refund("2011-01-01", -4),
        make_refund(None, -8),
    ]
    tables = sales(("2011-01-05", 10), ("2011-02-01", 20), ("2011-04-01", 40))
    assert_same_rows(
        run("restated_net_revenue", cancellation_items=refunds, **tables),
        [
            ("2011-01", 10, 0, -4, 6),
            ("2011-02", 20, -3, 0, 17),
            ("2011-04", 40, 0, 0, 40),
            (None, 0, 0, -8, -8),
        ],
    )


def test_revenue_bridge_classifies_each_line_once(run):
    result_df = run(
        "net_revenue_bridge",
        invoices=[{}],
        products=[{}, {"stock_code": "POST", "is_product": 0}],
        invoice_items=[{}, {}, {"stock_code": "POST"}, {"invoice_no": "lost"}],
        cancellation_items=[
            make_refund(None, None, stock_code=None),
            make_refund(None, -1, stock_code="REBATE"),
        ],
    )
    expected_sales = [
        ("sale", "product", 2, 1, 10),
        ("sale", "non_product", 1, 1, 5),
        ("orphan_sale", "product", 1, 1, 5),
    ]
    assert_same_rows(result_df, [*expected_sales, ("cancel", "unlisted", 2, 1, -1)])


def test_cube_distinguishes_null_country_from_subtotal(run):
    staged = [{"invoice_date": "2011-01-31"}, {"country": None}]
    assert_same_rows(
        run(
            "net_revenue_cube",
            staged_lines=staged,
            staged_cancellations=[make_refund(None, -1, customer_id=2)],
        ),
        [
            ("month_country", "2011-01", "France", 5, 0, 5, 1, 1),
            ("month_country", "2011-01", None, 5, 0, 5, 1, 1),
            ("month_country", None, "France", 0, -1, -1, 0, 0),
            ("month", "2011-01", None, 10, 0, 10, 1, 1),
            ("month", None, None, 0, -1, -1, 0, 0),
            ("country", None, "France", 5, -1, 4, 1, 1),
            ("country", None, None, 5, 0, 5, 1, 1),
            ("all", None, None, 10, -1, 9, 1, 1),
        ],
    )


def test_month_to_date_uses_day_of_latest_sale_as_cutoff(run):
    tables = sales(
        ("2011-01-09 23:59", 8),
        ("2011-01-10", 100),
        ("2011-02-01", "7.99"),
        ("2011-04-09", 1),
    )
    assert_same_rows(
        run("month_to_date_comparison", **tables),
        [
            ("2011-01", 9, 108, 8, None),
            ("2011-02", 9, 7.99, 7.99, -0.13),
            ("2011-04", 9, 1, 1, None),
        ],
    )


def test_rolling_sum_covers_seven_calendar_days(run):
    refunds = [make_refund("2011-01-08", -1), make_refund(None, -50)]
    result_df = run(
        "daily_net_revenue", cancellation_items=refunds, **sales(("2011-01-01", 10))
    ).orderBy("day")
    assert collect_tuples(result_df.drop("day")) == [
        (10, 10, 10),
        *[(0, 10, 10)] * 6,
        (-1, -1, 9),
    ]


def test_order_value_percentiles_are_not_interpolated(run):
    result_df = run(
        "order_value_percentiles",
        **sales(*[("2011-01-01", amount) for amount in (1, 2, 2, 7, 90)]),
    )
    assert collect_tuples(result_df) == [("2011-01", 5, 2, 2, 7, 90, 90)]


def test_price_volume_mix_includes_months_without_sales(run):
    tables = sales(
        ("2011-01-01", 10), ("2011-02-01", 18, {"quantity": 3}), ("2011-05-01", 7)
    )
    assert collect_tuples(
        run("price_volume_mix", products=[{}], **tables).orderBy("month")
    ) == [
        ("2011-02", 10, 5, 3, 0, 0, 18),
        ("2011-03", 18, 0, 0, 0, -18, 0),
        ("2011-04", 0, 0, 0, 0, 0, 0),
        ("2011-05", 0, 0, 0, 7, 0, 7),
    ]


def test_product_with_only_cancellations_is_flagged(run):
    tables = {
        "invoice_items": [{}] * 8,
        "cancellation_items": [{}] + [{"stock_code": "2"}] * 50,
    }
    result_df = run(
        "product_cancellation_rates",
        products=make_rows_with_values("stock_code", "10001", "2", "idle"),
        **tables,
    )
    assert_same_rows(
        result_df, [("10001", 8, 1, 12.5, 1, False), ("2", 0, 50, None, 0, True)]
    )


def test_tied_customers_get_equal_rfm_scores(run):
    orders = [
        ("2011-01-01", 5, {"customer_id": customer_id}) for customer_id in (1, 2, 3)
    ]
    tables = sales(
        *orders,
        ("2011-01-08 23:00", 1, {"customer_id": 3}),
        ("2011-01-10", 1, {"customer_id": None}),
    )
    result_df = run(
        "customer_rfm_scores",
        cancellation_items=[make_refund(None, -4, customer_id=3)],
        **tables,
    )
    assert_same_rows(
        result_df, [(1, 9, 1, 5, 1, 1, 2), (2, 9, 1, 5, 1, 1, 2), (3, 2, 2, 2, 4, 4, 1)]
    )


def test_cohorts_and_movements_include_inactive_months(run):
    orders = [
        ("2011-01-01", 5, {"customer_id": customer_id}) for customer_id in (1, 2, 3)
    ]
    tables = sales(
        *orders,
        ("2011-03-01", 2),
        ("2011-03-02", 2),
        ("2011-09-01", 9, {"customer_id": None}),
    )
    expected_retention = [
        ("2011-01", 0, 3, 3, 100, 15),
        ("2011-01", 1, 3, 0, 0, 0),
        ("2011-01", 2, 3, 1, 33.33, 4),
    ]
    assert_same_rows(run("cohort_retention", **tables), expected_retention)
    expected_movements = [
        ("2011-01", 3, 0, 0, 0),
        ("2011-02", 0, 0, 0, 3),
        ("2011-03", 0, 0, 1, 0),
        ("2011-04", 0, 0, 0, 1),
    ]
    assert_same_rows(run("customer_movements"), expected_movements)


def test_customer_statement_sorts_sales_first_and_undated_entries_last(run):
    refunds = [
        make_refund("2011-01-01", -1, invoice_no="!"),
        make_refund("2011-05-01", -2, invoice_no="!"),
        make_refund(None, -4),
    ]
    result_df = run(
        "customer_statements",
        cancellation_items=refunds,
        **sales(("2011-01-01", 10), ("2011-02-01", 20)),
    )
    entries_df = result_df.orderBy("entry_no").select("invoice_no", "amount", "balance")
    assert collect_tuples(entries_df) == [
        ("0", 10, 10),
        ("!", -3, 7),
        ("1", 20, 27),
        ("C1", -4, 23),
    ]


def test_top_ten_products_break_ties_by_stock_code(run):
    codes = list("kjihgfedcbA")
    tables = sales(
        *[("2011-01-01", 5, {"stock_code": code}) for code in [*codes, "? unlisted"]]
    )
    result_df = run(
        "top_products_by_country_month",
        products=make_rows_with_values("stock_code", *codes),
        **tables,
    )
    assert_same_rows(
        result_df.select("place", "stock_code"), list(enumerate("Abcdefghij", 1))
    )


def test_abc_class_thresholds_are_inclusive(run):
    gross_by_code = {"a": 80, "b": 15, "c": 5, "d": 80}
    result_df = run(
        "product_abc_classes",
        products=make_rows_with_values("stock_code", *gross_by_code, "idle"),
        invoice_items=[
            {"stock_code": code, "line_total": amount}
            for code, amount in gross_by_code.items()
        ],
        cancellation_items=[make_refund(None, -90, stock_code="d")],
    )
    expected = [("a", 1, 1, "A"), ("b", 3, 2, "B"), ("c", 4, 3, "C"), ("d", 2, 4, "C")]
    assert_same_rows(result_df.drop("gross_revenue", "net_revenue"), expected)


def test_reverted_description_starts_new_version(run):
    observations = [(1, "B"), (1, "A"), (5, "A"), (6, "B"), (9, "A")]
    staged = [
        {"invoice_date": f"2011-01-0{day}", "description": description}
        for day, description in observations
    ]
    v1_start, v2_start, v3_start = (date(2011, 1, day) for day in (1, 6, 9))
    result_df = run("description_history", staged_lines=staged).drop("stock_code")
    assert_same_rows(
        result_df,
        [
            (1, "A", v1_start, v2_start),
            (2, "B", v2_start, v3_start),
            (3, "A", v3_start, None),
        ],
    )
