"""Test cancellation matching and allocation against sequential reference implementations."""

from collections import Counter, defaultdict

import pytest

from tests.support import assert_same_rows, read_table_rows
from tillbook.queries.cancellations import allocate_cancellations, mirrored_orders

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def sort_by_invoice_date(rows):
    valid_rows = [
        row
        for row in rows
        if None
        not in (
            row["invoice_date"],
            row["customer_id"],
            row["stock_code"],
            row["quantity"],
        )
    ]
    return sorted(valid_rows, key=lambda row: (row["invoice_date"], row["invoice_no"]))


def read_sales_and_cancellations(data_dir):
    headers = {row["invoice_no"]: row for row in read_table_rows(data_dir, "invoices")}
    sales = [
        row | headers[row["invoice_no"]]
        for row in read_table_rows(data_dir, "invoice_items")
        if row["invoice_no"] in headers
    ]
    return (
        [row for row in sort_by_invoice_date(sales) if row["quantity"] > 0],
        [
            row
            for row in sort_by_invoice_date(
                read_table_rows(data_dir, "cancellation_items")
            )
            if row["quantity"] < 0
        ],
    )


def test_mirrored_orders_pairs_cancellation_with_latest_unmatched_sale(
    spark, each_tables
):
    sales, cancellations = read_sales_and_cancellations(each_tables)
    unmatched_sales, expected = defaultdict(list), []
    for sale in sales:
        unmatched_sales[
            sale["customer_id"],
            sale["stock_code"],
            sale["quantity"],
            sale["unit_price"],
        ].append(sale)
    for cancellation in cancellations:
        customer_id, stock_code, quantity, price = key = (
            cancellation["customer_id"],
            cancellation["stock_code"],
            -cancellation["quantity"],
            cancellation["unit_price"],
        )
        if prior_sales := [
            sale
            for sale in unmatched_sales[key]
            if sale["invoice_date"] <= cancellation["invoice_date"]
        ]:
            unmatched_sales[key].remove(prior_sales[-1])
            invoice_fields = [
                row[name]
                for row in (prior_sales[-1], cancellation)
                for name in ("invoice_no", "invoice_date")
            ]
            expected.append(
                (customer_id, stock_code, *invoice_fields, quantity, float(price))
            )
    assert len(expected) > 10
    assert_same_rows(mirrored_orders(spark, each_tables), expected)


def test_allocates_cancellations_in_fifo_order(spark, each_tables):
    sales, cancellations = read_sales_and_cancellations(each_tables)
    balances = defaultdict(Counter)
    expected = Counter()
    for sale in sales:
        balances[sale["customer_id"], sale["stock_code"]][
            sale["invoice_date"], sale["invoice_no"]
        ] += sale["quantity"]
    for cancellation in cancellations:
        key, unallocated = (
            cancellation["customer_id"],
            cancellation["stock_code"],
        ), -cancellation["quantity"]
        for (invoice_date, invoice_no), available in balances[key].items():
            allocated = (
                min(available, unallocated)
                if invoice_date <= cancellation["invoice_date"]
                else 0
            )
            balances[key][invoice_date, invoice_no] -= allocated
            unallocated -= allocated
            expected[*key, cancellation["invoice_no"], invoice_no] += allocated
        expected[*key, cancellation["invoice_no"], None] += unallocated
    assert_same_rows(
        allocate_cancellations(spark, each_tables),
        [(*key, units) for key, units in expected.items() if units],
    )
