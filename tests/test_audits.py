"""Test audit checks at their boundary conditions."""

from tests.support import assert_same_rows, create_lines_df
from tillbook import schemas
from tillbook.operators import audits, monitoring


def test_duplicate_orders_match_their_immediate_predecessor(spark):
    basket = [{}, {}, {"stock_code": "10002"}]
    orders = {
        "1": ({}, basket),
        "2": ({}, basket[::-1]),
        "3": ({"invoice_date": "2011-02-11 10:00:00"}, basket),
        "too late": ({"invoice_date": "2011-02-12 10:00:00.5"}, basket),
        "other counts": ({}, [{}, {"stock_code": "10002"}, {"stock_code": "10002"}]),
        "other customer": ({"customer_id": 2}, basket),
        "anonymous": ({"customer_id": None}, basket),
        "anonymous too": ({"customer_id": None}, basket),
    }
    headers = [
        header | {"invoice_no": invoice_no}
        for invoice_no, (header, _) in orders.items()
    ]
    items = [
        item | {"invoice_no": invoice_no}
        for invoice_no, (_, order_items) in orders.items()
        for item in order_items
    ]
    duplicates_df = audits.find_duplicate_orders(
        create_lines_df(spark, *headers, schema=schemas.INVOICES),
        create_lines_df(spark, *items),
    )
    assert_same_rows(duplicates_df, [("2", "1", 1, 0, 15), ("3", "2", 1, 86_400, 15)])


def test_price_at_threshold_is_not_an_outlier(spark):
    prices = ["0", "0.4999", "0.5", "2.4999", "2.5001", "12.5", "12.5001"]
    items_df = create_lines_df(
        spark,
        *[{"unit_price": price} for price in prices],
        schema=schemas.INVOICE_ITEMS,
    )
    outliers_df = audits.find_price_outliers(
        items_df, create_lines_df(spark, {}, schema=schemas.PRODUCTS)
    )
    assert_same_rows(
        outliers_df.selectExpr("string(unit_price)", "direction"),
        [("0.4999", "low"), ("12.5001", "high")],
    )


def test_delivery_is_duplicate_only_if_all_lines_match(spark):
    null_description_line = {"stock_code": "X", "description": None}
    deliveries = {
        1: [{}, null_description_line],
        2: [null_description_line, {"invoice_date": "2/10/2011 10:00"}],
        3: [{}, {"stock_code": None, "description": "X"}],
    }
    rows = [
        line | {"batch_id": batch_id}
        for batch_id, lines in deliveries.items()
        for line in lines
    ]
    overlap_df = monitoring.compute_delivery_overlap(
        create_lines_df(spark, *rows, schema=schemas.DELIVERED_LINES)
    )
    assert_same_rows(
        overlap_df.select("batch_id", "new_lines", "copy_of"),
        [(1, 2, None), (2, 0, 1), (3, 1, None)],
    )
