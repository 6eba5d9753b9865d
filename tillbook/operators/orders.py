"""Base views for sales analysis: order-level totals, and line items joined to their invoice headers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.primitives.grouping import lookup_join


def compute_invoice_amounts(items: DataFrame) -> DataFrame:
    """Return the total `amount` per invoice. Pre-aggregating avoids joining individual lines to headers."""
    return items.groupBy("invoice_no").agg(F.sum("line_total").alias("amount"))


def orders(invoices: DataFrame, items: DataFrame) -> DataFrame:
    """Return the header and total `amount` of each invoice that has items."""
    return invoices.join(compute_invoice_amounts(items), "invoice_no")


def build_customer_orders(invoices: DataFrame, items: DataFrame) -> DataFrame:
    """Return the header and total `amount` of each invoice with a customer ID, using 0 if it has no items."""
    customer_invoices = invoices.dropna(subset="customer_id")
    return customer_invoices.join(
        compute_invoice_amounts(items), "invoice_no", "left"
    ).withColumn("amount", F.zeroifnull("amount"))


def join_invoice_headers(invoices: DataFrame, items: DataFrame) -> DataFrame:
    """Add the invoice date, customer and country to each item, dropping items with no matching invoice."""
    return lookup_join(items, invoices, ["invoice_no"])
