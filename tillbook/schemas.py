"""Schemas for the raw feeds, staging files and warehouse tables.

Monetary columns are decimals, so sums do not depend on row order. Timestamps use TimestampNTZ, so
results do not depend on the session time zone.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PRICE = DecimalType(12, 4)
MONEY = DecimalType(18, 2)
# Wide enough for any quantity times any price. Line totals use this type until they are stored.
LINE_AMOUNT = DecimalType(29, 2)
MONEY_SUM = DecimalType(36, 2)

COLUMN_TYPES: dict[str, DataType] = {
    "invoice_no": StringType(),
    "stock_code": StringType(),
    "description": StringType(),
    "quantity": LongType(),
    "invoice_date": TimestampNTZType(),
    "unit_price": PRICE,
    "customer_id": LongType(),
    "country": StringType(),
    "has_customer": BooleanType(),
    "line_total": MONEY,
    "invoice_month": StringType(),
    "reject_reason": StringType(),
    "is_product": IntegerType(),
    "batch_id": LongType(),
    "received_at": TimestampNTZType(),
    "record_id": LongType(),
    "file_name": StringType(),
    "line_no": IntegerType(),
    "record_text": StringType(),
}


def build_schema(*names: str, **type_overrides: DataType) -> StructType:
    """Build a schema for the named columns from `COLUMN_TYPES`, with `type_overrides` taking precedence."""
    types = COLUMN_TYPES | type_overrides
    return StructType([StructField(name, types[name]) for name in names])


LINE_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
)

RAW_LINES = build_schema(*LINE_COLUMNS, invoice_date=StringType())
DELIVERED_LINES = build_schema(
    "batch_id", "received_at", *LINE_COLUMNS, invoice_date=StringType()
)
CSV_RECORDS = build_schema("record_id", "file_name", "line_no", "record_text")

STAGE_LINES = build_schema(*LINE_COLUMNS, "has_customer", "line_total", "invoice_month")
CLEANED_LINES = build_schema(*STAGE_LINES.names, line_total=LINE_AMOUNT)
REJECTED_LINES = build_schema(*LINE_COLUMNS, "has_customer", "reject_reason")

CUSTOMERS = build_schema("customer_id")
PRODUCTS = build_schema("stock_code", "description", "is_product")
INVOICES = build_schema("invoice_no", "invoice_date", "customer_id", "country")
INVOICE_ITEMS = build_schema(
    "invoice_no", "stock_code", "quantity", "unit_price", "line_total"
)
CANCELLATION_ITEMS = build_schema(
    "invoice_no",
    "invoice_date",
    "customer_id",
    "stock_code",
    "quantity",
    "unit_price",
    "line_total",
)

WAREHOUSE_TABLES = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "invoices": INVOICES,
    "invoice_items": INVOICE_ITEMS,
    "cancellation_items": CANCELLATION_ITEMS,
}

# Range partitioning key of each stored table.
# `customers` has none: versions record the range bounds, which would retain customer IDs after erasure.
STORAGE_KEYS = {
    "products": "stock_code",
    "invoices": "invoice_no",
    "invoice_items": "invoice_no",
    "cancellation_items": "invoice_no",
}

DECLARED_TABLES = {
    "raw_lines": RAW_LINES,
    "arriving_lines": DELIVERED_LINES,
    "csv_records": CSV_RECORDS,
    "staged_lines": STAGE_LINES,
    "staged_cancellations": STAGE_LINES,
    "suspect_lines": STAGE_LINES,
    **WAREHOUSE_TABLES,
}
