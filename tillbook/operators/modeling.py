"""Build the five normalized warehouse tables from staging files."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.operators import invoices
from tillbook.primitives.grouping import lookup_join, most_frequent, union_all
from tillbook.settings import DEFAULTS, Settings


def product_flag(settings: Settings = DEFAULTS) -> Column:
    """Return 0 for configured fee and voucher codes, ignoring stock code case, and 1 for all others, even malformed."""
    code = F.upper("stock_code")
    is_non_product = code.isin(*settings.non_product_codes)
    for prefix in settings.non_product_prefixes:
        is_non_product |= code.startswith(prefix)
    return F.when(is_non_product, 0).otherwise(1)


def build_product_table(sales: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per case-sensitive stock code, with its most frequent description."""
    products = most_frequent(
        sales.dropna(subset="stock_code"), ["stock_code"], "description"
    )
    return products.withColumn("is_product", product_flag(settings))


def build_invoice_table(sales: DataFrame) -> DataFrame:
    """Return one header per invoice, dated by its earliest line. Invoices without a customer are included."""
    return invoices.summarize_invoices(sales).select(*schemas.INVOICES.names)


def build_customer_table(df: DataFrame) -> DataFrame:
    """Return the distinct non-null customer IDs from invoice lines or headers."""
    return df.select("customer_id").dropna().distinct()


def item_table(sales: DataFrame) -> DataFrame:
    """Project sales lines onto the invoice item schema, dropping header and product attributes."""
    return sales.select(*schemas.INVOICE_ITEMS.names)


def cancellation_table(cancellations: DataFrame) -> DataFrame:
    """Return cancellation lines with their own date, customer and sign, as the original sale may predate the data."""
    return cancellations.select(*schemas.CANCELLATION_ITEMS.names)


def build_warehouse_tables(
    sales: DataFrame,
    cancellations: DataFrame,
    summaries: DataFrame,
    settings: Settings = DEFAULTS,
) -> dict[str, DataFrame]:
    """Build all five tables. `summaries` holds the invoice summaries of `sales`, which must be consistent.

    Two tables are derived from the summaries, so the lines are shuffled by invoice only once per load.
    """
    return {
        "customers": build_customer_table(summaries),
        "products": build_product_table(sales, settings),
        "invoices": summaries.select(*schemas.INVOICES.names),
        "invoice_items": item_table(sales),
        "cancellation_items": cancellation_table(cancellations),
    }


def union_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables, tagging each row with its `table_name` and filling missing columns with null."""
    return union_all(
        [df.select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()]
    )


def filter_merchandise(products: DataFrame) -> DataFrame:
    """Return merchandise products using the stored `is_product` flag, as it may be a manual override."""
    return products.filter(F.col("is_product") == 1).select("stock_code", "description")


def filter_merchandise_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return the lines whose stock code is flagged as merchandise."""
    return lookup_join(lines, filter_merchandise(products), ["stock_code"], "left_semi")


def non_products(products: DataFrame) -> DataFrame:
    """Return the stock codes excluded from product reports, sorted by code."""
    return (
        products.filter(F.col("is_product") == 0)
        .select("stock_code", "description")
        .orderBy("stock_code")
    )


def product_split(products: DataFrame) -> DataFrame:
    """Count stock codes by `is_product` flag."""
    return (
        products.groupBy("is_product")
        .agg(F.count("*").alias("product_count"))
        .orderBy("is_product")
    )
