"""Audit checks for issues that row-level validation does not catch."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.aggregates import fingerprint
from tillbook.functions.dates import month_of, seconds_interval, seconds_between
from tillbook.functions.text import full_match, strip
from tillbook.operators.cleaning import CLEAN, REJECTED, filter_by_disposition
from tillbook.operators.modeling import filter_merchandise_lines
from tillbook.primitives.grouping import lookup_join
from tillbook.primitives.ordered import Ordering, running_max
from tillbook.primitives.quantiles import compute_medians
from tillbook.primitives.scratch import materialize
from tillbook.settings import DEFAULTS, Settings

SAMPLE_BUCKET_BITS = 12


def compute_write_offs(cleaned: DataFrame) -> DataFrame:
    """Sum rejected negative quantities per stock code and month, valued at the code's median selling price."""
    write_offs = (
        filter_by_disposition(cleaned.filter(F.col("quantity") < 0), REJECTED)
        .groupBy("stock_code", month_of("invoice_date").alias("month"))
        .agg(F.count("*").alias("line_count"), (-F.sum("quantity")).alias("units"))
    )
    prices = compute_medians(
        filter_by_disposition(cleaned, CLEAN),
        ["stock_code"],
        "unit_price",
        "median_price",
    )
    value = F.col("units") * F.col("median_price")
    return write_offs.join(prices, "stock_code", "left").select(
        *write_offs.columns, value.alias("estimated_value")
    )


def find_duplicate_orders(
    invoices: DataFrame, items: DataFrame, within_seconds: int = 24 * 3_600
) -> DataFrame:
    """Find invoices placed within `within_seconds` of the same customer's previous order with identical lines."""
    baskets = items.groupBy("invoice_no").agg(
        fingerprint("stock_code", "quantity", "unit_price").alias("basket"),
        F.sum("line_total").alias("amount"),
    )
    orders = (
        invoices.dropna(subset="customer_id")
        .drop("country")
        .join(baskets, "invoice_no")
    )
    sort_cols = ["invoice_date", "invoice_no"]
    with_previous = Ordering(["customer_id", "basket"], sort_cols).scan(
        orders, inclusive=False, previous=running_max(F.struct(*sort_cols))
    )
    order_time = F.col("invoice_date")
    previous_time = F.col("previous.invoice_date")
    return with_previous.filter(
        order_time - previous_time <= seconds_interval(within_seconds)
    ).select(
        "invoice_no",
        F.col("previous.invoice_no").alias("previous_invoice_no"),
        "customer_id",
        seconds_between(previous_time, order_time).alias("gap_seconds"),
        "amount",
    )


def compute_median_prices(items: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each merchandise product's `median_price` over its lines with a positive price."""
    priced_items = items.filter(F.col("unit_price") > 0)
    return filter_merchandise_lines(
        compute_medians(priced_items, ["stock_code"], "unit_price", "median_price"),
        products,
    )


def find_price_outliers(
    items: DataFrame, products: DataFrame, factor: int = 5
) -> DataFrame:
    """Find lines priced above their product's median times `factor`, or below the median divided by it."""
    price = F.col("unit_price")
    median = F.col("median_price")
    direction = F.when(price > factor * median, "high").when(
        factor * price < median, "low"
    )
    return (
        lookup_join(
            items.filter(price > 0),
            materialize(compute_median_prices(items, products)),
            ["stock_code"],
        )
        .select(
            "invoice_no",
            "stock_code",
            "quantity",
            price,
            median,
            direction.alias("direction"),
        )
        .dropna(subset="direction")
    )


def find_invoice_number_gaps(
    raw: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find ranges of missing sales invoice numbers between the lowest and the highest in the feed."""
    valid_numbers = raw.select(strip("invoice_no").alias("text")).filter(
        full_match("text", settings.invoice_pattern)
    )
    distinct_numbers = valid_numbers.select(
        F.col("text").cast("long").alias("number")
    ).distinct()
    number = F.col("number")
    previous = F.col("previous")
    return (
        Ordering([], ["number"])
        .scan(distinct_numbers, inclusive=False, previous=running_max("number"))
        .filter(number - previous > 1)
        .select(
            (previous + 1).alias("first_missing"),
            (number - 1).alias("last_missing"),
            (number - previous - 1).alias("missing_count"),
        )
    )


def stratified_sample(
    invoices: DataFrame, one_in_n: int = 20, seed: int = 0
) -> DataFrame:
    """Sample exactly ceil(count / `one_in_n`) invoices per country and month, with their sampling `weight`.

    The invoices with the lowest invoice number hashes are selected, so the sample is deterministic.
    Row counts per hash bucket determine which buckets are needed; only those are sorted, each
    independently.
    """
    stratum_cols = ["country", "month"]
    invoice_hash = F.xxhash64(F.lit(seed), "invoice_no")
    bucketed = invoices.withColumns(
        {
            "month": month_of("invoice_date"),
            "slice": F.shiftright(invoice_hash, 64 - SAMPLE_BUCKET_BITS),
        }
    )
    stratum_window = Window.partitionBy(*stratum_cols)
    selected_buckets = (
        bucketed.groupBy(*stratum_cols, "slice")
        .count()
        .withColumn("stratum_size", F.sum("count").over(stratum_window))
        .withColumn(
            "ahead",
            F.sum("count").over(stratum_window.orderBy("slice")) - F.col("count"),
        )
        .withColumn(
            "draws", F.expr(f"(stratum_size + {one_in_n - 1:d}) div {one_in_n:d}")
        )
        .filter(F.col("ahead") < F.col("draws"))
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(*stratum_cols, "slice").orderBy(invoice_hash, "invoice_no")
    )
    return (
        bucketed.join(selected_buckets, [*stratum_cols, "slice"])
        .withColumn("place", F.col("ahead") + rank_in_bucket)
        .filter(F.col("place") <= F.col("draws"))
        .select(
            *invoices.columns,
            "month",
            "stratum_size",
            (F.col("stratum_size") / F.col("draws")).alias("weight"),
        )
    )
