"""The seven standard sales reports.

Sales are attributed to their invoice month, and cancellations to the month in which they occurred.
Cancellation amounts are signed, so net metrics are plain sums. Ties are broken by key. `orders` is the
output of `tillbook.operators.orders.orders`; `items` may be line items or the output of `totals_by_code`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import month_of
from tillbook.functions.money import percent, ratio
from tillbook.operators.modeling import filter_merchandise

DEFAULT_TOP_N = 10


def _month() -> Column:
    return month_of("invoice_date").alias("month")


def totals_by_code(items: DataFrame) -> DataFrame:
    """Aggregate line items to one row per stock code."""
    return items.groupBy("stock_code").agg(
        *[F.sum(name).alias(name) for name in ("quantity", "line_total")]
    )


def revenue_by_month(orders: DataFrame) -> DataFrame:
    """Return gross revenue (including fees), invoice count and average order value per month."""
    by_month = orders.groupBy(_month())
    totals = by_month.agg(
        F.sum("amount").alias("revenue"), F.count("*").alias("invoices")
    )
    return totals.withColumn(
        "avg_order_value", ratio(F.col("revenue"), F.col("invoices"))
    ).orderBy("month")


def top_products(
    items: DataFrame, products: DataFrame, top: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top merchandise products by gross revenue."""
    totals = items.groupBy("stock_code").agg(
        F.sum("line_total").alias("revenue"), F.sum("quantity").alias("units_sold")
    )
    return top_merchandise(totals, products, "revenue", top)


def top_customers(orders: DataFrame, top: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top customers by gross revenue, excluding orders with a null customer ID."""
    by_customer = orders.dropna(subset="customer_id").groupBy("customer_id")
    totals = by_customer.agg(
        F.sum("amount").alias("revenue"), F.count("*").alias("orders")
    )
    return totals.orderBy(F.desc("revenue"), "customer_id").limit(top)


def revenue_by_country(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return each country's revenue, distinct customer count and percentage of total line item revenue."""
    by_country = orders.groupBy("country")
    totals = by_country.agg(
        F.sum("amount").alias("revenue"),
        F.count_distinct("customer_id").alias("customers"),
    )
    pct_of_total = percent(F.col("revenue"), items.agg(F.sum("line_total")).scalar())
    return totals.withColumn("pct_of_total", pct_of_total).orderBy(
        F.desc("revenue"), "country"
    )


def cancellation_rate(invoices: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Return cancellation invoices as a percentage of all invoices per month, without matching them to sales.

    Undated cancellations are excluded from every month. They yield a row with zero counts and a null month and rate.
    """
    is_cancellation = F.col("cancels")
    has_month = F.col("month").isNotNull()
    normal = invoices.select(_month(), F.lit(False).alias("cancels"))
    cancelled = (
        cancellations.select(_month(), "invoice_no")
        .distinct()
        .select("month", F.lit(True).alias("cancels"))
    )
    return (
        normal.unionByName(cancelled)
        .groupBy("month")
        .agg(
            F.count_if(has_month & ~is_cancellation).alias("normal_invoices"),
            F.count_if(has_month & is_cancellation).alias("cancelled_invoices"),
            percent(F.count_if(has_month & is_cancellation), F.count("month")).alias(
                "cancellation_rate_pct"
            ),
        )
        .orderBy("month")
    )


def net_revenue_by_month(orders: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Gross revenue, cancellations and their sum. A month with only unknown amounts has no net."""
    columns = "month", "gross", "cancelled", "net"
    sales = orders.select(_month(), "amount", F.lit(0), "amount").toDF(*columns)
    refunds = cancellations.select(_month(), F.lit(0), "line_total", "line_total").toDF(
        *columns
    )
    return (
        sales.unionByName(refunds)
        .groupBy("month")
        .agg(
            F.sum("gross").alias("gross_revenue"),
            F.sum("cancelled").alias("cancellations"),
            F.sum("net").alias("net_revenue"),
        )
        .orderBy("month")
    )


def top_products_net(
    items: DataFrame,
    cancellations: DataFrame,
    products: DataFrame,
    top: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return the top merchandise products by revenue net of cancellations."""
    return top_merchandise(
        net_by_code(items, cancellations), products, "net_revenue", top
    )


def net_by_code(items: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Return `net_revenue` and `net_units` per stock code. Supports streaming inputs."""
    columns = "stock_code", "quantity", "line_total"
    by_code = (
        items.select(*columns)
        .unionByName(cancellations.select(*columns))
        .groupBy("stock_code")
    )
    return by_code.agg(
        F.sum("line_total").alias("net_revenue"), F.sum("quantity").alias("net_units")
    )


def top_merchandise(
    totals: DataFrame, products: DataFrame, measure: str, top: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top merchandise products by `measure` from totals per stock code, with their descriptions."""
    return (
        filter_merchandise(products)
        .join(totals, "stock_code")
        .orderBy(F.desc(measure), "stock_code")
        .limit(top)
    )
