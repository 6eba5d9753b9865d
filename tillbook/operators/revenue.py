"""Revenue analysis by period and country, beyond the standard reports.

Window functions here run over daily or monthly aggregates, so their input size is bounded by the date range.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.aggregates import total, sum_if
from tillbook.functions.dates import day_of, month_of, shift_month
from tillbook.functions.money import percent, ratio
from tillbook.functions.rows import explode_rows
from tillbook.operators.integrity import find_missing_keys
from tillbook.operators.modeling import filter_merchandise_lines
from tillbook.operators.orders import orders, join_invoice_headers
from tillbook.primitives.calendar import fill_missing_days
from tillbook.primitives.grouping import lookup_join, union_all
from tillbook.primitives.quantiles import percentile_value, compute_value_positions
from tillbook.primitives.scratch import materialize

LEDGER_COLUMNS = (
    "month",
    "kind",
    "invoice_no",
    "invoice_date",
    "customer_id",
    "country",
    "stock_code",
    "description",
    "is_product",
    "quantity",
    "line_total",
)


def build_ledger_entries(
    invoices: DataFrame, items: DataFrame, cancellations: DataFrame, products: DataFrame
) -> DataFrame:
    """Return all sale and cancellation lines with their invoice header, product and month (or ``undated``)."""
    lines = union_all(
        [
            join_invoice_headers(invoices, items).withColumn("kind", F.lit("sale")),
            cancellations.withColumn("kind", F.lit("cancel")),
        ]
    )
    lines_with_month = lines.withColumn(
        "month", F.coalesce(month_of("invoice_date"), F.lit("undated"))
    )
    return lookup_join(lines_with_month, products, ["stock_code"], "left").select(
        *LEDGER_COLUMNS
    )


def build_net_revenue_bridge(
    invoices: DataFrame, items: DataFrame, cancellations: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate lines by `kind` and `code_class` to reconcile the monthly and product reports.

    The monthly report excludes `kind` ``orphan_sale``; the product report includes only `code_class` ``product``.
    """
    # Orphan lines are rare. Finding their invoice numbers first avoids a shuffle join of all lines to invoices.
    orphan_keys = materialize(
        find_missing_keys(items, invoices, "invoice_no")
    ).withColumn("kind", F.lit("orphan_sale"))
    sales = lookup_join(items, orphan_keys, ["invoice_no"], "left").fillna(
        {"kind": "sale"}
    )
    code_totals = (
        union_all([sales, cancellations.withColumn("kind", F.lit("cancel"))])
        .groupBy("kind", "stock_code")
        .agg(F.count("*").alias("lines"), F.sum("line_total").alias("amount"))
    )
    is_product = F.col("is_product")
    code_class = (
        F.when(is_product.isNull(), "unlisted")
        .when(is_product == 1, "product")
        .otherwise("non_product")
    )
    return (
        code_totals.join(products, "stock_code", "left")
        .groupBy("kind", code_class.alias("code_class"))
        .agg(
            F.sum("lines").alias("line_count"),
            F.count("stock_code").alias("codes"),
            total("amount").alias("amount"),
        )
    )


def build_net_revenue_cube(sales: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Aggregate net revenue, invoices and customers from staged data by month and country, with all subtotals.

    Lines are pre-aggregated to roughly one row per invoice, so only those rows are expanded per grouping set.
    """
    invoice_totals = sales.groupBy("invoice_no", "country", "customer_id").agg(
        F.sum("line_total").alias("gross")
    )
    invoice_months = sales.groupBy("invoice_no").agg(
        month_of(F.min("invoice_date")).alias("month")
    )
    refunds = cancellations.groupBy(
        month_of("invoice_date").alias("month"), "country"
    ).agg(F.sum("line_total").alias("cancelled"))
    level = F.get(
        F.lit(["month_country", "month", "country", "all"]), F.grouping_id().cast("int")
    )
    cube = (
        union_all(
            [lookup_join(invoice_totals, invoice_months, ["invoice_no"]), refunds]
        )
        .cube("month", "country")
        .agg(
            total("gross").alias("gross_revenue"),
            total("cancelled").alias("cancellations"),
            (total("gross") + total("cancelled")).alias("net_revenue"),
            F.count_distinct("invoice_no").alias("invoices"),
            F.count_distinct("customer_id").alias("customers"),
            level.alias("level"),
        )
    )
    return cube.select("level", *cube.columns[:-1])


def compute_month_to_date_revenue(invoices: DataFrame, items: DataFrame) -> DataFrame:
    """Compare month-to-date revenue with the previous month, using the latest date's day of month as the cutoff."""
    daily = (
        orders(invoices, items)
        .groupBy(day_of("invoice_date").alias("day"))
        .agg(F.sum("amount").alias("amount"))
    )
    within_cutoff = F.dayofmonth("day") <= F.col("cutoff_day")
    monthly = (
        daily.withColumn(
            "cutoff_day", F.dayofmonth(F.max("day").over(Window.partitionBy()))
        )
        .groupBy(month_of("day").alias("month"), "cutoff_day")
        .agg(
            F.sum("amount").alias("revenue"),
            sum_if(within_cutoff, F.col("amount")).alias("revenue_to_cutoff"),
        )
    )
    previous = F.lag(F.struct("month", "revenue_to_cutoff")).over(
        Window.orderBy("month")
    )
    baseline = F.when(
        previous["month"] == shift_month("month", -1), previous["revenue_to_cutoff"]
    )
    return monthly.withColumn(
        "change_pct", percent(F.col("revenue_to_cutoff") - baseline, baseline)
    )


def compute_daily_net_revenue(
    invoices: DataFrame, items: DataFrame, cancellations: DataFrame
) -> DataFrame:
    """Return net revenue for every day from the first transaction to the last, with 7-day and cumulative totals."""
    transactions = union_all(
        [
            orders(invoices, items),
            cancellations.withColumnRenamed("line_total", "amount"),
        ]
    )
    by_day = transactions.dropna(subset="invoice_date").groupBy(
        day_of("invoice_date").alias("day")
    )
    day_window = Window.orderBy("day")
    return fill_missing_days(
        by_day.agg(total("amount").alias("net_revenue")), "net_revenue"
    ).withColumns(
        {
            "net_7_days": F.sum("net_revenue").over(day_window.rowsBetween(-6, 0)),
            "net_to_date": F.sum("net_revenue").over(
                day_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        }
    )


def order_value_percentiles(
    invoices: DataFrame, items: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 99)
) -> DataFrame:
    """Compute exact order value percentiles per month, without interpolation."""
    order_values = orders(invoices, items).withColumn("month", month_of("invoice_date"))
    return (
        compute_value_positions(order_values, ["month"], "amount")
        .groupBy("month")
        .agg(
            F.sum("copies").alias("orders"),
            *[
                percentile_value("amount", percentile).alias(f"p{percentile}")
                for percentile in percentiles
            ],
            F.max("amount").alias("largest"),
        )
    )


def price_volume_mix(
    invoices: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Decompose the month-over-month change in merchandise revenue into four additive effects.

    For a stock code sold in both months, `volume_effect` is the change in units at the previous average
    price, and `price_effect` is the remainder. Other codes contribute to `started` or `stopped`.
    Returns one row for each month after the first sales month through the last, including months with no sales.
    """
    totals = (
        join_invoice_headers(
            invoices.withColumn("month", month_of("invoice_date")),
            items.filter(F.col("quantity") > 0),
        )
        .groupBy("stock_code", "month")
        .agg(
            F.struct(
                F.sum("quantity").alias("units"), F.sum("line_total").alias("revenue")
            ).alias("sold")
        )
    )
    comparison_rows = explode_rows(
        [
            {"month": F.col("month"), "now": F.col("sold"), "before": None},
            {"month": shift_month("month", 1), "now": None, "before": F.col("sold")},
        ]
    )
    current_revenue = F.col("now.revenue")
    previous_revenue = F.col("before.revenue")
    volume_effect = ratio(
        (F.col("now.units") - F.col("before.units")) * previous_revenue,
        F.col("before.units"),
    )
    metrics = {
        "previous_revenue": total(previous_revenue),
        "volume_effect": total(volume_effect),
        "price_effect": total(current_revenue - previous_revenue - volume_effect),
        "started": sum_if(previous_revenue.isNull(), current_revenue),
        "stopped": sum_if(current_revenue.isNull(), -previous_revenue),
        "revenue": total(current_revenue),
    }
    changes = (
        filter_merchandise_lines(totals, products)
        .select("stock_code", comparison_rows)
        .groupBy("stock_code", "month")
        .agg(F.max("now").alias("now"), F.max("before").alias("before"))
        .groupBy("month")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
    )
    # The range spans the first sales month through the month after the last, so trim both ends.
    changes = materialize(changes)
    month_start = F.col("month").cast("date")
    months = F.sequence(
        F.min(month_start), F.max(month_start), F.expr("INTERVAL 1 MONTH")
    )
    month_spine = changes.select(
        F.explode(F.slice(months, 2, F.size(months) - 2)).alias("start")
    )
    monthly_changes = month_spine.select(month_of("start").alias("month")).join(
        changes, "month", "left"
    )
    return monthly_changes.select(
        "month", *[F.zeroifnull(name).alias(name) for name in metrics]
    )
