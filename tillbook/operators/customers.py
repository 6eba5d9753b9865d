"""Analytics for known customers: RFM scores, retention, statements and purchase sessions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.functions.aggregates import total
from tillbook.functions.dates import (
    timestamp_ntz_literal,
    month_of,
    seconds_interval,
    seconds_between,
    shift_month,
)
from tillbook.functions.money import percent
from tillbook.functions.rows import explode_rows
from tillbook.operators.orders import build_customer_orders
from tillbook.primitives.grouping import union_all
from tillbook.primitives.ordered import Ordering, running_count, running_sum
from tillbook.primitives.quantiles import percentile_value, compute_value_positions
from tillbook.primitives.scratch import materialize

SESSION_GAP_SECONDS = 3_600


def compute_rfm_scores(
    invoices: DataFrame, items: DataFrame, cancellations: DataFrame
) -> DataFrame:
    """Score customers from 1 to 5 on recency, order count and net revenue. Ties get the same score.

    A score is one plus the number of quintile boundaries the metric exceeds, with recency negated.
    Only those twelve boundaries are attached to each customer, which avoids a global ranking.
    """
    refunds = cancellations.dropna(subset="customer_id").select(
        "customer_id", F.col("line_total").alias("amount")
    )
    as_of_date = invoices.agg(F.max("invoice_date")).scalar()
    customers = materialize(
        union_all([build_customer_orders(invoices, items), refunds])
        .groupBy("customer_id")
        .agg(
            F.max("invoice_date").alias("last"),
            F.count("invoice_no").alias("orders"),
            total("amount").alias("net_revenue"),
        )
        .filter(F.col("orders") > 0)
        .select(
            "customer_id",
            F.datediff(as_of_date, "last").alias("recency_days"),
            "orders",
            "net_revenue",
        )
    )
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("orders"),
        "monetary_score": F.col("net_revenue"),
    }
    unpivoted = customers.select(
        explode_rows(
            {"score": n, "merit": m.cast(schemas.MONEY_SUM)} for n, m in metrics.items()
        )
    )
    quintiles = (
        compute_value_positions(unpivoted, ["score"], "merit")
        .groupBy("score")
        .agg(
            F.array(
                *[
                    percentile_value("merit", percentile)
                    for percentile in (20, 40, 60, 80)
                ]
            ).alias("values")
        )
        .agg(F.map_from_entries(F.collect_list(F.struct("score", "values"))))
    )

    def compute_score(name: str) -> Column:
        return 1 + F.size(
            F.filter(
                F.col("quintiles")[name], lambda boundary: boundary < metrics[name]
            )
        )

    scored = customers.withColumn("quintiles", quintiles.scalar()).withColumns(
        {name: compute_score(name) for name in metrics}
    )
    return scored.drop("quintiles")


def cohort_retention(invoices: DataFrame, items: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and revenue for each first-order month cohort.

    Orders are aggregated by customer and month first, so window sizes depend only on the date range.
    """

    def months_from_cohort(month: Column) -> Column:
        return F.months_between(F.to_date(month), F.to_date("cohort_month")).cast("int")

    cohort_activity = (
        build_customer_orders(invoices, items)
        .groupBy("customer_id", month_of("invoice_date").alias("month"))
        .agg(F.sum("amount").alias("amount"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", "month")
        .agg(F.count("*").alias("customers"), F.sum("amount").alias("amount"))
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("month")
    span_end = F.coalesce(
        shift_month(F.lead("month").over(cohort_window), -1),
        F.max("month").over(Window.partitionBy()),
    )
    spans = cohort_activity.withColumns(
        {
            "cohort_size": F.first("customers").over(cohort_window),
            "first": months_from_cohort(F.col("month")),
            "last": months_from_cohort(span_end),
        }
    )
    has_orders = F.col("months_since") == F.col("first")
    active_customers = F.when(has_orders, F.col("customers")).otherwise(0)
    return spans.withColumn(
        "months_since", F.explode(F.sequence("first", "last"))
    ).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        active_customers.alias("active_customers"),
        percent(active_customers, F.col("cohort_size")).alias("retention_pct"),
        F.when(has_orders, F.col("amount")).otherwise(0).alias("revenue"),
    )


def count_customers_by_lifecycle(invoices: DataFrame) -> DataFrame:
    """Count `new`, `retained`, `returned` (reactivated) and `lapsed` (churned) customers per month.

    The first three sum to the month's active customers; retained plus lapsed equals the previous month's.
    """
    month = F.col("month")
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    active_months = (
        invoices.dropna(subset="customer_id")
        .select("customer_id", month_of("invoice_date").alias("month"))
        .distinct()
        .withColumns(
            {
                "previous": F.lag(month).over(customer_window),
                "next": F.lead(month).over(customer_window),
            }
        )
    )
    active_status = F.when(F.isnull("previous"), "new").when(
        shift_month("previous", 1) == month, "retained"
    )
    lapsed_status = F.when(~shift_month(month, 1).eqNullSafe(F.col("next")), "lapsed")
    transitions = [
        {"month": month, "move": active_status.otherwise("returned")},
        {"month": shift_month(month, 1), "move": lapsed_status},
    ]
    counts = [
        F.count_if(F.col("move") == status).alias(status)
        for status in ("new", "retained", "returned", "lapsed")
    ]
    in_date_range = month <= invoices.agg(month_of(F.max("invoice_date"))).scalar()
    return (
        active_months.select(explode_rows(transitions))
        .filter(in_date_range)
        .groupBy(month)
        .agg(*counts)
    )


def build_customer_statements(
    invoices: DataFrame, items: DataFrame, cancellations: DataFrame
) -> DataFrame:
    """Number each customer's invoices and cancellations chronologically and add a running `balance`."""
    refunds = (
        cancellations.dropna(subset="customer_id")
        .groupBy("customer_id", "invoice_no")
        .agg(
            F.min("invoice_date").alias("invoice_date"),
            total("line_total").alias("amount"),
        )
    )
    entries = union_all(
        [
            build_customer_orders(invoices, items).withColumn("kind", F.lit("sale")),
            refunds.withColumn("kind", F.lit("cancel")),
        ]
    ).select(
        "customer_id",
        "kind",
        "invoice_no",
        F.col("invoice_date").alias("entry_date"),
        "amount",
    )
    ordering = Ordering(
        ["customer_id"],
        [F.asc_nulls_last("entry_date"), F.col("kind") != "sale", "invoice_no"],
    )
    return ordering.scan(
        entries, entry_no=running_count(), balance=running_sum("amount")
    ).select(
        "customer_id",
        "entry_no",
        "kind",
        "invoice_no",
        "entry_date",
        "amount",
        "balance",
    )


def build_session_buckets(
    invoices: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Aggregate invoices to one row per known customer and time bucket (`slot`). Supports streaming input.

    The bucket width equals the session gap, so all invoices in a bucket belong to the same session.
    """
    bucket = F.floor(
        seconds_between(timestamp_ntz_literal("0001-01-01"), F.col("invoice_date"))
        / gap_seconds
    )
    return (
        invoices.dropna(subset=["customer_id", "invoice_date"])
        .groupBy("customer_id", bucket.alias("slot"))
        .agg(
            F.min("invoice_date").alias("first"),
            F.max("invoice_date").alias("last"),
            F.count("*").alias("invoices"),
        )
    )


def sessionize(buckets: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Merge buckets from `build_session_buckets` that are at most `gap_seconds` apart into sessions.

    The date range bounds the number of buckets in each customer's window partition.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("slot")
    is_new_session = F.col("first") - F.lag("last").over(
        customer_window
    ) > seconds_interval(gap_seconds)
    return (
        buckets.withColumn("session", F.count_if(is_new_session).over(customer_window))
        .groupBy("customer_id", "session")
        .agg(
            F.min("first").alias("session_start"),
            F.max("last").alias("session_end"),
            F.sum("invoices").alias("invoices"),
        )
        .drop("session")
    )
