"""Match cancellations to sales. A cancellation's invoice number does not reference the original sale.

A customer may buy and cancel the same stock code many times, so these operators avoid a many-to-many
join. Sales and cancellations are unioned into one timeline per key and matched with running aggregates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.aggregates import total, sum_if
from tillbook.functions.dates import day_of, month_of, seconds_interval
from tillbook.functions.rows import explode_rows
from tillbook.operators.orders import orders, join_invoice_headers
from tillbook.primitives.grouping import (
    count_copies,
    expand_copies,
    lookup_join,
    union_all,
)
from tillbook.primitives.ordered import Ordering, as_of_join, running_max, running_sum

PURCHASE_KEY = ["customer_id", "stock_code"]
REVERSAL_KEY = [*PURCHASE_KEY, "unit_price", "quantity"]
REVERSAL_SECONDS = 24 * 3_600


def _customer_lines(invoices: DataFrame, items: DataFrame) -> DataFrame:
    return join_invoice_headers(invoices.dropna(subset="customer_id"), items)


def _sale_columns(sale: Column) -> list[Column]:
    return [
        sale["invoice_no"].alias("sale_invoice_no"),
        sale["invoice_date"].alias("sale_date"),
    ]


def match_to_sales(
    cancellations: DataFrame, invoices: DataFrame, items: DataFrame
) -> DataFrame:
    """As-of join each cancelled line to the customer's latest purchase of the same stock code, if any."""
    sales = _customer_lines(invoices, items)
    return as_of_join(
        cancellations, sales, PURCHASE_KEY, "invoice_date", "invoice_no"
    ).select(
        *cancellations.columns,
        *_sale_columns(F.col("latest")),
        F.datediff(day_of("invoice_date"), day_of("latest.invoice_date")).alias(
            "days_after"
        ),
    )


def restated_net_revenue(
    cancellations: DataFrame, invoices: DataFrame, items: DataFrame
) -> DataFrame:
    """Compute monthly net revenue, attributing each matched cancellation to the month of its sale."""
    refunds = match_to_sales(cancellations, invoices, items).select(
        F.coalesce("sale_date", "invoice_date").alias("invoice_date"),
        F.col("sale_date").isNotNull().alias("matched"),
        F.col("line_total").alias("amount"),
    )
    is_matched = F.col("matched")
    amount = F.col("amount")
    return (
        union_all([orders(invoices, items), refunds])
        .groupBy(month_of("invoice_date").alias("month"))
        .agg(
            sum_if(is_matched.isNull(), amount).alias("gross_revenue"),
            sum_if(is_matched, amount).alias("matched_cancellations"),
            sum_if(~is_matched, amount).alias("unmatched_cancellations"),
            total(amount).alias("net_revenue"),
        )
    )


def select_reversal_candidates(cancellations: DataFrame) -> DataFrame:
    """Select the join key, date and invoice number of cancelled lines that could fully reverse a sale."""
    return (
        cancellations.filter(F.col("quantity") < 0)
        .select(*REVERSAL_KEY, "invoice_date", "invoice_no")
        .dropna()
    )


def build_expected_reversals(sales: DataFrame) -> DataFrame:
    """Return sales lines with negated quantities, in the schema of `select_reversal_candidates`."""
    return select_reversal_candidates(sales.withColumn("quantity", -F.col("quantity")))


def find_quick_reversals(
    candidates: DataFrame, expected: DataFrame, within_seconds: int = REVERSAL_SECONDS
) -> DataFrame:
    """Return the candidates that reverse a sale within `within_seconds`, each with the latest such sale.

    `candidates` comes from `select_reversal_candidates` and `expected` from `build_expected_reversals`.
    """
    matched = as_of_join(
        candidates, expected, REVERSAL_KEY, "invoice_date", "invoice_no"
    )
    within_window = F.col("invoice_date") - F.col(
        "latest.invoice_date"
    ) <= seconds_interval(within_seconds)
    return matched.filter(within_window).select(
        *candidates.columns, *_sale_columns(F.col("latest"))
    )


def match_full_reversals(
    cancellations: DataFrame, invoices: DataFrame, items: DataFrame
) -> DataFrame:
    """Match each full cancellation to the latest unmatched sale with the same reversal key (LIFO).

    As in bracket matching, a sale opens a nesting level and a cancellation closes one. The two
    alternate within a level, so each cancellation matches the preceding sale on its level.
    """
    cancel_events = select_reversal_candidates(cancellations)
    expected = build_expected_reversals(_customer_lines(invoices, items))
    sale_events = lookup_join(
        expected,
        cancel_events.select(*REVERSAL_KEY).distinct(),
        REVERSAL_KEY,
        "left_semi",
    )
    is_cancel = F.col("closes")
    events = union_all(
        [
            sale_events.withColumn("closes", F.lit(False)),
            cancel_events.withColumn("closes", F.lit(True)),
        ]
    )

    sort_keys = ["invoice_date", "closes", "invoice_no", "copy_no"]
    delta = F.when(is_cancel, -1).otherwise(1)
    with_depth = Ordering(REVERSAL_KEY, sort_keys).scan(
        expand_copies(count_copies(events)), depth=running_sum(delta)
    )
    with_level = with_depth.withColumn(
        "level", F.col("depth") + is_cancel.cast("int")
    ).drop("depth")
    last_sale = running_max(F.when(~is_cancel, F.struct("invoice_date", "invoice_no")))
    matched = Ordering([*REVERSAL_KEY, "level"], sort_keys).scan(
        with_level, sale=last_sale
    )
    return matched.filter(is_cancel & F.col("sale").isNotNull()).select(
        *PURCHASE_KEY,
        *_sale_columns(F.col("sale")),
        F.col("invoice_no").alias("cancel_invoice_no"),
        F.col("invoice_date").alias("cancel_date"),
        (-F.col("quantity")).alias("quantity"),
        "unit_price",
    )


def allocate_units(
    cancellations: DataFrame, invoices: DataFrame, items: DataFrame
) -> DataFrame:
    """Allocate cancelled units to the customer's earlier purchases in FIFO order.

    Units that exceed the balance available at the time have a null `sale_invoice_no` and are not
    allocated to later purchases. Purchases and cancellations (claims) are modelled as intervals over
    the customer's cumulative purchased units. At each interval start, the allocation is the overlap
    of the current claim and the current purchase.
    """
    is_claim = F.col("is_claim")
    start = F.col("start")
    end = F.col("end")
    interval = F.struct("end", "invoice_no")
    overlaps = Ordering(
        PURCHASE_KEY, ["start", "is_claim", "invoice_date", "invoice_no"]
    ).scan(
        _build_unit_intervals(cancellations, invoices, items),
        purchase=running_max(F.when(~is_claim, interval)),
        claim=running_max(F.when(is_claim & (end > start), interval)),
    )
    overlap_units = F.when(
        end > start, F.least(F.zeroifnull("claim.end"), "purchase.end") - start
    )
    allocations = explode_rows(
        [
            {
                "cancel_invoice_no": F.col("claim.invoice_no"),
                "sale_invoice_no": F.col("purchase.invoice_no"),
                "units": overlap_units,
            },
            {
                "cancel_invoice_no": F.col("invoice_no"),
                "sale_invoice_no": None,
                "units": F.col("unallocated"),
            },
        ]
    )
    return (
        overlaps.select(*PURCHASE_KEY, allocations)
        .filter(F.col("units") > 0)
        .groupBy(*PURCHASE_KEY, "cancel_invoice_no", "sale_invoice_no")
        .agg(F.sum("units").alias("units"))
    )


def _build_unit_intervals(
    cancellations: DataFrame, invoices: DataFrame, items: DataFrame
) -> DataFrame:
    """Compute the [`start`, `end`) interval of units that each purchase supplies and each claim consumes.

    The cumulative `unallocated` units equal the running maximum excess of claims over purchases.
    """
    columns = [*PURCHASE_KEY, "invoice_date", "invoice_no"]
    quantity = F.col("quantity")
    units = F.col("units")
    is_claim = F.col("is_claim")
    claims = cancellations.filter(quantity < 0).select(*columns, quantity).dropna()
    sales = _customer_lines(invoices, items.filter(quantity > 0))
    purchases = lookup_join(
        sales, claims.select(*PURCHASE_KEY).distinct(), PURCHASE_KEY, "left_semi"
    )
    events = (
        union_all([purchases, claims])
        .groupBy(*columns, (quantity < 0).alias("is_claim"))
        .agg(F.sum(F.abs(quantity)).alias("units"))
    )

    ordering = Ordering(PURCHASE_KEY, ["invoice_date", "is_claim", "invoice_no"])
    running_totals = ordering.accumulate(
        ordering.split(events),
        bought=running_sum(F.when(~is_claim, units)),
        claimed=running_sum(F.when(is_claim, units)),
    )
    excess = F.col("claimed") - F.col("bought")
    shortfall_before = F.greatest("worst_excess", F.lit(0))
    shortfall_after = F.greatest(shortfall_before, excess)
    return ordering.accumulate(
        running_totals, inclusive=False, worst_excess=running_max(excess)
    ).select(
        *columns,
        "is_claim",
        (
            F.when(is_claim, F.col("claimed") - shortfall_before).otherwise(
                F.col("bought")
            )
            - units
        ).alias("start"),
        F.when(is_claim, F.col("claimed") - shortfall_after)
        .otherwise(F.col("bought"))
        .alias("end"),
        (shortfall_after - shortfall_before).alias("unallocated"),
    )
