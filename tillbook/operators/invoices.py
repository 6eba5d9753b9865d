"""Aggregate lines into invoice summaries and detect conflicting header values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.functions.aggregates import total
from tillbook.functions.dates import seconds_interval, seconds_between
from tillbook.settings import DEFAULTS, Settings

HEADER_FIELDS = ("invoice_date", "customer_id", "country")


def summarize_invoices(lines: DataFrame) -> DataFrame:
    """Return one fixed-size summary per non-null invoice number.

    Each header field holds its minimum across the lines; ``highest_<field>`` (the maximum) and
    ``lacks_<field>`` (whether any value is null) are enough to detect conflicts. `line_count` and `amount`
    are the invoice totals.
    """
    line_summaries = lines.dropna(subset="invoice_no").select(
        "invoice_no",
        *HEADER_FIELDS,
        *[F.col(name).alias(f"highest_{name}") for name in HEADER_FIELDS],
        *[F.col(name).isNull().alias(f"lacks_{name}") for name in HEADER_FIELDS],
        F.lit(1).alias("line_count"),
        F.col("line_total").alias("amount"),
    )
    # min() on a string column forces a sort aggregate. Grouping by country lets Spark hash-aggregate the lines.
    per_country = line_summaries.groupBy("invoice_no", "country").agg(
        *_merged("invoice_date", "customer_id")
    )
    country = F.col("country")
    return combine(
        per_country.withColumns(
            {"highest_country": country, "lacks_country": country.isNull()}
        )
    )


def combine(summaries: DataFrame) -> DataFrame:
    """Merge partial summaries into one summary per invoice."""
    return summaries.groupBy("invoice_no").agg(*_merged(*HEADER_FIELDS))


def _merged(*fields: str) -> list[Column]:
    return [
        *[F.min(name).alias(name) for name in fields],
        *[F.max(f"highest_{name}").alias(f"highest_{name}") for name in fields],
        *[F.bool_or(f"lacks_{name}").alias(f"lacks_{name}") for name in fields],
        F.sum("line_count").alias("line_count"),
        total("amount").cast(schemas.MONEY_SUM).alias("amount"),
    ]


def has_conflict(field: str) -> Column:
    """Return a predicate for summaries whose lines have multiple values of `field`, counting null as a value."""
    min_value = F.col(field)
    return min_value.isNotNull() & (
        F.col(f"lacks_{field}") | (min_value != F.col(f"highest_{field}"))
    )


def spans_more_than(limit_seconds: int) -> Column:
    """Return a predicate for summaries whose non-null line timestamps span more than `limit_seconds`."""
    return F.coalesce(
        F.col("highest_invoice_date") - F.col("invoice_date")
        > seconds_interval(limit_seconds),
        F.lit(False),
    )


def blocks_load(settings: Settings = DEFAULTS) -> Column:
    """Return a predicate for summaries whose lines are too inconsistent to share one invoice header."""
    return (
        has_conflict("customer_id")
        | has_conflict("country")
        | spans_more_than(settings.max_invoice_span_seconds)
    )


def _gap_seconds() -> Column:
    return F.zeroifnull(
        seconds_between(F.col("invoice_date"), F.col("highest_invoice_date"))
    )


def count_conflicts(summaries: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return a single row with the count of each conflict type and of `blocking_invoices`."""
    return summaries.agg(
        F.count("*").alias("invoices"),
        F.count_if(has_conflict("customer_id")).alias("customer_conflicts"),
        F.count_if(has_conflict("country")).alias("country_conflicts"),
        F.count_if(spans_more_than(0)).alias("multi_date_invoices"),
        F.zeroifnull(F.max(_gap_seconds())).alias("max_gap_seconds"),
        (F.count_if(spans_more_than(settings.max_invoice_span_seconds)) == 0).alias(
            "within_tolerance"
        ),
        F.count_if(blocks_load(settings)).alias("blocking_invoices"),
    )


def find_conflicting_invoices(
    lines: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return invoices whose lines differ in customer, country or timestamp, flagging those that block a load."""
    header_variants = (
        lines.filter(F.col("invoice_no").isNotNull())
        .groupBy("invoice_no", "customer_id", "country")
        .agg(
            F.count("*").alias("lines"),
            F.min("invoice_date").alias("first"),
            F.max("invoice_date").alias("last"),
        )
    )
    per_invoice = header_variants.groupBy("invoice_no").agg(
        F.sum("lines").alias("line_count"),
        F.count_distinct(F.struct("customer_id")).alias("customer_values"),
        F.count_distinct(F.struct("country")).alias("country_values"),
        F.min("first").alias("invoice_date"),
        F.max("last").alias("highest_invoice_date"),
    )
    is_conflicting = F.greatest("customer_values", "country_values") > 1
    return per_invoice.filter(is_conflicting | spans_more_than(0)).select(
        "invoice_no",
        "line_count",
        "customer_values",
        "country_values",
        _gap_seconds().alias("gap_seconds"),
        (is_conflicting | spans_more_than(settings.max_invoice_span_seconds)).alias(
            "blocks_load"
        ),
    )
