"""Classify every raw line as a duplicate, a cancellation, a rejected line or a clean sale."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.functions.aggregates import sum_if
from tillbook.functions.dates import month_of, parse_moment
from tillbook.functions.money import line_amount
from tillbook.functions.rows import explode_rows
from tillbook.functions.text import full_match, strip
from tillbook.primitives.grouping import count_copies, lookup_join, most_frequent
from tillbook.settings import DEFAULTS, Settings

CLEAN = "clean"
CANCELLATION = "cancellation"
REJECTED = "rejected"
RECOVERED = "recovered"
MISSING_DESCRIPTION = "missing_description"

STAGE_SCHEMAS = {
    CLEAN: schemas.CLEANED_LINES,
    CANCELLATION: schemas.CLEANED_LINES,
    REJECTED: schemas.REJECTED_LINES,
}


def normalize(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Trim the invoice number, stock code and description, and parse the date. Case and country are unchanged."""
    trimmed = {
        name: strip(name) for name in ("invoice_no", "stock_code", "description")
    }
    return raw.withColumns(
        trimmed
        | {"invoice_date": parse_moment(F.col("invoice_date"), settings.date_layouts)}
    )


def is_cancellation(settings: Settings = DEFAULTS) -> Column:
    """Flag cancellations by invoice number prefix, regardless of the quantity's sign. Never null."""
    return F.coalesce(
        F.col("invoice_no").startswith(settings.cancellation_prefix), F.lit(False)
    )


def reject_conditions(settings: Settings = DEFAULTS) -> dict[str, Column]:
    """Map each rejection reason for a sales line to its condition, in priority order."""
    return {
        MISSING_DESCRIPTION: F.coalesce("description", F.lit("")) == "",
        "invalid_invoice_format": ~full_match("invoice_no", settings.invoice_pattern),
        "price_zero_or_negative": F.col("unit_price") <= 0,
        "negative_quantity_not_cancellation": F.col("quantity") < 0,
    }


def reject_reason(settings: Settings = DEFAULTS) -> Column:
    """Return the first matching rejection reason, or null. Missing numbers and dates are left to validation."""
    return F.coalesce(
        *[
            F.when(condition, reason)
            for reason, condition in reject_conditions(settings).items()
        ]
    )


def classify_lines(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add `disposition`, `reject_reason` and the derived stage columns to normalized lines.

    Cancellations are never rejected, and anonymous sales are only flagged.
    """
    is_cancel = is_cancellation(settings)
    is_valid = F.col("reject_reason").isNull()
    return lines.withColumn(
        "reject_reason", F.when(~is_cancel, reject_reason(settings))
    ).select(
        *lines.columns,
        F.col("customer_id").isNotNull().alias("has_customer"),
        F.when(is_valid, line_amount().cast(schemas.LINE_AMOUNT)).alias("line_total"),
        F.when(is_valid, month_of("invoice_date")).alias("invoice_month"),
        F.when(is_cancel, CANCELLATION)
        .when(is_valid, CLEAN)
        .otherwise(REJECTED)
        .alias("disposition"),
        "reject_reason",
    )


def clean_lines(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Normalize, deduplicate and classify lines in one shuffle. `copies` holds each line's raw row count."""
    return classify_lines(count_copies(normalize(raw, settings)), settings)


def filter_by_disposition(cleaned: DataFrame, disposition: str) -> DataFrame:
    """Filter cleaned lines to one disposition and select the columns of its stage schema."""
    return cleaned.filter(F.col("disposition") == disposition).select(
        *STAGE_SCHEMAS[disposition].names
    )


def reconciliation(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Count rows, negative quantities and non-positive prices for each cleaning outcome.

    The ``raw`` bucket is counted directly from the source. The other seven must sum to it.
    """

    def build_bucket(name: str, weight: Column) -> dict:
        return {
            "bucket": name,
            "row_count": sum_if(F.lit(True), weight),
            "negative_quantity_rows": sum_if(F.col("quantity") < 0, weight),
            "non_positive_price_rows": sum_if(F.col("unit_price") <= 0, weight),
        }

    outcome = F.coalesce("reject_reason", "disposition")
    buckets = [build_bucket("duplicate", F.col("copies") - 1)]
    buckets += [
        build_bucket(name, F.when(outcome == name, 1))
        for name in (CANCELLATION, CLEAN, *reject_conditions())
    ]
    return raw.select(explode_rows([build_bucket("raw", F.lit(1))])).unionByName(
        cleaned.select(explode_rows(buckets))
    )


def summarize_reconciliation(buckets: DataFrame) -> DataFrame:
    """Summarize the `reconciliation` output as one row with five counts and a `reconciled` flag."""

    def sum_row_counts(*names: str) -> Column:
        return sum_if(F.col("bucket").isin(*names), F.col("row_count"))

    return buckets.agg(
        sum_row_counts("raw").alias("raw_rows"),
        sum_row_counts("duplicate").alias("duplicates_removed"),
        sum_row_counts(CANCELLATION).alias("cancellation_rows"),
        sum_row_counts(*reject_conditions()).alias("rejected_rows"),
        sum_row_counts(CLEAN).alias("clean_rows"),
    ).withColumn(
        "reconciled",
        F.expr(
            "raw_rows = duplicates_removed + cancellation_rows + rejected_rows + clean_rows"
        ),
    )


def count_rejections_by_reason(rejected: DataFrame) -> DataFrame:
    """Count rejected lines per reason, most frequent first."""
    counts = rejected.groupBy("reject_reason").agg(F.count("*").alias("row_count"))
    return counts.orderBy(F.desc("row_count"), "reject_reason")


def audit_signs(cleaned: DataFrame) -> DataFrame:
    """Count invalid signs in clean sales, and rejected negative quantities in total and per reason."""
    is_negative = F.col("quantity") < 0
    is_clean = F.col("disposition") == CLEAN
    checks = [
        ("clean_negative_quantity", None, is_clean & is_negative),
        ("clean_non_positive_price", None, is_clean & (F.col("unit_price") <= 0)),
        (
            "rejected_negative_quantity",
            None,
            is_negative & (F.col("disposition") == REJECTED),
        ),
        *[
            (
                "rejected_negative_quantity",
                reason,
                is_negative & (F.col("reject_reason") == reason),
            )
            for reason in reject_conditions()
        ],
    ]
    return cleaned.select(
        explode_rows(
            {
                "metric": metric,
                "reject_reason": reason,
                "row_count": F.count_if(condition),
            }
            for metric, reason, condition in checks
        )
    )


def repair_descriptions(cleaned: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Impute missing descriptions with the stock code's most frequent one and reapply the rejection rules.

    `outcome` is ``recovered`` or the reason the line is still rejected.
    """
    missing = cleaned.filter(F.col("reject_reason") == MISSING_DESCRIPTION).drop(
        "description"
    )
    modes = most_frequent(
        filter_by_disposition(cleaned, CLEAN), ["stock_code"], "description"
    )
    outcome = F.coalesce(reject_reason(settings), F.lit(RECOVERED))
    return lookup_join(missing, modes, ["stock_code"], "left").select(
        *schemas.LINE_COLUMNS, outcome.alias("outcome")
    )
