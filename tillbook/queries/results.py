"""Helpers for formatting query results."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillbook.plans.report import STANDARD_REPORTS
from tillbook.primitives.grouping import union_all


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for client compatibility."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
    )


def add_label_columns(df: DataFrame, **labels: object) -> DataFrame:
    """Prepend literal columns that identify the source of each row in a union."""
    return df.select(*[F.lit(value).alias(name) for name, value in labels.items()], "*")


def extract_report_rows(saved_reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `label`, `amount` and file position (`row_no`) of every row in the saved reports.

    The label is the first column. The amount is the primary measure for a standard report, otherwise the last column.
    """
    amount_columns = {report.name: report.amount for report in STANDARD_REPORTS}
    # Each saved report is read sequentially by a single task, so the IDs are consecutive from 0.
    row_no = (F.monotonically_increasing_id() + 1).cast("int")
    return union_all(
        [
            report_df.select(
                F.lit(name).alias("report"),
                row_no.alias("row_no"),
                report_df[0].cast("string").alias("label"),
                report_df[amount_columns.get(name, report_df.columns[-1])]
                .cast("double")
                .alias("amount"),
            )
            for name, report_df in saved_reports.items()
        ]
    )
