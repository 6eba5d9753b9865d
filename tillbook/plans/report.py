"""Reporting stage: run the standard reports and custom SQL reports, and save them as CSV."""

import posixpath
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.errors import TillbookError
from tillbook.functions.sqlite import register_strftime
from tillbook.operators import reports
from tillbook.operators.orders import orders
from tillbook.primitives.files import FileSystemClient
from tillbook.primitives.scratch import materialize, scratch_scope
from tillbook.session import run_concurrently
from tillbook.sources.csv_files import read_csv, save_report, write_csv


@dataclass(frozen=True)
class Report:
    """A standard report. `build` takes the named `tables`; `label` is the dimension and `amount` the main measure."""

    name: str
    build: Callable[..., DataFrame]
    tables: Sequence[str]
    label: str
    amount: str

    def row_order(self) -> list[Column | str]:
        return (
            [self.label] if self.label == "month" else [F.desc(self.amount), self.label]
        )

    def save(self, tables: Mapping[str, DataFrame], folder: str) -> DataFrame:
        report_df = self.build(*[tables[name] for name in self.tables])
        return save_report(report_df, f"{folder}/{self.name}.csv", self.row_order())


_CANCELLATIONS_TABLE = "cancellation_items"
MONTHLY_NET_REPORT = "06_net_revenue_by_month"

STANDARD_REPORTS = (
    Report(
        "01_revenue_by_month", reports.revenue_by_month, ["orders"], "month", "revenue"
    ),
    Report(
        "02_top_products",
        reports.top_products,
        ["codes", "products"],
        "stock_code",
        "revenue",
    ),
    Report(
        "03_top_customers", reports.top_customers, ["orders"], "customer_id", "revenue"
    ),
    Report(
        "04_revenue_by_country",
        reports.revenue_by_country,
        ["orders", "codes"],
        "country",
        "revenue",
    ),
    Report(
        "05_cancellation_rate",
        reports.cancellation_rate,
        ["invoices", _CANCELLATIONS_TABLE],
        "month",
        "cancellation_rate_pct",
    ),
    Report(
        MONTHLY_NET_REPORT,
        reports.net_revenue_by_month,
        ["orders", _CANCELLATIONS_TABLE],
        "month",
        "net_revenue",
    ),
    Report(
        "07_top_products_net",
        reports.top_products_net,
        ["codes", _CANCELLATIONS_TABLE, "products"],
        "stock_code",
        "net_revenue",
    ),
)


def run_standard_reports(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    folder: str,
    statements: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Run the reports in name order, save each as ``<name>.csv``, and return the saved results.

    Items are pre-aggregated once by invoice and once by stock code for reuse across the standard reports.
    Custom SQL `statements` run in the same name order and override any standard report of the same name.
    Each is written to a single file, so prefer `run_sql_reports` for unaggregated results.
    """

    def save_sql_report(name: str) -> DataFrame:
        return save_report(
            spark.sql(statements[name]), f"{folder}/{name}.csv", order=None
        )

    if statements:
        _register_temp_views(spark, tables)
    items = tables["invoice_items"]
    aggregates = {
        "orders": orders(tables["invoices"], items),
        "codes": reports.totals_by_code(items),
    }
    with scratch_scope(spark):
        materialized_dfs = run_concurrently(
            spark, [partial(materialize, df) for df in aggregates.values()]
        )
        inputs = {**tables, **dict(zip(aggregates, materialized_dfs, strict=True))}
        steps = {
            report.name: partial(report.save, inputs, folder)
            for report in STANDARD_REPORTS
        }
        steps |= {name: partial(save_sql_report, name) for name in statements or ()}
        return {name: steps[name]() for name in sorted(steps)}


def read_sql_folder(spark: SparkSession, folder: str) -> dict[str, str]:
    """Return the text of each ``.sql`` file whose name starts with a digit, keyed by name without the extension."""
    fs = FileSystemClient(spark)
    paths = fs.glob(f"{folder}/[0-9]*.sql")
    if not paths:
        raise TillbookError(f"{folder} holds no numbered .sql files")
    return {
        posixpath.basename(path).removesuffix(".sql"): fs.read_text(path)
        for path in paths
    }


def run_sql_reports(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    statements: Mapping[str, str],
    folder: str,
) -> dict[str, DataFrame]:
    """Run Spark SQL queries over the tables in name order, and return the saved results.

    Registers the tables as temporary views and ``strftime`` as a session function. Results can be
    arbitrarily large, so each is saved as a folder ``<name>`` of CSV part files, whose names follow the
    query's row order.
    """
    _register_temp_views(spark, tables)
    saved_reports = {}
    for name in sorted(statements):
        result_df = spark.sql(statements[name])
        write_csv(result_df, f"{folder}/{name}")
        saved_reports[name] = read_csv(spark, f"{folder}/{name}", result_df.schema)
    return saved_reports


def _register_temp_views(spark: SparkSession, tables: Mapping[str, DataFrame]) -> None:
    register_strftime(spark)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
