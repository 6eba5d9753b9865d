"""Streaming jobs backfilled from stored tables. Each job is stopped and resumed between replay waves."""

from pyspark.sql import DataFrame, SparkSession

from tillbook import schemas
from tillbook.primitives.scratch import new_work_folder
from tillbook.queries.results import cast_decimals_to_double
from tillbook.sources.tables import read_table, read_tables
from tillbook.streaming.csv_folder import CsvRecordIngestion
from tillbook.streaming.customers import OrderSessions, QuickReversalAlerts
from tillbook.streaming.deliveries import (
    DailyClose,
    DeliveryCleaning,
    DeliveryValidation,
    InvoiceHeaders,
)
from tillbook.streaming.loading import WarehouseLoad
from tillbook.streaming.replay import (
    assign_waves_by_range,
    replay,
    assign_waves_by_hash,
)
from tillbook.streaming.revenue import MonthlyNetRevenue, TopProducts


def _read_feeds_in_arrival_order(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        assign_waves_by_range(
            read_table(spark, data_dir, "arriving_lines"), "received_at"
        )
    ]


def _read_feeds_out_of_order(
    spark: SparkSession, data_dir: str, *tables: str
) -> list[DataFrame]:
    return [assign_waves_by_hash(df) for df in read_tables(spark, data_dir, *tables)]


def stream_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CSV files as they arrive and return the per-file ingestion log."""
    records_df = assign_waves_by_hash(
        read_table(spark, data_dir, "csv_records"), "file_name"
    )
    return cast_decimals_to_double(
        replay(
            CsvRecordIngestion(spark, new_work_folder(spark, "csv-intake")),
            [records_df],
        )
    )


def stream_clean_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean deliveries on arrival and return deduplicated lines with their first arrival time."""
    lines_df = replay(
        DeliveryCleaning(spark, new_work_folder(spark, "delivery-cleaning")),
        _read_feeds_in_arrival_order(spark, data_dir),
    )
    derived_columns = [
        "line_total",
        "disposition",
        "reject_reason",
        "first_received_at",
    ]
    return cast_decimals_to_double(
        lines_df.select(*schemas.LINE_COLUMNS, *derived_columns)
    )


def stream_validate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or quarantine each delivery on arrival and return the validation results."""
    deliveries_df = assign_waves_by_hash(
        read_table(spark, data_dir, "arriving_lines"), "batch_id"
    )
    return replay(
        DeliveryValidation(spark, new_work_folder(spark, "delivery-gate")),
        [deliveries_df],
    )


def stream_load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, validate and load deliveries on arrival, and return all rows of the five warehouse tables."""
    deliveries_df = assign_waves_by_hash(
        read_table(spark, data_dir, "arriving_lines"), "batch_id"
    )
    warehouse_df = replay(
        WarehouseLoad(spark, new_work_folder(spark, "streamed-load")), [deliveries_df]
    )
    columns = dict.fromkeys(
        [*schemas.INVOICES.names, *schemas.PRODUCTS.names, *schemas.INVOICE_ITEMS.names]
    )
    return cast_decimals_to_double(warehouse_df.select("table_name", *columns))


def stream_invoice_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build invoice headers incrementally as lines arrive and flag invoices with conflicting lines."""
    return cast_decimals_to_double(
        replay(
            InvoiceHeaders(spark, new_work_folder(spark, "headers")),
            _read_feeds_in_arrival_order(spark, data_dir),
        )
    )


def stream_daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily net revenue as of 48 hours after the start of each day, with late arrivals reported separately."""
    return cast_decimals_to_double(
        replay(
            DailyClose(spark, new_work_folder(spark, "daily-close")),
            _read_feeds_in_arrival_order(spark, data_dir),
        )
    )


def stream_net_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the monthly net revenue report from out-of-order sales and cancellations."""
    feeds = _read_feeds_out_of_order(
        spark, data_dir, "staged_lines", "staged_cancellations"
    )
    return cast_decimals_to_double(
        replay(MonthlyNetRevenue(spark, new_work_folder(spark, "monthly-net")), feeds)
    )


def stream_top_products_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the ten best-selling products, net of cancellations, from out-of-order lines."""
    job = TopProducts(
        spark,
        new_work_folder(spark, "top-products"),
        read_table(spark, data_dir, "products"),
    )
    return cast_decimals_to_double(
        replay(
            job,
            _read_feeds_out_of_order(
                spark, data_dir, "invoice_items", "cancellation_items"
            ),
        )
    )


def stream_quick_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for sales fully cancelled within a day, regardless of which event arrives first."""
    feeds = _read_feeds_out_of_order(
        spark, data_dir, "staged_lines", "staged_cancellations"
    )
    return cast_decimals_to_double(
        replay(QuickReversalAlerts(spark, new_work_folder(spark, "reversals")), feeds)
    )


def stream_order_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize out-of-order invoices by customer, with a maximum gap of one hour."""
    return replay(
        OrderSessions(spark, new_work_folder(spark, "sessions")),
        _read_feeds_out_of_order(spark, data_dir, "invoices"),
    )
