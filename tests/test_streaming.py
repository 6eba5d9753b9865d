"""Tests for incremental results and failure recovery in the streaming jobs."""

from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.shop_feed import FEED, write_feed
from tests.support import assert_same_rows, create_lines_df
from tillbook import schemas
from tillbook.errors import ControlTotalMismatch, StageNotReady
from tillbook.operators import modeling
from tillbook.streaming import job as jobs
from tillbook.streaming.csv_folder import CsvFileIngestion
from tillbook.streaming.customers import OrderSessions, QuickReversalAlerts
from tillbook.streaming.deliveries import (
    DailyClose,
    DeliveryCleaning,
    DeliveryValidation,
    InvoiceHeaders,
)
from tillbook.streaming.job import read_folder_stream
from tillbook.streaming.loading import INCONSISTENT, WarehouseLoad
from tillbook.streaming.revenue import MonthlyNetRevenue, TopProducts

CANCELLED = {"invoice_no": "C500009", "quantity": -2, "line_total": "-5.00"}


def deliver_and_process(job, schema, *inputs):
    """Write one Parquet file per list of row overrides, run the job to completion and return its result."""
    streams = []
    for index, overrides in enumerate(inputs):
        create_lines_df(job.spark, *overrides, schema=schema).coalesce(1).write.parquet(
            f"{job.root}/in-{index}", mode="append"
        )
        streams.append(read_folder_stream(job.spark, f"{job.root}/in-{index}", schema))
    job.start(*streams).awaitTermination()
    return job.result()


def crash_before_commit(monkeypatch, job, *delivery_args):
    """Process a delivery, injecting a failure after the tables are written but before they are committed."""

    def apply_then_fail(df, draft, apply=job.apply):
        apply(df, draft)
        raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up outage"
    ):
        patch.setattr(job, "apply", apply_then_fail)
        deliver_and_process(job, *delivery_args)


def test_micro_batch_replay_is_idempotent(spark, tmp_path):
    job = MonthlyNetRevenue(spark, str(tmp_path))
    batch_df = job.plan(create_lines_df(spark, {}), create_lines_df(spark))
    for batch_id in (0, 1, 1):
        job.process(batch_df, batch_id)
    assert_same_rows(job.result(), [("2011-02", 10, 0, 10)])
    with pytest.raises(StageNotReady, match="checkpoint"):
        job.process(batch_df, 0)


def test_stream_refuses_to_write_to_batch_loaded_tables(spark, tmp_path):
    job = WarehouseLoad(spark, str(tmp_path))
    job.warehouse.publish(
        {"customers": create_lines_df(spark, {}, schema=schemas.CUSTOMERS)}
    )
    with pytest.raises(StageNotReady, match="new folder"):
        job.process(create_lines_df(spark, {}, schema=schemas.DELIVERED_LINES), 0)


@pytest.mark.parametrize(
    ("kind", "table"),
    [(MonthlyNetRevenue, "invoice_totals"), (QuickReversalAlerts, "lines")],
)
def test_late_batch_reads_only_affected_folders(spark, tmp_path, kind, table):
    def make_sale(month):
        return {
            "invoice_no": f"50000{month}",
            "invoice_date": f"2011-0{month}-10 10:00:00",
        }

    job = kind(spark, str(tmp_path))
    for batch_id, month in enumerate((1, 2, 3)):
        job.process(
            job.plan(create_lines_df(spark, make_sale(month)), create_lines_df(spark)),
            batch_id,
        )
    january, _, march = job.warehouse.live().tables[table]["folders"]
    for folder in (january, march):
        for part_file in Path(job.warehouse.root, folder["path"]).glob("part-*"):
            part_file.write_text("made unreadable for the test")
    job.process(
        job.plan(
            create_lines_df(spark, make_sale(2)), create_lines_df(spark, CANCELLED)
        ),
        3,
    )
    assert job.result().count() == (3 if kind is MonthlyNetRevenue else 1)


def test_running_job_removes_expired_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "KEPT_VERSIONS", 2)
    job = MonthlyNetRevenue(spark, str(tmp_path))
    for batch_id in range(4):
        job.process(
            job.plan(create_lines_df(spark, {}), create_lines_df(spark)), batch_id
        )
    assert_same_rows(job.result(), [("2011-02", 20, 0, 20)])
    assert (
        len(list(tmp_path.glob("warehouse/tables/*/*"))) == 4
        and len(list(tmp_path.glob("*/versions/*.json"))) == 2
    )


def test_backlog_uses_bounded_batches_and_rocksdb_state_store(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(jobs, "BYTES_PER_TASK", 1)
    job = DeliveryCleaning(spark, str(tmp_path))
    schema = schemas.DELIVERED_LINES
    for quantity in (1, 2):
        create_lines_df(spark, {"quantity": quantity}, schema=schema).coalesce(
            1
        ).write.parquet(f"{job.root}/in-0", mode="append")
    assert deliver_and_process(job, schema, [{}, {"quantity": 3}]).count() == 3
    assert job.warehouse.live().notes == {"micro_batch": 2}
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
    )


def test_incremental_deliveries_are_loaded_exactly_once(spark, tmp_path, monkeypatch):
    job = WarehouseLoad(spark, str(tmp_path))
    schema = schemas.DELIVERED_LINES
    renamed_lines = [
        {"description": "BLUE MUG", "quantity": quantity, "customer_id": 2}
        for quantity in (4, 6)
    ]
    deliver_and_process(
        job,
        schema,
        [
            {},
            CANCELLED,
            *(line | {"batch_id": 2} for line in (*renamed_lines, {"quantity": 0})),
        ],
    )
    snapshot = {name: df.collect() for name, df in job.warehouse.live().items()}
    assert [
        len(snapshot[name])
        for name in (*schemas.WAREHOUSE_TABLES, "held", INCONSISTENT)
    ] == [1] * 5 + [3, 0]

    redelivery = [
        line | {"batch_id": 3}
        for line in ({}, CANCELLED, *renamed_lines, {"unit_price": "0"})
    ]
    crash_before_commit(monkeypatch, job, schema, redelivery)
    assert {name: df.collect() for name, df in job.warehouse.live().items()} == snapshot
    deliver_and_process(job, schema, [])
    assert_same_rows(job.table("products"), [("10001", "BLUE MUG", 1)])
    assert_same_rows(job.table("invoice_items").select("quantity"), [(2,), (4,), (6,)])
    table_names = (
        "customers",
        "invoices",
        "cancellation_items",
        "rejected",
        INCONSISTENT,
    )
    assert [job.table(name).count() for name in table_names] == [2, 1, 1, 1, 1]


def test_control_total_mismatch_prevents_commit(spark, tmp_path, monkeypatch):
    job = WarehouseLoad(spark, str(tmp_path))
    monkeypatch.setattr(
        modeling,
        "item_table",
        lambda sales_df: create_lines_df(spark, {"line_total": "9"}),
    )
    with pytest.raises(ControlTotalMismatch, match="invoice_items_total"):
        job.process(create_lines_df(spark, {}, schema=schemas.DELIVERED_LINES), 0)
    assert not job.warehouse.live()


def test_cleaning_handles_max_long_quantity(spark, tmp_path):
    cleaned_df = deliver_and_process(
        DeliveryCleaning(spark, str(tmp_path)),
        schemas.DELIVERED_LINES,
        [{"quantity": 2**63 - 1}],
    )
    assert cleaned_df.first().line_total == (2**63 - 1) * Decimal("2.5")


def test_csv_files_are_ingested_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for name, records in {
        "first.csv": [*FEED[:3], "too,short"],
        "second.csv": [],
    }.items():
        write_feed(input_dir / name, records)
        job = CsvFileIngestion(spark, str(tmp_path / "job"))
        job.start(spark.readStream.text(str(input_dir))).awaitTermination()
    summary_df = job.result().withColumn(
        "file_name", F.substring_index("file_name", "/", -1)
    )
    assert_same_rows(
        summary_df, [("first.csv", 4, 3, 1, 0, 12.5), ("second.csv", 0, 0, 0, 0, 0)]
    )
    assert_same_rows(
        job.table("quarantine").select("line_no", "record_text"), [(5, "too,short")]
    )
    assert job.table("raw").count() == 3


def test_cleaning_recovers_from_crash_without_loss_or_duplicates(
    spark, tmp_path, monkeypatch
):
    job = DeliveryCleaning(spark, str(tmp_path))
    schema = schemas.DELIVERED_LINES
    deliver_and_process(job, schema, [{}])
    next_year_lines = [
        line | {"received_at": "2012-02-10"}
        for line in ({"description": " RED MUG"}, {"quantity": 3}, CANCELLED)
    ]
    crash_before_commit(monkeypatch, job, schema, next_year_lines)
    assert job.table("clean").count() == 1
    stored_df = deliver_and_process(job, schema, []).select(
        "disposition", "quantity", F.year("first_received_at")
    )
    assert_same_rows(
        stored_df, [("clean", 2, 2011), ("clean", 3, 2012), ("cancellation", -2, 2012)]
    )


def test_failed_validation_quarantines_entire_delivery(spark, tmp_path):
    job = DeliveryValidation(spark, str(tmp_path))
    invalid_delivery = [
        line | {"batch_id": 2} for line in ({}, {}, {"quantity": 0}, CANCELLED)
    ]
    result_df = deliver_and_process(
        job,
        schemas.DELIVERED_LINES,
        [{}, {"customer_id": None}, CANCELLED, *invalid_delivery],
    )
    assert_same_rows(result_df, [(1, 3, 2, 0, 1, True), (2, 4, 2, 1, 0, False)])
    table_names = "clean", "cancellation", "rejected", "quality_history"
    assert [job.table(name).count() for name in table_names] == [2, 1, 0, 24]
    assert_same_rows(
        job.table("held"),
        create_lines_df(spark, *invalid_delivery, schema=schemas.DELIVERED_LINES),
    )


def test_conflicting_late_line_marks_invoice_inconsistent(spark, tmp_path):
    job = InvoiceHeaders(spark, str(tmp_path))
    columns = ["line_count", "amount", "consistent"]
    assert_same_rows(
        deliver_and_process(job, schemas.DELIVERED_LINES, [{}]).select(columns),
        [(1, 5, True)],
    )
    assert_same_rows(
        deliver_and_process(
            job, schemas.DELIVERED_LINES, [{}, {"customer_id": None}]
        ).select(columns),
        [(2, 10, False)],
    )


def test_late_lines_do_not_reopen_closed_day(spark, tmp_path):
    job = DailyClose(spark, str(tmp_path))
    schema = schemas.DELIVERED_LINES
    future_line = {"invoice_date": "2030-01-01 00:00:00"}
    deliver_and_process(
        job,
        schema,
        [
            future_line,
            {"received_at": "2011-02-11 23:59:59"},
            {"quantity": 4, "received_at": "2011-02-12"},
        ],
    )
    daily_df = deliver_and_process(
        job, schema, [{"quantity": 8, "received_at": "2011-02-11"}]
    )
    assert_same_rows(
        daily_df.withColumn("day", F.year("day")),
        [(2011, 1, 5, 2, 30), (2030, 1, 5, 0, 0)],
    )
    assert_same_rows(job.table("late_lines").select("quantity"), [(4,), (8,)])


def test_late_line_reassigns_invoice_month_exactly_once_after_crash(
    spark, tmp_path, monkeypatch
):
    job = MonthlyNetRevenue(spark, str(tmp_path))
    schema = schemas.STAGE_LINES
    assert_same_rows(deliver_and_process(job, schema, [{}], []), [("2011-02", 5, 0, 5)])
    crash_before_commit(
        monkeypatch,
        job,
        schema,
        [{"invoice_date": "2011-01-31"}],
        [CANCELLED | {"invoice_date": None}],
    )
    assert_same_rows(
        deliver_and_process(job, schema, [], []),
        [("2011-01", 10, 0, 10), (None, 0, -5, -5)],
    )


def test_cancellation_removes_product_from_top_products(spark, tmp_path):
    large_sale = {"stock_code": "10002", "line_total": "900"}
    job = TopProducts(
        spark,
        str(tmp_path),
        create_lines_df(spark, {}, large_sale, schema=schemas.PRODUCTS),
        top=1,
    )
    assert (
        deliver_and_process(job, schemas.STAGE_LINES, [{}, large_sale], [])
        .first()
        .stock_code
        == "10002"
    )
    assert (
        deliver_and_process(
            job, schemas.STAGE_LINES, [], [large_sale | {"line_total": "-900"}]
        )
        .first()
        .stock_code
        == "10001"
    )


def test_late_sale_replaces_matched_sale_in_alert(spark, tmp_path):
    job = QuickReversalAlerts(spark, str(tmp_path))
    schema = schemas.STAGE_LINES
    in_window = CANCELLED | {"invoice_date": "2011-02-11 10:00:00"}
    out_of_window = CANCELLED | {"invoice_date": "2011-02-11 10:00:01"}
    assert_same_rows(
        deliver_and_process(
            job, schema, [{}], [in_window, in_window, out_of_window]
        ).select("sale_invoice_no"),
        [("500001",)] * 2,
    )
    assert_same_rows(
        deliver_and_process(job, schema, [{"invoice_no": "500002"}], []).select(
            "sale_invoice_no"
        ),
        [("500002",)] * 2,
    )


def test_late_invoice_merges_two_sessions(spark, tmp_path):
    job = OrderSessions(spark, str(tmp_path))
    assert (
        deliver_and_process(
            job, schemas.INVOICES, [{}, {"invoice_date": "2011-02-10 12:00:00"}]
        ).count()
        == 2
    )
    merged_df = deliver_and_process(
        job, schemas.INVOICES, [{"invoice_date": "2011-02-10 11:00:00"}]
    )
    assert_same_rows(
        merged_df.select(F.hour("session_start"), F.hour("session_end"), "invoices"),
        [(10, 12, 3)],
    )
