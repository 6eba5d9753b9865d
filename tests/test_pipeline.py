"""End-to-end pipeline tests, from raw feed to reports, on a feed small enough to verify by hand."""

import json
from dataclasses import replace
from pathlib import Path

import pytest

from tests.shop_feed import FEED, write_feed
from tests.support import assert_same_rows, read_csv_rows
from tillbook import schemas
from tillbook.errors import ControlTotalMismatch, QualityGateError, StageNotReady
from tillbook.operators import cleaning
from tillbook.plans.clean import reconcile
from tillbook.plans.pipeline import Pipeline
from tillbook.settings import Settings
from tillbook.sources.csv_files import read_csv
from tillbook.sources.tables import read_feed

EXPECTED_REPORTS = {
    "01_revenue_by_month": [
        "month,revenue,invoices,avg_order_value",
        "2011-01,7.50,1,7.50",
        "2011-02,1710.12,3,570.04",
    ],
    "02_top_products": [
        "stock_code,description,revenue,units_sold",
        '10002A,"7"" FRAME, OAK",200.00,20000',
        "10001,MUG RED,7.50,3",
        "KQ0003,PLASTERS,0.12,1",
    ],
    "03_top_customers": ["customer_id,revenue,orders", "1,207.50,2", "2,10.12,1"],
    "04_revenue_by_country": [
        "country,revenue,customers,pct_of_total",
        "Curaçao,1500.00,0,87.33",
        "Spain,200.00,1,11.64",
        "France,17.62,2,1.03",
    ],
    "05_cancellation_rate": [
        "month,normal_invoices,cancelled_invoices,cancellation_rate_pct",
        "2011-01,1,0,0.00",
        "2011-02,3,1,25.00",
        "2011-03,0,1,100.00",
    ],
    "06_net_revenue_by_month": [
        "month,gross_revenue,cancellations,net_revenue",
        "2011-01,7.50,0.00,7.50",
        "2011-02,1710.12,-3.00,1707.12",
        "2011-03,0.00,-200.00,-200.00",
    ],
    "07_top_products_net": [
        "stock_code,description,net_revenue,net_units",
        "10001,MUG RED,7.50,3",
        "KQ0003,PLASTERS,0.12,1",
        '10002A,"7"" FRAME, OAK",0.00,0',
    ],
    "product_split": ["is_product,product_count", "0,2", "1,3"],
}


class SimulatedFailure(Exception):
    pass


def make_failing_listener(*failing_steps):
    def listener(step):
        if step in failing_steps:
            raise SimulatedFailure

    return listener


def create_pipeline(spark, base_dir, *extra_lines):
    return Pipeline(
        spark,
        write_feed(base_dir / "feed.csv", [*FEED, *extra_lines]),
        str(base_dir / "out"),
    )


def read_saved_reports(pipeline, names=EXPECTED_REPORTS):
    return {
        name: (Path(pipeline.reports) / f"{name}.csv").read_text("utf-8").splitlines()
        for name in names
    }


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    pipeline = create_pipeline(spark, tmp_path_factory.mktemp("finished"))
    return pipeline, pipeline.run().enforce()


def test_reports_match_expected_output(finished):
    assert read_saved_reports(finished[0]) == EXPECTED_REPORTS


def test_reconciliation_accounts_for_every_raw_row(finished):
    reject_counts = dict.fromkeys(cleaning.reject_conditions(), 1)
    invalid_sign_counts = {
        "clean_negative_quantity_rows": 0,
        "clean_non_positive_price_rows": 0,
    }
    counts = {"raw": 13, "duplicate": 1, "cancellation": 2, "clean": 6}
    assert (
        finished[1].reconciliation.figures
        == counts | reject_counts | invalid_sign_counts
    )


def test_warnings_are_summarized_without_failing_validation(finished):
    summary = json.loads(
        Path(finished[0].reports, "verdicts", "validation.json").read_text()
    )
    assert summary["passed"]
    assert summary["figures"] == {"rules": 12, "passed": 8, "warnings": 4, "errors": 0}


def test_stage_files_round_trip_through_csv(spark, finished, tmp_path):
    stage_files = finished[0].stage_files
    stage_files.export_csv(str(tmp_path))
    for name, schema in cleaning.STAGE_SCHEMAS.items():
        assert_same_rows(
            read_csv(spark, str(tmp_path / name), schema), stage_files.read(name)
        )


def test_warehouse_tables_match_declared_schemas(finished):
    actual_schemas = {
        name: table.schema for name, table in finished[0].warehouse.live().items()
    }
    assert actual_schemas == schemas.WAREHOUSE_TABLES


def test_missing_row_fails_reconciliation(spark, finished, tmp_path):
    raw_df = read_feed(spark, finished[0].feed)
    with pytest.raises(ControlTotalMismatch, match="row_count is 12 for 13"):
        reconcile(
            raw_df,
            finished[0].stage_files.cleaned().filter("stock_code != 'POST'"),
            str(tmp_path),
        )


def test_interrupted_run_resumes_from_stage_files(spark, tmp_path):
    pipeline = create_pipeline(spark, tmp_path)
    with pytest.raises(SimulatedFailure):
        replace(pipeline, on_step=make_failing_listener("store invoice_items")).run()
    assert pipeline.finished_stages() == ["clean", "validate"]
    assert not pipeline.warehouse.live()
    with pytest.raises(StageNotReady):
        pipeline.run(["report"])
    with pytest.raises(StageNotReady, match="another mode"):
        replace(pipeline, merge=True).resume()

    write_feed(Path(pipeline.feed), [])
    pipeline.resume().enforce()
    assert read_saved_reports(pipeline) == EXPECTED_REPORTS
    assert len(pipeline.warehouse.superseded_folders()) == 4

    pipeline.run(["load", "report"]).enforce()
    assert read_saved_reports(pipeline) == EXPECTED_REPORTS
    assert replace(pipeline, settings=Settings(max_quantity=5)).finished_stages() == []


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        (
            "500020,10001,RED MUG,0,2011-02-15 00:00:00,2.50,1,France",
            "quantity_positive",
        ),
        (
            "500001,10001,RED MUG,9,2011-01-31 23:59:00,2.50,,France",
            "1 inconsistent invoices",
        ),
        (
            f"500020,10001,RED MUG,{2**63 - 1},2011-02-15 00:00:00,99999999.9999,1,France",
            "too large.*invoice 500020",
        ),
        (
            f"C500020,10001,RED MUG,{-(2**63)},2011-02-15 00:00:00,2.50,1,France",
            "too large.*invoice C500020",
        ),
    ],
)
def test_failed_quality_gate_saves_report_and_blocks_load(
    spark, tmp_path, line, complaint
):
    (tmp_path / "08_own.sql").write_text("SELECT 1 AS one")
    pipeline = replace(create_pipeline(spark, tmp_path, line), sql_folder=str(tmp_path))
    with pytest.raises(QualityGateError, match=complaint):
        pipeline.run().enforce()
    assert "clean" in pipeline.finished_stages() and not list(
        Path(pipeline.reports).glob("0*")
    )
    severities = [
        row["severity"]
        for row in read_csv_rows(f"{pipeline.reports}/quality_report.csv")
    ]
    assert severities == ["error"] * 8 + ["warning"] * 4
    assert not (tmp_path / "out" / "warehouse").exists()
    with pytest.raises(StageNotReady):
        pipeline.run(["report"])


def test_run_resumes_at_report_stage_after_custom_report_fails(spark, tmp_path):
    (tmp_path / "00_first.sql").write_text(
        "SELECT customer_id FROM customers ORDER BY 1 DESC"
    )
    (tmp_path / "08_own.sql").write_text("SELECT misspelt FROM invoices")
    pipeline = replace(create_pipeline(spark, tmp_path), sql_folder=str(tmp_path))
    with pytest.raises(Exception, match="misspelt"):
        pipeline.run()
    assert pipeline.finished_stages() == ["clean", "validate", "load"]

    (tmp_path / "08_own.sql").write_text(
        "SELECT invoice_no FROM invoices ORDER BY country DESC, invoice_date DESC"
    )
    run = pipeline.resume()
    custom = {
        "00_first": ["customer_id", "2", "1"],
        "08_own": ["invoice_no", "500003", "500004", "500001", "500002"],
    }
    assert (
        read_saved_reports(pipeline, EXPECTED_REPORTS | custom)
        == EXPECTED_REPORTS | custom
    )
    assert run.load is None and list(run.reports) == sorted(
        (EXPECTED_REPORTS | custom).keys() - {"product_split"}
    )
