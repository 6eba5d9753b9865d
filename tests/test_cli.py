import re
from pathlib import Path

from tests.shop_feed import FEED, HEADER, write_feed
from tests.support import read_csv_rows
from tillbook.cli import main
from tillbook.operators.rules import rules_from_toml
from tillbook.queries.directory import all_queries
from tillbook.settings import Settings

STOCK_RULES = """
[[rule]]
name = "in_stock"
expects = "units >= 0"
severity = "warning"

[[rule]]
name = "key"
unique = ["code"]
"""


def tillbook(*args):
    return main([str(arg) for arg in args])


def test_queries_command_lists_queries(capsys):
    assert tillbook("queries") == 0
    assert "report_top_products " in capsys.readouterr().out


def test_docs_list_every_query():
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text("utf-8")
    assert re.findall(r"^- \*\*(\w+)\*\*", guide, re.MULTILINE) == list(all_queries())


def test_run_merge_and_query_end_to_end(spark, tmp_path):
    output_dir = tmp_path / "out"
    assert (
        tillbook(
            "ingest",
            write_feed(tmp_path / "first.csv", [*FEED, "too,short"]),
            tmp_path / "in",
        )
        == 0
    )
    assert tillbook("run", tmp_path / "in" / "records" / "output=raw", output_dir) == 0
    corrected_feed = write_feed(
        tmp_path / "second.csv",
        ["500001,10001,RED MUG,4,2011-04-01 09:00:00,2.50,3,France"],
    )
    assert tillbook("run", corrected_feed, output_dir, "--merge") == 0
    assert (
        tillbook(
            "query", "report_revenue_by_month", output_dir, "--csv", tmp_path / "result"
        )
        == 0
    )
    for path in (
        tmp_path / "result" / "report_revenue_by_month",
        output_dir / "reports" / "01_revenue_by_month.csv",
    ):
        assert [
            (row["month"], float(row["revenue"])) for row in read_csv_rows(path)
        ] == [
            ("2011-02", 1710.12),
            ("2011-04", 10),
        ]

    (tmp_path / "08_known.sql").write_text("FROM customers")
    assert tillbook("erase", output_dir, "2011-04-01") == 0
    assert (
        tillbook(
            "run",
            corrected_feed,
            output_dir,
            "--merge",
            "--stage",
            "report",
            "--sql",
            tmp_path,
        )
        == 0
    )
    assert read_csv_rows(output_dir / "reports" / "08_known.csv") == [
        {"customer_id": "3"}
    ]


def test_failed_quality_gate_exits_nonzero(spark, tmp_path, capsys):
    feed = write_feed(tmp_path / "feed.csv", FEED)
    settings = tmp_path / "settings.toml"
    settings.write_text('earliest_date = "2011-02-01"\n')
    assert tillbook("run", feed, tmp_path / "out", "--settings", settings) == 1
    assert "invoice_date_in_range" in capsys.readouterr().err
    assert (
        tillbook(
            "run", feed, tmp_path / "out", "--settings", settings, "--stage", "load"
        )
        == 1
    )
    assert "before: validate" in capsys.readouterr().err


def test_loads_external_stage_files_and_runs_sql(spark, tmp_path):
    header = f"{HEADER},has_customer,LineTotal,InvoiceMonth\n"
    (tmp_path / "sales.csv").write_text(
        f"{header}000001,10001,MUG,2,2011-03-27 01:30:00,2.5,7,France,True,5.0,2011-03\n"
    )
    (tmp_path / "cancelled.csv").write_text(header)
    (tmp_path / "01_times.sql").write_text(
        "SELECT invoice_no, strftime('%H:%M', invoice_date) AS time FROM invoices;"
    )
    assert (
        tillbook(
            "load", tmp_path / "sales.csv", tmp_path / "cancelled.csv", tmp_path / "out"
        )
        == 0
    )
    assert tillbook("sql", tmp_path / "out", tmp_path, tmp_path / "results") == 0
    assert read_csv_rows(tmp_path / "results" / "01_times") == [
        {"invoice_no": "000001", "time": "01:30"}
    ]


def test_referential_integrity_violation_exits_nonzero(
    spark, odd_tables, tmp_path, capsys
):
    assert tillbook("verify", odd_tables, tmp_path) == 1
    assert "items_to_invoices" in capsys.readouterr().err


def test_example_config_files_are_valid(spark):
    examples_dir = Path(__file__).parents[1] / "examples"
    assert len(Settings.from_toml(examples_dir / "settings.toml").date_layouts) == 2
    assert len(rules_from_toml(examples_dir / "invoice_rules.toml")) == 3


def test_rejects_unknown_setting(spark, tmp_path, capsys):
    (tmp_path / "settings.toml").write_text("max_quantiy = 5\n")
    assert (
        tillbook(
            "profile", "feed.csv", tmp_path, "--settings", tmp_path / "settings.toml"
        )
        == 1
    )
    assert "max_quantiy" in capsys.readouterr().err


def test_profile_reports_column_types(spark, tmp_path):
    assert tillbook("profile", write_feed(tmp_path / "feed.csv", FEED), tmp_path) == 0
    expected_row = {
        "column_name": "unit_price",
        "data_type": "decimal(12,4)",
        "row_count": "13",
        "column_count": "8",
    }
    assert expected_row in read_csv_rows(tmp_path / "feed_columns.csv")


def test_check_validates_arbitrary_table_against_rules_file(spark, tmp_path):
    (tmp_path / "stock.csv").write_text("code,units\na,1\na,-1\n")
    (tmp_path / "rules.toml").write_text(STOCK_RULES)
    assert (
        tillbook(
            "check",
            tmp_path / "stock.csv",
            tmp_path,
            "--rules",
            tmp_path / "rules.toml",
        )
        == 1
    )
    report = read_csv_rows(tmp_path / "quality_report.csv")
    assert [(row["rule_name"], row["status"]) for row in report] == [
        ("key", "FAIL"),
        ("in_stock", "WARN"),
    ]


def test_suggested_rules_can_be_applied_unmodified(spark, tmp_path):
    baseline_csv = "shelf,aisle\n" + "O'Neil\\1,1\nB2,2\n" * 20
    (tmp_path / "trusted.csv").write_text(baseline_csv)
    (tmp_path / "new.csv").write_text(baseline_csv + "B2,1\nB3,2\n")
    assert tillbook("suggest", tmp_path / "trusted.csv", tmp_path / "rules.toml") == 0
    assert (
        tillbook(
            "check", tmp_path / "new.csv", tmp_path, "--rules", tmp_path / "rules.toml"
        )
        == 0
    )
    violations = {
        row["rule_name"]
        for row in read_csv_rows(tmp_path / "quality_report.csv")
        if row["status"] == "WARN"
    }
    assert violations == {
        "shelf_values",
        "aisle_dependency_on_shelf",
        "shelf_dependency_on_aisle",
    }


def test_streaming_job_processes_available_data_and_stops(spark, tmp_path, capsys):
    (tmp_path / "inbox").mkdir()
    write_feed(tmp_path / "inbox" / "monday.csv", FEED)
    assert tillbook("stream", "csv-files", tmp_path / "job", tmp_path / "inbox") == 0
    assert "monday.csv|13 " in capsys.readouterr().out
    assert tillbook("stream", "reversals", tmp_path / "other", tmp_path / "inbox") == 1
