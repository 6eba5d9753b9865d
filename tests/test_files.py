"""Test CSV reading and writing, and the shared scratch directory. The malformed records are synthetic."""

import csv
import json
import random
import re
import sqlite3
from contextlib import closing
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.shop_feed import FEED, HEADER, write_feed
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    create_df,
    create_lines_df,
    write_tables,
)
from tillbook import schemas
from tillbook.errors import TillbookError
from tillbook.operators.profiling import build_table_profile
from tillbook.plans.ingest import QUARANTINE, RAW, ingest_records
from tillbook.plans.report import read_sql_folder, run_sql_reports
from tillbook.primitives.scratch import materialize, scratch_scope, get_shared_folder
from tillbook.queries.reporting import run_user_sql_reports
from tillbook.session import configured
from tillbook.sources.csv_files import (
    read_csv,
    read_csv_text,
    read_raw_csv,
    save_report,
    write_csv,
)
from tillbook.sources.csv_records import read_csv_records
from tillbook.sources.tables import read_any_table, read_feed

SMALL_SPLITS = {
    "spark.sql.files.maxPartitionBytes": "1000",
    "spark.sql.files.openCostInBytes": "1",
}
EDGE_CASE_TEXTS = [
    "007",
    " padded\t",
    "NA",
    'a,"b"',
    "ends in \\",
    '\\"',
    "#hash",
    "a\rb",
    "a\r\nb",
    "\n",
    "Ørsted",
    '"',
]


def test_csv_export_is_lossless_for_spark_and_standard_readers(spark, tmp_path):
    dates = [
        {"invoice_date": timestamp}
        for timestamp in ("2011-03-27 01:30:00.000123", "2011-10-30 01:30:00.5", None)
    ]
    texts = [
        {"invoice_no": text, "description": text, "invoice_month": text}
        for text in EDGE_CASE_TEXTS
    ]
    df = create_lines_df(
        spark,
        *texts,
        *dates,
        {"line_total": "120000000", "unit_price": "0.0001", "customer_id": None},
    )
    write_csv(df, str(tmp_path))
    assert_same_rows(read_csv(spark, str(tmp_path), schemas.STAGE_LINES), df)
    records = read_csv_rows(tmp_path)
    assert [
        record["description"] for record in records[: len(texts)]
    ] == EDGE_CASE_TEXTS
    assert [
        records[-1][name] for name in ("line_total", "unit_price", "customer_id")
    ] == ["120000000.00", "0.0001", ""]


def test_large_doubles_are_written_in_plain_notation(spark, tmp_path):
    write_csv(
        create_df(
            spark, "amount double", [(10_631_048.74,), (-2e7,), (0.5,), (1e300,)]
        ),
        str(tmp_path),
    )
    assert [record["amount"] for record in read_csv_rows(tmp_path)] == [
        "10631048.74",
        "-20000000",
        "0.5",
        "1.0E300",
    ]


@pytest.mark.parametrize(
    "record",
    [
        "500001,10001,MUG,2,2011-01-31 23:59:00,2.50,1.5,France",
        "500001,10001,MUG,two,2011-01-31 23:59:00,2.50,1,France",
        "500001,10001,MUG,2,2011-01-31 23:59:00,2.50,1,France,extra",
        "500001,10001,MUG",
    ],
)
def test_strict_reader_rejects_malformed_record(spark, tmp_path, record):
    with pytest.raises(
        Exception, match="cannot hold the value|is not a record of 8 fields"
    ):
        read_raw_csv(spark, write_feed(tmp_path / "feed.csv", [record])).collect()


def test_quote_in_unquoted_field_is_read_literally(spark, tmp_path):
    feed = write_feed(
        tmp_path / "feed.csv", ['500001,10001,7" FRAME,2,,2.50,1,France'] * 2
    )
    assert_same_rows(
        read_raw_csv(spark, feed).select("description"), [('7" FRAME',)] * 2
    )


def test_multiline_csv_is_split_across_tasks(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, 'three\n"quoted"\n\nlines,\r\n'] * 20
    rows = [
        (str(number), "10001", text, 1, None, None, None, text)
        for number, text in enumerate(texts)
    ]
    with (tmp_path / "feed.csv").open("w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file).writerows([HEADER.split(","), *rows, []])
    with configured(spark, SMALL_SPLITS):
        actual = (
            read_raw_csv(spark, str(tmp_path), null_tokens=[""])
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert_same_rows([row[:-1] for row in actual], rows)
    assert len({row.task for row in actual}) > 5


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        (f"{HEADER}\ntoo,short\n", "line 2 of .*b.csv is not a record"),
        ("a,b\n", "not the header"),
    ],
)
def test_rejects_malformed_input_alongside_multiline_records(
    spark, tmp_path, text, complaint
):
    write_feed(tmp_path / "a.csv", ['500001,10001,"TWO\nLINES",2,,2.50,1,France'])
    (tmp_path / "b.csv").write_text(text)
    with pytest.raises(Exception, match=complaint):
        read_raw_csv(spark, str(tmp_path)).collect()


def sound_record(description):
    return f"500001,10001,{description},2,,2.50,1,France"


@pytest.mark.parametrize("stray", ['7" FRAME', '"OPEN', '"SHUT" EARLY'])
def test_malformed_quoting_does_not_affect_other_records(
    spark, tmp_path, as_on_a_cluster, stray
):
    valid_descriptions = (
        ["MUG"] * 35 + ['"TWO\nLINES"'] + ['"A, B"'] * 35 + ['"THREE ""\n\n"" LINES"']
    )
    feed = write_feed(
        tmp_path / "feed.csv", map(sound_record, [stray, *valid_descriptions])
    )
    outputs = ingest_records(
        read_csv_records(spark, feed, multi_line=True), str(tmp_path / "out")
    )
    assert outputs.read(RAW).count() == 72
    assert_same_rows(
        outputs.read(QUARANTINE).select("line_no", "status"), [(2, "bad_layout")]
    )


def test_random_quotes_and_line_breaks_match_standard_reader(
    spark, tmp_path, as_on_a_cluster
):
    def quote_if_needed(text):
        return (
            '"' + text.replace('"', '""') + '"'
            if re.search(r'\A"|[,\r\n]', text)
            else text
        )

    rng = random.Random(1)
    rows = [
        ["".join(rng.choices('a7"",\n\r ', k=rng.randint(1, 5))) for _ in range(3)]
        for _ in range(1_500)
    ]
    rows.append(["long", "line\n" * 10_001, '7"'])
    for name, line_ending, file_rows in (
        ("a.csv", "\n", rows[:700]),
        ("b.csv", "\r\n", rows[700:]),
    ):
        records = [
            ",".join(map(quote_if_needed, row)) + line_ending
            for row in [["x", "y", "z"], *file_rows]
        ]
        (tmp_path / name).write_text("".join(records), newline="")
        assert [
            list(record.values()) for record in read_csv_rows(tmp_path / name)
        ] == file_rows
    with configured(spark, SMALL_SPLITS):
        assert_same_rows(read_csv_text(spark, str(tmp_path)), rows)


def test_schemaless_csv_with_one_multiline_record_is_split_across_tasks(
    spark, tmp_path
):
    feed = write_feed(
        tmp_path / "feed.csv", map(sound_record, ['"TWO\nLINES"', *['7" FRAME'] * 400])
    )
    with configured(spark, SMALL_SPLITS):
        partition_sizes = (
            read_any_table(spark, feed)
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert (
        len(partition_sizes) > 10 and sum(count for _, count in partition_sizes) == 401
    )


def test_header_edge_cases(spark, tmp_path):
    (tmp_path / "a.csv").write_text(",x,X,a.b\n1,2,3,4\n")
    assert read_any_table(spark, str(tmp_path / "a.csv")).first().asDict() == {
        "_0": 1,
        "x_1": 2,
        "X_2": 3,
        "a.b": 4,
    }
    (tmp_path / "b.csv").write_text("x,y\r1,2\r", newline="")
    with pytest.raises(TillbookError, match="header"):
        read_any_table(spark, str(tmp_path / "b.csv"))


def test_column_types_are_inferred_from_all_rows(spark, tmp_path):
    columns = {
        "bigint": ["1", "-2"],
        "decimal(38,0)": ["1", "9" * 20],
        "double": ["1", "2.5e3"],
        "boolean": ["True", ""],
        "date": ["2011-02-28", ""],
        "timestamp_ntz": ["2011-02-28", "2011-03-27 01:30:00"],
        "string": ["2011-02-28", "2011-02-30"],
    }
    with (tmp_path / "table.csv").open("w", newline="") as file:
        csv.writer(file).writerows([columns, *zip(*columns.values(), strict=True)])
    assert read_any_table(spark, str(tmp_path)).dtypes == [
        (data_type, data_type) for data_type in columns
    ]


@pytest.mark.parametrize("table_format", ["parquet", "csv"])
@pytest.mark.parametrize(
    "lossy",
    [
        {"customer_id": 17850.5},
        {"quantity": 2.7},
        {"unit_price": 4e-5},
        {"line_total": 5.014},
    ],
)
def test_rejects_lossy_casts_in_every_format(spark, tmp_path, table_format, lossy):
    def round_trip(name, values):
        df = create_lines_df(spark, {}).withColumns(
            {column: F.lit(value) for column, value in values.items()}
        )
        df.write.save(str(tmp_path / name), table_format, header=True)
        return read_any_table(
            spark, str(tmp_path / name), schema=schemas.STAGE_LINES
        ).collect()

    lossless = {
        "customer_id": 1.0,
        "quantity": 2.0,
        "unit_price": 2.5,
        "line_total": 5.0,
    }
    assert_same_rows(round_trip("exact", lossless), create_lines_df(spark, {}))
    with pytest.raises(Exception, match=f"{next(iter(lossy))} cannot hold the value"):
        round_trip("lossy", lossy)


def test_rejects_feed_with_missing_required_column(spark, tmp_path):
    create_lines_df(spark, {}).drop("country").write.parquet(str(tmp_path / "feed"))
    with pytest.raises(TillbookError, match="no column for country"):
        read_feed(spark, str(tmp_path / "feed"))


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    contents = {
        "large.csv": [
            f"line {number}" if number % 50 else "" for number in range(2, 900)
        ],
        "small.csv": ["only"],
    }
    for name, records in contents.items():
        write_feed(tmp_path / name, records)
    with configured(spark, SMALL_SPLITS):
        records = read_csv_records(spark, str(tmp_path)).collect()
    assert len({record.record_id for record in records}) == len(records)
    expected = [
        (name, *line)
        for name, texts in contents.items()
        for line in enumerate([HEADER, *texts], start=1)
    ]
    assert_same_rows(
        [
            (Path(record.file_name).name, record.line_no, record.record_text)
            for record in records
        ],
        expected,
    )


def test_quarantines_only_malformed_records_with_line_numbers(spark, tmp_path):
    unclosed_quote = '500001,10001,"MUG,2,2011-01-31 23:59:00,2.50,1,France'
    custom_nulls = "500001,10001,NA,-,-,-,-,France"
    records_df = read_csv_records(
        spark,
        write_feed(tmp_path / "feed.csv", [unclosed_quote, custom_nulls, FEED[-1]]),
    )
    outputs = ingest_records(records_df, str(tmp_path / "out"), null_tokens=["-"])
    assert_same_rows(
        outputs.read(RAW).select("line_no", "description", "quantity"),
        [(3, "NA", None)],
    )
    quarantined_df = outputs.read(QUARANTINE).select("line_no", "status", "record_text")
    assert_same_rows(
        quarantined_df, [(2, "bad_layout", unclosed_quote), (4, "bad_value", FEED[-1])]
    )


def test_profiles_csv_with_unknown_schema(spark, tmp_path):
    (tmp_path / "odd.csv").write_text(
        "unit.price,seen at\n1.5,2011-07-01T12:00:00+02:00\n,\n", encoding="utf-8"
    )
    utc_ts = datetime(2011, 7, 1, 10)
    expected = [
        ("unit.price", 2, 1, 1, 1.5, 1.5, 1.5, None, None),
        ("seen at", 2, 1, 1, None, None, None, utc_ts, utc_ts),
    ]
    assert_same_rows(
        build_table_profile(read_any_table(spark, str(tmp_path / "odd.csv"))), expected
    )


def test_save_report_writes_single_file_and_preserves_it_on_failure(spark, tmp_path):
    path = tmp_path / "new" / "report.csv"
    save_report(spark.range(0), str(path))
    assert path.read_text() == "id\n"
    save_report(spark.range(0, 3, numPartitions=3), str(path), [F.desc("id")])
    with pytest.raises(Exception, match="on purpose"):
        save_report(
            spark.range(1).select(
                F.raise_error(F.lit("on purpose")).cast("long").alias("id")
            ),
            str(path),
        )
    assert path.read_text() == "id\n2\n1\n0\n"
    assert [entry.name for entry in path.parent.glob("[!.]*")] == ["report.csv"]


def test_numbered_sql_files_are_run_and_saved_in_order(spark, tmp_path):
    scripts = {
        "10_last.sql": "SELECT count(*) AS n FROM customers",
        "02_first.sql": "FROM customers ORDER BY 1 DESC;\n",
    }
    for name, text in (scripts | {"schema.sql": "not a report"}).items():
        (tmp_path / name).write_text(text)
    customers_df = create_df(
        spark, schemas.CUSTOMERS, [(customer_id,) for customer_id in range(20)]
    )
    reports = run_sql_reports(
        spark,
        {"customers": customers_df},
        read_sql_folder(spark, str(tmp_path)),
        str(tmp_path / "out"),
    )
    assert list(reports) == ["02_first", "10_last"]
    assert [
        int(row["customer_id"]) for row in read_csv_rows(tmp_path / "out" / "02_first")
    ] == list(range(19, -1, -1))


def test_sqlite_dialect_report_matches_sqlite_results(spark, tmp_path):
    report_sql = """
        WITH dated AS (SELECT strftime('%Y-%m', invoice_date) AS month, invoice_date FROM invoices)
        SELECT strftime('%d.%m.%Y at %H:%M:%S', invoice_date) AS label, MAX(month) AS latest,
               ROUND(100.0 * COUNT(*) / (SELECT COUNT(*) FROM invoices), 2) AS share
        FROM dated GROUP BY label ORDER BY label;
    """
    timestamps = [
        ("2011-03-27 01:30:05",),
        ("2011-03-27 01:30:05",),
        ("2010-12-01 00:00:00",),
        (None,),
    ]
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.execute("CREATE TABLE invoices (invoice_date TEXT)")
        connection.executemany("INSERT INTO invoices VALUES (?)", timestamps)
        expected = connection.execute(report_sql).fetchall()
    tables = {"invoices": create_df(spark, "invoice_date timestamp_ntz", timestamps)}
    assert_same_rows(
        run_sql_reports(spark, tables, {"01": report_sql}, str(tmp_path))["01"],
        expected,
    )


def test_single_column_csv_preserves_empty_rows(spark, tmp_path):
    df = create_df(spark, "country string", [("France",), (None,), ("",)])
    write_csv(df, str(tmp_path))
    assert [record["country"] for record in read_csv_rows(tmp_path)] == [
        "France",
        "",
        "",
    ]
    assert_same_rows(
        read_csv(spark, str(tmp_path), df.schema), [("France",), (None,), (None,)]
    )


def test_example_sql_reports(spark, tmp_path):
    postage = {"stock_code": "POST", "is_product": 0}
    refund = {"quantity": -2, "line_total": "-5.00"}
    tables = {
        "customers": [{}, {"customer_id": 2}],
        "products": [{}, postage],
        "invoices": [{}],
    }
    tables |= {
        "invoice_items": [{}, postage, postage],
        "cancellation_items": [refund, refund, refund | postage],
    }
    actual = run_user_sql_reports(spark, write_tables(tmp_path, **tables)).collect()
    assert [(row.report, *json.loads(row.record).values()) for row in actual] == [
        ("01_fees_by_month", "2011-02", 2, 10.0),
        ("02_cancelled_goods", "10001", "RED MUG", 4, 10.0),
        ("03_customers_by_order_count", 0, 1),
        ("03_customers_by_order_count", 1, 1),
    ]


def test_intermediate_tables_persist_in_shared_folder_until_scope_exit(spark):
    with scratch_scope(spark):
        part_file = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert part_file.exists() and part_file.is_relative_to(
            get_shared_folder(spark).removeprefix("file:")
        )
    assert not part_file.exists()


def test_shared_folder_must_be_configured_on_cluster():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(TillbookError, match="spark.checkpoint.dir"):
        get_shared_folder(fake_spark)
