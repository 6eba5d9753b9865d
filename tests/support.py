"""Helpers for building small test inputs and comparing results."""

import csv
import math
from contextlib import suppress
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import DecimalType, StructType, TimestampNTZType
from pyspark.sql.pandas.types import to_arrow_schema

from tillbook import schemas

VALID_LINE = {
    "invoice_no": "500001",
    "stock_code": "10001",
    "description": "RED MUG",
    "quantity": 2,
    "invoice_date": "2011-02-10 10:00:00",
    "unit_price": "2.50",
    "customer_id": 1,
    "country": "France",
    "has_customer": True,
    "line_total": "5.00",
    "invoice_month": "2011-02",
    "is_product": 1,
    "batch_id": 1,
    "received_at": "2011-02-10 12:00:00",
}


def create_arrow_table(schema, rows):
    """Create an Arrow table from tuples or dicts. Decimals and timestamps may be passed as strings."""

    def coerce_value(value, data_type):
        if value is not None and isinstance(data_type, DecimalType):
            return Decimal(str(value))
        if isinstance(value, str) and isinstance(data_type, TimestampNTZType):
            return datetime.fromisoformat(value)
        return value

    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    columns = {
        field.name: [coerce_value(row[field.name], field.dataType) for row in records]
        for field in schema
    }
    return pa.table(columns, schema=to_arrow_schema(schema))


def create_df(spark, schema, rows):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def create_lines_df(spark, *overrides, schema=schemas.STAGE_LINES):
    """Create a DataFrame with one row per dict of overrides applied to `VALID_LINE`."""
    return create_df(spark, schema, [VALID_LINE | override for override in overrides])


def write_tables(output_dir, **tables):
    """Write each named table, given as dicts of `VALID_LINE` overrides, to Parquet and return the directory."""
    for name, overrides in tables.items():
        table = create_arrow_table(
            schemas.DECLARED_TABLES[name],
            [VALID_LINE | override for override in overrides],
        )
        pq.write_table(table, f"{output_dir}/{name}.parquet")
    return str(output_dir)


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_tuples(rows):
    return [
        tuple(row) for row in (rows.collect() if hasattr(rows, "collect") else rows)
    ]


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that both inputs contain the same rows, counting duplicates and ignoring order."""

    def sort_key(row):
        return [
            (
                value is None,
                float(f"{value:.7g}") if isinstance(value, float) else value,
            )
            for value in row
        ]

    def values_match(left, right):
        use_tolerance = isinstance(left, float) and right is not None
        return left == right or (
            use_tolerance
            and math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-12)
        )

    actual, expected = sorted(collect_tuples(actual), key=sort_key), sorted(
        collect_tuples(expected), key=sort_key
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(actual, expected, strict=True)
        if not all(map(values_match, actual_row, expected_row))
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, first {mismatches[0]}"


def read_csv_rows(path):
    """Read a CSV file, or a directory's part files in name order, with the standard library parser."""
    path = Path(path)
    records = []
    for part_path in sorted(path.glob("part-*")) if path.is_dir() else [path]:
        with part_path.open(encoding="utf-8", newline="") as csv_file:
            records += csv.DictReader(csv_file, strict=True)
    return records


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def get_executed_plan(df):
    """Run the query and return its final physical plan, including subqueries."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def measure_shuffle_bytes(spark, action):
    """Run the action and return its result and the total size in bytes of the new shuffle files left on disk."""

    def get_shuffle_file_sizes():
        file_sizes = {}
        for local_dir in (
            spark._jvm.org.apache.spark.SparkEnv.get()
            .blockManager()
            .diskBlockManager()
            .localDirs()
        ):
            for path in Path(local_dir.getPath()).glob("*/shuffle_*.data"):
                with suppress(FileNotFoundError):
                    file_sizes[path] = path.stat().st_size
        return file_sizes

    existing_files = get_shuffle_file_sizes()
    result = action()
    return result, sum(
        size
        for path, size in get_shuffle_file_sizes().items()
        if path not in existing_files
    )
