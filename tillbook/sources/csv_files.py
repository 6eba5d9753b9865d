"""Read and write UTF-8 CSV files with a header row and RFC 4180 quoting."""

import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType, TimestampNTZType

from tillbook import schemas
from tillbook.errors import TillbookError
from tillbook.functions.csv_fields import (
    LENIENT_FIELD,
    cast_lossless_or_fail,
    extract_fields,
    null_if_token,
    split_record,
    unquote,
)
from tillbook.functions.rows import named
from tillbook.functions.text import full_match
from tillbook.primitives.files import FileSystemClient, parent_path
from tillbook.settings import DEFAULTS
from tillbook.sources.csv_records import read_csv_records

# By default, Spark escapes quotes with a backslash and trims values on write; both are lossy.
WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "mode": "FAILFAST",
    "enforceSchema": False,
    "columnPruning": False,
    "unescapedQuoteHandling": "RAISE_ERROR",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

# Candidate types for schema inference, narrowest first, with the regex their values must match.
DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME = r"[ T][0-9]{1,2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?"
INFERRED_TYPES = {
    "bigint": "[-+]?[0-9]+",
    "decimal(38,0)": "[-+]?[0-9]+",
    "double": r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?|NaN|-?Inf(?:inity)?",
    "boolean": "(?i:true|false)",
    "date": DATE,
    "timestamp_ntz": f"{DATE}(?:{TIME})?",
    "timestamp": f"{DATE}{TIME}(?:Z|[-+][0-9]{{2}}:?[0-9]{{2}})",
}


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the schema's columns by normalized name: ``InvoiceNo`` and ``Invoice No`` match `invoice_no`.

    Missing columns raise immediately. Lossy casts raise when the value is evaluated.
    """

    def normalize_name(name: str) -> str:
        return re.sub("[^a-z0-9]", "", name.lower())

    source_columns = {
        normalize_name(source.name): (named(source.name), source.dataType)
        for source in rows.schema
    }
    if missing := [
        name for name in schema.names if normalize_name(name) not in source_columns
    ]:
        raise TillbookError(
            f"the feed has no column for {', '.join(missing)}; it has {', '.join(rows.columns)}"
        )
    return rows.select(
        *[
            cast_lossless_or_fail(*source_columns[normalize_name(target.name)], target)
            for target in schema
        ]
    )


def read_raw_csv(
    spark: SparkSession, path: str, null_tokens: Sequence[str] = DEFAULTS.null_tokens
) -> DataFrame:
    """Read a raw CSV feed with the `RAW_LINES` schema. IDs may be formatted as ``700123.0``.

    A malformed record or a lossy numeric cast fails the read. To quarantine such records and
    continue, use `tillbook.plans.ingest`.
    """
    return conform_to_schema(read_csv_text(spark, path, null_tokens), schemas.RAW_LINES)


def read_csv_text(
    spark: SparkSession, path: str, null_tokens: Sequence[str] = ()
) -> DataFrame:
    """Read a CSV file, or a directory of files with identical headers, as string columns.

    Empty fields become null and blank lines are skipped. A field is quoted only if it starts with a quote,
    and records may span any number of lines. Files remain splittable across tasks regardless of quoting.
    Empty or duplicate column names are suffixed with their index.
    """
    records_df = read_csv_records(spark, path, multi_line=True)
    text = F.col("record_text")
    is_header = F.col("line_no") == 1
    is_well_formed = full_match(text, f"{LENIENT_FIELD}(?:,{LENIENT_FIELD})*+")
    header_fields = F.when(
        is_well_formed, F.transform(extract_fields(text, LENIENT_FIELD), unquote)
    )
    (header,) = (
        records_df.filter(is_header).agg(F.min_by(header_fields, "file_name")).first()
    )
    if header is None:
        raise TillbookError(
            f"{path} does not begin with a header that ends in LF or CRLF"
        )

    fields = split_record(text, len(header), LENIENT_FIELD)
    location = F.format_string("line %d of %s", "line_no", "file_name")
    header_error = F.raise_error(
        F.concat(location, F.lit(" is not the header of the other files"))
    )
    record_error = F.raise_error(
        F.concat(location, F.lit(f" is not a record of {len(header)} fields"))
    )
    is_data = (
        F.when(~is_header, text != "")
        .when(header_fields == F.lit(header), False)
        .otherwise(header_error)
    )
    fields_df = records_df.filter(is_data).select(
        F.coalesce(fields, record_error).alias("fields")
    )
    values_df = fields_df.select(
        *[unquote(F.get("fields", position)) for position in range(len(header))]
    )
    values_df = values_df.toDF(*map(str, range(len(header))))
    name_counts = Counter(name.lower() for name in header)
    columns = [
        name if name and name_counts[name.lower()] == 1 else f"{name}_{i}"
        for i, name in enumerate(header)
    ]
    return values_df.select(
        *[
            null_if_token(values_df[i], ["", *null_tokens]).alias(name)
            for i, name in enumerate(columns)
        ]
    )


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each string column to the first type in `INFERRED_TYPES` that fits all its non-null values, if any."""

    def type_if_castable(column: Column, data_type: str) -> Column:
        is_castable = F.when(
            full_match(column, INFERRED_TYPES[data_type]),
            column.try_cast(data_type).isNotNull(),
        ).otherwise(False)
        return F.when(F.every(F.when(column.isNotNull(), is_castable)), data_type)

    columns = [named(name) for name in df.columns]
    column_types = df.agg(
        *[
            F.coalesce(
                *[type_if_castable(column, data_type) for data_type in INFERRED_TYPES]
            )
            for column in columns
        ]
    ).first()
    return df.select(
        *[
            column.cast(data_type or "string")
            for column, data_type in zip(columns, column_types, strict=True)
        ]
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files produced by `write_csv`. Each file was written by one task and is read sequentially by one task.

    A header mismatch or a malformed record fails the read. Use `read_csv_text` for external files.
    """
    return spark.read.options(**READ_OPTIONS, multiLine=True).csv(path, schema=schema)


def write_csv(rows: DataFrame, folder: str) -> None:
    """Write one CSV file per partition. For sorted input, file name order matches row order.

    Overwrites a previous export in `folder`, but raises if the directory contains anything else.
    """
    FileSystemClient(rows.sparkSession).require_replaceable(folder, "part-*.csv")
    formatted_df = rows.select(
        *[_format_for_csv(field).alias(field.name) for field in rows.schema]
    )
    # Quote empty values in single-column output, or the record would be a blank line and be skipped on read.
    empty_value = '""' if len(rows.columns) == 1 else ""
    formatted_df.write.options(
        **WRITE_OPTIONS, nullValue=empty_value, emptyValue=empty_value
    ).csv(folder, mode="overwrite")


def _format_for_csv(field: StructField) -> Column:
    """Format a column for CSV, preserving fractional seconds and avoiding scientific notation for large doubles."""
    value = named(field.name)
    match field.dataType:
        case TimestampNTZType():
            return value.cast("string")
        case DoubleType():
            fixed_point = F.regexp_replace(
                value.try_cast("decimal(38,10)").cast("string"), r"\.?0+$", ""
            )
            return F.coalesce(
                F.when(F.abs(value) >= 1e7, fixed_point), value.cast("string")
            )
    return value


def save_report(
    report_df: DataFrame, path: str, order: Sequence[Column | str] | None = ()
) -> DataFrame:
    """Overwrite a single CSV file with the sorted report and read it back.

    Rows are sorted by all columns by default; `order=None` preserves the existing row order.
    A single task writes the file, so use this for aggregated results and `write_csv` for large datasets.
    Readers see the old file until the new one is complete.
    """
    spark = report_df.sparkSession
    fs = FileSystemClient(spark)
    ordered_df = report_df
    if order is None:
        ordered_df = report_df.withColumn("_place", F.monotonically_increasing_id())
        order = ["_place"]
    ordered_df = (
        ordered_df.repartition(1)
        .sortWithinPartitions(*(order or report_df.columns))
        .drop("_place")
    )
    with fs.temporary_folder(parent_path(path)) as temp_dir:
        write_csv(ordered_df, f"{temp_dir}/report")
        (part_file,) = fs.glob(f"{temp_dir}/report/part-*")
        fs.rename(part_file, path, replace=True)
    return read_csv(spark, path, report_df.schema)
