"""Parse delivered CSV text, one record per row, into the raw schema and infer its column types.

Records are validated independently, so a malformed record affects no others and large files split across tasks.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.functions.aggregates import total
from tillbook.functions.csv_fields import (
    INTEGER,
    PLAIN_NUMBER,
    try_cast_lossless,
    null_if_token,
    split_record,
    unquote,
)
from tillbook.functions.money import line_amount
from tillbook.functions.rows import explode_rows
from tillbook.functions.text import full_match
from tillbook.settings import DEFAULTS

OK = "ok"
BAD_LAYOUT = "bad_layout"
BAD_VALUE = "bad_value"
HEADER = "header"

# Ordered from narrowest to widest: each type accepts all values of the preceding types.
INFERRED_TYPES = ["empty", "integer", "decimal", "text"]


def _with_raw_fields(records: DataFrame, null_tokens: Sequence[str]) -> DataFrame:
    """Split each record into one string column per field and add a `well_formed` flag."""
    fields = F.col("_fields")
    columns = schemas.LINE_COLUMNS
    return (
        records.withColumn("_fields", split_record(F.col("record_text"), len(columns)))
        .withColumn("well_formed", fields.isNotNull())
        .withColumns(
            {
                name: unquote(F.get(fields, position))
                for position, name in enumerate(columns)
            }
        )
        .withColumns(
            {name: null_if_token(F.col(name), null_tokens) for name in columns}
        )
    )


def parse_records(
    records: DataFrame, null_tokens: Sequence[str] = DEFAULTS.null_tokens
) -> DataFrame:
    """Add each record's `status` and its typed fields, which are null unless the status is ``ok``."""
    columns = schemas.LINE_COLUMNS
    typed_columns = {
        f"_{field.name}": try_cast_lossless(F.col(field.name), field.dataType)
        for field in schemas.RAW_LINES
    }
    has_cast_failure = reduce(
        or_, [F.col(name).isNotNull() & F.col(f"_{name}").isNull() for name in columns]
    )
    status = (
        F.when(F.col("line_no") == 1, HEADER)
        .when(~F.col("well_formed"), BAD_LAYOUT)
        .when(has_cast_failure, BAD_VALUE)
        .otherwise(OK)
    )
    validated_df = (
        _with_raw_fields(records, null_tokens)
        .withColumns(typed_columns)
        .withColumn("status", status)
    )
    values = [
        F.when(F.col("status") == OK, F.col(f"_{name}")).alias(name) for name in columns
    ]
    return validated_df.select(*records.columns, "status", *values)


def summarize_files(parsed_df: DataFrame) -> DataFrame:
    """Return each file's record counts by status and a control total of the parsed amounts."""
    status = F.col("status")
    return parsed_df.groupBy("file_name").agg(
        F.count_if(status != HEADER).alias("records"),
        *[
            F.count_if(status == name).alias(f"{name}_records")
            for name in (OK, BAD_LAYOUT, BAD_VALUE)
        ],
        total(line_amount()).alias("amount"),
    )


def infer_types(
    records: DataFrame, null_tokens: Sequence[str] = DEFAULTS.null_tokens
) -> DataFrame:
    """Infer the narrowest type per file and column that fits every value in the well-formed records."""

    def infer_type_index(name: str) -> Column:
        type_index = (
            F.when(F.col(name).isNull(), 0)
            .when(full_match(name, INTEGER), 1)
            .when(full_match(name, PLAIN_NUMBER), 2)
        )
        return type_index.otherwise(3)

    row_count = F.count_if("well_formed")
    column_stats = explode_rows(
        {
            "column_name": name,
            "inferred_type": F.get(
                F.lit(INFERRED_TYPES), F.max(infer_type_index(name))
            ),
            "row_count": row_count,
            "null_count": row_count - F.count(name),
        }
        for name in schemas.LINE_COLUMNS
    )
    fields_df = _with_raw_fields(records.filter(F.col("line_no") != 1), null_tokens)
    return (
        fields_df.groupBy("file_name").agg(column_stats).filter(F.col("row_count") > 0)
    )
