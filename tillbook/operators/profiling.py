"""Exact data profiling of tables before any trimming or filtering."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from tillbook.functions.aggregates import total, sum_if
from tillbook.functions.dates import parse_moment, to_utc_ntz
from tillbook.functions.money import percent
from tillbook.functions.rows import named, explode_rows
from tillbook.operators.cleaning import is_cancellation
from tillbook.primitives.grouping import count_copies, union_all
from tillbook.settings import DEFAULTS, Settings

NUMERIC_COLUMNS = ("quantity", "unit_price")
IDENTIFIER_COLUMNS = ("customer_id", "stock_code", "country")


def _null_metrics(name: str) -> dict[str, Column]:
    null_count = F.count("*") - F.count(named(name))
    return {"null_count": null_count, "null_percent": percent(null_count, F.count("*"))}


def _numeric_metrics(name: str) -> dict[str, Column]:
    value = named(name).cast("double")
    return {"min": F.min(value), "max": F.max(value), "mean": F.avg(value)}


def shape(df: DataFrame) -> DataFrame:
    """Return each column's data type along with the table's row and column counts."""
    dimensions = {"row_count": F.count("*"), "column_count": len(df.columns)}
    return df.select(
        explode_rows(
            {"column_name": name, "data_type": dtype, **dimensions}
            for name, dtype in df.dtypes
        )
    )


def count_nulls(df: DataFrame) -> DataFrame:
    """Count nulls per column. Blank strings do not count as null."""
    return df.select(
        explode_rows(
            {"column_name": name, **_null_metrics(name)} for name in df.columns
        )
    )


def count_duplicates(df: DataFrame) -> DataFrame:
    """Count duplicate rows, where n identical rows count as n - 1 duplicates."""
    duplicate_count = total(F.col("copies") - 1)
    return count_copies(df).agg(
        duplicate_count.alias("duplicate_rows"),
        percent(duplicate_count, F.sum("copies")).alias("duplicate_percent"),
    )


def compute_numeric_stats(
    df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Compute the min, max and mean of each column, ignoring nulls."""
    return df.select(
        explode_rows(
            {"column_name": name}
            | {
                f"{metric}_value": value
                for metric, value in _numeric_metrics(name).items()
            }
            for name in columns
        )
    )


def feed_anomaly_conditions(settings: Settings = DEFAULTS) -> dict[str, Column]:
    """Return named predicates matching raw lines that are not regular sales."""
    return {
        "negative_quantity_rows": F.col("quantity") < 0,
        "non_positive_price_rows": F.col("unit_price") <= 0,
        "cancellation_rows": is_cancellation(settings),
    }


def count_by_condition(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Return a single row with the number of rows matching each named condition."""
    return df.agg(
        *[F.count_if(condition).alias(name) for name, condition in conditions.items()]
    )


def compute_date_range(
    df: DataFrame, column: str = "invoice_date", settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the earliest and latest timestamps. String columns are parsed first, ignoring unparseable values."""
    timestamp = named(column)
    if isinstance(df.schema[column].dataType, StringType):
        timestamp = parse_moment(timestamp, settings.date_layouts)
    return df.agg(F.min(timestamp).alias("start_ts"), F.max(timestamp).alias("end_ts"))


def count_distinct_values(
    df: DataFrame, columns: Sequence[str] = IDENTIFIER_COLUMNS
) -> DataFrame:
    """Return the exact count of distinct non-null values in each column."""
    return df.select(
        explode_rows(
            {"column_name": name, "distinct_count": F.count_distinct(named(name))}
            for name in columns
        )
    )


def build_feed_profile(raw_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Profile a raw feed, returning one row per `metric` and `column_name` (``*`` for table-level metrics).

    Numbers go in `value` and timestamps in `moment`. Metrics that need no shuffle are computed in a single pass.
    """

    def build_metric_rows(
        column: Column | str, metrics: Mapping[str, Column]
    ) -> list[dict]:
        return [
            {
                "metric": metric,
                "column_name": column,
                "value": value.cast("double"),
                "moment": None,
            }
            for metric, value in metrics.items()
        ]

    table_metrics = {
        "row_count": F.count("*"),
        "column_count": F.lit(len(raw_df.columns)),
    }
    table_metrics |= {
        metric: F.count_if(condition)
        for metric, condition in feed_anomaly_conditions(settings).items()
    }
    metric_rows = build_metric_rows("*", table_metrics)
    for name in raw_df.columns:
        metric_rows += build_metric_rows(name, _null_metrics(name))
    for name in NUMERIC_COLUMNS:
        metric_rows += build_metric_rows(name, _numeric_metrics(name))
    for metric, agg_func in (("earliest", F.min), ("latest", F.max)):
        metric_rows.append(
            {
                "metric": metric,
                "column_name": "invoice_date",
                "value": None,
                "moment": agg_func("_when"),
            }
        )

    parsed_df = raw_df.withColumn(
        "_when", parse_moment(F.col("invoice_date"), settings.date_layouts)
    )
    duplicate_stats = count_duplicates(raw_df)
    return union_all(
        [
            parsed_df.select(explode_rows(metric_rows)),
            duplicate_stats.select(
                explode_rows(
                    build_metric_rows(
                        "*",
                        {metric: F.col(metric) for metric in duplicate_stats.columns},
                    )
                )
            ),
            count_distinct_values(raw_df).select(
                explode_rows(
                    build_metric_rows(
                        F.col("column_name"),
                        {"distinct_count": F.col("distinct_count")},
                    )
                )
            ),
        ]
    )


def build_table_profile(df: DataFrame) -> DataFrame:
    """Profile every column of any table, computing the counts and ranges that apply to its data type.

    Each column is aggregated to value counts in a single-column scan. This reads columnar files only once
    overall and avoids the row expansion caused by multiple distinct counts in one aggregation.
    """
    return union_all([_build_column_profile(df, field) for field in df.schema])


def _build_column_profile(df: DataFrame, field: StructField) -> DataFrame:
    value, frequency = F.col("value"), F.col("copies")
    source_col = named(field.name)
    numeric_value = F.lit(None).cast("double")
    timestamp = F.lit(None).cast("timestamp_ntz")
    match field.dataType:
        case NumericType():
            numeric_value = F.when(
                F.abs(value.cast("double")) < float("inf"), value.cast("double")
            )
        case TimestampNTZType():
            timestamp = value
        case TimestampType():
            timestamp = to_utc_ntz(value)
        case VariantType():
            source_col = F.to_json(source_col)
    return count_copies(df.select(source_col.alias("value"))).agg(
        F.lit(field.name).alias("column_name"),
        total(frequency).alias("row_count"),
        sum_if(value.isNull(), frequency).alias("null_count"),
        F.count(value).alias("distinct_count"),
        F.min(numeric_value).alias("min_value"),
        F.max(numeric_value).alias("max_value"),
        F.try_divide(
            F.sum(numeric_value * frequency),
            sum_if(numeric_value.isNotNull(), frequency),
        ).alias("mean_value"),
        F.min(timestamp).alias("earliest"),
        F.max(timestamp).alias("latest"),
    )
