"""I/O for named tables in a data directory and standalone Parquet or CSV tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook import schemas
from tillbook.primitives.files import FileSystemClient
from tillbook.primitives.scratch import materialize
from tillbook.settings import DEFAULTS, Settings
from tillbook.sources.csv_files import (
    conform_to_schema,
    read_csv_text,
    read_raw_csv,
    with_inferred_types,
)
from tillbook.sources.warehouse import Warehouse

FEED_FORMATS = ("parquet", "csv")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def open_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse(spark, f"{data_dir}/warehouse")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from the live warehouse version, falling back to ``<name>.parquet``.

    Each table is read with its declared schema, if it has one.
    """
    live_tables = open_warehouse(spark, data_dir).live()

    def read_parquet(name: str) -> DataFrame:
        schema = schemas.DECLARED_TABLES.get(name)
        return (spark.read.schema(schema) if schema else spark.read).parquet(
            table_path(data_dir, name)
        )

    return [
        live_tables[name] if name in live_tables else read_parquet(name)
        for name in names
    ]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_tables(spark, data_dir, name)[0]


def read_warehouse_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Return the requested warehouse tables keyed by name, defaulting to all five normalized tables."""
    names = names or tuple(schemas.WAREHOUSE_TABLES)
    return dict(zip(names, read_tables(spark, data_dir, *names), strict=True))


def _resolve_format(spark: SparkSession, path: str, file_format: str | None) -> str:
    if file_format not in (None, *FEED_FORMATS):
        raise ValueError(
            f"the format must be one of {', '.join(FEED_FORMATS)}, not {file_format!r}"
        )
    if file_format:
        return file_format
    is_csv = path.lower().endswith((".csv", ".csv.gz")) or FileSystemClient(
        spark
    ).any_match(f"{path}/*.{{csv,CSV,csv.gz}}")
    return "csv" if is_csv else "parquet"


def read_feed(
    spark: SparkSession,
    path: str,
    feed_format: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Read the raw feed with the `RAW_LINES` schema, inferring the format from file extensions if omitted.

    CSV input is materialized to a scratch table, so it is parsed only once across downstream actions.
    """
    if _resolve_format(spark, path, feed_format) == "parquet":
        return conform_to_schema(spark.read.parquet(path), schemas.RAW_LINES)
    return materialize(read_raw_csv(spark, path, settings.null_tokens))


def read_any_table(
    spark: SparkSession,
    path: str,
    table_format: str | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Read a Parquet or CSV table, casting to `schema` if given or inferring one otherwise. Lossy casts fail."""
    if _resolve_format(spark, path, table_format) == "parquet":
        parquet_df = spark.read.parquet(path)
        return conform_to_schema(parquet_df, schema) if schema else parquet_df
    csv_df = read_csv_text(spark, path)
    return (
        materialize(conform_to_schema(csv_df, schema))
        if schema
        else with_inferred_types(csv_df)
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write the DataFrame as a new Parquet table and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
