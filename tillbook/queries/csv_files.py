"""CSV ingestion and export queries."""

from pyspark.sql import DataFrame, SparkSession

from tillbook import schemas
from tillbook.operators import records
from tillbook.plans.ingest import QUARANTINE, RAW, ingest_records
from tillbook.primitives.grouping import union_all
from tillbook.primitives.scratch import new_work_folder
from tillbook.queries.results import cast_decimals_to_double
from tillbook.sources.csv_files import read_csv, write_csv
from tillbook.sources.tables import read_table


def ingest_csv_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV records into a typed raw table and a quarantine table; return both with each record's status."""
    outputs = ingest_records(
        read_table(spark, data_dir, "csv_records"), new_work_folder(spark, "ingest")
    )
    combined_df = union_all([outputs.read(RAW), outputs.read(QUARANTINE)])
    return cast_decimals_to_double(
        combined_df.select("record_id", "status", *schemas.LINE_COLUMNS)
    )


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each column in each source file."""
    return records.infer_types(read_table(spark, data_dir, "csv_records"))


def export_stage_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the `suspect_lines` staging table to CSV and read it back."""
    export_dir = new_work_folder(spark, "export")
    write_csv(read_table(spark, data_dir, "suspect_lines"), export_dir)
    return cast_decimals_to_double(read_csv(spark, export_dir, schemas.STAGE_LINES))
