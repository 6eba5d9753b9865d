"""Queries for the full raw feed cleaning stage and its individual steps."""

from pyspark.sql import DataFrame, SparkSession

from tillbook import schemas
from tillbook.operators import cleaning
from tillbook.plans.clean import StageFiles, clean_feed, reconcile, repair_rejected
from tillbook.primitives.scratch import new_work_folder
from tillbook.queries.results import cast_decimals_to_double
from tillbook.sources.outputs import OUTPUT_COLUMN
from tillbook.sources.tables import read_feed, read_table, table_path


def _clean_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_lines(read_table(spark, data_dir, "raw_lines"))


def clean_raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and reconcile the three staging files; return their lines with disposition and raw occurrence count."""
    work_dir = new_work_folder(spark, "clean")
    stage = StageFiles(spark, f"{work_dir}/stage")
    clean_feed(
        read_feed(spark, table_path(data_dir, "raw_lines")),
        stage,
        f"{work_dir}/reports",
    )
    return cast_decimals_to_double(
        stage.cleaned().select(
            *schemas.STAGE_LINES.names, "disposition", "reject_reason", "copies"
        )
    )


def reconcile_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows and rows with invalid signs by cleaning outcome. Raise if the counts do not reconcile."""
    raw_df = read_table(spark, data_dir, "raw_lines")
    return reconcile(
        raw_df, cleaning.clean_lines(raw_df), new_work_folder(spark, "reconcile")
    ).findings


def repair_missing_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing descriptions on rejected lines, then write and return them with their new disposition."""
    outputs = repair_rejected(
        _clean_raw_lines(spark, data_dir), new_work_folder(spark, "repair")
    )
    return cast_decimals_to_double(outputs.read_all().drop(OUTPUT_COLUMN))


def clean_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw lines with strings trimmed and dates parsed."""
    return cast_decimals_to_double(
        cleaning.normalize(read_table(spark, data_dir, "raw_lines"))
    )


def clean_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the normalized lines and count the raw occurrences of each."""
    return cast_decimals_to_double(
        _clean_raw_lines(spark, data_dir).select(*schemas.LINE_COLUMNS, "copies")
    )


def clean_split_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's cancellation lines in the staging schema."""
    return cast_decimals_to_double(
        cleaning.filter_by_disposition(
            _clean_raw_lines(spark, data_dir), cleaning.CANCELLATION
        )
    )


def clean_reject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected lines, each with its first matching rejection reason."""
    return cast_decimals_to_double(
        cleaning.filter_by_disposition(
            _clean_raw_lines(spark, data_dir), cleaning.REJECTED
        )
    )


def clean_derive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean sales with their derived customer flag, line total and month."""
    return cast_decimals_to_double(
        cleaning.filter_by_disposition(
            _clean_raw_lines(spark, data_dir), cleaning.CLEAN
        )
    )


def clean_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row reconciling the raw count with duplicates, cancellations, rejections and clean sales."""
    raw_df = read_table(spark, data_dir, "raw_lines")
    return cleaning.summarize_reconciliation(
        cleaning.reconciliation(raw_df, cleaning.clean_lines(raw_df))
    )


def clean_reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected lines by reason, most frequent first."""
    return cleaning.count_rejections_by_reason(
        cleaning.filter_by_disposition(
            _clean_raw_lines(spark, data_dir), cleaning.REJECTED
        )
    )


def clean_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid signs remaining in clean sales and the rejection reasons for negative quantities."""
    return cleaning.audit_signs(_clean_raw_lines(spark, data_dir))
