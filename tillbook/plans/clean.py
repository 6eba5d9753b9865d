"""Cleaning stage: split the raw feed into stage files and reconcile their row counts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillbook.errors import ControlTotalMismatch
from tillbook.operators import cleaning
from tillbook.plans.verdicts import Verdict
from tillbook.session import run_concurrently
from tillbook.settings import DEFAULTS, Settings
from tillbook.sources.csv_files import save_report, write_csv
from tillbook.sources.outputs import OUTPUT_COLUMN, PartitionedOutputs


class StageFiles:
    """Staged clean, cancellation and rejected lines of one feed. `copies` holds each line's raw row count."""

    def __init__(self, spark: SparkSession, path: str):
        copies_field = StructField("copies", LongType())
        output_schemas = {
            name: StructType([*schema, copies_field])
            for name, schema in cleaning.STAGE_SCHEMAS.items()
        }
        self._outputs = PartitionedOutputs(spark, path, output_schemas)

    def overwrite(self, cleaned_df: DataFrame) -> None:
        self._outputs.overwrite(cleaned_df, F.col("disposition"))

    def cleaned(self) -> DataFrame:
        """Return all staged lines with their `disposition`."""
        return self._outputs.read_all().withColumnRenamed(OUTPUT_COLUMN, "disposition")

    def read(self, disposition: str) -> DataFrame:
        return cleaning.filter_by_disposition(self.cleaned(), disposition)

    def export_csv(self, folder: str) -> None:
        """Export the three stage files as CSV, with one subfolder per disposition."""
        exports = [
            partial(write_csv, self.read(name), f"{folder}/{name}")
            for name in cleaning.STAGE_SCHEMAS
        ]
        run_concurrently(self._outputs.spark, exports)


def reconcile(raw_df: DataFrame, cleaned_df: DataFrame, reports: str) -> Verdict:
    """Save the reconciliation report. Raises `ControlTotalMismatch` if any total differs from the raw feed.

    The report and the verdict also count rejected rows by reason, and the negative quantities
    and non-positive prices remaining in clean sales.
    """
    sort_keys = [F.col("bucket") != "raw", F.desc("row_count"), "bucket"]
    report_df = save_report(
        cleaning.reconciliation(raw_df, cleaned_df),
        f"{reports}/reconciliation.csv",
        sort_keys,
    )
    raw_row, *output_rows = rows = report_df.collect()
    totals = {
        metric: sum(row[metric] for row in output_rows)
        for metric in report_df.columns[1:]
    }
    failures = [
        f"{name} is {total} for {raw_row[name]} raw"
        for name, total in totals.items()
        if total != raw_row[name]
    ]
    (clean_row,) = [row for row in rows if row.bucket == cleaning.CLEAN]
    metrics = {row.bucket: row.row_count for row in rows}
    metrics |= {
        f"clean_{name}": clean_row[name]
        for name in ("negative_quantity_rows", "non_positive_price_rows")
    }
    return (
        Verdict("reconciliation", report_df, failures, metrics)
        .record(reports)
        .enforce(ControlTotalMismatch)
    )


def clean_feed(
    raw_df: DataFrame,
    stage_files: StageFiles,
    reports: str,
    settings: Settings = DEFAULTS,
) -> Verdict:
    """Overwrite the stage files, then read them back and reconcile them against the raw feed."""
    stage_files.overwrite(cleaning.clean_lines(raw_df, settings))
    return reconcile(raw_df, stage_files.cleaned(), reports)


def repair_rejected(
    cleaned_df: DataFrame, path: str, settings: Settings = DEFAULTS
) -> PartitionedOutputs:
    """Fill in missing descriptions and write ``recovered`` and still ``rejected`` lines to separate outputs."""
    repaired_df = cleaning.repair_descriptions(cleaned_df, settings)
    outputs = PartitionedOutputs(
        cleaned_df.sparkSession,
        path,
        dict.fromkeys([cleaning.RECOVERED, cleaning.REJECTED], repaired_df.schema),
    )
    is_recovered = F.col("outcome") == cleaning.RECOVERED
    outputs.overwrite(
        repaired_df,
        F.when(is_recovered, cleaning.RECOVERED).otherwise(cleaning.REJECTED),
    )
    return outputs
