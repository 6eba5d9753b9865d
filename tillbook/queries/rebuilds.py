"""Full pipeline rebuilds from the raw feed, including recovery from interrupted runs."""

from contextlib import suppress
from dataclasses import replace
from importlib.resources import as_file, files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.functions.aggregates import total
from tillbook.functions.rows import explode_rows
from tillbook.operators import cleaning, quality
from tillbook.plans.pipeline import Pipeline
from tillbook.plans.report import MONTHLY_NET_REPORT
from tillbook.primitives.grouping import union_all
from tillbook.primitives.scratch import new_work_folder
from tillbook.queries.results import (
    cast_decimals_to_double,
    add_label_columns,
    extract_report_rows,
)
from tillbook.sources.tables import table_path

REPORT_ROW_COLUMNS = (
    "feed string, report string, row_no int, label string, amount double"
)
MONTHLY_NET_COLUMNS = (
    "month string, gross_revenue double, cancellations double, net_revenue double"
)


class _SimulatedFailure(Exception):
    """Raised to interrupt a run deliberately when testing recovery."""


def _create_pipeline(spark: SparkSession, data_dir: str) -> Pipeline:
    return Pipeline(
        spark, table_path(data_dir, "raw_lines"), new_work_folder(spark, "rebuild")
    )


def _unpivot_measures(df: DataFrame, **measures: Column) -> DataFrame:
    return df.select(
        explode_rows(
            {"measure": name, "value": value.cast("double")}
            for name, value in measures.items()
        )
    )


def rebuild_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, validate, load and report; return the run's metrics, which are partial if a quality gate fails."""
    pipeline = _create_pipeline(spark, data_dir)
    run = pipeline.run()
    reconciliation_df = cleaning.summarize_reconciliation(
        run.reconciliation.findings
    ).drop("reconciled")
    status_counts_df = quality.count_by_status(run.quality.findings)
    metric_dfs = [
        _unpivot_measures(
            reconciliation_df,
            **{name: F.col(name) for name in reconciliation_df.columns},
            completed=F.lit(run.passed),
        ),
        _unpivot_measures(
            status_counts_df,
            rules_failed=F.col("errors"),
            rules_warned=F.col("warnings"),
        ),
    ]
    if run.passed:
        monthly_revenue_df = run.reports[MONTHLY_NET_REPORT].drop("month")
        metric_dfs += [
            *[
                _unpivot_measures(df, **{name: F.count("*")})
                for name, df in pipeline.warehouse.live().items()
            ],
            _unpivot_measures(
                monthly_revenue_df,
                **{name: total(name) for name in monthly_revenue_df.columns},
            ),
            _unpivot_measures(
                union_all([report_df.select() for report_df in run.reports.values()]),
                report_rows=F.count("*"),
            ),
        ]
    return union_all(metric_dfs)


def rebuild_with_user_reports(
    spark: SparkSession, data_dir: str, sql_folder: str | None = None
) -> DataFrame:
    """Rebuild from each of two feeds with a folder of SQL reports, and return the rows of all saved reports.

    The default folder adds revenue by hour and cancellations by stock code. A feed that fails a quality
    gate writes no reports and produces a single ``stopped`` row.
    """
    result_dfs = []
    with as_file(files(__package__) / "rebuild_reports") as examples_dir:
        for feed in ("raw_lines", "arriving_lines"):
            paths = table_path(data_dir, feed), new_work_folder(spark, "rebuild")
            run = Pipeline(
                spark, *paths, sql_folder=sql_folder or f"file:{examples_dir}"
            ).run()
            stopped_df = spark.range(1).selectExpr("'stopped' AS report", "0 AS row_no")
            result_dfs.append(
                add_label_columns(
                    extract_report_rows(run.reports) if run.passed else stopped_df,
                    feed=feed,
                )
            )
    return union_all(result_dfs).to(StructType.fromDDL(REPORT_ROW_COLUMNS))


def resume_interrupted_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject two failures into a rebuild, resume it, and return the saved monthly net revenue report.

    The first run fails after cleaning. The second fails with three of the five tables written.
    """
    pipeline = _create_pipeline(spark, data_dir)

    def run_with_failure_at(*failure_steps: str) -> None:
        def inject_failure(step: str) -> None:
            if step in failure_steps:
                raise _SimulatedFailure(step)

        with suppress(_SimulatedFailure):
            replace(pipeline, on_step=inject_failure).resume()

    run_with_failure_at("validate")
    run_with_failure_at("store invoice_items", "store cancellation_items")
    run = pipeline.resume()
    if run.passed:
        return cast_decimals_to_double(run.reports[MONTHLY_NET_REPORT])
    return spark.range(0).to(StructType.fromDDL(MONTHLY_NET_COLUMNS))
