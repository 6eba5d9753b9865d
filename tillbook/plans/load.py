"""Load stage: replace the five live tables from the stage files once every quality gate passes."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.errors import ControlTotalMismatch
from tillbook.operators import integrity, invoices, modeling
from tillbook.operators.rules import Rule
from tillbook.plans.update import merge_stage_files
from tillbook.plans.validate import validate
from tillbook.plans.verdicts import Verdict
from tillbook.primitives.grouping import lookup_join, union_all
from tillbook.primitives.scratch import materialize
from tillbook.session import run_concurrently
from tillbook.settings import DEFAULTS, Settings
from tillbook.sources.csv_files import save_report
from tillbook.sources.warehouse import Version, Warehouse

StepListener = Callable[[str], None]


@dataclass(frozen=True)
class LoadResult:
    """Verdicts of one load attempt. `quality` is None without rules; `totals` is None if a gate failed."""

    quality: Verdict | None
    invoices: Verdict
    amounts: Verdict
    totals: Verdict | None = None

    @property
    def gates(self) -> list[Verdict]:
        return [gate for gate in (self.quality, self.invoices, self.amounts) if gate]

    @property
    def published(self) -> bool:
        return all(gate.passed for gate in self.gates)


def load(
    sales: DataFrame,
    cancellations: DataFrame,
    warehouse: Warehouse,
    reports: str,
    *,
    rules: Sequence[Rule] = (),
    merge: bool = False,
    settings: Settings = DEFAULTS,
    on_step: StepListener = lambda step: None,
) -> LoadResult:
    """Run the quality gates, build the five tables in a draft version, then verify and publish them.

    Pass `rules` unless the sales are already validated. With `merge`, the stage files are merged into
    any existing live tables instead of replacing them. If a gate fails, no table is written.
    If the tables do not match their sources, `ControlTotalMismatch` is raised and nothing is published.
    """
    spark = warehouse.spark
    quality_verdict, summaries, amounts_verdict = run_concurrently(
        spark,
        [
            lambda: validate(sales, rules, reports) if rules else None,
            lambda: materialize(invoices.summarize_invoices(sales)),
            lambda: check_amounts(union_all([sales, cancellations]), reports),
        ],
    )
    result = LoadResult(
        quality_verdict, check_invoices(summaries, reports, settings), amounts_verdict
    )
    if not result.published:
        return result

    line_total_as_money = F.col("line_total").cast(schemas.MONEY)
    sales, cancellations = (
        lines.withColumn("line_total", line_total_as_money)
        for lines in (sales, cancellations)
    )
    with warehouse.update(keep_tables=merge) as draft:
        if previous := draft.snapshot():
            merge_stage_files(draft, sales, cancellations, settings)
            return replace(
                result,
                totals=verify_merge(draft, previous, sales, cancellations, reports),
            )

        def write_table(name: str, df: DataFrame) -> None:
            on_step(f"store {name}")
            draft.replace(name, df)

        tables = modeling.build_warehouse_tables(
            sales, cancellations, summaries, settings
        )
        run_concurrently(
            spark, [partial(write_table, name, df) for name, df in tables.items()]
        )
        return replace(
            result, totals=verify_load(dict(draft), sales, cancellations, reports)
        )


def verify_load(
    tables: integrity.Tables, sales: DataFrame, cancellations: DataFrame, reports: str
) -> Verdict:
    """Verify newly built tables and return the control totals verdict.

    Mismatched totals and orphan rows can only be caused by the load itself, so they raise. Sign
    violations come from the input and are only reported, as validation is responsible for blocking them.
    """
    totals_verdict, foreign_keys_verdict, *_ = run_concurrently(
        sales.sparkSession,
        [
            lambda: check_control_totals(
                integrity.compute_control_totals(tables, sales, cancellations), reports
            ),
            lambda: check_foreign_keys(tables, reports),
            lambda: check_constraints(tables, reports),
            lambda: save_product_type_counts(tables["products"], reports),
        ],
    )
    foreign_keys_verdict.enforce(ControlTotalMismatch)
    return totals_verdict.enforce(ControlTotalMismatch)


def verify_merge(
    merged: Version,
    previous: Version,
    sales: DataFrame,
    cancellations: DataFrame,
    reports: str,
) -> Verdict:
    """Raise unless the merge's control totals reconcile and the affected rows have valid foreign keys.

    Totals cover only the key ranges that changed or should have, so the cost scales with the size of the merge.
    """
    staged = dict.fromkeys(schemas.WAREHOUSE_TABLES, sales) | {
        "cancellation_items": cancellations
    }
    changes = run_concurrently(
        merged.spark,
        [
            partial(merged.change_from, previous, name, df)
            for name, df in staged.items()
        ],
    )
    old_tables, new_tables = (
        dict(zip(staged, side, strict=True)) for side in zip(*changes, strict=True)
    )
    invoice_keys = sales.select("invoice_no").distinct()
    affected_rows = {
        name: lookup_join(new_tables[name], invoice_keys, ["invoice_no"], "left_semi")
        for name in ("invoices", "invoice_items")
    }
    totals_verdict, foreign_keys_verdict = run_concurrently(
        merged.spark,
        [
            lambda: check_control_totals(
                integrity.compute_merge_control_totals(
                    new_tables, old_tables, sales, cancellations
                ),
                reports,
            ),
            lambda: check_foreign_keys(new_tables | affected_rows, reports),
        ],
    )
    foreign_keys_verdict.enforce(ControlTotalMismatch)
    return totals_verdict.enforce(ControlTotalMismatch)


def check_amounts(lines: DataFrame, reports: str) -> Verdict:
    """Check that no line total overflows the storage type. The verdict's findings are the overflowing lines."""
    overflow_df = integrity.find_amount_overflows(lines)
    count, sample_invoice = overflow_df.agg(F.count("*"), F.min("invoice_no")).first()
    failures = (
        [f"{count} line totals are too large to store, as on invoice {sample_invoice}"]
        if count
        else []
    )
    return Verdict("storable_amounts", overflow_df, failures).record(reports)


def check_invoices(
    summaries: DataFrame, reports: str, settings: Settings = DEFAULTS
) -> Verdict:
    """Check that the lines of each invoice have a consistent customer, country and timestamp."""
    report_df = save_report(
        invoices.count_conflicts(summaries, settings),
        f"{reports}/invoice_consistency.csv",
    )
    metrics = report_df.first().asDict()
    failures = (
        [f"{blocking_count} inconsistent invoices"]
        if (blocking_count := metrics["blocking_invoices"])
        else []
    )
    return Verdict("invoice_consistency", report_df, failures, metrics).record(reports)


def check_control_totals(totals: DataFrame, reports: str) -> Verdict:
    """Check that stored row counts and amounts match the expected control totals."""
    report_df = save_report(totals, f"{reports}/control_totals.csv", ["check_name"])
    failures = [
        f"{row.check_name} is {row.actual}, not {row.expected}"
        for row in report_df.collect()
        if not row.ok
    ]
    return Verdict("control_totals", report_df, failures).record(reports)


def check_foreign_keys(tables: integrity.Tables, reports: str) -> Verdict:
    """Check that no row references a missing invoice, product or customer."""
    return _check_violations(
        "foreign_keys", integrity.foreign_key_report(tables), reports
    )


def check_constraints(tables: integrity.Tables, reports: str) -> Verdict:
    """Check for null or duplicate keys, null product flags, and items with the wrong sign."""
    return _check_violations(
        "constraints", integrity.constraint_report(tables), reports
    )


def save_product_type_counts(products: DataFrame, reports: str) -> DataFrame:
    """Save the counts of product and non-product stock codes."""
    return save_report(
        modeling.product_split(products), f"{reports}/product_split.csv", ["is_product"]
    )


def _check_violations(
    check_name: str, violations_df: DataFrame, reports: str
) -> Verdict:
    report_df = save_report(
        violations_df, f"{reports}/{check_name}.csv", ["constraint_name"]
    )
    failures = [
        f"{row.constraint_name} on {row.violations} rows"
        for row in report_df.collect()
        if row.violations
    ]
    return Verdict(check_name, report_df, failures).record(reports)
