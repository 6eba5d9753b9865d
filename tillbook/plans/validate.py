"""Validation stage: save a data quality report with a verdict, or quarantine the failing rows."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.errors import ControlTotalMismatch
from tillbook.operators import quality
from tillbook.operators.rules import ERROR, Rule
from tillbook.plans.verdicts import Verdict
from tillbook.session import run_concurrently
from tillbook.sources.csv_files import save_report
from tillbook.sources.outputs import PartitionedOutputs

PASSED, QUARANTINE = "passed", "quarantine"


def validate(df: DataFrame, rules: Sequence[Rule], reports: str) -> Verdict:
    """Save the quality report and its summary. The verdict fails if any error-severity rule fails."""
    quality_df = quality.quality_report(df, rules)
    report_df = save_report(
        quality_df, f"{reports}/quality_report.csv", quality.report_sort_keys(rules)
    )
    statuses = {row.rule_name: row.status for row in report_df.collect()}
    counts = Counter(statuses.values())
    summary = {"rules": len(statuses)} | {
        name: counts[status] for status, name in quality.STATUS_COUNTS.items()
    }
    failed_rules = [name for name, status in statuses.items() if status == quality.FAIL]
    return Verdict("validation", report_df, failed_rules, summary).record(reports)


def quarantine(df: DataFrame, rules: Sequence[Rule], path: str) -> PartitionedOutputs:
    """Write rows that fail error-severity rules to ``quarantine`` with the rule names, and the rest to ``passed``."""
    labelled_df = quality.label_failures(
        df, [rule for rule in rules if rule.severity == ERROR]
    )
    outputs = PartitionedOutputs(
        df.sparkSession, path, {PASSED: df.schema, QUARANTINE: labelled_df.schema}
    )
    outputs.overwrite(
        labelled_df, F.when(F.col("failed_rules") == "", PASSED).otherwise(QUARANTINE)
    )
    input_count, output_count = run_concurrently(
        df.sparkSession, [df.count, outputs.read_all().count]
    )
    if input_count != output_count:
        raise ControlTotalMismatch(
            f"{input_count} rows were read but {output_count} written to {path}"
        )
    return outputs
