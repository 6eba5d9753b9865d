"""End-to-end pipeline from raw feed to saved reports, with stages that can be run individually or resumed."""

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillbook.errors import StageNotReady
from tillbook.operators.cleaning import CANCELLATION, CLEAN
from tillbook.operators.rules import sales_rules
from tillbook.plans.clean import StageFiles, clean_feed
from tillbook.plans.load import LoadResult, StepListener, load
from tillbook.plans.report import read_sql_folder, run_standard_reports
from tillbook.plans.validate import validate
from tillbook.plans.verdicts import Verdict
from tillbook.primitives.files import FileSystemClient
from tillbook.primitives.scratch import scratch_scope
from tillbook.settings import DEFAULTS, Settings
from tillbook.sources.tables import read_feed, open_warehouse
from tillbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGES = ("clean", "validate", "load", "report")


def log_step(step: str) -> None:
    log.info("starting: %s", step)


@dataclass
class Run:
    """Per-stage results of one pipeline run. A field is None if its stage was not executed."""

    reconciliation: Verdict | None = None
    quality: Verdict | None = None
    load: LoadResult | None = None
    reports: dict[str, DataFrame] | None = None

    @property
    def gates(self) -> list[Verdict]:
        return [
            gate
            for gate in (self.quality, *(self.load.gates if self.load else ()))
            if gate
        ]

    @property
    def passed(self) -> bool:
        return all(gate.passed for gate in self.gates)

    def enforce(self) -> "Run":
        """Raise `QualityGateError` if any quality gate failed."""
        for gate in self.gates:
            gate.enforce()
        return self


@dataclass(frozen=True)
class Pipeline:
    """Cleans, validates, loads and reports on `feed`, writing everything under `output`.

    Stages exchange data only through stored files, and ``progress.json`` records which have finished.
    A stage requires all upstream stages to have finished, so nothing is loaded after a failed gate.
    With `merge`, the feed is merged into the live tables instead of replacing them.
    The numbered SQL files in `sql_folder` run in the report stage, along with the standard reports.
    `on_step` is called at the start of each stage and table write, and can abort the run by raising.
    """

    spark: SparkSession
    feed: str
    output: str
    settings: Settings = DEFAULTS
    feed_format: str | None = None
    merge: bool = False
    on_step: StepListener = log_step
    sql_folder: str | None = None

    @property
    def stage_files(self) -> StageFiles:
        return StageFiles(self.spark, f"{self.output}/stage")

    @property
    def warehouse(self) -> Warehouse:
        return open_warehouse(self.spark, self.output)

    @property
    def reports(self) -> str:
        return f"{self.output}/reports"

    def run(self, stages: Sequence[str] = STAGES) -> Run:
        """Run the stages in order, stopping at the first failed quality gate.

        Rerunning a finished stage marks its downstream stages as unfinished.
        """
        result = Run()
        for stage in sorted(stages, key=STAGES.index):
            upstream_stages = list(STAGES[: STAGES.index(stage)])
            if missing := upstream_stages[len(self.finished_stages()) :]:
                raise StageNotReady(
                    f"cannot {stage} {self.feed} with these settings before: {', '.join(missing)}"
                )
            self.on_step(stage)
            self._record(upstream_stages)
            with scratch_scope(self.spark):
                self._execute(stage, result)
            if not result.passed:
                break
            self._record([*upstream_stages, stage])
        return result

    def resume(self) -> Run:
        """Run the stages that the previous run left unfinished.

        The feed, settings and `merge` must match that run. Resuming an interrupted merge as a full
        load would overwrite the live tables with a small incremental feed.
        """
        previous_run = self._progress()["run"]
        if mismatched_keys := [
            name
            for name, value in self._identity().items()
            if previous_run.get(name) != value
        ]:
            raise StageNotReady(
                f"cannot resume: the run in {self.output} had another {' and '.join(mismatched_keys)}"
            )
        return self.run(STAGES[len(self.finished_stages()) :])

    def finished_stages(self) -> list[str]:
        progress = self._progress()
        return progress["finished"] if progress["run"] == self._identity() else []

    def _progress(self) -> dict:
        fs = FileSystemClient(self.spark)
        path = f"{self.output}/progress.json"
        return (
            json.loads(fs.read_text(path))
            if fs.exists(path)
            else {"run": self._identity(), "finished": []}
        )

    def _record(self, finished_stages: list[str]) -> None:
        progress = json.dumps(
            {"run": self._identity(), "finished": finished_stages}, indent=1
        )
        FileSystemClient(self.spark).write_text(
            f"{self.output}/progress.json", progress, replace=True
        )

    def _identity(self) -> dict[str, str]:
        return {
            "feed": self.feed,
            "configuration": repr(self.settings),
            "mode": "merge" if self.merge else "replace",
        }

    def _execute(self, stage: str, result: Run) -> None:
        match stage:
            case "clean":
                raw_df = read_feed(
                    self.spark, self.feed, self.feed_format, self.settings
                )
                result.reconciliation = clean_feed(
                    raw_df, self.stage_files, self.reports, self.settings
                )
            case "validate":
                result.quality = validate(
                    self.stage_files.read(CLEAN),
                    sales_rules(self.settings),
                    self.reports,
                )
            case "load":
                staged_dfs = self.stage_files.read(CLEAN), self.stage_files.read(
                    CANCELLATION
                )
                result.load = load(
                    *staged_dfs,
                    self.warehouse,
                    self.reports,
                    merge=self.merge,
                    settings=self.settings,
                    on_step=self.on_step,
                )
            case "report":
                statements = (
                    read_sql_folder(self.spark, self.sql_folder)
                    if self.sql_folder
                    else {}
                )
                result.reports = run_standard_reports(
                    self.spark, dict(self.warehouse.live()), self.reports, statements
                )
