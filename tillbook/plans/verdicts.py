"""Check results. Each is saved before it is enforced, so failures can be investigated afterwards."""

import json
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tillbook.errors import QualityGateError, TillbookError
from tillbook.primitives.files import FileSystemClient

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Verdict:
    """Result of a check: its report rows (`findings`), failure messages (`failures`) and key metrics (`figures`)."""

    subject: str
    findings: DataFrame
    failures: list[str]
    figures: dict = field(default_factory=dict)

    def __str__(self) -> str:
        outcome = "passed" if self.passed else "failed: " + ", ".join(self.failures)
        metrics = ", ".join(f"{name} {value}" for name, value in self.figures.items())
        return f"{self.subject} {outcome}" + (f" ({metrics})" if metrics else "")

    @property
    def passed(self) -> bool:
        return not self.failures

    def record(self, reports: str) -> "Verdict":
        """Log the verdict and save it as ``verdicts/<subject>.json`` for schedulers and manual review."""
        log.log(logging.INFO if self.passed else logging.WARNING, "%s", self)
        payload = json.dumps(
            {"passed": self.passed, "failures": self.failures, "figures": self.figures},
            indent=1,
        )
        FileSystemClient(self.findings.sparkSession).write_text(
            f"{reports}/verdicts/{self.subject}.json", payload, replace=True
        )
        return self

    def enforce(self, error_type: type[TillbookError] = QualityGateError) -> "Verdict":
        """Raise `error_type` if the check failed."""
        if not self.passed:
            raise error_type(str(self))
        return self
