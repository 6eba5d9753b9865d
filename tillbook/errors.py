"""Exceptions raised by Tillbook jobs."""


class TillbookError(Exception):
    """Base class for all errors explicitly raised by this library."""


class QualityGateError(TillbookError):
    """The input failed a data quality check. Nothing downstream was changed."""


class ControlTotalMismatch(TillbookError):
    """A job's output totals do not reconcile with its input totals."""


class StageNotReady(TillbookError):
    """A stage was started before its upstream stages had finished."""
