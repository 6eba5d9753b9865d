"""Column expressions for timestamps without a time zone (TIMESTAMP_NTZ).

Several built-ins (`date_format`, `date_trunc`, `timestamp_diff`, `try_to_timestamp`) convert through
the session time zone, which shifts wall-clock times that fall in a daylight-saving gap. The functions
in this module avoid that conversion.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.text import anchor_pattern
from tillbook.settings import DEFAULTS, DateFormat


def timestamp_ntz_literal(value: str | date) -> Column:
    """Return a TIMESTAMP_NTZ literal."""
    return F.lit(str(value)).cast("timestamp_ntz")


def seconds_interval(seconds: int) -> Column:
    """Return an interval literal to add to a timestamp or compare with a timestamp difference."""
    return F.expr(f"INTERVAL '{seconds:d}' SECOND")


def parse_moment(
    text: Column, layouts: Sequence[DateFormat] = DEFAULTS.date_layouts
) -> Column:
    """Parse a timestamp using the first matching format. Return null for unmatched text or invalid dates."""

    def to_iso(date_format: DateFormat) -> Column:
        pattern = anchor_pattern(date_format.pattern)
        iso_text = (
            F.regexp_replace(text, pattern, date_format.as_iso)
            if date_format.as_iso
            else text
        )
        return F.when(text.rlike(pattern), iso_text)

    return F.coalesce(*map(to_iso, layouts)).try_cast("timestamp_ntz")


def day_of(timestamp: Column | str) -> Column:
    """Return the calendar date."""
    return F.to_date(timestamp)


def month_of(timestamp: Column | str) -> Column:
    """Return the calendar month as ``yyyy-MM``."""
    return F.substring(day_of(timestamp).cast("string"), 1, 7)


def shift_month(month: Column | str, offset: Column | int) -> Column:
    """Add `offset` months to `month` and return the result as ``yyyy-MM``."""
    return month_of(F.add_months(F.to_date(month), offset))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock time from `start` to `end` in whole seconds."""
    return (end - start).cast("long")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to TIMESTAMP_NTZ in UTC."""
    return timestamp_ntz_literal("1970-01-01") + F.unix_micros(timestamp) * F.expr(
        "INTERVAL '0.000001' SECOND"
    )
