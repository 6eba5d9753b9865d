"""Business settings for validating lines and identifying non-product stock codes."""

import tomllib
from dataclasses import dataclass, fields
from pathlib import Path

from tillbook.errors import TillbookError


@dataclass(frozen=True)
class DateFormat:
    """An accepted input date format.

    `pattern` is a regex that must match the entire string. `as_iso` is a replacement that reorders its
    capture groups into ``year-month-day hour:minute:second``; omit it if the input is already in that order.
    """

    pattern: str
    as_iso: str | None = None


@dataclass(frozen=True)
class Settings:
    """Pipeline thresholds, patterns and value lists. The defaults match one year of a single retailer's sales."""

    # Raw CSV values that are parsed as null.
    null_tokens: tuple[str, ...] = (
        "",
        "NA",
        "N/A",
        "n/a",
        "#N/A",
        "NULL",
        "null",
        "NaN",
        "nan",
        "None",
    )

    # Examples: 2011-03-07 16:54:00 and 3/7/2011 16:54.
    date_layouts: tuple[DateFormat, ...] = (
        DateFormat(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"),
        DateFormat(
            r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})", "$3-$1-$2 $4:$5:00"
        ),
    )

    # Invoice number and product code formats.
    cancellation_prefix: str = "C"
    invoice_pattern: str = "[0-9]{6}"
    product_code_pattern: str = "[0-9]{5}[A-Za-z]{0,2}"

    # Inclusive bounds for the data quality rules and invoice validation.
    earliest_date: str = "2010-12-01 00:00:00"
    latest_date: str = "2011-12-09 23:59:59"
    max_quantity: int = 10_000
    max_unit_price: int = 1_000
    total_tolerance_cents: int = 1
    max_invoice_span_seconds: int = 3_600

    # Uppercase stock codes for fees, postage, samples and manual entries, plus the voucher prefix.
    non_product_codes: tuple[str, ...] = (
        "AMAZONFEE",
        "BANK CHARGES",
        "C2",
        "DOT",
        "M",
        "POST",
        "S",
    )
    non_product_prefixes: tuple[str, ...] = ("GIFT_",)

    @classmethod
    def from_toml(cls, path: str) -> "Settings":
        """Load settings from a TOML file, overriding the defaults. Unknown keys raise `TillbookError`."""
        overrides = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        if unknown_keys := overrides.keys() - {field.name for field in fields(cls)}:
            raise TillbookError(
                f"{path} has unknown settings: {', '.join(sorted(unknown_keys))}"
            )
        if "date_layouts" in overrides:
            overrides["date_layouts"] = [
                DateFormat(**date_format) for date_format in overrides["date_layouts"]
            ]
        return cls(
            **{
                key: tuple(value) if isinstance(value, list) else value
                for key, value in overrides.items()
            }
        )


DEFAULTS = Settings()
