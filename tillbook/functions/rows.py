"""Building result rows and referring to columns."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def explode_rows(rows: Iterable[Mapping[str, Any]]) -> Column:
    """A generator that gives one row per mapping of column names to columns or constants.

    The columns may be aggregates: a whole report then comes from a single pass over its input.
    """
    return F.inline(
        F.array(
            *[
                F.struct(*[F.lit(value).alias(name) for name, value in row.items()])
                for row in rows
            ]
        )
    )


def named(name: str) -> Column:
    """The column with exactly this name, even if the name holds dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")
