"""Aggregate expressions whose handling of nulls differs from the built-in ones."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(value: Column | str) -> Column:
    """The sum, or 0 if there is nothing to add."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_if(condition: Column, value: Column) -> Column:
    """The sum over the rows that meet the condition, or 0 if there is nothing to add."""
    return total(F.when(condition, value))


def fingerprint(*columns: str) -> Column:
    """A fixed-size digest of the group's rows as a multiset.

    It holds the row count and two sums of independently seeded 64-bit hashes. Sums combine before
    the shuffle, so groups of any size can be compared without being gathered. Two different groups
    agree with a chance of about 2**-128.
    """
    # Hashing skips nulls, so the flags say where they are.
    parts = [*columns, *map(F.isnull, columns)]
    sums = [
        F.sum(F.xxhash64(F.lit(seed), *parts).cast("decimal(28,0)")).alias(seed)
        for seed in ("low", "high")
    ]
    return F.struct(*sums, F.count("*").alias("rows"))
