"""Exact arithmetic on amounts and counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_amount(quantity: str = "quantity", unit_price: str = "unit_price") -> Column:
    """Return quantity times price, rounded half-even to cents, as a decimal wide enough for any input."""
    return F.bround(F.col(quantity) * F.col(unit_price), 2)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide and round half away from zero to two decimal places. Return null if the denominator is 0.

    Integer division rounds only once. Rounding a decimal quotient would round twice, and a double
    cannot represent most halfway values exactly.
    """
    dividend = numerator.cast("decimal(33,2)")
    divisor = denominator.cast("decimal(33,2)")
    hundredths = F.call_function(
        "div", 200 * F.abs(dividend) + F.abs(divisor), 2 * F.abs(divisor)
    )
    sign = F.when((dividend < 0) == (divisor < 0), 1).otherwise(-1)
    return F.when(divisor != 0, sign * hundredths * F.lit("0.01").cast("decimal(2,2)"))


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, rounded like `ratio`."""
    return ratio(100 * part, total)
