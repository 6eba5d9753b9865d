"""Daily time series. With at most one row per day, they are small enough for an unpartitioned window."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_missing_days(daily: DataFrame, measure: str) -> DataFrame:
    """Add a row with a zero `measure` for each missing `day` between the first and last day of the series."""
    span_end = F.coalesce(
        F.date_sub(F.lead("day").over(Window.orderBy("day")), 1), "day"
    )
    spans = daily.withColumn("days", F.sequence("day", span_end))
    days = spans.select(measure, F.posexplode("days").alias("offset", "day"))
    return days.select(
        "day", F.when(F.col("offset") == 0, F.col(measure)).otherwise(0).alias(measure)
    )
