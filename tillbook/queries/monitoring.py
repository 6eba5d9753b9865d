"""Feed-level monitoring for issues that row-level validation cannot detect."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import monitoring
from tillbook.sources.tables import read_table


def resent_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the new data in each delivery and identify duplicates of earlier deliveries."""
    return monitoring.compute_delivery_overlap(
        read_table(spark, data_dir, "arriving_lines")
    )


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line arrival latency by month, to help choose the allowed lateness for a period close."""
    return monitoring.compute_arrival_latency(
        read_table(spark, data_dir, "arriving_lines")
    )


def daily_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged lines per day and flag volumes that are abnormally low or high for the weekday."""
    return monitoring.detect_volume_anomalies(
        read_table(spark, data_dir, "staged_lines")
    )


def country_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw country value to its canonical spelling.

    Cleaning does not standardize countries, so variants appear as separate groups in reports.
    """
    return monitoring.build_canonical_spellings(
        read_table(spark, data_dir, "raw_lines"), "country"
    )
