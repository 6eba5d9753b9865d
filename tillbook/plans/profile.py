"""Profiling stage. It only reads the feed, and no other stage depends on it."""

from pyspark.sql import DataFrame

from tillbook.operators import profiling
from tillbook.session import run_concurrently
from tillbook.settings import DEFAULTS, Settings
from tillbook.sources.csv_files import save_report


def profile_feed(
    raw_df: DataFrame, reports: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Save the feed's profile and column types to the `reports` folder, and return the profile."""
    metrics_df = profiling.build_feed_profile(raw_df, settings)
    profile_df, _ = run_concurrently(
        raw_df.sparkSession,
        [
            lambda: save_report(
                metrics_df, f"{reports}/feed_profile.csv", ["column_name", "metric"]
            ),
            lambda: save_report(
                profiling.shape(raw_df), f"{reports}/feed_columns.csv", ["column_name"]
            ),
        ],
    )
    return profile_df
