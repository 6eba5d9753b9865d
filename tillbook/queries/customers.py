"""Value, retention, account statement and segmentation queries for identified customers."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.models.segments import Segmentation, build_rfm_features
from tillbook.operators import customers, sketches
from tillbook.primitives.scratch import new_work_folder
from tillbook.queries.results import cast_decimals_to_double
from tillbook.sources.tables import read_table, read_tables, write_table

SALES_TABLES = ("invoices", "invoice_items")


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer's recency, order frequency and net revenue from 1 to 5 relative to all customers."""
    return cast_decimals_to_double(
        customers.compute_rfm_scores(
            *read_tables(spark, data_dir, *SALES_TABLES, "cancellation_items")
        )
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    return cast_decimals_to_double(
        customers.cohort_retention(*read_tables(spark, data_dir, *SALES_TABLES))
    )


def customer_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and churned customers per month."""
    return customers.count_customers_by_lifecycle(
        read_table(spark, data_dir, "invoices")
    )


def customer_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each customer's invoices and cancellations chronologically with a running balance."""
    return cast_decimals_to_double(
        customers.build_customer_statements(
            *read_tables(spark, data_dir, *SALES_TABLES, "cancellation_items")
        )
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily customer sketches per country and use them to estimate trailing 30-day active customers."""
    sketches_df = sketches.build_daily_customer_sketches(
        read_table(spark, data_dir, "invoices")
    )
    return sketches.estimate_active_customers(
        write_table(sketches_df, new_work_folder(spark, "daily-customers"))
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a five-segment model, then reload it to assign each customer to a segment."""
    features_df = build_rfm_features(*read_tables(spark, data_dir, *SALES_TABLES))
    model_path = f"{new_work_folder(spark, 'segments')}/segmentation.json"
    Segmentation.learn(features_df).save(spark, model_path)
    return cast_decimals_to_double(
        Segmentation.load(spark, model_path).assign(features_df)
    )
