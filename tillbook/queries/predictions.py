"""Backtest and holdout predictions that can be evaluated against actual outcomes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import timestamp_ntz_literal
from tillbook.models.cancellation_risk import (
    CancellationRiskModel,
    label_ordered_products,
)
from tillbook.models.demand import forecast_demand
from tillbook.models.pricing import predict_out_of_fold_prices
from tillbook.models.recommendations import recommend
from tillbook.models.repeat_purchase import RepeatPurchaseModel, build_customer_events
from tillbook.primitives.scratch import new_work_folder
from tillbook.queries.results import cast_decimals_to_double
from tillbook.sources.tables import read_table, read_tables

SALES_TABLES = ("invoices", "invoice_items")


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2011, 9, 1)
) -> DataFrame:
    """Return each existing customer's probability of ordering within 90 days of `cutoff`, and the actual outcome."""
    events_df = build_customer_events(
        *read_tables(spark, data_dir, *SALES_TABLES, "cancellation_items")
    )
    model = RepeatPurchaseModel(new_work_folder(spark, "repeat-purchase"), cutoff)
    model.train(events_df)
    return model.score(events_df)


def cancellation_risk_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2011, 9, 1),
    until: date = date(2011, 11, 1),
) -> DataFrame:
    """Return the 30-day cancellation risk and actual outcome for each product ordered in [`cutoff`, `until`)."""
    labeled_df = label_ordered_products(
        *read_tables(spark, data_dir, *SALES_TABLES, "cancellation_items")
    )
    products_df = read_table(spark, data_dir, "products")
    model = CancellationRiskModel(new_work_folder(spark, "cancellation-risk"), cutoff)
    model.train(labeled_df, products_df)
    invoice_date = F.col("invoice_date")
    return model.score(
        labeled_df.filter(
            (invoice_date >= timestamp_ntz_literal(cutoff))
            & (invoice_date < timestamp_ntz_literal(until))
        ),
        products_df,
    )


def weekly_demand_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2011, 11, 7)
) -> DataFrame:
    """Return forecast and actual units per product for the four weeks beginning on `start`, a Monday."""
    return forecast_demand(
        *read_tables(spark, data_dir, *SALES_TABLES, "products"), start
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, as_of: date = date(2011, 10, 1)
) -> DataFrame:
    """Recommend ten products per customer from orders before `as_of`, excluding best sellers and past purchases."""
    invoices_df, items_df, products_df = read_tables(
        spark, data_dir, *SALES_TABLES, "products"
    )
    return recommend(
        invoices_df.filter(F.col("invoice_date") < timestamp_ntz_literal(as_of)),
        items_df,
        products_df,
    )


def price_from_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's median price and the out-of-fold price predicted from its description."""
    return cast_decimals_to_double(
        predict_out_of_fold_prices(
            *read_tables(spark, data_dir, "products", "invoice_items")
        )
    )
