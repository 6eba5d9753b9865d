"""Forecast weekly demand per product with a single global regression model."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.aggregates import sum_if
from tillbook.models.learning import to_feature_vector
from tillbook.operators.modeling import filter_merchandise_lines
from tillbook.operators.orders import join_invoice_headers
from tillbook.primitives.scratch import materialize

HALF_LIVES_IN_WEEKS = (3, 26)
# Cap on log-scale predictions, so that exponentiating them does not overflow a double.
MAX_FINITE_LOG = 709.0


def forecast_demand(
    invoices: DataFrame,
    items: DataFrame,
    products: DataFrame,
    start: date,
    horizon_weeks: int = 4,
) -> DataFrame:
    """Return weekly forecast and actual units from `start` for each merchandise product sold before then.

    The model is trained to predict the `horizon_weeks` just before `start` from earlier history, so
    it extrapolates the latest trend. The target is ln(1 + units), which limits the influence of a
    single very large order.
    """
    week = F.floor(F.datediff("invoice_date", F.lit(start)) / 7)
    totals = (
        join_invoice_headers(
            invoices.filter(week < horizon_weeks), items.filter(F.col("quantity") > 0)
        )
        .groupBy("stock_code", week.alias("week"))
        .agg(F.sum("quantity").alias("units"), F.count("*").alias("lines"))
    )
    weekly_sales = materialize(filter_merchandise_lines(totals, products))
    examples = materialize(
        _build_forecast_examples(
            weekly_sales, -horizon_weeks, horizon_weeks
        ).withColumn("label", F.log1p("actual_units"))
    )
    forecast_inputs = _build_forecast_examples(weekly_sales, 0, horizon_weeks)
    (max_label,) = examples.agg(F.max("label")).first()
    if max_label:
        predictions = (
            LinearRegression(solver="normal", regParam=1e-3)
            .fit(examples)
            .transform(forecast_inputs)
        )
    else:
        predictions = forecast_inputs.withColumn("prediction", F.col("level"))
    return predictions.select(
        "stock_code",
        F.date_add(F.lit(start), 7 * F.col("ahead")).alias("week_start"),
        "actual_units",
        F.expm1(
            F.greatest(F.least("prediction", F.lit(MAX_FINITE_LOG)), F.lit(0.0))
        ).alias("forecast_units"),
    )


def _build_forecast_examples(
    weekly_sales: DataFrame, origin: int, horizon_weeks: int
) -> DataFrame:
    """Return features as of week `origin` and actual units, per previously sold product and week `ahead`."""
    lag = origin - 1 - F.col("week")
    is_history = lag >= 0
    signals = [F.log1p("units"), F.log1p("lines"), F.lit(1.0)]
    moving_averages = [
        sum_if(is_history, signal * (1 - decay) * F.pow(decay, lag))
        for signal in signals
        for decay in [0.5 ** (1 / half_life) for half_life in HALF_LIVES_IN_WEEKS]
    ]
    actuals = F.array(
        *[
            sum_if(F.col("week") == origin + step, F.col("units"))
            for step in range(horizon_weeks)
        ]
    )
    level = F.col("averages")[0]
    return (
        weekly_sales.groupBy("stock_code")
        .agg(
            F.array(*moving_averages).alias("averages"),
            actuals.alias("actuals"),
            F.bool_or(is_history).alias("known"),
        )
        .filter("known")
        .select(
            "stock_code",
            "averages",
            level.alias("level"),
            F.posexplode("actuals").alias("ahead", "actual_units"),
        )
        .withColumn(
            "features",
            to_feature_vector(
                [
                    *(F.col("averages")[i] for i in range(len(moving_averages))),
                    level * F.col("ahead"),
                ]
            ),
        )
    )
