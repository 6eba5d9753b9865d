"""Predict which known customers will make a repeat purchase within a given horizon."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import timestamp_ntz_literal
from tillbook.models.learning import (
    fit_classifier,
    clipped_log1p,
    predict_probability,
    to_feature_vector,
)
from tillbook.operators.orders import build_customer_orders
from tillbook.primitives.grouping import union_all
from tillbook.primitives.scratch import materialize


def build_customer_events(
    invoices: DataFrame, items: DataFrame, cancellations: DataFrame
) -> DataFrame:
    """Union known customers' dated orders (with an `amount`) and cancelled lines (with a `refund`)."""
    event_cols = ["customer_id", "invoice_date"]
    refunds = cancellations.dropna(subset=event_cols).select(
        *event_cols, F.zeroifnull("line_total").alias("refund")
    )
    return materialize(
        union_all(
            [
                build_customer_orders(invoices, items).select(*event_cols, "amount"),
                refunds,
            ]
        )
    )


@dataclass(frozen=True)
class RepeatPurchaseModel:
    """Predicts orders in the `horizon` from `cutoff` on, using earlier `build_customer_events` rows. Saved at `path`."""

    path: str
    cutoff: date
    horizon: timedelta = timedelta(days=90)

    def train(self, events: DataFrame) -> None:
        """Train on features as of one horizon before the cutoff, the latest date with complete labels."""
        training_cutoff = self.cutoff - self.horizon
        examples = self._customers(events, training_cutoff).withColumnRenamed(
            "ordered_again", "label"
        )
        fit_classifier(
            materialize(examples),
            len(_features(training_cutoff)),
            self.path,
            penalty=1e-3,
        )

    def score(self, events: DataFrame) -> DataFrame:
        """Return the saved model's `probability` and the actual outcome for each customer with prior orders."""
        scored = predict_probability(
            self._customers(events, self.cutoff), self.path, "probability"
        )
        return scored.drop("features")

    def _customers(self, events: DataFrame, cutoff: date) -> DataFrame:
        return (
            events.groupBy("customer_id")
            .agg(
                F.count_if(_is_order_between(None, cutoff)).alias("prior_orders"),
                F.bool_or(_is_order_between(cutoff, cutoff + self.horizon)).alias(
                    "ordered_again"
                ),
                to_feature_vector(_features(cutoff)).alias("features"),
            )
            .filter(F.col("prior_orders") > 0)
        )


def _is_before(day: date) -> Column:
    return F.col("invoice_date") < timestamp_ntz_literal(day)


def _is_order_between(start: date | None, end: date) -> Column:
    in_period = _is_before(end) & ~_is_before(start) if start else _is_before(end)
    return F.col("amount").isNotNull() & in_period


def _features(cutoff: date) -> list[Column]:
    """Return recency, tenure, frequency, monetary and refund features, aggregated over events before `cutoff`."""
    is_prior_order = _is_order_between(None, cutoff)
    days_since_order = F.when(is_prior_order, F.datediff(F.lit(cutoff), "invoice_date"))
    aggregates = [
        F.min(days_since_order),
        F.max(days_since_order),
        F.count_if(is_prior_order),
        F.sum(F.exp(-days_since_order / 45)),
        F.min(days_since_order)
        * F.count_if(is_prior_order)
        / (F.max(days_since_order) + 30),
        F.avg(F.when(is_prior_order, F.col("amount"))),
        F.count(F.when(_is_before(cutoff), F.col("refund"))),
    ]
    return [clipped_log1p(aggregate) for aggregate in aggregates]
