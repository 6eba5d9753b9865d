"""Predict the cancellation risk of each ordered product at order time."""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import (
    timestamp_ntz_literal,
    seconds_interval,
    seconds_between,
)
from tillbook.models.learning import (
    fit_classifier,
    clipped_log1p,
    predict_probability,
    words,
)
from tillbook.operators.cancellations import PURCHASE_KEY
from tillbook.operators.orders import join_invoice_headers
from tillbook.primitives.grouping import lookup_join
from tillbook.primitives.scratch import materialize
from tillbook.sources.warehouse import Version, Warehouse

WINDOW_SECONDS = 720 * 3_600
HISTORY_KEYS = {
    "customer": ["customer_id"],
    "code": ["stock_code"],
    "purchase": PURCHASE_KEY,
}
NUM_FOLDS = 5
NUM_WORD_FEATURES = 4_096

# Pseudo-counts of total and cancelled lines, used to smooth the historical cancellation rates.
PRIOR_LINES, PRIOR_CANCELLED = 20, 1


def label_ordered_products(
    invoices: DataFrame, items: DataFrame, cancellations: DataFrame
) -> DataFrame:
    """Label each (invoice, stock code) of a known customer with whether it was `cancelled` within the window.

    Timestamps are bucketed into periods of the window's length. A window then spans the end of one
    period and the start of the next, so only the last cancellation in the current period and the
    first in the next need to be checked.
    """
    event_time = F.col("invoice_date")
    period = F.floor(
        seconds_between(timestamp_ntz_literal("0001-01-01"), event_time)
        / WINDOW_SECONDS
    )
    is_next = F.col("ahead") == 1
    cancellation_bounds = (
        cancellations.dropna(subset=[*PURCHASE_KEY, "invoice_date"])
        .withColumn("ahead", F.explode(F.lit([0, 1])))
        .groupBy(*PURCHASE_KEY, (period - F.col("ahead")).alias("period"))
        .agg(
            F.max(F.when(~is_next, event_time)).alias("last_here"),
            F.min(F.when(is_next, event_time)).alias("first_in_next"),
        )
    )
    per_code = items.groupBy("invoice_no", "stock_code").agg(
        F.sum("quantity").alias("units"), F.max("unit_price").alias("price")
    )
    lines = join_invoice_headers(
        invoices.dropna(subset="customer_id").drop("country"), per_code
    )
    is_cancelled = (F.col("last_here") >= event_time) | (
        F.col("first_in_next") - event_time <= seconds_interval(WINDOW_SECONDS)
    )
    matched = lookup_join(
        lines.withColumn("period", period),
        cancellation_bounds,
        [*PURCHASE_KEY, "period"],
        "left",
    )
    return materialize(
        matched.select(
            *lines.columns, F.coalesce(is_cancelled, F.lit(False)).alias("cancelled")
        )
    )


@dataclass(frozen=True)
class CancellationRiskModel:
    """Classifier trained on `label_ordered_products` rows whose window ended before `cutoff`. Saved at `path`.

    Features include a line's quantity and price, its description tokens, and the historical
    cancellation rates of its customer, its stock code and their combination.
    """

    path: str
    cutoff: date

    def train(self, lines: DataFrame, products: DataFrame) -> None:
        """Fit and save the target encodings and the classifier.

        Encodings are computed out of fold, split by invoice, so a line's label never leaks into its features.
        """
        fold = F.col("fold")
        training_lines = lines.filter(
            F.col("invoice_date")
            < timestamp_ntz_literal(self.cutoff) - seconds_interval(WINDOW_SECONDS)
        )
        training_lines = training_lines.withColumn(
            "fold", F.pmod(F.xxhash64("invoice_no"), F.lit(NUM_FOLDS)).cast("int")
        )
        log_ratios = F.array(
            *[
                _log_ratio_to_prior(fold != held_out_fold)
                for held_out_fold in range(NUM_FOLDS + 1)
            ]
        )
        encodings = self._records(lines).publish(
            {
                name: training_lines.groupBy(*keys).agg(log_ratios.alias(name))
                for name, keys in HISTORY_KEYS.items()
            }
        )
        examples = materialize(
            _with_features(training_lines, products, encodings).select(
                "features", F.col("cancelled").alias("label")
            )
        )
        fit_classifier(
            examples,
            len(_numeric_features()) + NUM_WORD_FEATURES,
            f"{self.path}/classifier",
            penalty=3e-4,
        )

    def score(self, lines: DataFrame, products: DataFrame) -> DataFrame:
        """Return each line's `risk` as predicted by the saved model, along with its `cancelled` label."""
        features = _with_features(
            lines.withColumn("fold", F.lit(NUM_FOLDS)),
            products,
            self._records(lines).live(),
        )
        scored = predict_probability(features, f"{self.path}/classifier", "risk")
        return scored.select("invoice_no", "stock_code", "cancelled", "risk")

    def _records(self, lines: DataFrame) -> Warehouse:
        return Warehouse(lines.sparkSession, f"{self.path}/track_records")


def _log_ratio_to_prior(condition: Column) -> Column:
    """Return ln(smoothed cancellation rate / prior rate) over the lines that match `condition`."""
    smoothed_rate = (F.count_if(condition & F.col("cancelled")) + PRIOR_CANCELLED) / (
        F.count_if(condition) + PRIOR_LINES
    )
    return F.log(smoothed_rate * PRIOR_LINES / PRIOR_CANCELLED).cast("float")


def _numeric_features() -> dict[str, Column]:
    line_features = {
        "units": clipped_log1p("units"),
        "price": clipped_log1p("price"),
        "is_product": F.zeroifnull("is_product"),
    }
    return line_features | {
        name: F.zeroifnull(F.get(name, "fold")) for name in HISTORY_KEYS
    }


def _with_features(
    lines: DataFrame, products: DataFrame, encodings: Version
) -> DataFrame:
    hashing = HashingTF(
        inputCol="words", outputCol="terms", numFeatures=NUM_WORD_FEATURES
    )
    product_tokens = products.select(
        "stock_code", "is_product", words("description").alias("words")
    )
    lines = lookup_join(lines, product_tokens, ["stock_code"], "left").withColumn(
        "words", F.coalesce("words", F.array())
    )
    for name, keys in HISTORY_KEYS.items():
        lines = lookup_join(lines, encodings[name], keys, "left")
    numeric_features = _numeric_features()
    assembler = VectorAssembler(
        inputCols=[*numeric_features, "terms"], outputCol="features"
    )
    return assembler.transform(
        hashing.transform(lines.withColumns(numeric_features))
    ).withMetadata("features", {})
