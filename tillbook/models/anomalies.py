"""Anomaly detection for invoices that pass validation, ranked for manual review."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.models.learning import clipped_log1p
from tillbook.operators.rules import not_null, sales_rules
from tillbook.primitives.grouping import lookup_join
from tillbook.primitives.ordered import Ordering, running_count
from tillbook.primitives.scratch import materialize
from tillbook.settings import DEFAULTS, Settings

# These rules are skipped because stored invoices routinely violate them: longer invoice numbers,
# lines that became duplicates, postage and anonymous sales.
ELIGIBILITY_RULES = (
    "invoice_no_six_digits",
    "no_duplicate_rows",
    "stock_code_looks_like_product",
    "customer_id_present",
)

# Line count, amount, largest quantity and price deviations from the stock code's mean, share of fee lines, hour.
ANOMALY_FEATURES = (
    "size",
    "value",
    "bulk",
    "overpriced",
    "underpriced",
    "fees",
    "hour",
)

# Invoices beyond this Mahalanobis distance are excluded when the mean and covariance are refitted.
INLIER_DISTANCE = 5.0

# Added to every variance, so that a near-constant feature cannot dominate the distance.
VARIANCE_FLOOR = 0.01


def build_invoice_features(
    invoices: DataFrame,
    items: DataFrame,
    products: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute `ANOMALY_FEATURES` for each valid invoice, comparing its lines with their stock code's averages."""
    log_price = F.log("unit_price")
    log_quantity = F.log("quantity")
    code_means = items.groupBy("stock_code").agg(
        F.avg(log_price).alias("usual_price"),
        F.avg(log_quantity).alias("usual_quantity"),
    )
    code_stats = materialize(
        code_means.join(products.drop("description"), "stock_code", "left")
    )
    violations = {
        rule.name: ~rule.expects
        for rule in sales_rules(settings)
        if rule.name not in ELIGIBILITY_RULES
    }
    is_invalid_header = (
        F.isnull("invoice_date")
        | violations.pop("invoice_date_in_range")
        | violations.pop("country_not_empty")
    )
    violations["required_columns_not_null"] = ~not_null(*items.columns)
    markup = log_price - F.col("usual_price")
    valid_baskets = (
        lookup_join(items, code_stats, ["stock_code"], "left")
        .groupBy("invoice_no")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("line_total").alias("amount"),
            F.count_if(reduce(or_, violations.values())).alias("broken"),
            F.log(F.count("*")).alias("size"),
            clipped_log1p(F.sum("line_total")).alias("value"),
            F.max(log_quantity - F.col("usual_quantity")).alias("bulk"),
            F.greatest(F.max(markup), F.lit(0.0)).alias("overpriced"),
            F.greatest(F.max(-markup), F.lit(0.0)).alias("underpriced"),
            F.avg(F.when(F.col("is_product") == 1, 0.0).otherwise(1.0)).alias("fees"),
        )
        .filter(F.col("broken") == 0)
        .drop("broken")
    )
    valid_headers = invoices.filter(~is_invalid_header).withColumn(
        "hour", F.hour("invoice_date").cast("double")
    )
    return valid_headers.join(valid_baskets, "invoice_no")


@dataclass(frozen=True, eq=False)
class UsualPattern:
    """The mean vector and covariance matrix of the anomaly features."""

    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def learn(cls, features: DataFrame) -> "UsualPattern":
        num_features = len(ANOMALY_FEATURES)
        upper_indices = np.triu_indices(num_features)
        cross_terms = [
            F.col(ANOMALY_FEATURES[i]) * F.col(ANOMALY_FEATURES[j])
            for i, j in zip(*upper_indices, strict=True)
        ]
        averages = np.array(
            features.agg(
                *[
                    F.zeroifnull(F.avg(term))
                    for term in (*ANOMALY_FEATURES, *cross_terms)
                ]
            ).first()
        )
        mean = averages[:num_features]
        moments = np.zeros((num_features, num_features))
        moments[upper_indices] = moments[upper_indices[::-1]] = averages[num_features:]
        return cls(
            mean, moments - np.outer(mean, mean) + VARIANCE_FLOOR * np.eye(num_features)
        )

    def distance(self) -> Column:
        """Return the Mahalanobis distance, which also detects unusual combinations of common feature values."""
        offsets = self._offsets()
        whitening = np.linalg.inv(np.linalg.cholesky(self.covariance))
        whitened = [
            sum(offsets[j] * float(whitening[i, j]) for j in range(i + 1))
            for i in range(len(ANOMALY_FEATURES))
        ]
        return F.sqrt(sum(component**2 for component in whitened))

    def oddest_trait(self) -> Column:
        """Return the name of the feature with the largest absolute z-score."""
        feature_stats = zip(
            ANOMALY_FEATURES,
            self._offsets(),
            np.sqrt(np.diag(self.covariance)).tolist(),
            strict=True,
        )
        z_scores = [
            F.struct(F.abs(offset / stddev).alias("z"), F.lit(name).alias("name"))
            for name, offset, stddev in feature_stats
        ]
        return F.greatest(*z_scores)["name"]

    def _offsets(self) -> list[Column]:
        return [
            F.col(name) - mean
            for name, mean in zip(ANOMALY_FEATURES, self.mean.tolist(), strict=True)
        ]


def rank_anomalies(
    invoices: DataFrame,
    items: DataFrame,
    products: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return every valid invoice with its `anomaly_score`, `main_reason` and `anomaly_rank`."""
    features = materialize(build_invoice_features(invoices, items, products, settings))
    model = UsualPattern.learn(
        features.filter(UsualPattern.learn(features).distance() <= INLIER_DISTANCE)
    )
    scored = features.withColumns(
        {
            "anomaly_score": F.round(model.distance(), 6),
            "main_reason": model.oddest_trait(),
        }
    )
    return Ordering([], [F.desc("anomaly_score"), "invoice_no"]).scan(
        scored.drop(*ANOMALY_FEATURES), anomaly_rank=running_count()
    )
