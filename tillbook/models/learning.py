"""Shared helpers for feature engineering, training and scoring."""

from collections.abc import Iterable

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.text import normalize_text


def clipped_log1p(value: Column | str) -> Column:
    """Return ln(1 + value), treating nulls and negative values as 0."""
    return F.log1p(F.greatest(value, F.lit(0)))


def to_feature_vector(values: Iterable[Column]) -> Column:
    return array_to_vector(F.array(*[value.cast("double") for value in values]))


def words(description: Column | str) -> Column:
    """Tokenize the full description into distinct words, ignoring ASCII case. Null yields an empty array."""
    tokens = F.regexp_extract_all(
        normalize_text(F.coalesce(description, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), 0
    )
    return F.array_distinct(tokens)


def fit_classifier(examples: DataFrame, width: int, path: str, penalty: float) -> None:
    """Fit a logistic regression on boolean `label`s and `features` of size `width`, and save it to a new path.

    One all-zero example per class is added as a prior, so the fit is still defined when the training
    data is empty or contains only one class.
    """
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        array_to_vector(F.array_repeat(F.lit(0.0), width)).alias("features"),
        F.col("id").alias("label"),
    )
    training = examples.select("features", F.col("label").cast("long")).unionByName(
        prior
    )
    estimator = LogisticRegression(
        family="binomial", regParam=penalty, standardization=False, tol=1e-4, maxIter=60
    )
    estimator.fit(training).save(path)


def predict_probability(df: DataFrame, path: str, output_col: str) -> DataFrame:
    """Score `features` with the saved classifier and add the positive-class probability as `output_col`."""
    model = (
        LogisticRegressionModel.load(path)
        .setProbabilityCol("_odds")
        .setRawPredictionCol("")
        .setPredictionCol("")
    )
    return (
        model.transform(df)
        .withColumn(output_col, vector_to_array("_odds")[1])
        .drop("_odds")
    )
