"""Predict a product's price from its description alone, for stock codes with no sales history."""

from dataclasses import dataclass
from functools import partial

from pyspark.ml.feature import HashingTF
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.models.learning import words
from tillbook.operators.audits import compute_median_prices
from tillbook.primitives.grouping import lookup_join, union_all
from tillbook.primitives.ordered import Ordering, running_count
from tillbook.primitives.scratch import materialize
from tillbook.session import run_concurrently

# L2 penalty on each word's coefficient, expressed as an equivalent number of training examples.
RIDGE_PENALTY = 1.0
HASH_BUCKETS_PER_WORD = 32


@dataclass(frozen=True)
class Vocabulary:
    """Hashed vocabulary that maps each occupied hash bucket (`slot`) to a `feature` index in [0, `size`).

    Every training iteration sends one value per feature to each task and back. Nearly all buckets
    are empty, so those are excluded from the feature space.
    """

    hashing: HashingTF
    slots: DataFrame
    size: int

    def transform(self, df: DataFrame) -> DataFrame:
        """Vectorize `description` into a `features` column, unless that column already exists."""
        if "features" in df.columns:
            return df
        keyed = df.withColumn(
            "_text", F.unhex(F.md5(F.coalesce("description", F.lit(""))))
        )
        term_counts = _explode_hashed_words(
            keyed.select("_text", "description").fillna("").distinct(), self.hashing
        )
        entries = F.sort_array(
            F.collect_list(F.when(F.isnotnull("feature"), F.struct("feature", "count")))
        )
        as_vector = F.udf(partial(SparseVector, self.size), VectorUDT(), useArrow=False)
        per_text = lookup_join(term_counts, self.slots, ["slot"], "left").groupBy(
            "_text"
        )
        vectors = per_text.agg(
            as_vector(entries["feature"], entries["count"]).alias("features")
        )
        return lookup_join(keyed, vectors, ["_text"]).drop("_text")


@dataclass(frozen=True)
class PriceModel:
    """Ridge regression of log price on description tokens. Predicts 1 if there is no training data."""

    vocabulary: Vocabulary
    regression: LinearRegressionModel | None

    @classmethod
    def learn(cls, priced_products: DataFrame, vocabulary: Vocabulary) -> "PriceModel":
        """Fit the model on rows with a `description` and a `median_price`."""
        count = priced_products.count()
        if count == 0:
            return cls(vocabulary, None)
        examples = vocabulary.transform(priced_products).withColumn(
            "label", F.log("median_price")
        )
        estimator = LinearRegression(
            solver="l-bfgs",
            tol=1e-4,
            regParam=RIDGE_PENALTY / count,
            standardization=False,
        )
        return cls(vocabulary, estimator.fit(examples))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a `predicted_price` column. Out-of-vocabulary words are ignored."""
        if self.regression is None:
            return df.withColumn("predicted_price", F.lit(1.0))
        predictions = self.regression.transform(self.vocabulary.transform(df))
        return predictions.select(
            *df.columns, F.exp("prediction").alias("predicted_price")
        )


def build_hashed_vocabulary(products: DataFrame) -> Vocabulary:
    """Build a `PriceModel` vocabulary from all words, with enough hash buckets to keep collisions rare."""
    tokens = products.select(F.explode(words("description")).alias("word"))
    (distinct_count,) = tokens.agg(F.approx_count_distinct("word")).first()
    hashing = HashingTF(
        numFeatures=2 ** (HASH_BUCKETS_PER_WORD * distinct_count).bit_length(),
        inputCol="words",
        outputCol="hashed",
    )
    occupied_buckets = (
        _explode_hashed_words(products.select("description"), hashing)
        .select("slot")
        .dropna()
        .distinct()
    )
    feature_indices = materialize(
        Ordering([], ["slot"]).scan(
            occupied_buckets, inclusive=False, feature=running_count()
        )
    )
    return Vocabulary(hashing, feature_indices, max(1, feature_indices.count()))


def _explode_hashed_words(df: DataFrame, hashing: HashingTF) -> DataFrame:
    """Explode each row into its words' hash buckets, as `slot` and `count`. Both are null if it has no words."""
    vector = F.unwrap_udt("hashed")
    entries = F.inline_outer(F.arrays_zip(vector["indices"], vector["values"])).alias(
        "slot", "count"
    )
    return hashing.transform(df.withColumn("words", words("description"))).select(
        *df.columns, entries
    )


def predict_out_of_fold_prices(
    products: DataFrame, items: DataFrame, num_folds: int = 5
) -> DataFrame:
    """Return each merchandise product's `median_price` and its out-of-fold prediction.

    Folds are assigned by hashing the description tokens, so identical descriptions get the same prediction.
    """
    spark = products.sparkSession
    descriptions = products.select("stock_code", "description").dropna()
    fold = F.pmod(F.xxhash64(words("description")), F.lit(num_folds))
    priced_products, vocabulary = run_concurrently(
        spark,
        [
            lambda: materialize(
                compute_median_prices(items, products)
                .join(descriptions, "stock_code")
                .withColumn("fold", fold)
            ),
            lambda: build_hashed_vocabulary(descriptions),
        ],
    )
    examples = materialize(vocabulary.transform(priced_products))

    def predict_fold(fold_index: int) -> DataFrame:
        is_held_out = F.col("fold") == fold_index
        return PriceModel.learn(examples.filter(~is_held_out), vocabulary).predict(
            examples.filter(is_held_out)
        )

    predictions = run_concurrently(
        spark, [partial(predict_fold, fold_index) for fold_index in range(num_folds)]
    )
    return union_all(predictions).select(
        "stock_code", "median_price", "predicted_price"
    )
