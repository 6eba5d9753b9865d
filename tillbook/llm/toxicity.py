"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The tagger is trained on a bounded sample of tokens, labelled from annotated spans or by weak supervision
from document-level labels. Inference tags every word of every document in Spark tasks, without a shuffle.
Forward-backward computes each word's marginal probability of being toxic, and runs of high-probability words
form the toxic spans. Logistic regression on the max, sum and mean of the marginals gives the document score,
so the effect of a single borderline word in a long text is learned from the labels.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.llm import crf
from tillbook.llm.arrays import span_coverage_mask, true_spans
from tillbook.llm.documents import document_key, text_or_empty
from tillbook.llm.tasks import make_batch_udf, slice_by_bytes
from tillbook.llm.weak_labels import label_toxic_tokens
from tillbook.llm.word_features import NUM_HASH_BUCKETS, Tokens
from tillbook.primitives.files import FileSystemClient
from tillbook.primitives.grouping import lookup_join
from tillbook.primitives.scratch import materialize

THRESHOLD = 0.5
BATCH_BYTES = 1 << 19
NEGLIGIBLE_WEIGHT = 1e-3
# Prior weights for the intercept and the max, sum and mean of the marginals, refined during training. With these,
# one high-confidence toxic word flags a 150-word text, but not a much longer one.
PRIOR_POOLING = (-6.0, 4.0, 1.0, 3.0)
POOLING_PENALTY = 0.05
PREDICTION_TYPE = "struct<score: double, toxic_words: double, spans: array<struct<start: int, stop: int, score: double>>>"


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Each class (toxic, clean) is capped at `max_documents` and a total of `max_chars`.

    Documents are deduplicated and sampled by text hash, and are never truncated.
    """

    max_documents: int = 5_000
    max_chars: int = 4_000_000
    penalty: float = 0.3
    iterations: int = 40


@dataclass(frozen=True, eq=False)
class Tagger:
    """A fitted CRF tagger with at most one weight per hash bucket, regardless of the training data."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float
    coupling: float
    pooling: tuple[float, ...] = PRIOR_POOLING

    def marginals(
        self, batches: Iterable[Tokens]
    ) -> Iterator[tuple[Tokens, np.ndarray]]:
        """Yield each batch with its per-token toxicity probabilities."""
        weights = np.zeros(NUM_HASH_BUCKETS, np.float32)
        weights[self.slots] = self.weights
        for tokens in batches:
            scores = weights[tokens.features].sum(axis=0) + self.bias
            yield tokens, crf.forward_backward(
                scores, tokens.gaps, self.coupling
            ).marginals.round(12)

    def save(self, spark: SparkSession, path: str) -> None:
        fields = {
            name: np.asarray(value).tolist() for name, value in vars(self).items()
        }
        FileSystemClient(spark).write_text(path, json.dumps(fields))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Tagger":
        fields = json.loads(FileSystemClient(spark).read_text(path))
        buckets = np.array(fields["slots"], np.int32)
        weights = np.array(fields["weights"], np.float32)
        return cls(
            buckets,
            weights,
            fields["bias"],
            fields["coupling"],
            tuple(fields["pooling"]),
        )


def fit_to_documents(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> Tagger:
    """Fit a tagger to the documents that `labels` (`doc_id`, `toxic`) marks as toxic (1) or clean (0).

    Null ids and labels are ignored, and a text with conflicting labels is treated as toxic. Unless both
    classes are present, the fitted tagger flags nothing.
    """
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("boolean")
    ).dropna()
    sample = _sample_training_rows(
        docs.select("doc_id", "text"),
        lookup_join(_select_text_lengths(docs), valid_labels, ["doc_id"]),
        config,
    )
    batches = list(_tokenise_batches(sample["text"].combine_chunks()))
    is_toxic = sample["toxic"].to_numpy()
    return _fit(batches, label_toxic_tokens(batches, is_toxic), is_toxic, config)


def fit_to_spans(
    annotated: DataFrame, config: TrainingConfig = TrainingConfig()
) -> Tagger:
    """Fit a tagger to documents with toxic `spans`, given as zero-based `start` and `stop` code point offsets.

    A word is labelled toxic if a span overlaps it. A document with empty or null spans is treated as clean.
    """
    valid_spans = F.filter("spans", lambda span: span["start"] < span["stop"])
    annotated = annotated.select("doc_id", "text", valid_spans.alias("spans"))
    sample = _sample_training_rows(
        annotated,
        _select_text_lengths(
            annotated, (F.zeroifnull(F.size("spans")) > 0).alias("toxic")
        ),
        config,
    )
    batches = list(_tokenise_batches(sample["text"].combine_chunks()))
    doc_spans = iter(sample["spans"].to_pylist())

    def label_tokens(tokens: Tokens) -> np.ndarray:
        span_starts, span_stops = [], []
        for doc_start, doc_stop in zip(
            tokens.bounds[:-1], tokens.bounds[1:] - 1, strict=True
        ):
            for span in next(doc_spans) or []:
                span_starts.append(
                    doc_start
                    + np.searchsorted(
                        tokens.stops[doc_start:doc_stop], span["start"], "right"
                    )
                )
                span_stops.append(
                    doc_start
                    + np.searchsorted(tokens.starts[doc_start:doc_stop], span["stop"])
                )
        return span_coverage_mask(
            np.array(span_starts, np.int64),
            np.array(span_stops, np.int64),
            len(tokens.starts),
        )

    return _fit(
        batches,
        [label_tokens(tokens) for tokens in batches],
        sample["toxic"].to_numpy(),
        config,
    )


def tag_documents(
    docs: DataFrame, tagger: Tagger, threshold: float = THRESHOLD
) -> DataFrame:
    """Predict toxicity for every row, including duplicates.

    Returns `doc_id`, `score` (0 to 1), `toxic_words` (the expected count) and the `spans` whose words meet
    the threshold, each with zero-based `start` and `stop` code point offsets and its own `score`. Null texts
    and texts without words score 0. Texts are not truncated, other columns are ignored, and empty input
    returns no rows.
    """
    prediction = _predict_toxicity(docs.sparkSession, tagger, threshold)
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_toxic(
    docs: DataFrame, tagger: Tagger, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows whose toxicity score is below the threshold, preserving all columns."""
    return docs.filter(
        _predict_toxicity(docs.sparkSession, tagger, threshold)["score"] < threshold
    )


def _predict_toxicity(spark: SparkSession, tagger: Tagger, threshold: float) -> Column:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")

    def predict_batch(texts: pa.Array) -> pa.Array:
        tagged = tagger.marginals(_tokenise_batches(texts))
        return pa.concat_arrays(
            [_build_predictions(*batch, tagger.pooling, threshold) for batch in tagged]
        )

    return make_batch_udf(spark, predict_batch, PREDICTION_TYPE)(
        F.make_valid_utf8(text_or_empty())
    )


def _build_predictions(
    tokens: Tokens, marginals: np.ndarray, pooling: tuple[float, ...], threshold: float
) -> pa.StructArray:
    span_starts, span_stops = true_spans(marginals >= threshold)
    span_fields = [
        tokens.starts[span_starts],
        tokens.stops[span_stops - 1],
        np.maximum.reduceat(marginals, span_starts),
    ]
    spans = pa.StructArray.from_arrays(span_fields, ["start", "stop", "score"])
    fields = [
        np.where(
            np.diff(tokens.bounds) > 1,
            _logistic(
                (_compute_pooled_features(tokens, marginals) * pooling).sum(axis=1)
            ),
            0.0,
        ),
        np.add.reduceat(marginals, tokens.bounds[:-1]),
        pa.ListArray.from_arrays(
            np.searchsorted(span_starts, tokens.bounds).astype(np.int32), spans
        ),
    ]
    return pa.StructArray.from_arrays(fields, ["score", "toxic_words", "spans"])


def _compute_pooled_features(tokens: Tokens, marginals: np.ndarray) -> np.ndarray:
    """Return per-text features: intercept, max marginal, and log1p of expected toxic words (total and per 100 tokens)."""
    max_marginal, expected_count = (
        ufunc.reduceat(marginals, tokens.bounds[:-1]) for ufunc in (np.maximum, np.add)
    )
    toxic_percent = 100 * expected_count / np.diff(tokens.bounds)
    return np.column_stack(
        [
            np.ones_like(max_marginal),
            max_marginal,
            np.log1p(expected_count),
            np.log1p(toxic_percent),
        ]
    )


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _select_text_lengths(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    return (
        docs.select(
            document_key(), F.length(text_or_empty()).alias("chars"), *extra_cols
        )
        .select("key.*", "*")
        .drop("key")
    )


def _sample_training_rows(
    docs: DataFrame, labelled: DataFrame, config: TrainingConfig
) -> pa.Table:
    """Collect the training sample with its `toxic` labels. Selecting by hash and length avoids shuffling unsampled text."""
    candidates = labelled.groupBy("text_hash").agg(
        F.max("toxic").alias("toxic"), F.max("chars").alias("chars")
    )
    candidates = materialize(candidates.filter(F.col("chars") <= config.max_chars))
    toxic_df, clean_df = (
        candidates.filter(F.col("toxic") == label)
        .orderBy("text_hash")
        .limit(config.max_documents)
        for label in (True, False)
    )
    cumulative_chars = F.sum("chars").over(
        Window.partitionBy("toxic").orderBy("text_hash")
    )
    selected = (
        toxic_df.union(clean_df)
        .withColumn("so_far", cumulative_chars)
        .filter(F.col("so_far") <= config.max_chars)
    )
    hashed_docs = docs.withColumn("text_hash", F.xxhash64("text")).drop("doc_id")
    sample = hashed_docs.join(
        F.broadcast(selected.select("text_hash", "toxic")), "text_hash"
    ).dropDuplicates(["text_hash"])
    return (
        sample.withColumn("text", F.make_valid_utf8(text_or_empty()))
        .toArrow()
        .sort_by("text_hash")
    )


def _tokenise_batches(texts: pa.Array) -> Iterator[Tokens]:
    return (
        Tokens.of(texts[row_slice].to_pylist())
        for row_slice in slice_by_bytes(texts, BATCH_BYTES)
    )


def _fit(
    batches: list[Tokens],
    token_labels: list[np.ndarray],
    is_toxic: np.ndarray,
    config: TrainingConfig,
) -> Tagger:
    # Drop features that occur only once, since they cannot generalize to other tokens.
    counts = np.zeros(NUM_HASH_BUCKETS, np.int32)
    for tokens in batches:
        np.add.at(counts, tokens.features.ravel(), np.int32(1))
    buckets = np.flatnonzero(counts > 1).astype(np.int32)
    feature_ids = np.zeros(NUM_HASH_BUCKETS, np.int32)
    feature_ids[buckets] = np.arange(1, len(buckets) + 1)
    sequences = [
        crf.TrainingSequence(feature_ids[t.features], t.gaps, labels)
        for t, labels in zip(batches, token_labels, strict=True)
    ]
    weights, bias, coupling = crf.fit(
        sequences, len(buckets) + 1, config.penalty, config.iterations
    )
    keep_mask = np.abs(weights := weights[1:]) > NEGLIGIBLE_WEIGHT
    tagger = Tagger(
        buckets[keep_mask], weights[keep_mask].astype(np.float32), bias, coupling
    )
    if not any(labels.any() for labels in token_labels):
        return tagger
    pooled_features = np.concatenate(
        [_compute_pooled_features(*batch) for batch in tagger.marginals(batches)]
    )

    def loss_and_gradient(pooling: np.ndarray) -> tuple[float, np.ndarray]:
        logits = (pooled_features * pooling).sum(axis=1)
        prior_delta = pooling - PRIOR_POOLING
        loss = (
            np.logaddexp(0, logits) - is_toxic * logits
        ).sum() + POOLING_PENALTY / 2 * np.square(prior_delta).sum()
        return (
            loss,
            ((_logistic(logits) - is_toxic)[:, None] * pooled_features).sum(axis=0)
            + POOLING_PENALTY * prior_delta,
        )

    pooling = crf.minimise(
        loss_and_gradient, np.array(PRIOR_POOLING), config.iterations
    )
    return replace(tagger, pooling=tuple(pooling.tolist()))
