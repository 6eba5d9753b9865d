"""Substring deduplication using super-k-mer partitioning (Li et al., VLDB 2013; Deorowicz et al. 2015).

A window is a fixed number of consecutive words, and its minimiser is the smallest hash among its short n-grams.
Windows are bucketed by minimiser, so identical windows always share a bucket. Adjacent windows usually have the
same minimiser and are shuffled as one string (a super-k-mer), so each word is sent about three times instead of
once per window. Each bucket sorts its windows and compares them word by word, so the result is exact.

To handle skew, bucket sizes are measured first. An oversized bucket is split into salted parts that are each
deduplicated locally. The remaining windows are then repartitioned by a hash of the full window, so neither a
heavily duplicated passage nor a very common phrase is concentrated in one task.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import span_coverage_mask, mix64, true_spans
from tillbook.llm.documents import id_sort_key, select_keyed_texts
from tillbook.llm.super_kmers import Windows
from tillbook.llm.tasks import Batches, map_batches, map_groups, split_batches_by_bytes
from tillbook.primitives.grouping import lookup_join
from tillbook.primitives.scratch import materialize, materialize_and_release_shuffle
from tillbook.session import get_shuffle_partitions

BATCH_BYTES = 4 << 20
BYTES_PER_WORD = 6
DOCUMENT_KEY_COLUMNS = ["doc_order", "text_hash"]
MATCH_SCHEMA = (
    "doc_order long, text_hash long, start int, n_words int, bucket long, parcel binary"
)
RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start: int, stop: int>>, text binary"


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Deduplication settings. `window_words` is the minimum duplicate length; other fields affect only performance."""

    window_words: int = 20
    minimiser_words: int = 4
    bucket_words: int = 1_500_000

    def __post_init__(self):
        if not 1 <= self.minimiser_words <= self.window_words <= self.bucket_words:
            raise ValueError(
                "a minimiser must fit into a window, and a window into a bucket"
            )


def remove_duplicate_substrings(
    docs: DataFrame, config: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove every word covered by a window that duplicates an earlier one, keeping first occurrences.

    Occurrences are ordered by document id, then by position. Duplicates are detected on the original input.
    Words are split on ASCII whitespace and compared without normalization.

    Returns one row per input row: `doc_id`, `n_words`, `n_removed`, the `removed` spans (`start` and `stop` as
    zero-based word offsets) and the remaining `text`. Each word is removed along with its trailing whitespace.
    Null text becomes an empty string. Rows with the same id and text do not count as duplicates of each other
    and get the same result. Null ids sort last. Texts are read in full, other columns are ignored, and empty
    input produces empty output.
    """
    texts = select_keyed_texts(docs).select(
        "key.*", id_sort_key("key.doc_id").alias("doc_order"), "text"
    )
    duplicate_spans = _find_duplicate_spans(texts.drop("doc_id"), config)
    spans_by_doc = duplicate_spans.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        F.collect_set(F.struct("start", "n_words")).alias("stretches")
    )
    texts_with_spans = lookup_join(
        texts, spans_by_doc, DOCUMENT_KEY_COLUMNS, "left"
    ).select("doc_id", F.col("text").cast("binary"), "stretches")
    return map_batches(
        texts_with_spans, _remove_spans_from_batches, RESULT_SCHEMA
    ).withColumn("text", F.col("text").cast("string"))


def _find_duplicate_spans(texts: DataFrame, config: SubstringDedupConfig) -> DataFrame:
    """Return possibly overlapping spans that cover exactly the duplicate windows."""
    num_buckets = _bucket_count(texts, config)

    def iter_bucketed_windows(batches: Batches):
        for batch in split_batches_by_bytes(batches, BATCH_BYTES):
            windows = Windows.of_texts(batch, config.window_words)
            yield windows, _assign_buckets(windows, config.minimiser_words, num_buckets)

    def count_bucket_words(batches: Batches) -> Batches:
        for windows, bucket_ids in iter_bucketed_windows(batches):
            run_starts, origins = windows.runs(bucket_ids)
            unique_buckets, inverse = np.unique(
                bucket_ids[run_starts], return_inverse=True
            )
            yield pa.record_batch(
                {
                    "bucket": unique_buckets,
                    "words": np.bincount(inverse, origins["n_words"]).astype(int),
                }
            )

    def serialize_windows(batches: Batches) -> Batches:
        return (
            windows.parcels(bucket_ids)
            for windows, bucket_ids in iter_bucketed_windows(batches)
        )

    bucket_sizes = (
        map_batches(texts, count_bucket_words, "bucket long, words long")
        .groupBy("bucket")
        .agg(F.sum("words").alias("words"))
    )
    num_parts = F.ceil(F.col("words") / config.bucket_words)
    skewed_buckets = materialize(
        bucket_sizes.select("bucket", num_parts.alias("parts"))
        .filter("parts > 2")
        .hint("rebalance")
    )
    # Stored individually, a part's windows take up to `window_words` times as much space; typically a third of that.
    second_buckets = (skewed_buckets.agg(F.sum("parts")).first()[0] or 0) * math.ceil(
        config.window_words / 2
    )

    def find_matches(payloads: DataFrame) -> DataFrame:
        find_duplicates = partial(
            _find_bucket_duplicates,
            width=config.window_words,
            second_buckets=second_buckets,
        )
        group_keys = ["bucket", "part"]
        partition_index = F.col("bucket") + F.zeroifnull("part")
        return materialize_and_release_shuffle(
            map_groups(
                payloads.select(*group_keys, "parcel"),
                group_keys,
                find_duplicates,
                MATCH_SCHEMA,
                partition_index,
            )
        )

    payloads = lookup_join(
        map_batches(texts, serialize_windows, "bucket long, parcel binary"),
        skewed_buckets,
        ["bucket"],
        "left",
    )
    matches = find_matches(
        payloads.withColumn("part", F.pmod(F.xxhash64("parcel"), "parts"))
    )
    if second_buckets:
        unresolved = matches.filter(F.col("parcel").isNotNull()).withColumn(
            "part", F.lit(None).cast("long")
        )
        matches = matches.union(find_matches(unresolved))
    return matches.filter(F.col("start").isNotNull())


def _bucket_count(texts: DataFrame, config: SubstringDedupConfig) -> int:
    """Return a bucket count large enough for the estimated shuffle volume and to give every task some buckets."""
    estimated_words = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) / BYTES_PER_WORD
    windows_per_super_kmer = (config.window_words - config.minimiser_words + 2) / 2
    shuffled_words = estimated_words * (
        1 + (config.window_words - 1) / windows_per_super_kmer
    )
    return max(
        math.ceil(shuffled_words / config.bucket_words),
        4 * get_shuffle_partitions(texts.sparkSession),
    )


def _assign_buckets(
    windows: Windows, minimiser_words: int, num_buckets: int
) -> np.ndarray:
    return (mix64(windows.minimisers(minimiser_words)) % np.uint64(num_buckets)).astype(
        np.int64
    )


def _find_bucket_duplicates(
    group: pa.Table, width: int, second_buckets: int
) -> pa.Table:
    """Return a bucket's duplicate spans. For a salted part, also emit its first occurrences for the second pass."""
    windows = Windows.of_parcels(group["parcel"], width)
    is_duplicate = windows.repeated()
    _, spans = windows.only(is_duplicate).runs()
    matches = pa.table(
        {name: np.ascontiguousarray(spans[name]) for name in spans.dtype.names}
    )
    if group["part"][0].is_valid:
        unresolved = windows.only(~is_duplicate)
        payloads = pa.table(
            unresolved.parcels(_assign_buckets(unresolved, width, second_buckets))
        )
    else:
        payloads = pa.schema(
            {"bucket": pa.int64(), "parcel": pa.binary()}
        ).empty_table()
    return pa.concat_tables([matches, payloads], promote_options="default")


def _remove_spans_from_batches(batches: Batches) -> Batches:
    span_list_type = pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))
    for batch in split_batches_by_bytes(batches, BATCH_BYTES):
        rows = map(
            _remove_spans,
            batch["text"].to_pylist(),
            (spans.values for spans in batch["stretches"]),
        )
        n_words, n_removed, removed, texts = zip(*rows, strict=True)
        counts = {"doc_id": batch["doc_id"], "n_words": n_words, "n_removed": n_removed}
        yield pa.record_batch(
            counts | {"removed": pa.array(removed, span_list_type), "text": texts}
        )


def _remove_spans(
    text: bytes, stretches: pa.StructArray | None
) -> tuple[int, int, list[tuple[int, int]], bytes]:
    data = np.frombuffer(text, np.uint8)
    word_starts, _ = true_spans((data != 0x20) & ((data < 0x09) | (data > 0x0D)))
    if stretches is None:
        return len(word_starts), 0, [], text
    span_starts, lengths = (field.to_numpy() for field in stretches.flatten())
    starts, stops = true_spans(
        span_coverage_mask(span_starts, span_starts + lengths, len(word_starts))
    )
    offsets = np.append(word_starts, len(text))
    retained_ranges = zip(
        [0, *offsets[stops]], [*offsets[starts], len(text)], strict=True
    )
    spans = list(zip(starts.tolist(), stops.tolist(), strict=True))
    return (
        len(word_starts),
        int((stops - starts).sum()),
        spans,
        b"".join(text[start:stop] for start, stop in retained_ranges),
    )
