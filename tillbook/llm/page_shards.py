"""Store pages in bounded-size shards and count, per host, the pages that contain each word n-gram.

A shard is a single compressed value that is written once and never shuffled: derived results are shuffled to its
partition instead. A shard may hold pages from several hosts. Across shards, an n-gram is identified by a 64-bit
hash of its host and tokens.

Most n-grams occur in only one shard, and their hashes together would be larger than the text. Shards therefore first
compare a smaller set of anchors: identical n-grams share an anchor, as do most adjacent ones (winnowing; Schleimer,
Wilkerson and Aiken 2003). An n-gram is counted across shards only if its anchor also occurs in another shard.
"""

import math
from collections.abc import Callable
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    SpanHashes,
    lengths_to_offsets,
    span_coverage_mask,
    concat_ranges,
    run_bounds,
    run_start_mask,
    mix64,
)
from tillbook.llm.html_blocks import extract_candidate_blocks
from tillbook.llm.tasks import Batches, map_batches, map_groups, split_batches_by_bytes
from tillbook.primitives.grouping import union_all
from tillbook.primitives.scratch import (
    materialize_and_release_shuffle,
    materialize_bucketed,
)
from tillbook.session import get_shuffle_partitions

NGRAMS_PER_BUCKET = 2_000_000
# When most n-grams recur, their hashes are split into at most this many ranges and shuffled one range at a time.
HASH_RANGES = 3
# Shards are stored in groups large enough to limit the file count and small enough to balance across tasks.
SHARDS_PER_GROUP = 8
MAX_OPEN_SHARD_GROUPS = 64
BYTE_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)


class WordStream:
    """The concatenated tokens of a shard's pages that have both a host and text. `rows` holds their row indices.

    Each block ends with a separator token, so consecutive short blocks can form an n-gram. Each page ends with a
    unique sentinel, so no n-gram crosses a page boundary. Tokens are scoped by host. `runs` holds the n-gram hash
    for each position in `starts`.
    """

    def __init__(self, shard: pa.Table, length: int):
        self.rows = _comparable_row_indices(shard)
        self.length = length
        pages = shard.select(["host", "text"]).take(self.rows)
        self.hosts = pages["host"].combine_chunks()
        # Every token is followed by a space. Block and page terminators are empty tokens, so they never match a word.
        texts = [
            text.replace(b"\n", b"  ") + b"   "
            for text in pages["text"].cast(pa.binary()).to_pylist()
        ]
        self._text = b"".join(texts)
        self._bounds = np.append(
            0, np.flatnonzero(np.frombuffer(self._text, np.uint8) == ord(" ")) + 1
        )
        token_sizes = np.diff(self._bounds) - 1
        page_offsets = np.searchsorted(
            self._bounds, lengths_to_offsets([len(text) for text in texts])
        )
        self.page = np.repeat(np.arange(len(texts)), np.diff(page_offsets))
        self._is_word = token_sizes > 0
        self._page_ends = page_offsets[1:] - 1

        terminators = np.flatnonzero(~self._is_word)
        is_block_end = self._is_word[terminators - 1]
        self.block_bounds = np.append(
            0, (terminators - np.arange(len(terminators)))[is_block_end]
        )
        self.page_bounds = np.searchsorted(terminators[is_block_end], page_offsets)

        self.starts = np.flatnonzero(self.page[:-length] == self.page[length:])
        self._spans = SpanHashes(
            _hash_words(self._text, self._bounds[:-1], token_sizes)
        )
        self.runs = self._with_host(self._spans.of(self.starts, self.starts + length))

    @cached_property
    def anchors(self) -> np.ndarray:
        """The anchor of each n-gram: the minimum hash among its subspans of just over half its length."""
        window_size = _anchor_window_size(self.length)
        span_length = self.length - window_size + 1
        positions = np.arange(len(self.page) - span_length)
        hashes = self._spans.of(positions, positions + span_length)
        return self._with_host(
            reduce(
                np.minimum,
                (hashes[self.starts + offset] for offset in range(window_size)),
            )
        )

    def tokens(self) -> np.ndarray:
        """Encode the stream as integer ids that are equal if and only if the tokens are equal."""
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._text)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(self.page), buffers
        ).dictionary_encode()
        host_ids = (
            self.hosts.dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)[self.page]
        )
        token_ids = host_ids * len(words.dictionary) + words.indices.to_numpy()
        token_ids[self._page_ends] = -1 - np.arange(len(self.rows))
        return token_ids

    def words_in(self, selected_ngrams: np.ndarray) -> np.ndarray:
        """Return a mask of the words covered by any of the selected n-grams."""
        starts = self.starts[selected_ngrams]
        return span_coverage_mask(starts, starts + self.length, len(self.page))[
            self._is_word
        ]

    def may_recur(self, anchors: pa.Table) -> np.ndarray:
        """Flag the n-grams that may occur in another shard, given this shard's rows from `find_recurring_anchors`."""
        return _lookup_hash_results(self.anchors, anchors, "recurs")

    def totals(
        self, local_counts: np.ndarray, anchors: pa.Table, global_counts: pa.Table
    ) -> np.ndarray:
        """Return each n-gram's page count: from `count_pages_per_ngram` if it may recur, else from `local_counts`."""
        page_counts = local_counts.copy()
        is_candidate = self.may_recur(anchors)
        page_counts[is_candidate] = _lookup_hash_results(
            self.runs[is_candidate], global_counts, "totals"
        )
        return page_counts

    def _with_host(self, hashes: np.ndarray) -> np.ndarray:
        return mix64(hashes + _hashes(self.hosts)[self.page[self.starts]])


def build_page_shards(
    pages: DataFrame, shard_pages: int, shard_bytes: int
) -> DataFrame:
    """Parse the HTML in `text` into newline-separated blocks and materialize the pages as one row per `shard`.

    `content` holds the serialized pages with all their columns plus `in_article`, one byte per block. `listing`
    holds metadata for the pages in the shard's `WordStream`, in stream order. The table is bucketed by `pile`,
    the shard group id.
    """

    def build_shards(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, shard_bytes):
            for start in range(0, len(batch), shard_pages):
                yield _build_shard(pa.table(batch[start : start + shard_pages]))

    schema = "content binary, listing array<struct<host string, digest binary, in_article binary>>, words long"
    shards = map_batches(pages, build_shards, schema).withColumn(
        "shard", F.monotonically_increasing_id()
    )
    return materialize_bucketed(
        shards.withColumn("pile", _shard_group_id()),
        "pile",
        _shard_task_count(pages.sparkSession),
        MAX_OPEN_SHARD_GROUPS,
    )


def map_shards(
    shards: DataFrame,
    tables: list[DataFrame],
    func: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    """Call `func` on each shard, passing its pages and the rows of each table that match on `shard`."""
    tables = [shards.select("pile", "shard", "content"), *tables]
    columns = [table.columns for table in tables]

    def apply(group: pa.Table) -> pa.Table:
        shard, *others = (
            group.select(names).filter(pc.equal(group["part"], i))
            for i, names in enumerate(columns)
        )
        return func(_deserialize_shard(shard["content"][0]), *others)

    tagged_shards, *side_inputs = (
        table.withColumn("part", F.lit(i)) for i, table in enumerate(tables)
    )
    # A union preserves the partitioning its inputs share, so the groupBy needs no extra shuffle.
    copartitioned = (
        union_all(side_inputs)
        .withColumn("pile", _shard_group_id())
        .repartition(_shard_task_count(shards.sparkSession), "pile")
    )
    return (
        union_all([tagged_shards, copartitioned])
        .groupBy("pile", "shard")
        .applyInArrow(apply, schema)
    )


def find_recurring_anchors(shards: DataFrame, length: int) -> DataFrame:
    """Flag the anchors of each `shard` that also occur in another, with rare false positives and no false negatives.

    When ordered by `bucket`, a shard's `recurs` values align with its distinct anchors in ascending order.
    """
    estimated_anchors = _count_words(shards) * 2 / (_anchor_window_size(length) + 1)
    partition_func = partial(
        _partition_anchors,
        length=length,
        buckets=_bucket_count(shards.sparkSession, estimated_anchors),
    )
    bucketed = map_batches(
        shards.select("shard", "content"),
        partition_func,
        "shard long, bucket long, hashes array<int>",
    )
    schema = "shard long, bucket long, recurs array<boolean>"
    return materialize_and_release_shuffle(
        map_groups(
            bucketed, ["bucket"], _flag_recurring_anchors, schema, F.col("bucket")
        )
    )


def count_pages_per_ngram(
    shards: DataFrame, anchors: DataFrame, length: int
) -> DataFrame:
    """Count the pages across all shards, including duplicates, that contain each n-gram with a recurring anchor.

    When ordered by `bucket`, a shard's `totals` align with its distinct hashes of these n-grams in ascending order.
    """
    recurring_fraction = F.try_divide(
        F.sum(F.size(F.array_remove("recurs", False))), F.sum(F.size("recurs"))
    )
    hash_ranges = max(
        1, math.ceil(HASH_RANGES * (anchors.agg(recurring_fraction).first()[0] or 0))
    )
    per_range = _bucket_count(shards.sparkSession, _count_words(shards) / hash_ranges)

    def count_hash_range(hash_range: int) -> DataFrame:
        partition_func = partial(
            _partition_ngrams,
            length=length,
            hash_range=hash_range,
            hash_ranges=hash_ranges,
            per_range=per_range,
        )
        bucketed = map_shards(
            shards,
            [anchors],
            partition_func,
            "shard long, bucket long, hashes array<long>, pages array<int>",
        )
        return map_groups(
            bucketed,
            ["bucket"],
            _add_up,
            "shard long, bucket long, totals array<long>",
            F.col("bucket"),
        )

    return union_all(
        [
            materialize_and_release_shuffle(count_hash_range(hash_range))
            for hash_range in range(hash_ranges)
        ]
    )


def _count_words(shards: DataFrame) -> int:
    return shards.agg(F.sum("words")).first()[0] or 0


def _bucket_count(spark: SparkSession, num_hashes: float) -> int:
    return max(get_shuffle_partitions(spark), math.ceil(num_hashes / NGRAMS_PER_BUCKET))


def _anchor_window_size(length: int) -> int:
    """Return the number w of candidate anchors per n-gram. About 2 in w + 1 n-grams select a new anchor."""
    return math.ceil(length / 2)


def _shard_group_id() -> Column:
    """Return the group id of each `shard`, which is the id of the first shard in its group."""
    return F.col("shard") - F.col("shard") % SHARDS_PER_GROUP


def _shard_task_count(spark: SparkSession) -> int:
    """Return twice the shuffle partition count, since shard groups distribute less evenly than individual shards."""
    return 2 * get_shuffle_partitions(spark)


def _build_shard(pages: pa.Table) -> pa.RecordBatch:
    page_blocks = [extract_candidate_blocks(html) for html in pages["text"].to_pylist()]
    texts = pa.array(
        ["\n".join(block.text for block in blocks) for blocks in page_blocks],
        pa.string(),
    )
    flags = pa.array(
        [bytes(block.in_article for block in blocks) for blocks in page_blocks],
        pa.binary(),
    )
    shard = (
        pages.drop_columns("text")
        .append_column("text", texts)
        .append_column("in_article", flags)
    )
    content = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))
    with pa.ipc.new_stream(content, shard.schema, options=options) as writer:
        writer.write_table(shard)

    comparable_pages = (
        shard.select(["host", "text", "in_article"])
        .take(_comparable_row_indices(shard))
        .to_pylist()
    )
    entries = [
        (
            page["host"],
            xxhash.xxh3_128_digest(page["text"].encode()),
            page["in_article"],
        )
        for page in comparable_pages
    ]
    entry_type = pa.struct(
        {"host": pa.string(), "digest": pa.binary(), "in_article": pa.binary()}
    )
    listing = pa.array([entries], pa.list_(entry_type))
    num_words = sum(
        page["text"].count(" ") + len(page["in_article"]) for page in comparable_pages
    )
    return pa.record_batch(
        {
            "content": [content.getvalue().to_pybytes()],
            "listing": listing,
            "words": [num_words],
        }
    )


def _deserialize_shard(content: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(content.as_py()).read_all()


def _comparable_row_indices(shard: pa.Table) -> np.ndarray:
    return np.flatnonzero(
        pc.and_(
            pc.not_equal(shard["text"], ""), pc.not_equal(shard["host"], "")
        ).to_numpy()
    )


def _hashes(texts: pa.Array) -> np.ndarray:
    values = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(texts))


def _hash_words(text: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash each word in full by summing the hashes of its 8-byte chunks, each keyed by the remaining byte count."""
    uint64_view = np.ndarray(len(text) + 1, "<u8", text + bytes(8), strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            mix64(uint64_view[positions] & BYTE_MASKS.take(remaining, mode="clip"))
            + remaining.view(np.uint64)
        )

    hashes = hash_chunks(starts, sizes)
    long_words = np.flatnonzero(sizes > 8)
    extra_chunks = (sizes[long_words] - 1) // 8
    word_indices = np.repeat(long_words, extra_chunks)
    offsets = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
    np.add.at(
        hashes,
        word_indices,
        hash_chunks(starts[word_indices] + offsets, sizes[word_indices] - offsets),
    )
    return hashes


def _partition_anchors(batches: Batches, length: int, buckets: int) -> Batches:
    """Yield the low 32 bits of the distinct anchors per shard and bucket. The bucket id stands in for the high bits."""
    for batch in batches:
        for shard_id, content in zip(
            batch["shard"].to_pylist(), batch["content"], strict=True
        ):
            anchors = np.sort(WordStream(_deserialize_shard(content), length).anchors)
            distinct = anchors[run_start_mask(anchors)]
            yield _group_by_bucket(
                shard_id,
                _assign_buckets(distinct, buckets),
                hashes=distinct.astype(np.int32),
            )


def _partition_ngrams(
    shard: pa.Table,
    anchors: pa.Table,
    length: int,
    hash_range: int,
    hash_ranges: int,
    per_range: int,
) -> pa.Table:
    """Return the distinct hashes and page counts of the n-grams that may recur, per bucket in the hash range."""
    stream = WordStream(shard, length)
    buckets = _assign_buckets(stream.runs, hash_ranges * per_range)
    candidates = np.flatnonzero(
        stream.may_recur(anchors) & (buckets // per_range == hash_range)
    )
    candidates = candidates[np.argsort(stream.runs[candidates], kind="stable")]
    first_per_page = candidates[
        run_start_mask(stream.runs[candidates], stream.page[stream.starts[candidates]])
    ]
    ngram_bounds = run_bounds(stream.runs[first_per_page])
    distinct = first_per_page[ngram_bounds[:-1]]
    columns = {
        "hashes": stream.runs[distinct].view(np.int64),
        "pages": np.diff(ngram_bounds).astype(np.int32),
    }
    return pa.table(
        _group_by_bucket(anchors["shard"].to_numpy()[:1], buckets[distinct], **columns)
    )


def _assign_buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (((hashes >> 32) * buckets) >> 32).astype(np.int64)


def _group_by_bucket(
    shard: int | np.ndarray, buckets: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Return one row per bucket for the shard, collecting each column into a list. `buckets` must be ascending."""
    bounds = run_bounds(buckets).astype(np.int32)
    lists = {
        name: pa.ListArray.from_arrays(bounds, values)
        for name, values in columns.items()
    }
    return pa.record_batch(
        {
            "shard": np.repeat(shard, len(bounds) - 1),
            "bucket": buckets[bounds[:-1]],
            **lists,
        }
    )


def _flag_recurring_anchors(bucket: pa.Table) -> pa.Table:
    _, anchor_ids = np.unique(
        pc.list_flatten(bucket["hashes"]).to_numpy(), return_inverse=True
    )
    return _attach_hash_results(
        bucket, "recurs", np.bincount(anchor_ids)[anchor_ids] > 1
    )


def _add_up(bucket: pa.Table) -> pa.Table:
    _, ngram_ids = np.unique(
        pc.list_flatten(bucket["hashes"]).to_numpy(), return_inverse=True
    )
    totals = np.bincount(ngram_ids, pc.list_flatten(bucket["pages"]).to_numpy()).astype(
        np.int64
    )
    return _attach_hash_results(bucket, "totals", totals[ngram_ids])


def _attach_hash_results(
    bucket: pa.Table, column: str, results: np.ndarray
) -> pa.Table:
    """Return the bucket's rows with `hashes` replaced by a list column holding one result per hash."""
    bounds = lengths_to_offsets(
        pc.list_value_length(bucket["hashes"]).to_numpy()
    ).astype(np.int32)
    return bucket.select(["shard", "bucket"]).append_column(
        column, pa.ListArray.from_arrays(bounds, results)
    )


def _lookup_hash_results(
    hashes: np.ndarray, results: pa.Table, column: str
) -> np.ndarray:
    """Look up the result for each of a shard's hashes. `results` aligns with its distinct hashes in ascending order."""
    _, indices = np.unique(hashes, return_inverse=True)
    return pc.list_flatten(results.sort_by("bucket")[column]).to_numpy()[indices]
