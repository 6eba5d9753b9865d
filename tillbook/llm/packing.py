"""Pack documents into training sequences using hierarchical best-fit bin packing.

Only documents longer than a sequence are split (Ding et al., ICML 2024). The chunks are hash-partitioned into
groups of bounded size, and each group is packed independently with best-fit decreasing. Nearly full bins are
final. Underfull bins are promoted as items to the next level of a tree, where they are packed with those of
neighboring groups in the same way, until one group remains. Only lengths are shuffled, never tokens.

A group promotes only its `group_size // fan_in` emptiest underfull bins. Two bins can merge only if one is at most
half full, and best fit leaves at most one such bin per group. The cap therefore adds no sequences as long as it
exceeds `fan_in` times the tree height: anything that fits in an unpromoted bin also fits in a promoted one.
"""

import math
import zlib
from bisect import bisect_left, insort
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import concat_ranges
from tillbook.llm.documents import result_key, document_key
from tillbook.llm.tasks import Batches, map_batches, map_groups, split_batches_by_bytes
from tillbook.llm.tokens import BATCH_BYTES, Vocabulary, encodable_text
from tillbook.primitives.grouping import count_copies, expand_copies, lookup_join
from tillbook.primitives.scratch import materialize

CHUNK_SCHEMA = (
    "doc_id long, text_hash long, piece int, start long, length long, ids_crc32 long"
)
BINS_PER_GROUP = 2**32


@dataclass(frozen=True)
class PackingConfig:
    """Settings for sequence packing.

    A bin is final once filled to the `nearly_full` fraction of `capacity`. Each task packs about `group_size` items.
    """

    capacity: int = 2048
    nearly_full: float = 0.99
    group_size: int = 20_000
    fan_in: int = 16

    def __post_init__(self):
        if self.capacity < 1 or not 2 <= self.fan_in <= self.group_size:
            raise ValueError(
                "packing needs a positive capacity and a fan-in from 2 to the group size"
            )


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Assign every document, followed by the end token, to sequences using best-fit packing.

    Returns one row per chunk: `doc_id`, `piece` (0-based chunk index), `start` (token offset in the document),
    `length`, `ids_crc32` (checksum of its token IDs as little-endian 32-bit integers), `sequence_id`, `offset`
    (position in the sequence, contiguous from 0), `copy_no` and `text_hash`. When a document is split, its
    short chunk comes first.

    Null or empty text is encoded as just the end token. Duplicate rows are all packed, with a 1-based `copy_no`.
    Ties in length are broken by a hash, so the result does not depend on input order or partitioning.
    Texts are not truncated, other columns are ignored, and empty input yields an empty result.
    """
    chunk_counts = materialize(
        count_copies(_pieces(docs, vocabulary, packing.capacity, with_ids=False))
    )
    n_chunks = chunk_counts.agg(F.sum("copies")).first()[0] or 0
    assignments = pack_items(expand_copies(chunk_counts), n_chunks, packing)
    return assignments.select(
        *assignments.drop("copy_no", "text_hash").columns, "copy_no", "text_hash"
    )


def pack_items(
    items: DataFrame, n_items: int, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Pack items into sequences, adding `sequence_id` and `offset` columns.

    Rows must be distinct, with a `length` between 1 and the capacity. `n_items` is the approximate row count.
    """
    items = items.drop("sequence_id", "offset")
    n_groups = max(1, math.ceil(n_items / packing.group_size))
    leaf_items = items.select(F.struct("*").alias("item"), F.col("length").cast("long"))
    levels = [
        _pack_groups(
            leaf_items.withColumn("group", F.pmod(F.xxhash64("item"), F.lit(n_groups))),
            packing,
        )
    ]
    while n_groups > 1:
        n_groups = math.ceil(n_groups / packing.fan_in)
        parent_group = F.expr(f"`group` div {packing.fan_in}").alias("group")
        underfull = levels[-1].filter(F.col("residue").isNotNull())
        bins = underfull.select(
            F.col("bin").alias("item"), F.col("residue").alias("length"), parent_group
        )
        levels.append(_pack_groups(bins, packing))

    packed = levels.pop()
    while levels:
        merges = packed.select(
            F.col("item").alias("bin"),
            F.col("bin").alias("into"),
            F.col("offset").alias("shift"),
        )
        packed = lookup_join(levels.pop(), merges, ["bin"], "left").select(
            "item",
            F.coalesce("into", "bin").alias("bin"),
            (F.col("offset") + F.zeroifnull("shift")).alias("offset"),
        )
    return packed.select("item.*", F.col("bin").alias("sequence_id"), "offset")


def build_packed_sequences(
    docs: DataFrame,
    assignments: DataFrame,
    vocabulary: Vocabulary,
    packing: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Build the sequences planned by `pack_documents`, returning `sequence_id`, token `ids` and chunk `lengths`."""
    chunks = _pieces(docs, vocabulary, packing.capacity, with_ids=True).select(
        result_key(), "piece", "ids"
    )
    positions = assignments.select(
        result_key(), "piece", "sequence_id", "offset", "length"
    )
    joined = lookup_join(
        positions, chunks.dropDuplicates(["key", "piece"]), ["key", "piece"]
    )
    parts = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    return joined.groupBy("sequence_id").agg(
        F.flatten(parts["ids"]).alias("ids"), parts["length"].alias("lengths")
    )


def best_fit(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, in order, to the fullest bin it fits in, and return the bin indices and offsets."""
    open_bins, bins, offsets, n_bins = [], [], [], 0
    for length in lengths:
        best_index = bisect_left(open_bins, (length, 0))
        if best_index < len(open_bins):
            remaining, bin_index = open_bins.pop(best_index)
        else:
            remaining = capacity
            bin_index = n_bins
            n_bins = n_bins + 1
        bins.append(bin_index)
        offsets.append(capacity - remaining)
        if remaining > length:
            insort(open_bins, (remaining - length, bin_index))
    return np.array(bins, np.int64), np.array(offsets, np.int64)


def _pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int, *, with_ids: bool
) -> DataFrame:
    def tokenize_and_chunk(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, BATCH_BYTES):
            ids, bounds = vocabulary.encode(batch["text"])
            counts = -(-np.diff(bounds) // capacity)
            row = np.repeat(np.arange(len(batch)), counts)
            chunk_index = concat_ranges(np.zeros_like(counts), counts)
            chunk_bounds = np.append(
                0, bounds[row + 1] - (counts[row] - 1 - chunk_index) * capacity
            )
            columns = {
                "doc_id": batch["doc_id"].take(row),
                "text_hash": batch["text_hash"].take(row),
                "piece": chunk_index.astype(np.int32),
                "start": chunk_bounds[:-1] - bounds[row],
                "length": np.diff(chunk_bounds),
                "ids_crc32": [
                    zlib.crc32(ids[start:stop])
                    for start, stop in pairwise(chunk_bounds.tolist())
                ],
            }
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(
                    chunk_bounds.astype(np.int32), ids.astype(np.int32)
                )
            yield pa.record_batch(columns)

    texts = docs.select(document_key(), encodable_text()).select("key.*", "text")
    return map_batches(
        texts,
        tokenize_and_chunk,
        f"{CHUNK_SCHEMA}, ids array<int>" if with_ids else CHUNK_SCHEMA,
    )


def _pack_groups(items: DataFrame, packing: PackingConfig) -> DataFrame:
    schema = f"{items.schema.toDDL()}, bin long, offset long, residue long"
    items = items.withColumn("tie", F.xxhash64("item"))
    return materialize(
        map_groups(
            items,
            ["group"],
            partial(_pack_group, packing=packing),
            schema,
            F.col("group"),
        )
    )


def _pack_group(items: pa.Table, packing: PackingConfig) -> pa.Table:
    """Assign each item a `bin` and `offset`. A promoted bin's first item stores the bin's total length in `residue`."""
    items = items.sort_by(
        [("length", "descending"), ("tie", "ascending")]
    ).drop_columns("tie")
    lengths = items["length"].to_numpy()
    if not 1 <= lengths[-1] <= lengths[0] <= packing.capacity:
        raise ValueError(f"lengths must be from 1 to {packing.capacity}")
    bins, offsets = best_fit(lengths.tolist(), packing.capacity)
    bin_loads = np.bincount(bins, lengths).astype(np.int64)

    # Promote the emptiest underfull bins, capped to keep the parent group within `group_size`. The rest are final.
    is_promoted = bin_loads < packing.nearly_full * packing.capacity
    is_promoted[
        np.argsort(bin_loads, kind="stable")[packing.group_size // packing.fan_in :]
    ] = False
    if pa.types.is_struct(items["item"].type):
        bin_ids = items["group"][0].as_py() * BINS_PER_GROUP + np.arange(len(bin_loads))
    else:
        bin_ids = items["item"].to_numpy()[offsets == 0]
    residues = pa.array(bin_loads[bins], mask=~(is_promoted[bins] & (offsets == 0)))
    return pa.table(
        [*items.columns, bin_ids[bins], offsets, residues],
        [*items.column_names, "bin", "offset", "residue"],
    )
