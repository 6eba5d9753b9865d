"""Write token ids to binary shards in training order.

Documents are hash-partitioned into streams of bounded size, and each stream is tokenized and packed into
fixed-length sequences. Sequences are numbered consecutively, and a keyed Feistel permutation maps each
number to a slot, which shuffles the corpus without a global sort. Slot ranges are written as shards with
a fixed stride, so a trainer can read sequentially and resume at any slot with a single seek.

    folder/shard-00000000.bin ...    little-endian token ids, `sequence_length` per slot
    folder/index/                    Parquet, one row per slot
    folder/manifest.json             written last; acts as the success marker for the shards
"""

import json
import math
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import lengths_to_offsets, run_bounds
from tillbook.llm.documents import document_key
from tillbook.llm.feistel import FeistelPermutation
from tillbook.llm.tasks import Batches, map_batches, split_batches_by_bytes
from tillbook.llm.tokens import BATCH_BYTES, Vocabulary, encodable_text
from tillbook.primitives.files import FileSystemClient
from tillbook.primitives.scratch import materialize_and_release_shuffle, sparing_disk
from tillbook.session import get_shuffle_partitions

MANIFEST_FILE = "manifest.json"
SEQUENCE_SCHEMA = "n_tokens long, doc_ids array<long>, ids binary"
INDEX_SCHEMA = "slot long, shard int, sequence_no long, n_tokens long, doc_ids array<long>, ids_crc32 long"


@dataclass(frozen=True)
class ShardingConfig:
    """Output layout settings. Shards are written in `passes` passes, each shuffling only the data it writes."""

    sequence_length: int = 2048
    sequences_per_shard: int = 8192
    key: int = 0
    stream_bytes: int = 4 << 20
    passes: int = 3

    def __post_init__(self):
        if (
            min(
                self.sequence_length,
                self.sequences_per_shard,
                self.stream_bytes,
                self.passes,
            )
            < 1
        ):
            raise ValueError("lengths, sizes and passes must be positive")


@dataclass(frozen=True)
class Manifest:
    """Metadata that a reader needs to locate any slot."""

    sequences: int
    sequence_length: int
    sequences_per_shard: int
    id_type: str
    end_id: int
    key: int

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.id_type).itemsize


def write_training_shards(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    config: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Write each document's token ids, followed by `end_id`, to shards in a new folder and return the index.

    The index has `slot`, `shard`, `byte_offset`, `sequence_no` (the position before shuffling), `n_tokens`,
    `doc_ids` (the documents that start in the sequence) and `ids_crc32` (a checksum of the stored bytes). Only
    the last sequence of a stream can have fewer than `sequence_length` tokens; it is padded with `end_id`.

    Null or empty text is encoded as just `end_id`, duplicate rows are kept, and empty input produces a
    manifest with no shards. Output is byte-identical for the same documents and key regardless of partitioning,
    so task retries after executor loss are idempotent. Long texts span as many sequences as needed,
    null document ids are listed as null, and other columns are ignored.
    """
    spark = docs.sparkSession
    fs = FileSystemClient(docs.sparkSession)
    if fs.exists(folder):
        raise FileExistsError(f"{folder} already exists")
    id_type = "<u2" if vocabulary.size <= 2**16 else "<u4"
    sequences = materialize_and_release_shuffle(
        _build_sequences(docs, vocabulary, config, id_type)
    )
    # Tasks hold ascending ranges of streams, so one count per task is enough to number the sequences globally.
    task_counts = dict(sequences.groupBy("task").count().collect())
    task_offsets = lengths_to_offsets(
        [task_counts.get(task, 0) for task in range(max(task_counts, default=0) + 1)]
    )
    num_sequences = int(task_offsets[-1])
    per_shard = config.sequences_per_shard
    manifest = Manifest(
        num_sequences,
        config.sequence_length,
        per_shard,
        id_type,
        vocabulary.end_id,
        config.key,
    )

    def assign_slots_in_range(
        start_slot: int, stop_slot: int, batches: Batches
    ) -> Batches:
        for batch in batches:
            sequence_numbers = (
                task_offsets[batch["task"].to_numpy()] + batch["place"].to_numpy()
            )
            slots = FeistelPermutation(num_sequences, config.key).forward(
                sequence_numbers
            )
            numbered = batch.select(["n_tokens", "doc_ids", "ids"]).append_column(
                "sequence_no", pa.array(sequence_numbers)
            )
            yield numbered.append_column("slot", pa.array(slots)).filter(
                (start_slot <= slots) & (slots < stop_slot)
            )

    fs.make_folder(folder)
    num_shards = max(1, math.ceil(num_sequences / per_shard))
    shards_per_pass = math.ceil(num_shards / config.passes)
    for first_shard in range(0, num_shards, shards_per_pass):
        assign_slots = partial(
            assign_slots_in_range,
            first_shard * per_shard,
            (first_shard + shards_per_pass) * per_shard,
        )
        with_slots = map_batches(
            sequences, assign_slots, f"{SEQUENCE_SCHEMA}, sequence_no long, slot long"
        )
        sharded = with_slots.withColumn(
            "shard", F.expr(f"int(slot div {per_shard})")
        ).repartitionById(shards_per_pass, "shard")
        index = map_batches(
            sharded.sortWithinPartitions("slot"),
            partial(_write, fs.uri(folder)),
            INDEX_SCHEMA,
        )
        with sparing_disk(spark):
            index.write.mode("append").parquet(f"{folder}/index")
    fs.write_text(f"{folder}/{MANIFEST_FILE}", json.dumps(asdict(manifest), indent=1))

    byte_offset = (F.col("slot") % per_shard * manifest.stride).alias("byte_offset")
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")
    return index.select(
        "slot", "shard", byte_offset, "sequence_no", "n_tokens", "doc_ids", "ids_crc32"
    )


def read_sequences(folder: str, start_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order from `start_slot`, without Spark. `folder` is a URI or an absolute path."""
    fs, path = FileSystem.from_uri(folder)
    with fs.open_input_stream(f"{path}/{MANIFEST_FILE}") as stream:
        manifest = Manifest(**json.loads(stream.read()))
    per_shard = manifest.sequences_per_shard
    stride = manifest.stride
    for shard, slots in groupby(
        range(start_slot, manifest.sequences), lambda slot: slot // per_shard
    ):
        with fs.open_input_file(f"{path}/{shard_name(shard)}") as shard_file:
            for slot in slots:
                yield np.frombuffer(
                    shard_file.read_at(stride, slot % per_shard * stride),
                    manifest.id_type,
                )


def shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def _build_sequences(
    docs: DataFrame, vocabulary: Vocabulary, config: ShardingConfig, id_type: str
) -> DataFrame:
    total_bytes = (
        docs.agg(F.sum(F.zeroifnull(F.octet_length("text")) + 1)).first()[0] or 1
    )
    num_streams = math.ceil(total_bytes / config.stream_bytes)
    doc_hash = F.xxhash64(F.lit(config.key), document_key())
    stream_id = F.pmod(doc_hash, F.lit(num_streams))
    texts = docs.select(
        stream_id.alias("stream"),
        doc_hash.alias("draw"),
        F.col("doc_id").cast("long"),
        encodable_text(),
    )
    num_tasks = min(num_streams, get_shuffle_partitions(docs.sparkSession))
    partitioned = texts.withColumn(
        "task", F.expr(f"int(stream * {num_tasks} div {num_streams})")
    ).repartitionById(num_tasks, "task")

    def pack_sequences(batches: Batches) -> Batches:
        for task, task_batches in _group_sorted_batches(
            split_batches_by_bytes(batches, BATCH_BYTES), "task"
        ):
            offset = 0
            for _, stream_batches in _group_sorted_batches(task_batches, "stream"):
                for sequences in _split_into_sequences(
                    stream_batches, vocabulary, config.sequence_length, id_type
                ):
                    positions = pa.array(np.arange(offset, offset + len(sequences)))
                    offset = offset + len(sequences)
                    yield sequences.append_column(
                        "task", pa.repeat(task, len(positions))
                    ).append_column("place", positions)

    sorted_texts = partitioned.sortWithinPartitions("stream", "draw", "doc_id")
    return map_batches(
        sorted_texts, pack_sequences, f"{SEQUENCE_SCHEMA}, task long, place long"
    )


def _split_into_sequences(
    batches: Batches, vocabulary: Vocabulary, length: int, id_type: str
) -> Batches:
    """Yield sequences as they fill, buffering leftover tokens and the ids of documents that start in them."""
    token_ids, doc_ids, doc_starts = (
        np.zeros(0, id_type),
        pa.array([], pa.int64()),
        np.zeros(0, np.int64),
    )

    def build_batch(num_sequences: int) -> pa.RecordBatch:
        offsets = np.arange(num_sequences + 1) * length
        padded = np.pad(
            token_ids[: offsets[-1]],
            (0, max(0, offsets[-1] - len(token_ids))),
            constant_values=vocabulary.end_id,
        )
        columns = {
            "n_tokens": np.diff(np.minimum(offsets, len(token_ids))),
            "doc_ids": pa.ListArray.from_arrays(
                np.searchsorted(doc_starts, offsets).astype(np.int32), doc_ids
            ),
            "ids": pa.array(
                [
                    sequence.tobytes()
                    for sequence in padded.reshape(num_sequences, length)
                ],
                pa.binary(),
            ),
        }
        return pa.record_batch(columns)

    for batch in batches:
        new_token_ids, text_offsets = vocabulary.encode(batch["text"])
        doc_ids, doc_starts = pa.concat_arrays([doc_ids, batch["doc_id"]]), np.append(
            doc_starts, len(token_ids) + text_offsets[:-1]
        )
        token_ids = np.append(token_ids, new_token_ids.astype(id_type))
        if num_full := len(token_ids) // length:
            yield build_batch(num_full)
            next_doc = int(np.searchsorted(doc_starts, num_full * length))
            token_ids, doc_ids, doc_starts = (
                token_ids[num_full * length :],
                doc_ids[next_doc:],
                doc_starts[next_doc:] - num_full * length,
            )
    if len(token_ids):
        yield build_batch(1)


def _write(folder: str, batches: Batches) -> Batches:
    """Stream each shard to a hidden temporary file, yielding its index rows, and rename the file once complete."""
    fs, path = FileSystem.from_uri(folder)
    for shard, shard_batches in _group_sorted_batches(batches, "shard"):
        temp_path = f"{path}/_pending-{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as shard_file:
            for batch in shard_batches:
                records = batch["ids"].to_pylist()
                shard_file.writelines(records)
                index_batch = batch.select(
                    ["slot", "shard", "sequence_no", "n_tokens", "doc_ids"]
                )
                yield index_batch.append_column(
                    "ids_crc32", pa.array(map(zlib.crc32, records), pa.int64())
                )
        fs.move(temp_path, f"{path}/{shard_name(shard)}")


def _group_sorted_batches(
    batches: Batches, column: str
) -> Iterator[tuple[int, Batches]]:
    """Group batches already sorted by `column` into (key, batch slices) pairs."""
    keyed_slices = (
        (batch[column][start].as_py(), batch[start:stop])
        for batch in batches
        for start, stop in pairwise(run_bounds(batch[column].to_numpy()).tolist())
    )
    return (
        (key, map(itemgetter(1), group))
        for key, group in groupby(keyed_slices, itemgetter(0))
    )
