"""Helpers for running Arrow functions on bounded-size batches and groups in Spark tasks."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import tillbook
from tillbook.llm.arrays import lengths_to_offsets, run_bounds
from tillbook.primitives.files import FileSystemClient
from tillbook.primitives.scratch import session_folder
from tillbook.session import get_shuffle_partitions

Batches = Iterator[pa.RecordBatch]

ARROW_BATCH_SIZE = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    _configure_session(df.sparkSession)

    def apply(batches: Batches) -> Batches:
        yield from func(batches)
        # Python workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(apply, schema)


def map_groups(
    df: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
    partition_index: Column | None = None,
) -> DataFrame:
    """Apply `func` to each group. The caller must ensure that group sizes are bounded.

    Groups are hash-partitioned by default. Given an integer `partition_index`, they are assigned round-robin by
    that value instead, which balances a small number of large groups more evenly.
    """
    _configure_session(df.sparkSession)

    def apply(group: pa.Table) -> pa.Table:
        return func(group.drop_columns("task"))

    num_partitions = get_shuffle_partitions(df.sparkSession)
    partition_id = F.pmod(
        F.xxhash64(*keys) if partition_index is None else partition_index,
        F.lit(num_partitions),
    ).cast("int")
    partitioned = df.withColumn("task", partition_id).repartitionById(
        num_partitions, "task"
    )
    return partitioned.groupBy(*keys, "task").applyInArrow(apply, schema)


def make_batch_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `func` to batches of column values."""
    _configure_session(spark)

    def apply(values: pa.Array) -> pa.Array:
        return func(values)

    return F.arrow_udf(apply, return_type)


def slice_by_bytes(texts: pa.Array, batch_bytes: int) -> list[slice]:
    """Split rows into evenly sized contiguous slices of about `batch_bytes`, not counting each slice's last text."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    slice_ids = offsets[:-1] * round(offsets[-1] / batch_bytes) // (offsets[-1] + 1)
    return [
        slice(start, stop) for start, stop in pairwise(run_bounds(slice_ids).tolist())
    ]


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], batch_bytes: int
) -> Batches:
    """Split each batch by the byte size of its `text` column."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in slice_by_bytes(batch["text"], batch_bytes)
        )


@cache
def _configure_session(spark: SparkSession) -> None:
    """Set the Arrow batch size unless it is already configured, and ship this library to the executors."""
    if spark.conf.get(ARROW_BATCH_SIZE, None) is None:
        spark.conf.set(ARROW_BATCH_SIZE, str(8 << 20))
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Make this library importable on executors, unless it was loaded from an archive Spark has already shipped."""
    package = Path(tillbook.__file__).parent
    if not package.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    fs = FileSystemClient(spark)
    path = f"{session_folder(spark)}/{package.name}-{uuid.uuid4().hex}.zip"
    fs.write_bytes(path, buffer.getvalue())
    spark.sparkContext.addPyFile(fs.uri(path))
