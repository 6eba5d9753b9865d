"""Intermediate results, kept in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillbook.errors import TillbookError
from tillbook.primitives.files import FileSystemClient
from tillbook.session import configured, is_local

ROW_GROUP_BYTES = 128 << 20

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise TillbookError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _session_folder(spark, Path(tempfile.gettempdir()).as_uri())


def new_work_folder(spark: SparkSession, job: str) -> str:
    """Return a unique default output path for a job."""
    return f"{get_shared_folder(spark)}/{job}-{uuid.uuid4().hex}"


def session_folder(spark: SparkSession) -> str:
    """Return this session's folder on shared storage, which is deleted when the application ends."""
    return _session_folder(spark, get_shared_folder(spark))


@cache
def _session_folder(spark: SparkSession, parent: str) -> str:
    return FileSystemClient(spark).session_folder(parent)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that `materialize` created inside the block."""
    with FileSystemClient(spark).temporary_folder(get_shared_folder(spark)) as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write the rows to a Parquet table that lasts until the application or the `scratch_scope` ends.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, the table
    supports column pruning and provides size statistics for join planning. It is read back with
    `spark`, which defaults to the DataFrame's own session.
    """
    spark = spark or rows.sparkSession
    path = f"{_scope.get() or session_folder(spark)}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def sparing_disk(spark: SparkSession) -> AbstractContextManager[None]:
    """Reduce disk usage within the block by compressing with zstd and deleting shuffle files after each job."""
    settings = {
        "spark.sql.parquet.compression.codec": "zstd",
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    }
    return configured(spark, settings)


def materialize_and_release_shuffle(rows: DataFrame) -> DataFrame:
    """Materialize the result of a large shuffle and delete its shuffle files."""
    with sparing_disk(rows.sparkSession):
        return materialize(rows)


def materialize_bucketed(
    rows: DataFrame, key: str, buckets: int, keys_per_task: int
) -> DataFrame:
    """Like `materialize_and_release_shuffle`, but bucket the table so that grouping by `key` needs no shuffle.

    A task with at most `keys_per_task` keys uses concurrent file writers instead of sorting its rows, and the
    writers share one row group's memory budget. The table is dropped from the catalog once it has been opened.
    """
    spark = rows.sparkSession
    table_name = f"scratch_{uuid.uuid4().hex}"
    settings = {
        "spark.sql.maxConcurrentOutputFileWriters": str(keys_per_task + 1),
        "spark.sql.sources.bucketing.maxBuckets": str(max(buckets, 100_000)),
    }
    options = {
        "parquet.block.size": ROW_GROUP_BYTES // keys_per_task,
        "parquet.page.size.row.check.min": 1,
    }
    writer = rows.write.bucketBy(buckets, key).options(**options)
    with sparing_disk(spark), configured(spark, settings):
        writer.saveAsTable(
            table_name,
            format="parquet",
            path=f"{_scope.get() or session_folder(spark)}/{table_name}",
        )
        try:
            # A union ignores the bucketing of columns that are still qualified by their table name.
            return spark.table(table_name).toDF(*rows.columns)
        finally:
            spark.sql(f"DROP TABLE {table_name}")
