"""Base class and helpers for checkpointed streaming jobs with exactly-once writes.

Each job stores its tables in a warehouse and commits one version per micro-batch, so readers see all
tables as of the same micro-batch. When Spark retries a micro-batch after a restart, it is either already
committed and skipped, or the earlier attempt left no visible changes.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from tillbook.errors import StageNotReady
from tillbook.primitives.scratch import materialize, scratch_scope
from tillbook.session import (
    SHUFFLE_PARTITIONS,
    ROCKSDB_STATE_STORE_CONF,
    configured,
    get_shuffle_partitions,
)
from tillbook.settings import DEFAULTS, Settings
from tillbook.sources.tables import open_warehouse
from tillbook.sources.warehouse import DraftVersion

BYTES_PER_TASK = 128 << 20
# A version stays readable for this many micro-batches before its superseded folders are deleted.
KEPT_VERSIONS = 10


def read_folder_stream(
    spark: SparkSession, folder: str, schema: StructType | None, *, bounded: bool = True
) -> DataFrame:
    """Stream a folder recursively as Parquet, or as text if there is no schema. Files must arrive atomically.

    If `bounded`, a backlog is processed oldest file first, in micro-batches of about one task per shuffle partition.
    """
    reader = spark.readStream.option("recursiveFileLookup", True)
    if bounded:
        reader = reader.option(
            "maxBytesPerTrigger", BYTES_PER_TASK * get_shuffle_partitions(spark)
        )
    return reader.schema(schema).parquet(folder) if schema else reader.text(folder)


class StreamJob(ABC):
    """A job that stores its checkpoint and tables under `root` and resumes when restarted with the same root."""

    output_mode = "update"
    # Whether files that arrive together must stay in one micro-batch, which rules out a rate-limited stream.
    needs_whole_deliveries = False

    def __init__(self, spark: SparkSession, root: str, settings: Settings = DEFAULTS):
        self.spark = spark
        self.root = root
        self.settings = settings
        self.warehouse = open_warehouse(spark, root)

    @abstractmethod
    def plan(self, *streams: DataFrame) -> DataFrame:
        """Build the job's streaming query, including any stateful operations."""

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        """Apply the micro-batch transformations shared by all output tables. The result is materialized once."""
        return batch_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, draft: DraftVersion) -> None:
        """Update the tables with one micro-batch returned by `reduce`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main output as of the latest commit."""

    def table(self, name: str) -> DataFrame:
        return self.warehouse.live()[name]

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``; without one, process the backlog and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.plan(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.process)
        )
        # The state store and partition count are fixed on first start. The session's store config takes precedence.
        state_store_conf = {
            name: self.spark.conf.get(name, None) or value
            for name, value in ROCKSDB_STATE_STORE_CONF.items()
        }
        with configured(
            self.spark,
            state_store_conf
            | {SHUFFLE_PARTITIONS: str(get_shuffle_partitions(self.spark))},
        ):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.root}/checkpoint"
            )

    def process(self, micro_batch: DataFrame, batch_id: int) -> None:
        live = self.warehouse.live()
        last_batch_id = live.notes.get("micro_batch", -1)
        if batch_id not in (last_batch_id, last_batch_id + 1) or (
            live and last_batch_id < 0
        ):
            raise StageNotReady(
                f"the tables in {self.root} do not belong to its checkpoint; give the job a new folder"
            )
        with scratch_scope(self.spark):
            # Streaming state advances only when the batch is evaluated, so materialize it even on a retry.
            # Read it back with the job's session, because the stream's session has adaptive execution disabled.
            batch_df = materialize(self.reduce(micro_batch), self.spark)
            if batch_id > last_batch_id:
                with self.warehouse.update() as draft:
                    self.apply(batch_df, draft)
                    draft.notes["micro_batch"] = batch_id
        self.warehouse.discard_superseded(KEPT_VERSIONS)
