"""Denormalized ledger of all sales and cancellations, partitioned by month."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillbook import schemas
from tillbook.operators.revenue import LEDGER_COLUMNS
from tillbook.primitives.files import FileSystemClient
from tillbook.session import configured

LEDGER_SCHEMA = schemas.build_schema(
    *LEDGER_COLUMNS, month=StringType(), kind=StringType()
)
# Spark sizes tasks by compressed bytes. Entries repeat header and product fields, so they are much larger uncompressed.
BYTES_PER_TASK = 16 * 2**20


@dataclass(frozen=True)
class MonthlyLedger:
    """Parquet storage for the output of `tillbook.operators.revenue.build_ledger_entries`."""

    spark: SparkSession
    path: str
    task_bytes: int = BYTES_PER_TASK

    def write(self, entries: DataFrame) -> None:
        """Overwrite the whole ledger. Raises if the target folder has unrelated contents."""
        FileSystemClient(self.spark).require_replaceable(self.path, "month=*")
        self._overwrite(entries, "static")

    def replace_month(self, entries: DataFrame, month: str) -> None:
        """Overwrite one month's partition with its rows from `entries`, leaving other partitions untouched.

        The new files are staged and committed only once all of them are written.
        """
        fs = FileSystemClient(self.spark)
        partition_path = f"{self.path}/month={month}"
        old_files = fs.glob(f"{partition_path}/part-*")
        self._overwrite(entries.filter(F.col("month") == month), "dynamic")
        # Dynamic partition overwrite skips a month with no incoming rows, so clear it explicitly.
        if old_files and fs.glob(f"{partition_path}/part-*") == old_files:
            entries.drop("month").limit(0).write.parquet(
                partition_path, mode="overwrite"
            )

    def read(self, month: str | None = None) -> DataFrame:
        """Read the whole ledger, or only the partition for `month`."""
        df = (
            self.spark.read.schema(LEDGER_SCHEMA)
            .parquet(self.path)
            .select(*LEDGER_COLUMNS)
        )
        return df if month is None else df.filter(F.col("month") == month)

    def _overwrite(self, entries: DataFrame, overwrite_mode: str) -> None:
        """Write about `task_bytes` per task, so each task's sort stays bounded as the ledger grows.

        Rebalancing splits large months and coalesces small ones. Upstream joins become shuffled hash joins
        when every partition of the smaller side is under the threshold, which avoids sorting the lines.
        """
        spark_conf = {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(self.task_bytes),
            "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": str(
                4 * self.task_bytes
            ),
        }
        writer = entries.hint("rebalance", "month").write.partitionBy("month")
        with configured(entries.sparkSession, spark_conf):
            writer.option("partitionOverwriteMode", overwrite_mode).parquet(
                self.path, mode="overwrite"
            )
