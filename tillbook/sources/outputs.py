"""Route rows to multiple outputs in a single partitioned write."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillbook.primitives.files import FileSystemClient

OUTPUT_COLUMN = "output"


@dataclass(frozen=True)
class PartitionedOutputs:
    """A Parquet directory with one partition per output, at ``<path>/output=<name>``.

    Rows are computed once without caching, and all outputs are written in the same commit.
    Reading one output scans only its partition. An output with no rows reads as an empty DataFrame.
    """

    spark: SparkSession
    path: str
    schemas: Mapping[str, StructType]

    def overwrite(self, df: DataFrame, output_name: Column) -> None:
        """Overwrite all outputs, routing rows by `output_name`. Raises if the directory contains anything else."""
        FileSystemClient(self.spark).require_replaceable(
            self.path, f"{OUTPUT_COLUMN}=*"
        )
        routed_df = df.withColumn(OUTPUT_COLUMN, output_name).select(
            *self._combined_schema().names
        )
        routed_df.write.partitionBy(OUTPUT_COLUMN).option(
            "partitionOverwriteMode", "static"
        ).parquet(self.path, mode="overwrite")

    def read(self, name: str) -> DataFrame:
        return (
            self.read_all()
            .filter(F.col(OUTPUT_COLUMN) == name)
            .select(*self.schemas[name].names)
        )

    def read_all(self) -> DataFrame:
        """Read all rows with their output name. Columns missing from an output are null."""
        return self.spark.read.schema(self._combined_schema()).parquet(self.path)

    def _combined_schema(self) -> StructType:
        fields = {
            field.name: field for schema in self.schemas.values() for field in schema
        }
        return StructType([*fields.values(), StructField(OUTPUT_COLUMN, StringType())])
