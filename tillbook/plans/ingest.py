"""Ingest CSV records: parse valid records into a typed raw table and quarantine malformed ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tillbook import schemas
from tillbook.operators import records
from tillbook.settings import DEFAULTS
from tillbook.sources.outputs import PartitionedOutputs

RAW = "raw"
QUARANTINE = "quarantine"
HEADERS = "headers"

_LINEAGE_SCHEMA = schemas.build_schema(
    "record_id", "file_name", "line_no", "status", status=StringType()
)
_UNPARSED_SCHEMA = StructType([*_LINEAGE_SCHEMA, *schemas.build_schema("record_text")])
INGEST_SCHEMAS = {
    RAW: StructType([*_LINEAGE_SCHEMA, *schemas.RAW_LINES]),
    QUARANTINE: _UNPARSED_SCHEMA,
    HEADERS: _UNPARSED_SCHEMA,
}


def ingest_records(
    records_df: DataFrame, path: str, null_tokens: Sequence[str] = DEFAULTS.null_tokens
) -> PartitionedOutputs:
    """Write each record to exactly one output, with its source file and line number.

    The ``raw`` output holds the typed fields. ``quarantine`` and ``headers`` keep the original text.
    """
    status = F.col("status")
    parsed_df = records.parse_records(records_df, null_tokens)
    outputs = PartitionedOutputs(records_df.sparkSession, path, INGEST_SCHEMAS)
    outputs.overwrite(
        parsed_df.withColumn(
            "record_text", F.when(status != records.OK, F.col("record_text"))
        ),
        F.when(status == records.OK, RAW)
        .when(status == records.HEADER, HEADERS)
        .otherwise(QUARANTINE),
    )
    return outputs
