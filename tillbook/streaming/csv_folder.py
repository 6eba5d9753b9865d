"""Streaming ingestion of CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators import records
from tillbook.plans.ingest import INGEST_SCHEMAS, QUARANTINE, RAW
from tillbook.sources.csv_records import with_file_metadata, add_line_numbers
from tillbook.sources.warehouse import DraftVersion
from tillbook.streaming.job import StreamJob


class CsvRecordIngestion(StreamJob):
    """Parses a stream of `CSV_RECORDS` once, into the tables ``raw`` (typed), ``quarantine`` and ``ledger``."""

    def plan(self, stream: DataFrame) -> DataFrame:
        return stream

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return records.parse_records(batch_df, self.settings.null_tokens)

    def apply(self, batch_df: DataFrame, draft: DraftVersion) -> None:
        status = F.col("status")
        valid = batch_df.filter(status == records.OK).select(*INGEST_SCHEMAS[RAW].names)
        malformed = batch_df.filter(status.isin(records.BAD_LAYOUT, records.BAD_VALUE))
        malformed = malformed.select(*INGEST_SCHEMAS[QUARANTINE].names)
        draft.append_each(
            {
                RAW: valid,
                QUARANTINE: malformed,
                "ledger": records.summarize_files(batch_df),
            }
        )

    def result(self) -> DataFrame:
        ledger = self.table("ledger")
        return ledger.groupBy("file_name").agg(
            *[F.sum(name).alias(name) for name in ledger.columns[1:]]
        )


class CsvFileIngestion(CsvRecordIngestion):
    """Ingests CSV files read with ``spark.readStream.text(folder)`` into the same tables as `CsvRecordIngestion`."""

    def plan(self, stream: DataFrame) -> DataFrame:
        return with_file_metadata(stream)

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return super().reduce(add_line_numbers(batch_df))
