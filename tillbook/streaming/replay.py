"""Backfill a streaming job from stored tables, splitting the input into waves to keep micro-batches small."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.primitives.files import FileSystemClient
from tillbook.session import run_concurrently
from tillbook.streaming.job import StreamJob, read_folder_stream

DEFAULT_NUM_WAVES = 3
WAVE_COLUMN = "wave"


def assign_waves_by_range(
    df: DataFrame, column: str, num_waves: int = DEFAULT_NUM_WAVES
) -> DataFrame:
    """Assign rows to waves of roughly equal size in ascending order of `column`. Equal values share a wave."""
    (quantiles,) = df.agg(
        F.percentile_approx(column, [i / num_waves for i in range(1, num_waves)]).cast(
            "array<string>"
        )
    ).first()
    bounds = [
        F.lit(quantile).cast(df.schema[column].dataType) for quantile in quantiles or []
    ]
    return df.withColumn(
        WAVE_COLUMN,
        sum(
            (F.when(F.col(column) > bound, 1).otherwise(0) for bound in bounds),
            F.lit(0),
        ),
    )


def assign_waves_by_hash(
    df: DataFrame, *keys: Column | str, num_waves: int = DEFAULT_NUM_WAVES
) -> DataFrame:
    """Assign rows to waves by hashing `keys` (all columns by default), ignoring time order."""
    return df.withColumn(
        WAVE_COLUMN, F.pmod(F.xxhash64(*(keys or df.columns)), F.lit(num_waves))
    )


def replay(
    job: StreamJob, sources: Sequence[DataFrame], num_waves: int = DEFAULT_NUM_WAVES
) -> DataFrame:
    """Replay every row of `sources` through the job and return its result.

    Each source must have a `wave` column and becomes one of the job's input streams. The job stops after
    each wave and resumes from its checkpoint for the next.
    """
    spark, fs = job.spark, FileSystemClient(job.spark)
    input_folders = [f"{job.root}/inbox-{i}" for i in range(len(sources))]
    with fs.temporary_folder(job.root) as staging_folder:
        writes = [
            partial(
                source.write.parquet, f"{staging_folder}/{i}", partitionBy=WAVE_COLUMN
            )
            for i, source in enumerate(sources)
        ]
        run_concurrently(spark, writes)
        for wave in range(num_waves):
            streams = []
            for index, (source, input_folder) in enumerate(
                zip(sources, input_folders, strict=True)
            ):
                df, partition_path = (
                    source.drop(WAVE_COLUMN),
                    f"{staging_folder}/{index}/{WAVE_COLUMN}={wave}",
                )
                if not fs.exists(partition_path):
                    df.limit(0).write.parquet(partition_path)
                fs.make_folder(input_folder)
                fs.rename(partition_path, f"{input_folder}/{WAVE_COLUMN}-{wave}")
                streams.append(
                    read_folder_stream(
                        spark,
                        input_folder,
                        df.schema,
                        bounded=not job.needs_whole_deliveries,
                    )
                )
            job.start(*streams).awaitTermination()
    return job.result()
