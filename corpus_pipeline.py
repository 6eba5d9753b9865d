"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

`TABLES` contains ``documents.parquet`` and ``labels.parquet``. Each stage takes the session, the previous stage's
output, and that directory. Its result is written to Parquet and read back, so an executor failure loses at most
one stage's work, and an interrupted run resumes after the last completed stage.

All stages except the last preserve their input columns, regardless of column names. In every stage, null text is
treated as empty, a null id or source is treated as a regular value, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm import exact_dedup, mixing, packing, simhash, toxicity
from tillbook.llm.queries import fit_toxicity_tagger
from tillbook.llm.tokens import Vocabulary
from tillbook.primitives.files import FileSystemClient
from tillbook.primitives.scratch import scratch_scope, new_work_folder
from tillbook.session import build_session
from tillbook.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a toxic span, using a tagger fitted on the labels in `sf_dir`."""
    return toxicity.drop_toxic(docs, fit_toxicity_tagger(spark, sf_dir))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. Keep the longest text, breaking ties by smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster (3-word shingles, Hamming distance <= 3)."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources by resampling. A document appears once each time it is sampled, with its original id."""
    return mixing.resample_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences of at most 2048 tokens; `copy_no` distinguishes repeats of a document."""
    return packing.pack_documents(docs, Vocabulary.load(spark))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final result.

    Each stage is written under its name in `output`, which defaults to a new shared directory. Stages already
    completed there are skipped, so use a new `output` for new input.
    """
    fs = FileSystemClient(spark)
    output = output or new_work_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not fs.exists(f"{output}/{name}"):
            with scratch_scope(spark), fs.temporary_folder(output) as staging_dir:
                stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}")
                fs.rename(f"{staging_dir}/{name}", f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument("tables")
    parser.add_argument("output")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.tables, arguments.output)
