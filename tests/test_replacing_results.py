"""Tests that a job overwrites its previous output but never unrelated files in the output folder."""

import pytest
from pyspark.sql import functions as F

from tillbook.errors import TillbookError
from tillbook.plans.ledger import MonthlyLedger
from tillbook.sources.csv_files import write_csv
from tillbook.sources.outputs import PartitionedOutputs


def write_outputs(rows, folder):
    PartitionedOutputs(rows.sparkSession, folder, {"all": rows.schema}).overwrite(
        rows, F.lit("all")
    )


def write_ledger(rows, folder):
    MonthlyLedger(rows.sparkSession, folder).write(rows)


@pytest.mark.parametrize("write", [write_csv, write_outputs, write_ledger])
def test_overwrites_only_previous_output(spark, tmp_path, write):
    df = spark.range(1, numPartitions=1).withColumn("month", F.lit("2011-02"))
    output_dir = tmp_path / "result"
    write(df, str(output_dir))
    (output_dir / "_temporary").mkdir()
    write(df, str(output_dir))
    (part_file,) = output_dir.rglob("part-*")

    unrelated_file = output_dir / "notes.txt"
    unrelated_file.write_text("not a result")
    for invalid_path in (output_dir, unrelated_file):
        with pytest.raises(TillbookError, match="another folder"):
            write(df, str(invalid_path))
    assert unrelated_file.read_text() == "not a result" and part_file.exists()
