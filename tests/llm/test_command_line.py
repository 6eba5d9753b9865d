"""Tests that the CLI commands write the operators' actual outputs."""

import pytest

from tillbook.llm.__main__ import main
from tillbook.llm.training_order import read_sequences


@pytest.mark.parametrize(
    ("command", "column"),
    [
        ("substring-dedup", "removed"),
        ("fingerprints", "sketch"),
        ("chat", "loss_start"),
    ],
)
def test_command_writes_output_table(spark, small_tables, tmp_path, command, column):
    main([command, small_tables, str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).select(column).dropna().count() > 0


def test_shards_are_written_to_output_directory(spark, small_tables, tmp_path):
    main(["shards", small_tables, str(tmp_path / "out")])
    assert {len(sequence) for sequence in read_sequences(str(tmp_path / "out"))} == {
        2048
    }
