"""End-to-end tests for the corpus pipeline stages. The toxic terms are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import create_documents_df, make_edge_case_rows, generate_text
from tests.llm.test_toxicity import make_labelled_rows
from tests.support import assert_same_rows, create_df


def write_tables(spark, tables_dir, rows, labels):
    create_documents_df(spark, rows).write.parquet(f"{tables_dir}/documents.parquet")
    create_df(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{tables_dir}/labels.parquet"
    )
    return str(tables_dir)


def test_pipeline_chains_stages_and_resumes_after_interruption(
    spark, tmp_path, monkeypatch
):
    essay = generate_text("essay", 3_000)
    rows = [
        (1000 + doc_id, text, "web" if doc_id % 5 else "books")
        for doc_id, text, _ in make_labelled_rows()
    ]
    rows += [
        *make_edge_case_rows(2_000),
        (50, essay, None),
        (51, f"{essay} again"),
        (52, f"{generate_text(52, 90)} snarfle"),
    ]
    labels = [(1000 + doc_id, toxic) for doc_id, _, toxic in make_labelled_rows()]
    tables_dir = write_tables(spark, tmp_path, rows, labels)
    output_dir = str(tmp_path / "out")

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2])
    corpus_pipeline.run(spark, tables_dir, output_dir)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in stages[:2]] + stages[2:]
    )
    packed = corpus_pipeline.run(spark, tables_dir, output_dir)

    stage_outputs = [
        spark.read.parquet(f"{output_dir}/{name}") for name, _ in stages[:-1]
    ]
    assert all(
        docs.columns == create_documents_df(spark, []).columns for docs in stage_outputs
    )
    non_toxic, exact_deduped, near_deduped, mixed = (
        Counter(row.doc_id for row in docs.collect()) for docs in stage_outputs
    )
    assert set(Counter(row[0] for row in rows) - non_toxic) == {
        52,
        *(doc_id for doc_id, toxic in labels if toxic),
    }
    assert non_toxic - exact_deduped == Counter([1, 5, 6, 13, None])
    assert exact_deduped - near_deduped == Counter([4, 11, 51])
    assert set(mixed) < set(near_deduped) and max(mixed.values()) > 1
    assert_same_rows(
        packed.filter("piece = 0").select("doc_id"), stage_outputs[-1].select("doc_id")
    )


@pytest.mark.parametrize("rows", [[], [(None, None, None)]])
def test_handles_empty_and_all_null_input(spark, tmp_path, rows):
    assert corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, rows, [])
    ).count() == len(rows)
