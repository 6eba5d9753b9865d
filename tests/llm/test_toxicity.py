"""Test the toxicity tagger against exhaustive enumeration and held-out labels. All insults are synthetic."""

import random
from itertools import product

import numpy as np
import pytest

from tests.llm.corpora import create_documents_df, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, create_df, read_table_rows
from tillbook.llm import crf, toxicity
from tillbook.llm.queries import toxicity_scores
from tillbook.llm.toxicity import Tagger, TrainingConfig

INSULTS = ("grubwort", "snarfle", "zilchig", "zilchung", "zilchheit")


def make_labelled_rows():
    """Generate labelled documents, inserting one or two insults at random positions in every fourth one."""
    rng, rows = random.Random(1), []
    for doc_id in range(400):
        words = generate_text(doc_id, 80).split()
        for _ in range(rng.randint(1, 2) if doc_id % 4 == 0 else 0):
            words.insert(rng.randrange(80), rng.choice(INSULTS))
        rows.append((doc_id, " ".join(words), int(doc_id % 4 == 0)))
    return rows


def fit_tagger(spark, rows, **options):
    labels_df = create_df(
        spark, "doc_id long, toxic int", [(doc_id, toxic) for doc_id, _, toxic in rows]
    )
    return toxicity.fit_to_documents(
        create_documents_df(spark, [row[:2] for row in rows]),
        labels_df,
        TrainingConfig(**options),
    )


def get_span_texts(spark, tagger, text):
    (row,) = toxicity.tag_documents(
        create_documents_df(spark, [(1, text)]), tagger
    ).collect()
    return [text[span.start : span.stop] for span in row.spans]


@pytest.fixture(scope="module")
def tagger(spark):
    near_duplicates = [
        (1000 + i, f"{generate_text('copy', 50)} quince snarfle {i}", 1)
        for i in range(30)
    ]
    return fit_tagger(
        spark,
        [
            *make_labelled_rows(),
            *near_duplicates,
            (None, "no id", 1),
            (900, None, 0),
            (901, "no label", None),
        ],
    )


@pytest.mark.parametrize("coupling", [-3.0, 0.0, 2.5])
def test_forward_backward_matches_exhaustive_enumeration(monkeypatch, coupling):
    monkeypatch.setattr(crf, "BLOCK", 3)
    scores = np.random.default_rng(0).normal(0, 2, 11)
    gaps = np.arange(11) == 4
    tag_sequences = np.array(
        [tags for tags in product((0, 1), repeat=11) if not tags[4]]
    )
    pair_counts = (tag_sequences[:, 1:] * tag_sequences[:, :-1]).sum(axis=1)
    weights = np.exp(tag_sequences @ scores + coupling * pair_counts)
    posterior = crf.forward_backward(scores, gaps, coupling)
    assert posterior.marginals == pytest.approx(weights @ tag_sequences / weights.sum())
    assert posterior.marked_pairs == pytest.approx(
        weights @ pair_counts / weights.sum()
    )
    assert posterior.log_partition == pytest.approx(np.log(weights.sum()))


def test_span_offsets_match_toxic_words(spark, tagger):
    text = f"😀 {generate_text('a', 50)}, «GRUBWORT» {generate_text('b', 50_000)} quince; snarfle!"
    assert get_span_texts(spark, tagger, text) == ["GRUBWORT", "snarfle"]
    assert get_span_texts(spark, tagger, f"{generate_text('c', 20)} zilchschaft") == [
        "zilchschaft"
    ]


def test_scores_edge_case_rows_and_keeps_non_toxic_documents(spark, tagger):
    docs_df = create_documents_df(
        spark,
        [*make_edge_case_rows(), (None, "snarfle", None), (13, "you grubwort", "web")],
    )
    tagged_rows = toxicity.tag_documents(docs_df, tagger).collect()
    assert len(tagged_rows) == len(make_edge_case_rows()) + 2 and all(
        0 <= row.score <= 1 for row in tagged_rows
    )
    assert [
        (row.score, row.spans) for row in tagged_rows if row.doc_id in (5, 6, 7)
    ] == [(0, [])] * 3
    assert_same_rows(
        toxicity.drop_toxic(docs_df, tagger),
        create_documents_df(spark, make_edge_case_rows()),
    )
    assert toxicity.tag_documents(create_documents_df(spark, []), tagger).count() == 0


def test_fit_to_spans_learns_toxic_phrases_of_non_toxic_words(spark):
    rows = [(None, None, None)]
    for doc_id in range(300):
        prefix = f"{generate_text(doc_id, 10)} "
        phrase = ("rotten turnip", "rotten wood", "fresh turnip")[doc_id % 3]
        spans = (
            [{"start": len(prefix), "stop": len(prefix) + len(phrase)}]
            if doc_id % 3 == 0
            else []
        )
        rows.append((doc_id, f"{prefix}{phrase} {generate_text(-doc_id, 10)}", spans))
    annotated_df = create_df(
        spark,
        "doc_id long, text string, spans array<struct<start: int, stop: int>>",
        rows,
    )
    span_tagger = toxicity.fit_to_spans(annotated_df)
    assert span_tagger.coupling > 0
    assert get_span_texts(
        spark, span_tagger, "ba rotten wood ko rotten turnip mi fresh turnip tu"
    ) == ["rotten turnip"]


def test_sampled_fit_is_order_independent_and_round_trips(spark, tagger, tmp_path):
    forward_tagger, reversed_tagger = (
        fit_tagger(spark, rows, max_documents=60)
        for rows in (make_labelled_rows(), make_labelled_rows()[::-1])
    )
    reversed_tagger.save(spark, str(tmp_path / "tagger.json"))
    loaded_tagger = Tagger.load(spark, str(tmp_path / "tagger.json"))
    assert all(
        np.array_equal(value, getattr(loaded_tagger, name))
        for name, value in vars(forward_tagger).items()
    )
    assert not np.array_equal(forward_tagger.slots, tagger.slots)


@pytest.mark.parametrize("rows", [[], [(1, "grubwort", 1)], [(1, "fine", 0)]])
def test_empty_or_single_class_training_data_yields_no_spans(spark, rows):
    assert get_span_texts(spark, fit_tagger(spark, rows), "grubwort") == []


def test_query_accuracy_on_held_out_documents(spark, large_tables):
    """Recall is limited because about 1 in 16 documents labelled toxic is junk text with no toxic words."""
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(large_tables, "labels")
    }
    scored_rows = toxicity_scores(spark, large_tables).collect()
    assert len(scored_rows) == len(read_table_rows(large_tables, "documents"))
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    ]
    assert outcomes.count((1, 1)) >= 0.92 * sum(label for label, _ in outcomes) > 50
    assert outcomes.count((0, 1)) <= 0.003 * len(outcomes)
