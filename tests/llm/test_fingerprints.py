"""Tests for document sketches against a brute-force reference and known overlaps."""

import re
from functools import reduce

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.corpora import create_documents_df, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, get_executed_plan, create_df
from tillbook.llm import fingerprints
from tillbook.llm.documents import WORD
from tillbook.llm.fingerprints import SketchConfig, sketch, sketch_documents


def reference_sketch(text, fraction=0.125):
    words = re.findall(WORD, (text or "").lower())
    shingles = {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}
    unsigned_hashes = (
        reduce(lambda seed, word: xxh64_intdigest(word.encode(), seed), shingle, 42)
        for shingle in shingles
    )
    hashes = sorted(
        int.from_bytes(value.to_bytes(8), signed=True) for value in unsigned_hashes
    )
    return [value for value in hashes if value + 2**63 < fraction * 2**64] or hashes[:1]


def compare_sketches(spark, text_a, text_b):
    pair = create_df(spark, "one string, other string", [(text_a, text_b)]).select(
        sketch("one"), sketch("other")
    )
    pair = pair.toDF("a", "b")
    return pair.select(
        fingerprints.resemblance("a", "b").alias("resemblance"),
        fingerprints.containment("a", "b").alias("containment"),
        fingerprints.merged("a", "b").alias("merged"),
        fingerprints.fingerprint("a").alias("fingerprint"),
    ).first()


@pytest.mark.parametrize("fraction", [0.125, 1.0])
def test_sketches_contain_exactly_the_hashes_below_threshold(spark, fraction):
    sketches = sketch_documents(
        create_documents_df(spark, make_edge_case_rows()),
        SketchConfig(fraction=fraction),
    )
    assert_same_rows(
        sketches.drop("text_hash"),
        [(row[0], reference_sketch(row[1], fraction)) for row in make_edge_case_rows()],
    )
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(sketches))


def test_containment_detects_passage_despite_low_resemblance(spark):
    quoted = generate_text("quoted", 600)
    original = generate_text("own", 600)
    book = f"{generate_text(1, 30_000)} {quoted} {generate_text(2, 30_000)}"
    assert compare_sketches(spark, quoted, book).containment == 1
    half_overlap = compare_sketches(spark, f"{quoted} {original}", book)
    assert (
        half_overlap.containment == pytest.approx(0.5, abs=0.12)
        and half_overlap.resemblance < 0.02
    )
    assert half_overlap.merged == sorted(
        {*reference_sketch(f"{quoted} {original}"), *reference_sketch(book)}
    )
    assert half_overlap.fingerprint == "".join(
        f"{value % 2**64:016x}" for value in reference_sketch(f"{quoted} {original}")
    )


def test_empty_sketches_have_full_resemblance_and_null_containment(spark):
    assert tuple(compare_sketches(spark, None, " ")) == (1.0, None, [], "")
    assert compare_sketches(spark, "", generate_text(1, 200)).resemblance == 0


def test_distinguishes_short_texts_with_no_hash_below_threshold(spark):
    short_texts = (generate_text(seed, 6) for seed in range(40))
    text_a, text_b, *_ = (
        text
        for text in short_texts
        if reference_sketch(text)[0] > SketchConfig().threshold
    )
    unrelated = compare_sketches(spark, text_a, text_b)
    book = f"{text_a} {generate_text('book', 400)}"
    assert (
        unrelated.resemblance,
        compare_sketches(spark, text_a, text_a).resemblance,
    ) == (0, 1)
    assert unrelated.merged == min(reference_sketch(text_a), reference_sketch(text_b))
    assert compare_sketches(spark, text_a, book)[1:3] == (None, reference_sketch(book))

    sketches = sketch_documents(create_documents_df(spark, [(1, text_a), (2, book)]))
    collection = fingerprints.merge_sketches(sketches)
    assert_same_rows(collection, [(value,) for value in reference_sketch(book)])
    assert_same_rows(
        fingerprints.compute_collection_containment(sketches, collection).drop(
            "text_hash"
        ),
        [(1, None), (2, 1.0)],
    )


def test_containment_in_merged_collection(spark):
    chapters = [(i, generate_text(i, 400)) for i in range(20)]
    collection = fingerprints.merge_sketches(
        sketch_documents(create_documents_df(spark, chapters + chapters[:1] * 50))
    )
    expected_hashes = {
        value for _, text in chapters for value in reference_sketch(text)
    }
    assert collection.agg(F.sort_array(F.collect_list("hash"))).first()[0] == sorted(
        expected_hashes
    )

    mixed = (
        f"{generate_text(3, 400)} {generate_text('new', 400)} {generate_text(9, 400)}"
    )
    query_docs = create_documents_df(
        spark,
        [
            (1, generate_text(7, 200)),
            (None, generate_text("new", 200)),
            (3, None),
            (4, mixed),
            (4, mixed),
        ],
    )
    expected_containment = len(expected_hashes & set(reference_sketch(mixed))) / len(
        reference_sketch(mixed)
    )
    actual = fingerprints.compute_collection_containment(
        sketch_documents(query_docs), collection
    ).drop("text_hash")
    assert_same_rows(
        actual, [(1, 1.0), (None, 0.0), (3, None), (4, expected_containment)]
    )


def test_empty_input_returns_no_sketches(spark):
    sketches = sketch_documents(create_documents_df(spark, []))
    assert (
        fingerprints.compute_collection_containment(
            sketches, fingerprints.merge_sketches(sketches)
        ).count()
        == 0
    )
