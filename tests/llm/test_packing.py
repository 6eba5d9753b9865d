"""Tests that every token is packed exactly once into a near-minimal number of sequences."""

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pytest

from tests.llm.corpora import create_documents_df, make_edge_case_rows
from tests.support import assert_same_rows, create_df, read_table_rows
from tillbook.llm.packing import (
    PackingConfig,
    best_fit,
    pack_documents,
    pack_items,
    build_packed_sequences,
)
from tillbook.llm.queries import packed_pieces


def split_into_chunks(ids, capacity):
    boundaries = sorted({0, *range(len(ids), 0, -capacity)})
    return [(start, ids[start:stop]) for start, stop in pairwise(boundaries)]


def expected_chunks(rows, encode, capacity):
    return [
        (row[0], chunk_index, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for row in rows
        for chunk_index, (start, ids) in enumerate(
            split_into_chunks(encode(row[1]), capacity)
        )
    ]


def validate_sequence_lengths(placements, capacity):
    """Assert that each sequence fits the capacity with no gaps or overlaps, and return the token counts."""
    sequences = defaultdict(list)
    for row in placements:
        sequences[row.sequence_id].append((row.offset, row.length))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks), strict=True)
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    return [sum(length for _, length in chunks) for chunks in sequences.values()]


def packed_lengths(spark, lengths, packing):
    placements = pack_items(
        create_df(spark, "id long, length int", list(enumerate(lengths))),
        len(lengths),
        packing,
    ).collect()
    assert sorted(row[:2] for row in placements) == list(enumerate(lengths))
    return validate_sequence_lengths(placements, packing.capacity)


def test_best_fit_selects_fullest_bin_that_fits():
    bins, offsets = best_fit([6, 7, 3, 4, 1], capacity=10)
    assert (bins.tolist(), offsets.tolist()) == ([0, 1, 1, 0, 2], [0, 0, 7, 6, 0])


def test_query_packs_all_chunks_near_optimally(spark, medium_tables, plain_ids):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(medium_tables, "documents")
    ]
    placements = packed_pieces(spark, medium_tables).collect()
    assert_same_rows(
        [row[:5] for row in placements], expected_chunks(rows, plain_ids, 2048)
    )
    sequence_lengths = validate_sequence_lengths(placements, 2048)
    assert len(sequence_lengths) <= 1.005 * math.ceil(sum(sequence_lengths) / 2048)


def test_edge_case_rows_round_trip_through_packing(
    spark, as_on_a_cluster, vocabulary, plain_ids
):
    rows = make_edge_case_rows(3_000) + [
        (20, " a" * 63),
        (21, " a" * 64),
        (22, " a" * 127),
    ]
    packing = PackingConfig(64, 0.99, 40, 2)
    docs = create_documents_df(spark, rows)
    placements = pack_documents(docs, vocabulary, packing)
    assert_same_rows(
        [row[:5] for row in placements.collect()], expected_chunks(rows, plain_ids, 64)
    )
    assert_same_rows(
        placements,
        pack_documents(create_documents_df(spark, rows[::-1], 1), vocabulary, packing),
    )

    sequences = build_packed_sequences(docs, placements, vocabulary, packing).collect()
    assert sorted(len(row.ids) for row in sequences) == sorted(
        validate_sequence_lengths(placements.collect(), 64)
    )
    unpacked_chunks = [
        tuple(row.ids[slice(*bounds)])
        for row in sequences
        for bounds in pairwise([0, *accumulate(row.lengths)])
    ]
    assert Counter(unpacked_chunks) == Counter(
        tuple(ids)
        for row in rows
        for _, ids in split_into_chunks(plain_ids(row[1]), 64)
    )


def test_merges_underfilled_bins_across_groups(spark):
    lengths = random.Random(1).choices(range(1, 6), k=640)
    sequence_lengths = packed_lengths(
        spark, lengths, PackingConfig(capacity=1_000, group_size=40, fan_in=4)
    )
    assert len(sequence_lengths) <= math.ceil(sum(lengths) / 1_000) + 1 < 640 / 40


def test_preserves_bins_that_cannot_be_merged(spark):
    assert (
        packed_lengths(
            spark, [60] * 200, PackingConfig(capacity=100, group_size=16, fan_in=4)
        )
        == [60] * 200
    )


def test_empty_input_returns_no_sequences_and_invalid_fan_in_raises(spark, vocabulary):
    assert pack_documents(create_documents_df(spark, []), vocabulary).count() == 0
    with pytest.raises(ValueError):
        PackingConfig(fan_in=1)
