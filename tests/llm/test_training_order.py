"""Test that shards store each token once, are shuffled deterministically by key, and can be read from any slot."""

import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import create_documents_df, make_edge_case_rows, generate_text
from tests.support import read_table_rows
from tillbook.llm.feistel import FeistelPermutation
from tillbook.llm.queries import training_shards
from tillbook.llm.tokens import END_OF_TEXT
from tillbook.llm.training_order import (
    ShardingConfig,
    read_sequences,
    shard_name,
    write_training_shards,
)

SMALL_SHARDING_OPTIONS = {
    "sequence_length": 64,
    "sequences_per_shard": 50,
    "stream_bytes": 4_000,
}
ROWS = make_edge_case_rows(3_000) + [
    (100 + i, generate_text(i, 3 * i)) for i in range(40)
]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 65_537])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, key=-7)
    indices = np.arange(size)
    slots = permutation.forward(indices)
    assert sorted(slots) == list(indices) and list(permutation.backward(slots)) == list(
        indices
    )


def test_permutations_are_uncorrelated_across_keys_and_support_large_domains():
    indices = np.arange(20_000)
    orderings = [
        indices,
        *(FeistelPermutation(len(indices), key).forward(indices) for key in (0, 1)),
    ]
    assert np.abs(np.corrcoef(orderings) - np.eye(3)).max() < 0.03
    large_permutation = FeistelPermutation(10**15, key=3)
    assert list(large_permutation.backward(large_permutation.forward(indices))) == list(
        indices
    )
    with pytest.raises(ValueError):
        large_permutation.forward(np.array([10**15]))


def test_shards_store_every_document_losslessly(
    spark, as_on_a_cluster, vocabulary, plain_ids, tmp_path
):
    output_dir = tmp_path / "with space"
    index = write_training_shards(
        create_documents_df(spark, ROWS),
        str(output_dir),
        vocabulary,
        ShardingConfig(**SMALL_SHARDING_OPTIONS),
    ).collect()
    sequences = list(read_sequences(str(output_dir)))
    assert (
        sorted(row.slot for row in index)
        == sorted(row.sequence_no for row in index)
        == list(range(len(sequences)))
    )
    assert sum(row.slot == row.sequence_no for row in index) < 10
    for row in index:
        record = (output_dir / shard_name(row.shard)).read_bytes()[
            row.byte_offset : row.byte_offset + 128
        ]
        assert (
            record == sequences[row.slot].tobytes()
            and zlib.crc32(record) == row.ids_crc32
        )
        assert not sequences[row.slot][row.n_tokens :].any()

    index.sort(key=lambda row: row.sequence_no)
    token_ids = np.concatenate([sequences[row.slot][: row.n_tokens] for row in index])
    tokenized_docs = [
        tuple(tokens.tolist())
        for tokens in np.split(token_ids, np.flatnonzero(token_ids == 0)[:-1] + 1)
    ]
    doc_ids = [doc_id for row in index for doc_id in row.doc_ids]
    assert Counter(zip(doc_ids, tokenized_docs, strict=True)) == Counter(
        (row[0], tuple(plain_ids(row[1]))) for row in ROWS
    )
    assert np.array_equal(
        list(read_sequences(str(output_dir), start_slot=77)), sequences[77:]
    )


def test_shard_bytes_depend_on_key_but_not_partitioning(spark, vocabulary, tmp_path):
    def write_and_read_shards(name, rows, num_partitions, **options):
        config = ShardingConfig(**SMALL_SHARDING_OPTIONS, **options)
        write_training_shards(
            create_documents_df(spark, rows, num_partitions),
            str(tmp_path / name),
            vocabulary,
            config,
        )
        return [path.read_bytes() for path in sorted((tmp_path / name).glob("*.bin"))]

    assert (
        write_and_read_shards("a", ROWS, 1, passes=1)
        == write_and_read_shards("b", ROWS[::-1], 5, passes=2)
        != write_and_read_shards("c", ROWS, 1, key=1)
    )
    with pytest.raises(FileExistsError):
        write_and_read_shards("a", ROWS, 1)


def test_empty_input_writes_no_shards(spark, vocabulary, tmp_path):
    assert (
        write_training_shards(
            create_documents_df(spark, []), str(tmp_path / "out"), vocabulary
        ).count()
        == 0
    )
    assert list(read_sequences(str(tmp_path / "out"))) == []


def test_query_shards_decode_to_original_documents(
    spark, small_tables, vocabulary, tmp_path
):
    texts = [row["text"] for row in read_table_rows(small_tables, "documents")] + [
        f"not the {END_OF_TEXT} yet!"
    ]
    create_documents_df(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    index = (
        training_shards(spark, str(tmp_path), f"{tmp_path}/shards")
        .orderBy("sequence_no")
        .collect()
    )
    sequences = list(read_sequences(f"{tmp_path}/shards"))
    tokenizer = Tokenizer.from_str(vocabulary.definition.value)
    token_ids = np.concatenate([sequences[row.slot][: row.n_tokens] for row in index])
    tokenized_docs = np.split(
        token_ids,
        np.flatnonzero(token_ids == tokenizer.token_to_id(END_OF_TEXT))[:-1] + 1,
    )
    assert [tokenizer.decode(tokens[:-1]) for tokens in tokenized_docs] == [
        texts[doc_id] for row in index for doc_id in row.doc_ids
    ]
