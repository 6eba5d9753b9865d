"""Test that the encoder's cache does not change token IDs."""

import os
from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tillbook.llm.tokens import DEFAULT_FILE, Encoder

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "\u0085",
    " ",
    "　",
    "\x1c",
    "'s",
    "'",
    "the",
    "à",
    "12",
    "!",
    "😀",
]
TEXTS = st.lists(
    st.sampled_from([*EDGE_CASE_FRAGMENTS, "<|endoftext|>"]) | st.text(max_size=3),
    max_size=12,
).map("".join)


@cache
def encoder_and_tokenizer(file_name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], file_name).read_text("utf-8")
    return Encoder(tokenizer_json, memory=40), Tokenizer.from_str(tokenizer_json)


@pytest.mark.parametrize("file_name", [DEFAULT_FILE, "word_bpe_49k.json"])
@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(TEXTS, min_size=1, max_size=6))
def test_token_ids_match_reference_tokenizer(file_name, texts):
    encoder, tokenizer = encoder_and_tokenizer(file_name)
    token_ids, offsets = encoder.encode(pa.array(["skipped", *texts, "skipped"])[1:-1])
    actual = [token_ids[start:stop].tolist() for start, stop in pairwise(offsets)]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_cache_memory_is_bounded_for_texts_without_spaces():
    encoder, tokenizer = encoder_and_tokenizer(DEFAULT_FILE)
    baseline_bytes = pa.total_allocated_bytes()
    for i in range(10):
        text = f"{i}{'漢字。' * 10_000}"
        assert (
            encoder.encode(pa.array([text]))[0].tolist() == tokenizer.encode(text).ids
        )
    assert pa.total_allocated_bytes() - baseline_bytes < 100_000
