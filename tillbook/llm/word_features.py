"""Tokenize a batch of texts into a single word sequence with hashed features for tagging."""

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import regex

from tillbook.llm.arrays import SpanHashes, lengths_to_offsets, mix64, true_spans

HASH_BITS = 22
NUM_HASH_BUCKETS = 2**HASH_BITS
# Feature order: word, prefixes (longest first), suffix, previous word, next word.
PREFIX_LENGTHS = (6, 5, 4, 3)
SUFFIX_LENGTH = 4
NUM_STEM_FEATURES = 1 + len(PREFIX_LENGTHS)


@dataclass(frozen=True)
class Tokens:
    """Word tokens (runs of Unicode letters, marks and digits). Each text ends with a zero-length separator (see `gaps`).

    `starts` and `stops` are code point offsets within each token's text. `bounds` holds the per-text offsets
    into the token arrays. `features` has one row of hash buckets per feature type.
    """

    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> "Tokens":
        code_points = _build_lowercase_table()[
            np.frombuffer(
                "".join(f"{text} " for text in texts).encode("utf-32-le"), "<u4"
            )
        ]
        char_offsets = lengths_to_offsets([len(text) + 1 for text in texts])
        word_spans = true_spans(code_points != 0)
        text_ends = np.searchsorted(word_spans[0], char_offsets[1:])
        starts, stops = (
            np.insert(positions, text_ends, char_offsets[1:] - 1)
            for positions in word_spans
        )
        token_offsets = np.append(0, text_ends + np.arange(1, len(texts) + 1))

        hasher = SpanHashes(code_points)
        word_hashes = hasher.of(starts, stops)
        prefix_hashes = [
            hasher.of(starts, np.minimum(stops, starts + length))
            for length in PREFIX_LENGTHS
        ]
        suffix_hashes = hasher.of(np.maximum(starts, stops - SUFFIX_LENGTH), stops)
        feature_hashes = [
            word_hashes,
            *prefix_hashes,
            suffix_hashes,
            np.roll(word_hashes, 1),
            np.roll(word_hashes, -1),
        ]
        features = np.stack(
            [
                _hash_to_buckets(hashes, feature_index)
                for feature_index, hashes in enumerate(feature_hashes)
            ]
        )
        text_starts = np.repeat(char_offsets[:-1], np.diff(token_offsets))
        return cls(
            (starts - text_starts).astype(np.int32),
            (stops - text_starts).astype(np.int32),
            token_offsets,
            features,
        )

    @property
    def gaps(self) -> np.ndarray:
        return self.starts == self.stops

    @property
    def text_numbers(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def _hash_to_buckets(hashes: np.ndarray, feature_index: int) -> np.ndarray:
    """Map hashes to buckets, salting by feature index so that collisions are independent across feature types."""
    return (mix64(hashes + np.uint64(feature_index)) >> (64 - HASH_BITS)).astype(
        np.int32
    )


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table that maps word characters to lowercase and all others to 0."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    word_chars = regex.sub(r"[^\p{L}\p{M}\p{N}]+", "", all_chars)
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    table[np.frombuffer(word_chars.encode("utf-32-le"), "<u4")] = [
        ord(char.lower()[0]) for char in word_chars
    ]
    return table
