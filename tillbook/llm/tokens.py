"""Tokenize text with a vocabulary file from the `tokenizers` library.

Most words in a corpus repeat. Byte-level BPE never merges across the space that follows a word, so each
task splits its texts at those spaces and tokenizes only the pieces that are not already cached. The ids
are identical to those from encoding the full texts. Other tokenizer types fall back to encoding full texts.
"""

import json
import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillbook.llm.arrays import lengths_to_offsets
from tillbook.llm.documents import text_or_empty
from tillbook.primitives.files import FileSystemClient

DEFAULT_FILE = "byte_bpe_50k.json"
END_OF_TEXT = "<|endoftext|>"
BATCH_BYTES = 4 << 20
MAX_CACHED_PIECES = 400_000
MAX_CACHED_PIECE_LENGTH = 48
PIECES_PER_CALL = 200


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition and its end-of-document token id."""

    definition: Broadcast
    size: int
    end_id: int
    plain_specials: bool

    @classmethod
    def load(
        cls, spark: SparkSession, path: str | None = None, end: int | str = 0
    ) -> "Vocabulary":
        """Load from a local path or URI, defaulting to the byte-level vocabulary in ``$TOKENIZER_DIR``.

        `end` is a token id or a special token such as ``<|endoftext|>``. If it is a special token, any special
        tokens in the input are encoded as plain text, so the input cannot inject a document boundary.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        definition = (
            Path(path).read_text("utf-8")
            if os.path.exists(path)
            else FileSystemClient(spark).read_text(path)
        )
        token_to_id = Tokenizer.from_str(definition).get_vocab()
        is_token = isinstance(end, str)
        end_id = token_to_id[end] if is_token else end
        return cls(
            spark.sparkContext.broadcast(definition),
            max(end_id, *token_to_id.values()) + 1,
            end_id,
            is_token,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and the per-text offsets."""
        ids, offsets = _get_encoder(self.definition.value, self.plain_specials).encode(
            texts
        )
        return np.insert(ids, offsets[1:], self.end_id).astype(
            "<u4", copy=False
        ), offsets + np.arange(len(offsets))


def encodable_text() -> Column:
    """Return `text` with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(text_or_empty()).alias("text")


class Encoder:
    """A per-worker tokenizer that caches the token ids of the most frequently used text pieces."""

    def __init__(
        self,
        definition: str,
        *,
        plain_specials: bool = False,
        memory: int = MAX_CACHED_PIECES,
    ):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = plain_specials
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(json.loads(definition))
        self._memory = memory
        self._pieces = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.uint32()))
        self._uses = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._token_bytes is None:
            encoded = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            id_lists = pa.array(encoded, self._ids.type)
            return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()
        pieces, text_offsets = _split_after_words(texts)
        id_lists = self._look_up(pieces)
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()[text_offsets]

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        num_cached = len(self._pieces)
        dict_encoded = pa.concat_arrays([self._pieces, pieces]).dictionary_encode()
        indices = dict_encoded.indices[num_cached:]
        self._pieces = dict_encoded.dictionary
        self._ids = pa.concat_arrays(
            [self._ids, self._tokenize(self._pieces[num_cached:])]
        )
        use_counts = np.bincount(indices.to_numpy(), minlength=len(self._pieces))
        use_counts[:num_cached] += self._uses
        self._uses, id_lists = use_counts, self._ids.take(indices)
        if (
            len(use_counts) > self._memory
            or self._pieces.nbytes > self._memory * MAX_CACHED_PIECE_LENGTH
        ):
            cacheable = np.flatnonzero(
                pc.binary_length(self._pieces).to_numpy() <= MAX_CACHED_PIECE_LENGTH
            )
            retained = cacheable[
                np.argsort(-use_counts[cacheable])[: self._memory // 2]
            ]
            self._pieces, self._ids, self._uses = (
                self._pieces.take(retained),
                self._ids.take(retained),
                use_counts[retained],
            )
        return id_lists

    def _tokenize(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces in chunks joined at safe split points, then recover each piece's ids by byte offset."""
        data, offsets = _get_utf8_buffers(pieces)
        is_chunk_boundary = ~_is_space_after_word(data, offsets)
        is_chunk_boundary[::PIECES_PER_CALL] = is_chunk_boundary[-1] = True
        chunks = (
            data[start:stop].tobytes().decode()
            for start, stop in pairwise(offsets[is_chunk_boundary])
        )
        encoded = (
            self._tokenizer.encode_batch_fast([chunk], add_special_tokens=False)[0].ids
            for chunk in chunks
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        return pa.LargeListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets), ids
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str, plain_specials: bool) -> Encoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition, plain_specials=plain_specials)


def _token_bytes(definition: dict) -> np.ndarray | None:
    """Return each token's byte length by id, or None if splitting after words is unsafe for this tokenizer."""
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition["added_tokens"]
    is_byte_level = (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
    )
    modifies_text = definition.get("normalizer") or pre_tokenizer.get(
        "add_prefix_space"
    )
    has_unsafe_options = any(
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    spans_spaces = any(
        token["lstrip"] or token["rstrip"] or " " in token["content"]
        for token in added_tokens
    )
    if (
        not is_byte_level
        or modifies_text
        or has_unsafe_options
        or spans_spaces
        or sum(len(token) == 1 for token in model["vocab"]) < 256
    ):
        return None
    byte_lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    byte_lengths |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    return np.array(
        [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)]
    )


def _split_after_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each space that follows a word. Return the pieces and the per-text offsets into them."""
    data, offsets = _get_utf8_buffers(texts)
    spaces = np.flatnonzero(data == 0x20)
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[spaces[_is_space_after_word(data, spaces)]] = is_split_point[
        offsets
    ] = True
    split_points = np.flatnonzero(is_split_point)
    pieces = pa.LargeStringArray.from_buffers(
        len(split_points) - 1, pa.py_buffer(split_points), pa.py_buffer(data)
    )
    return pieces, np.searchsorted(split_points, offsets)


def _is_space_after_word(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Check whether each position holds a space preceded by a character that is definitely not whitespace."""
    if not len(data):
        return np.zeros(len(positions), bool)
    current, *previous = (data.take(positions - lag, mode="clip") for lag in range(4))
    # Non-ASCII whitespace is either two bytes starting with C2, or three bytes starting with E1, E2 or E3.
    maybe_unicode_space = (previous[1] == 0xC2) | (
        (previous[2] >= 0xE1) & (previous[2] <= 0xE3)
    )
    return (current == 0x20) & (previous[0] > 0x20) & ~maybe_unicode_space


def _get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their byte offsets."""
    _, offsets_buffer, data_buffer = (
        pa.concat_arrays([texts]).cast(pa.large_string()).buffers()
    )
    offsets = np.frombuffer(offsets_buffer, np.int64)[: len(texts) + 1]
    return np.frombuffer(data_buffer, np.uint8)[: offsets[-1]], offsets
