"""Task-local operations on word spans: splitting by minimiser, serialization and duplicate window detection."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from xxhash import xxh3_64_intdigest

from tillbook.llm.arrays import (
    SpanHashes,
    lengths_to_offsets,
    duplicate_run_mask,
    concat_ranges,
    run_bounds,
    run_start_indices,
    run_start_mask,
    mix64,
)

# The origin of a span: its document key, the offset of its first word in that document, and its word count.
ORIGIN_DTYPE = np.dtype(
    [("doc_order", "<i8"), ("text_hash", "<i8"), ("start", "<i4"), ("n_words", "<i4")]
)
COUNT_BYTES = 4


@dataclass(frozen=True)
class Windows:
    """Sliding windows of `width` words over spans. Each has a span index (`stretch`) and offset in `words` (`at`)."""

    origins: np.ndarray
    words: pa.DictionaryArray
    width: int
    stretch: np.ndarray
    at: np.ndarray

    @classmethod
    def of_texts(cls, batch: pa.RecordBatch, width: int) -> "Windows":
        """Build windows over whole documents from a batch with `doc_order`, `text_hash` and `text` columns."""
        words, counts = _dictionary_encode_words(batch["text"])
        origins = np.zeros(len(batch), ORIGIN_DTYPE)
        origins["doc_order"], origins["text_hash"], origins["n_words"] = (
            batch["doc_order"],
            batch["text_hash"],
            counts,
        )
        return cls._of_stretches(origins, words, width)

    @classmethod
    def of_parcels(cls, payloads: pa.ChunkedArray, width: int) -> "Windows":
        """Deserialize windows from the payloads produced by `parcels`."""
        decompressor = zstandard.ZstdDecompressor()
        origins = []
        texts = []
        for payload in payloads:
            content = decompressor.decompress(payload.as_buffer())
            count = int.from_bytes(content[:COUNT_BYTES])
            byte_planes = np.frombuffer(
                content, np.uint8, count * ORIGIN_DTYPE.itemsize, COUNT_BYTES
            )
            origins.append(
                byte_planes.reshape(ORIGIN_DTYPE.itemsize, count).T.tobytes()
            )
            texts.append(content[COUNT_BYTES + byte_planes.size :])
        words, _ = _dictionary_encode_words(
            pa.array(texts, pa.binary()).view(pa.string())
        )
        return cls._of_stretches(
            np.frombuffer(b"".join(origins), ORIGIN_DTYPE), words, width
        )

    @classmethod
    def _of_stretches(
        cls, origins: np.ndarray, words: pa.DictionaryArray, width: int
    ) -> "Windows":
        counts = np.maximum(origins["n_words"] - (width - 1), 0)
        span_indices = np.repeat(np.arange(len(origins), dtype=np.int32), counts)
        return cls(
            origins,
            words,
            width,
            span_indices,
            concat_ranges(lengths_to_offsets(origins["n_words"])[:-1], counts),
        )

    def only(self, mask: np.ndarray) -> "Windows":
        return Windows(
            self.origins, self.words, self.width, self.stretch[mask], self.at[mask]
        )

    def runs(self, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge consecutive windows with equal `keys` into runs. Return each run's first window index and origin."""
        bounds = run_bounds(self.stretch, self.at - np.arange(len(self.at)), *keys)
        origins = self._origins_of(bounds[:-1])
        origins["n_words"] = np.diff(bounds) + (self.width - 1)
        return bounds[:-1], origins

    def minimisers(self, length: int) -> np.ndarray:
        """Return the minimum hash of `length` consecutive words in each window. Identical windows share a minimiser."""
        vocabulary = self.words.dictionary.view(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[
            self.words.indices.to_numpy()
        ]
        starts = np.arange(len(hashes) - length + 1)
        minima = mix64(SpanHashes(hashes).of(starts, starts + length))
        covered = 1
        ngrams_per_window = self.width - length + 1
        while covered < ngrams_per_window:
            step = min(covered, ngrams_per_window - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        return minima[self.at]

    def parcels(self, buckets: np.ndarray) -> pa.RecordBatch:
        """Serialize one compressed payload (`parcel`) per `bucket`, storing its consecutive windows as one string."""
        run_starts, origins = self.runs(buckets)
        order = np.argsort(buckets[run_starts], kind="stable")
        run_starts = run_starts[order]
        origins = origins[order]
        bounds = run_bounds(buckets[run_starts])
        words = self.words.take(
            concat_ranges(self.at[run_starts], origins["n_words"])
        ).dictionary_decode()
        texts = pc.binary_join(
            pa.LargeListArray.from_arrays(
                lengths_to_offsets(origins["n_words"])[bounds], words
            ),
            " ",
        )
        compressor = zstandard.ZstdCompressor(level=1)
        payloads = []
        for (start, stop), text in zip(pairwise(bounds.tolist()), texts, strict=True):
            # Origins are mostly zero bytes, so they compress better as byte planes than record by record.
            byte_planes = (
                origins[start:stop]
                .view(np.uint8)
                .reshape(-1, ORIGIN_DTYPE.itemsize)
                .T.tobytes()
            )
            payloads.append(
                compressor.compress(
                    (stop - start).to_bytes(COUNT_BYTES)
                    + byte_planes
                    + text.as_buffer()
                )
            )
        return pa.record_batch(
            {
                "bucket": buckets[run_starts[bounds[:-1]]],
                "parcel": pa.array(payloads, pa.binary()),
            }
        )

    def repeated(self) -> np.ndarray:
        """Return a mask of the windows that duplicate an earlier window in this set.

        Sorting by hash and position puts the earliest window first in each hash group. Every window is compared
        with that one word by word, and hash collisions are rechecked among themselves in the next iteration.
        """
        word_ids = self.words.indices.to_numpy()
        hashes = self._hashes(word_ids)
        order = np.argsort(hashes)
        candidates = order[duplicate_run_mask(run_start_mask(hashes[order]))]
        positions = self._origins_of(candidates)[["doc_order", "start"]]
        order = np.lexsort(
            (positions["start"], positions["doc_order"], hashes[candidates])
        )
        candidates = candidates[order]
        positions = positions[order]
        is_duplicate = np.zeros(len(self.at), bool)
        while len(candidates):
            group_starts = run_start_indices(run_start_mask(hashes[candidates]))
            window_starts = self.at[candidates]
            is_match = np.ones(len(candidates), bool)
            for offset in range(self.width):
                column = word_ids[window_starts + offset]
                is_match &= column == column[group_starts]
            is_duplicate[
                candidates[is_match & (positions != positions[group_starts])]
            ] = True
            candidates = candidates[~is_match]
            positions = positions[~is_match]
        return is_duplicate

    def _hashes(self, word_ids: np.ndarray) -> np.ndarray:
        return SpanHashes(word_ids).of(self.at, self.at + self.width)

    def _origins_of(self, window_indices: np.ndarray) -> np.ndarray:
        span_indices = self.stretch[window_indices]
        origins = self.origins[span_indices]
        origins["start"] += (
            self.at[window_indices]
            - lengths_to_offsets(self.origins["n_words"])[span_indices]
        )
        return origins


def _dictionary_encode_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words of all texts and the word count of each text."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return (
        word_lists.flatten().dictionary_encode(),
        word_lists.value_lengths().fill_null(0).to_numpy(),
    )
