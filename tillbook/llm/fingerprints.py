"""Document fingerprints as threshold-scaled sketches (Broder 1997; FracMinHash, Irber et al. 2022).

A sketch contains every shingle hash below a fixed fraction of the hash range, so it grows with
the text. All sketches sample the same shingles. The sketch of a union is therefore the union of the
sketches, and the containment of a short text in a book, or in an entire source, is estimated as
accurately as for texts of similar size. Only built-in functions are used.

A short text may have no hash below the threshold. It then falls back to its minimum hash, as in MinHash, so that
unrelated short texts do not compare as equal. Longer texts do not sample that hash, so containment excludes it.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.documents import WORD, result_key, document_key, text_or_empty
from tillbook.primitives.grouping import lookup_join


@dataclass(frozen=True)
class SketchConfig:
    """Sketch settings: lowercased words per shingle (`shingle_words`) and the `fraction` of shingles to sample."""

    shingle_words: int = 5
    fraction: float = 0.125

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.fraction <= 1:
            raise ValueError(
                "a shingle needs a word, and the fraction must be above 0 and at most 1"
            )

    @property
    def threshold(self) -> int:
        """The largest signed 64-bit hash that every sketch retains."""
        return int(self.fraction * 2**64) - 2**63 - 1


def sketch(text: Column | str, config: SketchConfig = SketchConfig()) -> Column:
    """Return the distinct sampled shingle hashes of a text, in ascending order.

    A text shorter than the shingle size forms a single shingle. Only null or blank text has an empty sketch.
    """
    shingle_size = config.shingle_words

    def hash_shingles(words: Column) -> Column:
        starts = F.sequence(
            F.lit(0), F.greatest(F.size(words) - shingle_size, F.lit(0))
        )
        hashes = F.transform(
            starts,
            lambda start: F.xxhash64(
                *[F.get(words, start + i) for i in range(shingle_size)]
            ),
        )
        return F.when(F.size(words) > 0, hashes).otherwise(
            F.array().cast("array<long>")
        )

    words = F.regexp_extract_all(F.lower(text_or_empty(text)), F.lit(WORD), 0)
    return _select_sketch_hashes(_bind_once(words, hash_shingles), config)


def fingerprint(hashes: Column | str) -> Column:
    """Encode a sketch as a string with 16 lowercase hexadecimal digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )


def resemblance(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches. Return 1 if neither text has any words."""
    n_shared = F.size(F.array_intersect(left, right))
    return F.coalesce(
        F.try_divide(n_shared, F.size(left) + F.size(right) - n_shared), F.lit(1.0)
    )


def containment(
    query: Column | str, reference: Column | str, config: SketchConfig = SketchConfig()
) -> Column:
    """Estimate the fraction of `query` shingles found in `reference`; null if no query hash is below the threshold."""
    sampled = _sample_hashes(query, config)
    return F.try_divide(F.size(F.array_intersect(sampled, reference)), F.size(sampled))


def merged(
    left: Column | str, right: Column | str, config: SketchConfig = SketchConfig()
) -> Column:
    """Merge two sketches into the sketch of the union of their shingles."""
    return _select_sketch_hashes(F.concat(left, right), config)


def sketch_documents(
    docs: DataFrame, config: SketchConfig = SketchConfig()
) -> DataFrame:
    """Return `doc_id`, `text_hash` and `sketch` for every row, including duplicates, without a shuffle.

    Null or empty text has an empty sketch. Text is never truncated, other columns are ignored, and empty
    input produces an empty result.
    """
    return docs.select(document_key(), sketch("text", config).alias("sketch")).select(
        "key.*", "sketch"
    )


def merge_sketches(
    sketches: DataFrame, config: SketchConfig = SketchConfig()
) -> DataFrame:
    """Merge sketches into a collection sketch with one `hash` per row, since it would not fit in a single row."""
    return (
        sketches.select(F.explode_outer(_sample_hashes("sketch", config)).alias("hash"))
        .dropna()
        .distinct()
    )


def compute_collection_containment(
    sketches: DataFrame, collection: DataFrame, config: SketchConfig = SketchConfig()
) -> DataFrame:
    """Estimate each document's containment in a collection sketch from `merge_sketches`.

    Returns `doc_id`, `text_hash` and `containment`, which is null if the document has no hash below the threshold.
    Duplicate input rows produce a single output row.
    """
    hashes = sketches.select(
        result_key(), F.explode_outer(_sample_hashes("sketch", config)).alias("hash")
    )
    joined = lookup_join(
        hashes, collection.select("hash", F.lit(True).alias("found")), ["hash"], "left"
    )
    match_ratio = F.try_divide(F.count("found"), F.count("hash"))
    return (
        joined.groupBy("key")
        .agg(match_ratio.alias("containment"))
        .select("key.*", "containment")
    )


def _sample_hashes(hashes: Column | str, config: SketchConfig) -> Column:
    return F.filter(hashes, lambda value: value <= config.threshold)


def _select_sketch_hashes(hashes: Column, config: SketchConfig) -> Column:
    """Select the hashes below the threshold, falling back to the minimum hash if there are none."""

    def select_hashes(values: Column) -> Column:
        return F.array_union(
            _sample_hashes(values, config),
            F.array_compact(F.array(F.array_min(values))),
        )

    return F.sort_array(_bind_once(hashes, select_hashes))


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind `value` to a lambda argument so that it is evaluated once, however often `func` references it."""
    return F.transform(F.array(value), func)[0]
