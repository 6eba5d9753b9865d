"""Near-duplicate detection with SimHash (Charikar, STOC 2002; Manku, Jain and Das Sarma, WWW 2007)."""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillbook.llm.clusters import find_clusters
from tillbook.llm.documents import (
    id_sort_key,
    filter_kept_documents,
    select_keyed_texts,
)
from tillbook.llm.tasks import Batches, map_batches
from tillbook.llm.vantage_trees import SearchConfig, find_spanning_edges
from tillbook.primitives.grouping import lookup_join
from tillbook.primitives.scratch import materialize

SHINGLE_WORDS = 3
HASH_SEED = 42
HASHES_PER_COUNT = 32_768


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Cluster documents into connected components, linking fingerprints within a small Hamming distance.

    Returns one row per input row: `doc_id`, `fingerprint` (16 hex digits), `component_id` (the smallest id in
    the component), `kept` (whether this row is that document) and `text_hash`. Texts with no words have a zero
    fingerprint, which is matched like any other. Rows with the same id and text get the same result. Null ids
    sort last. Texts are read in full, other columns are ignored, and empty input produces empty output.

    Fingerprints are deduplicated before the search, so a group of copies costs no more than one document.
    """
    fingerprints = materialize(_compute_fingerprints(docs, shingle_words))
    first_doc = F.min(F.struct(id_sort_key("key.doc_id").alias("place"), "key"))
    distinct = materialize(fingerprints.groupBy("bits").agg(first_doc.alias("first")))
    components = find_clusters(
        find_spanning_edges(distinct.select("bits"), config)
    ).toDF("bits", "component")
    representatives = (
        lookup_join(components, distinct, ["bits"])
        .groupBy("component")
        .agg(F.min("first").alias("leader"))
    )
    with_representatives = lookup_join(
        distinct,
        lookup_join(components, representatives, ["component"]),
        ["bits"],
        "left",
    )
    canonical_keys = with_representatives.select(
        "bits", F.coalesce("leader", "first")["key"].alias("keeper")
    )
    return lookup_join(fingerprints, canonical_keys, ["bits"]).select(
        "key.doc_id",
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.col("keeper.doc_id").alias("component_id"),
        (F.col("key") == F.col("keeper")).alias("kept"),
        "key.text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Keep the row with the smallest id in each `find_near_duplicates` component, preserving all columns."""
    return filter_kept_documents(
        docs, find_near_duplicates(docs, shingle_words, config)
    )


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed SimHash in which a bit is set if it is set in more than half of the XXH64 shingle hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. Every occurrence of a shingle counts,
    and a text with fewer than `shingle_words` words is treated as a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words)))),
            strict=False,
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), HASHES_PER_COUNT):
        bits = np.unpackbits(hashes[start : start + HASHES_PER_COUNT].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_batches(batches: Batches) -> Batches:
        for batch in batches:
            fingerprints = [
                simhash(text.as_py(), shingle_words) for text in batch["text"]
            ]
            yield pa.record_batch(
                {"key": batch["key"], "bits": pa.array(fingerprints, pa.int64())}
            )

    texts = select_keyed_texts(docs).withColumn("text", F.col("text").cast("binary"))
    return map_batches(
        texts,
        fingerprint_batches,
        "key struct<doc_id: long, text_hash: long>, bits long",
    )
