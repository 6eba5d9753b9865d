"""Extract the main text of web pages, using a suffix array to detect per-host boilerplate.

Each page is first parsed into text blocks, dropping elements marked up as menus, ads and similar boilerplate.
Remaining template text is detected by its repetition across a host's pages: their word streams are
concatenated, the suffixes are sorted, and every long n-gram shared by enough distinct pages is removed.
What remains is the main text.

Suffixes are sorted in shards of bounded size, but page deduplication and n-gram counts cover the whole host,
so the output does not depend on how pages are sharded.
"""

from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import run_bounds
from tillbook.llm.documents import text_or_empty
from tillbook.llm.page_shards import (
    WordStream,
    map_shards,
    build_page_shards,
    find_recurring_anchors,
    count_pages_per_ngram,
)
from tillbook.llm.suffix_array import SharedNgrams
from tillbook.primitives.grouping import lookup_join
from tillbook.primitives.scratch import materialize_and_release_shuffle

NGRAM_COUNT_SCHEMA = "shard long, host string, run long, pages long, own_pages long"
HOST_PATTERN = (
    r"^\s*(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:\s]*)"
)


@dataclass(frozen=True)
class BoilerplateThresholds:
    """Minimum count (`pages`) and fraction (`share`) of a host's distinct pages for an n-gram to be boilerplate.

    The `share` requirement is capped at `enough` pages, because each section of a large host may have its own template.
    """

    pages: int
    share: float
    enough: int = 10

    def needed(self, distinct_pages: Column) -> Column:
        return F.greatest(
            F.lit(max(2, self.pages)),
            F.least(F.ceil(self.share * distinct_pages), F.lit(self.enough)),
        )


@dataclass(frozen=True)
class ExtractionConfig:
    """Settings for main-text extraction.

    `run_tokens` is the n-gram length, counting words and block ends. Marked-up articles use stricter thresholds.
    """

    run_tokens: int = 8
    unmarked: BoilerplateThresholds = BoilerplateThresholds(pages=2, share=0.2)
    in_article: BoilerplateThresholds = BoilerplateThresholds(
        pages=5, share=0.8, enough=50
    )
    shard_pages: int = 256
    shard_bytes: int = 8 << 20

    def __post_init__(self):
        if min(self.run_tokens, self.shard_pages, self.shard_bytes) < 1:
            raise ValueError("runs and shards must have a positive size")


def extract_main_text(
    pages: DataFrame, config: ExtractionConfig = ExtractionConfig()
) -> DataFrame:
    """Extract the main text, as newline-separated blocks, from rows of `page_id`, `url` and `html`.

    Returns one row per input row: `page_id`, `url`, `text` and `repeated_words`, the number of words removed
    because they repeat across the host. A null page, or one without main text, yields an empty string.
    Duplicate pages, near-duplicates and duplicate rows do not cause each other's text to be removed. A page
    without a host is filtered by its markup only. Pages are not truncated, other columns are ignored, and
    empty input yields an empty result.
    """
    html = F.make_valid_utf8(text_or_empty("html"))
    texts = pages.select(
        "page_id", "url", extract_host("url").alias("host"), html.alias("text")
    )
    shards = build_page_shards(texts, config.shard_pages, config.shard_bytes)
    length = config.run_tokens
    hosts, copies = _find_duplicate_pages(shards)
    anchors = find_recurring_anchors(shards, length)
    count_ngrams = partial(_count_shared_ngrams, length=length)
    counts = materialize_and_release_shuffle(
        map_shards(
            shards,
            [copies, anchors, count_pages_per_ngram(shards, anchors, length)],
            count_ngrams,
            NGRAM_COUNT_SCHEMA,
        )
    )
    boilerplate = materialize_and_release_shuffle(
        _find_boilerplate_ngrams(counts, hosts, config)
    )
    schema = f"{pages.select('page_id', 'url').schema.toNullable().toDDL()}, text string, repeated_words long"
    return map_shards(
        shards,
        [copies, boilerplate],
        partial(_remove_shard_boilerplate, length=length),
        schema,
    )


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host without ``www.``, user info or port, or an empty string if there is none."""
    return F.regexp_extract(F.lower(text_or_empty(url)), HOST_PATTERN, 1)


def _find_duplicate_pages(shards: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the `distinct_pages` count per host, and the pages whose text is duplicated within their host.

    One page in each set of duplicates is flagged as `counted`.
    """
    pages = shards.select(
        "shard", F.posexplode("listing").alias("page", "entry")
    ).select("shard", "page", "entry.*")
    page_key = F.struct("shard", "page")
    aggregates = (
        F.count("*").alias("copies"),
        F.min(page_key).alias("first"),
        F.max("in_article").alias("flags"),
    )
    distinct = materialize_and_release_shuffle(
        pages.groupBy("host", "digest").agg(*aggregates)
    )
    duplicates = lookup_join(
        pages, distinct.filter(F.col("copies") > 1), ["host", "digest"]
    )
    copies = duplicates.select(
        "shard",
        "page",
        "copies",
        "flags",
        (page_key == F.col("first")).alias("counted"),
    )
    return distinct.groupBy("host").agg(
        F.count("*").alias("distinct_pages")
    ), materialize_and_release_shuffle(copies)


def _count_shared_ngrams(
    shard: pa.Table, copies: pa.Table, anchors: pa.Table, totals: pa.Table, length: int
) -> pa.Table:
    """Count this shard's `pages` containing each n-gram that is shared by distinct pages of a host.

    `own_pages` counts those that also contain a block of mostly unique text.
    """
    stream = WordStream(shard, length)
    duplicates = copies["page"].to_numpy()
    copy_counts = np.ones(len(stream.rows), np.int64)
    counted = np.ones(len(stream.rows), bool)
    copy_counts[duplicates], counted[duplicates] = (
        copies["copies"].to_numpy(),
        copies["counted"].to_numpy(),
    )
    ngrams = SharedNgrams(stream.tokens(), stream.page, length)
    host_counts = stream.totals(
        ngrams.count(np.ones_like(counted))[stream.starts], anchors, totals
    )
    is_shared = host_counts > copy_counts[stream.page[stream.starts]]

    unique_word_counts = np.add.reduceat(
        ~stream.words_in(is_shared), stream.block_bounds[:-1]
    )
    is_unique_block = (unique_word_counts >= length) & (
        2 * unique_word_counts > np.diff(stream.block_bounds)
    )
    has_unique_block = np.logical_or.reduceat(is_unique_block, stream.page_bounds[:-1])

    ngram_ids, first_indices = np.unique(stream.runs[is_shared], return_index=True)
    starts = stream.starts[is_shared][first_indices]
    return pa.table(
        {
            "shard": np.repeat(anchors["shard"].to_numpy()[:1], len(starts)),
            "host": stream.hosts.take(stream.page[starts]),
            "run": ngram_ids.view(np.int64),
            "pages": ngrams.count(counted)[starts],
            "own_pages": ngrams.count(counted & has_unique_block)[starts],
        }
    )


def _find_boilerplate_ngrams(
    counts: DataFrame, hosts: DataFrame, config: ExtractionConfig
) -> DataFrame:
    """Use host-level totals to find the n-grams each shard must remove from `unmarked` or `in_article` blocks."""
    pages = F.col("pages")
    distinct_pages = F.col("distinct_pages")
    totals = counts.groupBy("host", "run").agg(
        F.sum(pages).alias("pages"), F.sum("own_pages").alias("own_pages")
    )
    # Templates appear alongside unique content. Text shared by near-duplicates is the article, however many there are.
    candidates = totals.filter(2 * F.col("own_pages") >= pages)
    classified = lookup_join(candidates, hosts, ["host"]).select(
        "host",
        "run",
        (pages >= config.unmarked.needed(distinct_pages)).alias("unmarked"),
        (pages >= config.in_article.needed(distinct_pages)).alias("in_article"),
    )
    boilerplate = materialize_and_release_shuffle(
        classified.filter(F.col("unmarked") | F.col("in_article"))
    )
    return lookup_join(counts, boilerplate, ["host", "run"]).select(
        "shard", "run", "unmarked", "in_article"
    )


def _remove_shard_boilerplate(
    shard: pa.Table, copies: pa.Table, verdicts: pa.Table, length: int
) -> pa.Table:
    """Return each page's text without boilerplate, along with the number of words removed."""
    texts = shard["text"].to_pylist()
    removed_per_page = np.zeros(len(shard), np.int64)
    if len(verdicts):
        stream = WordStream(shard, length)
        page_bounds = stream.page_bounds
        block_bounds = stream.block_bounds
        flags = shard["in_article"].to_numpy()[stream.rows]
        flags[copies["page"].to_numpy()] = copies["flags"].to_numpy()
        is_boilerplate = _boilerplate_word_mask(
            stream, np.frombuffer(b"".join(flags), bool), verdicts
        )
        drop_mask = _dropped_word_mask(is_boilerplate, block_bounds, length)
        removed_per_block = np.add.reduceat(drop_mask, block_bounds[:-1])
        removed_per_page[stream.rows] = np.add.reduceat(
            removed_per_block, page_bounds[:-1]
        )
        for page in np.flatnonzero(removed_per_page[stream.rows]):
            row = stream.rows[page]
            first_block = page_bounds[page]
            blocks = texts[row].split("\n")
            for i in np.flatnonzero(
                removed_per_block[first_block : page_bounds[page + 1]]
            ):
                keep_mask = ~drop_mask[
                    block_bounds[first_block + i] : block_bounds[first_block + i + 1]
                ]
                blocks[i] = " ".join(compress(blocks[i].split(" "), keep_mask.tolist()))
            texts[row] = "\n".join(filter(None, blocks))
    cleaned = shard.select(["page_id", "url"]).append_column(
        "text", pa.array(texts, pa.string())
    )
    return cleaned.append_column("repeated_words", pa.array(removed_per_page))


def _boilerplate_word_mask(
    stream: WordStream, in_article: np.ndarray, verdicts: pa.Table
) -> np.ndarray:
    """Return a mask of the words covered by an n-gram classified as boilerplate for their block type."""

    def build_mask(block_type: str) -> np.ndarray:
        matches = pc.is_in(
            pa.array(stream.runs.view(np.int64)),
            verdicts["run"].filter(verdicts[block_type]),
        )
        return stream.words_in(matches.to_numpy(zero_copy_only=False))

    return np.where(
        np.repeat(in_article, np.diff(stream.block_bounds)),
        build_mask("in_article"),
        build_mask("unmarked"),
    )


def _dropped_word_mask(
    is_boilerplate: np.ndarray, block_bounds: np.ndarray, min_span_length: int
) -> np.ndarray:
    """Return a mask of the words to drop.

    Short spans take their block's majority label. This drops a date inside a template sentence, and keeps the
    first word of a paragraph even if it also happens to follow the menu on other pages.
    """
    block_sizes = np.diff(block_bounds)
    mostly_template = (
        2 * np.add.reduceat(is_boilerplate, block_bounds[:-1]) > block_sizes
    )
    block_ids = np.repeat(np.arange(len(block_sizes)), block_sizes)
    spans = np.diff(run_bounds(block_ids, is_boilerplate))
    return np.where(
        np.repeat(spans >= min_span_length, spans),
        is_boilerplate,
        mostly_template[block_ids],
    )
