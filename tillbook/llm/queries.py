"""`(spark, data_dir)` entry points that run each operator with its defaults on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import (
    exact_dedup,
    main_text,
    mixing,
    packing,
    simhash,
    substring_dedup,
    toxicity,
    training_order,
)
from tillbook.llm.chat import build_prefix_examples
from tillbook.llm.fingerprints import sketch_documents
from tillbook.llm.tokens import END_OF_TEXT, Vocabulary
from tillbook.primitives.scratch import new_work_folder
from tillbook.sources.tables import read_table

HOLDOUT_MODULUS = 5

# DuckDB reference query for `exact_duplicate_groups`.
EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH bodies AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS body
    FROM documents
), grouped AS (
    SELECT doc_id, body, count(*) OVER (PARTITION BY body) AS group_size,
           first_value(doc_id) OVER (PARTITION BY body ORDER BY n_chars DESC, doc_id) AS keep_id
    FROM bodies
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(body) AS text_sha256 FROM grouped
"""

# DuckDB reference query for `texts_without_repeats`.
TEXTS_WITHOUT_REPEATS_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS passage
    FROM words
), judged AS (
    SELECT *, place + 19 <= n_words AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeats
    FROM windows
), marked AS (
    SELECT *, bool_or(repeats) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""


def training_shards(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the documents as shuffled binary shards of 2048-token sequences, and return their index."""
    docs = read_table(spark, data_dir, "documents")
    folder = folder or new_work_folder(spark, "training-shards")
    return training_order.write_training_shards(
        docs, folder, Vocabulary.load(spark, end=END_OF_TEXT)
    )


def document_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch each document by sampling one eighth of its 5-word shingle hashes."""
    return sketch_documents(read_table(spark, data_dir, "documents"))


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one formatted example per assistant reply, with a loss mask that selects only that reply."""
    return build_prefix_examples(read_table(spark, data_dir, "conversations"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its component, linking at Hamming distance 3 or less."""
    groups = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "fingerprint", "component_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = main_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "repeated_words",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, and whether its label was held out from training."""
    tagged = toxicity.tag_documents(
        read_table(spark, data_dir, "documents"), fit_toxicity_tagger(spark, data_dir)
    )
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return tagged.select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "spans",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document, or chunk of a long one, to a sequence of at most 2048 tokens using best-fit packing."""
    placements = packing.pack_documents(
        read_table(spark, data_dir, "documents"), Vocabulary.load(spark)
    )
    return placements.drop("text_hash", "copy_no")


def tempered_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document use in a corpus-sized mix that rebalances sources, each capped at four epochs."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring whitespace."""
    return exact_dedup.find_exact_duplicates(
        read_table(spark, data_dir, "documents")
    ).drop("text_hash")


def trimmed_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 20 or more words that occurred earlier in the corpus from each document."""
    return substring_dedup.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed by 20-word substring deduplication and a digest of the rest."""
    deduplicated = trimmed_texts(spark, data_dir)
    normalized_text = F.trim(
        F.regexp_replace(
            "text", r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
        )
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def fit_toxicity_tagger(spark: SparkSession, data_dir: str) -> toxicity.Tagger:
    """Fit a toxicity tagger on the labelled documents in `data_dir`, excluding the 20% holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_holdout())
    return toxicity.fit_to_documents(read_table(spark, data_dir, "documents"), labels)


def _is_holdout() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % HOLDOUT_MODULUS == 0
