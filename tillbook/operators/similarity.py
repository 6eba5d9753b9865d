"""Nearly equal texts, by the Jaccard similarity of their character trigrams."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.text import normalize_text, trigrams
from tillbook.primitives.grouping import lookup_join, repartition_for_explode
from tillbook.primitives.scratch import materialize

HASHES_PER_BAND = 8
# Up to so many texts of a bucket are paired at once: their pairs take less room than their prefixes.
SMALL_BUCKET_SIZE = 8
# A crowded bucket is cut into blocks of about this many texts, and each two blocks meet in a task of their own.
TEXTS_PER_BLOCK = 64
# One task screens a whole bucket, so larger buckets go on unscreened, to be parted and cut into blocks.
SCREENED_TEXTS = 4_096
PREFILTER_ROWS_PER_TASK = 1_000_000
BITMAP_COLUMNS = ("low_bits", "high_bits")


def find_similar_texts(
    rows: DataFrame, column: str, threshold: float = 0.8, miss_rate: float = 0.003
) -> DataFrame:
    """Pairs of different texts, as ``<column>_a`` and ``<column>_b``, with their exact `similarity`.

    Spacing and ASCII case are evened out first. No pair is below the threshold; one just on it is
    missed with a chance of `miss_rate`, and closer ones far more rarely.

    Two texts are compared only if they share a MinHash bucket and also one of their rarest
    trigrams. The second condition is the prefix filter (Xiao, Wang, Lin and Yu, WWW 2008). It loses
    no pair, and it breaks up the crowded buckets of texts that merely follow one template. Each pair
    is compared once. Before that, texts leave the buckets in which no other can be similar to them.
    """
    written = repartition_for_explode(rows.select(column).distinct(), column)
    normalized = repartition_for_explode(
        written.select(normalize_text(column).alias("text")).distinct(), "text"
    )
    grams = F.transform(trigrams("text"), _encode_trigram)
    texts = materialize(
        normalized.withColumns({"id": F.xxhash64("text"), "grams": grams})
    )
    bands = max(
        1,
        math.ceil(
            math.log(miss_rate)
            / math.log(max(1 - threshold**HASHES_PER_BAND, miss_rate))
        ),
    )
    candidates = repartition_for_explode(
        generate_candidate_pairs(texts, Fraction(str(threshold)), bands), "id_a", "id_b"
    )

    for side in ("a", "b"):
        renamed = texts.select(
            *[F.col(name).alias(f"{name}_{side}") for name in texts.columns]
        )
        candidates = lookup_join(candidates, renamed, [f"id_{side}"])
    # As the output of a generator, the intersection is not worked out again for each of its uses.
    compared = candidates.withColumn(
        "shared", F.explode(F.array(F.size(F.array_intersect("grams_a", "grams_b"))))
    )
    return compared.select(
        F.least("text_a", "text_b").alias(f"{column}_a"),
        F.greatest("text_a", "text_b").alias(f"{column}_b"),
        (
            F.col("shared") / (F.size("grams_a") + F.size("grams_b") - F.col("shared"))
        ).alias("similarity"),
    ).filter(F.col("similarity") >= threshold)


def _encode_trigram(gram: Column) -> Column:
    """The three code points of a trigram, in 21 bits each."""
    return sum(
        F.shiftleft(F.ascii(F.substring(gram, at + 1, 1)).cast("long"), 21 * at)
        for at in range(3)
    )


def generate_candidate_pairs(
    texts: DataFrame, threshold: Fraction, bands: int
) -> DataFrame:
    """Each `id_a` and `id_b` worth comparing, once."""
    pairs, buckets = _prefilter_buckets(_hash_trigrams(texts), threshold, bands)
    remaining = pairs.select(F.explode(F.array("id_a", "id_b")).alias("id")).union(
        buckets.select("id")
    )
    prefixes = materialize(
        _build_prefixes(
            _hash_trigrams(materialize(texts.join(remaining, "id", "left_semi"))),
            threshold,
        )
    )
    described = prefixes.join(buckets, "id", "left").select(
        "id", F.struct("id", "size", "prefix", "buckets")
    )
    for side in ("a", "b"):
        pairs = lookup_join(pairs, described.toDF(f"id_{side}", side), [f"id_{side}"])
    meet_in_blocks = F.coalesce(
        F.arrays_overlap("a.buckets", "b.buckets"), F.lit(False)
    )
    pairs = pairs.filter(~meet_in_blocks & _is_candidate_pair(threshold)).select(
        "id_a", "id_b"
    )
    return pairs.union(_generate_block_pairs(buckets, prefixes, threshold))


def _generate_block_pairs(
    buckets: DataFrame, prefixes: DataFrame, threshold: Fraction
) -> DataFrame:
    """Each `id_a` and `id_b` worth comparing, in the first of their `buckets` that they share."""
    places = buckets.select("*", F.posexplode("buckets").alias("at", "bucket"))
    shared = _drop_singleton_buckets(
        places.select(
            "id", "bucket", F.slice("buckets", 1, F.col("at")).alias("earlier")
        )
    )
    members = _split_skewed_buckets(materialize(lookup_join(shared, prefixes, ["id"])))
    # A text goes to each meeting of its own block with another. The smaller text of a pair is on side a.
    blocks = F.ceil(F.col("count") / TEXTS_PER_BLOCK)
    met = F.explode(F.sequence(F.lit(0), blocks - 1))
    meetings = members.select("*", F.pmod("id", blocks).alias("own"), met.alias("met"))
    cell = ["bucket", "block_a", "block_b"]
    smaller = repartition_for_explode(
        meetings.withColumnsRenamed({"own": "block_a", "met": "block_b"}), *cell
    ).alias("a")
    larger = meetings.withColumnsRenamed({"own": "block_b", "met": "block_a"}).alias(
        "b"
    )
    first_meeting = ~F.arrays_overlap("a.earlier", "b.earlier")
    pairs = smaller.join(larger, cell).filter(
        first_meeting & _is_candidate_pair(threshold)
    )
    return pairs.select("a.id", "b.id").toDF("id_a", "id_b")


def _is_candidate_pair(threshold: Fraction) -> Column:
    """Whether text `a` is the smaller one, and its size and prefix allow it to be similar to `b`."""
    in_order = F.struct("a.size", "a.id") < F.struct("b.size", "b.id")
    sizes_allow = F.col("a.size") / F.col("b.size") >= float(threshold)
    # The smaller text has a larger share in common, so a shorter prefix of it is enough.
    short_prefix = F.slice(
        "a.prefix", 1, _prefix_length(2 * threshold / (1 + threshold), "a.size")
    )
    return in_order & sizes_allow & F.arrays_overlap(short_prefix, "b.prefix")


def _hash_trigrams(texts: DataFrame) -> DataFrame:
    grams = repartition_for_explode(texts, "id").select(
        "id", F.size("grams").alias("size"), F.explode("grams").alias("gram")
    )
    return grams.withColumn("gram", F.xxhash64("gram"))


def _prefilter_buckets(
    grams: DataFrame, threshold: Fraction, bands: int
) -> tuple[DataFrame, DataFrame]:
    """Keep a text only in the buckets where another may be similar to it.

    Returns the distinct `id_a` and `id_b` of the buckets that keep few texts, and each text of the
    others with those `buckets` in ascending order.

    The more texts there are, the more of them share a bucket by chance. The bitmap filter (Sandes, Teodoro
    and Melo, 2017) tells them apart on short rows of a fixed size. It loses no pair: each bit in which
    two bitmaps differ stands for a trigram that only one of the texts has.
    """
    sketches = materialize(
        _assign_lsh_buckets(grams, bands).join(_build_bitmaps(grams), "id")
    )
    members = sketches.select(
        "id", "size", *BITMAP_COLUMNS, F.explode("buckets").alias("bucket")
    )
    too_large = materialize(
        members.groupBy("bucket").count().filter(F.col("count") > SCREENED_TEXTS)
    )
    tasks = math.ceil(sketches.count() * bands / PREFILTER_ROWS_PER_TASK)
    screened = repartition_for_explode(
        lookup_join(members, too_large, ["bucket"], "left_anti"),
        "bucket",
        at_least=tasks,
    )
    # The generator keeps the join from being moved before this shuffle, so that both its sides share it.
    screened = screened.withColumn("id", F.explode(F.array("id")))

    differing = sum(
        F.bit_count(F.col(f"a.{bits}").bitwiseXOR(F.col(f"b.{bits}")))
        for bits in BITMAP_COLUMNS
    )
    may_differ = F.ceil(
        (F.col("a.size") + F.col("b.size")) * float((1 - threshold) / (1 + threshold))
    )
    close = (
        (F.col("a.bucket") == F.col("b.bucket"))
        & (F.col("a.id") != F.col("b.id"))
        & (differing <= may_differ)
    )
    passed = screened.alias("a").join(
        screened.hint("merge").alias("b"), close, "left_semi"
    )
    smallest_first = F.sort_array(F.collect_list(F.struct("size", "id")))["id"]
    kept = materialize(passed.groupBy("bucket").agg(smallest_first.alias("ids")))
    few = F.size("ids") <= SMALL_BUCKET_SIZE

    larger = kept.filter(few).select("ids", F.posexplode("ids").alias("at", "id_b"))
    pairs = larger.select(
        F.explode(F.slice("ids", 1, F.col("at"))).alias("id_a"), "id_b"
    ).distinct()
    unscreened = lookup_join(members, too_large, ["bucket"], "left_semi").select(
        "bucket", "id"
    )
    others = (
        kept.filter(~few)
        .select("bucket", F.explode("ids").alias("id"))
        .union(unscreened)
    )
    buckets = others.groupBy("id").agg(
        F.sort_array(F.collect_list("bucket")).alias("buckets")
    )
    return materialize(pairs), materialize(buckets)


def _build_bitmaps(grams: DataFrame) -> DataFrame:
    """Each text's `size`, and the `BITMAP` in which each of its trigrams sets one bit."""
    bit = F.expr("shiftleft(1L, int(gram & 63))")
    word = F.pmod(F.shiftright("gram", 6), F.lit(len(BITMAP_COLUMNS)))
    words = [
        F.bit_or(F.when(word == at, bit).otherwise(0)).alias(name)
        for at, name in enumerate(BITMAP_COLUMNS)
    ]
    return grams.groupBy("id", "size").agg(*words)


def _drop_singleton_buckets(members: DataFrame) -> DataFrame:
    """The rows whose bucket has others, with the `count` of its rows."""
    return lookup_join(
        members,
        members.groupBy("bucket").count().filter(F.col("count") > 1),
        ["bucket"],
    )


def _split_skewed_buckets(members: DataFrame) -> DataFrame:
    """Replace a crowded bucket by one for each trigram of its prefixes, if fewer texts meet that way.

    That holds for texts of one template, but not for near copies, which share nearly all their trigrams.
    """
    crowded = members.filter(F.col("count") > TEXTS_PER_BLOCK).select(
        "*", F.posexplode("prefix").alias("rank", "gram")
    )
    per_gram = crowded.groupBy("bucket", "count", "gram").agg(
        F.pow(F.count("*"), 2).alias("meetings")
    )
    costs = per_gram.groupBy("bucket", "count").agg(F.sum("meetings").alias("meetings"))
    parted = materialize(
        costs.filter(F.col("meetings") < F.pow("count", 2)).select("bucket")
    )
    if parted.isEmpty():
        return members
    finer = {
        "bucket": F.xxhash64("bucket", "gram"),
        "earlier": F.concat("earlier", F.slice("prefix", 1, "rank")),
    }
    parts = (
        lookup_join(crowded, parted, ["bucket"], "left_semi")
        .withColumns(finer)
        .drop("count", "rank", "gram")
    )
    return materialize(
        lookup_join(members, parted, ["bucket"], "left_anti").unionByName(
            _drop_singleton_buckets(parts)
        )
    )


def _assign_lsh_buckets(grams: DataFrame, bands: int) -> DataFrame:
    """Each text's `buckets`, one for each band. The trigrams lie with their text already, so nothing is shuffled."""
    lowest = [
        F.min(F.xxhash64("band", F.lit(index), "gram"))
        for index in range(HASHES_PER_BAND)
    ]
    banded = grams.withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(bands))))
    per_band = banded.groupBy("id", "band").agg(F.xxhash64(*lowest).alias("bucket"))
    by_band = F.sort_array(F.collect_list(F.struct("band", "bucket")))["bucket"]
    return per_band.groupBy("id").agg(by_band.alias("buckets"))


def _build_prefixes(grams: DataFrame, threshold: Fraction) -> DataFrame:
    """Each text's rarest trigrams: so many that a similar text cannot lack them all."""
    frequencies = materialize(grams.groupBy("gram").agg(F.count("*").alias("texts")))
    rarest_first = F.sort_array(F.collect_list(F.struct("texts", "gram")))["gram"]
    per_text = lookup_join(grams, frequencies, ["gram"]).groupBy("id", "size")
    return per_text.agg(
        F.slice(rarest_first, 1, _prefix_length(threshold)).alias("prefix")
    )


def _prefix_length(share_in_common: Fraction, size: str = "size") -> Column:
    may_differ = 1 - share_in_common
    return F.expr(
        f"int(bigint({size}) * {may_differ.numerator} div {may_differ.denominator}) + 1"
    )
