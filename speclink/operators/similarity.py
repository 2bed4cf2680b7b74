"""Join two sets of texts by the Jaccard similarity of their character trigrams.

Candidate pairs are generated with MinHash LSH (Broder, 1997) and then scored exactly. Two filters prune them with no
false negatives: prefix filtering splits oversized buckets by their texts' rarest trigrams (Bayardo, Ma and Srikant,
2007), and a bitmap filter rejects most dissimilar pairs without reading the texts (Sandes, Teodoro and Melo, 2020).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    arrow_udf,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from speclink.operators.checkpoints import materialize
from speclink.operators.joins import (
    join_on,
    union_by_name,
    with_partner,
    without_partner,
)
from speclink.operators.rows import filter_without_pushdown, ensure_min_partitions

# A pair with similarity s shares a bucket with probability 1 - (1 - s ** BAND_LENGTH) ** BANDS, or 99.4% at 0.6.
# False negatives are correlated among texts with a common substring, so recall needs this margin.
BANDS = 64
BAND_LENGTH = 5

_SEED = 2020


def pieces(text: Column | str) -> Column:
    """Return the distinct trigrams (three consecutive code points) of the text."""
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))."), 1))


def _add_sketches(texts: DataFrame) -> DataFrame:
    """Add each text's trigram ``hashes``, their count, and a 128-bit bitmap in which each trigram flips one bit."""
    bit_mask = "shiftleft(bigint(getbit(hash, 6) = {word}), int(hash & 63))"
    bitmap = {
        f"bits_{word}": expr(
            f"aggregate(hashes, 0L, (bits, hash) -> bits ^ {bit_mask.format(word=word)})"
        )
        for word in (0, 1)
    }
    hashed = texts.withColumn(
        "hashes", transform(pieces("text"), lambda trigram: xxhash64(trigram))
    )
    return hashed.withColumns({"size": F.size("hashes"), **bitmap})


def _may_be_similar(threshold: float) -> Column:
    """Build the bitmap filter. It has no false negatives: each differing bit implies a trigram unique to one text."""
    hamming_distance = expr(
        "bit_count(left_bits_0 ^ right_bits_0) + bit_count(left_bits_1 ^ right_bits_1)"
    )
    return hamming_distance <= ceil(
        expr("left_size + right_size") * ((1 - threshold) / (1 + threshold))
    )


def _select_side(df: DataFrame, side: str) -> DataFrame:
    """Select the left or right rows, prefixing every column except ``bucket`` with the side's name."""
    side_df = df.filter(col("is_left") == (side == "left")).drop("is_left")
    return side_df.withColumnsRenamed(
        {name: f"{side}_{name}" for name in side_df.columns if name != "bucket"}
    )


def _lsh_buckets(hashes_column: str, n_bands: int, band_length: int) -> Column:
    """Compute one LSH bucket per band from a non-empty array of hashes."""
    rng = np.random.default_rng(_SEED)
    hash_coeffs, band_coeffs = rng.integers(
        2**64, size=(2, n_bands, band_length, 1), dtype=np.uint64
    ) | np.uint64(1)

    @arrow_udf("array<bigint>")
    def min_hash_bands(trigram_hashes: pa.Array) -> pa.Array:
        hashes = trigram_hashes.flatten().to_numpy().view(np.uint64)
        sizes = trigram_hashes.value_lengths().to_numpy()
        starts = np.cumsum(sizes) - sizes
        buckets = np.empty((len(sizes), n_bands), np.uint64)
        for band in range(n_bands):
            min_hashes = np.minimum.reduceat(hash_coeffs[band] * hashes, starts, axis=1)
            buckets[:, band] = (band_coeffs[band] * min_hashes).sum(axis=0)
        offsets = np.arange(0, buckets.size + 1, n_bands, dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, buckets.view(np.int64).ravel())

    return min_hash_bands(hashes_column)


def _prefix_filter_ngrams(texts: DataFrame, threshold: float) -> DataFrame:
    """Return enough of each text's rarest trigrams that any pair meeting the threshold must share at least one."""
    trigrams = texts.select("id", explode("hashes").alias("piece"))
    counts = join_on(trigrams, trigrams.groupBy("piece").count(), ["piece"])
    by_frequency = counts.groupBy("id").agg(
        sort_array(collect_list(struct("count", "piece"))).alias("pieces")
    )
    size = F.size("pieces")
    prefix_length = size - floor(size * threshold).cast("int") + 1
    return by_frequency.select(
        "id", explode(F.slice("pieces.piece", 1, prefix_length)).alias("piece")
    )


def _join_within_buckets(bucketed: DataFrame, threshold: float) -> DataFrame:
    """Join left and right rows on ``bucket``, applying the bitmap filter as part of the join."""
    return (
        _select_side(bucketed, "left")
        .join(_select_side(bucketed, "right"), "bucket")
        .filter(_may_be_similar(threshold))
    )


def _find_candidate_pairs(
    bucketed: DataFrame, texts: DataFrame, threshold: float, crowd: int
) -> DataFrame:
    """Pair texts that share a bucket. Buckets with more than ``crowd`` pairs also require a shared rare trigram."""
    pair_counts = bucketed.groupBy("bucket").agg(
        expr("double(count_if(is_left)) * count_if(NOT is_left) AS pairs")
    )
    hot_buckets = materialize(pair_counts.filter(col("pairs") > crowd))
    if hot_buckets.isEmpty():
        return _join_within_buckets(bucketed, threshold)

    hot_rows = materialize(with_partner(bucketed, hot_buckets, ["bucket"]))
    prefixes = _prefix_filter_ngrams(with_partner(texts, hot_rows, ["id"]), threshold)
    rebucketed = materialize(
        hot_rows.join(prefixes, "id")
        .withColumn("bucket", xxhash64("bucket", "piece"))
        .drop("piece")
    )
    return _join_within_buckets(
        union_by_name(without_partner(bucketed, hot_buckets, ["bucket"]), rebucketed),
        threshold,
    )


def find_similar_texts(
    left: DataFrame,
    right: DataFrame,
    threshold: float,
    n_bands: int = BANDS,
    band_length: int = BAND_LENGTH,
    crowd: int = 100_000,
) -> DataFrame:
    """Return ``left_text``/``right_text`` pairs from two ``text`` columns whose ``similarity`` meets the threshold.

    Returned similarities are exact. Whether a pair is found depends only on its two texts and the number and length
    of the bands. Pairs with identical trigram sets are always found. Texts are deduplicated before matching.
    """
    combined = union_by_name(
        left.selectExpr("text", "true AS is_left"),
        right.selectExpr("text", "false AS is_left"),
    )
    distinct_texts = combined.filter("length(text) >= 3").distinct()
    texts = materialize(
        _add_sketches(distinct_texts).withColumn("id", monotonically_increasing_id())
    )
    banded = (
        ensure_min_partitions(texts)
        .withColumn("buckets", _lsh_buckets("hashes", n_bands, band_length))
        .drop("text", "hashes")
    )
    bucketed = (
        materialize(banded).withColumn("bucket", explode("buckets")).drop("buckets")
    )

    pairs = (
        _find_candidate_pairs(bucketed, texts, threshold, crowd)
        .select("left_id", "right_id")
        .distinct()
    )
    for side in ("left", "right"):
        pairs = pairs.join(_select_side(texts, side), f"{side}_id")
    scored = (
        pairs.withColumns({"a": pieces("left_text"), "b": pieces("right_text")})
        .withColumn("shared", F.size(array_intersect("a", "b")))
        .selectExpr(
            "left_text",
            "right_text",
            "shared / (size(a) + size(b) - shared) AS similarity",
        )
    )
    return filter_without_pushdown(scored, col("similarity") >= threshold)
