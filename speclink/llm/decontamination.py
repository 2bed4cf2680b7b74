"""Detect benchmark contamination in documents using a set similarity join with prefix filtering.

Text is split into words on non-alphanumeric ASCII characters, with A-Z lowercased. A benchmark window is
``window_words`` consecutive words of an item, or the whole item if shorter, represented as a set of positional
shingles. A document matches the window where a span of the same length contains enough of those shingles.

1. Scan the corpus once for candidate passages, in which enough shingles pass a single-hash Bloom filter of the
   benchmark. The filter has a bounded size and no false negatives. Identical passages are deduplicated.
2. Sort each window's shingles by their frequency in those passages. If m of them may be missing, one of
   the m + 1 rarest must occur, so only that prefix is joined.
3. Keep the candidate matches where the whole window fits in the passage, then verify them against the actual words.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_first,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    inline,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    regexp_extract_all,
    row_number,
    sha2,
    sort_array,
    split,
    translate,
    unhex,
)

from speclink.llm.batches import (
    sizes_to_offsets,
    apply_text_udf,
    make_list_array,
    row_key,
    slice_by_size,
    make_struct_array,
    sanitize_text,
)
from speclink.llm.skew import salted_lookup_join
from speclink.llm.sparse_joins import join_sparse
from speclink.llm.words import (
    GOLDEN_RATIO_64,
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    shingle_hashes,
    split_words,
)
from speclink.operators.checkpoints import materialize

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_FILTER_BITS_PER_WORD = 256
_MOST_FILTER_BITS = 1 << 28


@dataclass(frozen=True)
class OverlapConfig:
    """Settings for detecting overlap with a benchmark.

    A window matches if at least ``min_containment`` of its shingles match by position; 1 requires an exact match.
    A document is contaminated if at least one in ``words_per_hit`` of its words falls within a match.
    """

    window_words: int = 13
    shingle_words: int = 3
    min_containment: float = 1.0
    words_per_hit: int = 20

    def __post_init__(self) -> None:
        if (
            not 0 < self.min_containment <= 1
            or min(self.window_words, self.shingle_words) < 1
        ):
            raise ValueError(
                f"The containment must be above 0 and at most 1, and the sizes positive: {self}"
            )

    def shape(self, length: int) -> tuple[int, int, int]:
        """Return the shingle size, shingle count and minimum matching shingles for a window of ``length`` words."""
        size = min(self.shingle_words, length)
        return (
            size,
            length - size + 1,
            max(1, math.ceil(self.min_containment * (length - size + 1) - 1e-9)),
        )


class _ShingleFilter(NamedTuple):
    """Single-hash Bloom filter keyed by benchmark shingle and window length."""

    lengths: list[int]
    bits: np.ndarray


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_words(pc.ascii_lower(texts), NOT_ALPHANUMERIC)


def _bit_positions(shingles: np.ndarray, length: int, n_bits: int) -> np.ndarray:
    return ((shingles + length) * GOLDEN_RATIO_64 >> 65 - n_bits.bit_length()).view(
        np.int64
    )


def _build_filter(items: DataFrame, overlap: OverlapConfig) -> _ShingleFilter:
    n_words, lengths = items.agg(F.sum(F.size("words")), collect_set("length")).first()
    n_bits = min(
        _MOST_FILTER_BITS, 1 << ((n_words or 1) * _FILTER_BITS_PER_WORD).bit_length()
    )

    def hash_to_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length in batch["length"].unique().to_pylist():
                texts = (
                    batch["text"]
                    .filter(pc.equal(batch["length"], length))
                    .cast(pa.string())
                )
                for chunk in slice_by_size(pc.binary_length(texts).to_numpy()):
                    words = _tokenize(texts[chunk])
                    size = overlap.shape(length)[0]
                    shingles = shingle_hashes(words.hashes(), words.remaining(), size)[
                        words.remaining() >= size
                    ]
                    yield pa.record_batch(
                        {"slot": _bit_positions(shingles, length, n_bits)}
                    )

    nonzero_blocks = (
        items.select("text", "length")
        .mapInArrow(hash_to_slots, "slot long")
        .groupBy(expr("int(slot DIV 64) AS place"))
        .agg(expr("bit_or(shiftleft(1L, int(slot % 64))) AS bits"))
        .toArrow()
    )
    bits = np.zeros(n_bits // 64, np.int64)
    bits[nonzero_blocks["place"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
    return _ShingleFilter(sorted(lengths), bits)


def _find_candidate_passages(
    overlap: OverlapConfig, shingle_filter: _ShingleFilter, texts: pa.Array
) -> pa.Array:
    """Return each text's word count and candidate passages, which cover every possible window match."""
    words = _tokenize(texts)
    hashes = words.hashes()
    remaining = words.remaining()
    shapes = {length: overlap.shape(length) for length in shingle_filter.lengths}
    shingles = {
        size: shingle_hashes(hashes, remaining, size)
        for size in {shape[0] for shape in shapes.values()}
    }

    coverage_deltas = np.zeros(len(hashes) + 1, np.int32)
    for length, (size, n_shingles, min_matches) in shapes.items():
        slots = _bit_positions(shingles[size], length, 64 * len(shingle_filter.bits))
        cumulative_hits = sizes_to_offsets(
            shingle_filter.bits[slots >> 6] >> (slots & 63) & 1
        )
        starts = np.flatnonzero(
            cumulative_hits[n_shingles:] - cumulative_hits[:-n_shingles] >= min_matches
        )
        starts = starts[remaining[starts] >= length]
        coverage_deltas[starts] += 1
        coverage_deltas[starts + length] -= 1

    positions = np.flatnonzero(np.cumsum(coverage_deltas))
    text_indices = np.searchsorted(words.bounds, positions, "right") - 1
    run_starts = np.flatnonzero(np.diff(positions + text_indices, prepend=-2) != 1)
    tokens = make_list_array(
        np.append(run_starts, len(positions)),
        words.spellings.take(words.codes[positions]),
    )
    passages = make_struct_array(
        first=positions[run_starts] - words.bounds[text_indices[run_starts]],
        text=pc.binary_join(tokens, " "),
    )
    passage_offsets = np.searchsorted(
        text_indices[run_starts], np.arange(len(texts) + 1)
    )
    return make_struct_array(
        n_words=np.diff(words.bounds),
        passages=make_list_array(passage_offsets, passages),
    )


def _explode_shingles(df: DataFrame, words_column: str, place: str) -> DataFrame:
    """Explode a word array into one row per ``shingle`` of ``size`` words.

    The optimizer estimates the output to be as small as the input, so a merge hint stops it from being broadcast.
    """
    positions = expr(f"explode(sequence(0, size({words_column}) - size))")
    exploded = df.filter(f"size({words_column}) >= size").withColumn(place, positions)
    return exploded.withColumn(
        "shingle", expr(f"xxhash64(slice({words_column}, {place} + 1, size))")
    ).hint("merge")


def _build_windows(
    items: DataFrame, overlap: OverlapConfig, lengths: list[int]
) -> DataFrame:
    """Return the distinct benchmark windows with their item ids and shingle parameters."""
    shapes = map_from_arrays(
        lit([0, *lengths]), lit([[0, 0, 0], *(list(overlap.shape(n)) for n in lengths)])
    )
    return (
        items.withColumn("skip", expr("explode(sequence(0, size(words) - length))"))
        .groupBy(expr("slice(words, skip + 1, length) AS window"), "length")
        .agg(collect_set("item_id").alias("item_ids"))
        .withColumns(
            {
                name: shapes[col("length")][i]
                for i, name in enumerate(("size", "n_shingles", "needed"))
            }
        )
    )


def _find_window_matches(
    passages: DataFrame, windows: DataFrame, shingle_sizes: list[int]
) -> DataFrame:
    """Join each ``passage`` to the windows it contains, with their ``start``, ``length`` and ``item_ids``."""
    with_sizes = passages.withColumn(
        "size", explode(lit(shingle_sizes).cast("array<int>"))
    )
    shingles = _explode_shingles(with_sizes, "words", "place").selectExpr(
        "shingle", "passage", "place", "size(words) AS room", "n"
    )
    frequencies = shingles.groupBy("shingle").agg(F.sum("n").alias("frequency"))

    rarest_first = Window.partitionBy("window").orderBy(
        asc_nulls_first("frequency"), "shingle", "offset"
    )
    prefixes = (
        salted_lookup_join(
            _explode_shingles(windows, "window", "offset"),
            frequencies,
            ["shingle"],
            "window",
            "left",
        )
        .withColumn("rank", row_number().over(rarest_first))
        .filter("rank <= n_shingles - needed + 1 AND frequency IS NOT NULL")
    )
    candidates = (
        salted_lookup_join(
            shingles.drop("n"), prefixes, ["shingle"], spread_by="passage"
        )
        .withColumn("start", expr("place - offset"))
        .filter("length <= room AND start BETWEEN 0 AND room - length")
    )
    match_predicate = "i -> slice(words, start + i, size) = slice(window, i, size)"
    with_words = candidates.join(passages.hint("merge"), "passage")
    return with_words.filter(
        f"size(filter(sequence(1, n_shingles), {match_predicate})) >= needed"
    )


def _collect_union(array_column: Column) -> Column:
    return sort_array(array_distinct(flatten(collect_set(array_column))))


def _compute_overlap(
    texts: DataFrame, benchmark: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Compute contamination metrics for each (``key``, ``text``) row."""
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    items = (
        benchmark.select(
            col("item_id").cast("string"), sanitize_text("text").alias("text")
        )
        .withColumn("words", regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0))
        .withColumn("length", least(F.size("words"), lit(overlap.window_words)))
        .filter("length > 0")
    )
    shingle_filter = _build_filter(items, overlap)

    schema = "n_words long, passages array<struct<first: long, text: string>>"
    scanned = texts.select(
        "key",
        apply_text_udf(
            partial(_find_candidate_passages, overlap, shingle_filter), schema, "text"
        ).alias("scan"),
    )
    scanned = materialize(
        scanned.select("key", "scan.*", monotonically_increasing_id().alias("row"))
    )
    candidates = scanned.select("row", "key", "n_words", inline("passages"))
    candidates = candidates.withColumn("passage", unhex(sha2("text", 256)))
    passages = candidates.groupBy("passage", "text").agg(count("*").alias("n"))
    passages = materialize(
        passages.select("passage", "n", split("text", " ").alias("words"))
    )

    sizes = sorted({overlap.shape(length)[0] for length in shingle_filter.lengths})
    passage_hits = (
        _find_window_matches(
            passages, _build_windows(items, overlap, shingle_filter.lengths), sizes
        )
        .groupBy("passage")
        .agg(
            _collect_union(expr("sequence(start, start + length - 1)")).alias("hit"),
            _collect_union("item_ids").alias("item_ids"),
        )
    )
    document_hits = (
        salted_lookup_join(
            candidates.drop("text"), passage_hits, ["passage"], "row", "left"
        )
        .groupBy("row", "key", "n_words")
        .agg(
            _collect_union(expr("transform(hit, i -> first + i)")).alias("hit_words"),
            _collect_union("item_ids").alias("item_ids"),
        )
    )
    without_candidates = scanned.filter("size(passages) = 0").select(
        "row", "key", "n_words", array(), array()
    )
    return document_hits.union(without_candidates).selectExpr(
        "key",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "hit_words",
        "item_ids",
        f"n_hit > 0 AND n_hit * {overlap.words_per_hit} >= n_words AS contaminated",
    )


def measure_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = OverlapConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, ``n_words``, ``n_hit``, ``hit_words``, ``item_ids`` and ``contaminated``.

    The benchmark has ``item_id`` and ``text`` columns and may be any size. ``hit_words`` holds the zero-based
    positions of words in any matched window. ``item_ids`` lists those windows' items as sorted, distinct strings;
    an item with a null id produces hits but is not listed. A null text has no words, and an item without words has
    no windows. Each row is evaluated on its own text, regardless of its id. Other columns are ignored.
    """
    texts = documents.select(id_column, text_column).toDF("key", "text")
    return _compute_overlap(texts, benchmark, overlap).withColumnRenamed(
        "key", id_column
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = OverlapConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the uncontaminated rows unchanged. Null and empty texts are kept; an empty benchmark drops nothing."""
    join_key = row_key(id_column, text_column)
    metrics = _compute_overlap(
        documents.select(join_key, text_column).toDF("key", "text"), benchmark, overlap
    )
    contaminated = materialize(metrics.filter("contaminated").select("key"))
    return join_sparse(
        documents,
        join_key,
        contaminated,
        "left_anti",
        contaminated.count(),
        row_bytes=64,
    )
