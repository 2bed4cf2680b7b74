"""Cluster embeddings by exact cosine similarity, using tiled int8 matrix products as a prefilter.

A unit vector u is represented as s * q + e, with int8 codes q, a scale s and a residual of known norm |e|. By
Cauchy-Schwarz, the cosine of two vectors is within |e| + |e'| + |e| * |e'| of s * s' * (q . q'). Only pairs whose
upper bound reaches the threshold are recomputed in double precision, so there are no false negatives or positives.

Identical vectors are deduplicated first. Tiles return link counts and one edge per linked vector, never all pairs.
An exact result still takes quadratic work in the number of distinct vectors; hashing distributes that work evenly.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    monotonically_increasing_id,
    size,
)

from speclink.concurrency import run_in_parallel
from speclink.llm.batches import (
    apply_arrow_udf,
    sizes_to_offsets,
    slice_by_size,
    make_struct_array,
    expand_struct,
)
from speclink.llm.skew import salted_lookup_join, with_group_aggregates
from speclink.llm.stars import find_connected_components, union_sets, with_component_id
from speclink.llm.tiles import TILE_KEYS, into_tiles
from speclink.llm.words import from_bytes, to_bytes
from speclink.operators.checkpoints import materialize

BLOCK_BYTES = 8 << 20

_IS_VALID_EMBEDDING = """id IS NOT NULL AND exists(vector, x -> x <> 0) IS TRUE
    AND forall(vector, x -> abs(x) < double('Infinity')) IS TRUE"""
_MAX_QUANTISED_VALUE = 127
_VECTORS_PER_BATCH = 1024
_ELEMENTS_PER_BATCH = 1 << 18
# Well above any double-precision rounding error in computing a bound.
_ROUNDING_TOLERANCE = 1e-9


class _Tile(NamedTuple):
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray
    vectors: np.ndarray
    squares: np.ndarray


def _rescale_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return offsets and flat values, scaling each vector by a power of two to keep its squared norm finite."""
    sizes = vectors.value_lengths().to_numpy()
    offsets = sizes_to_offsets(sizes)
    values = vectors.flatten().to_numpy().astype(np.float64)
    exponents = np.frexp(np.maximum.reduceat(np.abs(values), offsets[:-1]))[1]
    return offsets, np.ldexp(values, -np.repeat(exponents, sizes))


def _quantise_slice(vectors: pa.Array) -> pa.Array:
    offsets, values = _rescale_vectors(vectors)
    starts, sizes = offsets[:-1], np.diff(offsets)
    unit_vectors = values / np.repeat(
        np.sqrt(np.add.reduceat(values**2, starts)), sizes
    )
    scales = np.maximum.reduceat(np.abs(unit_vectors), starts) / _MAX_QUANTISED_VALUE
    codes = np.rint(unit_vectors / np.repeat(scales, sizes)).astype(np.int8)
    errors = np.sqrt(
        np.add.reduceat((unit_vectors - codes * np.repeat(scales, sizes)) ** 2, starts)
    )
    return make_struct_array(
        codes=from_bytes(offsets, codes).view(pa.binary()), scale=scales, error=errors
    )


def _quantise(vectors: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _quantise_slice(vectors[chunk])
            for chunk in slice_by_size(4 * vectors.value_lengths().to_numpy())
        ]
    )


def _find_candidate_pairs(
    tile: _Tile, rows: np.ndarray, columns: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the pairs whose cosine similarity may reach the threshold."""

    def min_estimate(error_a: np.ndarray, error_b: np.ndarray) -> np.ndarray:
        return threshold - (error_a + error_b + error_a * error_b) - _ROUNDING_TOLERANCE

    # Integers below 2^24 are exact in float32, which unlike int8 has fast matrix multiplication.
    dtype = (
        np.float32
        if tile.codes.shape[1] * _MAX_QUANTISED_VALUE**2 < 2**24
        else np.float64
    )
    products = tile.codes[rows].astype(dtype) @ tile.codes[columns].astype(dtype).T

    # Prune with a per-row cutoff that is valid for every column, then check each remaining pair's own bound.
    minimums = (
        min_estimate(tile.errors[rows], tile.errors[columns].max()) / tile.scales[rows]
    )
    cutoffs = np.floor(
        np.minimum(
            minimums / tile.scales[columns].max(), minimums / tile.scales[columns].min()
        )
    )
    row, column = np.divmod(
        np.flatnonzero(products >= cutoffs.astype(dtype)[:, None]), len(columns)
    )
    a, b = pairs = np.stack([rows[row], columns[column]])
    estimates = products[row, column] * tile.scales[a] * tile.scales[b]
    return pairs[
        :, (a < b) & (estimates >= min_estimate(tile.errors[a], tile.errors[b]))
    ]


def _verify_pairs(tile: _Tile, pairs: np.ndarray, threshold: float) -> np.ndarray:
    def cosine_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.vecdot(tile.vectors[a], tile.vectors[b]) / np.sqrt(
            tile.squares[a] * tile.squares[b]
        )

    batches = np.array_split(
        pairs, pairs.shape[1] * tile.vectors.shape[1] // _ELEMENTS_PER_BATCH + 1, axis=1
    )
    return pairs[
        :, np.concatenate([cosine_similarity(*batch) for batch in batches]) >= threshold
    ]


def _link_tile(threshold: float, table: pa.Table) -> pa.Table:
    """Return the link count and tile-local component ``root`` for each vector that has links in the tile."""
    table = (
        table.sort_by([("in_rows", "descending"), ("scale", "ascending")])
        .combine_chunks()
        .to_batches()[0]
    )
    vectors = _rescale_vectors(table["vector"])[1].reshape(len(table), -1)
    codes = to_bytes(table["codes"])[1].view(np.int8).reshape(vectors.shape)
    tile = _Tile(
        codes,
        table["scale"].to_numpy(),
        table["error"].to_numpy(),
        vectors,
        np.vecdot(vectors, vectors),
    )

    def batch_indices(side: str) -> list[np.ndarray]:
        indices = np.flatnonzero(table[side].to_numpy(zero_copy_only=False))
        return [
            indices[start : start + _VECTORS_PER_BATCH]
            for start in range(0, len(indices), _VECTORS_PER_BATCH)
        ]

    ids, nodes = np.unique(table["original"].to_numpy(), return_inverse=True)
    roots = np.arange(len(ids))
    copies = table["copies"].to_numpy()
    n_links = np.zeros(len(table), np.int64)
    for rows in batch_indices("in_rows"):
        for columns in batch_indices("in_columns"):
            if rows[0] <= columns[0]:
                a, b = _verify_pairs(
                    tile,
                    _find_candidate_pairs(tile, rows, columns, threshold),
                    threshold,
                )
                np.add.at(n_links, a, copies[b])
                np.add.at(n_links, b, copies[a])
                union_sets(roots, nodes[a], nodes[b])
    result = {
        "key": table["key"],
        "original": table["original"],
        "root": ids[roots[nodes]],
        "n_links": n_links,
    }
    return pa.table(result).filter(n_links > 0)


def _find_links(distinct: DataFrame, threshold: float, block_bytes: int) -> DataFrame:
    with_dimensions = distinct.withColumn("dimensions", size("vector"))
    n_blocks = ceil(F.sum(8 * col("dimensions").cast("long") + 64) / block_bytes).alias(
        "n_blocks"
    )
    with_block_counts = with_group_aggregates(
        with_dimensions, ["dimensions"], "key", n_blocks
    )
    tiles = into_tiles(
        with_block_counts,
        expr("pmod(xxhash64(key), n_blocks)"),
        col("n_blocks"),
        col("n_blocks"),
    )
    schema = "key long, original long, root long, n_links long"
    return tiles.groupBy("dimensions", *TILE_KEYS).applyInArrow(
        lambda table: _link_tile(threshold, table), schema
    )


def group_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    block_bytes: int = BLOCK_BYTES,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each row's integer id, ``n_links``, ``component_id`` (the minimum id in its component) and ``kept``.

    Two rows are linked if their cosine similarity is at least ``threshold``; ``n_links`` counts a row's neighbours,
    including exact duplicates. A row has no links if its id is null, or its vector is null, empty, zero or has a null
    or non-finite element. Vectors of different dimensions are never linked. Rows that share an id share a component.
    Other columns are ignored. ``block_bytes`` sets the size of each side of a tile and does not affect the result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError(f"A cosine lies between -1 and 1, unlike {threshold}")
    df = embeddings.select(col(id_column).cast("long"), vector_column).toDF(
        "id", "vector"
    )
    if df.dtypes[1][1] != "array<float>":
        df = df.withColumn("vector", col("vector").cast("array<double>"))
    valid = df.filter(_IS_VALID_EMBEDDING)

    distinct = valid.groupBy("vector").agg(
        F.min("id").alias("original"), count("*").alias("copies")
    )
    distinct = expand_struct(
        distinct,
        apply_arrow_udf(
            _quantise, "codes binary, scale double, error double", "vector"
        ),
    )
    distinct = materialize(distinct.withColumn("key", monotonically_increasing_id()))
    id_mapping = salted_lookup_join(
        valid,
        distinct.select("vector", "key", "original", "copies"),
        ["vector"],
        spread_by="id",
    )
    id_mapping, links = run_in_parallel(
        df.sparkSession,
        lambda: materialize(id_mapping.drop("vector")),
        lambda: materialize(_find_links(distinct, threshold, block_bytes)),
    )

    components = find_connected_components(
        links.select("original", "root")
        .union(id_mapping.select("id", "original"))
        .toDF("a", "b")
    )
    link_counts = links.groupBy("key").agg(F.sum("n_links").alias("n_links"))
    valid_counts = salted_lookup_join(
        id_mapping, link_counts, ["key"], "id", "left"
    ).selectExpr("id", "ifnull(n_links, 0) + copies - 1 AS n_links")
    all_counts = valid_counts.union(
        df.filter(f"NOT ({_IS_VALID_EMBEDDING})").selectExpr("id", "0L")
    )
    return with_component_id(all_counts, components).withColumnRenamed("id", id_column)
