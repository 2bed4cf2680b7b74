"""Group near-duplicate documents using MinHash LSH and connected components.

Documents with identical shingle sets are represented by the one with the smallest id. The remaining documents are
bucketed by band hash. Only the components are needed, so a bucket is never expanded into all of its pairs. Instead
it is resolved in up to three steps:

1. Compare each member with the bucket's smallest-id document. This connects near-identical copies in linear time.
2. If the bucket still spans several components, compare the members outside the largest with all others, tile by
   tile. Each tile emits only a spanning forest of its candidate pairs.
3. If one of those candidates is a false positive, check all remaining cross-component pairs in the bucket.

Each step filters pairs by signature agreement, then confirms them by exact Jaccard similarity. The result has no
false positive edges, and a pair that shares a band is skipped only if it is already connected.

Boilerplate can produce oversized buckets of non-duplicates, for which step 2 would be quadratic. These documents
are first re-bucketed by their rarest shingles, which separates them without losing any edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise, product, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lit,
    min_by,
    row_number,
    struct,
    to_json,
)

from speclink.concurrency import run_in_parallel
from speclink.llm.batches import (
    apply_arrow_udf,
    sizes_to_offsets,
    apply_text_udf,
    slice_by_size,
    sanitize_text,
    expand_struct,
)
from speclink.llm.minhash import SKETCH_SCHEMA, MinHash
from speclink.llm.skew import salted_lookup_join, with_group_aggregates
from speclink.llm.sparse_joins import join_sparse
from speclink.llm.stars import find_connected_components, union_sets, with_component_id
from speclink.llm.tiles import TILE_KEYS, into_tiles
from speclink.llm.words import to_bytes
from speclink.operators.checkpoints import materialize
from speclink.operators.joins import broadcast_if_small

BLOCK_SIZE = 512
# A bucket is oversized if at least this many of its blocks would have to be compared with all others.
_CROWD_BLOCKS = 16
_PAIRS_PER_BATCH = 1 << 13


def _verify_signatures(
    minhash: MinHash, forest: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each tile's cross-component pairs that pass the sketch filters, or a spanning forest of them if ``forest``."""
    for batch in batches:
        members = batch["members"].flatten()
        ids, components, sizes, in_rows, in_columns = (
            members.field(name).to_numpy(zero_copy_only=False)
            for name in ("id", "component_id", "n_shingles", "in_rows", "in_columns")
        )
        signatures = to_bytes(members.field("signature"))[1].reshape(len(members), -1)
        parities = (
            to_bytes(members.field("parities"))[1]
            .view(np.uint64)
            .reshape(len(members), -1)
        )

        def filter_pairs(pairs: np.ndarray) -> np.ndarray:
            a, b = pairs
            hamming_distances = np.bitwise_count(parities[a] ^ parities[b]).sum(
                axis=1, dtype=int
            )
            a, b = pairs = pairs[
                :, minhash.within_reach(sizes[a] + sizes[b], hamming_distances)
            ]
            return pairs[
                :, (signatures[a] == signatures[b]).sum(axis=1) >= minhash.min_agreement
            ]

        def find_tile_candidates(start: int, end: int) -> np.ndarray:
            tile = np.arange(start, end)
            rows = tile[in_rows[tile]]
            columns = tile[in_columns[tile]]
            unique_pair_mask = (rows[:, None] < columns) | ~in_rows[columns]
            row, column = np.nonzero(
                unique_pair_mask & (components[rows, None] != components[columns])
            )
            chunks = np.array_split(
                np.stack([rows[row], columns[column]]),
                len(row) // _PAIRS_PER_BATCH + 1,
                axis=1,
            )
            pairs = np.hstack([filter_pairs(chunk) for chunk in chunks])
            if forest and pairs.size:
                nodes = np.unique(components[tile], return_inverse=True)[1]
                pairs = pairs[
                    :, union_sets(np.arange(len(tile)), *nodes[pairs - start])
                ]
            return np.sort(ids[pairs], axis=0)

        tile_sizes = batch["members"].value_lengths().to_numpy()
        tiles = list(pairwise(sizes_to_offsets(tile_sizes)))
        for batch_slice in slice_by_size(tile_sizes.astype(int) ** 2):
            candidates = list(starmap(find_tile_candidates, tiles[batch_slice]))
            buckets = np.repeat(
                batch["bucket"][batch_slice].to_numpy(),
                [pairs.shape[1] for pairs in candidates],
            )
            yield pa.record_batch(
                [buckets, *np.hstack(candidates)], ["bucket", "a", "b"]
            )


def _find_unresolved_buckets(members: DataFrame, block_size: int) -> DataFrame:
    """Return the buckets that still need comparisons, with block counts inside and outside each bucket's core.

    The core needs no internal comparisons. It is the ``largest`` component, or the passive members if that is null.
    """
    return (
        members.groupBy("bucket", "component_id")
        .agg(count("*").alias("n"), count_if("passive").alias("n_passive"))
        .groupBy("bucket")
        .agg(
            *map(
                expr,
                (
                    "max(struct(n, component_id)) AS top",
                    "sum(n) AS n",
                    "sum(n_passive) AS n_passive",
                ),
            )
        )
        .withColumn("n_core", greatest("top.n", "n_passive"))
        .filter("n_core < n")
        .selectExpr(
            "bucket",
            "IF(top.n = n_core, top.component_id, NULL) AS largest",
            f"ceil((n - n_core) / {block_size}) AS n_outside",
            f"ceil(n_core / {block_size}) AS n_inside",
        )
    )


def _bucket_by_rarest_shingles(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Bucket texts by shared rare shingles using prefix filtering (Xiao et al., WWW 2008).

    With a text's shingles ranked from most to least frequent, the rank of the rarest one shared with another text
    is at least the size of their overlap. A row is ``passive`` if its rank is below the overlap needed to match a
    text of equal or larger size, so at least one side of every near-duplicate pair is not passive.
    """
    shingle_sets = materialize(
        texts.select(
            "id",
            apply_text_udf(minhash.hashed_sets, "array<long>", "text").alias(
                "shingles"
            ),
        )
    )
    exploded = shingle_sets.selectExpr(
        "id", "bigint(size(shingles)) AS size", "explode(shingles) AS shingle"
    )
    shared_shingles = with_group_aggregates(
        exploded, ["shingle"], "id", count("*").alias("n"), having="n > 1"
    )
    rank = (
        row_number()
        .over(Window.partitionBy("id").orderBy(desc("n"), "shingle"))
        .cast("long")
    )
    numerator, denominator = minhash.ratio
    prefixes = shared_shingles.withColumn("place", rank).filter(
        f"place * {denominator} >= size * {numerator}"
    )
    return prefixes.selectExpr(
        "shingle AS bucket",
        "id",
        f"place * {denominator + numerator} < size * {2 * numerator} AS passive",
    )


def _replace_oversized_buckets(
    members: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    minhash: MinHash,
    block_size: int,
) -> DataFrame:
    """Add ``component_id`` to the members and replace oversized buckets with rare-shingle buckets."""
    members = materialize(with_component_id(members, components))
    oversized = (
        _find_unresolved_buckets(members, block_size)
        .filter(col("n_outside") >= _CROWD_BLOCKS)
        .select("bucket")
    )
    if not oversized.count():
        return members
    oversized_members, other_members = (
        salted_lookup_join(members, oversized, ["bucket"], "id", how)
        for how in ("left_semi", "left_anti")
    )
    rebucketed = _bucket_by_rarest_shingles(
        texts.join(oversized_members, "id", "left_semi"), minhash
    )
    return materialize(
        other_members.unionByName(with_component_id(rebucketed, components))
    )


def _find_candidate_pairs(
    members: DataFrame,
    sketches: DataFrame,
    minhash: MinHash,
    block_size: int,
    forest: bool,
) -> DataFrame:
    """Return sketch-filtered pairs (``bucket``, ``a``, ``b``) that share a ``bucket`` but not a ``component_id``."""
    buckets = _find_unresolved_buckets(members, block_size)
    in_core_expr = "ifnull(component_id = largest, passive)"
    block_expr = f"IF({in_core_expr}, n_outside + pmod(xxhash64(id), n_inside), pmod(xxhash64(id), n_outside))"
    member_sketches = salted_lookup_join(
        members, buckets, ["bucket"], spread_by="id"
    ).join(sketches, "id")
    member = struct(
        "id",
        "component_id",
        "n_shingles",
        "signature",
        "parities",
        "in_rows",
        "in_columns",
    )
    return materialize(
        into_tiles(
            member_sketches,
            expr(block_expr),
            expr("n_outside + n_inside"),
            col("n_outside"),
        )
        .groupBy("bucket", *TILE_KEYS)
        .agg(collect_list(member).alias("members"))
        .mapInArrow(
            partial(_verify_signatures, minhash, forest), "bucket long, a long, b long"
        )
    )


def _confirm(candidates: DataFrame, texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each distinct pair (``a``, ``b``) with a ``linked`` flag from the exact Jaccard check."""

    def check_pairs(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        text_pairs = (
            product(left.as_py(), right.as_py())
            for left, right in zip(left_texts, right_texts)
        )
        return pa.array(
            [any(starmap(minhash.linked, pairs)) for pairs in text_pairs], pa.bool_()
        )

    endpoints = (
        candidates.select("a", "b")
        .distinct()
        .selectExpr("struct(a, b) AS pair", "explode(array(a, b)) AS id")
    )
    text_aggs = [
        expr(f"collect_set(IF(id = pair.{side}, text, NULL))")
        .cast("array<binary>")
        .alias(side)
        for side in "ab"
    ]
    pairs = (
        salted_lookup_join(endpoints, texts, ["id"], spread_by="pair")
        .groupBy("pair")
        .agg(*text_aggs)
    )
    return materialize(
        pairs.select(
            "pair.*", apply_arrow_udf(check_pairs, "boolean", "a", "b").alias("linked")
        )
    )


def _find_near_duplicate_edges(
    representatives: DataFrame, texts: DataFrame, minhash: MinHash, block_size: int
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as the representatives' near-duplicate graph."""
    banded = representatives.select("id", explode("buckets").alias("bucket"))
    id_range_aggs = F.min("id").alias("first"), F.max("id").alias("last")
    members = materialize(
        with_group_aggregates(
            banded, ["bucket"], "id", *id_range_aggs, having="first < last"
        ).drop("last")
    )

    # Re-bucket by pivot (smallest id), with the pivot and its members as two components, to compare each pair once.
    pivot_members = members.selectExpr(
        "first AS bucket", "id", "IF(id = first, 0L, 1L) AS component_id"
    )
    pivot_members = materialize(pivot_members.distinct()).withColumn(
        "passive", lit(False)
    )
    ids = pivot_members.select("id").distinct()
    filter_to_members = partial(
        join_sparse,
        key=col("id"),
        table=ids,
        how="left_semi",
        n_rows=ids.count(),
        row_bytes=8,
    )
    sketches, texts = run_in_parallel(
        texts.sparkSession,
        lambda: materialize(
            filter_to_members(representatives.drop("buckets", "set_digest"))
        ),
        lambda: materialize(filter_to_members(texts)),
    )

    def compare_members(
        bucket_members: DataFrame, forest: bool = False
    ) -> tuple[DataFrame, DataFrame]:
        """Return the confirmed edges and the buckets that produced a false positive candidate."""
        candidates = _find_candidate_pairs(
            bucket_members, sketches, minhash, block_size, forest
        )
        if candidates.isEmpty():
            return candidates.select("a", "b"), candidates.select("bucket")
        checked_pairs = _confirm(candidates, texts, minhash)
        false_positives = candidates.join(
            checked_pairs.filter("NOT linked"), ["a", "b"]
        )
        return (
            checked_pairs.filter("linked").select("a", "b"),
            false_positives.select("bucket").distinct(),
        )

    components = find_connected_components(compare_members(pivot_members)[0])
    remaining = members.filter("id <> first").selectExpr(
        "bucket", "id", "false AS passive"
    )
    remaining = _replace_oversized_buckets(
        remaining, components, texts, minhash, block_size
    )
    edges, unresolved_buckets = compare_members(remaining, forest=True)
    unresolved_buckets = materialize(unresolved_buckets)
    if not unresolved_buckets.isEmpty():
        components = find_connected_components(components.union(edges))
        remaining = salted_lookup_join(
            remaining.select("bucket", "id", "passive"),
            unresolved_buckets,
            ["bucket"],
            spread_by="id",
        )
        edges, _ = compare_members(
            materialize(with_component_id(remaining, components))
        )
    return components.union(edges)


def group_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    block_size: int = BLOCK_SIZE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's integer id, ``n_shingles``, ``component_id`` (the smallest id in its group) and ``kept``.

    Rows with a null id or with null, empty or blank text never match and are always kept. Rows that share an id are
    treated as one document, which can match on any of its texts. Other columns are ignored. ``block_size``
    sets how many sketches a task compares at once and does not affect the result.
    """
    texts = documents.select(
        col(id_column).cast("long"), sanitize_text(text_column)
    ).toDF("id", "text")
    sketches = materialize(
        expand_struct(
            texts, apply_text_udf(minhash.sketch, SKETCH_SCHEMA, "text")
        ).drop("text")
    )

    eligible = sketches.filter("id IS NOT NULL AND n_shingles > 0")
    id_range_aggs = F.min("id").alias("first"), F.max("id").alias("last")
    identical_sets = with_group_aggregates(
        eligible.select("id", "set_digest"),
        ["set_digest"],
        "id",
        *id_range_aggs,
        having="first < last",
    )
    duplicates = materialize(identical_sets.filter("id <> first").drop("last"))
    representatives = eligible.join(
        broadcast_if_small(duplicates, 1_000_000), ["id", "set_digest"], "left_anti"
    )

    edges = _find_near_duplicate_edges(
        representatives, texts, minhash, block_size
    ).union(duplicates.select("id", "first"))
    labeled = with_component_id(
        sketches.select("id", "n_shingles"), find_connected_components(edges)
    )
    return labeled.withColumnRenamed("id", id_column)


def drop_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, unchanged, breaking ties by smallest text.

    Rows with a null id are always kept.
    """
    groups = group_near_duplicates(
        documents, minhash, id_column=id_column, text_column=text_column
    )
    id_counts = (
        groups.toDF("id", *groups.columns[1:])
        .filter("id IS NOT NULL")
        .groupBy("id", "kept")
        .count()
    )
    duplicate_ids = materialize(id_counts.filter("NOT kept OR count > 1"))

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        return join_sparse(
            documents, col(id_column), ids.select("id"), how, ids.count(), row_bytes=8
        )

    unique_rows = filter_by_ids(duplicate_ids, "left_anti")
    repeated_ids = duplicate_ids.filter("kept")
    if repeated_ids.isEmpty():
        return unique_rows
    first_row = min_by(
        struct("*"), struct(sanitize_text(text_column), to_json(struct("*")))
    )
    deduplicated = (
        filter_by_ids(repeated_ids, "left_semi")
        .groupBy(col(id_column).alias("id"))
        .agg(first_row.alias("row"))
    )
    return unique_rows.union(deduplicated.select("row.*"))
