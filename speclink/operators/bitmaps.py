"""Filter a wide DataFrame by a large set of numeric IDs without shuffling it.

IDs are packed into a bitmap with 64 consecutive IDs per word, making sequential IDs compact enough to broadcast.
Results are exact for any IDs; sets too sparse to broadcast fall back to a shuffle join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, isnotnull, shiftright, xxhash64

from speclink.operators.checkpoints import drop_checkpoint, materialize
from speclink.operators.joins import (
    left_join_nullable_key,
    never_broadcast,
    union_by_name,
    anti_join_nullable_key,
    with_partner,
)

MOST_BROADCAST_WORDS = 4_000_000
MOST_BROADCAST_ROWS = 500_000

# Keeping only the low 27 bits caps the bitmap at 16 MB, regardless of the number of keys.
LOW_BITS_MASK = 2**27 - 1


@dataclass(frozen=True)
class IdSet:
    """A set of non-null integer IDs, with a bitmap unless it would exceed ``MOST_BROADCAST_WORDS``."""

    ids: DataFrame
    words: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, key: Column | str) -> IdSet:
        """Build a set from the values of ``key``, which may contain duplicates."""
        ids_df = df.select(key).toDF("_id").dropna()
        bits = expr("bit_or(shiftleft(1L, int(_id & 63))) AS _bits")
        bitmap_df = materialize(
            ids_df.groupBy(shiftright("_id", 6).alias("_word")).agg(bits)
        )
        if bitmap_df.count() <= MOST_BROADCAST_WORDS:
            return cls(ids_df, broadcast(bitmap_df))
        drop_checkpoint(bitmap_df)
        return cls(ids_df, None)

    def keep(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose ID is in the set."""
        if self.words is None:
            return with_partner(df.filter(isnotnull(key)), self.ids.toDF(key), [key])
        return df.join(self.words, _is_bit_set(key), "left_semi")

    def drop(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose ID is null or not in the set."""
        if self.words is None:
            return anti_join_nullable_key(df, self.ids.toDF(key), key)
        return df.join(self.words, _is_bit_set(key), "left_anti")


def _is_bit_set(key: str) -> Column:
    return expr(f"shiftright({key}, 6) = _word AND getbit(_bits, int({key} & 63)) = 1")


def bitmap_anti_join(df: DataFrame, exclude_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose numeric ID is null or absent from ``exclude_df``."""
    return IdSet.of(exclude_df, key).drop(df, key)


def bitmap_prefilter(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose hashed key shares its low bits with a value in the single-column ``keys_df``.

    The result includes every true match and may include false positives.
    """
    low_bits_set = IdSet.of(keys_df.toDF("_key"), col("_key").bitwiseAND(LOW_BITS_MASK))
    return low_bits_set.keep(
        df.withColumn("_ending", key.bitwiseAND(LOW_BITS_MASK)), "_ending"
    ).drop("_ending")


def left_join_sparse(df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Apply ``left_join_nullable_key`` with a narrow, materialized lookup table that matches few rows.

    The join key must have the same type on both sides. A table larger than ``MOST_BROADCAST_ROWS`` uses a shuffle
    join, restricted to rows whose key hash shares its low bits with one in the table. The remaining rows bypass
    the join, at the cost of a second scan.
    """
    if table.count() <= MOST_BROADCAST_ROWS:
        return left_join_nullable_key(df, broadcast(table), key)
    low_bits = xxhash64(key).bitwiseAND(LOW_BITS_MASK)
    low_bits_set = IdSet.of(table.dropna(subset=key), low_bits)
    hashed_df = df.withColumn("_ending", low_bits)
    candidates_df, unmatched_df = (
        filter_fn(hashed_df, "_ending").drop("_ending")
        for filter_fn in (low_bits_set.keep, low_bits_set.drop)
    )
    return union_by_name(
        left_join_nullable_key(candidates_df, never_broadcast(table), key), unmatched_df
    )
