"""Filter a large history table to the keys of a batch before shuffling."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, isnotnull, isnull

from speclink.operators.bitmaps import LOW_BITS_MASK, IdSet
from speclink.operators.checkpoints import materialize
from speclink.operators.joins import union_by_name

MOST_BROADCAST_KEYS = 2_000_000


@dataclass(frozen=True)
class KeySet:
    """A materialized set of distinct bigint keys.

    Sets larger than ``MOST_BROADCAST_KEYS`` use a shuffle join, after pre-filtering rows on the low bits of the key.
    """

    values: DataFrame
    low: int | None
    high: int | None
    is_large: bool = False

    @classmethod
    def of(cls, *key_dfs: DataFrame) -> KeySet:
        """Build a key set from the non-null values of single-column DataFrames."""
        values = materialize(
            union_by_name(*(df.toDF("_key") for df in key_dfs)).dropna().distinct()
        )
        key_count, min_key, max_key = values.agg(
            count("*"), F.min("_key"), F.max("_key")
        ).first()
        is_large = key_count > MOST_BROADCAST_KEYS
        return cls(
            values if is_large else broadcast(values), min_key, max_key, is_large
        )

    @cached_property
    def _endings(self) -> IdSet:
        return IdSet.of(self.values, col("_key").bitwiseAND(LOW_BITS_MASK))

    def keep(self, df: DataFrame, key: Column | str) -> DataFrame:
        """Return the rows whose key is in the set. The min/max bounds are pushed down to the scan for file skipping."""
        key = col(key) if isinstance(key, str) else key
        candidates = df.filter(key.between(self.low, self.high))
        if self.is_large:
            candidates = self._endings.keep(
                candidates.withColumn("_ending", key.bitwiseAND(LOW_BITS_MASK)),
                "_ending",
            ).drop("_ending")
        return candidates.join(self.values, key == col("_key"), "left_semi")

    def drop(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose key is null or not in the set."""
        if self.is_large:
            return IdSet.of(self.values, "_key").drop(df, key)
        unmatched = df.filter(isnotnull(key)).join(
            self.values, col(key) == col("_key"), "left_anti"
        )
        return union_by_name(unmatched, df.filter(isnull(key)))
