"""Per-key aggregations. Each reduces rows on the map side, so hot keys don't skew the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asc_nulls_last(*columns: Column | str) -> list[Column]:
    """Return ascending sort keys with nulls last; Spark's default puts them first."""
    return [F.asc_nulls_last(column) for column in columns]


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given sort order.

    Spark plans ``row_number() = 1`` as a window group limit on both sides of the shuffle, so each input
    partition emits only one row per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def count_by(
    df: DataFrame, *keys: Column | str, weight: str | None = None
) -> DataFrame:
    """Count rows per key as ``n``. Null keys form their own group.

    If a ``weight`` column is given, sum it instead, so that coarser counts can be rolled up from one
    fine-grained aggregate without rescanning a large table.
    """
    count = F.sum(weight) if weight else F.count("*")
    return df.groupBy(*keys).agg(count.alias("n"))


def with_total(counts: DataFrame) -> DataFrame:
    """Add ``total``, the sum of all ``n``, to every row without shuffling to a single partition."""
    return counts.withColumn("total", counts.select(F.sum("n")).scalar())
