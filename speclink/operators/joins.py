"""Null-safe joins, structured so that adaptive query execution (AQE) can split skewed partitions.

AQE splits a skewed partition only if both sides come directly from a shuffle. It can split either side
of an inner join, the left side of a left, semi or anti join, and neither side of a full outer join. A
null-safe join hashes its keys differently from an aggregation, so even a side that was just grouped by
the same keys gets the shuffle that skew handling requires.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    equal_null,
    isnotnull,
    isnull,
    spark_partition_id,
    when,
)


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on shared key columns, keeping one copy of each key."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [equal_null(key, alias) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Count the rows and add a broadcast hint if there are at most ``max_rows``. Assumes narrow rows."""
    return broadcast(df) if df.count() <= max_rows else df


def never_broadcast(df: DataFrame) -> DataFrame:
    """Add a sort-merge hint, for joins in which both sides grow with the data.

    Spark estimates a stored table by its compressed size, and could otherwise send millions of rows through the driver.
    """
    return df.hint("merge")


def with_partner(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs in ``other``, using a null-safe semi join."""
    return join_on(df, other.select(*keys).distinct(), keys, "left_semi")


def without_partner(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key doesn't occur in ``other``, using a null-safe anti join."""
    return join_on(df, other.select(*keys).distinct(), keys, "left_anti")


def union_by_name(df: DataFrame, *others: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    for other in others:
        df = df.unionByName(other, allowMissingColumns=True)
    return df


def anti_join_nullable_key(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is null or doesn't occur in ``other``. Rows with a null key bypass the join."""
    return union_by_name(
        without_partner(df.filter(isnotnull(key)), other, [key]), df.filter(isnull(key))
    )


def left_join_nullable_key(df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left join on a nullable key, for file-backed input that is too expensive to scan twice. Null keys never match.

    Rows with a null key are salted with their input partition id, which preserves their distribution and avoids skew.
    """
    salt = when(isnull(key), spark_partition_id()).otherwise(-1)
    left, right = (side.withColumn("_origin", salt) for side in (df, table))
    return left.join(right, [key, "_origin"], "left").drop("_origin")


def left_join_many(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a left join that tolerates skew on either side, as an inner join plus the unmatched left rows."""
    return union_by_name(join_on(left, right, keys), without_partner(left, right, keys))


def full_join_skewed(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a full outer join that tolerates skew on either side.

    Each input is read three times, so materialize both first.
    """
    return union_by_name(
        left_join_many(left, right, keys), without_partner(right, left, keys)
    )
