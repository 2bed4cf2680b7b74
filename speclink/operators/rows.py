"""Helpers for query plans dominated by expensive per-row expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, when


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive derived columns without recomputing them.

    Spark pushes a regular filter below projections by inlining each column's full expression wherever the
    condition references it. For cleaned strings, that duplicates work without enabling file skipping.
    Exploding each row into one or zero rows gives the same result, and the optimizer doesn't push it down.
    """
    return df.withColumn("_kept", explode(when(condition, expr("array(true)")))).drop(
        "_kept"
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep the rows where all the given columns are non-null, using ``filter_without_pushdown``."""
    return filter_without_pushdown(
        df, expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))
    )


def drop_empty_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the rows where all the given columns are null, using ``filter_without_pushdown``."""
    return filter_without_pushdown(
        df, expr(" OR ".join(f"{name} IS NOT NULL" for name in columns))
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a freshly read table to the default parallelism if it has at most half that many partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )
