"""Consecutive global row numbers, without the single-task bottleneck of an unpartitioned window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from speclink.operators.checkpoints import materialize


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column], output_column: str, start: int = 1
) -> DataFrame:
    """Add a bigint column that numbers the rows from ``start`` in the given order, which must have no ties.

    The rows are range-partitioned, sorted and numbered within each partition. They are then materialized so that
    task retries can't change the numbers, and each partition is offset by the row count of the preceding ones.
    Only one summary row per partition is collected to the driver.
    """
    indexed = materialize(
        df.orderBy(*order_by).withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        indexed.groupBy("_range").agg(F.min("_place"), count("*")).collect()
    )

    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_number = start
    for partition_id, min_row_id, row_count in partition_stats:
        offsets[partition_id] = next_number - min_row_id
        next_number += row_count

    row_number = col("_place") + get(lit(offsets), "_range")
    return indexed.withColumn(output_column, row_number).drop("_range", "_place")
