"""Partition the pairwise comparisons within a large group into tiles, each pairing two blocks of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    when,
)

TILE_KEYS = ("row_block", "column_block")


def into_tiles(
    df: DataFrame, block: Column, n_blocks: Column, n_row_blocks: Column
) -> DataFrame:
    """Replicate rows to tiles that pair each of the first ``n_row_blocks`` blocks with itself and all later blocks.

    The ``TILE_KEYS`` columns identify the tile. ``in_rows`` and ``in_columns`` indicate which side of the tile a row
    belongs to; both are true for diagonal tiles.
    """
    last_paired_block = (
        when(col("_block") < n_row_blocks, n_blocks).otherwise(n_row_blocks) - 1
    )
    return (
        df.withColumn("_block", block)
        .withColumn("_partner", explode(sequence(lit(0), last_paired_block)))
        .withColumns(
            {
                "row_block": least("_block", "_partner"),
                "column_block": greatest("_block", "_partner"),
            }
        )
        .withColumns(
            {
                "in_rows": expr("_block = row_block"),
                "in_columns": expr("_block = column_block"),
            }
        )
        .drop("_block", "_partner")
    )
