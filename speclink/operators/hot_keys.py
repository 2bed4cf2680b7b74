"""Share the pairs of a hot join key among many tasks, whichever side makes it hot.

Adaptive execution judges a partition by the bytes that go in. It overlooks a key whose rows compress well, and one
with a few thousand rows on each side, which come out as millions of pairs. So the rows per key are estimated first.
Each side of a large key is cut into blocks, and every block meets every block of the other side under a key of its
own. The estimate only shapes the plan: all rows are joined, and each pair comes out once, whatever it says.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

BLOCK_ROWS = 2000
MAX_BLOCKS = 4096
# A key that isn't among so many largest ones has less than a thousandth of the rows.
MAX_HOT_KEYS = 1000

_IDS_PER_SAMPLE = 64
_BLOCK_COUNT_COLUMNS = ("_left_blocks", "_right_blocks")


def _sample_keys(rows: DataFrame, key: str, id_column: str, side: str) -> DataFrame:
    """The keys of a few ids. Choosing by id lets the filter sink below whatever groups the rows by it."""
    chosen = rows.filter(pmod(xxhash64(id_column), lit(_IDS_PER_SAMPLE)) == 0)
    return chosen.select(key, lit(side).alias("side"))


def find_hot_keys(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_id: str,
    right_id: str,
    block_rows: int = BLOCK_ROWS,
) -> pa.Table:
    """The largest keys that need several blocks, each with its number of blocks on either side."""
    probes = _sample_keys(left, key, left_id, _BLOCK_COUNT_COLUMNS[0]).union(
        _sample_keys(right, key, right_id, _BLOCK_COUNT_COLUMNS[1])
    )
    needed = {
        side: ceil(count_if(col("side") == side) * _IDS_PER_SAMPLE / block_rows)
        for side in _BLOCK_COUNT_COLUMNS
    }
    sizes = (
        probes.dropna()
        .groupBy(key)
        .agg(*(blocks.alias(side) for side, blocks in needed.items()))
    )
    largest = (
        sizes.filter(greatest(*_BLOCK_COUNT_COLUMNS) > 1)
        .orderBy(greatest(*_BLOCK_COUNT_COLUMNS).desc(), key)
        .limit(MAX_HOT_KEYS)
    )
    return largest.toArrow()


def _with_tile_key(
    rows: DataFrame, hot: DataFrame, key: str, own: str, other: str
) -> DataFrame:
    blocks = {
        side: least(greatest(side, lit(1)), lit(MAX_BLOCKS))
        for side in _BLOCK_COUNT_COLUMNS
    }
    return (
        rows.filter(isnotnull(key))
        .join(hot, key, "left")
        .withColumn(own, pmod(F.hash(*rows.columns), blocks[own]))
        .withColumn(other, explode(sequence(lit(0), blocks[other] - 1)))
        .withColumn(key, struct(key, *_BLOCK_COUNT_COLUMNS))
        .drop(*_BLOCK_COUNT_COLUMNS)
    )


def split_keys(
    left: DataFrame, right: DataFrame, key: str, hot_keys: pa.Table
) -> tuple[DataFrame, DataFrame]:
    """The two sides, ready for an inner join on ``key``, whose values then serve only that join.

    Without a hot key they are returned as they are. A null key matches nothing, as in any plain join.
    """
    if not hot_keys.num_rows:
        return left, right
    hot = broadcast(left.sparkSession.createDataFrame(hot_keys))
    return _with_tile_key(left, hot, key, *_BLOCK_COUNT_COLUMNS), _with_tile_key(
        right, hot, key, *reversed(_BLOCK_COUNT_COLUMNS)
    )


def replace_key_with_tile(side: DataFrame, key: str) -> DataFrame:
    """A side from ``split_keys`` with just a ``tile`` number in place of its key, for a join that computes the key."""
    if not isinstance(side.schema[key].dataType, StructType):
        return side.withColumn("tile", lit(0)).drop(key)
    return side.withColumn(
        "tile",
        col(key)[_BLOCK_COUNT_COLUMNS[0]] * MAX_BLOCKS
        + col(key)[_BLOCK_COUNT_COLUMNS[1]],
    ).drop(key)


def split_hot_keys(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_id: str,
    right_id: str,
    block_rows: int = BLOCK_ROWS,
) -> tuple[DataFrame, DataFrame]:
    """``split_keys`` with the hot keys of the very sides that are to be joined."""
    return split_keys(
        left, right, key, find_hot_keys(left, right, key, left_id, right_id, block_rows)
    )
