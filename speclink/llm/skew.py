"""Salted joins for skewed keys.

Each row gets one of 64 salts, hashed from a column that varies within its key. Lookup rows are replicated only to
the salts their key actually uses, so rare keys need little or no replication. Both join inputs then come directly
from a shuffle, which lets adaptive query execution split any partitions that are still too large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

_SALT_BITMASK_EXPR = "bit_or(shiftleft(1L, _salt)) AS _salts"
_EXPLODE_SALTS_EXPR = """explode(IF(
    bit_count(_salts) = 1 AND _salts > 0,
    array(bit_count(_salts - 1)),
    filter(sequence(0, 63), salt -> bit_get(_salts, salt) = 1)
))"""


def _add_salt(df: DataFrame, spread_by: str) -> DataFrame:
    return df.withColumn("_salt", pmod(xxhash64(spread_by), lit(64)).cast("int"))


def _join_by_salt(
    salted: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    replicated = lookup.withColumn("_salt", expr(_EXPLODE_SALTS_EXPR)).drop("_salts")
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def salted_lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform a salted inner, left, semi or anti join to a table with few rows per key. ``df`` is read twice."""
    salted = _add_salt(df, spread_by)
    salt_masks = salted.groupBy(*keys).agg(expr(_SALT_BITMASK_EXPR))
    return _join_by_salt(salted, table.join(salt_masks, list(keys)), keys, how)


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    *aggregates: Column,
    having: str = "true",
) -> DataFrame:
    """Add per-key aggregates to each row, like a window but without shuffling a whole group to one partition.

    Rows with a null key, and groups whose aggregates fail ``having``, are dropped. ``df`` is read twice.
    """
    salted = _add_salt(df, spread_by)
    aggregated = (
        salted.groupBy(*keys).agg(expr(_SALT_BITMASK_EXPR), *aggregates).filter(having)
    )
    return _join_by_salt(salted, aggregated, keys, "inner")
