"""Join sparse results back to full documents while avoiding a shuffle of unmatched documents.

A small lookup table is broadcast. For a larger one, a Bloom filter of bounded size selects the rows to shuffle; the
rest bypass the join, at the cost of a second scan. If the table is so large that most rows would pass the filter,
a regular join is used. All three strategies return the same rows and use only built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

from speclink.llm.batches import unused_column_name
from speclink.operators.checkpoints import materialize
from speclink.operators.joins import union_by_name

MOST_BROADCAST_BYTES = 8 << 20
MOST_FILTER_WORDS = 1 << 20
# At this many keys per word, the false positive rate is about 40%.
_MAX_KEYS_PER_WORD = 32


def _word_and_bits(key: str, n_words: int) -> tuple[Column, Column]:
    """Return the index of a key's 64-bit Bloom filter word and the mask of its two bits in that word."""
    first_bit, second_bit = (
        expr(f"shiftleft(1L, int(xxhash64({seed}, {key}) & 63))") for seed in (1, 2)
    )
    return pmod(xxhash64(key), lit(n_words)), first_bit.bitwiseOR(second_bit)


def _split_by_bloom_filter(
    df: DataFrame, table: DataFrame, key: str, n_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``table`` and rows whose key definitely is not."""
    word_index, bitmask = _word_and_bits(key, n_words)
    index_column = unused_column_name(df, "filter_word")
    bits_column = unused_column_name(df, "filter_bits")
    bloom_filter = materialize(
        table.groupBy(word_index.alias(index_column)).agg(
            bit_or(bitmask).alias(bits_column)
        )
    )
    probed = df.join(broadcast(bloom_filter), word_index == col(index_column), "left")
    might_match = col(bits_column).bitwiseAND(bitmask).eqNullSafe(bitmask)
    return probed.filter(might_match).drop(index_column, bits_column), probed.filter(
        ~might_match
    ).drop(index_column, bits_column)


def join_sparse(
    df: DataFrame, key: Column, table: DataFrame, how: str, n_rows: int, row_bytes: int
) -> DataFrame:
    """Perform a ``left``, ``left_semi`` or ``left_anti`` join, matching ``key`` to the first column of ``table``.

    A left join appends the table's other columns. ``n_rows * row_bytes`` must be an upper bound on the table's size.
    """
    left_key = unused_column_name(df, "own_key")
    right_key = unused_column_name(df, "table_key")
    keyed = df.withColumn(left_key, key.cast(table.schema[0].dataType))
    lookup = table.toDF(right_key, *table.columns[1:])
    bypassed = []
    if n_rows * row_bytes <= MOST_BROADCAST_BYTES:
        lookup = broadcast(lookup)
    elif n_rows <= MOST_FILTER_WORDS * _MAX_KEYS_PER_WORD:
        keyed, unmatched = _split_by_bloom_filter(
            keyed,
            lookup.select(col(right_key).alias(left_key)),
            left_key,
            min(n_rows, MOST_FILTER_WORDS),
        )
        bypassed = [] if how == "left_semi" else [unmatched]
    return union_by_name(
        keyed.join(lookup, col(left_key) == col(right_key), how), *bypassed
    ).drop(left_key, right_key)
