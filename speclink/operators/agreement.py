"""Count field agreement patterns across the row pairs of two DataFrames without generating the pairs."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, isnotnull, lit, when

AgreementPattern = tuple[bool, ...]


def _count_agreeing_pairs_by_subset(
    left_df: DataFrame, right_df: DataFrame, block: Sequence[str], fields: Sequence[str]
) -> dict[AgreementPattern, int]:
    """Count the pairs that agree on each field subset by summing left count times right count over its values."""
    tagged_dfs = [
        df.dropna(subset=list(block)).select(
            *block, *fields, lit(is_left).alias("is_left")
        )
        for df, is_left in ((left_df, True), (right_df, False))
    ]
    df = tagged_dfs[0].unionByName(tagged_dfs[1])
    # Explode each row into every subset of its non-null fields, setting fields outside the subset to null.
    for field in fields:
        value_or_null = when(isnotnull(field), array(field, lit(None))).otherwise(
            array(field)
        )
        df = df.withColumn(field, explode(value_or_null))

    pair_count = count_if("is_left").cast("decimal(19)") * count_if(~col("is_left"))
    value_counts_df = df.groupBy(*block, *fields).agg(pair_count.alias("pairs"))
    subset_counts_df = value_counts_df.groupBy(
        *(isnotnull(field) for field in fields)
    ).agg(F.sum("pairs"))
    return {tuple(subset): int(count) for *subset, count in subset_counts_df.collect()}


def count_agreement_patterns(
    left_df: DataFrame, right_df: DataFrame, block: Sequence[str], fields: Sequence[str]
) -> dict[AgreementPattern, int]:
    """Count each agreement pattern over ``fields`` among the row pairs that match on the ``block`` columns.

    Values agree if they are equal and non-null. Patterns with no pairs are omitted. The cost is linear in the
    row count regardless of block size: Spark counts the pairs that agree on at least each subset of the fields,
    and inclusion-exclusion converts these 2**len(fields) totals into exact pattern counts.
    """
    subset_counts = _count_agreeing_pairs_by_subset(left_df, right_df, block, fields)
    pattern_counts = {
        pattern: sum(
            (-1) ** (sum(subset) - sum(pattern)) * count
            for subset, count in subset_counts.items()
            if all(included or not agrees for included, agrees in zip(subset, pattern))
        )
        for pattern in product((False, True), repeat=len(fields))
    }
    return {pattern: count for pattern, count in pattern_counts.items() if count}
