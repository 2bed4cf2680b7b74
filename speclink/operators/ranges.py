"""Binned range joins: match numbers to ranges with an equi-join instead of a nested loop join."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, expr, lit

from speclink.operators.checkpoints import materialize
from speclink.operators.joins import join_on

# Grid levels have cell widths of 2**0, 2**4, ... 2**60. Each range uses the finest level at which it spans at most
# 17 cells. Unless the width is 1, the range then spans at least two cells, so it touches a boundary of each.
_RANGE_GRID_EXPR = """
    filter(sequence(0, 60, 4), bits -> try_subtract(shiftright(high, bits), shiftright(low, bits)) <= 16)[0]
"""
_RANGE_CELLS_EXPR = "explode(sequence(shiftright(low, bits), shiftright(high, bits)))"


def _covered_cells(ranges: DataFrame) -> DataFrame:
    """Return one row per grid cell that overlaps a range, with the bounds of its covered prefix and suffix."""
    range_cells = (
        ranges.filter("low <= high")
        .withColumn("bits", expr(_RANGE_GRID_EXPR))
        .withColumn("cell", expr(_RANGE_CELLS_EXPR))
        .withColumn("from_start", expr("low <= shiftleft(cell, bits)"))
    )
    return range_cells.groupBy("bits", "cell").agg(
        expr("max(high) FILTER (WHERE from_start) AS covered_to"),
        expr("min(low) FILTER (WHERE NOT from_start) AS covered_from"),
    )


def filter_numbers_in_ranges(numbers: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the distinct values of the bigint column ``number`` that fall in any inclusive ``[low, high]`` range.

    Reversed ranges and ranges with a null bound match nothing. The cost per range is independent of its
    length, and the cost per number is independent of how many ranges contain it.
    """
    cells = materialize(_covered_cells(ranges))
    grid_levels = cells.select(collect_set("bits")).scalar()
    probes = (
        numbers.dropna()
        .withColumn("grids", grid_levels)
        .select("number", explode("grids").alias("bits"))
    )
    probes = probes.withColumn("cell", expr("shiftright(number, bits)"))
    matches = join_on(probes, cells, ["bits", "cell"]).filter(
        "number <= covered_to OR number >= covered_from"
    )
    return matches.select("number").distinct()


def range_pushdown_predicate(
    column: str, ranges: DataFrame, max_terms: int = 20
) -> Column:
    """Build a pushdown predicate that accepts every number in the ranges.

    With more than ``max_terms`` ranges, fall back to their overall minimum and maximum.
    """
    valid_ranges = ranges.filter("low <= high").select("low", "high")
    bounds = valid_ranges.take(max_terms + 1)
    if len(bounds) > max_terms:
        bounds = valid_ranges.agg(F.min("low"), F.max("high")).collect()
    return reduce(
        or_, (col(column).between(low, high) for low, high in bounds), lit(False)
    )
