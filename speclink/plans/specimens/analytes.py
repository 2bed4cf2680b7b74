"""Pivot lab rows dynamically by analyte, so that a new assay requires no code change."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, replace, struct, when

from speclink.functions.text import snake_case
from speclink.operators.columns import collect_pivot_values
from speclink.operators.rows import filter_not_null
from speclink.plans.specimens.runs import SUBSAMPLE_KEY


def get_latest_analyte_results(lab_rows: DataFrame) -> DataFrame:
    """Return the latest result and the first row's position for each subsample and analyte in ``measurements``."""
    position = struct(
        "lims_id", isnull("run_number").alias("unnumbered"), "run_number", "row_no"
    )
    keys = (*SUBSAMPLE_KEY, "analyte_name")
    latest_result = expr(
        "max_by(test_result, row_no) FILTER (WHERE test_result IS NOT NULL) AS test_result"
    )
    return (
        filter_not_null(lab_rows, *keys)
        .groupBy(*keys)
        .agg(latest_result, F.min(position).alias("position"))
    )


def _disambiguate_names(names: list[str]) -> list[str]:
    """Append ``_2``, ``_3``, etc. to duplicate names, repeating until all names are unique."""
    while len(set(names)) < len(names):
        seen, suffixed_names = Counter(), []
        for name in names:
            seen[name] += 1
            suffixed_names.append(name if seen[name] == 1 else f"{name}_{seen[name]}")
        names = suffixed_names
    return names


def assign_analyte_columns(results: DataFrame) -> DataFrame:
    """Assign each analyte a column name, suffixing duplicates and key column collisions in order of appearance."""
    analytes = results.groupBy("analyte_name").agg(
        F.min("position").alias("position"), count("test_result").alias("n_subsamples")
    )
    base_name = snake_case(replace("analyte_name", lit("2019-ncov"))).alias(
        "column_name"
    )
    mapping = analytes.orderBy("position").select(
        "analyte_name", base_name, "n_subsamples"
    )
    rows = [row.asDict() for row in collect_pivot_values(mapping)]
    names = _disambiguate_names(
        [*SUBSAMPLE_KEY, *(row["column_name"] for row in rows)]
    )[len(SUBSAMPLE_KEY) :]
    columns = {column: [row[column] for row in rows] for column in mapping.columns} | {
        "column_name": names
    }
    return results.sparkSession.createDataFrame(pa.table(columns), mapping.schema)


def pivot_analytes(results: DataFrame, column_mapping: DataFrame) -> DataFrame:
    """Pivot to one row per subsample and one result column per analyte, as named by ``assign_analyte_columns``."""
    names = dict(
        sorted(
            collect_pivot_values(column_mapping.select("analyte_name", "column_name"))
        )
    )
    agg_exprs = [
        F.max(when(col("analyte_name") == analyte, col("test_result")))
        for analyte in names
    ]
    if not agg_exprs:
        return results.select(*SUBSAMPLE_KEY)
    return (
        results.groupBy(*SUBSAMPLE_KEY)
        .agg(*agg_exprs)
        .toDF(*SUBSAMPLE_KEY, *names.values())
    )
