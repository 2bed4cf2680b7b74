"""Change history of each specimen's final result, in the order its lab rows were entered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lag, lead, row_number, when

from speclink.operators.rows import filter_without_pushdown
from speclink.plans.specimens import runs

# Row numbers are unique, so a chunk of the export has at most this many rows.
ROWS_PER_CHUNK = 1 << 20


def _prune_redundant_rows(lab_rows: DataFrame, rows_per_chunk: int) -> DataFrame:
    """Drop rows that cannot change a result within each chunk, to reduce skew from specimens with many rows.

    A row is redundant if a smaller subsample id already owns its run, or if it repeats its subsample's
    previous result for that analyte.
    """
    analyte = col("analyte_name")
    result = col("test_result")
    affects_result = (
        analyte.isin(runs.ANALYTES["sars_cov_2"], runs.ANALYTES["control"])
        & result.isNotNull()
    )
    chunked_rows = filter_without_pushdown(lab_rows, isnotnull("run_number")).select(
        *runs.SUBSAMPLE_KEY,
        "run_number",
        "row_no",
        expr(f"row_no DIV {rows_per_chunk} AS stretch"),
        when(affects_result, analyte).alias("analyte_name"),
        when(affects_result, result).alias("test_result"),
    )
    partition_keys = ["lims_id", "run_number", "stretch"]
    min_subsample_id = F.min("lims_subsample_id").over(
        Window.partitionBy(*partition_keys).orderBy("row_no")
    )
    analyte_window = Window.partitionBy(
        *partition_keys, "lims_subsample_id", "analyte_name"
    ).orderBy("row_no")
    has_changed = (row_number().over(analyte_window) == 1) | (
        result != lag(result).over(analyte_window)
    )
    owner_rows = chunked_rows.withColumn("owner", min_subsample_id).filter(
        "lims_subsample_id = owner"
    )
    return owner_rows.withColumn("is_news", has_changed).filter("is_news")


def build_result_history(
    lab_rows: DataFrame, rows_per_chunk: int = ROWS_PER_CHUNK
) -> DataFrame:
    """Return one numbered ``version`` for each ``measurements`` row that changed its specimen's SARS-CoV-2 result.

    Each version is valid from ``from_row_no`` until ``to_row_no`` (exclusive) and holds the previous and new results.
    """
    specimen_window = Window.partitionBy("lims_id").orderBy("row_no")
    summaries = _prune_redundant_rows(lab_rows, rows_per_chunk).withColumns(
        runs.run_summary_window_aggs(specimen_window)
    )
    running_results = runs.with_final_results(runs.expand_run_summaries(summaries))
    with_previous = running_results.withColumn(
        "previous_result", lag("test_result_cov").over(specimen_window)
    )
    return with_previous.filter("NOT previous_result <=> test_result_cov").select(
        "lims_id",
        row_number().over(specimen_window).alias("version"),
        col("row_no").alias("from_row_no"),
        lead("row_no").over(specimen_window).alias("to_row_no"),
        "previous_result",
        "test_result_cov",
    )
