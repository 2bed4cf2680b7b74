"""Test run aggregation. A specimen is tested as one or more subsamples, each with a lab row per analyte."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    substring,
    when,
)

from speclink.functions.text import lookup_value, apply_replacements
from speclink.plans.intake.cleaning import clean_measurements
from speclink.vocabulary import INCONCLUSIVE, INVALID, NEGATIVE, NOT_TESTED, POSITIVE

RUNS = range(1, 7)

# Maps a subsample id's letter suffix to its run number. The first run has no suffix.
RERUN_SUFFIXES = {
    "a": 2,
    "aa": 3,
    "b": 3,
    "ab": 4,
    "aaa": 4,
    "ba": 4,
    "c": 5,
    "ac": 5,
    "aaaa": 5,
    "d": 6,
    "ad": 6,
}

# Maps result columns to analyte names. The control indicates whether extraction succeeded.
TARGETS = {
    "sars_cov_2": "sars-cov-2",
    "influenza_virus_a": "influenza virus a",
    "influenza_virus_b": "influenza virus b",
}
ANALYTES = {**TARGETS, "control": "rnase p"}

# Replacements that normalise assay-specific result text to standard labels, applied in this order.
COV_RESULT_LABELS = {
    "positive 2019-ncov": POSITIVE,
    r"^detected\z": POSITIVE,
    "presumptive positive": POSITIVE,
    "negative": NEGATIVE,
    r"^not detected\z": NEGATIVE,
    "inconclusive": INCONCLUSIVE,
    "invalid": INVALID,
    "not tested": NOT_TESTED,
}
FLU_RESULT_LABELS = {
    "detected": "influenza {} positive",
    "not detected": "influenza {} negative",
    "invalid": INVALID,
    "not tested": NOT_TESTED,
}

SUBSAMPLE_KEY = ["lims_id", "lims_subsample_id"]
RUN_COLUMNS = tuple(f"{name}_{run}" for run in RUNS for name in ("run", *TARGETS))
RERUN_COLUMNS = tuple(f"run_{run}" for run in RUNS[1:])
FINAL_RESULTS = ("test_result_cov", "test_result_flu_a", "test_result_flu_b")


def run_number(subsample_id: str) -> Column:
    """Parse the run number from a lower-case subsample id; null for an unknown suffix."""
    suffix = regexp_extract(subsample_id, r"[0-9]([a-z]+)\z", 1)
    return when(substring(subsample_id, -1, 1).between("0", "9"), 1).otherwise(
        lookup_value(suffix, RERUN_SUFFIXES)
    )


def was_rerun() -> Column:
    """Return whether a specimen has any run after the first."""
    return isnotnull(coalesce(*RERUN_COLUMNS))


def measurements(lab_results: DataFrame) -> DataFrame:
    """Return the lab rows that have a specimen id, with cleaned measurement columns and a ``run_number``.

    Specimen details are left raw so they can be cleaned once per specimen rather than once per row.
    """
    lab_rows = clean_measurements(lab_results.filter("lims_id IS NOT NULL"))
    return lab_rows.withColumn("run_number", run_number("lims_subsample_id"))


def get_subsample_runs(lab_rows: DataFrame) -> DataFrame:
    """Return each distinct subsample in ``measurements`` with its run number and its suffix as entered."""
    suffix = nullif(regexp_replace("lims_subsample_id", "[0-9]+", ""), lit(""))
    subsamples = lab_rows.select(*SUBSAMPLE_KEY).distinct().dropna()
    return subsamples.withColumns(
        {
            "run_number": run_number("lims_subsample_id"),
            "run_suffix": coalesce(suffix, lit("1")),
        }
    )


def _invalidate_if_control_failed(result_sql: str, control_sql: str) -> str:
    return f"if({control_sql} = 'invalid', 'invalid', {result_sql})"


def get_subsample_results(lab_rows: DataFrame) -> DataFrame:
    """Return the latest result per analyte for each subsample in ``measurements``; invalid if its control failed."""
    latest_result_aggs = [
        expr(
            f"max_by(test_result, row_no) FILTER (WHERE {_has_analyte_result(analyte)}) AS {name}"
        )
        for name, analyte in ANALYTES.items()
    ]
    results = (
        lab_rows.groupBy(*SUBSAMPLE_KEY)
        .agg(*latest_result_aggs)
        .filter("lims_subsample_id IS NOT NULL")
    )
    return results.withColumns(
        {name: expr(_invalidate_if_control_failed(name, "control")) for name in TARGETS}
    )


def _has_analyte_result(analyte: str) -> str:
    return f"analyte_name = '{analyte}' AND test_result IS NOT NULL"


def _summary_agg_specs() -> Iterator[tuple[str, str, str]]:
    """Yield (column name, value expression, filter condition) for each ``min`` in a fixed-size specimen summary.

    Each run is assigned to its smallest subsample id. For each run and analyte, the summary keeps the latest result
    of the smallest subsample that has one; ``expand_run_summaries`` uses it only if that subsample owns the run.
    Every aggregate is a ``min``, so it supports partial aggregation before the shuffle and across micro-batches.
    """
    result_struct = "struct(lims_subsample_id AS subsample, ~row_no AS latest_first, test_result AS result)"
    for run in RUNS:
        yield f"run_{run}", "lims_subsample_id", f"run_number = {run}"
        for name, analyte in ANALYTES.items():
            yield f"{name}_{run}", result_struct, f"run_number = {run} AND {_has_analyte_result(analyte)}"


def run_summary_aggs() -> list[Column]:
    """Return aggregate expressions that reduce a specimen's ``measurements`` to its summary in a single pass."""
    return [
        expr(f"min({value}) FILTER (WHERE {condition}) AS {name}")
        for name, value, condition in _summary_agg_specs()
    ]


def run_summary_window_aggs(window: WindowSpec) -> dict[str, Column]:
    """Return the window function equivalents of ``run_summary_aggs``, keyed by column name."""
    return {
        name: expr(f"min(if({condition}, {value}, NULL))").over(window)
        for name, value, condition in _summary_agg_specs()
    }


def expand_run_summaries(summaries: DataFrame) -> DataFrame:
    """Expand the ``run_summary_aggs`` columns into each run's subsample id and three results."""

    def result_sql(name: str, run: int) -> str:
        return f"if({name}_{run}.subsample = run_{run}, {name}_{run}.result, NULL)"

    result_columns = {
        f"{name}_{run}": expr(
            _invalidate_if_control_failed(
                result_sql(name, run), result_sql("control", run)
            )
        )
        for run in RUNS
        for name in TARGETS
    }
    return summaries.withColumns(result_columns).drop(
        *(f"control_{run}" for run in RUNS)
    )


def build_specimen_runs(lab_rows: DataFrame) -> DataFrame:
    """Pivot ``measurements`` to one row per specimen with columns for six runs; missing runs are null."""
    return expand_run_summaries(lab_rows.groupBy("lims_id").agg(*run_summary_aggs()))


def _last_usable_run_value(target: str, template: str) -> Column:
    """Evaluate ``template`` for the highest ``{run}`` whose result has a letter, skipping placeholders like ``---``."""
    cases = (
        f"WHEN {target}_{run} RLIKE '[a-z]' THEN {template.format(run=run)}"
        for run in reversed(RUNS)
    )
    return expr(f"CASE {' '.join(cases)} END")


def _flu_result(strain: str) -> Column:
    result = col(f"last_influenza_virus_{strain}")
    return coalesce(
        lookup_value(
            result,
            {raw: label.format(strain) for raw, label in FLU_RESULT_LABELS.items()},
        ),
        result,
    )


def with_final_results(runs: DataFrame) -> DataFrame:
    """Add the standardised final result per virus, and ``cov_run``, the run that supplied the SARS-CoV-2 result."""
    last_results = {
        f"last_{target}": _last_usable_run_value(target, target + "_{run}")
        for target in TARGETS
    }
    final_columns = {
        "test_result_cov": apply_replacements("last_sars_cov_2", COV_RESULT_LABELS),
        "test_result_flu_a": _flu_result("a"),
        "test_result_flu_b": _flu_result("b"),
        "cov_run": _last_usable_run_value("sars_cov_2", "{run}"),
    }
    return runs.withColumns(last_results).withColumns(final_columns).drop(*last_results)
