"""Predicates that distinguish quality-control specimens from patient samples.

The predicates read ``last_name``, ``first_name``, ``birth_date`` and ``mrn`` and never return null, so they
can be negated safely. A null value counts as a match, since such a row is indistinguishable from a control.
``normalize_case`` matches the table's casing: ``str.lower`` for specimens, ``str.upper`` for the master.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnull, lit

from speclink.vocabulary import WASTEWATER

# Placeholder patient details used by proficiency tests, and the MRN pattern of validation samples.
PROFICIENCY_NAMES = ("pt", "verification")
PROFICIENCY_BIRTH_DATE = date(2001, 1, 1)
VALIDATION_MRN = "validation [0-9]"


def _is_null_or_equal(column: str, value: object) -> Column:
    return coalesce(col(column) == value, lit(True))


def has_no_identity(birth_date_column: str = "birth_date") -> Column:
    """Check whether both names and the birth date are null."""
    return isnull(coalesce("last_name", "first_name")) & isnull(birth_date_column)


def has_no_patient_name(normalize_case: Callable[[str], str] = str.lower) -> Column:
    """Check whether the first and last names are each null or the wastewater tag."""
    return _is_null_or_equal(
        "last_name", normalize_case(WASTEWATER)
    ) & _is_null_or_equal("first_name", normalize_case(WASTEWATER))


def is_proficiency_test(normalize_case: Callable[[str], str] = str.lower) -> Column:
    """Check whether the row has a proficiency-test last name and a null or placeholder birth date."""
    has_proficiency_name = coalesce(
        col("last_name").isin(*map(normalize_case, PROFICIENCY_NAMES)), lit(False)
    )
    return has_proficiency_name & _is_null_or_equal(
        "birth_date", PROFICIENCY_BIRTH_DATE
    )


def is_validation_sample() -> Column:
    """Check whether the medical record number marks an assay validation sample."""
    return coalesce(col("mrn").rlike(VALIDATION_MRN), lit(False))


def counts_in_reports(normalize_case: Callable[[str], str] = str.lower) -> Column:
    """Return a filter that excludes proficiency tests, and wastewater or unnamed rows with no birth date."""
    return ~(
        (isnull("birth_date") & has_no_patient_name(normalize_case))
        | is_proficiency_test(normalize_case)
    )
