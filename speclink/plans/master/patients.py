"""Patient id assignment. Patients are keyed by lab-recorded birth date, last name and first name (null-safe)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, format_string

from speclink.functions.controls import has_no_identity
from speclink.functions.hashing import null_safe_hash
from speclink.operators.columns import pack_text
from speclink.operators.grouping import asc_nulls_last
from speclink.operators.joins import (
    join_on,
    never_broadcast,
    union_by_name,
    without_partner,
)
from speclink.operators.key_sets import KeySet
from speclink.operators.numbering import add_row_numbers
from speclink.plans.master.assembly import master_rows
from speclink.vocabulary import PATIENT_KEY

_NAME_TEXT_GROUPS = {"_names": ("last_name", "first_name")}


def assign_patient_ids(patients: DataFrame, start: int = 1) -> DataFrame:
    """Assign distinct patients sequential ``covid_id`` values, zero-padded to five digits, by birth date and name."""
    numbered = add_row_numbers(patients, asc_nulls_last(*PATIENT_KEY), "number", start)
    return numbered.select(
        format_string("%05d", "number").alias("covid_id"), *patients.columns
    )


def _with_null_patient(specimens: DataFrame) -> DataFrame:
    return union_by_name(
        specimens.select("lims_id", *PATIENT_KEY),
        specimens.sparkSession.sql("SELECT bigint(NULL) AS lims_id"),
    )


def patient_ids(specimens: DataFrame) -> DataFrame:
    """Return the id and specimen count of every patient that can appear in the master table.

    Rows without a specimen all belong to the null patient, which sorts last and so doesn't affect other ids.
    """
    return assign_patient_ids(
        _with_null_patient(specimens)
        .groupBy(*PATIENT_KEY)
        .agg(count("lims_id").alias("n_specimens"))
    )


def filter_ids_for_specimens(ids: DataFrame, specimens: DataFrame) -> DataFrame:
    """Filter a large patient id table, without shuffling it, to the ids that a few specimens' master rows can use."""
    return KeySet.of(
        _with_null_patient(specimens).select(null_safe_hash(*PATIENT_KEY))
    ).keep(ids, null_safe_hash(*PATIENT_KEY))


def add_new_patient_ids(ids: DataFrame, specimens: DataFrame) -> DataFrame:
    """Return the existing ids plus the next sequential ids for new patients in ``specimens``."""
    new_patients = without_partner(
        specimens.select(*PATIENT_KEY).distinct(),
        filter_ids_for_specimens(ids, specimens),
        PATIENT_KEY,
    )
    max_id = ids.agg(F.max(col("covid_id").cast("bigint"))).first()[0] or 0
    return union_by_name(ids, assign_patient_ids(new_patients, start=max_id + 1))


def get_patients_in_master(
    ids: DataFrame, requests: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Return the ``patient_ids`` in use. The patient with no specimens is included only if a request is unlinked."""
    if without_partner(requests, pairs, ["record_id"]).isEmpty():
        return ids.filter("n_specimens > 0")
    return ids


def numbered_master_rows(
    pairs: DataFrame, requests: DataFrame, specimens: DataFrame, ids: DataFrame
) -> DataFrame:
    """Build the master rows with the ``covid_id`` of each specimen's patient.

    Only the specimen id and patient key are shuffled for the lookup. The many rows without a specimen skip the
    join and get the null patient's id.
    """
    id_lookup = pack_text(ids.select(*PATIENT_KEY, "covid_id"), _NAME_TEXT_GROUPS)
    specimens_with_ids = join_on(
        pack_text(specimens, _NAME_TEXT_GROUPS),
        never_broadcast(id_lookup),
        ["birth_date", *_NAME_TEXT_GROUPS],
    )
    master = master_rows(
        pairs,
        requests,
        specimens,
        per_specimen=specimens_with_ids.select("lims_id", "covid_id"),
    )
    null_patient_id = ids.filter(has_no_identity()).select("covid_id").scalar()
    return master.withColumn("covid_id", coalesce("covid_id", null_patient_id))
