"""Persistent patient register that keeps IDs stable across builds, since renumbering would change them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from speclink.operators.joins import without_partner
from speclink.plans.master.patients import assign_patient_ids
from speclink.sources.keyed_table import KeyedTable
from speclink.vocabulary import PATIENT_KEY


def open_patient_register(spark: SparkSession, path: str) -> KeyedTable:
    """Open the append-only table that stores each patient's ``covid_id`` and ``added_in`` register version."""
    return KeyedTable(spark, path, PATIENT_KEY, append_only=True)


def register_patients(register: KeyedTable, specimens: DataFrame) -> int:
    """Append new patients from ``specimens`` with the next available IDs and return the new register version."""
    version = register.next_version()
    new_patients = specimens.select(*PATIENT_KEY).distinct()
    max_id = 0
    if version:
        existing_patients = register.read()
        new_patients = without_partner(new_patients, existing_patients, PATIENT_KEY)
        max_id = (
            existing_patients.agg(F.max(col("covid_id").cast("bigint"))).first()[0] or 0
        )
    register.apply(
        version,
        assign_patient_ids(new_patients, start=max_id + 1).withColumn(
            "added_in", lit(version)
        ),
    )
    return version
