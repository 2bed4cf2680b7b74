"""Patient-level analyses of reportable specimens."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_sub,
    datediff,
    explode,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    least,
    lit,
    sequence,
    sort_array,
    trunc,
    when,
)

from speclink.functions.hashing import null_safe_hash
from speclink.functions.identity import is_valid_mrn
from speclink.operators.checkpoints import materialize
from speclink.operators.components import connected_components, star_edges
from speclink.vocabulary import NEGATIVE, PATIENT_KEY, POSITIVE

# HyperLogLog sketches with 2**13 registers have a relative standard error of about 1.2%.
_HLL_LG_CONFIG_K = 13

# Indexed by Spark's grouping id for a cube over county and month.
_GRAINS = ["county_month", "county", "month", "all"]


def find_false_negative_candidates(
    specimens: DataFrame, within_days: int = 14
) -> DataFrame:
    """Find negatives followed within ``within_days`` by a positive for the same patient, with the first such positive.

    Each positive date is exploded into a lookback range that stops short of the previous positive. Negatives are
    then equi-joined on patient and date, which avoids a pairwise self-join of each patient's tests.
    """
    join_keys = [*PATIENT_KEY, "date_collected"]
    result = col("test_result_cov")
    tests = materialize(specimens.select("lims_id", *join_keys, result)).dropna()

    positives = (
        tests.filter(result == POSITIVE)
        .groupBy(*join_keys)
        .agg(F.min("lims_id").alias("positive_lims_id"))
    )
    previous_date = lag("date_collected").over(
        Window.partitionBy(*PATIENT_KEY).orderBy("date_collected")
    )
    lookback_dates = (
        positives.withColumn(
            "reach",
            least(lit(within_days), datediff("date_collected", previous_date) - 1),
        )
        .withColumn("days_to_positive", explode(sequence(lit(0), "reach")))
        .withColumn("date_collected", date_sub("date_collected", "days_to_positive"))
    )
    matched_negatives = tests.filter(result == NEGATIVE).join(lookback_dates, join_keys)
    return matched_negatives.select(
        "lims_id", "date_collected", "positive_lims_id", "days_to_positive"
    )


def resolve_patients(specimens: DataFrame) -> DataFrame:
    """Resolve specimens to patients, tolerating misspelt names, swapped names and incorrect birth dates.

    Two specimens match if they share a birth date and both names in either order, or a submitter and MRN
    plus either the birth date or the last name. Each connected component of matches is one patient, identified by
    its smallest specimen id, ``patient_key``.
    """
    identities = materialize(
        specimens.select("lims_id", *PATIENT_KEY, "lims_submitter_id", "mrn")
    )
    birth_date = col("birth_date").cast("string")
    mrn_key = ("lims_submitter_id", when(is_valid_mrn(col("mrn")), col("mrn")))
    sorted_names = sort_array(array("last_name", "first_name"))
    match_rules = [
        (birth_date, sorted_names[0], sorted_names[1]),
        (*mrn_key, birth_date),
        (*mrn_key, "last_name"),
    ]

    match_keys = array(
        *(array(lit(str(rule_id)), *parts) for rule_id, parts in enumerate(match_rules))
    )
    keyed_specimens = identities.select(
        "lims_id", explode(match_keys).alias("tie")
    ).filter("forall(tie, part -> part IS NOT NULL)")
    components = connected_components(
        star_edges(keyed_specimens, "tie", "lims_id")
    ).withColumnRenamed("node", "lims_id")
    return identities.join(components, "lims_id", "left").selectExpr(
        "lims_id",
        "coalesce(component, lims_id) AS patient_key",
        "coalesce(size, 1) AS n_specimens",
    )


def estimate_patients_tested(specimens: DataFrame) -> DataFrame:
    """Count specimens and approximate distinct patients by county and month, with subtotals and a grand total.

    HyperLogLog sketches are built once, at the finest grain, and merged to compute the totals.
    """
    sketches = specimens.groupBy(
        "county", trunc("date_received", "month").alias("month_start")
    ).agg(
        count("*").alias("specimens"),
        hll_sketch_agg(null_safe_hash(*PATIENT_KEY), _HLL_LG_CONFIG_K).alias("sketch"),
    )
    totals = sketches.cube("county", "month_start").agg(
        get(lit(_GRAINS), grouping_id().cast("int")).alias("grain"),
        F.sum("specimens").alias("specimens"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("patients"),
    )
    return totals.select("grain", "county", "month_start", "specimens", "patients")
