"""Supervised scoring of candidate links. Portal orders reference their specimen, so they provide the labels."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, explode, lit, struct, when

from speclink.defaults import HOLDOUT_START_DATE
from speclink.functions.identity import is_valid_mrn
from speclink.operators.classifier import LogisticModel
from speclink.operators.hot_keys import split_hot_keys
from speclink.operators.rows import filter_not_null
from speclink.plans.linkage.links import PAIR_KEY, get_request_versions
from speclink.plans.linkage.rules import FIELDS

# Features comparing an order or request (aliased ``placed``) with a specimen. Comparisons with null count as false.
FEATURES = {
    **{f"same_{name}": f"placed.{name} = specimen.{name}" for name in FIELDS},
    **{
        f"unknown_{name}": f"placed.{name} IS NULL OR specimen.{name} IS NULL"
        for name in FIELDS
    },
    "within_one_day": "abs(datediff(placed.date_collected, specimen.date_collected)) <= 1",
    "within_four_days": "abs(datediff(placed.date_collected, specimen.date_collected)) <= 4",
    "within_two_weeks": "abs(datediff(placed.date_collected, specimen.date_collected)) <= 14",
    "swapped_names": "placed.last_name = specimen.first_name AND placed.first_name = specimen.last_name",
    "similar_last_name": "levenshtein(placed.last_name, specimen.last_name, 2) >= 0",
    "similar_first_name": "levenshtein(placed.first_name, specimen.first_name, 2) >= 0",
}


def _explode_blocking_keys(df: DataFrame) -> DataFrame:
    """Explode each row by two blocking keys: a valid MRN, and birth date plus last name. Unavailable keys are null."""
    mrn = col("mrn")
    blocking_keys = array(
        when(is_valid_mrn(mrn), concat(lit("#"), mrn)),
        F.expr("string(birth_date) || ' ' || last_name"),
    )
    return df.withColumn("key", explode(blocking_keys))


def _build_pair_features(records: DataFrame, specimens: DataFrame) -> DataFrame:
    """Join records to the reportable specimens that share their MRN, or their birth date and last name.

    Each pair has the specimen's ``date_received`` and the ``FEATURES`` of the record's best-matching version.
    """
    join_inputs = get_request_versions(records), specimens.select(
        "lims_id", "date_received", *FIELDS
    )
    keyed_records, keyed_specimens = split_hot_keys(
        *map(_explode_blocking_keys, join_inputs), "key", *PAIR_KEY
    )
    features = (
        keyed_records.alias("placed")
        .join(keyed_specimens.alias("specimen"), "key")
        .selectExpr(
            *PAIR_KEY,
            "date_received",
            *(f"coalesce({expr}, false) AS {name}" for name, expr in FEATURES.items()),
        )
    )
    n_equal_fields = F.expr(" + ".join(f"int(same_{name})" for name in FIELDS))
    best_versions = features.groupBy(*PAIR_KEY).agg(
        F.max(struct(n_equal_fields, *FEATURES, "date_received")).alias("best")
    )
    return best_versions.select(
        *PAIR_KEY, *(f"best.{name}" for name in ("date_received", *FEATURES))
    )


def candidates(
    orders: DataFrame, specimens: DataFrame, holdout_start: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Return candidate order-specimen pairs with their features, ``is_link`` label and ``held_out`` flag."""
    valid_orders = filter_not_null(
        orders.withColumnRenamed("dob", "date_birth"), *PAIR_KEY
    )
    true_links = (
        valid_orders.select(*PAIR_KEY).distinct().withColumn("is_link", lit(True))
    )
    labelled = (
        _build_pair_features(valid_orders, specimens)
        .join(true_links, PAIR_KEY, "left")
        .fillna(False, "is_link")
    )
    return labelled.withColumn("held_out", col("date_received") >= holdout_start)


def train(pairs: DataFrame) -> LogisticModel:
    """Fit a logistic regression on the output of ``candidates``, excluding the holdout set."""
    return LogisticModel.fit(pairs.filter("NOT held_out"), list(FEATURES), "is_link")


def score_requests(
    requests: DataFrame, specimens: DataFrame, model: LogisticModel
) -> DataFrame:
    """Use a trained model to score candidate specimens for cleaned registry requests, which have no specimen id."""
    return _build_pair_features(requests, specimens).select(
        *PAIR_KEY, model.score().alias("score")
    )
