"""Predict the probability of a positive result from the request form. High-scoring negatives warrant review."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from speclink.defaults import HOLDOUT_START_DATE
from speclink.operators.classifier import LogisticModel
from speclink.operators.joins import join_on
from speclink.plans.linkage.links import PAIR_KEY
from speclink.sources.schemas import CLINICAL_FINDINGS, SYMPTOMS
from speclink.vocabulary import NEGATIVE, POSITIVE

ANSWERS = (*SYMPTOMS, *CLINICAL_FINDINGS, "closecontact", "travel", "healthcare_work")

# Including ``n_ticked`` shrinks the effect of a rarely ticked checkbox towards the average effect rather than zero.
FEATURES = (*ANSWERS, "n_ticked")
_PENALTY = 10.0


def build_examples(
    specimens: DataFrame,
    pairs: DataFrame,
    requests: DataFrame,
    holdout_start: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Build a labelled example for each positive or negative reportable specimen with a linked request.

    A checkbox feature is true if it was ticked on any of the specimen's requests.
    """
    answer_aggs = [
        expr(f"coalesce(bool_or({name}), false) AS {name}") for name in ANSWERS
    ]
    record_answers = requests.groupBy("record_id").agg(*answer_aggs)
    specimen_answers = (
        join_on(pairs.select(*PAIR_KEY), record_answers, ["record_id"])
        .groupBy("lims_id")
        .agg(*answer_aggs)
    )

    result = col("test_result_cov")
    labels = specimens.filter(result.isin(POSITIVE, NEGATIVE)).select(
        "lims_id",
        (result == POSITIVE).alias("positive"),
        (col("date_received") >= holdout_start).alias("held_out"),
    )
    n_ticked = expr(" + ".join(f"int({name})" for name in ANSWERS))
    return labels.join(specimen_answers, "lims_id").withColumn("n_ticked", n_ticked)


def train(examples: DataFrame) -> LogisticModel:
    """Fit a logistic regression on the output of ``build_examples``, excluding the holdout set."""
    return LogisticModel.fit(
        examples.filter("NOT held_out"), FEATURES, "positive", _PENALTY
    )
