"""Compare estimates with exact values, and models with simple baselines on held-out rows."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from speclink.operators.checkpoints import materialize
from speclink.operators.classifier import LogisticModel
from speclink.plans.snapshot import Snapshot
from speclink.plans.studies import link_score, patients, positivity, queries
from tests.support import SqlResults, to_multiset


@pytest.fixture(scope="module")
def larger_sql(larger_sample_dir):
    return SqlResults(larger_sample_dir)


def area_under_curve(labels: pd.Series, score: pd.Series) -> float:
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (score.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def log_loss(labels: pd.Series, score: pd.Series | float) -> float:
    return -np.log(np.where(labels, score, 1 - score)).mean()


def test_approx_patient_counts_are_within_tolerance(spark, data_dir, sql):
    estimates = queries.approx_patients_tested(spark, data_dir)
    exact_counts = {
        row[:-1]: row[-1]
        for row in sql.rows("exact_patients_tested", *estimates.columns)
    }
    assert {row[:-1]: row[-1] for row in estimates.collect()} == pytest.approx(
        exact_counts, rel=0.04
    )


def test_totals_deduplicate_patients_across_counties(spark):
    specimens = spark.range(120_000).selectExpr(
        "nullif(string(id % 3), '0') AS county",
        "DATE '2020-09-11' AS date_received",
        "date(NULL) AS birth_date",
        "string(id % 40000) AS last_name",
        "'bo' AS first_name",
    )
    estimates = [
        row.patients for row in patients.estimate_patients_tested(specimens).collect()
    ]
    assert estimates == pytest.approx([40_000] * 8, rel=0.04)


def test_approx_quantiles_are_within_rank_error_tolerance(spark, data_dir, sql):
    turnaround_by_site = defaultdict(list)
    specimens = sql.rows(
        "reportable_specimens", "lims_submitter_id", "date_collected", "date_approved"
    )
    for site, collected, approved in specimens:
        if collected and approved and approved >= collected:
            turnaround_by_site[site].append((approved - collected).days)

    rows = queries.approx_turnaround_quantiles(spark, data_dir).collect()
    assert {site: n for site, n, *_ in rows} == {
        site: len(days) for site, days in turnaround_by_site.items()
    }
    for site, n, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = [
                rank
                for rank, days in enumerate(sorted(turnaround_by_site[site]), start=1)
                if days == estimate
            ]
            assert min(abs(rank - quantile * n) for rank in ranks) <= 0.005 * n + 1


def test_match_weights_equal_brute_force_em_fit(spark, data_dir, sql):
    requests = sql.rows(
        "clean_requests",
        "date_collected",
        "submitter",
        "mrn",
        "date_birth",
        "last_name",
        "first_name",
    )
    specimens = sql.rows(
        "reportable_specimens",
        "date_collected",
        "submitter_name",
        "mrn",
        "birth_date",
        "last_name",
        "first_name",
    )
    agreement_matrix = np.array(
        [
            [a is not None and a == b for a, b in zip(request[2:], specimen[2:])]
            for request in requests
            for specimen in specimens
            if request[:2] == specimen[:2] and None not in request[:2]
        ]
    )
    m, u, p = np.full(4, 0.9), np.full(4, 0.1), 0.1
    for _ in range(20):
        odds = (
            p
            / (1 - p)
            * np.where(agreement_matrix, m / u, (1 - m) / (1 - u)).prod(axis=1)
        )
        posterior = odds / (1 + odds)
        fitted = (
            np.average(agreement_matrix, 0, posterior),
            np.average(agreement_matrix, 0, 1 - posterior),
            posterior.mean(),
        )
        m, u, p = (np.clip(value, 0.0001, 0.9999) for value in fitted)

    actual = queries.match_weights(spark, data_dir).collect()
    assert [row.field for row in actual] == [
        "mrn",
        "birth_date",
        "last_name",
        "first_name",
    ]
    assert np.array([row[1:] for row in actual]) == pytest.approx(
        np.column_stack([m, u, [p] * 4])
    )


def test_link_score_model_meets_field_agreement_baseline_and_can_be_reloaded(
    spark, larger_sample_dir, larger_sql, tmp_path
):
    scored_df = queries.link_score_model(
        spark, larger_sample_dir, output_dir=str(tmp_path)
    )
    examples = scored_df.toPandas().merge(
        larger_sql.table("link_candidates").df(), how="outer", validate="1:1"
    )
    assert examples.notna().all(axis=None) and examples.score.between(0, 1).all()
    holdout = examples[examples.held_out]
    assert area_under_curve(holdout.is_link, holdout.score) >= area_under_curve(
        holdout.is_link, holdout.fields_equal
    )
    assert (
        log_loss(holdout.is_link, holdout.score)
        < log_loss(holdout.is_link, examples.is_link[~examples.held_out].mean()) / 2
    )

    snapshot = Snapshot(spark, larger_sample_dir)
    candidates = materialize(
        link_score.candidates(snapshot.order_claims(), snapshot.reportable_specimens())
    )
    reloaded_model = LogisticModel.load(spark, f"{tmp_path}/link_score_model")
    assert to_multiset(
        candidates.withColumn("score", reloaded_model.score()).select(
            *scored_df.columns
        )
    ) == to_multiset(scored_df)

    scored_requests = link_score.score_requests(
        snapshot.request_identities(), snapshot.reportable_specimens(), reloaded_model
    )
    labeled_pairs = scored_requests.toPandas().merge(
        larger_sql.table("rule_links").df(), how="left"
    )
    assert area_under_curve(labeled_pairs.rule_1.notna(), labeled_pairs.score) > 0.95


def test_positivity_model_meets_checked_answer_count_baseline(
    spark, larger_sample_dir, larger_sql
):
    scored_df = queries.positivity_model(spark, larger_sample_dir)
    examples = scored_df.toPandas().merge(
        larger_sql.table("positivity_examples").df(), how="outer", validate="1:1"
    )
    assert examples.notna().all(axis=None) and examples.score.between(0, 1).all()
    assert examples.groupby(list(positivity.ANSWERS)).score.nunique().max() == 1
    holdout = examples[examples.held_out]
    checked_counts = holdout[list(positivity.ANSWERS)].sum(axis=1)
    assert (
        area_under_curve(holdout.positive, holdout.score)
        >= area_under_curve(holdout.positive, checked_counts) - 0.02
    )
    assert log_loss(holdout.positive, holdout.score) < log_loss(
        holdout.positive, examples.positive[~examples.held_out].mean()
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.link_score_model, "link_candidates"),
        (queries.positivity_model, "positivity_examples"),
    ],
)
def test_models_score_expected_rows_on_edge_case_data(
    spark, data_dir, sql, query, statement
):
    scored_df = query(spark, data_dir)
    sql.assert_equals(statement, scored_df.where("score BETWEEN 0 AND 1").drop("score"))


@pytest.mark.parametrize(
    ("n_rows", "expected"), [(0, 0.5), (98, 0.99)], ids=["no-rows", "one-class"]
)
def test_model_fit_handles_empty_or_single_class_data(spark, n_rows, expected):
    train_df = spark.range(n_rows).selectExpr("false AS ticked", "true AS ill")
    score = LogisticModel.fit(train_df, ["ticked"], "ill").score()
    assert spark.sql("SELECT false AS ticked").select(score).first()[
        0
    ] == pytest.approx(expected, abs=1e-3)
