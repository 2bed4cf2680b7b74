"""Tests for weakly supervised toxicity classification. The abusive texts are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from speclink.llm import queries
from speclink.llm.toxicity.classifier import score_toxicity, train_toxicity_model
from speclink.llm.toxicity.label_model import fit_label_model
from speclink.llm.toxicity.voters import (
    DEFAULT_LABELING_FUNCTIONS,
    apply_labeling_functions,
)


@pytest.fixture(scope="module")
def unsupervised(spark):
    """Train a model using only the default labeling functions; toxic texts often include an out-of-lexicon word."""
    rng = random.Random(1)
    neutral_terms = [f"word{i}" for i in range(200)]
    toxic_terms = ["idiot", "loser", "scum", "shut up", "bastard", "zorf"]
    texts = [
        " ".join(
            rng.sample(neutral_terms, 12) + rng.sample(toxic_terms, 3 * (i % 6 == 0))
        )
        for i in range(1800)
    ]
    return train_toxicity_model(
        spark.createDataFrame(enumerate(texts), "doc_id long, text string"),
        sample_rows=500,
    )


def test_label_model_recovers_accuracies_and_correlations_without_labels(spark):
    rng = np.random.default_rng(1)
    is_toxic = rng.random(60_000) < 0.2
    votes = rng.random((len(is_toxic), 6)) < np.where(
        is_toxic[:, None], 0.6, [0.005, 0.02, 0.05, 0.01, 0.2, 0.2]
    )
    votes[:, 5] = np.where(rng.random(len(is_toxic)) < 0.9, votes[:, 4], votes[:, 5])
    votes_df = spark.createDataFrame(
        pa.table({"ballot": votes @ (1 << np.arange(6))})
    ).selectExpr("*", "int(NULL) AS label")

    model = fit_label_model(votes_df, 6)
    assert model.accuracies() == pytest.approx(
        [is_toxic[lf_votes].mean() for lf_votes in votes.T], abs=0.03
    )
    assert 4 == model.parents[5] or 5 == model.parents[4]
    assert model.correlations()[[4, 0], [5, 1]] == pytest.approx([0.9, 0], abs=0.05)
    correlated_prob, independent_prob = model.chances(np.array([0b110000, 0b000011]))
    assert correlated_prob < 0.1 and independent_prob > 0.9


def test_held_out_f1_score(spark, larger_sample_dir):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(f"{larger_sample_dir}/labels.parquet").to_pylist()
    }
    rows = queries.score_document_toxicity(spark, larger_sample_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    tp, fn, fp = (outcomes.count(outcome) for outcome in ((1, 1), (1, 0), (0, 1)))
    assert 2 * tp / (2 * tp + fn + fp) >= 0.8


def test_score_depends_only_on_full_text(documents_of, unsupervised):
    filler = "word1 word2 " * 200_000
    texts = [
        None,
        "",
        "word1",
        filler,
        filler + "IDIOT, «loser»",
        "idiot loser",
        "idiot loser",
    ]
    scored = score_toxicity(
        documents_of(*texts).selectExpr("*", "'old' AS score", "1 AS fields"),
        unsupervised,
    )
    rows = sorted(scored.drop("text").collect())
    assert scored.columns == ["doc_id", "text", "score", "fields", "predicted"]
    assert [row.predicted for row in rows] == [0, 0, 0, 0, 1, 1, 1]
    assert rows[0].score == rows[1].score > 0 and rows[5].score == rows[6].score


def test_regex_labeling_functions(documents_of):
    texts = {
        "name_calling": "you are such a sad joke",
        "threat": "I will hurt you",
        "dismissal": "oh, get lost",
        "masked": "what an 1d10t",
        "shouting": "YOU NEVER LISTEN!",
    }
    vote_masks = dict(
        documents_of(*texts.values())
        .select("text", apply_labeling_functions("text", DEFAULT_LABELING_FUNCTIONS))
        .collect()
    )
    assert vote_masks == {
        texts[lf.name]: 1 << bit
        for bit, lf in enumerate(DEFAULT_LABELING_FUNCTIONS)
        if lf.pattern
    }


@pytest.mark.parametrize(
    "documents, labels",
    [
        ([], []),
        (
            [(1, None), (1, None), (None, "a"), (2, "")],
            [(1, 1), (1, 0), (None, 1), (2, None), (9, 0)],
        ),
    ],
)
def test_empty_and_degenerate_inputs_produce_model_without_term_weights(
    spark, documents, labels
):
    df = spark.createDataFrame(documents, "doc_id long, text string").selectExpr(
        "*", "1 AS toxic", "2 AS id"
    )
    model = train_toxicity_model(
        df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    scores = [row.score for row in score_toxicity(df, model).collect()]
    assert not model.weights and len(scores) == len(documents) and len(set(scores)) <= 1
