"""Unsupervised estimation of per-field match weights for record linkage (Fellegi and Sunter, 1969)."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from speclink.operators.agreement import AgreementPattern, count_agreement_patterns

FIELDS = ("mrn", "birth_date", "last_name", "first_name")
BLOCKING_COLUMNS = ("date_collected", "submitter_name")

_SCHEMA = pa.schema(
    {"field": pa.string(), "m": pa.float64(), "u": pa.float64(), "p": pa.float64()}
)
_PROBABILITY_BOUNDS = (0.0001, 0.9999)


def estimate_match_probabilities(
    pattern_counts: Mapping[AgreementPattern, int], iterations: int = 20
) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit by expectation-maximisation, given the number of candidate pairs per agreement pattern.

    Returns each field's agreement probability among matches (m) and non-matches (u), and the match proportion (p).
    """
    patterns = np.array(list(pattern_counts), dtype=bool)
    pair_counts = np.array(list(pattern_counts.values()), dtype=float)
    m = np.full(patterns.shape[1], 0.9)
    u = np.full(patterns.shape[1], 0.1)
    p = 0.1
    for _ in range(iterations):
        joint_match = p * np.where(patterns, m, 1 - m).prod(axis=1)
        joint_non_match = (1 - p) * np.where(patterns, u, 1 - u).prod(axis=1)
        expected_matches = pair_counts * joint_match / (joint_match + joint_non_match)
        expected_non_matches = (
            pair_counts * joint_non_match / (joint_match + joint_non_match)
        )
        m = np.clip(
            expected_matches @ patterns / expected_matches.sum(), *_PROBABILITY_BOUNDS
        )
        u = np.clip(
            expected_non_matches @ patterns / expected_non_matches.sum(),
            *_PROBABILITY_BOUNDS,
        )
        p = float(
            np.clip(expected_matches.sum() / pair_counts.sum(), *_PROBABILITY_BOUNDS)
        )
    return m, u, p


def estimate_match_weights(requests: DataFrame, specimens: DataFrame) -> DataFrame:
    """Estimate m, u and p for requests and reportable specimens, blocking on collection date and submitter."""
    renamed_requests = requests.withColumnsRenamed(
        {"date_birth": "birth_date", "submitter": "submitter_name"}
    )
    pattern_counts = count_agreement_patterns(
        renamed_requests, specimens, BLOCKING_COLUMNS, FIELDS
    )
    table = _SCHEMA.empty_table()
    if pattern_counts:
        m, u, p = estimate_match_probabilities(pattern_counts)
        table = pa.table([FIELDS, m, u, [p] * len(FIELDS)], schema=_SCHEMA)
    return requests.sparkSession.createDataFrame(table)
