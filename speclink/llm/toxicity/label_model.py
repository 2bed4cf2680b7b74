"""A generative model of labeling function (LF) votes, fitted by expectation maximisation.

Each document has a latent binary toxicity label. An LF's vote depends on that label and on at most one other LF's
vote, so correlated errors aren't double-counted. Dependencies come from the maximum spanning tree of conditional
mutual information (Chow and Liu, 1968) among clearly correlated LFs. The only statistics needed from the corpus are
document counts per vote bitmask and gold label.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from speclink.llm.batches import apply_arrow_udf

# There are at most 2 ** MAX_VOTERS distinct vote bitmasks, which bounds the data collected to the driver for fitting.
MAX_VOTERS = 18

# Allowing weaker dependencies would let the model explain away true agreement as correlation within the clean class.
_MIN_CORRELATION = 0.2
# Pseudocounts for the clean and toxic classes, chosen so that a vote indicates toxicity when data is sparse.
_SMOOTHING = (0.02, 0.5)
_MAX_ITERATIONS = 100


def _unpack_votes(vote_masks: np.ndarray, n_lfs: int) -> np.ndarray:
    return (vote_masks[:, None] >> np.arange(n_lfs) & 1).astype(np.int8)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True)
class LabelModel:
    """``joint[y, i, j, v, w]`` is the joint probability of label y, vote v from LF i and vote w from LF j."""

    joint: np.ndarray
    parents: (
        np.ndarray
    )  # index of the LF that each LF depends on, or its own index if there is none

    @property
    def _marginals(self) -> np.ndarray:
        """Marginal probabilities indexed by label, LF and vote."""
        return self.joint[:, :, 0].sum(axis=3)

    @property
    def _priors(self) -> np.ndarray:
        return self._marginals[:, 0].sum(axis=1)

    def accuracies(self) -> np.ndarray:
        """Return each LF's precision: the probability that a text it flags is toxic."""
        return self._marginals[1, :, 1] / self._marginals[:, :, 1].sum(axis=0)

    def correlations(self) -> np.ndarray:
        """Return the pairwise correlations of LF votes, controlling for the label."""
        priors = self._priors
        positive_marginals = self._marginals[:, :, 1]
        covariances = self.joint[..., 1, 1].sum(axis=0) - np.einsum(
            "yi,yj,y->ij", positive_marginals, positive_marginals, 1 / priors
        )
        std_devs = np.sqrt(
            (positive_marginals - positive_marginals**2 / priors[:, None]).sum(axis=0)
        )
        return covariances / np.outer(std_devs, std_devs)

    def chances(self, vote_masks: np.ndarray) -> np.ndarray:
        """Return the posterior probability of toxicity for each vote bitmask."""
        votes = _unpack_votes(vote_masks, len(self.parents)).T
        log_joint = np.log(self.joint)
        log_marginals = np.log(self._marginals)
        log_likelihoods = np.log(self._priors)[:, None] + np.zeros(len(vote_masks))
        for lf_index, parent in enumerate(self.parents):
            if parent == lf_index:
                log_likelihoods += (
                    log_marginals[:, lf_index, votes[lf_index]]
                    - np.log(self._priors)[:, None]
                )
            else:
                pair_log_joint = log_joint[
                    :, lf_index, parent, votes[lf_index], votes[parent]
                ]
                log_likelihoods += (
                    pair_log_joint - log_marginals[:, parent, votes[parent]]
                )
        return sigmoid(log_likelihoods[1] - log_likelihoods[0])

    def chance(self, vote_mask_column: str) -> Column:
        """Apply ``chances`` to a column of vote bitmasks."""

        def compute_posteriors(vote_masks: pa.Array) -> pa.Array:
            return pa.array(self.chances(vote_masks.to_numpy()))

        return apply_arrow_udf(compute_posteriors, "double", vote_mask_column)


def _build_dependency_tree(joint: np.ndarray) -> np.ndarray:
    independent_joint = (
        joint.sum(4, keepdims=True)
        * joint.sum(3, keepdims=True)
        / joint.sum((3, 4), keepdims=True)
    )
    mutual_info = (joint * np.log(joint / independent_joint)).sum(axis=(0, 3, 4))
    parents = np.arange(len(mutual_info))
    in_tree = np.arange(len(mutual_info)) == 0
    mutual_info *= LabelModel(joint, parents).correlations() >= _MIN_CORRELATION
    while not in_tree.all():
        edge_weights = np.where(in_tree[:, None] & ~in_tree, mutual_info, -np.inf)
        parent, child = np.unravel_index(edge_weights.argmax(), edge_weights.shape)
        parents[child], in_tree[child] = (
            parent if mutual_info[parent, child] > 0 else child
        ), True
    return parents


def _estimate_parameters(
    votes: np.ndarray, weights: np.ndarray, posteriors: np.ndarray
) -> LabelModel:
    n_lfs = votes.shape[1]
    one_hot = np.stack([1 - votes, votes], axis=2).reshape(-1, 2 * n_lfs)
    class_probs = 1 - posteriors, posteriors
    counts = np.stack(
        [
            (one_hot.T * (weights * probs)) @ one_hot + pseudocount
            for probs, pseudocount in zip(class_probs, _SMOOTHING)
        ]
    )
    counts = counts.reshape(2, n_lfs, 2, n_lfs, 2).transpose(0, 1, 3, 2, 4)
    joint = counts / counts[:, 0, 0].sum()
    return LabelModel(joint, _build_dependency_tree(joint))


def fit_label_model(
    votes_df: DataFrame, n_lfs: int, label_weight: float = 9.0
) -> LabelModel:
    """Fit the model to rows of ``ballot`` (the vote bitmask) and ``label`` (0, 1 or, for most rows, null).

    Labels are optional. Known labels stay fixed, and their total weight is at least ``label_weight`` times that of the
    unlabelled rows (Nigam et al., 2000), so the latent class still represents toxicity however large the corpus grows.
    """
    if not 0 < n_lfs <= MAX_VOTERS:
        raise ValueError(f"There must be 1 to {MAX_VOTERS} voters, not {n_lfs}")
    vote_counts = (
        votes_df.groupBy("ballot", col("label").cast("double").alias("label"))
        .count()
        .toArrow()
    )
    vote_masks, labels, counts = (
        column.to_numpy()
        for column in vote_counts.sort_by("label").sort_by("ballot").columns
    )

    has_label = ~np.isnan(labels)
    votes = _unpack_votes(vote_masks, n_lfs)
    discount = (
        max(1, label_weight * counts[~has_label].sum() / counts[has_label].sum())
        if has_label.any()
        else 1
    )
    weights = counts / np.where(has_label, 1, discount)
    posteriors = np.where(has_label, labels, np.where(vote_masks > 0, 0.9, 0.01))
    for _ in range(_MAX_ITERATIONS):
        model = _estimate_parameters(votes, weights, posteriors)
        previous_posteriors = posteriors
        posteriors = np.where(has_label, labels, model.chances(vote_masks))
        if np.allclose(previous_posteriors, posteriors, atol=1e-6):
            break
    return model
