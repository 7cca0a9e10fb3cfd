"""A generative model that combines votes from noisy labelling functions into label probabilities.

Each labelling function (LF) either fires or abstains. Given the label, it depends on at most one
other LF, so the model captures both LF accuracies and their strongest correlations, and redundant
LFs are not double-counted. The dependencies form a Chow-Liu tree (Chow and Liu, 1968). The tree and
the firing rates are learned from vote pattern counts by expectation-maximisation (EM).
"""

from typing import NamedTuple

import numpy as np

# Additive smoothing applied to every count, so that no vote pattern has zero probability.
SMOOTHING = 0.05


class LabelModel(NamedTuple):
    """Fitted parameters. ``rates[label, lf, parent_vote]`` is the probability that an LF fires."""

    prior: float
    # Index of each LF's parent in the dependency tree; -1 for the root.
    parents: np.ndarray
    rates: np.ndarray
    # The precision of each LF, and the pairwise LF correlations conditional on the label.
    accuracies: np.ndarray
    correlations: np.ndarray

    def log_joint(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint log probabilities of ``votes`` (patterns x LFs) with labels 0 and 1."""
        parent_votes = np.where(self.parents >= 0, votes[:, self.parents], 0)
        firing_rates = self.rates[:, np.arange(len(self.parents)), parent_votes]
        log_likelihood = np.log(np.where(votes, firing_rates, 1 - firing_rates)).sum(
            axis=2
        )
        return log_likelihood + np.log([[1 - self.prior], [self.prior]])

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each vote pattern."""
        log_joint = self.log_joint(votes)
        return np.exp(log_joint[1] - np.logaddexp(*log_joint))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, initial_probs: np.ndarray
) -> LabelModel:
    """Run EM on binary vote patterns, weighted by ``counts``, until the likelihood stops improving.

    ``labels`` holds each pattern's label, or NaN if unknown. ``initial_probs`` initialises the
    posteriors of unlabelled patterns, and so determines which class is 1 if no labels are known.
    """
    unlabelled = np.isnan(labels)
    posterior = np.where(unlabelled, initial_probs, labels)
    log_likelihood = -np.inf
    while True:
        model = _m_step(votes, counts * np.stack([1 - posterior, posterior]))
        log_joint = model.log_joint(votes)
        labelled_log_probs = np.where(labels == 1, log_joint[1], log_joint[0])
        log_probs = np.where(unlabelled, np.logaddexp(*log_joint), labelled_log_probs)
        prev_log_likelihood = log_likelihood
        log_likelihood = counts @ log_probs
        if log_likelihood - prev_log_likelihood <= 1e-7 * max(counts.sum(), 1):
            return model
        posterior = np.where(unlabelled, model.posterior(votes), labels)


def _m_step(votes: np.ndarray, weights: np.ndarray) -> LabelModel:
    """Estimate the model from ``weights``, each pattern's expected counts for labels 0 and 1."""
    one_hot = np.stack([1 - votes, votes], axis=2)
    pair_counts = (
        np.einsum("yp,pia,pjb->yijab", weights, one_hot, one_hot, optimize=True)
        + SMOOTHING
    )
    totals = pair_counts.sum(axis=(3, 4), keepdims=True)
    independent = (
        pair_counts.sum(axis=4, keepdims=True)
        * pair_counts.sum(axis=3, keepdims=True)
        / totals
    )
    parents = _maximum_spanning_tree(
        (pair_counts * np.log(pair_counts / independent)).sum(axis=(0, 3, 4))
    )

    contingency = pair_counts[:, parents, np.arange(len(parents))]
    contingency[:, parents < 0] = contingency[:, parents < 0].sum(axis=2, keepdims=True)
    firing_counts = weights @ votes + SMOOTHING
    covariance = (pair_counts - independent)[..., 1, 1].sum(axis=0)
    std = np.sqrt(np.maximum(covariance.diagonal(), SMOOTHING))
    return LabelModel(
        prior=(weights[1].sum() + SMOOTHING) / (weights.sum() + 2 * SMOOTHING),
        parents=parents,
        rates=contingency[..., 1] / contingency.sum(axis=3),
        accuracies=firing_counts[1] / firing_counts.sum(axis=0),
        correlations=covariance / np.outer(std, std),
    )


def _maximum_spanning_tree(mutual_info: np.ndarray) -> np.ndarray:
    """Return the parent array of a maximum spanning tree rooted at LF 0, using Prim's algorithm."""
    parents = np.full(len(mutual_info), -1)
    in_tree = np.arange(len(mutual_info)) == 0
    while not in_tree.all():
        cut_weights = np.where(
            np.outer(in_tree, ~in_tree), mutual_info.round(6), -np.inf
        )
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
