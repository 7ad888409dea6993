"""A generative label model for weak supervision (based on Ratner et al., 2016).

The model learns the reliability of noisy labelling functions (LFs), each of which fires on a text or
abstains. An LF's firing probability depends on the latent class, which models accuracy, and on the
vote of one parent LF, which models correlation. The dependencies form the maximum mutual information
tree (Chow and Liu, 1968), so ten highly correlated LFs carry about as much weight as one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.learning import sigmoid

_EM_ITERATIONS = 25
# Pseudo-count for the prior that an LF is conditionally independent of its parent.
_INDEPENDENCE_PRIOR = 2


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model, where ``firing[lf, class, parent_vote]`` is an LF's firing probability."""

    positive_share: float
    # The root of the tree has parent -1, a dummy LF that never fires.
    parents: np.ndarray
    firing: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of binary votes."""
        parent_votes = np.pad(votes, ((0, 0), (0, 1)))[:, self.parents]
        firing_probs = self.firing[np.arange(len(self.parents)), :, parent_votes]
        log_likelihoods = np.log(
            np.where(votes[..., None], firing_probs, 1 - firing_probs)
        ).sum(axis=1)
        prior_log_odds = np.log(self.positive_share / (1 - self.positive_share))
        return sigmoid(prior_log_odds + log_likelihoods[:, 1] - log_likelihoods[:, 0])


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    initial_probs: np.ndarray,
    is_labelled: np.ndarray,
) -> LabelModel:
    """Fit the model by expectation maximisation, weighting the rows of ``votes`` by ``counts``.

    ``initial_probs`` are the starting positive-class probabilities. They stay fixed for rows where
    ``is_labelled`` is true, which aligns the latent class with those labels.
    """
    probs = initial_probs
    for _ in range(_EM_ITERATIONS):
        model = _maximize_likelihood(votes, counts * np.stack([1 - probs, probs]))
        probs = np.where(is_labelled, initial_probs, model.posterior(votes))
    return model


def _maximize_likelihood(votes: np.ndarray, expected_counts: np.ndarray) -> LabelModel:
    """Run the M-step, weighting the rows of ``votes`` by ``expected_counts[class]`` in each class."""
    num_lfs = votes.shape[1]
    padded = np.pad(votes, ((0, 0), (0, 1)))
    one_hot = np.stack([1 - padded, padded], axis=2).reshape(
        len(votes), 2 * num_lfs + 2
    )
    # Axes after reshaping: class, first LF, its vote, second LF, its vote.
    joint = (
        np.stack([(one_hot.T * weights) @ one_hot for weights in expected_counts])
        + 1e-9
    )
    joint = joint.reshape(2, num_lfs + 1, 2, num_lfs + 1, 2)
    marginal_product = joint.sum(2, keepdims=True) * joint.sum(4, keepdims=True)
    mutual_info = (
        joint * np.log(joint * joint.sum((2, 4), keepdims=True) / marginal_product)
    ).sum((0, 2, 4))
    parents = _maximum_spanning_tree(mutual_info[:num_lfs, :num_lfs])

    class_sizes = expected_counts.sum(axis=1)
    overall_rates = (expected_counts.sum(axis=0) @ votes + 0.5) / (
        class_sizes.sum() + 1
    )
    class_rates = (
        (expected_counts @ votes + overall_rates) / (class_sizes[:, None] + 1)
    ).T
    pair_counts = joint[:, np.arange(num_lfs), :, parents, :]
    firing_probs = (
        pair_counts[:, :, 1] + _INDEPENDENCE_PRIOR * class_rates[..., None]
    ) / (pair_counts.sum(2) + _INDEPENDENCE_PRIOR)
    return LabelModel(
        (class_sizes[1] + 0.5) / (class_sizes.sum() + 1), parents, firing_probs
    )


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree, using Prim's algorithm."""
    parents = np.full(len(edge_weights), -1)
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, edge_weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
