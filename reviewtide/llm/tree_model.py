"""A tree-structured conditional random field with binary node labels and exact sum-product inference."""

from functools import cached_property
from typing import NamedTuple

import numpy as np

from reviewtide.llm.adam import minimize


class Forest:
    """Trees stored as flat arrays, so that each pass is vectorized over the nodes at one depth. Roots have parent -1."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray):
        self.parents, self.depths = parents, depths

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Indices of the non-root nodes, grouped by increasing depth."""
        return np.split(
            np.argsort(self.depths, kind="stable"), np.cumsum(np.bincount(self.depths))
        )[1:-1]

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        sums = values.astype(np.int64)
        for level in reversed(self.levels):
            np.add.at(sums, self.parents[level], sums[level])
        return sums

    def ancestor_flags(self, flags: np.ndarray) -> np.ndarray:
        """Return the bitwise OR of the flags of each node's ancestors."""
        inherited = np.zeros_like(flags)
        for level in self.levels:
            inherited[level] = (
                inherited[self.parents[level]] | flags[self.parents[level]]
            )
        return inherited


class ForestFeatures(NamedTuple):
    """A forest with a row of feature indices and a parent edge kind for each node."""

    forest: Forest
    features: np.ndarray
    edge_kinds: np.ndarray


class TreeModel(NamedTuple):
    """CRF weights. A positive node's score is the sum of its feature weights and `edge_weights[kind, parent label]`."""

    node_weights: np.ndarray
    edge_weights: np.ndarray

    @classmethod
    def fit(
        cls,
        inputs: ForestFeatures,
        labels: np.ndarray,
        n_features: int,
        n_edge_kinds: int,
        steps: int,
        l2: float,
    ) -> "TreeModel":
        """Maximize the log-likelihood of `labels`, minus a penalty of `l2` times half the sum of squared weights."""
        model = cls(np.zeros(n_features), np.zeros((n_edge_kinds, 2)))
        parent_labels = labels[inputs.forest.parents] & (inputs.forest.parents >= 0)
        observed = np.stack([labels & ~parent_labels, labels & parent_labels], axis=1)
        features_per_node = inputs.features.shape[1]

        def compute_gradients() -> list[np.ndarray]:
            errors = model._pair_marginals(inputs) - observed
            node_grad = np.bincount(
                inputs.features.ravel(),
                np.repeat(errors.sum(axis=1), features_per_node),
                n_features,
            )
            edge_grad = np.stack(
                [
                    np.bincount(inputs.edge_kinds, column, n_edge_kinds)
                    for column in errors.T
                ],
                axis=1,
            )
            return [
                node_grad + l2 * model.node_weights,
                edge_grad + l2 * model.edge_weights,
            ]

        minimize(model, compute_gradients, steps, learning_rate=0.3)
        return model

    def marginals(self, inputs: ForestFeatures) -> np.ndarray:
        """Return the marginal probability that each node is positive, given the features of its whole tree."""
        return self._pair_marginals(inputs).sum(axis=1)

    def _pair_marginals(self, inputs: ForestFeatures) -> np.ndarray:
        """Return the joint probability P(node = 1, parent = s) for each node and parent label s."""
        forest = inputs.forest
        edge_scores = self.edge_weights[inputs.edge_kinds]

        # Upward pass: compute each node's log-odds from its subtree. A message marginalizes the child per parent label.
        log_odds = self.node_weights[inputs.features].sum(axis=1)
        for level in reversed(forest.levels):
            message = np.logaddexp(0, log_odds[level, None] + edge_scores[level])
            np.add.at(log_odds, forest.parents[level], message[:, 1] - message[:, 0])

        # Downward pass: a node depends on the rest of the tree only through its parent. Roots use parent label 0.
        conditional = np.exp(-np.logaddexp(0, -log_odds[:, None] - edge_scores))
        joint = conditional * [1, 0]
        for level in forest.levels:
            parent_prob = joint[forest.parents[level]].sum(axis=1)
            joint[level] = conditional[level] * np.stack(
                [1 - parent_prob, parent_prob], axis=1
            )
        return joint
