"""A tree-structured conditional random field that labels nodes as content (1) or boilerplate (0).

Each node has a log-linear potential for the four combinations of its parent's state and its own.
The content state uses all features, while the boilerplate state uses only the two tag features, so
nested boilerplate barely penalizes the enclosing element. Roots are always content. Computation is
vectorized across many trees, one depth level at a time.
"""

from collections.abc import Sequence

import numpy as np

from tiletotals.llm.dom import (
    N_FEATURES,
    N_TAG_FEATURES,
    VALUES_PER_FEATURE,
    Node,
    extract_features,
)

N_STEPS = 120
LEARNING_RATE = 0.15
WEIGHT_PENALTY = 0.5
# Keeps the weights of rare features from updating as fast as those of common ones.
DAMPING = 3.0
# The decay rates of Adam's first and second moment estimates (beta1 and beta2).
SLOPE_DECAY, SQUARE_DECAY = 0.9, 0.95


class Forest:
    """A batch of parsed pages, flattened into arrays with one row per node."""

    def __init__(self, pages: Sequence[tuple[list[Node], str]]):
        nodes = [node for tree, _ in pages for node in tree]
        sizes = [len(tree) for tree, _ in pages]
        self.starts = np.cumsum([0, *sizes])
        self.parents = np.repeat(self.starts[:-1], sizes) + np.array(
            [n.parent for n in nodes], int
        )
        depths = np.array([node.depth for node in nodes], int)
        self.roots, *self.levels = np.split(
            depths.argsort(), np.bincount(depths).cumsum()[:-1]
        )
        unique_rows: dict[tuple, int] = {}
        feature_rows = (row for page in pages for row in extract_features(*page))
        self.kind_of = np.array(
            [unique_rows.setdefault(row, len(unique_rows)) for row in feature_rows], int
        )
        feature_values = np.array(list(unique_rows), int).reshape(-1, N_FEATURES)
        self.active = feature_values + VALUES_PER_FEATURE * np.arange(N_FEATURES)

    def edge_marginals(self, weights: np.ndarray) -> np.ndarray:
        """Return the joint probability of parent state a and node state b, indexed [node, a, b]."""
        scores = weights[self.active].sum(axis=1)[self.kind_of]
        # Upward pass: each node sends its subtree's log-odds message for the parent being content.
        for level in reversed(self.levels):
            message = np.logaddexp(scores[level, :, 0], scores[level, :, 1])
            np.add.at(scores[:, :, 1], self.parents[level], np.diff(message))
        # Downward pass: conditioned on its parent, a node depends only on its own subtree.
        joint = np.exp(scores - np.logaddexp(scores[..., :1], scores[..., 1:]))
        joint[self.roots] = [[0, 0], [0, 1]]
        for level in self.levels:
            joint[level] *= joint[self.parents[level]].sum(axis=1)[:, :, None]
        return joint

    def content_marginals(self, weights: np.ndarray) -> list[np.ndarray]:
        """Return the probability that each node is content, as one array per page."""
        return np.split(
            self.edge_marginals(weights)[:, :, 1].sum(axis=1), self.starts[1:-1]
        )

    def fit(self, is_content: Sequence[bool]) -> np.ndarray:
        """Fit weights by L2-regularized maximum likelihood. Ancestors of content count as content."""
        states = np.array(is_content, int)
        for level in reversed(self.levels):
            np.maximum.at(states, self.parents[level], states[level])
        states[self.roots] = 1
        parent_states = states[self.parents]
        parent_states[self.roots] = 1
        observed = np.eye(4)[2 * parent_states + states]
        weights, first_moment, second_moment = np.zeros(
            (3, N_FEATURES * VALUES_PER_FEATURE, 2, 2)
        )
        for step in range(1, N_STEPS + 1):
            residuals = self.edge_marginals(weights).reshape(-1, 4) - observed
            gradient = self._sum_by_feature(residuals) + WEIGHT_PENALTY * weights
            gradient[N_TAG_FEATURES * VALUES_PER_FEATURE :, :, 0] = 0
            first_moment += (1 - SLOPE_DECAY) * (gradient - first_moment)
            second_moment += (1 - SQUARE_DECAY) * (gradient**2 - second_moment)
            weights -= (
                LEARNING_RATE
                * (1 - step / N_STEPS)
                * first_moment
                / (np.sqrt(second_moment) + DAMPING)
            )
        return weights

    def _sum_by_feature(self, values: np.ndarray) -> np.ndarray:
        unique_row_sums = [
            np.bincount(self.kind_of, column).repeat(N_FEATURES) for column in values.T
        ]
        size = N_FEATURES * VALUES_PER_FEATURE
        feature_sums = [
            np.bincount(self.active.ravel(), column, size) for column in unique_row_sums
        ]
        return np.stack(feature_sums, axis=1).reshape(size, 2, 2)
