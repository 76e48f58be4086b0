"""Gradient-boosted trees for binary classification, and isotonic calibration of their margins.

Boosting follows Friedman (2001), with second-order steps on binned features. Calibration follows Zadrozny and
Elkan (2002). Both are fitted on a bounded sample of dense feature rows.
"""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 64
_LEAF_PENALTY = 1.0
_MIN_GAIN = 0.5


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return bin edges at midpoints between distinct values.

    Half of the edges follow the quantiles of all values, and half follow the quantiles of the distinct values.
    """
    distinct = np.unique(values)
    quantiles = np.linspace(0, 1, _NUM_BINS // 2, endpoint=False)
    quantile_indices = np.searchsorted(
        distinct, np.sort(values)[(quantiles * len(values)).astype(int)]
    )
    lower_indices = np.union1d(
        quantile_indices, (quantiles * len(distinct)).astype(int)
    )
    lower_indices = lower_indices[lower_indices < len(distinct) - 1]
    return np.pad(
        (distinct[lower_indices] + distinct[lower_indices + 1]) / 2,
        (0, _NUM_BINS - len(lower_indices)),
        constant_values=np.inf,
    )


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> np.ndarray:
    """Return each node's best split, encoded as the feature index times ``_NUM_BINS`` plus the last bin that goes left."""
    num_features = bins.shape[1]
    histogram_indices = (
        (nodes[:, None] * num_features + np.arange(num_features)) * _NUM_BINS + bins
    ).ravel()
    left_grad, left_hess = (
        np.bincount(
            histogram_indices,
            np.repeat(values, num_features),
            num_nodes * num_features * _NUM_BINS,
        )
        .reshape(num_nodes, num_features, _NUM_BINS)
        .cumsum(axis=2)
        for values in (gradients, hessians)
    )

    def leaf_score(grad_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
        return grad_sum**2 / (hess_sum + _LEAF_PENALTY)

    totals = left_grad[:, :, -1:], left_hess[:, :, -1:]
    gains = (
        leaf_score(left_grad, left_hess)
        + leaf_score(totals[0] - left_grad, totals[1] - left_hess)
        - leaf_score(*totals)
    ).reshape(num_nodes, -1)
    return np.where(gains.max(axis=1) > _MIN_GAIN, gains.argmax(axis=1), _NUM_BINS - 1)


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of full binary trees, stored one per row in heap order. Unsplit nodes have an infinite threshold."""

    prior: float
    split_features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        trees: int = 50,
        depth: int = 3,
        learning_rate: float = 0.25,
    ) -> "BoostedTrees":
        """Fit the ensemble by minimising the logistic loss. With no training rows, every margin is 0."""
        prior = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
        shape = (trees if len(labels) else 0, 1 << depth)
        model = cls(
            prior, np.zeros(shape, int), np.full(shape, np.inf), np.zeros(shape)
        )
        if not len(labels):
            return model
        edges = np.array([_compute_bin_edges(column) for column in features.T])
        bins = np.column_stack(
            [
                np.searchsorted(column_edges, column)
                for column_edges, column in zip(edges, features.T)
            ]
        )
        margins = np.full(len(labels), prior)
        rows = np.arange(len(labels))
        for tree in range(trees):
            probabilities = 1 / (1 + np.exp(-margins))
            gradients, hessians = probabilities - labels, probabilities * (
                1 - probabilities
            )
            nodes = np.zeros(len(labels), int)
            for num_nodes in (1 << level for level in range(depth)):
                feature, last_bin = np.divmod(
                    _find_best_splits(bins, nodes, num_nodes, gradients, hessians),
                    _NUM_BINS,
                )
                model.split_features[tree, num_nodes : 2 * num_nodes] = feature
                model.thresholds[tree, num_nodes : 2 * num_nodes] = edges[
                    feature, last_bin
                ]
                nodes = 2 * nodes + (bins[rows, feature[nodes]] > last_bin[nodes])
            grad_sum, hess_sum = (
                np.bincount(nodes, values, 1 << depth)
                for values in (gradients, hessians)
            )
            model.leaves[tree] = -learning_rate * grad_sum / (hess_sum + _LEAF_PENALTY)
            margins += model.leaves[tree, nodes]
        return model

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds of each row. Traversal is vectorized over all rows and trees."""
        num_trees, num_leaves = self.leaves.shape
        trees = np.arange(num_trees)
        nodes = np.ones((len(features), num_trees), int)
        for _ in range(num_leaves.bit_length() - 1):
            values = np.take_along_axis(
                features, self.split_features[trees, nodes], axis=1
            )
            nodes = 2 * nodes + (values > self.thresholds[trees, nodes])
        return self.prior + self.leaves[trees, nodes - num_leaves].sum(axis=1)


@dataclass(frozen=True)
class IsotonicCurve:
    """The best-fitting non-decreasing map from margins to probabilities, linearly interpolated between steps."""

    margins: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> "IsotonicCurve":
        """Fit with the pool adjacent violators algorithm. With no training rows, every probability is 0."""
        distinct, inverse = np.unique(margins, return_inverse=True)
        steps = []
        for margin, positives, count in zip(
            distinct, np.bincount(inverse, labels), np.bincount(inverse)
        ):
            start = margin
            while steps and steps[-1][2] * count >= positives * steps[-1][3]:
                start, _, prev_positives, prev_count = steps.pop()
                positives = positives + prev_positives
                count = count + prev_count
            steps.append((start, margin, positives, count))
        table = np.array(steps or [(0.0, 0.0, 0.0, 1.0)])
        return cls(table[:, :2].ravel(), np.repeat(table[:, 2] / table[:, 3], 2))

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.probabilities)
