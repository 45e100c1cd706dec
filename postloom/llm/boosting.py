"""Gradient-boosted trees for binary classification, and isotonic calibration of their margins."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from postloom.llm.training import logistic, prior_log_odds

_BINS = 32
_LEARNING_RATE = 0.2
_L2_REGULARIZATION = 1.0
_MIN_SPLIT_GAIN = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per array row. Node n has children 2n and 2n + 1."""

    bias: float
    split_features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls, rows: np.ndarray, labels: np.ndarray, n_trees: int, depth: int
    ) -> BoostedTrees:
        """Fit by Newton boosting on the logistic loss, with level-wise, histogram-based splits."""
        bin_edges = np.array([_split_thresholds(column) for column in rows.T])
        bins = np.column_stack(
            [np.searchsorted(*pair) for pair in zip(bin_edges, rows.T)]
        )
        n_leaves = 1 << depth
        shape = (n_trees, n_leaves)
        model = cls(
            prior_log_odds(labels),
            np.zeros(shape, int),
            np.zeros(shape),
            np.zeros(shape),
        )
        margins = np.full(len(labels), model.bias)
        row_indices = np.arange(len(labels))
        for features, thresholds, leaves in model._trees():
            probs = logistic(margins)
            residuals, hessians = labels - probs, probs * (1 - probs)
            node = np.ones(len(labels), int)
            for level_start in 1 << np.arange(depth):
                feature, split_bin = _best_splits(
                    bins, node - level_start, level_start, residuals, hessians
                )
                features[level_start : 2 * level_start] = feature
                thresholds[level_start : 2 * level_start] = bin_edges[
                    feature, split_bin
                ]
                node = 2 * node + (rows[row_indices, features[node]] > thresholds[node])
            residual_sum, hessian_sum = (
                np.bincount(node - n_leaves, x, n_leaves) for x in (residuals, hessians)
            )
            leaves[:] = (
                _LEARNING_RATE * residual_sum / (hessian_sum + _L2_REGULARIZATION)
            )
            margins += leaves[node - n_leaves]
        return model

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the predicted log odds for each row."""
        margins = np.full(len(rows), self.bias)
        row_indices = np.arange(len(rows))
        for features, thresholds, leaves in self._trees():
            node = np.ones(len(rows), int)
            for _ in range(len(leaves).bit_length() - 1):
                node = 2 * node + (rows[row_indices, features[node]] > thresholds[node])
            margins += leaves[node - len(leaves)]
        return margins

    def _trees(self) -> zip:
        return zip(self.split_features, self.thresholds, self.leaves)


@dataclass(frozen=True)
class IsotonicCurve:
    """Isotonic regression: the best-fitting non-decreasing mapping from margin to probability."""

    margins: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> IsotonicCurve:
        """Fit with the pool adjacent violators algorithm. Empty input gives a constant 0.5."""
        unique_margins, inverse, counts = np.unique(
            margins, return_inverse=True, return_counts=True
        )
        pools: list[tuple[float, float, float, int]] = []
        for margin, positives, count in zip(
            unique_margins, np.bincount(inverse, labels), counts
        ):
            start = margin
            while pools and pools[-1][2] * count >= positives * pools[-1][3]:
                start, _, prev_positives, prev_count = pools.pop()
                positives = positives + prev_positives
                count = count + prev_count
            pools.append((start, margin, positives, count))
        pool_stats = np.array(pools or [(0, 0, 1, 2)], float)
        return cls(
            pool_stats[:, :2].ravel(), np.repeat(pool_stats[:, 2] / pool_stats[:, 3], 2)
        )

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.chances)


def _split_thresholds(column: np.ndarray) -> np.ndarray:
    """Return thresholds midway between distinct values. The last is infinite, meaning no split."""
    values = np.unique(column)
    midpoints = (values[1:] + values[:-1]) / 2
    if len(midpoints) >= _BINS:
        midpoints = midpoints[np.linspace(0, len(midpoints) - 1, _BINS - 1).astype(int)]
    return np.pad(midpoints, (0, _BINS - len(midpoints)), constant_values=np.inf)


def _best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    n_features = bins.shape[1]
    flat_bins = (
        (node[:, None] * n_features + np.arange(n_features)) * _BINS + bins
    ).ravel()

    def cumulative_histogram(values: np.ndarray) -> np.ndarray:
        histogram = np.bincount(
            flat_bins, np.repeat(values, n_features), n_nodes * n_features * _BINS
        )
        return histogram.reshape(n_nodes, n_features, _BINS).cumsum(axis=2)

    def score_leaf(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return residual_sum**2 / (hessian_sum + _L2_REGULARIZATION)

    left = np.array([cumulative_histogram(residuals), cumulative_histogram(hessians)])
    parent = left[..., -1:]
    gains = (
        score_leaf(*left) + score_leaf(*(parent - left)) - score_leaf(*parent)
    ).reshape(n_nodes, -1)
    feature, split_bin = np.divmod(gains.argmax(axis=1), _BINS)
    return feature, np.where(gains.max(axis=1) >= _MIN_SPLIT_GAIN, split_bin, _BINS - 1)
