"""A second-order factorisation machine (Rendle, 2010) over sparse rows."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from postloom.llm.batches import run_indices, run_start_mask, reduce_runs
from postloom.llm.training import logistic, prior_log_odds

_STEPS = 600
_BATCH_ROWS = 48
_LEARNING_RATE = 0.3
_L2_REGULARIZATION = 1e-3
_INIT_SCALE = 0.01


@dataclass(frozen=True)
class SparseRows:
    """A CSR-like sparse matrix: flat feature indices and values, with a non-zero count per row."""

    features: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def side_by_side(cls, *groups: SparseRows) -> SparseRows:
        """Horizontally stack feature groups that describe the same rows."""
        order = np.argsort(
            np.concatenate([run_indices(group.lengths) for group in groups]),
            kind="stable",
        )
        features = np.concatenate([group.features for group in groups])
        values = np.concatenate([group.values for group in groups])
        return cls(
            features[order], values[order], sum(group.lengths for group in groups)
        )


@dataclass
class FactorisationMachine:
    """A linear model with pairwise interactions weighted by dot products of latent factors."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        build_batch: Callable[[np.ndarray], SparseRows],
        labels: np.ndarray,
        n_features: int,
        rank: int,
        seed: int = 0,
    ) -> FactorisationMachine:
        """Minimise logistic loss with AdaGrad. ``build_batch`` maps row indices to a mini-batch."""
        rng = np.random.default_rng(seed)
        factors = rng.normal(0, _INIT_SCALE if len(labels) else 0, (n_features, rank))
        parameters = np.column_stack([np.zeros(n_features), factors])
        model = cls(prior_log_odds(labels), parameters[:, 0], parameters[:, 1:])
        # Start the accumulator at 1 so that a word seen only once does not get a full-size update.
        grad_sq_sum = np.ones_like(parameters)
        for _ in range(_STEPS if len(labels) else 0):
            batch_idx = rng.integers(len(labels), size=_BATCH_ROWS)
            feature_idx, grads, bias_grad = model._gradient(
                build_batch(batch_idx), labels[batch_idx]
            )
            grads += _L2_REGULARIZATION * parameters[feature_idx]
            grad_sq_sum[feature_idx] += grads**2
            parameters[feature_idx] -= (
                _LEARNING_RATE * grads / np.sqrt(grad_sq_sum[feature_idx])
            )
            model.bias -= _LEARNING_RATE * bias_grad
        return model

    def margins(self, rows: SparseRows) -> np.ndarray:
        """Return the predicted log odds for each row, in time linear in its non-zero features.

        The pairwise interaction term is computed as ``(square of sum - sum of squares) / 2``.
        """
        return self._forward(rows)[0]

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.factors[rows.features] * rows.values[:, None]
        sums = reduce_runs(terms, rows.lengths)
        sum_squares = reduce_runs(np.einsum("ij,ij->i", terms, terms), rows.lengths)
        linear = reduce_runs(self.weights[rows.features] * rows.values, rows.lengths)
        return (
            self.bias + linear + 0.5 * ((sums**2).sum(axis=1) - sum_squares),
            sums,
            terms,
        )

    def _gradient(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        margins, sums, terms = self._forward(rows)
        errors = (logistic(margins) - labels) / len(labels)
        row_idx = run_indices(rows.lengths)
        grads = np.column_stack([np.ones(len(row_idx)), sums[row_idx] - terms])
        grads *= (errors[row_idx] * rows.values)[:, None]
        order = np.argsort(rows.features, kind="stable")
        starts = np.flatnonzero(run_start_mask(rows.features[order]))
        return (
            rows.features[order[starts]],
            np.add.reduceat(grads[order], starts),
            errors.sum(),
        )
