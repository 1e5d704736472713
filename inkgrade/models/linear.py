"""Least squares, ridge, lasso and elastic net, solved exactly from moments.

The moments are computed in one pass over the essays. Any number of penalties, feature subsets
and folds can then be fitted and evaluated without rescanning the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from inkgrade.models.moments import Moments

# Eigenvalues below this fraction of the largest are treated as zero (exact collinearity).
RANK_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model for one target column, with its minimised objective value."""

    target: int
    intercept: float
    weights: np.ndarray
    objective: float | None = None

    @classmethod
    def through_means(
        cls, moments: Moments, target: int, weights: np.ndarray
    ) -> LinearFit:
        """Build a model from ``weights``, choosing the intercept so that residuals sum to 0."""
        intercept = (
            moments.mean[moments.width + target]
            - moments.mean[: moments.width] @ weights
        )
        return cls(target, float(intercept), weights)

    def rmse(self, moments: Moments) -> float:
        """Return the RMSE on the rows summarised by ``moments``, or NaN if there are none."""
        if not moments.n:
            return float("nan")
        residual_coefs = np.concatenate(
            [-self.weights, np.eye(moments.n_targets)[self.target]]
        )
        variance = max(residual_coefs @ moments.scatter @ residual_coefs, 0) / moments.n
        return float(
            np.sqrt(variance + (residual_coefs @ moments.mean - self.intercept) ** 2)
        )


def mcrmse(fits: Sequence[LinearFit], moments: Moments) -> float:
    """Return the mean column-wise RMSE (MCRMSE) of the models."""
    return float(np.mean([fit.rmse(moments) for fit in fits]))


def non_constant_inputs(
    moments: Moments, columns: Sequence[int] | None = None
) -> np.ndarray:
    """Return the indices in ``columns`` (default: all features) that have non-zero variance."""
    columns = (
        np.arange(moments.width)
        if columns is None
        else np.array(sorted(columns), dtype=int)
    )
    return columns[moments.varies[columns]]


def solve_min_norm(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Return the minimum-norm solution of a positive semi-definite system.

    Rank is determined after scaling to a unit diagonal, so small-scale columns are not dropped.
    """
    scale = 1 / np.sqrt(matrix.diagonal())
    eigvals, eigvecs = np.linalg.eigh(matrix * np.outer(scale, scale))
    nonzero = eigvals > RANK_TOLERANCE * eigvals.max(initial=0)
    eigvecs = eigvecs * scale[:, None]
    solution = eigvecs[:, nonzero] @ (
        eigvecs[:, nonzero].T @ rhs / eigvals[nonzero, None]
    )
    null_basis, _ = np.linalg.qr(eigvecs[:, ~nonzero])
    return solution - null_basis @ (null_basis.T @ solution)


def least_squares(
    moments: Moments, columns: Sequence[int] | None = None, penalty: float = 0.0
) -> list[LinearFit]:
    """Per target, minimise ``sum(r^2) + penalty * sum(w^2)``. Unselected features get weight 0."""
    selected = non_constant_inputs(moments, columns)
    weights = np.zeros((moments.width, moments.n_targets))
    gram = moments.scatter[np.ix_(selected, selected)] + penalty * np.eye(len(selected))
    weights[selected] = solve_min_norm(gram, moments.scatter[selected, moments.width :])
    return [LinearFit.through_means(moments, t, w) for t, w in enumerate(weights.T)]


def _feature_sign_search(
    quadratic: np.ndarray, linear: np.ndarray, l1: float
) -> np.ndarray:
    """Minimise ``w'Qw / 2 - b'w + l1 * sum|w|`` by feature-sign search (Lee et al., 2007).

    With the signs fixed, the problem is a linear system. A weight that would change sign leaves
    the active set, and the zero weight that most violates the optimality conditions joins it.
    Unlike coordinate descent, this does not slow down on strongly correlated features.
    """
    quadratic = quadratic + np.diag(quadratic.diagonal() * RANK_TOLERANCE)
    weights = np.linalg.solve(quadratic, linear)
    signs = np.sign(weights)
    for _ in range(50 * len(weights) + 1):
        active = np.flatnonzero(signs)
        candidate = np.zeros_like(weights)
        rhs = linear[active] - l1 * signs[active]
        candidate[active] = np.linalg.solve(quadratic[np.ix_(active, active)], rhs)
        sign_flips = np.flatnonzero(candidate * signs < 0)
        if len(sign_flips):
            step_sizes = weights[sign_flips] / (
                weights[sign_flips] - candidate[sign_flips]
            )
            weights = weights + step_sizes.min() * (candidate - weights)
            weights[sign_flips[step_sizes.argmin()]] = signs[
                sign_flips[step_sizes.argmin()]
            ] = 0
            continue
        weights = candidate
        neg_gradient = linear - quadratic @ weights
        tolerance = 1e-10 * (np.abs(linear) + np.abs(quadratic) @ np.abs(weights))
        violation = np.where(signs == 0, np.abs(neg_gradient) - l1 - tolerance, 0)
        if violation.max(initial=0) <= 0:
            return weights
        signs[violation.argmax()] = np.sign(neg_gradient[violation.argmax()])
    raise ArithmeticError("the search for the signs of the weights did not settle")


def fit_elastic_net(
    moments: Moments,
    target: int,
    alpha: float,
    l1_ratio: float,
    columns: Sequence[int] | None = None,
) -> LinearFit:
    """Minimise ``mean(r^2)/2 + alpha * (l1_ratio * sum|w| + (1 - l1_ratio) * sum(w^2)/2)``."""
    l1, l2 = alpha * l1_ratio, alpha * (1 - l1_ratio)
    selected = non_constant_inputs(moments, columns)
    covariance = moments.scatter[selected] / moments.n
    weights = np.zeros(moments.width)
    quadratic = covariance[:, selected] + l2 * np.eye(len(selected))
    weights[selected] = _feature_sign_search(
        quadratic, covariance[:, moments.width + target], l1
    )
    fit = LinearFit.through_means(moments, target, weights)
    objective = (
        fit.rmse(moments) ** 2 / 2
        + l1 * np.abs(weights).sum()
        + l2 * weights @ weights / 2
    )
    return LinearFit(target, fit.intercept, weights, float(objective))


def lasso(
    moments: Moments, columns: Sequence[int] | None = None, alpha: float = 1.0
) -> list[LinearFit]:
    """Per target, minimise ``mean(r^2)/2 + alpha * sum|w|``."""
    return [
        fit_elastic_net(moments, t, alpha, 1.0, columns)
        for t in range(moments.n_targets)
    ]
