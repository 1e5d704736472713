"""Feature selection by model weights, F-score and greedy search.

All methods use moments computed in a single pass, so the cost of evaluating feature subsets is
independent of the number of essays. Features are ranked and ordered using only the training
split; the held-out split is used only to evaluate the resulting subsets.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np

from inkgrade.models.linear import LinearFit, lasso, least_squares, mcrmse
from inkgrade.models.moments import Moments, SplitMoments

MAX_SELECTED = 60
LASSO_THRESHOLD = 1e-5

# Errors within these tolerances are tied when choosing a step and a subset size, respectively.
STEP_TIE_TOLERANCE = 1e-12
SIZE_TIE_TOLERANCE = 1e-9

PENALTIES = {"least_squares": 0.0, "ridge": 1.0}
LINEAR_MODELS: dict[str, Callable[..., list[LinearFit]]] = {
    **{
        name: partial(least_squares, penalty=penalty)
        for name, penalty in PENALTIES.items()
    },
    "lasso": lasso,
}


def rank_descending(values: np.ndarray, names: Sequence[str]) -> np.ndarray:
    """Return 1-based descending ranks, ignoring floating-point noise and breaking ties by name."""
    order = sorted(
        range(len(names)), key=lambda i: (-float(f"{values[i]:.12g}"), names[i])
    )
    return np.argsort(order) + 1


def select_above_threshold(
    importance: np.ndarray, names: Sequence[str], threshold: float | None = None
) -> np.ndarray:
    """Return indices of the top ``MAX_SELECTED`` features reaching ``threshold`` (default: mean)."""
    threshold = importance.mean() if threshold is None else threshold
    return np.flatnonzero(
        (importance >= threshold) & (rank_descending(importance, names) <= MAX_SELECTED)
    )


def best_size(errors: dict[int, float], tolerance: float = SIZE_TIE_TOLERANCE) -> int:
    """Return the smallest subset size whose error is within ``tolerance`` of the minimum."""
    min_error = min(errors.values())
    return min(
        size for size, error in errors.items() if not error > min_error + tolerance
    )


@dataclass(frozen=True)
class SelectionStep:
    """One step of a greedy search: the feature added or removed, and the resulting subset."""

    changed: str | None
    columns: tuple[int, ...]
    cv_mcrmse: float
    mcrmse: float


class _FoldEvaluator:
    """Evaluates equal-sized feature subsets on a validation fold, training on the other folds."""

    def __init__(self, train: Moments, fold: Moments, penalty: float):
        self.fitting = train
        self.fold = fold
        self.penalty = penalty
        inputs = slice(train.width)
        self.gram = train.scatter[inputs, inputs] + np.diag(
            penalty + ~train.varies[inputs]
        )
        mean_shift = fold.mean - train.mean
        self.products = fold.scatter / fold.n + np.outer(mean_shift, mean_shift)
        scale = 1 / np.sqrt(self.gram.diagonal())
        self.unit_gram = self.gram * np.outer(scale, scale)
        self.always_regular = self._regular(self.unit_gram)

    @staticmethod
    def _regular(unit_gram: np.ndarray) -> np.ndarray:
        return np.linalg.eigvalsh(unit_gram)[..., 0] > 1e-9

    def mcrmse(self, subsets: np.ndarray) -> np.ndarray:
        """Return each subset's MCRMSE, solving full-rank systems in a batch and the rest singly."""
        is_full_rank = np.full(len(subsets), True)
        if not self.always_regular:
            is_full_rank = self._regular(
                self.unit_gram[subsets[:, :, None], subsets[:, None, :]]
            )
        errors = np.empty(len(subsets))
        errors[is_full_rank] = self._stacked(subsets[is_full_rank])
        for idx in np.flatnonzero(~is_full_rank):
            fits = least_squares(self.fitting, subsets[idx], self.penalty)
            errors[idx] = mcrmse(fits, self.fold)
        return errors

    def _stacked(self, subsets: np.ndarray) -> np.ndarray:
        targets = slice(self.fitting.width, None)
        gram_idx = subsets[:, :, None], subsets[:, None, :]
        weights = np.linalg.solve(
            self.gram[gram_idx], self.fitting.scatter[subsets, targets]
        )
        mse_delta = weights * (
            self.products[gram_idx] @ weights - 2 * self.products[subsets, targets]
        )
        mse = self.products.diagonal()[targets] + mse_delta.sum(axis=1)
        return np.sqrt(np.maximum(mse, 0)).mean(axis=1)


@dataclass(frozen=True)
class FeatureSelector:
    """Feature selection methods. Subsets are represented as indices into ``features``."""

    features: tuple[str, ...]
    moments: SplitMoments

    def names(self, columns: Sequence[int]) -> list[str]:
        return sorted(self.features[i] for i in columns)

    def held_out_error(self, model: str, columns: Sequence[int] | None = None) -> float:
        """Return the held-out MCRMSE of a model fitted on the training split with ``columns``."""
        return mcrmse(
            LINEAR_MODELS[model](self.moments.train, columns), self.moments.held_out
        )

    def by_weights(self, model: str) -> tuple[np.ndarray, np.ndarray]:
        """Return each feature's absolute weights summed over scores, and the selected indices."""
        importance = sum(
            np.abs(fit.weights) for fit in LINEAR_MODELS[model](self.moments.train)
        )
        threshold = LASSO_THRESHOLD if model == "lasso" else None
        return importance, select_above_threshold(importance, self.features, threshold)

    def _squared_correlations(self) -> np.ndarray:
        """Return a score-by-feature r-squared matrix; 0 for constants and floating-point noise."""
        train = self.moments.train
        sum_squares = train.scatter.diagonal()
        denom = np.outer(sum_squares[train.width :], sum_squares[: train.width])
        cross_products = train.scatter[train.width :, : train.width]
        r_squared = np.divide(
            cross_products**2, denom, out=np.zeros_like(denom), where=denom > 0
        )
        return np.where(r_squared > 1e-24, r_squared, 0)

    def f_scores(self) -> np.ndarray:
        """Return univariate F-scores, one row per score; infinite for a perfect correlation."""
        r_squared = self._squared_correlations()
        dof = self.moments.train.n - 2
        if dof < 1:
            return np.zeros_like(r_squared)
        f_values = np.full_like(r_squared, np.inf)
        unexplained = 1 - r_squared
        return np.divide(
            r_squared * dof, unexplained, out=f_values, where=unexplained > 1e-14
        )

    def k_best(self, sizes: Sequence[int]) -> dict[int, tuple[int, ...]]:
        """For each ``k``, return the union of every score's ``k`` most correlated features."""
        ranks = [
            rank_descending(row, self.features) for row in self._squared_correlations()
        ]
        best_rank = np.min(ranks, axis=0)
        return {k: tuple(np.flatnonzero(best_rank <= k).tolist()) for k in sizes}

    def greedy_path(self, model: str, forward: bool) -> list[SelectionStep]:
        """Run forward selection or backward elimination by cross-validated error, over all sizes."""
        evaluators = [
            _FoldEvaluator(self.moments.without(fold), moments, PENALTIES[model])
            for fold, moments in self.moments.folds.items()
        ]

        def select_best_step(candidates: dict[str | None, set[int]]) -> SelectionStep:
            subsets = np.array([sorted(columns) for columns in candidates.values()])
            cv_errors = np.mean(
                [evaluator.mcrmse(subsets) for evaluator in evaluators], axis=0
            )
            best = np.argmax(cv_errors <= cv_errors.min() + STEP_TIE_TOLERANCE)
            columns = tuple(subsets[best].tolist())
            held_out_error = self.held_out_error(model, columns)
            return SelectionStep(
                list(candidates)[best], columns, float(cv_errors[best]), held_out_error
            )

        sorted_indices = sorted(
            range(len(self.features)), key=self.features.__getitem__
        )
        path = [] if forward else [select_best_step({None: set(sorted_indices)})]
        while len(path) < len(sorted_indices):
            selected = set(path[-1].columns) if path else set()
            eligible = (i for i in sorted_indices if (i in selected) != forward)
            path.append(
                select_best_step({self.features[i]: selected ^ {i} for i in eligible})
            )
        return path
