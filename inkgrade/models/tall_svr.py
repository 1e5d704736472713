"""Gradient-only solver for fitting many SVR models when rows far outnumber weights.

The Hessian of the loss comes from the essays near its hinge points. In a large dataset these are
representative of the rest, so every model's Hessian is close to a multiple of the input scatter
matrix, which the moments already hold. L-BFGS uses that as its initial approximation and refines
it. A pass then costs two dot products per essay and model, versus an outer product for Newton.
"""

from __future__ import annotations

import math
from collections.abc import Generator, Sequence
from typing import TYPE_CHECKING, NamedTuple

import numpy as np

from inkgrade.models.dataset import Block, Dataset
from inkgrade.models.lbfgs import LbfgsHistory
from inkgrade.models.linear import LinearFit, least_squares
from inkgrade.operators.reduce import Summaries

if TYPE_CHECKING:
    from inkgrade.models.svr import SvrGroup

MIN_ROWS_PER_WEIGHT = 300
# With fewer models, reading the rows dominates each pass, and Newton's method takes fewer passes.
MIN_MODELS = 16
MAX_PASSES = 60

_INITIAL_SMOOTHING = 0.1
_MODELS_PER_BATCH = 32

# Yields an evaluation request ``[target, epsilon, smoothing, *point]`` and receives its ``_loss_sums``.
SolverSteps = Generator[np.ndarray, np.ndarray, LinearFit]


class _ObjectiveEvaluation(NamedTuple):
    """The objective and its derivatives at one point.

    ``rounded`` is the smoothed objective, ``stiffness`` is the diagonal Hessian approximation and
    ``gap`` is the duality gap due to smoothing.
    """

    rounded: float
    gradient: np.ndarray
    stiffness: np.ndarray
    objective: float
    gap: float


def is_tall(group: SvrGroup) -> bool:
    """Return whether a group has enough rows and models for this solver to outperform Newton's."""
    n, width = group.moments.n, group.moments.width
    return n >= MIN_ROWS_PER_WEIGHT * (width + 1) and len(group.models) >= MIN_MODELS


def _loss_sums(x: np.ndarray, y: np.ndarray, requests: np.ndarray) -> np.ndarray:
    """Sum each model's smoothed loss, exact loss, duality gap, curvature and gradient over a block."""
    epsilon = requests[:, 1]
    smoothing = requests[:, 2]
    ramp_start = np.maximum(epsilon - smoothing / 2, 0)
    residual = y[requests[:, 0].astype(int)]
    residual -= requests[:, 3:] @ x
    excess = np.abs(residual)
    excess -= ramp_start[:, None]
    dual = excess * (1 / smoothing[:, None])
    dual.clip(0, 1, out=dual)
    dual_sum = dual.sum(axis=1)
    dual_sq = np.vecdot(dual, dual)
    linear_term = np.vecdot(dual, excess)
    excess -= (epsilon - ramp_start)[:, None]
    loss = np.maximum(excess, 0, out=excess).sum(axis=1)
    gap = loss - linear_term + (epsilon - ramp_start) * dual_sum
    curvature = 6 * (dual_sum - dual_sq) / smoothing
    gradient = np.copysign(dual, residual, out=dual) @ x.T
    return np.column_stack(
        [linear_term - smoothing * dual_sq / 2, loss, gap, curvature, gradient]
    )


def _create_solvers(group: SvrGroup) -> list[SolverSteps]:
    """Create an L-BFGS solver per model, warm-started from ridge regression in the inputs' PCA basis."""
    moments = group.moments
    width = group.moments.width
    eigenvalues, eigenvectors = np.linalg.eigh(moments.input_scatter / moments.n)
    variances = np.append(1, eigenvalues.clip(0))
    penalty_mask = np.arange(width + 1) > 0
    axes = np.eye(width + 1)
    axes[1:, 1:] = eigenvectors * moments.varies[:width, None]
    ridge_fits = {
        c: least_squares(moments, penalty=1 / c)
        for c in {c for _, c, _ in group.models}
    }

    def solve(target: int, c: float, epsilon: float) -> SolverSteps:
        target_std = moments.deviation[width + target] or 1
        point = trial = (
            np.append(moments.mean[width + target], ridge_fits[c][target].weights)
            @ axes
        )
        smoothing, history, current, step_size = (
            _INITIAL_SMOOTHING * target_std,
            LbfgsHistory(),
            None,
            1,
        )
        while True:
            sums = c * (
                yield np.concatenate([[target, epsilon, smoothing], axes @ trial])
            )
            smoothed, objective = trial[1:] @ trial[1:] / 2 + sums[:2]
            hessian_diag = (
                penalty_mask
                + max(sums[3], 0.1 * c * moments.n / target_std) * variances
            )
            gradient = trial * penalty_mask - sums[4:] @ axes
            trial_eval = _ObjectiveEvaluation(
                smoothed, gradient, hessian_diag, objective, sums[2]
            )
            if current is not None:
                history.learn(trial - point, trial_eval.gradient - current.gradient)
            if current is None or trial_eval.rounded <= current.rounded:
                point, current, step_size = trial, trial_eval, 1
            else:
                step_size /= 2

            direction = history.descent(
                current.gradient, lambda grad: grad / current.stiffness
            )
            decrement = max(
                -current.gradient @ direction,
                current.gradient**2 @ (1 / current.stiffness),
            )
            abs_tolerance = group.tolerance * current.objective
            if (
                current.gap + decrement <= abs_tolerance
                or current.objective <= 1e-12 * c
            ):
                weights = (axes @ point)[1:]
                intercept = point[0] - moments.mean[:width] @ weights
                return LinearFit(
                    target, float(intercept), weights, float(current.objective)
                )
            if current.gap > 0.7 * abs_tolerance and decrement < max(
                0.1 * current.gap, abs_tolerance
            ):
                smoothing *= max(math.sqrt(0.5 * abs_tolerance / current.gap), 0.2)
                trial, current = point + step_size * direction, None
            else:
                trial = point + step_size * direction

    return [solve(*model) for model in group.models]


def _gradient_pass(
    data: Dataset, groups: Sequence[SvrGroup], requests: dict[int, np.ndarray]
) -> dict:
    inputs = [(g.basis, g.left_out, g.moments.mean[: g.moments.width]) for g in groups]

    def summarise(block: Block) -> Summaries:
        distinct_bases = {
            id(inputs[group_idx][0]): inputs[group_idx][0] for group_idx in requests
        }
        features = {key: basis(block.x) for key, basis in distinct_bases.items()}
        for group_idx, models in requests.items():
            basis, validation_fold, centre = inputs[group_idx]
            train_mask = block.training_rows(validation_fold)
            x = np.column_stack(
                [np.ones(train_mask.sum()), features[id(basis)][train_mask] - centre]
            ).T
            y = np.ascontiguousarray(block.y[train_mask].T)
            batches = np.split(
                models, range(_MODELS_PER_BATCH, len(models), _MODELS_PER_BATCH)
            )
            yield group_idx, np.vstack([_loss_sums(x, y, batch) for batch in batches])

    return data.reduce(summarise, sum(models.size for models in requests.values()))


def fit_tall(data: Dataset, groups: Sequence[SvrGroup]) -> list[list[LinearFit | None]]:
    """Fit the groups that satisfy ``is_tall``, returning None for skipped or unconverged models."""
    fits: list[list] = [[None] * len(group.models) for group in groups]
    active = {
        group_idx: {
            i: (solver, next(solver)) for i, solver in enumerate(_create_solvers(group))
        }
        for group_idx, group in enumerate(groups)
        if is_tall(group)
    }
    for _ in range(MAX_PASSES):
        requests = {
            i: np.array([req for _, req in solvers.values()])
            for i, solvers in active.items()
            if solvers
        }
        if not requests:
            break
        for group_idx, sums in _gradient_pass(data, groups, requests).items():
            for (model_idx, (solver, _)), row in zip(
                list(active[group_idx].items()), sums, strict=True
            ):
                try:
                    active[group_idx][model_idx] = solver, solver.send(row)
                except StopIteration as stop:
                    fits[group_idx][model_idx] = stop.value
                    del active[group_idx][model_idx]
    return fits
