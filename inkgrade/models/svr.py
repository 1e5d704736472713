"""Support-vector regression, which MLlib lacks, fitted in a few passes over the data.

The objective is ``sum(w^2)/2 + C * sum(max(0, |r| - epsilon))`` with an unpenalised intercept. The
two hinge points of the loss are smoothed, with the smoothing reduced as the fit proceeds, and the
result is minimised by a primal-dual Newton method (Chan, Golub and Mulet, 1999). One pass computes
the gradient and Hessian of every model being fitted, so a parameter grid takes no more passes than
its slowest model. The duality gap determines convergence. The Hessian grows quadratically with the
number of inputs, so models with more than a few hundred use ``wide_svr``. Grids on very large
datasets try ``tall_svr`` first.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np

from inkgrade.models.dataset import Basis, Block, Dataset, unchanged
from inkgrade.models.linear import LinearFit, least_squares
from inkgrade.models.moments import Fold, Moments
from inkgrade.models.specs import UNTUNED_SVR, Svr
from inkgrade.models.tall_svr import fit_tall

log = logging.getLogger(__name__)

# Convergence tolerances, relative to the optimal objective and independent of the row count.
# Landmark models are approximate, so fitting them as tightly as linear models would gain nothing.
LINEAR_TOLERANCE = 3e-6
FINAL_TOLERANCE = 2e-5
SEARCH_TOLERANCE = 1e-3
MAX_PASSES = 200
# A dual variable's initial value soon stops mattering, so older iterates need not be replayed.
MAX_REPLAYED_ITERATES = 6

_DOUBLES_PER_SUMMARY = 1 << 17
_ROWS_PER_WEIGHT_AND_TASK = 8

# In one step, a dual variable may move at most this fraction of its distance to the bound -1 or 1.
_FRACTION_TO_BOUNDARY = 0.8
# Dual variables are scaled by this factor initially and after a step that worsens the objective.
# This increases the curvature, which shortens the next step.
_DAMPING_FACTOR = 0.9


@dataclass(frozen=True)
class SvrGroup:
    """Models that share training rows and a basis, each given as ``(target, C, epsilon)``."""

    moments: Moments
    models: Sequence[tuple[int, float, float]]
    basis: Basis = unchanged
    left_out: Fold | None = None
    tolerance: float = FINAL_TOLERANCE


@dataclass(frozen=True)
class _Iterate:
    """Per-model solver state for one pass. ``point`` is the intercept followed by the weights."""

    point: np.ndarray
    smoothing: np.ndarray
    trust: np.ndarray

    def of_models(self, kept: np.ndarray | slice) -> _Iterate:
        return _Iterate(self.point[kept], self.smoothing[kept], self.trust[kept])


@dataclass(frozen=True)
class _GroupOptimiser:
    """Optimiser state for a group's unconverged models, with inputs centred on ``centre``.

    Tasks recompute each essay's dual variables by replaying the last few iterates in ``visits``.
    No state is kept on executors, which may be lost, and the cost per pass stays bounded.
    """

    basis: Basis
    left_out: Fold | None
    centre: np.ndarray
    places: np.ndarray
    targets: np.ndarray
    c: np.ndarray
    epsilon: np.ndarray
    lowest: np.ndarray
    visits: tuple[_Iterate, ...]

    @classmethod
    def start(cls, group: SvrGroup) -> _GroupOptimiser:
        """Warm-start from ridge regression. More rows per weight require less smoothing."""
        moments = group.moments
        width = group.moments.width
        targets, c, epsilon = map(np.array, zip(*group.models, strict=True))
        ridge_fits = {
            c_value: least_squares(moments, penalty=1 / c_value) for c_value in set(c)
        }
        weights = [
            ridge_fits[c_value][target].weights for target, c_value, _ in group.models
        ]
        point = np.column_stack([moments.mean[width + targets], weights])

        y_min = moments.low[width + targets]
        y_max = moments.high[width + targets]
        fits_in_tube = y_max - y_min <= 2 * epsilon
        point[fits_in_tube] = 0
        point[fits_in_tube, 0] = (y_min + y_max)[fits_in_tube] / 2

        rel_smoothing = np.clip(
            2 * (width + 1) / moments.n, np.sqrt(group.tolerance), 0.3
        )
        smoothing = rel_smoothing * np.where(
            fits_in_tube, 1, moments.deviation[width + targets]
        )
        initial = _Iterate(point, smoothing, np.full(len(c), _DAMPING_FACTOR))
        per_model = np.arange(len(c)), targets, c, epsilon, np.full(len(c), np.inf)
        return cls(
            group.basis, group.left_out, moments.mean[:width], *per_model, (initial,)
        )

    def of_models(self, kept: np.ndarray | slice) -> _GroupOptimiser:
        model_fields = ("places", "targets", "c", "epsilon", "lowest")
        iterates = tuple(iterate.of_models(kept) for iterate in self.visits)
        return replace(
            self, **{f: getattr(self, f)[kept] for f in model_fields}, visits=iterates
        )

    @property
    def n_doubles(self) -> int:
        return len(self.c) * (len(self.centre) + 3) ** 2 // 2

    def in_parts(self) -> list[_GroupOptimiser]:
        """Split the models into chunks whose summary is small enough to shuffle as one row."""
        chunk_size = 1 + len(self.c) * _DOUBLES_PER_SUMMARY // self.n_doubles
        return [
            self.of_models(slice(i, i + chunk_size))
            for i in range(0, len(self.c), chunk_size)
        ]

    def summarise(self, block: Block) -> np.ndarray:
        """Compute each model's loss, duality gap, gradient and upper Hessian triangle on a block.

        Models are processed in small chunks to keep temporary arrays in the CPU cache.
        """
        train_mask = block.training_rows(self.left_out)
        x = np.column_stack(
            [np.ones(train_mask.sum()), self.basis(block.x[train_mask]) - self.centre]
        )
        x, y = np.ascontiguousarray(x.T), block.y[train_mask].T
        chunks = (
            self.of_models(slice(start, start + 8))
            for start in range(0, len(self.c), 8)
        )
        return np.vstack([chunk._sums(x, y) for chunk in chunks])

    def _sums(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        y = y[self.targets]
        epsilon = self.epsilon[:, None]
        prev_state = None
        for iterate in self.visits:
            residual = y - iterate.point @ x
            hinge_offsets = np.stack([residual - epsilon, residual + epsilon])
            inv_norm = 1 / np.sqrt(hinge_offsets**2 + iterate.smoothing[:, None] ** 2)
            slope = dual = hinge_offsets * inv_norm
            if prev_state is not None:
                prev_residual, prev_slope, prev_curvature, dual = prev_state
                newton_dual = prev_slope + prev_curvature * (residual - prev_residual)
                midpoint = (1 - _FRACTION_TO_BOUNDARY) * dual
                dual = midpoint + np.clip(
                    newton_dual - midpoint,
                    -_FRACTION_TO_BOUNDARY,
                    _FRACTION_TO_BOUNDARY,
                )
            dual = dual * iterate.trust[:, None]
            curvature = (1 - dual * slope) * inv_norm
            prev_state = residual, slope, curvature, dual

        slope = slope.mean(axis=0)
        loss = np.maximum(np.abs(residual) - epsilon, 0).sum(axis=1)
        gap = loss - (slope * residual - epsilon * np.abs(slope)).sum(axis=1)
        triu_mask = np.triu(np.ones((len(x), len(x)), dtype=bool))
        weighted_x = (
            x * sqrt_weight for sqrt_weight in np.sqrt(np.abs(curvature.mean(axis=0)))
        )
        return np.column_stack(
            [loss, gap, slope @ x.T, [(z @ z.T)[triu_mask] for z in weighted_x]]
        )

    def newton(self, sums: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each model's objective, smoothing gap, squared Newton decrement and step."""
        point = self.visits[-1].point
        n_params = len(self.centre) + 1
        sums = sums * self.c[:, None]
        penalty_mask = (np.arange(n_params) > 0).astype(float)
        gradient = point * penalty_mask - sums[:, 2 : 2 + n_params]

        row_idx, col_idx = np.triu_indices(n_params)
        hessian = np.empty((len(point), n_params, n_params))
        hessian[:, row_idx, col_idx] = hessian[:, col_idx, row_idx] = sums[
            :, 2 + n_params :
        ]
        hessian = hessian * (1 + 1e-12 * np.eye(n_params)) + np.diag(
            penalty_mask + 1e-300
        )
        step = -np.linalg.solve(hessian, gradient[..., None])[..., 0]
        objective = (point**2 @ penalty_mask) / 2 + sums[:, 0]
        return objective, sums[:, 1], -(gradient * step).sum(axis=1), step

    def advance(
        self, outcome: tuple[np.ndarray, ...], tolerance: float
    ) -> _GroupOptimiser:
        """Apply the step, reduce smoothing where it limits accuracy, and drop converged models."""
        objective, gap, decrement, step = outcome
        current = self.visits[-1]
        abs_tolerance = tolerance * objective
        smoothing_decay = np.clip(
            np.sqrt(0.3 * abs_tolerance / np.maximum(gap, 1e-200)), 0.2, 1
        )
        next_iterate = _Iterate(
            point=current.point + step,
            smoothing=current.smoothing
            * np.where(decrement < 5 * gap, smoothing_decay, 1),
            trust=np.where(objective > self.lowest + gap, _DAMPING_FACTOR, 1),
        )
        best_objective = np.minimum(self.lowest, objective)
        oldest, *newer = (*self.visits, next_iterate)[-MAX_REPLAYED_ITERATES:]
        oldest = replace(oldest, trust=np.full(len(self.c), _DAMPING_FACTOR))
        updated = replace(self, lowest=best_objective, visits=(oldest, *newer))
        return updated.of_models(
            (gap + decrement > abs_tolerance) & (objective > 1e-12 * self.c)
        )

    def fit(self, model_idx: int, objective: float) -> LinearFit:
        point = self.visits[-1].point[model_idx]
        intercept = float(point[0] - self.centre @ point[1:])
        return LinearFit(
            int(self.targets[model_idx]), intercept, point[1:], float(objective)
        )


def _newton_pass(
    data: Dataset, descents: dict[tuple, _GroupOptimiser], n_rows: int
) -> dict:
    n_weights = 1 + max(len(optimiser.centre) for optimiser in descents.values())
    return data.reduce(
        lambda block: (
            (key, optimiser.summarise(block)) for key, optimiser in descents.items()
        ),
        sum(optimiser.n_doubles for optimiser in descents.values()),
        finish=lambda key, sums: descents[key].newton(sums),
        max_tasks=1 + n_rows // (_ROWS_PER_WEIGHT_AND_TASK * n_weights),
    )


def fit_svr(data: Dataset, groups: Sequence[SvrGroup]) -> list[list[LinearFit]]:
    """Fit all groups' models together, raising ``ArithmeticError`` if any fails to converge.

    Callers should cache ``data.rows``, which is read on every pass.
    """
    best_fits = fit_tall(data, groups)
    pending = [np.flatnonzero([fit is None for fit in fits]) for fits in best_fits]
    optimisers = {
        (group_idx, chunk_idx): chunk
        for group_idx, group in enumerate(groups)
        if len(pending[group_idx])
        for chunk_idx, chunk in enumerate(
            _GroupOptimiser.start(group).of_models(pending[group_idx]).in_parts()
        )
    }
    for pass_num in range(1, MAX_PASSES + 1):
        if not optimisers:
            break
        log.debug(
            "pass %d fits %d models",
            pass_num,
            sum(len(opt.c) for opt in optimisers.values()),
        )
        for key, outcome in _newton_pass(data, optimisers, groups[0].moments.n).items():
            optimiser, objective, group_idx = optimisers.pop(key), outcome[0], key[0]
            for i in np.flatnonzero(objective < optimiser.lowest):
                best_fits[group_idx][optimiser.places[i]] = optimiser.fit(
                    i, objective[i]
                )
            optimiser = optimiser.advance(outcome, groups[group_idx].tolerance)
            if len(optimiser.places):
                optimisers[key] = optimiser
    if optimisers:
        n_unconverged = sum(len(optimiser.c) for optimiser in optimisers.values())
        raise ArithmeticError(
            f"{n_unconverged} models missed the tolerance in {MAX_PASSES} passes"
        )
    return best_fits


def fit_on_subsets(
    data: Dataset,
    train: Moments,
    subsets: Sequence[tuple[int, ...]],
    spec: Svr = UNTUNED_SVR,
) -> dict[tuple[int, ...], list[LinearFit]]:
    """Fit a linear model per target on each input subset; excluded inputs get zero weight."""
    models = [(target, spec.c, spec.epsilon) for target in range(train.n_targets)]
    groups = [
        SvrGroup(
            train.of_inputs(subset), models, partial(np.take, indices=subset, axis=1)
        )
        for subset in subsets
    ]
    identity = np.eye(train.width)
    return {
        subset: [
            replace(fit, weights=fit.weights @ identity[list(subset)]) for fit in fits
        ]
        for subset, fits in zip(subsets, fit_svr(data, groups), strict=True)
    }
