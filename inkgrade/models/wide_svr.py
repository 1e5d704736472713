"""Support-vector regression on thousands of features, using passes that return only gradients.

Task results and per-model state are both linear in the number of features. L-BFGS needs a smooth
objective, so the kinks of the loss are smoothed. Driving the smoothing to zero would stall it, so
the method of multipliers (Hestenes, 1969) does most of that work: each stage smooths the loss around
the previous stage's final dual variables. Tasks recompute those from the stages' final iterates, so
executors hold no state that could be lost. A model has converged when the duality gap proves its
objective to be within the tolerance of the optimum.

As the number of essays grows, the penalty does less to condition correlated features, and L-BFGS
needs more passes. With many essays per weight, steps are therefore preconditioned along the leading
principal axes. The loss is also nearly smooth at that size, so no multipliers are needed. With still
more essays, a full PCA costs less than the passes it saves.
"""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Callable, Generator, Hashable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import islice
from typing import NamedTuple

import numpy as np

from inkgrade.models.axes import (
    N_AXES,
    PrincipalAxes,
    LowRankCorrelation,
    Matrices,
    compute_leading_axes,
)
from inkgrade.models.dataset import (
    Basis,
    Block,
    Dataset,
    NoTrainingEssaysError,
    unchanged,
)
from inkgrade.models.kept_sketches import SketchRecordCodec
from inkgrade.models.lbfgs import LbfgsHistory
from inkgrade.models.linear import LinearFit
from inkgrade.models.moments import Fold
from inkgrade.models.tensor_sketch import TensorSketch
from inkgrade.operators.reduce import Summaries
from inkgrade.session import persisted

log = logging.getLogger(__name__)

# Maximum relative gap between a fit's objective and the optimum.
TOLERANCE = 9e-4
# A sketch is only accurate to a few percent, so this is enough to rank sketched models in a search.
SKETCH_SEARCH_TOLERANCE = 2e-2
MAX_PASSES = 2000
# Later stages reuse the dual variables of this stage and only reduce the smoothing.
MAX_REPLAYED_STAGES = 4
# Models share passes up to this many weights in total; the rest are queued until a slot is free.
WEIGHTS_AT_ONCE = 1_500_000
# Minimum essays, overall and per weight, for the leading axes to save more passes than they cost.
AXES_FROM_ROWS = 20_000
AXES_FROM_ROWS_PER_WEIGHT = 4
# Minimum essays per weight for a full PCA. It runs on a sample of about that size, since it is only
# a preconditioner: every gradient and the convergence check still use all the essays.
FULL_PCA_MIN_ROWS_PER_WEIGHT = 25
FULL_PCA_MAX_WIDTH = 6000

_FIRST_ROUNDING, _LESS_ROUNDING = 0.3, 0.6
_LEAST_ROWS_PER_TASK = 200
# The covariance matrix is aggregated in this many chunks to keep shuffled rows small.
_N_STRIPS = 32


@dataclass(frozen=True)
class WideBasis:
    """A feature map that applies ``prepare`` and then, for a polynomial kernel, ``sketch``.

    ``in_bulk`` selects the faster sketch implementation, whose rounding may depend on batching.
    """

    prepare: Basis = unchanged
    sketch: TensorSketch | None = None
    in_bulk: bool = False

    def expand(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the features and each row's diagonal correction.

        The correction is the squared norm of an implicit extra feature unique to that row.
        """
        x = self.prepare(x)
        if self.sketch is None:
            return x, np.zeros(len(x))
        # Single precision is far more accurate than the sketch itself, and halves the work.
        features = (
            self.sketch.in_bulk(x)
            if self.in_bulk
            else self.sketch(x.astype(np.float32))
        )
        return features, self.sketch.remainder(x)


@dataclass(frozen=True)
class _CachedBasis(WideBasis):
    """Decodes cached records with ``kept``: the sketch at index ``place``, or the inputs if None."""

    kept: SketchRecordCodec | None = None
    place: int | None = None

    def expand(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.kept.expand(x, self.place)


class SvrProblem(NamedTuple):
    """One model to fit: its ``basis`` key, validation fold, target and hyperparameters."""

    basis: Hashable
    left_out: Fold | None
    target: int
    c: float
    epsilon: float
    tolerance: float = TOLERANCE


class _SmoothingStage(NamedTuple):
    """Model coefficients and the smoothing width (``rounding``) applied to the loss."""

    intercept: float
    weights: np.ndarray
    rounding: float


class _ObjectiveEvaluation(NamedTuple):
    """The result of one pass at one point. ``dual - unsettled`` is a lower bound on the optimum."""

    rounded: float
    gradient: np.ndarray
    bend: float
    objective: float
    dual: float
    unsettled: float


class _QuadraticLowerBound(NamedTuple):
    """A lower bound on the objective: ``height`` plus half the squared distance of the weights from
    ``bottom``, plus a linear term of at most ``abs(tilt)`` over the range of the intercept.

    Every evaluation yields one, and any convex combination is also a lower bound. Averaging cancels
    their gradients (Drusvyatskiy et al., 2018), which on large datasets certifies convergence well
    before any single bound does.
    """

    height: float
    tilt: float
    bottom: np.ndarray

    @property
    def floor(self) -> float:
        return self.height - abs(self.tilt)

    def mixed_with(self, other: _QuadraticLowerBound) -> _QuadraticLowerBound:
        """Return the convex combination of the two bounds that has the highest minimum."""
        d_height, d_tilt, d_bottom = (b - a for a, b in zip(self, other, strict=True))
        half_sq_dist = d_bottom @ d_bottom / 2

        def interpolate(alpha: float) -> _QuadraticLowerBound:
            height = self.height + alpha * (d_height + (1 - alpha) * half_sq_dist)
            return _QuadraticLowerBound(
                height, self.tilt + alpha * d_tilt, self.bottom + alpha * d_bottom
            )

        maximisers = (
            (d_height + sign * d_tilt + half_sq_dist) / (2 * half_sq_dist or 1)
            for sign in (-1, 1)
        )
        alphas = np.clip([0, 1, -self.tilt / (d_tilt or 1), *maximisers], 0, 1)
        return max(map(interpolate, alphas), key=lambda bound: bound.floor)


@dataclass(frozen=True)
class _ColumnStats:
    """Means and variances over the ``n`` training rows: features first, then targets."""

    n: int
    mean: np.ndarray
    variance: np.ndarray
    width: int
    axes: LowRankCorrelation | PrincipalAxes | None = None

    @property
    def are_turned(self) -> bool:
        """Whether the optimiser's weights are rotated from feature space onto the ``axes``."""
        return isinstance(self.axes, PrincipalAxes)

    @cached_property
    def centre(self) -> np.ndarray:
        """The feature means in the optimiser's coordinates."""
        centre = self.mean[: self.width]
        return self.axes.onto(centre) if self.are_turned else centre


def _merge_column_stats(left: tuple, right: tuple) -> tuple:
    (n, mean, m2), (other_n, other_mean, other_m2) = left, right
    delta = other_mean - mean
    fraction = other_n / (n + other_n)
    return n + other_n, mean + delta * fraction, m2 + other_m2 + delta**2 * n * fraction


def _residuals(
    x: np.ndarray, y: np.ndarray, models: Sequence[_SmoothingStage | LinearFit]
) -> np.ndarray:
    weights = np.array([model.weights for model in models], x.dtype)
    return y - np.array([[model.intercept] for model in models]) - weights @ x.T


def _loss_sums(
    x: np.ndarray,
    own: np.ndarray,
    y: np.ndarray,
    asked: dict[SvrProblem, tuple[_SmoothingStage, ...]],
) -> np.ndarray:
    """Sum each model's smoothed, exact and dual loss, curvature and gradient over a block.

    ``own`` is the diagonal correction: the squared norm of an implicit feature unique to each row.
    That feature's weight is solved for here, which smooths the row's loss slightly more.
    """
    targets, c, epsilon = zip(*((p.target, p.c, p.epsilon) for p in asked), strict=True)
    y = y.T[list(targets)]
    epsilon = np.array(epsilon)[:, None]
    scaled_diag = np.outer(c, own)
    residual, dual, prev_dual, smoothing = *np.zeros((3, *y.shape)), np.zeros(
        (len(y), 1)
    )
    for stage_idx in range(max(map(len, asked.values()))):
        stages = {
            i: history[stage_idx]
            for i, history in enumerate(asked.values())
            if stage_idx < len(history)
        }
        active, stages = list(stages), list(stages.values())
        residual[active], prev_dual[active] = (
            _residuals(x, y[active], stages),
            dual[active],
        )
        smoothing[active] = [[stage.rounding] for stage in stages]
        shifted = residual[active] + smoothing[active] * prev_dual[active]
        excess = (abs(shifted) - epsilon[active]) / (
            smoothing[active] + scaled_diag[active]
        )
        dual[active] = np.sign(shifted) * excess.clip(0, 1)

    diag_penalty = scaled_diag * dual**2 / 2
    loss = np.maximum(abs(residual - scaled_diag * dual) - epsilon, 0) + diag_penalty
    dual_loss = dual * residual - epsilon * abs(dual) - diag_penalty
    smoothed_loss = dual_loss - smoothing * (dual - prev_dual) ** 2 / 2
    curvature = ((dual != 0) & (abs(dual) < 1)) / (smoothing + scaled_diag)
    sums = (
        term.sum(axis=1) for term in (smoothed_loss, loss, dual_loss, curvature, dual)
    )
    return np.column_stack([*sums, dual.astype(x.dtype) @ x])


@dataclass(frozen=True)
class _ModelOptimiser:
    """Runs L-BFGS for one model. A point is the intercept for centred inputs, then the weights."""

    problem: SvrProblem
    columns: _ColumnStats

    @property
    def _target(self) -> tuple[float, float]:
        col_idx = self.columns.width + self.problem.target
        return self.columns.mean[col_idx], math.sqrt(self.columns.variance[col_idx])

    def _stage(self, point: np.ndarray, smoothing: float) -> _SmoothingStage:
        return _SmoothingStage(
            point[0] - self.columns.centre @ point[1:], point[1:], smoothing
        )

    def _read(self, point: np.ndarray, sums: np.ndarray) -> _ObjectiveEvaluation:
        sums = self.problem.c * sums
        penalty = point[1:] @ point[1:] / 2
        (smoothed, objective, dual), (curvature, dual_sum) = (
            penalty + sums[:3],
            sums[3:5],
        )
        weight_grad = point[1:] - sums[5:] + dual_sum * self.columns.centre
        # The intercept has no penalty to bound its effect. However, it equals the mean prediction,
        # so its optimum is assumed to lie within one standard deviation of the mean score.
        mean, std = self._target
        slack = weight_grad @ weight_grad / 2 + abs(dual_sum) * (
            abs(point[0] - mean) + std
        )
        return _ObjectiveEvaluation(
            smoothed,
            np.append(-dual_sum, weight_grad),
            curvature,
            objective,
            dual,
            slack,
        )

    def _bowl(
        self, point: np.ndarray, evaluation: _ObjectiveEvaluation
    ) -> _QuadraticLowerBound:
        (mean, std), intercept_grad, weight_grad = (
            self._target,
            evaluation.gradient[0],
            evaluation.gradient[1:],
        )
        height = (
            evaluation.dual
            - weight_grad @ weight_grad / 2
            + intercept_grad * (mean - point[0])
        )
        return _QuadraticLowerBound(
            height, intercept_grad * std, point[1:] - weight_grad
        )

    def _solver(
        self, current: _ObjectiveEvaluation
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Return a preconditioner that multiplies by an approximate inverse Hessian."""
        stats = self.columns
        curvature = max(
            current.bend, 0.1 * self.problem.c * stats.n / (self._target[1] or 1)
        )
        hessian_diag = np.append(
            curvature, 1 + curvature * stats.variance[: stats.width]
        )
        if stats.axes is None:
            return lambda grad: grad / hessian_diag
        solve = stats.axes.solver(hessian_diag[1:])
        return lambda grad: np.append(grad[0] / curvature, solve(grad[1:]))

    def _sharper(self, current: _ObjectiveEvaluation, step: np.ndarray) -> float:
        """Return the smoothing decay factor, or 1 while ``step`` can still make enough progress."""
        gap = current.objective - current.dual
        target_gap = self.problem.tolerance * current.objective
        if self.columns.axes is None:
            return _LESS_ROUNDING if current.unsettled < 0.3 * gap else 1
        if gap > 0.7 * target_gap and -current.gradient @ step < gap:
            return max(math.sqrt(0.5 * target_gap / gap), 0.05)
        return 1

    def steps(self) -> Generator[tuple[_SmoothingStage, ...], np.ndarray, LinearFit]:
        """Yield the stages to replay plus the trial point, and receive their sums from a pass."""
        (mean, std), width, c = self._target, self.columns.width, self.problem.c
        n_replayed = MAX_REPLAYED_STAGES if self.columns.axes is None else 0
        point = trial = np.append(mean, np.zeros(width))
        smoothing = _FIRST_ROUNDING * (std or 1)
        stages = ()
        history = LbfgsHistory()
        best, lower_bound, current, step_size = (
            LinearFit(self.problem.target, 0, point, math.inf),
            0,
            None,
            1,
        )
        averaged_bound = None
        for _ in range(MAX_PASSES):
            trial_stage = self._stage(trial, smoothing)
            candidate = self._read(trial, (yield (*stages, trial_stage)))
            if candidate.objective < best.objective:
                best = LinearFit(
                    best.target,
                    float(trial_stage[0]),
                    trial_stage.weights,
                    float(candidate.objective),
                )
            lower_bound = max(lower_bound, candidate.dual - candidate.unsettled)
            if self.columns.axes is not None:
                trial_bound = self._bowl(trial, candidate)
                averaged_bound = trial_bound.mixed_with(averaged_bound or trial_bound)
                lower_bound = max(lower_bound, averaged_bound.floor)
            if (
                best.objective - lower_bound
                <= self.problem.tolerance * lower_bound + 1e-12 * c
            ):
                if self.columns.are_turned:
                    return replace(best, weights=self.columns.axes.back(best.weights))
                return best

            if current is None:
                current = candidate
            else:
                history.learn(trial - point, candidate.gradient - current.gradient)
                old_slope, new_slope = (
                    e.gradient @ (trial - point) for e in (current, candidate)
                )
                if (
                    candidate.rounded < current.rounded + 1e-4 * old_slope
                    or new_slope <= 0
                ):
                    point, current, step_size = (
                        trial,
                        candidate,
                        2 * step_size if new_slope < 0.9 * old_slope else 1,
                    )
                else:
                    step_size = min(step_size, 1) / 2
            direction = history.descent(current.gradient, self._solver(current))
            if (decay := self._sharper(current, direction)) < 1:
                stages = (*stages, self._stage(point, smoothing))[:n_replayed]
                smoothing, trial, current = decay * smoothing, point, None
            else:
                trial = point + step_size * direction
        raise ArithmeticError(
            f"{self.problem} missed the tolerance in {MAX_PASSES} passes"
        )


class WideSvr:
    """Fits models over several ``bases`` in shared passes. Cache ``data.rows``, ideally ``packed``.

    ``held_out`` optionally supplies the held-out split as a dataset with its own bases.
    ``unsketched`` is an optional smaller version of ``data``, used for bases that have no sketch.
    """

    def __init__(
        self,
        data: Dataset,
        bases: dict[Hashable, WideBasis],
        held_out: tuple[Dataset, dict[Hashable, WideBasis]] | None = None,
        unsketched: Dataset | None = None,
    ):
        def summarise(block: Block) -> Summaries:
            x = block.x[~block.held_out]
            y = block.y[~block.held_out]
            for key, basis in bases.items() if len(x) else ():
                values = np.hstack([basis.expand(x)[0], y])
                yield key, (len(x), values.mean(axis=0), len(x) * values.var(axis=0))

        self._data = data
        self._bases = bases
        self._held_out = held_out
        self._unsketched = unsketched or data
        empty_input = np.empty((0, len(data.features)))
        widths = {
            key: basis.expand(empty_input)[0].shape[1] for key, basis in bases.items()
        }
        stats = data.reduce(
            summarise, 2 * sum(widths.values()), merge=_merge_column_stats
        )
        if not stats:
            raise NoTrainingEssaysError
        self._columns = {
            key: _ColumnStats(n, mean, m2 / n, widths[key])
            for key, (n, mean, m2) in stats.items()
        }
        n = next(iter(self._columns.values())).n
        if n >= AXES_FROM_ROWS:
            self._bases = {
                key: replace(basis, in_bulk=True) for key, basis in bases.items()
            }
        tall_widths = {
            key: width
            for key, width in widths.items()
            if n >= AXES_FROM_ROWS_PER_WEIGHT * width
        }
        for key, width in list(tall_widths.items()) if n >= AXES_FROM_ROWS else ():
            if (
                n >= FULL_PCA_MIN_ROWS_PER_WEIGHT * width
                and N_AXES < width <= FULL_PCA_MAX_WIDTH
            ):
                self._columns[key] = replace(
                    self._columns[key], axes=self._all_axes(key)
                )
                del tall_widths[key]
        if tall_widths and n >= AXES_FROM_ROWS:
            for key, axes in compute_leading_axes(self._correlate, tall_widths).items():
                self._columns[key] = replace(self._columns[key], axes=axes)

    def fit(self, problems: Sequence[SvrProblem]) -> dict[SvrProblem, LinearFit]:
        """Solve all problems, or raise if one does not reach its tolerance."""
        pending = iter(dict.fromkeys(problems))
        optimisers = {}
        requests = {}
        fits = {}
        while True:
            for problem in islice(pending, self._at_once - len(requests)):
                optimisers[problem] = _ModelOptimiser(
                    problem, self._columns[problem.basis]
                ).steps()
                requests[problem] = next(optimisers[problem])
            if not requests:
                return fits
            log.debug(
                "a pass fits %d models, and %d are done", len(requests), len(fits)
            )
            for problem, sums in self._gradients(requests).items():
                try:
                    requests[problem] = optimisers[problem].send(sums)
                except StopIteration as stop:
                    fits[problem] = stop.value
                    del optimisers[problem], requests[problem]

    def errors(self, fits: dict[SvrProblem, LinearFit]) -> dict[SvrProblem, float]:
        """Return each fit's RMSE on its validation fold, or else the held-out split; NaN if empty."""

        def sum_squared_errors(
            x: np.ndarray, own: np.ndarray, y: np.ndarray, models: dict
        ) -> np.ndarray:
            targets = [problem.target for problem in models]
            residual = _residuals(x, y.T[targets], list(models.values()))
            return np.column_stack(
                [np.square(residual).sum(axis=1), [len(x)] * len(models)]
            )

        errors = dict.fromkeys(fits, math.nan)
        for is_final, source in ((False, None), (True, self._held_out)):
            pending = (
                (p, fit) for p, fit in fits.items() if (p.left_out is None) == is_final
            )
            while batch := dict(islice(pending, self._at_once)):
                sums = self._one_pass(
                    batch, sum_squared_errors, Block.unseen_rows, 2, source
                )
                errors |= {
                    problem: math.sqrt(total / n)
                    for problem, (total, n) in sums.items()
                }
        return errors

    @property
    def _widest(self) -> int:
        return max(stats.width for stats in self._columns.values())

    @property
    def _at_once(self) -> int:
        return 1 + WEIGHTS_AT_ONCE // self._widest

    def _all_axes(self, key: Hashable) -> PrincipalAxes:
        basis = self._bases[key]
        stats = self._columns[key]
        centre = stats.mean[: stats.width]
        width = stats.width
        fraction = min(
            max(FULL_PCA_MIN_ROWS_PER_WEIGHT * width, AXES_FROM_ROWS) / stats.n, 1.0
        )
        sample = replace(
            self._data, rows=self._data.rows.filter("NOT held_out").sample(fraction, 0)
        )

        def summarise(block: Block) -> Summaries:
            x = basis.expand(block.x)[0]
            x = (x - centre.astype(x.dtype)).astype(np.float32, copy=False)
            yield from enumerate(np.array_split(x.T @ x, _N_STRIPS))

        n_tasks = self._data.spark.sparkContext.defaultParallelism
        chunks = sample.reduce(summarise, width**2 // 2, max_tasks=n_tasks)
        covariance = np.vstack([chunks[i] for i in range(_N_STRIPS)], dtype=float)
        return PrincipalAxes.of(
            covariance / (fraction * stats.n), stats.variance[:width]
        )

    def _correlate(self, probes: Matrices) -> Matrices:
        """Multiply each basis's feature correlation matrix on the training rows by its probe."""
        bases, operands, scales = self._bases, {}, {}
        for key, probe in probes.items():
            stats = self._columns[key]
            std = np.sqrt(stats.variance[: stats.width, None])
            has_variance = std > 1e-6 * abs(stats.mean[: stats.width, None])
            scales[key] = (
                has_variance / np.where(has_variance, std, 1) / math.sqrt(stats.n)
            )
            operands[key] = stats.mean[: stats.width], (scales[key] * probe).astype(
                np.float32
            )

        def summarise(block: Block) -> Summaries:
            for key, (centre, probe) in operands.items():
                x = bases[key].expand(block.x[~block.held_out])[0]
                x = (x - centre.astype(x.dtype)).astype(np.float32, copy=False)
                yield key, x.T @ (x @ probe)

        products = self._data.reduce(
            summarise, sum(probe.size for probe in probes.values()) // 2
        )
        return {key: scales[key] * sums for key, sums in products.items()}

    def _gradients(
        self, asked: dict[SvrProblem, tuple[_SmoothingStage, ...]]
    ) -> dict[SvrProblem, np.ndarray]:
        asked, rotated_problems = dict(asked), defaultdict(list)
        for problem in asked:
            if self._columns[problem.basis].are_turned:
                rotated_problems[problem.basis].append(problem)
        for key, problems in rotated_problems.items():
            weights = self._columns[key].axes.back(
                np.array([asked[p][0].weights for p in problems])
            )
            for problem, row in zip(problems, weights, strict=True):
                asked[problem] = (asked[problem][0]._replace(weights=row),)
        sums = self._one_pass(asked, _loss_sums, Block.training_rows, self._widest)
        if len(sums) < len(asked):
            raise ValueError(
                "too few training essays to cross-validate: all are in one fold"
            )
        for key, problems in rotated_problems.items():
            rows = np.array([sums[problem] for problem in problems])
            rows[:, 5:] = self._columns[key].axes.onto(rows[:, 5:])
            sums.update(zip(problems, rows, strict=True))
        return sums

    def _one_pass(
        self, models: dict, agg_fn, mask_fn, n_doubles: int, source=None
    ) -> dict:
        """Sum ``agg_fn`` over each model's rows, expanding each basis only once per block."""
        needs_sketches = any(self._bases[problem.basis].sketch for problem in models)
        data, bases = source or (
            self._data if needs_sketches else self._unsketched,
            self._bases,
        )
        groups = defaultdict(lambda: defaultdict(dict))
        for problem, model in models.items():
            groups[problem.basis][problem.left_out][problem] = model
        groups = {key: dict(by_fold) for key, by_fold in groups.items()}

        def summarise(block: Block) -> Iterator[tuple]:
            for key, by_fold in groups.items():
                fold_masks = {fold: mask_fn(block, fold) for fold in by_fold}
                union_mask = np.any(list(fold_masks.values()), axis=0)
                union_mask = slice(None) if union_mask.all() else union_mask
                arrays = *bases[key].expand(block.x[union_mask]), block.y[union_mask]
                for fold, group in by_fold.items():
                    if (mask := fold_masks[fold][union_mask]).any():
                        mask = slice(None) if mask.all() else mask
                        yield (key, fold), agg_fn(
                            *(array[mask] for array in arrays), group
                        )

        n_rows = next(iter(self._columns.values())).n
        max_tasks = 1 + n_rows // max(len(models), _LEAST_ROWS_PER_TASK)
        group_sums = data.reduce(
            summarise, len(models) * n_doubles, max_tasks=max_tasks
        )
        return {
            problem: row
            for (key, fold), sums in group_sums.items()
            for problem, row in zip(groups[key][fold], sums, strict=True)
        }


@contextmanager
def sketched_once(
    data: Dataset, kept: SketchRecordCodec, prepare: Basis = unchanged
) -> Iterator[WideSvr]:
    """Yield a solver with one basis per degree, including 1, that caches the training sketches."""
    bases = {1: _CachedBasis(kept=kept)}
    for i, sketch in enumerate(kept.sketches):
        bases[sketch.degree] = _CachedBasis(sketch=sketch, kept=kept, place=i)
    uncached_bases = {
        sketch.degree: WideBasis(prepare, sketch, in_bulk=True)
        for sketch in kept.sketches
    }
    train_data = kept.stored(data.side(held_out=False), prepare)
    held_out = data.side(held_out=True), {1: WideBasis(prepare)} | uncached_bases
    with persisted(train_data.rows):
        yield WideSvr(train_data, bases, held_out, kept.inputs_only(train_data))
