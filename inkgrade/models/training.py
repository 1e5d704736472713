"""Train one model per score, optionally after a cross-validated grid search."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import chain
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from inkgrade.frames import create_summary_df
from inkgrade.models.dataset import Dataset, unchanged
from inkgrade.models.kept_sketches import SketchRecordCodec
from inkgrade.models.kernel import KernelBasis
from inkgrade.models.linear import LinearFit, fit_elastic_net
from inkgrade.models.moments import Fold, Moments
from inkgrade.models.scorer import ScoreModel, Scorer
from inkgrade.models.specs import ElasticNet, ModelSpec, Svr, TrainingConfig
from inkgrade.models.svr import (
    FINAL_TOLERANCE,
    LINEAR_TOLERANCE,
    SEARCH_TOLERANCE,
    SvrGroup,
    fit_svr,
)
from inkgrade.models.tensor_sketch import CALIBRATION_ROWS, TensorSketch
from inkgrade.models.wide_svr import (
    SKETCH_SEARCH_TOLERANCE,
    TOLERANCE,
    SvrProblem,
    WideBasis,
    WideSvr,
    sketched_once,
)
from inkgrade.operators.scaling import StandardScaler
from inkgrade.session import persisted
from inkgrade.sources import store

log = logging.getLogger(__name__)

# With at least this many training essays, passes are slow enough to justify caching the sketches.
SKETCH_CACHE_MIN_ROWS = 20_000

# A (score name, model hyperparameters) pair.
ModelChoice = tuple[str, ModelSpec]


def report_rmse(rmse: dict[str, float]) -> float:
    """Log the held-out RMSE of each score, then log and return their mean (MCRMSE)."""
    mean = float(np.mean(list(rmse.values())))
    for score, error in rmse.items():
        log.info("held-out RMSE of %s: %.4f", score, error)
    log.info("held-out MCRMSE: %.4f", mean)
    return mean


def fit_scaler(features: Sequence[str], moments: Moments) -> StandardScaler:
    """Build a standard scaler from the feature means and standard deviations in ``moments``."""
    feature_cols = slice(moments.width)
    return StandardScaler(
        tuple(features), moments.mean[feature_cols], moments.deviation[feature_cols]
    )


class EvaluatedFit(NamedTuple):
    """A fit and its RMSE on its validation fold, or on the held-out split if it has no fold."""

    fit: LinearFit
    rmse: float


def _tolerance(spec: Svr, fold: Fold | None) -> float:
    return SKETCH_SEARCH_TOLERANCE if fold and spec.power > 1 else TOLERANCE


class _Fitter:
    """Fits any number of model choices on one dataset, sharing passes over the data.

    Data cached across fits is released when ``exit_stack`` closes.
    """

    def __init__(
        self,
        data: Dataset,
        specs: Iterable[ModelSpec],
        training: TrainingConfig,
        exit_stack: ExitStack,
    ):
        self.data, self._caches = data, exit_stack
        self.scaler = None
        self.moments = {}
        if training.standardise:
            raw_moments = data.moments()
            self.scaler = fit_scaler(data.features, raw_moments.train)
            self.moments[1] = raw_moments.rescaled(self.scaler.mean, self.scaler.factor)
        preprocess, specs = self.scaler or unchanged, set(specs)
        self.wide = {
            spec for spec in specs if training.is_wide(spec, len(data.features))
        }

        powers = {spec.power for spec in specs - self.wide}
        self.bases = {1: preprocess}
        if powers - {1}:
            sample = data.sample(training.landmarks)
            self.bases |= {
                p: KernelBasis.of(sample, p, preprocess) for p in powers - {1}
            }
        if missing_powers := powers - set(self.moments):
            self.moments |= data.moments_in(
                {power: self.bases[power] for power in missing_powers}
            )

        self.sketches = {}
        if degrees := {spec.power for spec in self.wide} - {1}:
            sample, width = (
                preprocess(data.sample(CALIBRATION_ROWS)),
                training.sketch_width,
            )
            self.sketches = {
                p: TensorSketch.calibrated(sample, p, width) for p in degrees
            }

        if split := next(iter(self.moments.values()), None):
            self.n_train = split.train.n
            self.n_held_out = split.held_out.n
            self.folds = list(split.folds)
        else:
            self.n_train, self.n_held_out, self.folds = data.sizes()

    def fit(
        self, choices: Sequence[ModelChoice], folds: Sequence[Fold] = ()
    ) -> dict[ModelChoice, list[EvaluatedFit]]:
        """Fit each choice once per validation fold, or on all training rows if ``folds`` is empty.

        Equivalent choices are deduplicated and fitted once.
        """
        wide = [choice for choice in choices if choice[1] in self.wide]
        narrow = [choice for choice in choices if choice[1] not in self.wide]
        return self._by_newton(narrow, folds) | (
            self._by_gradients(wide, folds) if wide else {}
        )

    def _by_newton(self, choices: Sequence[ModelChoice], folds: Sequence[Fold]) -> dict:
        powers = sorted({spec.power for _, spec in choices})
        val_folds = folds or [None]
        train_moments = {
            (p, fold): self.moments[p].without(fold)
            for p in powers
            for fold in val_folds
        }
        svr_params = {
            choice: self._problem(*choice)
            for choice in choices
            if isinstance(choice[1], Svr)
        }
        problems = {
            p: sorted({svr_params[c] for c in svr_params if c[1].power == p})
            for p in powers
        }
        groups = {}
        for (power, fold), moments in train_moments.items():
            if problems[power]:
                tolerance = SEARCH_TOLERANCE if folds else FINAL_TOLERANCE
                tolerance = LINEAR_TOLERANCE if power == 1 else tolerance
                basis = self.bases[power]
                groups[power, fold] = SvrGroup(
                    moments, problems[power], basis, fold, tolerance
                )
        group_fits = fit_svr(self.data, list(groups.values()))
        svr_fits = {
            key: dict(zip(group.models, fits, strict=True))
            for (key, group), fits in zip(groups.items(), group_fits, strict=True)
        }

        def evaluate(score: str, spec: ModelSpec, fold: Fold | None) -> EvaluatedFit:
            if isinstance(spec, ElasticNet):
                target = self.data.targets.index(score)
                fit = fit_elastic_net(
                    train_moments[1, fold], target, spec.alpha, spec.l1_ratio
                )
            else:
                fit = svr_fits[spec.power, fold][svr_params[score, spec]]
            split = self.moments[spec.power]
            return EvaluatedFit(
                fit, fit.rmse(split.folds[fold] if fold else split.held_out)
            )

        return {
            choice: [evaluate(*choice, fold) for fold in val_folds]
            for choice in choices
        }

    def _by_gradients(
        self, choices: Sequence[ModelChoice], folds: Sequence[Fold]
    ) -> dict:
        problems = {
            (score, spec): [
                SvrProblem(
                    spec.power,
                    fold,
                    *self._problem(score, spec),
                    _tolerance(spec, fold),
                )
                for fold in folds or [None]
            ]
            for score, spec in choices
        }
        with self._wide_solver(choices) as solver:
            fits = solver.fit(list(chain.from_iterable(problems.values())))
            errors = solver.errors(fits)
        return {
            choice: [EvaluatedFit(fits[p], errors[p]) for p in problems[choice]]
            for choice in problems
        }

    @cached_property
    def _shared_solver(self) -> WideSvr | None:
        """A solver that reuses sketches and axes across search and refit on large, wide data."""
        codec = SketchRecordCodec(len(self.data.features), list(self.sketches.values()))
        if self.n_train < SKETCH_CACHE_MIN_ROWS or not codec.are_compact:
            return None
        return self._caches.enter_context(
            sketched_once(self.data, codec, self.bases[1])
        )

    @contextmanager
    def _wide_solver(self, choices: Sequence[ModelChoice]) -> Iterator[WideSvr]:
        if self._shared_solver:
            yield self._shared_solver
            return
        bases = {
            s.power: WideBasis(self.bases[1], self.sketches.get(s.power))
            for _, s in choices
        }
        packed = self.data.packed()
        with persisted(packed.rows):
            yield WideSvr(packed, bases)

    def _problem(self, score: str, spec: Svr) -> tuple[int, float, float]:
        return (
            self.data.targets.index(score),
            float(f"{spec.c * spec.scale:.12g}"),
            spec.epsilon,
        )

    def model(self, spec: ModelSpec, fit: LinearFit) -> ScoreModel:
        if spec.power == 1:
            return ScoreModel(fit.intercept, fit.weights)
        if spec in self.wide:
            sketch = self.sketches[spec.power]
            return ScoreModel(fit.intercept, fit.weights, spec.power, sketch=sketch)
        basis = self.bases[spec.power]
        return ScoreModel(
            fit.intercept, basis.whitening @ fit.weights, spec.power, basis.landmarks
        )


@contextmanager
def _fitting(
    data: Dataset, specs: Iterable[ModelSpec], training: TrainingConfig
) -> Iterator[_Fitter]:
    """Yield a fitter on cached rows.

    Wide models cache their own representation, so stored rows are not persisted if all are wide.
    """
    specs = set(specs)
    all_wide = all(training.is_wide(spec, len(data.features)) for spec in specs)
    with ExitStack() as exit_stack:
        if not (data.is_stored and all_wide):
            exit_stack.enter_context(persisted(data.rows))
        if training.grid_search:
            data = data.with_folds(training.n_folds, training.n_repeats)
        yield _Fitter(data, specs, training, exit_stack)


@dataclass(frozen=True)
class GridTrial:
    """A grid candidate, numbered from 1 within its score, and its mean RMSE over the folds."""

    score: str
    number: int
    spec: ModelSpec
    cv_rmse: float
    best: bool


@dataclass(frozen=True)
class TrainingResult:
    """The fitted models with their hyperparameters, metrics and grid search trials."""

    scorer: Scorer
    specs: dict[str, ModelSpec]
    objective: dict[str, float]
    rmse: dict[str, float]
    mcrmse: float
    n_train: int
    n_held_out: int
    trials: list[GridTrial]

    def report(self, spark: SparkSession) -> DataFrame:
        """Return one row per score with its model coefficients and held-out error."""
        rows = (
            (
                score,
                self.n_train,
                self.n_held_out,
                model.intercept,
                model.weights.tolist(),
                self.objective[score],
                self.rmse[score],
                self.mcrmse,
            )
            for score, model in self.scorer.models.items()
        )
        schema = """score string, n_train bigint, n_held_out bigint, intercept double,
            weights array<double>, objective double, rmse double, mcrmse double"""
        return create_summary_df(spark, rows, schema)

    def trial_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per score and grid candidate; inapplicable hyperparameters are null."""
        param_names = ("alpha", "l1_ratio", "c", "degree", "epsilon", "gamma", "kernel")
        rows = (
            (
                t.score,
                t.number,
                *(getattr(t.spec, p, None) for p in param_names),
                t.cv_rmse,
                t.best,
            )
            for t in self.trials
        )
        schema = """score string, candidate int, alpha double, l1_ratio double, c double,
            degree int, epsilon double, gamma double, kernel string, cv_rmse double, best boolean"""
        return create_summary_df(spark, rows, schema)

    def publish_report(self, spark: SparkSession, path: str) -> None:
        """Write the ``held_out`` table and, if a grid search ran, the ``grid_search`` table."""
        tables = {"held_out": self.report(spark).coalesce(1)}
        if self.trials:
            tables["grid_search"] = self.trial_table(spark).coalesce(1)
        store.publish_together(spark, tables, path)


def _run_grid_search(
    fitter: _Fitter, grids: dict[str, list[ModelSpec]]
) -> list[GridTrial]:
    choices = [(score, spec) for score, specs in grids.items() for spec in specs]
    fits = fitter.fit(choices, fitter.folds)
    trials = []
    for score, specs in grids.items():
        cv_rmse = [
            float(np.mean([result.rmse for result in fits[score, spec]]))
            for spec in specs
        ]
        best_idx = cv_rmse.index(min(cv_rmse))
        log.info("best settings for %s: %s", score, specs[best_idx])
        trials += (
            GridTrial(score, i + 1, s, cv_rmse[i], i == best_idx)
            for i, s in enumerate(specs)
        )
    return trials


def train(data: Dataset, training: TrainingConfig) -> TrainingResult:
    """Fit each score's model on the training split and evaluate it on the held-out split."""
    grids = training.candidates() if training.grid_search else {}
    candidates = (
        chain.from_iterable(grids.values()) if grids else training.models.values()
    )
    with _fitting(data, candidates, training) as fitter:
        trials = _run_grid_search(fitter, grids) if grids else []
        specs = training.models | {
            trial.score: trial.spec for trial in trials if trial.best
        }
        results = fitter.fit(list(specs.items()))

    fits = {score: results[score, spec][0].fit for score, spec in specs.items()}
    rmse = {score: results[score, spec][0].rmse for score, spec in specs.items()}
    models = {score: fitter.model(specs[score], fit) for score, fit in fits.items()}
    return TrainingResult(
        scorer=Scorer(models, fitter.scaler, features=data.features),
        specs=specs,
        objective={
            score: fit.objective / specs[score].scale for score, fit in fits.items()
        },
        rmse=rmse,
        mcrmse=report_rmse(rmse),
        n_train=fitter.n_train,
        n_held_out=fitter.n_held_out,
        trials=trials,
    )


def compare_settings(data: Dataset, training: TrainingConfig) -> DataFrame:
    """Fit every SVR candidate on the training split and evaluate it on the held-out split.

    ``mcrmse`` is the mean RMSE across scores at the same grid position. Only linear models have
    weights in the input space, so the intercept, weights and objective are null for other kernels.
    """
    grids, rows = training.candidates(), []
    no_search_config = replace(training, grid_search=False)
    with _fitting(
        data, chain.from_iterable(grids.values()), no_search_config
    ) as fitter:
        results = fitter.fit(
            [(score, spec) for score, specs in grids.items() for spec in specs]
        )
    for specs in zip(*grids.values(), strict=True):
        point_results = {
            choice: results[choice][0] for choice in zip(grids, specs, strict=True)
        }
        mcrmse = float(np.mean([result.rmse for result in point_results.values()]))
        for (score, spec), (fit, rmse) in point_results.items():
            model_fields = fit.intercept, fit.weights.tolist(), fit.objective
            model_fields = (
                model_fields if spec.kernel == "linear" else [None] * len(model_fields)
            )
            sizes = fitter.n_train, fitter.n_held_out
            rows.append(
                (score, spec.kernel, spec.c, *sizes, *model_fields, rmse, mcrmse)
            )
    schema = """score string, kernel string, c double, n_train bigint, n_held_out bigint,
        intercept double, weights array<double>, objective double, rmse double, mcrmse double"""
    return create_summary_df(data.spark, rows, schema)
