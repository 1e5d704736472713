"""Tune and evaluate any Spark ML regressor on the split and folds shared by all other models.

An estimator can be an MLlib regressor, a ``Pipeline`` or a custom implementation. It reads the
``features`` and ``label`` columns and adds ``prediction``, unless its params override those names.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame

from inkgrade.frames import aggregate, extend, select
from inkgrade.functions.sql import array, column, let, literal_array
from inkgrade.models.dataset import Dataset
from inkgrade.models.forest import repartition_deterministically
from inkgrade.models.selection import FeatureSelector
from inkgrade.models.training import fit_scaler, report_rmse
from inkgrade.operators.scaling import StandardScaler
from inkgrade.session import persisted, scratch_folder, run_concurrently, write_table

log = logging.getLogger(__name__)

# Candidate values per hyperparameter, keyed by name or, for a pipeline stage, by Param object.
Grid = Mapping[str | Param, Sequence]

_CV_PARALLELISM = 3


@dataclass(frozen=True)
class GridCandidate:
    """A hyperparameter combination for one score, with its mean cross-validation RMSE."""

    score: str
    settings: dict[str, object]
    cv_rmse: float
    best: bool


@dataclass(frozen=True)
class FitResult:
    """One model per score, fitted on the full training set, with its held-out error."""

    models: dict[str, Model]
    rmse: dict[str, float]
    mcrmse: float
    candidates: list[GridCandidate]


def _get_column_names(estimator: Estimator) -> tuple[str, str, str]:
    """Return the estimator's features, label and prediction column names."""
    return tuple(
        (
            estimator.getOrDefault(f"{role}Col")
            if estimator.hasParam(f"{role}Col")
            else role
        )
        for role in ("features", "label", "prediction")
    )


def _build_param_grid(estimator: Estimator, grid: Grid) -> list[dict[Param, object]]:
    builder = ParamGridBuilder()
    for param, values in grid.items():
        if not values:
            raise ValueError(f"the grid has no value for {param}")
        builder.addGrid(
            estimator.getParam(param) if isinstance(param, str) else param, values
        )
    return builder.build()


def _validate_fold_count(n_folds: int) -> None:
    if n_folds < 2:
        raise ValueError(
            "too few training essays to cross-validate: all are in one fold"
        )


def build_cross_validator(
    estimator: Estimator, grid: Grid, n_folds: int
) -> CrossValidator:
    """Build an RMSE grid search. The input needs a zero-based ``_fold`` with no empty folds."""
    _validate_fold_count(n_folds)
    _, label_col, prediction_col = _get_column_names(estimator)
    return CrossValidator(
        estimator=estimator,
        estimatorParamMaps=_build_param_grid(estimator, grid),
        evaluator=RegressionEvaluator(labelCol=label_col, predictionCol=prediction_col),
        numFolds=n_folds,
        foldCol="_fold",
        parallelism=_CV_PARALLELISM,
    )


def _compute_rmse(estimator: Estimator, model: Model, df: DataFrame) -> float:
    _, label_col, prediction_col = map(column, _get_column_names(estimator))
    rmse_expr = f"sqrt(avg(pow({label_col} - {prediction_col}, 2)))"
    row = aggregate(model.transform(df), rmse=rmse_expr).first()
    return math.nan if row.rmse is None else row.rmse


@dataclass(frozen=True)
class PreparedDataset:
    """Training and held-out sets that can be reused across estimators. Created by ``bench``.

    ``features`` names the entries of the feature vector: the features that vary in the training
    set, transformed by ``scaler`` if there is one. ``selector`` ranks all features of the dataset.
    """

    training: DataFrame
    held_out: DataFrame
    scores: tuple[str, ...]
    features: tuple[str, ...]
    scaler: StandardScaler | None
    n_folds: int
    selector: FeatureSelector

    def restricted(self, features: Collection[str]) -> PreparedDataset:
        """Return the same essays with only the given features, excluding constant ones."""
        selected = {
            index: name for index, name in enumerate(self.features) if name in features
        }
        if not selected:
            raise ValueError("none of the chosen features varies on the training side")
        slicer = VectorSlicer(inputCol="_whole", outputCol="x", indices=list(selected))
        train_df, held_out_df = (
            slicer.transform(df.withColumnRenamed("x", "_whole")).drop("_whole")
            for df in (self.training, self.held_out)
        )
        return replace(
            self,
            training=train_df,
            held_out=held_out_df,
            features=tuple(selected.values()),
        )

    def cross_validated(self, estimator: Estimator) -> float:
        """Return the cross-validation RMSE, averaged over all scores and training folds."""
        _validate_fold_count(self.n_folds)
        estimators = {score: estimator.copy() for score in self.scores}

        def evaluate_fold(score: str, fold: int) -> float:
            df = self._for(estimator, score, self.training)
            model = estimators[score].fit(df.filter(f"_fold != {fold}"))
            return _compute_rmse(estimator, model, df.filter(f"_fold = {fold}"))

        fold_rmses = self._per_score(
            lambda score: [evaluate_fold(score, fold) for fold in range(self.n_folds)]
        )
        return float(np.mean(list(fold_rmses.values())))

    def score(self, estimator: Estimator) -> FitResult:
        """Fit one model per score without tuning, and evaluate it on the held-out set."""
        estimators = {score: estimator.copy() for score in self.scores}
        models = self._per_score(
            lambda s: estimators[s].fit(self._for(estimator, s, self.training))
        )
        return self._measured(estimator, models, [])

    def tune(self, estimator: Estimator, grid: Grid) -> FitResult:
        """Run a cross-validated grid search for each score and refit its best combination.

        Combinations follow grid order, with the last parameter varying fastest. Ties go to the
        earlier combination.
        """
        validator = build_cross_validator(estimator, grid, self.n_folds)
        param_maps = validator.getEstimatorParamMaps()
        validators = {score: validator.copy() for score in self.scores}
        cv_models = self._per_score(
            lambda s: validators[s].fit(self._for(estimator, s, self.training))
        )

        candidates = []
        named_params = [
            {param.name: value for param, value in params.items()}
            for params in param_maps
        ]
        for score, cv_model in cv_models.items():
            best_index = int(np.argmin(cv_model.avgMetrics))
            log.info("best settings for %s: %s", score, named_params[best_index])
            indexed_rmses = enumerate(map(float, cv_model.avgMetrics))
            candidates += (
                GridCandidate(score, named_params[i], rmse, i == best_index)
                for i, rmse in indexed_rmses
            )
        models = {score: cv_model.bestModel for score, cv_model in cv_models.items()}
        return self._measured(estimator, models, candidates)

    def _per_score(self, func) -> dict:
        results = run_concurrently(self.training.sparkSession, func, self.scores)
        return dict(zip(self.scores, results, strict=True))

    def _for(self, estimator: Estimator, score: str, df: DataFrame) -> DataFrame:
        features_col, label_col, _ = _get_column_names(estimator)
        return select(
            df,
            "_fold",
            **{features_col: "x", label_col: f"y[{self.scores.index(score)}]"},
        )

    def _measured(
        self, estimator: Estimator, models: dict, candidates: list
    ) -> FitResult:
        def evaluate_held_out(score: str) -> float:
            return _compute_rmse(
                estimator, models[score], self._for(estimator, score, self.held_out)
            )

        rmse = self._per_score(evaluate_held_out)
        return FitResult(models, rmse, report_rmse(rmse), candidates)


@contextmanager
def bench(
    data: Dataset, n_folds: int = 3, standardise: bool = True
) -> Iterator[PreparedDataset]:
    """Prepare and cache a dataset for the duration of a ``with`` block, dropping empty folds.

    Features that are constant in the training set are also dropped: they carry no information and
    would make some solvers' equations singular.
    """
    with scratch_folder(data.spark, "bench") as temp_dir:
        with persisted(data.rows):
            data_with_folds = data.with_folds(n_folds)
            moments = data_with_folds.moments()
            scaler = fit_scaler(data.features, moments.train) if standardise else None
            varying_indices = np.flatnonzero(
                moments.train.varies[: len(data.features)]
            ).tolist() or [0]
            features_expr = array(f"inputs[{index}]" for index in varying_indices)
            used_folds = literal_array(fold for _, fold in moments.folds)
            df = extend(
                data_with_folds.rows,
                x=let("inputs", scaler.scaled("x") if scaler else "x", features_expr),
                _fold=f"int(array_position({used_folds}, folds[0])) - 1",
            )
            # Truncate the lineage, since a grid search plans hundreds of jobs from this DataFrame.
            df = write_table(
                df.withColumn("x", array_to_vector("x")), f"{temp_dir}/rows"
            )
        features = tuple(data.features[index] for index in varying_indices)
        held_out_df = df.filter("held_out")
        with persisted(
            repartition_deterministically(df.filter("NOT held_out"))
        ) as train_df:
            n_used_folds = len(moments.folds)
            selector = FeatureSelector(data.features, moments)
            yield PreparedDataset(
                train_df,
                held_out_df,
                data.targets,
                features,
                scaler,
                n_used_folds,
                selector,
            )
