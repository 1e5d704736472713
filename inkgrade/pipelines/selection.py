"""Feature selection for any Spark ML regressor, refitting it on every candidate feature set.

Selection for linear models needs only one pass to compute moments (see ``models.selection``). Other
models must be refitted, so each function documents how many fits it needs. All fits read the cached
rows of the ``PreparedDataset``. Features are ranked and selected on the training split only;
held-out essays are used only for evaluation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Estimator, Model

from inkgrade.models.selection import (
    STEP_TIE_TOLERANCE,
    select_above_threshold,
    rank_descending,
)
from inkgrade.pipelines.tuning import PreparedDataset


@dataclass(frozen=True)
class FeatureRanking:
    """Feature importances, the selected features, and held-out MCRMSE before and after selection."""

    importance: dict[str, float]
    selected: tuple[str, ...]
    mcrmse_all: float
    mcrmse_selected: float


@dataclass(frozen=True)
class StepwiseMove:
    """One step of stepwise selection: the feature added or removed, and the resulting feature set."""

    changed: str | None
    features: tuple[str, ...]
    cv_mcrmse: float
    mcrmse: float


def _get_feature_importances(model: Model) -> np.ndarray:
    for name in ("featureImportances", "coefficients"):
        if hasattr(model, name):
            return abs(getattr(model, name).toArray())
    raise ValueError(
        f"{type(model).__name__} has no importances or weights; select stepwise"
    )


def select_by_importance(
    dataset: PreparedDataset, estimator: Estimator, threshold: float | None = None
) -> FeatureRanking:
    """Select the features whose importance is at least ``threshold``, which defaults to the mean.

    Importance is a tree model's feature importance or a linear model's absolute coefficient, summed
    over the scores. Requires two fits per score.
    """
    baseline = dataset.score(estimator)
    importance = sum(map(_get_feature_importances, baseline.models.values()))
    indices = select_above_threshold(importance, dataset.features, threshold)
    subset = dataset.restricted([dataset.features[i] for i in indices])
    importance_by_name = dict(zip(dataset.features, importance.tolist(), strict=True))
    return FeatureRanking(
        importance_by_name,
        subset.features,
        baseline.mcrmse,
        subset.score(estimator).mcrmse,
    )


def evaluate_k_best(
    dataset: PreparedDataset, estimator: Estimator, k_values: Sequence[int]
) -> dict[int, tuple[list[str], float]]:
    """Map each ``k`` to the union of every score's ``k`` most correlated features and its error.

    The error is the held-out MCRMSE. Requires one fit per score for each distinct union.
    """
    unions = dataset.selector.k_best(k_values)
    feature_names = {union: dataset.selector.names(union) for union in unions.values()}
    errors = {
        union: dataset.restricted(feature_names[union]).score(estimator).mcrmse
        for union in feature_names
    }
    return {k: (feature_names[union], errors[union]) for k, union in unions.items()}


def select_top_features(dataset: PreparedDataset, n_features: int) -> PreparedDataset:
    """Restrict the dataset to the top ``n_features`` features by F-score summed over the scores."""
    selector = dataset.selector
    ranks = rank_descending(selector.f_scores().sum(axis=0), selector.features)
    return dataset.restricted(selector.names(np.flatnonzero(ranks <= n_features)))


def select_stepwise(
    dataset: PreparedDataset,
    estimator: Estimator,
    n_features: int,
    forward: bool = True,
) -> list[StepwiseMove]:
    """Add or remove one feature at a time by cross-validated error until ``n_features`` are selected.

    Backward elimination starts with all features, and ties are broken by name. Each step needs one
    fit per score, fold and candidate feature, so prefilter wide datasets with ``select_top_features``.
    """
    if n_features < 1:
        raise ValueError("at least one feature must be selected")

    def find_best_move(candidates: dict[str | None, set[str]]) -> StepwiseMove:
        subsets = {
            changed: dataset.restricted(features)
            for changed, features in candidates.items()
        }
        errors = {
            changed: subset.cross_validated(estimator)
            for changed, subset in subsets.items()
        }
        best_name = next(
            name
            for name in errors
            if errors[name] <= min(errors.values()) + STEP_TIE_TOLERANCE
        )
        best_subset = subsets[best_name]
        return StepwiseMove(
            best_name,
            best_subset.features,
            errors[best_name],
            best_subset.score(estimator).mcrmse,
        )

    sorted_features = sorted(dataset.features)
    steps = [] if forward else [find_best_move({None: set(sorted_features)})]
    while len(current := set(steps[-1].features if steps else ())) != min(
        n_features, len(sorted_features)
    ):
        candidate_names = (
            name for name in sorted_features if (name in current) != forward
        )
        steps.append(
            find_best_move({name: current ^ {name} for name in candidate_names})
        )
    return steps
