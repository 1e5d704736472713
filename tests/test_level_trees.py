"""Tests that level-wise forests match trees grown individually from the same bootstrap samples."""

import numpy as np
import pandas as pd
import pytest

from inkgrade.models import forest, level_trees
from inkgrade.models.dataset import Dataset
from inkgrade.models.forest import ForestSettings, forest_grower

SETTINGS = ForestSettings(n_trees=9, max_depth=3)
FEATURES = ["strong", "weak", "noise", "flat"]


def reference_tree_predictions(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray, depth: int
) -> np.ndarray:
    def weighted_sse(mask: np.ndarray) -> float:
        return (
            weights[mask] @ (y[mask] - np.average(y[mask], weights=weights[mask])) ** 2
        )

    splits = [column <= value for column in x.T for value in np.unique(column)]
    splits = [
        split for split in splits if weights[split].any() and weights[~split].any()
    ]
    predictions = np.full(len(y), np.average(y, weights=weights))
    if depth and splits:
        best_split = min(
            splits, key=lambda split: weighted_sse(split) + weighted_sse(~split)
        )
        for mask in (best_split, ~best_split):
            predictions[mask] = reference_tree_predictions(
                x[mask], y[mask], weights[mask], depth - 1
            )
    return predictions


def test_trees_match_reference_and_feature_subsets_reuse_histograms(spark, monkeypatch):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(1.0 * rng.integers(12, size=(900, 3)), columns=FEATURES[:3])
    pdf = pdf.assign(flat=1.0, tone=2.5, text_id=pdf.index.astype(str))
    pdf["style"] = (pdf.strong + pdf.weak / 2 + 2 * rng.normal(size=900)).round() / 2
    df = spark.createDataFrame(pdf).coalesce(2)
    dataset = Dataset.of(df, FEATURES, seed=1, targets=["style", "tone"])
    train_df = dataset.rows.where("NOT held_out").selectExpr(
        "*", "xxhash64(text_id, 0L) AS seed"
    )

    passes = []
    original_histograms = level_trees._histograms
    monkeypatch.setattr(
        level_trees,
        "_histograms",
        lambda *args: passes.append(1) or original_histograms(*args),
    )
    monkeypatch.setattr(level_trees, "_LEAST_ROWS_PER_TASK", 100)
    monkeypatch.setattr(forest, "BY_LEVEL_FROM_ROWS", 100)
    with forest_grower(dataset, SETTINGS) as fit_forests:
        full_model = fit_forests(None)
        passes.clear()
        model_without_flat = fit_forests([0, 1, 2])
        assert not passes
        models = (
            full_model,
            model_without_flat,
            fit_forests([0, 2]),
            fit_forests([1, 2]),
        )
    for model in models:
        result = model.predict(train_df).toPandas()
        x, y = np.stack(result.x)[:, model.columns], np.stack(result.y)[:, 0]
        counts = level_trees.bootstrap_counts(
            result.seed.to_numpy(), SETTINGS.n_trees
        ).T.astype(float)
        tree_predictions = [
            reference_tree_predictions(x, y, weights, SETTINGS.max_depth)
            for weights in counts
        ]
        np.testing.assert_allclose(result["style"], np.mean(tree_predictions, axis=0))
        assert set(result.tone) == {2.5}
    strong, weak, noise, flat = full_model.importances()
    assert (
        strong > weak > noise >= flat == 0 and strong + weak + noise == pytest.approx(1)
    )


def test_bootstrap_counts_are_poisson_and_uncorrelated_across_trees():
    counts = level_trees.bootstrap_counts(np.arange(50_000), 10).astype(float)
    np.testing.assert_allclose(counts.mean(axis=0), 1, atol=0.02)
    np.testing.assert_allclose(np.cov(counts.T), np.eye(10), atol=0.03)
