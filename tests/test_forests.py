"""Tests for random forest held-out accuracy and the comparison of model families."""

import numpy as np
import pandas as pd
import pytest

from inkgrade.models.dataset import Dataset
from inkgrade.models.forest import Forests, ForestSettings
from inkgrade.plans import fits, selection
from inkgrade.sources.schemas import SCORES
from tests.brute_force import TrainTestSplit, lasso_weights, rmse, predict_svr

SMALL_FOREST_SETTINGS = ForestSettings(n_trees=4, max_depth=2)


def test_importances_identify_predictive_features(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(rng.normal(size=(300, 3)), columns=["strong", "weak", "noise"])
    pdf = pdf.assign(flat=1.0, text_id=pdf.index.astype(str))
    pdf = pdf.assign(style=3 * np.sign(pdf.strong), tone=np.sign(pdf.weak))
    features = ["strong", "weak", "noise", "flat"]
    dataset = Dataset.of(
        spark.createDataFrame(pdf), features, seed=1, targets=["style", "tone"]
    )
    importances = Forests.fit(dataset, settings=SMALL_FOREST_SETTINGS).importances()
    assert importances == pytest.approx([0.9, 0.1, 0, 0], abs=0.04)
    assert importances[3] == 0


def test_forest_predictions_beat_mean_baseline_and_stay_in_range(spark, small_dir):
    split = TrainTestSplit.of_archive(small_dir, seed=100)
    result = fits.random_forest_fit(spark, small_dir).toPandas()
    predicted = result.pivot(index="text_id", columns="score", values="predicted")
    assert len(predicted) == len(split.held_ids)
    predicted = predicted.loc[split.held_ids, list(SCORES)].to_numpy()
    assert rmse(predicted, split.held_y).mean() <= 0.85 * split.baseline
    assert 1 <= predicted.min() and predicted.max() <= 5


def test_forest_feature_selection(spark, small_dir):
    result = (
        selection.select_by_forest(spark, small_dir).toPandas().set_index("feature")
    )
    assert (
        result.importance.sum() == pytest.approx(1)
        and result.importance["pair_sym_sym"] == 0
    )
    assert result.selected.tolist() == (result.importance >= 1 / 64).tolist()
    assert sorted(result.rank_no) == list(range(1, 65))
    baseline = TrainTestSplit.of_archive(small_dir, seed=100).baseline
    assert (result[["mcrmse_all", "mcrmse_selected"]] <= 0.85 * baseline).all(axis=None)


def test_forest_k_best_sweep(spark, small_dir):
    rows = selection.k_best_sweep_forest(spark, small_dir, sizes=(3, 50)).collect()
    assert set(rows[0].features) < set(rows[1].features)
    assert [row.k for row in rows if row.best] == [
        min(rows, key=lambda row: row.mcrmse).k
    ]
    assert (
        max(row.mcrmse for row in rows)
        <= 0.85 * TrainTestSplit.of_archive(small_dir, seed=100).baseline
    )


def test_model_comparison(spark, small_dir):
    split = TrainTestSplit.of_archive(small_dir, seed=100)
    result = fits.model_comparison(spark, small_dir).toPandas()
    errors = result.groupby("model").rmse.mean()
    np.testing.assert_allclose(result.mcrmse, errors[result.model])
    assert len(result) == 36 and set(result.n_held_out) == {len(split.held_ids)}
    assert errors["mean"] == pytest.approx(split.baseline)
    assert errors["least_squares"] == pytest.approx(split.linear_error(slice(None)))
    assert errors["ridge"] == pytest.approx(split.linear_error(slice(None), penalty=1))
    assert errors["forest"] <= 0.85 * split.baseline

    x, held_x = (matrix - split.x.mean(axis=0) for matrix in (split.x, split.held_x))
    svr_predictions = np.column_stack(
        [predict_svr(x, y, held_x, 1, 0.1) for y in split.y.T]
    )
    assert errors["linear_svr"] == pytest.approx(
        rmse(svr_predictions, split.held_y).mean(), rel=3e-3
    )
    lasso_predictions = split.y.mean(axis=0) + held_x @ lasso_weights(
        x, split.y, alpha=1
    )
    assert errors["lasso"] == pytest.approx(
        rmse(lasso_predictions, split.held_y).mean(), rel=1e-4
    )
