"""Tests comparing feature selection with reference models refitted on the raw rows."""

import numpy as np
import pytest

from inkgrade.models.moments import Moments, SplitMoments
from inkgrade.models.selection import (
    FeatureSelector,
    select_above_threshold,
    best_size,
    rank_descending,
)
from inkgrade.plans import fits, selection
from inkgrade.sources import store
from inkgrade.sources.schemas import ARCHIVE_FEATURES, SCORES
from tests.brute_force import TrainTestSplit, split_hashes, linear_error, ridge


@pytest.fixture(scope="module")
def split(odd_dir) -> TrainTestSplit:
    return TrainTestSplit.of_archive(odd_dir, seed=100)


def places(names) -> list[int]:
    return [ARCHIVE_FEATURES.index(name) for name in names]


def cv_error(x, y, folds, penalty: float) -> float:
    masks = [folds == fold for fold in np.unique(folds)]
    return np.mean([linear_error(x[~m], y[~m], x[m], y[m], penalty) for m in masks])


def test_breaks_ties_by_name_and_smallest_size():
    assert rank_descending(
        np.array([1.0, 2.0, 1 - 1e-15]), ["c", "b", "a"]
    ).tolist() == [3, 1, 2]
    assert best_size({1: 0.5, 2: 0.4 + 1e-10, 3: 0.4}) == 2
    names = [f"f{i:02d}" for i in range(70)]
    assert select_above_threshold(np.ones(70), names).tolist() == list(range(60))


@pytest.mark.parametrize("n", [6, 45])
@pytest.mark.parametrize("forward", [True, False])
@pytest.mark.parametrize(("model", "penalty"), [("least_squares", 0), ("ridge", 1)])
def test_greedy_steps_minimize_cv_error_with_collinear_features(
    n, forward, model, penalty
):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(n, 4))
    x = np.column_stack([x, np.ones(n), x[:, 0] + x[:, 1]])
    y = x[:, :2] + rng.normal(size=(n, 2))
    folds = np.arange(n) % 3
    fold_moments = {
        (0, fold): Moments.of(x[folds == fold], y[folds == fold]) for fold in range(3)
    }
    selector = FeatureSelector(
        tuple("fedcba"), SplitMoments(Moments.of(x, y), Moments.of(x, y), fold_moments)
    )
    selected = set() if forward else set(range(6))
    for step in selector.greedy_path(model, forward)[0 if forward else 1 :]:
        candidates = [
            sorted(selected ^ {i}) for i in range(6) if (i in selected) != forward
        ]
        min_error = min(
            cv_error(x[:, columns], y, folds, penalty) for columns in candidates
        )
        assert list(step.columns) in candidates
        assert step.cv_mcrmse == pytest.approx(min_error, abs=1e-8)
        selected = set(step.columns)


def test_f_scores_of_perfectly_correlated_and_constant_features():
    y = np.array([[1.0], [2.0], [4.0], [3.0]])
    moments = Moments.of(np.column_stack([0.1 * y, np.ones(4), [1, 2, 3, 4]]), y)
    scores = FeatureSelector(
        ("a", "b", "c"), SplitMoments(moments, moments, {})
    ).f_scores()
    assert scores[0].tolist() == pytest.approx([np.inf, 0, 0.64 / 0.36 * 2])


def test_selection_by_linear_weights(spark, odd_dir, split):
    result = selection.select_by_linear_weights(spark, odd_dir).toPandas()
    for model, penalty in (("least_squares", 0), ("ridge", 1)):
        model_df = result[result.model == model]
        importance = np.abs(ridge(split.x, split.y, penalty)[1]).sum(axis=1)
        selected_mask = importance >= importance.mean()
        np.testing.assert_allclose(model_df.importance, importance, atol=1e-7)
        assert model_df.selected.tolist() == selected_mask.tolist()
        assert model_df.sort_values("rank_no").importance.is_monotonic_decreasing
        np.testing.assert_allclose(
            model_df.mcrmse_all, split.linear_error(slice(None), penalty)
        )
        np.testing.assert_allclose(
            model_df.mcrmse_selected, split.linear_error(selected_mask, penalty)
        )


def test_selection_by_lasso_keeps_features_with_any_nonzero_weight(spark, odd_dir):
    lasso_df = fits.lasso_fit(spark, odd_dir).toPandas()
    importance = np.abs(np.stack(lasso_df.weights)).sum(axis=0)
    result = selection.select_by_lasso(spark, odd_dir).toPandas()
    np.testing.assert_allclose(result.importance, importance)
    assert result.selected.tolist() == (importance >= 1e-5).tolist()
    np.testing.assert_allclose(result.mcrmse_all, lasso_df.rmse.mean())
    np.testing.assert_allclose(result.mcrmse_selected, result.mcrmse_all, rtol=1e-3)


def test_k_best_sweep(spark, odd_dir, split):
    relevance = np.abs(split.standardised().x.T @ (split.y - split.y.mean(axis=0)))
    order = np.argsort(-relevance, axis=0)
    rows = selection.k_best_sweep_linear(spark, odd_dir).collect()
    for row in rows:
        assert row.features == sorted(
            {ARCHIVE_FEATURES[i] for i in order[: row.k].ravel()}
        )
        assert row.mcrmse == pytest.approx(split.linear_error(places(row.features)))
    assert [row.k for row in rows if row.best] == [
        min(rows, key=lambda row: row.mcrmse).k
    ]


def test_forward_selection(spark, odd_dir, split):
    result = selection.forward_selection(spark, odd_dir).toPandas()
    folds = split_hashes(split.ids, 1) % 5
    for model, penalty, size_range in (
        ("least_squares", 0, (1, 64)),
        ("ridge", 1, (7, 39)),
    ):
        model_df = result[result.model == model].set_index("k")
        order = places(model_df.added)
        candidates = [[*order[:2], idx] for idx in order[2:]]
        min_error = min(
            cv_error(split.x[:, columns], split.y, folds, penalty)
            for columns in candidates
        )
        assert sorted(order) == list(range(64)) and model_df.cv_mcrmse[
            3
        ] == pytest.approx(min_error)
        assert model_df.mcrmse[30] == pytest.approx(
            split.linear_error(order[:30], penalty)
        )
        assert model_df.index[model_df.best].tolist() == [
            model_df.mcrmse.loc[slice(*size_range)].idxmin()
        ]


def test_backward_elimination(spark, odd_dir, split):
    result = selection.backward_elimination(spark, odd_dir).toPandas()
    for model, penalty in (("least_squares", 0), ("ridge", 1)):
        model_df = result[result.model == model].set_index("k").sort_index()
        assert model_df.removed[64] is None
        assert {*model_df.features[9], model_df.removed[9]} == set(
            model_df.features[10]
        )
        errors = [
            cv_error(
                split.x[:, np.delete(places(model_df.features[10]), i)],
                split.y,
                folds,
                penalty,
            )
            for folds in [split_hashes(split.ids, 1) % 5]
            for i in range(10)
        ]
        assert model_df.cv_mcrmse[9] == pytest.approx(min(errors))
        assert model_df.index[model_df.best].tolist() == [
            model_df.mcrmse.loc[:40].idxmin()
        ]


def test_study_exports_best_feature_set(spark, odd_dir, split, tmp_path):
    rows = selection.feature_selection_study(spark, odd_dir, str(tmp_path)).collect()
    assert len({(row.method, row.model) for row in rows}) == 11
    assert [row.winner for row in rows] == [True] + [False] * 10
    assert [row.mcrmse for row in rows] == sorted(row.mcrmse for row in rows)
    for row in rows:
        if row.model != "lasso":
            expected = split.linear_error(
                places(row.features), float(row.model == "ridge")
            )
            assert row.mcrmse == pytest.approx(expected)
    exported_df = store.read_published(
        spark, f"{tmp_path}/selection_study", "final_features"
    )
    assert exported_df.columns == ["text_id", *SCORES, *rows[0].features]
