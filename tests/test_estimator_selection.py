"""Tests for feature selection with custom estimators and for saving tuned pipelines."""

import json

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import LinearRegression

from inkgrade.models.dataset import Dataset
from inkgrade.pipelines.selection import select_by_importance, select_stepwise
from inkgrade.pipelines.tuning import bench
from inkgrade.plans import estimators
from inkgrade.sources import store
from inkgrade.sources.schemas import ARCHIVE_FEATURES, SCORES
from tests.brute_force import TrainTestSplit, linear_error, rmse
from tests.comparing import table
from tests.test_pipelines import ConstantEstimator, make_poisson_error_fn
from tests.test_support_vectors import cross_validated


def poisson_mcrmse(*split_arrays) -> float:
    return np.mean(
        [
            make_poisson_error_fn(target, 0.01)(*split_arrays)
            for target in range(len(SCORES))
        ]
    )


def held_out_error(data_dir: str, features) -> float:
    split = TrainTestSplit.of_archive(data_dir, 100, features).standardised()
    return poisson_mcrmse(split.x, split.y, split.held_x, split.held_y)


def compute_squared_correlations(data_dir: str) -> pd.DataFrame:
    split = TrainTestSplit.of_archive(data_dir, 100).standardised()
    correlations = split.x.T @ split.y / len(split.y) / split.y.std(axis=0)
    return pd.DataFrame(correlations**2, index=ARCHIVE_FEATURES, columns=SCORES)


def test_k_best_sweep_matches_reference_fits(spark, tiny_dir):
    rows = estimators.custom_model_k_best_sweep(spark, tiny_dir).collect()
    r_squared = compute_squared_correlations(tiny_dir)
    assert [row.k for row in rows] == list(estimators.SWEEP_SIZES)
    for row in rows:
        union = sorted(
            {
                name
                for score in SCORES
                for name in r_squared[score].nlargest(row.k).index
            }
        )
        assert (row.features, row.n_features) == (union, len(union))
        assert row.mcrmse == pytest.approx(held_out_error(tiny_dir, union), rel=1e-3)
    assert [row.k for row in rows if row.best] == [
        min(rows, key=lambda row: row.mcrmse).k
    ]


def test_refits_on_features_above_mean_importance(spark, tiny_dir):
    result = (
        estimators.select_by_custom_model(spark, tiny_dir)
        .toPandas()
        .sort_values("rank_no")
    )
    assert sorted(result.feature) == sorted(ARCHIVE_FEATURES)
    assert result.importance.is_monotonic_decreasing and result.importance.iloc[-1] == 0
    mean_importance = result.importance[result.importance > 0].mean()
    assert (result.selected == (result.importance >= mean_importance)).all()
    selected = list(result.feature[result.selected])
    expected = [
        held_out_error(tiny_dir, features) for features in (ARCHIVE_FEATURES, selected)
    ]
    assert [result.mcrmse_all[0], result.mcrmse_selected[0]] == pytest.approx(
        expected, rel=1e-3
    )


def test_forward_selection_matches_manual_search(spark, tiny_dir):
    rows = estimators.custom_model_stepwise_selection(
        spark, tiny_dir, n_candidates=2
    ).collect()
    r_squared = compute_squared_correlations(tiny_dir)
    candidates = set((r_squared / (1 - r_squared)).sum(axis=1).nlargest(2).index)
    selected = []
    split = TrainTestSplit.of_archive(tiny_dir, 100).standardised()

    def cv_error(features) -> float:
        indices = [ARCHIVE_FEATURES.index(name) for name in features]
        return cross_validated(
            split,
            3,
            (1,),
            lambda x, y, x_val, y_val: poisson_mcrmse(
                x[:, indices], y, x_val[:, indices], y_val
            ),
        )

    for k, row in enumerate(rows, start=1):
        selected.append(
            min(
                candidates - set(selected), key=lambda name: cv_error([*selected, name])
            )
        )
        assert (row.k, row.changed, row.features) == (k, selected[-1], sorted(selected))
        expected = cv_error(selected), held_out_error(tiny_dir, selected)
        assert (row.cv_mcrmse, row.mcrmse) == pytest.approx(expected, rel=1e-3)
    assert len(rows) == 2
    assert [row for row in rows if row.best] == [
        min(rows, key=lambda row: row.cv_mcrmse)
    ]


def test_backward_elimination_keeps_jointly_predictive_features(spark):
    shared, signal, noise, jitter = np.random.default_rng(0).standard_normal((4, 120))
    pdf = pd.DataFrame(
        {"text_id": list(map(str, range(120))), "a": 9 * shared + signal}
    )
    pdf = pdf.assign(b=9 * shared, c=signal + noise, flat=1.0, y=signal + jitter / 10)
    schema = "text_id string, a double, b double, c double, flat double, y double"
    df = table(spark, schema, *pdf.itertuples(index=False, name=None))
    with bench(Dataset.of(df, ["a", "b", "c", "flat"], 100, targets=["y"])) as tuner:
        steps = select_stepwise(tuner, LinearRegression(), 2, forward=False)
        with pytest.raises(ValueError, match="varies"):
            tuner.restricted(["flat"])
        with pytest.raises(ValueError, match="no importances"):
            select_by_importance(tuner, ConstantEstimator()._set(maxIter=1))
    assert [step.changed for step in steps] == [None, "c"]
    assert [step.features for step in steps] == [("a", "b", "c"), ("a", "b")]
    split = TrainTestSplit.of(
        pdf.assign(**dict.fromkeys(SCORES, pdf.y)), ["a", "b"], 100
    )
    assert steps[-1].cv_mcrmse == pytest.approx(
        cross_validated(split, 3, (1,), linear_error)
    )
    assert steps[-1].mcrmse == pytest.approx(split.linear_error([0, 1]))


def test_tuned_pipeline_is_saved_and_scores_raw_essays(spark, small_dir, tmp_path):
    # regParam=1000 shrinks the model to the mean, so it should not be selected for any score.
    search = LinearRegression(), {"regParam": (1000.0, 0.1)}
    result = estimators.tuned_pipeline_scoring_job(
        spark, small_dir, str(tmp_path), search
    ).toPandas()
    result = result.set_index(["side", "text_id"], verify_integrity=True).sort_index()
    split = TrainTestSplit.of(
        pd.read_parquet(f"{small_dir}/graded_essays.parquet"), ["prompt_id"], 123
    )
    errors = rmse(result.loc["held_out"].loc[split.held_ids].to_numpy(), split.held_y)
    assert errors.mean() < 0.85 * split.baseline
    new_ids = set(pd.read_parquet(f"{small_dir}/new_essays.parquet").text_id)
    assert set(result.loc["new"].index) == new_ids and len(result) == len(
        new_ids
    ) + len(split.held_y)

    report = store.read_published(spark, f"{tmp_path}/tuned/report").collect()
    assert [row.rmse for row in report] == pytest.approx(errors)
    assert [json.loads(row.settings) for row in report] == [{"regParam": 0.1}] * len(
        SCORES
    )
