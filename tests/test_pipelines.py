"""Tests for pipeline persistence, deep forests, and hyperparameter tuning of custom estimators."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorSlicer
from pyspark.ml.param.shared import HasMaxIter, HasTol
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression

from inkgrade.__main__ import main
from inkgrade.models.dataset import Dataset
from inkgrade.models.forest import DEEP_FOREST
from inkgrade.pipelines.persistence import load_pipeline, save_pipeline
from inkgrade.pipelines.scoring import select_predictions
from inkgrade.pipelines.stages import WORD_TABLES, HashedEmbedding, LinearScorer
from inkgrade.pipelines.tuning import bench
from inkgrade.plans import estimators
from inkgrade.plans.inputs import graded_essays
from inkgrade.sources import store
from inkgrade.sources.schemas import SCORES
from inkgrade.sources.tables import CSV_OPTIONS, MissingInputError
from tests.brute_force import (
    TrainTestSplit,
    hashed_embedding,
    linear_error,
    rmse,
    predict_svr,
)
from tests.comparing import table
from tests.test_support_vectors import cross_validated


class ConstantEstimator(Estimator, HasMaxIter, HasTol):
    """Custom estimator stub that always predicts ``maxIter`` and ignores ``tol``."""

    def _fit(self, dataset):
        return SQLTransformer(
            statement=f"SELECT *, {self.getMaxIter()}D AS prediction FROM __THIS__"
        )


def make_poisson_error_fn(target: int, penalty: float):
    """Return a function that fits L2-penalised Poisson regression by Newton's method and computes its RMSE."""

    def compute_error(x, y, x_val, y_val) -> float:
        design = np.column_stack([np.ones(len(x)), x])
        y = y[:, target]
        ridge = penalty * y.sum() * (np.arange(design.shape[1]) > 0)
        coefficients = np.log(y.mean()) * (ridge == 0)
        for _ in range(25):
            mean = np.exp(design @ coefficients)
            gradient = design.T @ (mean - y) + ridge * coefficients
            coefficients -= np.linalg.solve(
                (design.T * mean) @ design + np.diag(ridge), gradient
            )
        return rmse(
            np.exp(coefficients[0] + x_val @ coefficients[1:]), y_val[:, target]
        )

    return compute_error


def test_tuning_matches_manual_cross_validation(spark, tiny_dir):
    poisson = GeneralizedLinearRegression(family="poisson", link="log")
    searches = {"mine": (poisson, {"regParam": (0.01, 1.0)})}
    rows = estimators.custom_model_tuning_job(
        spark, tiny_dir, searches=searches
    ).collect()
    split = TrainTestSplit.of_archive(tiny_dir, seed=123).standardised()
    best_rows = [row for row in rows if row.best]
    assert len(rows) == 12 and [row.score for row in best_rows] == list(SCORES)
    for row in rows:
        error_fn = make_poisson_error_fn(SCORES.index(row.score), row.setting)
        assert row.cv_rmse == pytest.approx(
            cross_validated(split, 3, (1,), error_fn), rel=1e-3
        )
        assert row.best == (
            row.cv_rmse == min(r.cv_rmse for r in rows if r.score == row.score)
        )
        expected_rmse = pytest.approx(
            error_fn(split.x, split.y, split.held_x, split.held_y), rel=1e-3
        )
        expected_mcrmse = pytest.approx(
            np.mean([best_row.rmse for best_row in best_rows])
        )
        assert (row.rmse, row.mcrmse) == (
            (expected_rmse, expected_mcrmse) if row.best else (None, None)
        )


def test_custom_estimator_tuning_skips_empty_folds(spark):
    df = table(
        spark, "text_id string, a double, y double", *((str(n), n, 3) for n in range(4))
    )
    with bench(Dataset.of(df, ["a"], None, targets=["y"]), n_folds=9) as tuner:
        result = tuner.tune(ConstantEstimator(), {"maxIter": (1, 4), "tol": (0.2, 0.1)})
    assert 2 <= tuner.n_folds <= 4 and np.isnan(result.mcrmse)
    assert [
        (*trial.settings.values(), trial.cv_rmse, trial.best)
        for trial in result.candidates
    ] == [
        (1, 0.2, pytest.approx(2), False),
        (1, 0.1, pytest.approx(2), False),
        (4, 0.2, pytest.approx(1), True),
        (4, 0.1, pytest.approx(1), False),
    ]


def test_model_comparison_accepts_pipeline_as_candidate(spark, tiny_dir):
    slicer = VectorSlicer(inputCol="features", outputCol="few", indices=[3, 11, 16])
    pipeline = Pipeline(stages=[slicer, LinearRegression(featuresCol="few")])
    rows = estimators.custom_model_comparison(
        spark, tiny_dir, {"few": pipeline}
    ).collect()
    split = TrainTestSplit.of_archive(tiny_dir, seed=100)
    x = split.x[:, [3, 11, 16]]
    held_x = split.held_x[:, [3, 11, 16]]
    assert [(row.score, row.n_held_out) for row in rows] == [
        (s, len(held_x)) for s in SCORES
    ]
    assert rows[0].mcrmse == pytest.approx(
        linear_error(x, split.y, held_x, split.held_y)
    )


def test_saved_linear_pipeline_matches_reference_on_raw_text(spark, odd_dir, tmp_path):
    essays_df = graded_essays(spark, odd_dir, "full_text", *SCORES)
    model = Pipeline(stages=[HashedEmbedding(8, [1]), LinearScorer()]).fit(essays_df)
    with pytest.raises(MissingInputError):
        load_pipeline(spark, str(tmp_path))
    save_pipeline(spark, PipelineModel([HashedEmbedding()]), str(tmp_path))
    save_pipeline(spark, model, str(tmp_path))
    texts_df = essays_df.select("text_id", "full_text")
    predictions = select_predictions(
        load_pipeline(spark, str(tmp_path)).transform(texts_df), "text_id"
    ).collect()
    assert sorted(predictions) == sorted(
        select_predictions(model.transform(essays_df), "text_id").collect()
    )

    pdf = essays_df.toPandas()
    x = np.stack([hashed_embedding(text, 8, [1]) for text in pdf.full_text])
    has_scores = np.isfinite(pdf[list(SCORES)]).all(axis=1).to_numpy()
    x = (x - x[has_scores].mean(axis=0)) / x[has_scores].std(axis=0)
    expected = predict_svr(
        x[has_scores], pdf.syntax[has_scores].to_numpy(), x, 0.1, 0.4
    )
    actual = {row.text_id: row.syntax for row in predictions}
    np.testing.assert_allclose(pdf.text_id.map(actual), expected, atol=0.02)


def test_saved_deep_forest_pipeline_is_self_contained(spark, small_dir, tmp_path):
    input_paths = [
        tmp_path / f"{name}.parquet"
        for name in ("graded_essays", "new_essays", *WORD_TABLES)
    ]
    for link in input_paths:
        link.symlink_to(f"{small_dir}/{link.name}")
    settings = replace(DEEP_FOREST, n_trees=10, checkpoint_passes=4)
    work_dir = f"{tmp_path}/work"
    result = estimators.deep_forest_scoring_job(
        spark, str(tmp_path), work_dir, settings
    ).toPandas()
    result = result.set_index(["origin", "side", "text_id"]).sort_index()
    pd.testing.assert_frame_equal(
        result.loc["trained"], result.loc["loaded"], check_exact=True
    )

    split = TrainTestSplit.of(pd.read_parquet(input_paths[0]), ["prompt_id"], seed=100)
    train_rmse = rmse(result.loc["loaded", "train"].loc[split.ids].to_numpy(), split.y)
    held_out_rmse = rmse(
        result.loc["loaded", "held_out"].loc[split.held_ids].to_numpy(), split.held_y
    )
    assert train_rmse.mean() / 0.7 <= held_out_rmse.mean() <= 0.85 * split.baseline
    report = store.read_published(spark, f"{work_dir}/deep_forest/report").collect()
    assert [row.rmse for row in report] == pytest.approx(held_out_rmse)
    assert {row.depth for row in report} == {DEEP_FOREST.max_depth}

    for link in input_paths:
        link.unlink()
    args = (
        f"{work_dir}/deep_forest/pipeline",
        f"{small_dir}/new_essays.parquet",
        f"{tmp_path}/later",
    )
    assert main(["apply", *args]) == 0
    output_dir = store.get_latest_version_path(spark, f"{tmp_path}/later/predictions")
    cli_predictions = (
        spark.read.options(**CSV_OPTIONS)
        .csv(output_dir)
        .toPandas()
        .set_index("text_id")
    )
    np.testing.assert_allclose(
        cli_predictions.sort_index().astype(float), result.loc["trained", "new"]
    )
