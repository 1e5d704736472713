"""Test SVR fits and grid searches against an exact solver of the dual problem."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from inkgrade.models import specs, svr
from inkgrade.models.dataset import Dataset
from inkgrade.models.specs import ElasticNet, Svr
from inkgrade.models.training import train
from inkgrade.plans import fits, selection, vectors_sql
from inkgrade.sources.schemas import ARCHIVE_FEATURES, SCORES
from tests.brute_force import (
    TrainTestSplit,
    split_hashes,
    solve_svr_exact,
    kernel_coordinates,
    predict_kernel_svr,
    linear_error,
    rmse,
    svr_objective,
    predict_svr,
)
from tests.comparing import run_sql


@pytest.fixture(scope="module")
def awkward() -> pd.DataFrame:
    """Edge-case data: heavy-tailed, sparse, duplicate and constant features, and a constant score."""
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"a": rng.standard_t(2, 90) / 3, "b": rng.normal(size=90)})
    pdf = pdf.assign(rare=1.0 * (rng.random(90) < 0.05), twin=pdf.b, flat=0.5)
    for score in SCORES:
        pdf[score] = (6 + 2 * pdf.b + pdf.b**2 + rng.normal(size=90)).round().clip(
            2, 10
        ) / 2
    return pdf.assign(conventions=3.0, text_id=[f"essay{i}" for i in range(90)])


EDGE_CASE_FEATURES = ("a", "b", "rare", "twin", "flat")


def cross_validated(split: TrainTestSplit, n_folds: int, repeats, error_fn) -> float:
    masks = [
        split_hashes(split.ids, r) % n_folds == fold
        for r in repeats
        for fold in range(n_folds)
    ]
    return np.mean(
        [error_fn(split.x[~m], split.y[~m], split.x[m], split.y[m]) for m in masks]
    )


def make_svr_error_fn(score: str, c: float, epsilon: float, degree: int = 1):
    score_idx = SCORES.index(score)

    def error_fn(x, y, test_x, test_y) -> float:
        return rmse(
            predict_svr(x, y[:, score_idx], test_x, c, epsilon, degree),
            test_y[:, score_idx],
        )

    return error_fn


def test_linear_and_kernel_models_converge_to_exact_minimum(spark, awkward):
    models = {
        "cohesion": Svr(10.0, 0.1),
        "syntax": Svr(0.01, 0.0),
        "vocabulary": Svr(1.0, 0.2, "poly", degree=2),
        "phraseology": Svr(5.0, 0.3, "poly", degree=3, gamma=0.5),
        "conventions": Svr(1.0, 0.1),
    }
    data = Dataset.of(spark.createDataFrame(awkward), EDGE_CASE_FEATURES, seed=123)
    trained = train(data, replace(specs.EMBEDDING_TRAINING, models=models))
    predictions = (
        trained.scorer.score(data.rows, "x", "text_id").toPandas().set_index("text_id")
    )
    split = TrainTestSplit.of(awkward, EDGE_CASE_FEATURES, seed=123)
    for score, spec in models.items():
        x = kernel_coordinates((spec.gamma * split.x @ split.x.T) ** spec.power)
        y = split.y[:, SCORES.index(score)]
        intercept, weights, min_objective = solve_svr_exact(x, y, spec.c, spec.epsilon)
        assert trained.objective[score] == pytest.approx(
            min_objective, rel=2e-4, abs=1e-6
        ), score
        np.testing.assert_allclose(
            predictions[score][split.ids], intercept + x @ weights, atol=0.02
        )


def test_grid_search_matches_exact_cross_validation_and_refits_best_model(
    spark, awkward, small_blocks
):
    training = replace(
        specs.FEATURE_TRAINING,
        models={"cohesion": ElasticNet(1.0, 0.0), "syntax": Svr(1.0, 0.1)},
        elastic_net_grid={"alpha": (5.0, 0.01)},
        svr_grid={"c": (0.02, 1.0), "epsilon": (0.1, 0.4)},
        n_folds=3,
        n_repeats=2,
        grid_search=True,
    )
    trained = train(
        Dataset.of(spark.createDataFrame(awkward), EDGE_CASE_FEATURES, 123), training
    )
    split = TrainTestSplit.of(awkward, EDGE_CASE_FEATURES, seed=123).standardised()

    def make_ridge_error_fn(alpha: float):
        return lambda x, y, test_x, test_y: linear_error(
            x, y[:, :1], test_x, test_y[:, :1], alpha * len(x)
        )

    error_fns = [make_ridge_error_fn(5.0), make_ridge_error_fn(0.01)]
    error_fns += [
        make_svr_error_fn("syntax", c, epsilon)
        for c in (0.02, 1.0)
        for epsilon in (0.1, 0.4)
    ]
    expected = [cross_validated(split, 3, (1, 2), error_fn) for error_fn in error_fns]
    assert [trial.cv_rmse for trial in trained.trials] == pytest.approx(
        expected, rel=3e-3
    )
    for score in training.models:
        trials = [trial for trial in trained.trials if trial.score == score]
        best = min(trials, key=lambda trial: trial.cv_rmse)
        assert [trial for trial in trials if trial.best] == [best]
        assert trained.specs[score] == best.spec


def test_linear_svr_fit_converges_to_exact_minimum(spark, odd_dir):
    split = TrainTestSplit.of_archive(odd_dir, seed=123).standardised()
    rows = fits.linear_svr_fit(spark, odd_dir).collect()
    assert [row.score for row in rows] == list(SCORES[1:])
    for row, y, test_y in zip(rows, split.y.T[1:], split.held_y.T[1:], strict=True):
        params = (0.4, 0.3) if row.score in ("grammar", "conventions") else (0.1, 0.4)
        objective = svr_objective(split.x, y, row.intercept, row.weights, *params)
        assert row.objective == pytest.approx(objective)
        assert objective == pytest.approx(
            solve_svr_exact(split.x, y, *params)[2], rel=1e-4
        )
        assert row.rmse == pytest.approx(
            rmse(row.intercept + split.held_x @ row.weights, test_y)
        )


def test_sweep_on_unscaled_features_matches_exact_fits(spark, odd_dir):
    split = TrainTestSplit.of_archive(odd_dir, seed=100)
    rows = selection.k_best_sweep_svr(spark, odd_dir).collect()
    assert [row.k for row in rows if row.best] == [
        min(rows, key=lambda row: row.mcrmse).k
    ]
    for row in (rows[0], rows[19], rows[63]):
        columns = [ARCHIVE_FEATURES.index(name) for name in row.features]
        x, test_x = (
            (matrix - split.x.mean(axis=0))[:, columns]
            for matrix in (split.x, split.held_x)
        )
        errors = [
            make_svr_error_fn(score, 1, 0.1)(x, split.y, test_x, split.held_y)
            for score in SCORES
        ]
        assert row.mcrmse == pytest.approx(np.mean(errors), rel=3e-3)


def load_embedding_split(data_dir: str) -> TrainTestSplit:
    pdf = run_sql(vectors_sql.UNIT_EMBEDDINGS_WITH_SCORES, data_dir).to_pandas()
    return TrainTestSplit.of(pdf, "embedding", seed=123)


def test_landmark_kernel_models_approximate_exact_models(spark, small_dir):
    split = load_embedding_split(small_dir)
    result = (
        fits.poly_svr_fit(spark, small_dir)
        .toPandas()
        .pivot(index="text_id", columns="score")
    )
    actual = result["actual"].loc[split.held_ids, list(SCORES)]
    predicted = result["predicted"].loc[split.held_ids, list(SCORES)]
    np.testing.assert_array_equal(actual, split.held_y)
    assert rmse(predicted.to_numpy(), split.held_y).mean() <= 0.85 * split.baseline
    exact = predict_svr(
        split.x, split.y[:, 3], split.held_x, c=1, epsilon=0.3, degree=5
    )
    assert np.corrcoef(predicted.phraseology, exact)[0, 1] > 0.95


def test_embedding_grid_search_covers_full_grid(spark, odd_dir):
    split = load_embedding_split(odd_dir)
    rows = fits.embedding_grid_search(spark, odd_dir).collect()
    assert len(rows) == 6 * 288 and sum(row.best for row in rows) == 6
    assert rows[3][:7] == ("cohesion", 4, 0.1, 2, 0.1, 0.1, "linear")
    for row in rows[::47]:
        degree = row.degree if row.kernel == "poly" else 1
        c = row.c * row.gamma**degree if row.kernel == "poly" else row.c
        exact = cross_validated(
            split, 3, (1,), make_svr_error_fn(row.score, c, row.epsilon, degree)
        )
        assert row.cv_rmse == pytest.approx(
            exact, rel=0.005 if row.kernel == "linear" else 0.15
        )


def test_grid_search_on_many_essays_approximates_exact_fits_at_large_c(
    spark, small_dir
):
    split = load_embedding_split(small_dir)
    assert len(split.x) > 500
    models = {"cohesion": specs.EMBEDDING_MODELS["cohesion"]}
    grid = {"c": (1.0, 10.0), "degree": (2, 3, 5), "epsilon": (0.1,)}
    training = replace(specs.EMBEDDING_SEARCH, models=models, svr_grid=grid)
    for row in fits.embedding_grid_search(
        spark, small_dir, training=training
    ).collect():

        def error_fn(x, y, test_x, test_y, row=row) -> float:
            return rmse(
                predict_kernel_svr(x, y[:, :1], test_x, row.c, 0.1, row.degree),
                test_y[:, :1],
            )

        assert row.cv_rmse == pytest.approx(
            cross_validated(split, 3, (1,), error_fn), rel=0.05
        ), row


def test_replay_history_is_bounded_and_non_convergence_raises(
    spark, awkward, monkeypatch
):
    history_sizes = []
    original_newton_pass = svr._newton_pass

    def spy_newton_pass(data, descents, n_rows):
        history_sizes.append(len(descents[0, 0].visits))
        return original_newton_pass(data, descents, n_rows)

    monkeypatch.setattr(svr, "_newton_pass", spy_newton_pass)
    monkeypatch.setattr(svr, "MAX_PASSES", 8)
    data = Dataset.of(
        spark.createDataFrame(awkward), EDGE_CASE_FEATURES, seed=123
    ).materialized()
    with pytest.raises(ArithmeticError, match="missed the tolerance"):
        svr.fit_svr(
            data,
            [svr.SvrGroup(data.moments().train, [(0, 10.0, 0.1)], tolerance=1e-12)],
        )
    assert history_sizes == [1, 2, 3, 4, 5, 6, 6, 6]
