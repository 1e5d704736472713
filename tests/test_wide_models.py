"""Test hashed embeddings, sketched kernels and the gradient solver against exact models."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from inkgrade.models import specs, wide_svr
from inkgrade.models.dataset import Block, Dataset, NoTrainingEssaysError
from inkgrade.models.scorer import Scorer, StaleModelsError
from inkgrade.models.specs import Svr
from inkgrade.models.tensor_sketch import TensorSketch
from inkgrade.models.training import train
from inkgrade.models.wide_svr import SvrProblem, WideBasis, WideSvr
from inkgrade.operators.hashed_grams import HashedEncoder
from inkgrade.plans import fits, jobs
from inkgrade.sources import store
from inkgrade.sources.schemas import SCORES
from inkgrade.sources.tables import CSV_OPTIONS
from tests.brute_force import (
    TrainTestSplit,
    solve_svr_exact,
    hashed_embedding,
    predict_kernel_svr,
    rmse,
    svr_objective,
)
from tests.comparing import create_essays_df, table
from tests.test_support_vectors import (
    cross_validated,
    load_embedding_split,
    make_svr_error_fn,
)

EPSILONS = np.array([spec.epsilon for spec in specs.EMBEDDING_MODELS.values()])


class FakeDataset:
    """In-memory Dataset stub that records how many values each pass would send to the driver."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        self.features, self.sent = range(x.shape[1]), []
        self._block = Block(x, y, np.zeros(len(x), bool), np.empty((len(x), 0)))

    def reduce(self, summarise, n_doubles, **kwargs) -> dict:
        summaries = dict(summarise(self._block))
        self.sent.append(
            sum(np.size(part) for summary in summaries.values() for part in summary)
        )
        return summaries


def make_anisotropic_vectors(n: int, dim: int) -> np.ndarray:
    vectors = 1.5 + np.random.default_rng(dim).normal(size=(n, dim))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.fixture(scope="module")
def hashed(small_dir) -> TrainTestSplit:
    essays = pd.read_parquet(f"{small_dir}/graded_essays.parquet")
    split = TrainTestSplit.of(
        essays.assign(x=list(map(hashed_embedding, essays.full_text))), "x", seed=123
    )
    assert len(split.x) > 500
    return split


def test_hashed_encoder_supports_custom_dimension_and_ngram_lengths(spark):
    texts = [
        None,
        " \n",
        "It's  OK,\nit's ok.",
        "it's ok , IT'S ok .",
        "ab " * 3000,
        "é😀日本",
    ]
    encoded_df = HashedEncoder(37, (3, 1)).encode(create_essays_df(spark, texts))
    rows = sorted(encoded_df.collect())
    assert [row.n_tokens for row in rows] == [0, 0, 6, 6, 3000, 3]
    expected = [hashed_embedding(text, 37, (1, 3)) for text in texts]
    np.testing.assert_allclose([row.embedding for row in rows], expected, atol=1e-15)
    assert rows[2].embedding == rows[3].embedding and not any(rows[1].embedding)
    plan = encoded_df._jdf.queryExecution().executedPlan().toString()
    assert not any(operator in plan for operator in ("Exchange", "Python", "Join"))


@pytest.mark.parametrize(("n_inputs", "degree"), [(20, 2), (20, 5), (3000, 3)])
def test_tensor_sketch_approximates_kernel_and_preserves_diagonal(n_inputs, degree):
    x = np.vstack([make_anisotropic_vectors(150, n_inputs), np.zeros(n_inputs)])
    kernel, errors = (x @ x.T) ** degree, []
    for sketch_dim in (128, 8192):
        sketch = TensorSketch.calibrated(x[:50], degree, sketch_dim)
        features = sketch(x)
        np.testing.assert_allclose(
            (features**2).sum(axis=1) + sketch.remainder(x), kernel.diagonal()
        )
        np.testing.assert_array_equal(features[70:73], sketch(x[70:73]))
        unscaled = replace(sketch, share=1.0)(x)
        errors.append(np.sqrt(np.square(unscaled @ unscaled.T - kernel).mean()))
    assert errors[1] < errors[0] / 5 and errors[1] < 0.01


def test_gradient_solver_converges_to_exact_minimum_on_edge_cases():
    rng = np.random.default_rng(1)
    x = rng.standard_t(3, (120, 30)) * np.logspace(-1, 1, 30) + 50
    x[:, 0], x[:, 1] = 7, x[:, 2]
    noisy_target = (x[:, 20] - 44 + rng.normal(size=120)).round().clip(2, 10) / 2
    y = np.column_stack(
        [noisy_target, np.full(120, 3.0), 1 + 4.0 * (rng.random(120) < 0.05)]
    )
    params = [(1e-9, 0.1), (0.01, 0.0), (0.1, 0.3), (1.0, 0.1), (0.1, 5.0)]
    data = FakeDataset(x, y)
    problems = [SvrProblem(0, None, t, *p) for t in range(3) for p in params]
    for (*_, target, c, epsilon, _), fit in (
        WideSvr(data, {0: WideBasis()}).fit(problems).items()
    ):
        objective = svr_objective(
            x, y[:, target], fit.intercept, fit.weights, c, epsilon
        )
        assert fit.objective == pytest.approx(objective, abs=1e-9 * c)
        if c > 1e-9:
            min_objective = solve_svr_exact(x - 50, y[:, target], c, epsilon)[2]
            assert objective == pytest.approx(min_objective, rel=1e-3, abs=1e-6)
    assert max(data.sent) <= len(problems) * (30 + 5)


def test_concurrent_fits_are_limited_and_non_convergence_raises(monkeypatch):
    x = make_anisotropic_vectors(80, 40)
    data = FakeDataset(x, 9 * x[:, :1])
    problems = [SvrProblem(0, None, 0, c, 0.1) for c in range(1, 8)]
    expected = WideSvr(data, {0: WideBasis()}).fit(problems)
    monkeypatch.setattr(wide_svr, "WEIGHTS_AT_ONCE", 40)
    data.sent.clear()
    for problem, fit in WideSvr(data, {0: WideBasis()}).fit(problems).items():
        assert fit.objective == pytest.approx(expected.pop(problem).objective, rel=1e-3)
    assert not expected and max(data.sent) <= 2 * (40 + 5)
    monkeypatch.setattr(wide_svr, "MAX_PASSES", 3)
    with pytest.raises(ArithmeticError, match="missed the tolerance"):
        WideSvr(data, {0: WideBasis()}).fit(problems)


def test_grid_search_with_gradient_solver_matches_exact_cross_validation(
    spark, small_blocks
):
    x = make_anisotropic_vectors(90, 6)
    noise = np.random.default_rng(2).normal(size=90)
    pdf = pd.DataFrame(x, columns=list("abcdef")).assign(
        text_id=list(map(str, range(90)))
    )
    pdf = pdf.assign(**dict.fromkeys(SCORES, 4 * x[:, 0] + noise / 2))
    models = {"syntax": Svr(1.0, 0.1)}
    grid = {"c": (0.02, 0.5)}
    training = replace(
        specs.EMBEDDING_SEARCH, models=models, svr_grid=grid, wide_above=0
    )
    data = Dataset.of(
        spark.createDataFrame(pdf).coalesce(2), list("abcdef"), 123
    ).materialized()
    trained = train(data, training)
    split = TrainTestSplit.of(pdf, list("abcdef"), 123)
    expected = [
        cross_validated(split, 3, (1,), make_svr_error_fn("syntax", c, 0.1))
        for c in grid["c"]
    ]
    assert [trial.cv_rmse for trial in trained.trials] == pytest.approx(
        expected, rel=0.01
    )
    refit_rmse = make_svr_error_fn("syntax", 0.5, 0.1)(
        split.x, split.y, split.held_x, split.held_y
    )
    assert trained.rmse["syntax"] == pytest.approx(refit_rmse, rel=0.01)
    assert (trained.n_train, trained.n_held_out) == (len(split.x), len(split.held_x))


def test_wide_models_raise_on_empty_training_set(spark):
    empty_df = table(
        spark, f"text_id string, a double, {', '.join(f'{s} double' for s in SCORES)}"
    )
    training = replace(
        specs.EMBEDDING_TRAINING, models={"syntax": Svr(1.0, 0.1)}, wide_above=0
    )
    with pytest.raises(NoTrainingEssaysError):
        train(Dataset.of(empty_df, ["a"], 123), training)


def test_wide_fits_match_exact_models(spark, small_dir, hashed):
    rows = fits.wide_svr_fit(spark, small_dir).collect()
    assert len({(row.score, row.kernel, row.c) for row in rows}) == len(rows) == 36
    assert {(row.n_train, row.n_held_out) for row in rows} == {
        (len(hashed.x), len(hashed.held_x))
    }
    for c in (0.1, 1.0, 10.0):
        linear_rows, cubic_rows = (
            [r for r in rows if (r.kernel, r.c) == (k, c)] for k in ("linear", "poly")
        )
        exact = predict_kernel_svr(hashed.x, hashed.y, hashed.held_x, c, EPSILONS, 3)
        assert cubic_rows[0].mcrmse == pytest.approx(
            rmse(exact, hashed.held_y).mean(), rel=0.02
        )
        assert {(row.intercept, row.weights, row.objective) for row in cubic_rows} == {
            (None,) * 3
        }

        basis_preds = predict_kernel_svr(
            hashed.x, hashed.y, np.eye(1025, 1024), c, EPSILONS, 1
        )
        for t, row in enumerate(linear_rows):
            train_xy = hashed.x, hashed.y[:, t]
            intercept = basis_preds[-1, t]
            weights = basis_preds[:-1, t] - basis_preds[-1, t]
            min_objective = svr_objective(*train_xy, intercept, weights, c, EPSILONS[t])
            objective = svr_objective(
                *train_xy, row.intercept, row.weights, c, EPSILONS[t]
            )
            assert (
                row.objective == pytest.approx(objective)
                and objective <= 1.001 * min_objective
            )
            predictions = row.intercept + hashed.held_x @ row.weights
            assert row.rmse == pytest.approx(rmse(predictions, hashed.held_y[:, t]))


def test_sketched_models_on_low_dimensional_embeddings_match_exact_models(
    spark, small_dir
):
    split = load_embedding_split(small_dir)
    grid = {"kernel": ("poly",), "c": (1.0,)}
    training = replace(specs.KERNEL_COMPARISON, svr_grid=grid)
    rows = fits.sketched_kernel_comparison(spark, small_dir, training).collect()
    exact = rmse(
        predict_kernel_svr(split.x, split.y, split.held_x, 1.0, EPSILONS, 3),
        split.held_y,
    )
    assert [row.rmse for row in rows] == pytest.approx(exact, rel=0.02)


def test_hashed_embedding_scoring_approximates_exact_models_and_saves_outputs(
    spark, small_dir, hashed, tmp_path
):
    for name in ("graded_essays", "new_essays"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{small_dir}/{name}.parquet")
    result = jobs.hashed_embedding_scoring_job(
        spark, str(tmp_path), f"{tmp_path}/work"
    ).toPandas()
    held_out, new = (
        result[result.side == side].set_index("text_id") for side in ("held_out", "new")
    )
    submissions = pd.read_parquet(f"{small_dir}/new_essays.parquet")
    submissions = submissions.sort_values(["submitted_at", "submission_id"])
    texts = (
        submissions.drop_duplicates("text_id", keep="last")
        .set_index("text_id")
        .full_text
    )

    predictions = held_out.loc[hashed.held_ids, list(SCORES)].to_numpy()
    assert rmse(predictions, hashed.held_y).mean() <= 0.85 * hashed.baseline
    inputs = np.vstack([hashed.held_x, *map(hashed_embedding, texts)])
    exact = predict_kernel_svr(hashed.x, hashed.y, inputs, 1.0, EPSILONS, 3)
    predictions = np.vstack([predictions, new.loc[texts.index, list(SCORES)]])
    assert len(predictions) == len(result)
    assert min(np.corrcoef(a, b)[0, 1] for a, b in zip(predictions.T, exact.T)) > 0.99

    work_dir = f"{tmp_path}/work/embeddings"
    saved_scorer = Scorer.load(spark, f"{work_dir}/models", SCORES)
    embeddings_df = store.read_published(spark, f"{work_dir}/new").repartition(3)
    rescored = (
        saved_scorer.score(embeddings_df, "embedding", "text_id")
        .toPandas()
        .set_index("text_id")
    )
    np.testing.assert_array_equal(rescored.loc[new.index], new[list(SCORES)])
    csv_df = spark.read.options(**CSV_OPTIONS).csv(
        store.get_latest_version_path(spark, f"{work_dir}/predictions")
    )
    assert (csv_df.count(), csv_df.columns) == (len(new), ["text_id", *SCORES])
    with pytest.raises(StaleModelsError):
        saved_scorer.require_inputs(HashedEncoder(gram_lengths=(1,)).name)


def test_wide_grid_search_matches_exact_cross_validation_and_saves_best_models(
    spark, tiny_dir, tmp_path
):
    training = replace(
        specs.WIDE_SEARCH, svr_grid={"kernel": ("linear", "poly"), "c": (0.1, 1.0)}
    )
    rows = fits.hashed_embedding_grid_search(
        spark, tiny_dir, str(tmp_path), None, training
    ).collect()
    essays = pd.read_parquet(f"{tiny_dir}/graded_essays.parquet")
    split = TrainTestSplit.of(
        essays.assign(x=list(map(hashed_embedding, essays.full_text))), "x", seed=123
    )

    def compute_exact_cv_rmse(row) -> float:
        score_idx = [SCORES.index(row.score)]
        degree = row.degree if row.kernel == "poly" else 1

        def error_fn(x, y, test_x, test_y) -> float:
            predictions = predict_kernel_svr(
                x, y[:, score_idx], test_x, row.c, EPSILONS[score_idx], degree
            )
            return rmse(predictions, test_y[:, score_idx]).item()

        return cross_validated(split, 3, (1,), error_fn)

    assert len(rows) == 24
    assert [row.cv_rmse for row in rows] == pytest.approx(
        list(map(compute_exact_cv_rmse, rows)), rel=0.02
    )
    best = {row.score: row for row in rows if row.best}
    assert all(best[row.score].cv_rmse <= row.cv_rmse for row in rows)
    saved_models = Scorer.load(spark, f"{tmp_path}/embeddings/models", SCORES).models
    assert [saved_models[s].sketch is None for s in SCORES] == [
        best[s].kernel == "linear" for s in SCORES
    ]
