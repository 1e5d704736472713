"""Tests comparing studies and scoring on text and TF-IDF features with single-node fits."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from inkgrade.__main__ import main
from inkgrade.models import sparse_selection
from inkgrade.models.scorer import Scorer
from inkgrade.operators.features import SCALAR_FEATURES, feature_names
from inkgrade.plans import fits, jobs, jobs_sql, selection, tags_sql
from inkgrade.plans.inputs_sql import LATEST_SUBMISSIONS, bind_essays
from inkgrade.sources import store
from inkgrade.sources.list_files import read_tag_pairs
from inkgrade.sources.schemas import SCORES
from inkgrade.sources.tables import MissingInputError
from inkgrade.study import run_study_on_file
from tests.brute_force import (
    TrainTestSplit,
    split_hashes,
    linear_error,
    ridge,
    predict_svr,
    tfidf,
    zero_filled,
)
from tests.comparing import run_sql

FEATURE_NAMES = list(feature_names())


@pytest.fixture(scope="module")
def graded(odd_dir) -> pd.DataFrame:
    texts = pd.read_parquet(
        f"{odd_dir}/graded_essays.parquet", columns=["text_id", "full_text"]
    )
    return (
        run_sql(jobs_sql.FEATURE_TABLE_BUILD, odd_dir)
        .to_pandas()
        .merge(texts.drop_duplicates())
    )


@pytest.fixture(scope="module")
def new(odd_dir) -> pd.DataFrame:
    texts = run_sql(
        f"SELECT text_id, full_text FROM {LATEST_SUBMISSIONS}", odd_dir
    ).to_pandas()
    features = run_sql(
        bind_essays(LATEST_SUBMISSIONS, jobs_sql.FEATURES_OF_ESSAYS), odd_dir
    )
    return features.to_pandas().merge(texts)


@pytest.fixture(scope="module")
def work_dir(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("studies"))


@pytest.fixture(scope="module")
def comparison(spark, odd_dir, work_dir) -> list:
    return selection.csv_feature_selection_study(spark, odd_dir, work_dir).collect()


def test_study_on_exported_csv_matches_reference_fits(comparison, graded):
    split = TrainTestSplit.of(graded, FEATURE_NAMES, seed=100)
    assert [row.winner for row in comparison] == [True] + [False] * 10
    assert [row.mcrmse for row in comparison] == sorted(
        row.mcrmse for row in comparison
    )
    for row in comparison:
        columns = [FEATURE_NAMES.index(name) for name in row.features]
        assert row.method != "all" or len(columns) == 45
        if row.model != "lasso":
            assert row.mcrmse == pytest.approx(
                split.linear_error(columns, row.model == "ridge"), 1e-5
            )


def test_study_accepts_custom_file_and_feature_columns(spark, tmp_path):
    df = pd.DataFrame(
        np.random.default_rng(0).normal(size=(80, 3)), columns=["a b", "c.d", "leak"]
    )
    df = df.assign(
        text_id=[f"{n:04d}" for n in df.index],
        **dict.fromkeys(SCORES, df["a b"] + df.leak),
    )
    path = f"{tmp_path}/own.csv"
    df.to_csv(path, index=False)
    assert main(["study", path, str(tmp_path), "--features", "a b", "c.d"]) == 0
    exported_df = store.read_published(
        spark, f"{tmp_path}/selection_study", "final_features"
    ).toPandas()
    assert (
        "a b" in exported_df
        and "leak" not in exported_df
        and set(exported_df.text_id) == set(df.text_id)
    )
    with pytest.raises(MissingInputError, match="absent"):
        run_study_on_file(spark, path, ["a b", "absent"], str(tmp_path))


def test_scores_new_essays_with_best_feature_set(
    spark, odd_dir, work_dir, comparison, graded, new
):
    actual = jobs.selected_feature_scoring_job(spark, odd_dir, work_dir).toPandas()
    actual = actual.set_index("text_id")
    best_features = comparison[0].features
    assert set(map(tuple, actual.features)) == {tuple(best_features)} and len(
        actual
    ) == len(new)
    assert Scorer.load(spark, f"{work_dir}/features/models", SCORES).features == tuple(
        best_features
    )
    split = TrainTestSplit.of(graded, best_features, seed=123)
    x = split.scale(split.x)
    new_x = split.scale(zero_filled(new[best_features]))
    expected = predict_svr(x, split.y[:, 1], new_x, c=0.1, epsilon=0.4)
    np.testing.assert_allclose(actual.syntax[new.text_id], expected, atol=0.05)


def test_tag_pair_selection_matches_brute_force_refit(
    spark, odd_dir, work_dir, graded, monkeypatch
):
    monkeypatch.setattr(sparse_selection, "_FETCHED_PER_PASS", 400)
    steps = selection.tag_pair_selection_job(spark, odd_dir, work_dir).collect()
    tokens = run_sql(tags_sql.TAG_TOKENS, odd_dir).to_pandas().sort_values("pos")
    pairs = tokens.tag + " " + tokens.groupby(["text_id", "sent_no"]).tag.shift(-1)
    pair_freqs = pd.crosstab(tokens.text_id, pairs, normalize="index")
    features_df = graded.join(pair_freqs, on="text_id")
    split = TrainTestSplit.of(features_df, pair_freqs.columns, seed=100)
    names = sorted([*SCALAR_FEATURES, *pair_freqs.columns[split.x.any(axis=0)]])
    split = TrainTestSplit.of(features_df, names, seed=100)
    fold_masks = [split_hashes(split.ids, 1) % 5 == fold for fold in range(5)]

    def compute_cv_error(columns: list[int]) -> float:
        x, y = split.x[:, columns], split.y
        return np.mean(
            [linear_error(x[~mask], y[~mask], x[mask], y[mask]) for mask in fold_masks]
        )

    selected = [names.index(row.added) for row in steps]
    assert len(set(selected)) == 50 and {row.n_candidates for row in steps} == {
        len(names)
    }
    for row in steps:
        assert row.cv_mcrmse == pytest.approx(compute_cv_error(selected[: row.k]), 1e-5)
        assert row.mcrmse == pytest.approx(split.linear_error(selected[: row.k]), 1e-5)
    for k in (0, 12):
        candidates = [idx for idx in range(len(names)) if idx not in selected[:k]]
        errors = np.array(
            [compute_cv_error([*selected[:k], idx]) for idx in candidates]
        )
        assert selected[k] == candidates[np.argmax(errors <= errors.min() + 1e-9)]

    version_dir = store.get_latest_version_path(spark, f"{work_dir}/tag_pair_selection")
    exported_pairs = list(
        map(" ".join, read_tag_pairs(spark, f"{version_dir}/tag_pairs"))
    )
    assert exported_pairs == [row.added for row in steps if row.is_pair]
    exported_df = pd.read_parquet(f"{version_dir}/final_features").set_index("text_id")
    np.testing.assert_allclose(
        exported_df.loc[split.ids, [row.added for row in steps]], split.x[:, selected]
    )


def test_ridge_on_text_and_tfidf_features_matches_reference_fit(
    spark, odd_dir, work_dir, graded, new, monkeypatch
):
    monkeypatch.setattr(fits, "PHRASE_TERMS", replace(fits.PHRASE_TERMS, min_df=5))
    actual = fits.tfidf_feature_scoring_job(spark, odd_dir, work_dir).toPandas()
    actual = actual.set_index(["side", "text_id"])
    split = TrainTestSplit.of(graded, FEATURE_NAMES, seed=100)
    graded_by_id = graded.set_index("text_id")

    def build_feature_matrix(essays: pd.DataFrame) -> np.ndarray:
        tfidf_matrix = tfidf(
            graded_by_id.full_text[split.ids], essays.full_text, min_df=5
        )
        return np.hstack(
            [split.scale(zero_filled(essays[FEATURE_NAMES])), tfidf_matrix]
        )

    intercepts, weights = ridge(
        build_feature_matrix(graded_by_id.loc[split.ids]), split.y, penalty=1
    )
    assert len(actual) == len(split.held_ids) + len(new) and len(weights) > 100
    for side, essays in (
        ("held_out", graded_by_id.loc[split.held_ids]),
        ("new", new.set_index("text_id")),
    ):
        expected = intercepts + build_feature_matrix(essays) @ weights
        np.testing.assert_allclose(
            actual.loc[side].loc[essays.index], expected, atol=0.01
        )
    written_df = spark.read.csv(
        store.get_latest_version_path(spark, f"{work_dir}/tfidf_scoring/predictions"),
        header=True,
    )
    assert (written_df.columns, written_df.count()) == (["text_id", *SCORES], len(new))
