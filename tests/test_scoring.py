"""End-to-end tests for the scoring jobs, their pipeline stages and their settings."""

import shutil
import tomllib
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from inkgrade.__main__ import main
from inkgrade.models.forest import ForestSettings
from inkgrade.models.scorer import ScoreModel, Scorer, StaleModelsError
from inkgrade.models.specs import (
    EMBEDDING_MODELS,
    FEATURE_MODELS,
    FEATURE_TRAINING,
    Svr,
)
from inkgrade.operators.features import feature_names
from inkgrade.operators.scaling import StandardScaler
from inkgrade.plans import fits, jobs, jobs_sql, streams
from inkgrade.plans.inputs_sql import LATEST_SUBMISSIONS, bind_essays
from inkgrade.scoring import ScoringRun, load_extractor
from inkgrade.settings import EncoderSettings, InputPaths, Settings, StageFlags
from inkgrade.sources import store
from inkgrade.sources.schemas import SCORES
from inkgrade.sources.tables import MissingInputError
from tests.brute_force import (
    TrainTestSplit,
    assert_elastic_net_optimal,
    ridge,
    rmse,
    predict_svr,
)
from tests.comparing import assert_tables_equal, create_essays_df, run_sql


def index_scores_by_id(df: pd.DataFrame) -> pd.DataFrame:
    return df.set_index("text_id").sort_index()[list(SCORES)]


def get_csv_predictions(spark, work_dir, handler: str) -> pd.DataFrame:
    part_files = Path(
        store.get_latest_version_path(spark, f"{work_dir}/{handler}/predictions")
    ).glob("*.csv")
    return pd.concat(
        pd.read_csv(part_file, dtype={"text_id": str}) for part_file in part_files
    )


@pytest.fixture(scope="module")
def work_dir(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("work"))


@pytest.fixture(scope="module")
def feature_scores(spark, odd_dir, work_dir) -> pd.DataFrame:
    return jobs.feature_scoring_job(spark, odd_dir, work_dir).toPandas()


@pytest.fixture(scope="module")
def embedding_scores(spark, odd_dir, work_dir) -> pd.DataFrame:
    return jobs.embedding_scoring_job(spark, odd_dir, work_dir).toPandas()


@pytest.fixture(scope="module")
def feature_split(odd_dir) -> TrainTestSplit:
    features = run_sql(jobs_sql.FEATURE_TABLE_BUILD, odd_dir).to_pandas()
    return TrainTestSplit.of(features, feature_names(), seed=123)


def test_feature_job_matches_reference_models(
    spark, odd_dir, work_dir, feature_scores, feature_split
):
    new_df = run_sql(
        bind_essays(LATEST_SUBMISSIONS, jobs_sql.FEATURES_OF_ESSAYS), odd_dir
    ).to_pandas()
    new_x = feature_split.scale(new_df[list(feature_names())].fillna(0).to_numpy(float))
    split = feature_split.standardised()
    for side, ids, x in (
        ("held_out", split.held_ids, split.held_x),
        ("new", new_df.text_id, new_x),
    ):
        actual = index_scores_by_id(feature_scores[feature_scores.side == side])
        assert sorted(ids) == list(actual.index)
        for y, (score, spec) in zip(split.y.T, FEATURE_MODELS.items(), strict=True):
            if isinstance(spec, Svr):
                expected = predict_svr(split.x, y, x, spec.c, spec.epsilon)
            else:
                intercept, weights = ridge(split.x, y[:, None], spec.alpha * len(y))
                expected = (intercept + x @ weights)[:, 0]
            np.testing.assert_allclose(
                actual[score][ids], expected, atol=0.02, err_msg=score
            )

    written_df = get_csv_predictions(spark, work_dir, "features")
    assert list(written_df.columns) == ["text_id", *SCORES]
    pd.testing.assert_frame_equal(index_scores_by_id(written_df), actual)


def test_embedding_job_matches_reference_kernel_models(odd_dir, embedding_scores):
    split = TrainTestSplit.of(
        run_sql(jobs_sql.EMBEDDING_TABLE_BUILD, odd_dir).to_pandas(), "embedding", 123
    )
    new_df = run_sql(
        bind_essays(LATEST_SUBMISSIONS, jobs_sql.EMBEDDINGS_OF_ESSAYS), odd_dir
    ).to_pandas()
    ids = [*split.held_ids, *new_df.text_id]
    x = np.vstack([split.held_x, *new_df.embedding])
    assert sorted(ids) == sorted(embedding_scores.text_id)
    for y, (score, spec) in zip(split.y.T, EMBEDDING_MODELS.items(), strict=True):
        expected = predict_svr(split.x, y, x, c=1, epsilon=spec.epsilon, degree=3)
        np.testing.assert_allclose(
            index_scores_by_id(embedding_scores)[score][ids], expected, atol=0.02
        )


def test_feature_training_reuses_stored_table(
    spark, odd_dir, work_dir, feature_scores, feature_split
):
    rows = jobs.feature_model_train(spark, odd_dir, work_dir).collect()
    split = feature_split
    assert len(store.list_committed_versions(spark, f"{work_dir}/features/graded")) == 1
    assert {(row.n_train, row.n_held_out) for row in rows} == {
        (len(split.x), len(split.held_x))
    }
    x, cohesion = split.standardised().x, rows[0]
    assert_elastic_net_optimal(
        x, split.y[:, 0], cohesion.intercept, cohesion.weights, 0.005, 1e-4
    )
    errors = rmse(
        index_scores_by_id(feature_scores).loc[split.held_ids].to_numpy(), split.held_y
    )
    assert [row.rmse for row in rows] == pytest.approx(errors)
    assert cohesion.mcrmse == pytest.approx(errors.mean())


def test_embedding_training_reports_rmse_and_mcrmse(
    spark, odd_dir, work_dir, embedding_scores
):
    report_df = jobs.embedding_model_train(spark, odd_dir, work_dir).toPandas()
    errors = ((report_df.actual - report_df.predicted) ** 2).groupby(
        report_df.score
    ).mean() ** 0.5
    np.testing.assert_allclose(report_df.rmse, errors[report_df.score])
    np.testing.assert_allclose(report_df.mcrmse, errors.mean())


def test_feature_grid_search_uses_configured_grids(
    spark, odd_dir, work_dir, feature_scores
):
    training = replace(FEATURE_TRAINING, svr_grid={"c": (0.01, 0.2)}, n_repeats=1)
    grid_df = jobs.feature_grid_search(spark, odd_dir, work_dir, training).toPandas()
    assert grid_df.score.value_counts()[list(SCORES)].tolist() == [25, 2, 2, 2, 2, 2]
    assert grid_df.loc[1, ["alpha", "l1_ratio"]].tolist() == [0.0001, 0.0001]
    assert sorted(grid_df.index[grid_df.best]) == sorted(
        grid_df.groupby("score").cv_rmse.idxmin()
    )
    assert (
        store.read_published(spark, f"{work_dir}/features/report", "held_out").count()
        == 6
    )


def test_compares_model_families_on_text_features(
    spark, odd_dir, work_dir, feature_scores
):
    stump_settings = ForestSettings(n_trees=2, max_depth=1)
    comparison_df = fits.text_feature_model_comparison(
        spark, odd_dir, work_dir, stump_settings
    ).toPandas()
    errors = comparison_df.groupby("model").mcrmse.first()
    features = store.read_published(spark, f"{work_dir}/features/graded").toPandas()
    split = TrainTestSplit.of(features, feature_names(), seed=100)
    assert len(errors) == 6 and errors["mean"] == pytest.approx(split.baseline)
    assert errors["ridge"] == pytest.approx(split.linear_error(slice(None), penalty=1))


@pytest.mark.parametrize(
    ("query", "earlier"),
    [
        (jobs.feature_predict_from_saved, "feature_scores"),
        (jobs.embedding_predict_from_saved, "embedding_scores"),
    ],
)
def test_loaded_models_match_trained_models(
    spark, odd_dir, work_dir, query, earlier, request
):
    expected = index_scores_by_id(
        request.getfixturevalue(earlier).query("side == 'new'")
    )
    result = query(spark, odd_dir, work_dir).toPandas()
    trained, loaded = (
        index_scores_by_id(result[result.origin == origin])
        for origin in ("trained", "loaded")
    )
    pd.testing.assert_frame_equal(trained, loaded, check_exact=True)
    pd.testing.assert_frame_equal(trained, expected)


def test_stream_scoring_matches_batch_scoring(spark, odd_dir, work_dir, feature_scores):
    streamed = streams.stream_essay_scoring(spark, odd_dir, work_dir).toPandas()
    pd.testing.assert_frame_equal(
        index_scores_by_id(streamed),
        index_scores_by_id(feature_scores.query("side == 'new'")),
    )
    assert streamed.set_index("text_id").submission_id[
        ["revised", "late"]
    ].tolist() == [9003, 9006]


def test_csv_scoring_matches_table_scoring(spark, odd_dir, feature_scores, tmp_path):
    data_dir = shutil.copytree(odd_dir, tmp_path / "data")
    graded_df = pd.read_parquet(f"{odd_dir}/graded_essays.parquet").drop(
        columns="prompt_id"
    )
    new_df = run_sql(
        f"SELECT text_id, full_text FROM {LATEST_SUBMISSIONS}", odd_dir
    ).to_pandas()
    upload_dfs = [
        graded_df.assign(syntax=1.0),
        new_df.assign(full_text="Superseded."),
        graded_df,
        new_df,
    ]
    contents = [
        df.to_csv(index=False, lineterminator="\r\n") + 'cut,"off' for df in upload_dfs
    ]
    uploads = pd.DataFrame(
        {"file_id": range(4), "file_name": "upload.csv", "content": contents}
    )
    uploads.to_parquet(data_dir / "essay_files.parquet")

    result = jobs.csv_scoring_job(spark, str(data_dir)).toPandas()
    assert set(result.file_id) == {3}
    pd.testing.assert_frame_equal(
        index_scores_by_id(result),
        index_scores_by_id(feature_scores.query("side == 'new'")),
    )


def test_stages_run_missing_prerequisites_and_fail_without_essays(
    spark, odd_dir, tmp_path
):
    settings = Settings(odd_dir, str(tmp_path), "embeddings")

    def run_stages(*stages: str, overrides=(), **inputs: str) -> tuple[bool, list[str]]:
        run_settings = replace(
            settings, stages=StageFlags.only(*stages), inputs=InputPaths(**inputs)
        )
        run = ScoringRun(spark, run_settings.overridden(overrides))
        return run.execute(), run.completed

    missing_path = f"{tmp_path}/absent.parquet"
    assert run_stages("predict", new_essays=missing_path) == (False, [])
    assert run_stages("preprocess", graded_essays=missing_path) == (False, [])
    assert not list(tmp_path.iterdir())
    assert run_stages("load", "save") == (True, ["load", "preprocess", "train", "save"])
    assert run_stages("load", "predict", graded_essays=missing_path) == (
        True,
        ["load", "predict"],
    )
    assert run_stages("load", "predict", overrides=["encoding.max_len=9"]) == (
        False,
        ["load"],
    )


def test_scorer_load_reports_missing_artifacts(spark, tmp_path):
    scaler = StandardScaler(("length",), np.zeros(1), np.ones(1))
    Scorer({"syntax": ScoreModel(0.0, np.ones(1))}, scaler).save(
        spark, f"{tmp_path}/whole"
    )
    models = store.read_published(spark, f"{tmp_path}/whole", "models")
    store.publish_together(spark, {"models": models}, f"{tmp_path}/partial")
    with pytest.raises(MissingInputError, match="model for grammar, scaler"):
        Scorer.load(spark, f"{tmp_path}/partial", ["syntax", "grammar"])


def test_configured_list_files_override_individual_lists(spark, odd_dir, tmp_path):
    (tmp_path / "connectives.txt").write_text("['Moreover', 'also']")
    (tmp_path / "pairs.txt").write_text("[('DT', 'NN')]")
    overrides = [
        f"inputs.list_files.connective={tmp_path}/connectives.txt",
        f"inputs.tag_pairs={tmp_path}/pairs.txt",
    ]
    extractor = load_extractor(
        spark, Settings(odd_dir, str(tmp_path)).overridden(overrides)
    )
    assert extractor.phrases.inline["connective"] == ["also", "moreover"]
    assert "the" in extractor.phrases.inline["stopword"]
    assert extractor.names[23:] == ("pos_dt_nn",)


def test_list_files_do_not_require_phrase_lists_table(spark, odd_dir, tmp_path):
    data_dir = shutil.copytree(
        odd_dir, tmp_path / "data", ignore=lambda *_: ["phrase_lists.parquet"]
    )
    (tmp_path / "list.txt").write_text("['as well']")
    overrides = [f"inputs.list_files.two_word={tmp_path}/list.txt"]
    settings = Settings(str(data_dir), "unused").overridden(overrides)
    inline_lists = load_extractor(spark, settings).phrases.inline
    assert (
        inline_lists["two_word"] == ["as well"]
        and "themselves" in inline_lists["stopword"]
    )
    assert {len(entry.split()) for entry in inline_lists["three_word"]} == {3}
    with pytest.raises(MissingInputError):
        load_extractor(
            spark, settings.overridden([f"inputs.phrase_lists={tmp_path}/typo.parquet"])
        )


def test_default_lists_job_scores_every_new_essay(
    spark, odd_dir, feature_scores, tmp_path
):
    actual = jobs.default_lists_scoring_job(spark, odd_dir, str(tmp_path)).toPandas()
    assert sorted(actual.text_id) == sorted(feature_scores.text_id)
    assert np.isfinite(index_scores_by_id(actual)).all(axis=None)
    extractor = load_extractor(
        spark, Settings(odd_dir, "unused", inputs=InputPaths(default_lists=True))
    )
    essay_df = create_essays_df(
        spark, ["However we give up, for example in order to find out"]
    )
    row = extractor.extract(essay_df).first()
    assert (
        row.unique_linking_words_count,
        row.linking_phrases_count,
        row.phrasal_verbs_count,
    ) == (1, 2, 2)


def test_changed_word_lists_invalidate_models_and_rebuild_feature_table(
    spark, odd_dir, work_dir, feature_scores, tmp_path
):
    pd.read_parquet(f"{odd_dir}/spelling_words.parquet")[::2].to_parquet(
        tmp_path / "half.parquet"
    )
    work_dir_copy = str(shutil.copytree(work_dir, tmp_path / "work"))
    run = ScoringRun(
        spark,
        Settings(
            odd_dir,
            work_dir_copy,
            inputs=InputPaths(spelling_words=f"{tmp_path}/half.parquet"),
        ),
    )
    run.load()
    with pytest.raises(StaleModelsError, match="train again"):
        run.predict()
    avg_mistakes_expr = "avg(spelling_mistakes_percent)"
    previous_avg = run.stored_table().selectExpr(avg_mistakes_expr).first()
    assert run.graded_table().selectExpr(avg_mistakes_expr).first() > previous_avg
    assert run.completed == ["load", "preprocess"]


def test_example_settings_match_defaults():
    example = tomllib.loads(
        (Path(__file__).parents[1] / "settings.example.toml").read_text()
    )
    assert Settings("data", "work").merged(example) == Settings("data", "work")


def test_sharded_encoding_builds_same_table(spark, odd_dir, tmp_path):
    embeddings_df = jobs.embedding_table_build(
        spark, odd_dir, str(tmp_path), EncoderSettings(shards=2)
    )
    assert_tables_equal(
        embeddings_df.toArrow(), run_sql(jobs_sql.EMBEDDING_TABLE_BUILD, odd_dir)
    )
    assert (
        len(store.list_committed_versions(spark, f"{tmp_path}/embeddings/cache")) == 2
    )


def test_overrides_apply_to_nested_settings():
    overrides = [
        "stages.load=True",
        "features.models.syntax.c=2",
        "embeddings.svr_grid.c=[1, 2]",
    ]
    settings = Settings("data", "work").overridden(overrides)
    assert settings.stages.flagged == ["preprocess", "train", "load", "save", "predict"]
    assert settings.features.models["syntax"] == Svr(c=2.0, epsilon=0.4)
    assert len(settings.embeddings.candidates()["syntax"]) == 192
    assert FEATURE_MODELS["syntax"].c == 0.1
    assert settings.overridden(['feature_list=["mtld"]']).feature_list == ("mtld",)


@pytest.mark.parametrize(
    "override",
    [
        "handler=other",
        "stage.load=true",
        "stages=true",
        "stages.load=1",
        "features.n_folds",
        "a=b",
    ],
)
def test_cli_fails_fast_on_invalid_settings(override):
    with pytest.raises(SystemExit) as exc_info:
        main(["score", "data", "work", override])
    assert exc_info.value.code == 2


def test_cli_returns_nonzero_exit_code_on_failure(spark, tmp_path, caplog):
    config_path = tmp_path / "settings.toml"
    config_path.write_text(
        "[stages]\npreprocess = false\ntrain = false\nload = true\nsave = false\n"
    )
    args = ["score", str(tmp_path), str(tmp_path), "--config", str(config_path)]
    assert main([*args, "stages.predict=false"]) == 0
    assert main(args) == 1
    assert "new_essays.parquet" in caplog.text


def test_cli_lists_and_runs_queries(spark, tiny_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "score_histograms: A histogram of each score" in capsys.readouterr().out
    assert main(["query", "score_histograms", tiny_dir, str(tmp_path)]) == 0
    assert (
        store.read_published(spark, f"{tmp_path}/results/score_histograms").count()
        == 54
    )
    assert main(["query", "score_histograms", str(tmp_path), str(tmp_path)]) == 1


def test_cli_outdated_lists_only_superseded_versions(
    spark, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(store.IncrementalStore, "fan_in", 2)
    incremental_store = store.IncrementalStore(spark, f"{tmp_path}/stream/tables")
    for i in range(3):
        store.publish(spark.range(i, numPartitions=1), f"{tmp_path}/replaced")
        incremental_store.append(rows=spark.range(1, numPartitions=1))
    assert main(["outdated", str(tmp_path), "--keep", "2"]) == 0
    expected = [
        store.list_committed_versions(spark, f"{tmp_path}/{path}")[1]
        for path in ("replaced", "stream/tables")
    ]
    assert capsys.readouterr().out.split() == expected
