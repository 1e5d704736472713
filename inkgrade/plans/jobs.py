"""Scoring jobs and their individual stages, run on a data directory with default settings."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from inkgrade.frames import extend, select
from inkgrade.functions.sql import literal, literal_array
from inkgrade.models.scorer import Scorer, unpivot_with_actuals
from inkgrade.models.specs import FEATURE_TRAINING, TrainingConfig
from inkgrade.operators.caches import upsert_features
from inkgrade.operators.copies import keep_latest
from inkgrade.plans.inputs import (
    build_default_settings,
    build_hashed_settings,
    resolve_work_dir,
)
from inkgrade.scoring import ScoringRun, load_extractor
from inkgrade.session import persisted
from inkgrade.settings import EncoderSettings, InputPaths
from inkgrade.sources import essay_csv, store
from inkgrade.sources.schemas import ESSAY, SCORES, SUBMISSION
from inkgrade.sources.tables import load
from inkgrade.study import run_study_on_table

_RECORD_ORDER = ("file_id", "record_no")


def _union_with_label(
    label: str, parts: dict[str, DataFrame], *columns: str
) -> DataFrame:
    first, second = (
        df.selectExpr(f"{literal(name)} AS {label}", *columns)
        for name, df in parts.items()
    )
    return first.union(second)


def _run_end_to_end(run: ScoringRun) -> DataFrame:
    run.preprocess()
    run.train()
    run.save()
    predictions = {"held_out": run.held_out_predictions(), "new": run.predict()}
    return _union_with_label("side", predictions, "text_id", *SCORES)


def feature_scoring_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run end to end on text features and return predictions for held-out and new essays."""
    return _run_end_to_end(
        ScoringRun(spark, build_default_settings(spark, data_dir, work_dir))
    )


def embedding_scoring_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run end to end on embeddings and return predictions for held-out and new essays."""
    return _run_end_to_end(
        ScoringRun(
            spark, build_default_settings(spark, data_dir, work_dir, "embeddings")
        )
    )


def hashed_embedding_scoring_job(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    encoding: EncoderSettings | None = None,
) -> DataFrame:
    """Run end to end on high-dimensional hashed embeddings.

    No pretrained encoder or word list is required.
    """
    return _run_end_to_end(
        ScoringRun(spark, build_hashed_settings(spark, data_dir, work_dir, encoding))
    )


def default_lists_scoring_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run end to end on text features, using the library's bundled English phrase lists."""
    settings = build_default_settings(spark, data_dir, work_dir)
    return _run_end_to_end(
        ScoringRun(spark, replace(settings, inputs=InputPaths(default_lists=True)))
    )


def selected_feature_scoring_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Select the best text features, train and save models on them, and score new essays."""
    settings = build_default_settings(spark, data_dir, work_dir)
    base_run = ScoringRun(spark, settings)
    study = run_study_on_table(
        base_run.graded_table(), base_run.handler.extractor.names, settings.work_dir
    )
    run = ScoringRun(spark, replace(settings, feature_list=study.winners))
    run.train(study.final_features)
    run.save()
    features_expr = f"{literal_array(study.winners)} AS features"
    return run.predict().selectExpr("text_id", "submission_id", features_expr, *SCORES)


def feature_table_upsert(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    submissions: DataFrame | None = None,
) -> DataFrame:
    """Upsert features for submitted essays, computing them only for new or changed texts."""
    settings = build_default_settings(spark, data_dir, work_dir)
    if submissions is None:
        submissions = load(spark, data_dir, "new_essays", *ESSAY, *SUBMISSION)
    extractor = load_extractor(spark, settings)
    table = upsert_features(submissions, extractor, settings.output_path("current"))
    return select(table, "text_id", "submission_id", "outcome", *extractor.names)


def feature_table_build(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the 45 text features of each graded essay and return them without ``full_text``."""
    run = ScoringRun(spark, build_default_settings(spark, data_dir, work_dir))
    return run.preprocess().drop("full_text")


def embedding_table_build(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    encoding: EncoderSettings | None = None,
) -> DataFrame:
    """Write the L2-normalized embedding and the scores of each graded essay."""
    settings = build_default_settings(spark, data_dir, work_dir, "embeddings")
    run = ScoringRun(spark, replace(settings, encoding=encoding or settings.encoding))
    return select(run.preprocess(), "text_id", "n_tokens", "embedding", *SCORES)


def hashed_embedding_table_build(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    encoding: EncoderSettings | None = None,
) -> DataFrame:
    """Write each graded essay's scores and L2-normalized vector of hashed unigrams and bigrams."""
    table = ScoringRun(
        spark, build_hashed_settings(spark, data_dir, work_dir, encoding)
    ).preprocess()
    return table.selectExpr(
        "text_id", "bigint(n_tokens) AS n_tokens", "embedding", *SCORES
    )


def feature_model_train(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train and save the six feature models, and return their weights and held-out errors."""
    run = ScoringRun(spark, build_default_settings(spark, data_dir, work_dir))
    trained = run.train()
    run.save()
    return trained.report(spark)


def embedding_model_train(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train and save the six embedding models, and return their held-out predictions and errors."""
    run = ScoringRun(
        spark, build_default_settings(spark, data_dir, work_dir, "embeddings")
    )
    trained = run.train()
    run.save()
    rmse_entries = ", ".join(
        f"{literal(score)}, {literal(rmse)}" for score, rmse in trained.rmse.items()
    )
    predictions = unpivot_with_actuals(run.held_out_predictions(), SCORES)
    return extend(
        predictions, rmse=f"map({rmse_entries})[score]", mcrmse=literal(trained.mcrmse)
    )


def feature_grid_search(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    training: TrainingConfig = FEATURE_TRAINING,
) -> DataFrame:
    """Tune the feature models by cross-validated grid search, refit the best and report errors."""
    settings = build_default_settings(spark, data_dir, work_dir)
    run = ScoringRun(
        spark, replace(settings, features=replace(training, grid_search=True))
    )
    return run.train().trial_table(spark).drop("degree", "gamma", "kernel")


def _score_with_trained_and_reloaded(
    spark: SparkSession, data_dir: str, work_dir: str | None, handler: str
) -> DataFrame:
    settings = build_default_settings(spark, data_dir, work_dir, handler)
    training_run = ScoringRun(spark, settings)
    training_run.save()
    predictions = {"trained": training_run.predict()}
    inference_inputs = InputPaths(graded_essays=f"{settings.work_dir}/no-graded-essays")
    inference_run = ScoringRun(spark, replace(settings, inputs=inference_inputs))
    inference_run.scorer = Scorer.load(spark, settings.output_path("models"), SCORES)
    predictions["loaded"] = inference_run.predict()
    return _union_with_label("origin", predictions, "text_id", "submission_id", *SCORES)


def feature_predict_from_saved(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Score new essays with newly trained feature models, then again after reloading them."""
    return _score_with_trained_and_reloaded(spark, data_dir, work_dir, "features")


def embedding_predict_from_saved(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Score new essays with newly trained embedding models, then with saved models and vectors."""
    return _score_with_trained_and_reloaded(spark, data_dir, work_dir, "embeddings")


def _ingest_uploads(
    spark: SparkSession, data_dir: str, work_dir: str
) -> dict[str, DataFrame]:
    with persisted(
        essay_csv.parse_uploads(load(spark, data_dir, "essay_files"))
    ) as records:
        return store.publish_together(
            spark, essay_csv.split_valid_and_rejected(records), f"{work_dir}/uploads"
        )


def essay_csv_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write valid records from uploaded CSV files, quarantine invalid ones and return both."""
    tables = _ingest_uploads(spark, data_dir, resolve_work_dir(spark, work_dir))
    accepted = extend(tables["essays"], accepted="true")
    rejected = extend(tables["quarantine"], accepted="false")
    records = accepted.unionByName(rejected, allowMissingColumns=True)
    return select(records, *_RECORD_ORDER, "accepted", *ESSAY, *SCORES)


def csv_scoring_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train on graded uploads and score ungraded ones, using the latest record for each essay."""
    settings = build_default_settings(spark, data_dir, work_dir)
    essays = _ingest_uploads(spark, data_dir, settings.work_dir)["essays"]
    graded = keep_latest(essays.filter("graded").drop("graded"), _RECORD_ORDER)
    ungraded = keep_latest(
        select(essays.filter("NOT graded"), *_RECORD_ORDER, *ESSAY), _RECORD_ORDER
    )
    run = ScoringRun(spark, settings, graded.drop(*_RECORD_ORDER), ungraded)
    run.preprocess()
    return select(run.predict(), "text_id", "file_id", *SCORES)
