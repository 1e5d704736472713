"""Streaming jobs that process all available files in the data directory and then stop.

Rerunning a job with the same ``work_dir`` resumes from its checkpoint and processes only new
files. Each job returns its output table.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from inkgrade.frames import select
from inkgrade.models.scorer import Scorer
from inkgrade.operators import metrics
from inkgrade.operators.spelling import Dictionary
from inkgrade.pipelines.persistence import load_pipeline, load_pinned_pipeline
from inkgrade.pipelines.scoring import build_feature_pipeline
from inkgrade.plans.inputs import (
    build_default_settings,
    graded_essays,
    load_graded_rows,
    resolve_work_dir,
)
from inkgrade.scoring import ScoringRun, load_encoder, load_extractor
from inkgrade.sources import store
from inkgrade.sources.schemas import SCORES, TABLES
from inkgrade.sources.tables import load, table_path
from inkgrade.streaming import jobs
from inkgrade.streaming.intake import read_stream


def _read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_stream(spark, table_path(data_dir, name), TABLES[name])


def stream_essay_features(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Extract the 45 text features and write one row per submission."""
    settings = build_default_settings(spark, data_dir, work_dir)
    extractor = load_extractor(spark, settings)
    job = jobs.submission_features(
        f"{settings.work_dir}/submission_features", extractor
    )
    return job.catch_up(_read_table_stream(spark, data_dir, "new_essays")).read(
        "features"
    )


def stream_essay_scoring(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Score each essay's latest submission with the saved feature models, training them if missing.

    The stream pins a copy of the models on its first run and reuses it across restarts.
    """
    settings = build_default_settings(spark, data_dir, work_dir)
    job_dir = f"{settings.work_dir}/current_scores"
    saved_path = settings.output_path("models")
    pinned_path = f"{job_dir}/models"
    if store.get_latest_version_path(spark, pinned_path) is None:
        if store.get_latest_version_path(spark, saved_path) is None:
            ScoringRun(spark, settings).save()
        Scorer.load(spark, saved_path, SCORES).save(spark, pinned_path)
    scorer = Scorer.load(spark, pinned_path, SCORES)
    job = jobs.current_scores(job_dir, load_extractor(spark, settings), scorer)
    predictions = job.catch_up(_read_table_stream(spark, data_dir, "new_essays")).read(
        "predictions"
    )
    return select(predictions, "text_id", "submission_id", *SCORES)


def stream_pipeline_scoring(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    pipeline: str | None = None,
) -> DataFrame:
    """Score each essay's latest submission with a saved pipeline (e.g. forests or a tuned model).

    ``pipeline`` is the path to the saved pipeline. If omitted, ridge regression is trained on the
    text features of all graded essays. The stream pins a copy of the pipeline and its word lists on
    its first run and reuses it across restarts.
    """
    settings = build_default_settings(spark, data_dir, work_dir)
    job_dir = f"{settings.work_dir}/current_pipeline_scores"

    def load_or_train() -> PipelineModel:
        if pipeline:
            return load_pipeline(spark, pipeline)
        graded = graded_essays(spark, data_dir, "full_text", *SCORES)
        return build_feature_pipeline(
            spark, settings, LinearRegression(regParam=0.1)
        ).fit(graded)

    job = jobs.current_pipeline_scores(
        job_dir, load_pinned_pipeline(spark, f"{job_dir}/pipeline", load_or_train)
    )
    predictions = job.catch_up(_read_table_stream(spark, data_dir, "new_essays")).read(
        "predictions"
    )
    return select(predictions, "text_id", "submission_id", *SCORES)


def stream_embedding_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the latest embedding and the submission count for each essay."""
    settings = build_default_settings(spark, data_dir, work_dir, "embeddings")
    encoder = load_encoder(spark, settings)
    job = jobs.current_embeddings(f"{settings.work_dir}/current_embeddings", encoder)
    embeddings = job.catch_up(_read_table_stream(spark, data_dir, "new_essays")).read(
        "embeddings"
    )
    return select(
        embeddings,
        "text_id",
        "submission_id",
        "submitted_at",
        "n_submissions",
        "embedding",
    )


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest uploaded CSV files, quarantine invalid records and return the file ingestion log."""
    job = jobs.upload_intake(f"{resolve_work_dir(spark, work_dir)}/upload_intake")
    return job.catch_up(_read_table_stream(spark, data_dir, "essay_files")).read(
        "ledger"
    )


def stream_daily_mcrmse(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute the daily MCRMSE of second marks against the ground-truth scores.

    Late-arriving marks update the result for their event date.
    """
    graded = load_graded_rows(spark, data_dir, *SCORES)
    job = jobs.daily_errors(f"{resolve_work_dir(spark, work_dir)}/daily_errors", graded)
    error_sums = job.catch_up(_read_table_stream(spark, data_dir, "second_marks")).read(
        "errors"
    )
    return metrics.mcrmse(error_sums, "utc_day")


def stream_daily_profile(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Aggregate submission, word and misspelling counts by day and prompt.

    Late-arriving rows update the result for their event date.
    """
    dictionary = Dictionary.of(load(spark, data_dir, "spelling_words"))
    job = jobs.daily_volume(
        f"{resolve_work_dir(spark, work_dir)}/daily_volume", dictionary
    )
    volume = job.catch_up(_read_table_stream(spark, data_dir, "new_essays")).read(
        "volume"
    )
    count_columns = ("n_submissions", "n_words", "n_misspelt")
    ratio_expr = "try_divide(n_misspelt, n_words)"
    return select(
        volume, "utc_day", "prompt_id", *count_columns, misspelt_share=ratio_expr
    )
