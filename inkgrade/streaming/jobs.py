"""Streaming jobs. Each is a ``DeduplicatingStream`` with tables and checkpoint in ``base_dir``."""

from __future__ import annotations

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from inkgrade.frames import extend, select
from inkgrade.functions.sql import Sql
from inkgrade.models.dataset import feature_vector
from inkgrade.models.scorer import Scorer
from inkgrade.operators import metrics
from inkgrade.operators.copies import SUBMISSION_ORDER, deduplicate, keep_latest
from inkgrade.operators.embeddings import Encoder
from inkgrade.operators.features import FeatureExtractor
from inkgrade.operators.lookup import prefilter_by_batch_keys
from inkgrade.operators.spelling import Dictionary, word_totals
from inkgrade.pipelines.scoring import select_predictions
from inkgrade.session import persisted
from inkgrade.sources import essay_csv
from inkgrade.streaming.intake import CommitFn, DeduplicatingStream, make_sum_merge


def _utc_day(timestamp: Sql) -> Sql:
    """Return a SQL expression for the UTC date, independent of the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def _select_essay_versions(submissions: DataFrame) -> DataFrame:
    return select(submissions, "text_id", *SUBMISSION_ORDER, "full_text")


def submission_features(
    base_dir: str, extractor: FeatureExtractor
) -> DeduplicatingStream:
    """Build a stream that appends each submission's features to the ``features`` table."""

    def process_batch(submissions: DataFrame, commit: CommitFn) -> None:
        texts = select(submissions, "submission_id", "text_id", "full_text")
        commit(features=extractor.extract(texts, key="submission_id").drop("full_text"))

    return DeduplicatingStream(base_dir, "submission_id", process_batch)


def current_scores(
    base_dir: str, extractor: FeatureExtractor, scorer: Scorer
) -> DeduplicatingStream:
    """Build a stream that upserts each essay's latest scores into the ``predictions`` table."""
    scorer.require_inputs(extractor.version)
    inputs = feature_vector(scorer.features)

    def process_batch(submissions: DataFrame, commit: CommitFn) -> None:
        features = extractor.extract(keep_latest(_select_essay_versions(submissions)))
        commit(predictions=scorer.score(features, inputs, "text_id", *SUBMISSION_ORDER))

    return DeduplicatingStream(
        base_dir, "submission_id", process_batch, {"predictions": keep_latest}
    )


def current_pipeline_scores(base_dir: str, model: PipelineModel) -> DeduplicatingStream:
    """Like ``current_scores``, but use any fitted pipeline that maps raw text to the six scores."""

    def process_batch(submissions: DataFrame, commit: CommitFn) -> None:
        scored = model.transform(keep_latest(_select_essay_versions(submissions)))
        commit(predictions=select_predictions(scored, "text_id", *SUBMISSION_ORDER))

    return DeduplicatingStream(
        base_dir, "submission_id", process_batch, {"predictions": keep_latest}
    )


def current_embeddings(base_dir: str, encoder: Encoder) -> DeduplicatingStream:
    """Build a stream that upserts each essay's latest vector and submission count into ``embeddings``."""
    keep_latest_with_count = partial(keep_latest, summed=["n_submissions"])

    def process_batch(submissions: DataFrame, commit: CommitFn) -> None:
        with_count = extend(_select_essay_versions(submissions), n_submissions="1L")
        commit(embeddings=encoder.encode(keep_latest_with_count(with_count)))

    return DeduplicatingStream(
        base_dir, "submission_id", process_batch, {"embeddings": keep_latest_with_count}
    )


def upload_intake(base_dir: str) -> DeduplicatingStream:
    """Build a stream that parses uploaded CSVs into ``essays``, ``quarantine`` and ``ledger``."""

    def process_batch(uploads: DataFrame, commit: CommitFn) -> None:
        with persisted(essay_csv.parse_uploads(uploads)) as records:
            ledger = essay_csv.summarise_uploads(uploads, records)
            commit(**essay_csv.split_valid_and_rejected(records), ledger=ledger)

    return DeduplicatingStream(base_dir, "file_id", process_batch)


def daily_errors(base_dir: str, graded: DataFrame) -> DeduplicatingStream:
    """Build a stream that accumulates daily ``metrics.sum_squared_errors`` of marks in ``errors``."""

    def process_batch(marks: DataFrame, commit: CommitFn) -> None:
        with_day = extend(marks, utc_day=_utc_day("marked_at"))
        ground_truth = deduplicate(prefilter_by_batch_keys(graded, marks, "text_id"))
        commit(errors=metrics.sum_squared_errors(with_day, ground_truth, "utc_day"))

    return DeduplicatingStream(
        base_dir, "mark_id", process_batch, {"errors": make_sum_merge("utc_day")}
    )


def daily_volume(base_dir: str, dictionary: Dictionary) -> DeduplicatingStream:
    """Build a stream that counts submissions, words and misspellings per day and prompt in ``volume``."""
    group_keys = ("utc_day", "prompt_id")
    sum_by_group = make_sum_merge(*group_keys)

    def process_batch(submissions: DataFrame, commit: CommitFn) -> None:
        with_day = extend(submissions, utc_day=_utc_day("submitted_at"))
        spell_checked = dictionary.check(with_day, "submission_id", *group_keys)
        submission_totals = word_totals(
            spell_checked, "submission_id", *group_keys
        ).drop("submission_id")
        commit(volume=sum_by_group(extend(submission_totals, n_submissions="1L")))

    return DeduplicatingStream(
        base_dir, "submission_id", process_batch, {"volume": sum_by_group}
    )
