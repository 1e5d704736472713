"""Input loaders and settings helpers shared by several queries."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from inkgrade.models.dataset import Dataset
from inkgrade.operators.copies import deduplicate
from inkgrade.session import make_temp_path
from inkgrade.settings import EncoderSettings, Settings
from inkgrade.sources.schemas import ARCHIVE_FEATURES, SCORES
from inkgrade.sources.tables import load


def load_graded_rows(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load ``text_id`` and ``columns`` from the graded essays, including duplicate rows."""
    return load(spark, data_dir, "graded_essays", "text_id", *columns)


def graded_essays(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load ``text_id`` and ``columns`` from the graded essays, deduplicated."""
    return deduplicate(load_graded_rows(spark, data_dir, *columns))


def load_archived_essays(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load ``text_id`` and ``columns`` from the feature archive, deduplicated."""
    return deduplicate(load(spark, data_dir, "feature_archive", "text_id", *columns))


def load_archive_dataset(
    spark: SparkSession,
    data_dir: str,
    seed: int | None,
    features: Sequence[str] = ARCHIVE_FEATURES,
) -> Dataset:
    """Load the fully scored essays from the feature archive, split using ``seed``."""
    archive_df = load(spark, data_dir, "feature_archive", "text_id", *SCORES, *features)
    return Dataset.of(archive_df, features, seed, has_copies=True)


def resolve_work_dir(spark: SparkSession, work_dir: str | None) -> str:
    """Return ``work_dir`` if set, otherwise a new temporary path shared by all executors."""
    return work_dir or make_temp_path(spark, "work")


def build_default_settings(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    handler: str = "features",
) -> Settings:
    """Build the default settings for a run on ``data_dir``."""
    return Settings(data_dir, resolve_work_dir(spark, work_dir), handler)


def build_hashed_settings(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None,
    encoding: EncoderSettings | None,
) -> Settings:
    """Build settings for hashed embeddings with the dimension and n-gram range in ``encoding``."""
    settings = build_default_settings(spark, data_dir, work_dir, "embeddings")
    return replace(
        settings, encoding=replace(encoding or settings.encoding, hashed=True)
    )
