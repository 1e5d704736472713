"""Save and load fitted pipelines, including the tables that back some of their stages."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import SparkSession

from inkgrade.sources import store
from inkgrade.sources.tables import MissingInputError


class _TablesWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.save_tables(self.sparkSession, f"{path}/data")


class _TablesReader(DefaultParamsReader):
    def load(self, path: str) -> TableBackedStage:
        stage = super().load(path)
        stage.load_tables(self.sparkSession, f"{path}/data")
        return stage


class TableBackedStage(MLReadable, MLWritable):
    """A pipeline stage that is persisted as its params plus Parquet tables."""

    def write(self) -> DefaultParamsWriter:
        return _TablesWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _TablesReader(cls)

    @abstractmethod
    def save_tables(self, spark: SparkSession, folder: str) -> None:
        """Write the stage's non-param state to a new folder."""

    @abstractmethod
    def load_tables(self, spark: SparkSession, folder: str) -> None:
        """Restore the state written by ``save_tables``."""


def save_pipeline(spark: SparkSession, model: PipelineModel, path: str) -> str:
    """Atomically replace the pipeline at ``path`` and return a folder for ``PipelineModel.load``."""
    with store.new_version(spark, path) as folder:
        model.write().session(spark).save(folder)
    return folder


def load_pipeline(spark: SparkSession, path: str) -> PipelineModel:
    """Load the latest committed version of the pipeline at ``path``."""
    folder = store.get_latest_version_path(spark, path)
    if folder is None:
        raise MissingInputError(f"no pipeline is saved in {path}")
    return PipelineModel.read().session(spark).load(folder)


def load_pinned_pipeline(
    spark: SparkSession, path: str, model_factory: Callable[[], PipelineModel]
) -> PipelineModel:
    """Load a job's pinned pipeline, creating it with ``model_factory`` if ``path`` has none yet.

    A restarted job therefore keeps the same models, even if the originals have since been replaced.
    """
    if store.get_latest_version_path(spark, path) is None:
        save_pipeline(spark, model_factory(), path)
    return load_pipeline(spark, path)
