"""Random forests, one per score, trained with MLlib or custom tree growers for large datasets."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import Column, arrow_udf, col, expr

from inkgrade.frames import aggregate, extend, select
from inkgrade.functions.sql import array
from inkgrade.models.dataset import Dataset, NoTrainingEssaysError
from inkgrade.models.deep_trees import DeepTreeGrower
from inkgrade.models.level_trees import (
    MAX_BINS,
    LevelwiseGrower,
    TreeEnsemble,
    bin_features,
)
from inkgrade.operators.reduce import as_matrix
from inkgrade.session import persisted, get_checkpoint_dir, run_concurrently

# Minimum training row count for level-wise growth, used only if a level's histograms are small.
BY_LEVEL_FROM_ROWS = 50_000

_MAX_LEVEL_BYTES = 128 << 20
_MAX_LEAVES = 1 << 20
_MAX_CONCURRENT_FORESTS = 3
_MAX_ROWS_PER_TASK = 500_000


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters, independent of corpus size.

    Each extra level of depth doubles the histogram data that is shuffled. ``histogram_mb`` limits
    the histograms a task builds in one pass. Raising it saves passes on executors with spare
    memory and does not change the trees.

    Deep trees need many passes. ``remember_nodes`` caches each row's current node ID per tree
    instead of traversing from the root on every pass. The IDs are checkpointed to the shared
    directory, so losing an executor recomputes at most ``checkpoint_passes`` passes.
    """

    n_trees: int = 100
    max_depth: int = 5
    max_bins: int = 32
    seed: int = 0
    histogram_mb: int = 16
    remember_nodes: bool = False
    checkpoint_passes: int = 10

    def is_shallow(self, width: int) -> bool:
        """Return whether the histograms for a full level of the forest fit in a task's memory."""
        level_bytes = 8 * self.n_trees * 2**self.max_depth * width * self.max_bins
        return self.max_bins <= MAX_BINS and level_bytes <= _MAX_LEVEL_BYTES

    @property
    def fits_arrays(self) -> bool:
        """Whether bin indices fit in a byte and the forest fits in dense node arrays."""
        return (
            self.max_bins <= MAX_BINS
            and self.n_trees * 2**self.max_depth <= _MAX_LEAVES
        )

    def regressor(self, spark: SparkSession, **columns: str) -> RandomForestRegressor:
        """Build an MLlib estimator that uses bootstrap samples and all features at each split."""
        if self.remember_nodes and not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
        return RandomForestRegressor(
            numTrees=self.n_trees,
            maxDepth=self.max_depth,
            maxBins=self.max_bins,
            featureSubsetStrategy="all",
            maxMemoryInMB=self.histogram_mb,
            cacheNodeIds=self.remember_nodes,
            checkpointInterval=self.checkpoint_passes,
            seed=self.seed,
            **columns,
        )


DEEP_FOREST = ForestSettings(max_depth=12, histogram_mb=24, remember_nodes=True)


def task_count(n_rows: int) -> int:
    """Return the number of training tasks for ``n_rows`` rows.

    It depends only on the row count, so bootstrap samples are the same on every cluster. Each task
    shuffles a histogram per tree node, so both task size and task count scale with the data.
    """
    return math.ceil(max(math.sqrt(n_rows / 2000), n_rows / _MAX_ROWS_PER_TASK))


def repartition_deterministically(training: DataFrame) -> DataFrame:
    """Repartition and sort by ``text_id`` so that a retried task draws the same sample."""
    n_rows = training.count()
    if not n_rows:
        raise NoTrainingEssaysError
    return training.repartition(task_count(n_rows), "text_id").sortWithinPartitions(
        "text_id"
    )


def _assemble_inputs(rows: DataFrame, columns: Sequence[int]) -> DataFrame:
    return rows.withColumn(
        "inputs", array_to_vector(expr(array(f"x[{i}]" for i in columns)))
    )


@dataclass(frozen=True)
class Forests:
    """One random forest per score, trained on the selected feature ``columns`` of a dataset."""

    data: Dataset
    columns: tuple[int, ...]
    models: dict[str, RandomForestRegressionModel]

    @classmethod
    def fit(
        cls,
        data: Dataset,
        columns: Sequence[int] | None = None,
        settings: ForestSettings | None = None,
    ) -> Forests:
        """Fit one forest per score. To fit several feature subsets, use ``forest_grower``."""
        with forest_grower(data, settings) as grow:
            return grow(columns)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a prediction column per score, computed from the feature vector ``x``."""
        rows = _assemble_inputs(rows, self.columns)
        for model in self.models.values():
            rows = model.transform(rows)
        return rows.drop("inputs")

    def _per_score(self, side: str, metric_template: str) -> dict[str, float]:
        metrics = {
            score: metric_template.format(
                actual=f"y[{i}]", error=f"pow(y[{i}] - {score}, 2)"
            )
            for i, score in enumerate(self.models)
        }
        result = aggregate(self.predict(self.data.rows.filter(side)), **metrics).first()
        return {
            score: math.nan if result[score] is None else result[score]
            for score in metrics
        }

    def held_out_rmse(self) -> dict[str, float]:
        return self._per_score("held_out", "sqrt(avg({error}))")

    def held_out_mcrmse(self) -> float:
        return float(np.mean(list(self.held_out_rmse().values())))

    def importances(self) -> np.ndarray:
        """Return each feature's fraction of the squared error reduction across all scores."""
        mse_reduction = self._per_score(
            "NOT held_out", "greatest(var_pop({actual}) - avg({error}), 0)"
        )
        importances = np.zeros(len(self.data.features))
        for score in self.models:
            importances[list(self.columns)] += mse_reduction[
                score
            ] * self._column_shares(score)
        return importances / (importances.sum() or 1)

    def _column_shares(self, score: str) -> np.ndarray:
        return self.models[score].featureImportances.toArray()


def with_predictions(
    rows: DataFrame, inputs: Column, forests: dict[str, TreeEnsemble]
) -> DataFrame:
    """Add a column per key of ``forests`` with that forest's predictions for ``inputs``."""

    def predict_batch(vectors: pa.Array) -> pa.Array:
        x = as_matrix(vectors)
        flat = pa.array(
            np.column_stack([forest.predict(x) for forest in forests.values()]).ravel()
        )
        return pa.FixedSizeListArray.from_arrays(flat, len(forests)).cast(
            pa.list_(flat.type)
        )

    rows = rows.withColumn("_means", arrow_udf(predict_batch, "array<double>")(inputs))
    return extend(
        rows, **{name: f"_means[{i}]" for i, name in enumerate(forests)}
    ).drop("_means")


def fit_deep_forests(
    training: DataFrame, n_rows: int, n_targets: int, settings: ForestSettings
) -> list[TreeEnsemble]:
    """Fit one forest per target on materialised rows of ``text_id``, ``x`` and ``y``.

    Requires ``settings.fits_arrays``.
    """
    binned_df, edges = bin_features(training, n_rows, settings.max_bins)

    def grow(target: int) -> TreeEnsemble:
        grower = DeepTreeGrower(binned_df, edges, target, settings.seed + target)
        return grower.grow_deep(settings.n_trees, settings.max_depth)

    with persisted(binned_df):
        return run_concurrently(
            binned_df.sparkSession, grow, range(n_targets), _MAX_CONCURRENT_FORESTS
        )


@dataclass(frozen=True)
class _LevelwiseForests(Forests):
    models: dict[str, TreeEnsemble]

    def predict(self, rows: DataFrame) -> DataFrame:
        return with_predictions(rows, col("x"), self.models)

    def _column_shares(self, score: str) -> np.ndarray:
        return self.models[score].importances(len(self.data.features))[
            list(self.columns)
        ]


GrowForestsFn = Callable[[Sequence[int] | None], Forests]


def forest_grower(
    data: Dataset, settings: ForestSettings | None = None
) -> AbstractContextManager[GrowForestsFn]:
    """Prepare the training data once and yield a function that fits forests on a feature subset."""
    settings = settings or ForestSettings()
    n_rows = data.rows.filter("NOT held_out").count()
    if n_rows >= BY_LEVEL_FROM_ROWS and settings.is_shallow(len(data.features)):
        return _levelwise_grower(data, settings, n_rows)
    return _mllib_grower(data, settings)


@contextmanager
def _levelwise_grower(
    data: Dataset, settings: ForestSettings, n_rows: int
) -> Iterator[GrowForestsFn]:
    binned_df, edges = bin_features(
        data.rows.filter("NOT held_out"), n_rows, settings.max_bins
    )

    def grow(columns: Sequence[int] | None) -> Forests:
        columns = tuple(range(len(data.features)) if columns is None else columns)
        grow_args = columns, settings.n_trees, settings.max_depth
        models = run_concurrently(
            data.spark,
            lambda grower: grower.grow(*grow_args),
            growers,
            _MAX_CONCURRENT_FORESTS,
        )
        return _LevelwiseForests(
            data, columns, dict(zip(data.targets, models, strict=True))
        )

    with persisted(binned_df):
        growers = [
            LevelwiseGrower(binned_df, edges, i, settings.seed + i)
            for i in range(len(data.targets))
        ]
        yield grow


@contextmanager
def _mllib_grower(data: Dataset, settings: ForestSettings) -> Iterator[GrowForestsFn]:
    ordered_df = repartition_deterministically(data.rows.filter("NOT held_out"))
    labels = {f"actual_{score}": f"y[{i}]" for i, score in enumerate(data.targets)}

    def grow(columns: Sequence[int] | None) -> Forests:
        columns = tuple(range(len(data.features)) if columns is None else columns)
        assembled_df = _assemble_inputs(train_df, columns)
        estimators = [
            replace(settings, seed=settings.seed + i).regressor(
                data.spark,
                featuresCol="inputs",
                labelCol=f"actual_{score}",
                predictionCol=score,
            )
            for i, score in enumerate(data.targets)
        ]
        models = run_concurrently(
            data.spark, lambda estimator: estimator.fit(assembled_df), estimators
        )
        return Forests(data, columns, dict(zip(data.targets, models, strict=True)))

    with persisted(select(ordered_df, "x", **labels)) as train_df:
        yield grow
