"""Pipeline stage that fits one random forest per score, for training sets of any size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param.shared import HasFeaturesCol
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from inkgrade.functions.numbers import to_double_array, finite_sum
from inkgrade.models.forest import ForestSettings, fit_deep_forests, with_predictions
from inkgrade.models.level_trees import TreeEnsemble
from inkgrade.pipelines.persistence import TableBackedStage
from inkgrade.pipelines.stages import PerScoreRegressor, predicted
from inkgrade.session import scratch_folder, run_concurrently, write_table
from inkgrade.sources.schemas import SCORES

# Below this number of training rows, fall back to MLlib's random forest.
DEEP_GROWER_MIN_ROWS = 5_000

_TREE_ARRAY_DTYPES = {"column": "<i4", "threshold": "<f8", "value": "<f8"}


class ForestScorerModel(Model, HasFeaturesCol, TableBackedStage):
    """Model fitted by ``ForestScorer`` on a large training set, saved as one row per tree."""

    def __init__(self, forests: dict[str, TreeEnsemble] | None = None):
        super().__init__()
        self.forests = forests

    def _transform(self, essays: DataFrame) -> DataFrame:
        forests_by_column = {
            predicted(score): forest for score, forest in self.forests.items()
        }
        return with_predictions(
            essays, vector_to_array(self.getFeaturesCol()), forests_by_column
        )

    def save_tables(self, spark: SparkSession, folder: str) -> None:
        def save_forest(score: str) -> None:
            forest = self.forests[score]
            columns = {
                name: [row.tobytes() for row in getattr(forest, name).astype(dtype)]
                for name, dtype in _TREE_ARRAY_DTYPES.items()
            }
            table = pa.table({"tree": np.arange(len(forest.value)), **columns})
            write_table(spark.createDataFrame(table), f"{folder}/{score}")

        run_concurrently(spark, save_forest, SCORES, workers=2)

    def load_tables(self, spark: SparkSession, folder: str) -> None:
        def load_forest(score: str) -> TreeEnsemble:
            table = spark.read.parquet(f"{folder}/{score}").toArrow().sort_by("tree")
            arrays = {
                name: np.array(
                    [np.frombuffer(row.as_buffer(), dtype) for row in table[name]]
                )
                for name, dtype in _TREE_ARRAY_DTYPES.items()
            }
            return TreeEnsemble(**arrays)

        self.forests = dict(
            zip(
                SCORES,
                run_concurrently(spark, load_forest, SCORES, workers=2),
                strict=True,
            )
        )


class ForestScorer(Estimator, HasFeaturesCol):
    """Fits one random forest per score on fully scored essays."""

    def __init__(self, settings: ForestSettings):
        super().__init__()
        self._settings = settings

    def _fit(self, essays: DataFrame) -> Model:
        spark = essays.sparkSession
        features_col = self.getFeaturesCol()
        labelled_df = essays.filter(f"{finite_sum(SCORES)} IS NOT NULL")
        if (
            not self._settings.fits_arrays
            or (n_rows := labelled_df.count()) < DEEP_GROWER_MIN_ROWS
        ):
            return PerScoreRegressor(
                self._settings.regressor(spark, featuresCol=features_col)
            ).fit(essays)
        x = vector_to_array(features_col).alias("x")
        y = expr(to_double_array(SCORES)).alias("y")
        with scratch_folder(spark, "forest-inputs") as folder:
            train_df = write_table(
                labelled_df.select("text_id", x, y), f"{folder}/rows"
            )
            forests = fit_deep_forests(train_df, n_rows, len(SCORES), self._settings)
        return self._copyValues(
            ForestScorerModel(dict(zip(SCORES, forests, strict=True)))
        )
