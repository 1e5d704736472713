"""Pipeline stages that transform raw essays into six predicted scores.

``TextFeatures`` or ``HashedEmbedding`` converts ``full_text`` to a ``features`` vector. Then
``LinearScorer``, or any regressor wrapped in ``PerScoreRegressor``, adds a ``predicted_<score>``
column per score. Built-in MLlib stages can go in between. Essays must be unique by ``text_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from inkgrade.frames import extend, select
from inkgrade.functions.numbers import finite_sum
from inkgrade.functions.splits import folds
from inkgrade.functions.sql import literal_array
from inkgrade.functions.tags import FEATURE_TAG_PAIRS, TagPair
from inkgrade.models.dataset import (
    Dataset,
    NoTrainingEssaysError,
    feature_vector,
    embedding_feature_names,
)
from inkgrade.models.forest import repartition_deterministically
from inkgrade.models.scorer import Scorer
from inkgrade.models.specs import FEATURE_TRAINING, TrainingConfig
from inkgrade.models.training import train
from inkgrade.operators.features import FeatureExtractor
from inkgrade.operators.hashed_grams import GRAM_LENGTHS, HASHED_WIDTH, HashedEncoder
from inkgrade.pipelines.persistence import TableBackedStage
from inkgrade.pipelines.tuning import Grid, build_cross_validator
from inkgrade.session import persisted, scratch_folder, run_concurrently, write_table
from inkgrade.sources.schemas import SCORES

WORD_TABLES = ("phrase_lists", "spelling_words", "tag_lexicon")


def predicted(score: str) -> str:
    """Return a score's prediction column name, prefixed so it does not collide with the label."""
    return f"predicted_{score}"


def _make_param(name: str, doc: str, type_converter=None) -> Param:
    return Param(Params._dummy(), name, doc, type_converter)


class TextFeatures(Transformer, HasFeaturesCol, TableBackedStage):
    """Adds the text feature vector, filling nulls with 0. Word tables are saved with the stage."""

    tagPairs = _make_param(
        "tagPairs", "the pairs of word-class tags whose shares are features"
    )

    def __init__(
        self, *word_tables: DataFrame, tag_pairs: Sequence[TagPair] = FEATURE_TAG_PAIRS
    ):
        """Pass ``word_tables`` in the order listed in ``WORD_TABLES``."""
        super().__init__()
        self._word_tables = word_tables
        self._extractors = {}
        self._set(tagPairs=list(map(list, tag_pairs)))

    @property
    def extractor(self) -> FeatureExtractor:
        pairs = tuple(map(tuple, self.getOrDefault(self.tagPairs)))
        if pairs not in self._extractors:
            self._extractors[pairs] = FeatureExtractor.of(*self._word_tables, pairs)
        return self._extractors[pairs]

    def _transform(self, essays: DataFrame) -> DataFrame:
        df = self.extractor.extract(
            select(essays, "text_id", "full_text", _essay="struct(*)")
        )
        vector = array_to_vector(expr(feature_vector(self.extractor.names)))
        return df.select("_essay.*", vector.alias(self.getFeaturesCol()))

    def save_tables(self, spark: SparkSession, folder: str) -> None:
        for name, table in zip(WORD_TABLES, self._word_tables, strict=True):
            write_table(table, f"{folder}/{name}")

    def load_tables(self, spark: SparkSession, folder: str) -> None:
        self._word_tables = tuple(
            spark.read.parquet(f"{folder}/{name}") for name in WORD_TABLES
        )


class HashedEmbedding(
    Transformer, HasFeaturesCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Adds the hashed n-gram vector computed by ``HashedEncoder``."""

    width = _make_param(
        "width", "the number of values in a vector", TypeConverters.toInt
    )
    gramLengths = _make_param(
        "gramLengths", "the lengths of the token runs", TypeConverters.toListInt
    )

    def __init__(
        self, width: int = HASHED_WIDTH, gram_lengths: Sequence[int] = GRAM_LENGTHS
    ):
        super().__init__()
        self._set(width=width, gramLengths=list(gram_lengths))

    def _transform(self, essays: DataFrame) -> DataFrame:
        width, gram_lengths = map(self.getOrDefault, (self.width, self.gramLengths))
        df = select(essays, "full_text", _essay="struct(*)")
        df = HashedEncoder(width, tuple(gram_lengths)).encode(df)
        return df.select(
            "_essay.*", array_to_vector("embedding").alias(self.getFeaturesCol())
        )


class LinearScorerModel(Model, HasFeaturesCol, TableBackedStage):
    """Model fitted by ``LinearScorer``."""

    scores = _make_param(
        "scores", "the scores that are predicted", TypeConverters.toListString
    )

    def __init__(self, scorer: Scorer | None = None, features: str = "features"):
        super().__init__()
        self.scorer = scorer
        self._set(featuresCol=features, scores=list(scorer.models) if scorer else [])

    def _transform(self, essays: DataFrame) -> DataFrame:
        df = extend(essays, _essay="struct(*)")
        df = df.select("_essay", vector_to_array(self.getFeaturesCol()).alias("x"))
        prediction_cols = (
            col(score).alias(predicted(score)) for score in self.scorer.models
        )
        return self.scorer.score(df, "x", "_essay").select("_essay.*", *prediction_cols)

    def save_tables(self, spark: SparkSession, folder: str) -> None:
        self.scorer.save(spark, folder)

    def load_tables(self, spark: SparkSession, folder: str) -> None:
        self.scorer = Scorer.load(spark, folder, self.getOrDefault(self.scores))


class LinearScorer(Estimator, HasFeaturesCol):
    """Fits the elastic net and support vector models in ``training`` on fully scored essays."""

    def __init__(
        self, training: TrainingConfig = FEATURE_TRAINING, features: str = "features"
    ):
        super().__init__()
        self._training = training
        self._set(featuresCol=features)

    def _fit(self, essays: DataFrame) -> LinearScorerModel:
        scores = tuple(self._training.models)
        df = essays.select(
            "text_id", *scores, vector_to_array(self.getFeaturesCol()).alias("x")
        )
        first_row = select(df, width="size(x)").first()
        if first_row is None:
            raise NoTrainingEssaysError
        dataset = Dataset.of(
            df, embedding_feature_names(first_row.width), None, x="x", targets=scores
        )
        return LinearScorerModel(
            train(dataset, self._training).scorer, self.getFeaturesCol()
        )


class PerScoreRegressor(Estimator):
    """Fits one copy of an MLlib regressor per score, concurrently, on fully scored essays.

    If ``grid`` is given, hyperparameters are tuned per score by cross-validation, with ties going to
    the earlier combination. Folds are derived from ``text_id``, and empty folds are skipped.
    """

    def __init__(
        self,
        regressor: Estimator,
        scores: Sequence[str] = SCORES,
        grid: Grid | None = None,
        n_folds: int = 3,
    ):
        super().__init__()
        self._regressor = regressor
        self._scores = tuple(scores)
        self._grid, self._n_folds = grid, n_folds

    def _fit(self, essays: DataFrame) -> PipelineModel:
        regressor = self._regressor
        estimators = [
            regressor.copy(
                {regressor.labelCol: score, regressor.predictionCol: predicted(score)}
            )
            for score in self._scores
        ]
        labelled_df = essays.filter(f"{finite_sum(self._scores)} IS NOT NULL")
        labelled_df = labelled_df.select(
            "text_id", regressor.getFeaturesCol(), *self._scores
        )
        if self._grid:
            return PipelineModel(self._tuned(estimators, labelled_df))
        with persisted(repartition_deterministically(labelled_df)) as train_df:
            models = run_concurrently(
                train_df.sparkSession,
                lambda estimator: estimator.fit(train_df),
                estimators,
            )
        return PipelineModel(models)

    def _tuned(
        self, estimators: list[Estimator], labelled_df: DataFrame
    ) -> list[Model]:
        spark = labelled_df.sparkSession
        folds_df = extend(labelled_df, _fold=f"{folds('text_id', self._n_folds, 1)}[0]")
        with scratch_folder(spark, "tuning") as folder:
            # Grid search plans hundreds of jobs, so materialize the input to truncate its lineage.
            folds_df = write_table(folds_df, f"{folder}/rows")
            fold_ids = sorted(
                row[0] for row in folds_df.select("_fold").distinct().collect()
            )
            folds_df = extend(
                folds_df,
                _fold=f"int(array_position({literal_array(fold_ids)}, _fold)) - 1",
            )
            with persisted(repartition_deterministically(folds_df)) as train_df:
                validators = [
                    build_cross_validator(estimator, self._grid, len(fold_ids))
                    for estimator in estimators
                ]
                return run_concurrently(
                    spark, lambda cv: cv.fit(train_df).bestModel, validators
                )
