"""Scoring pipeline: preprocess, train, load, save and predict using text features or embeddings."""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from inkgrade.frames import extend, select
from inkgrade.functions.splits import TRAINING_SEED
from inkgrade.functions.sql import Sql, is_in, literal
from inkgrade.functions.tags import FEATURE_TAG_PAIRS, TagPair
from inkgrade.models.dataset import (
    Dataset,
    NoTrainingEssaysError,
    feature_vector,
    embedding_feature_names,
)
from inkgrade.models.scorer import Scorer
from inkgrade.models.training import TrainingResult, train
from inkgrade.operators.caches import EmbeddingCache
from inkgrade.operators.copies import SUBMISSION_ORDER, deduplicate, keep_latest
from inkgrade.operators.embeddings import Encoder, VocabularyEncoder
from inkgrade.operators.features import FeatureExtractor
from inkgrade.operators.hashed_grams import HashedEncoder
from inkgrade.operators.transformer import TransformerEncoder
from inkgrade.session import run_concurrently
from inkgrade.settings import Settings
from inkgrade.sources import list_files, store
from inkgrade.sources.schemas import ESSAY, SCORE_COLUMNS, SCORES, SUBMISSION, TABLES
from inkgrade.sources.tables import MissingInputError, publish_csv, read_validated

log = logging.getLogger(__name__)


def _load_word_table(spark: SparkSession, settings: Settings, name: str) -> DataFrame:
    return read_validated(spark, settings.input_path(name), TABLES[name])


def _load_phrase_lists(spark: SparkSession, settings: Settings) -> DataFrame:
    """Load the phrase lists table, overriding any list that has its own file configured.

    The bundled English lists are used if explicitly requested, or if no table is configured and
    the data directory does not contain one.
    """
    inputs = settings.inputs
    override_paths = {
        name: path for name, path in vars(inputs.list_files).items() if path
    }
    has_custom_table = inputs.phrase_lists or store.exists(
        spark, settings.input_path("phrase_lists")
    )
    if inputs.default_lists or not has_custom_table:
        log.info("using the default English phrase lists")
        base_lists = list_files.read_default_lists(spark)
    else:
        base_lists = _load_word_table(spark, settings, "phrase_lists")
    if not override_paths:
        return base_lists
    retained_lists = base_lists.filter(f"NOT {is_in('list_name', override_paths)}")
    return retained_lists.unionByName(list_files.read_list_files(spark, override_paths))


def load_word_lists(
    spark: SparkSession, settings: Settings
) -> tuple[DataFrame, DataFrame, DataFrame, tuple[TagPair, ...]]:
    """Load the configured phrase lists, spelling dictionary, tag lexicon and tag pairs."""
    tag_pairs_path = settings.inputs.tag_pairs
    tag_pairs = (
        list_files.read_tag_pairs(spark, tag_pairs_path)
        if tag_pairs_path
        else FEATURE_TAG_PAIRS
    )
    phrase_lists = _load_phrase_lists(spark, settings)
    load_table = partial(_load_word_table, spark, settings)
    return (
        phrase_lists,
        *run_concurrently(spark, load_table, ("spelling_words", "tag_lexicon")),
        tag_pairs,
    )


def load_extractor(spark: SparkSession, settings: Settings) -> FeatureExtractor:
    """Build a feature extractor from the configured word lists and tag pairs."""
    return FeatureExtractor.of(*load_word_lists(spark, settings))


def read_latest_essays(spark: SparkSession, path: str) -> DataFrame:
    """Read and deduplicate Parquet or CSV essays, keeping the latest if ordering columns exist."""
    essays = read_validated(spark, path, ESSAY, optional=SUBMISSION)
    order_cols = [name for name in SUBMISSION_ORDER if name in essays.columns]
    return keep_latest(essays, order_cols) if order_cols else deduplicate(essays)


def load_encoder(spark: SparkSession, settings: Settings) -> Encoder:
    """Build the configured encoder."""
    config = settings.encoding
    if config.hashed:
        return HashedEncoder(config.hashed_width, config.gram_lengths)
    if config.model_dir:
        return TransformerEncoder.of(
            spark, config.model_dir, config.max_len, config.batch_size
        )
    vocabulary = _load_word_table(spark, settings, "encoder_vocab")
    return VocabularyEncoder.of(vocabulary, config.max_len, config.width)


class FeatureHandler:
    """Prepares text features as model inputs."""

    version_column = "lists_version"

    def __init__(self, spark: SparkSession, settings: Settings):
        self._spark, self._settings = spark, settings
        self.training = settings.features

    @cached_property
    def extractor(self) -> FeatureExtractor:
        return load_extractor(self._spark, self._settings)

    @property
    def version(self) -> str:
        return self.extractor.version

    def prepare_graded(self, essays: DataFrame) -> DataFrame:
        return self.extractor.extract(essays)

    def prepare_new(self, essays: DataFrame) -> DataFrame:
        return self.extractor.extract(essays).drop("full_text")

    def dataset(self, table: DataFrame) -> Dataset:
        """Build a training dataset from a stored feature table."""
        features = self._settings.feature_list or self.extractor.names
        if missing := [name for name in features if name not in table.columns]:
            raise MissingInputError(
                f"the feature table lacks the columns {', '.join(missing)}"
            )
        return Dataset.of(table, features, TRAINING_SEED)

    def inputs(self, scorer: Scorer) -> Sql:
        """Return the feature vector expression, with features in the order used for training."""
        return feature_vector(scorer.features)


class EmbeddingHandler:
    """Prepares essay embeddings as model inputs."""

    version_column = "encoder"

    def __init__(self, spark: SparkSession, settings: Settings):
        self._spark, self._settings = spark, settings
        self.training = settings.embeddings

    @cached_property
    def _encoder(self) -> Encoder:
        return load_encoder(self._spark, self._settings)

    @property
    def version(self) -> str:
        return self._encoder.name

    def _through_cache(self, essays: DataFrame) -> DataFrame:
        cache_path = self._settings.output_path("cache")
        num_shards = self._settings.encoding.shards
        return EmbeddingCache(
            self._spark, cache_path, self._encoder, num_shards
        ).encode(essays)

    def prepare_graded(self, essays: DataFrame) -> DataFrame:
        resumable = self._settings.encoding.shards > 1
        return (
            self._through_cache(essays) if resumable else self._encoder.encode(essays)
        )

    def prepare_new(self, essays: DataFrame) -> DataFrame:
        return self._through_cache(essays)

    def dataset(self, table: DataFrame) -> Dataset:
        first_row = select(table, width="size(embedding)").first()
        if first_row is None:
            raise NoTrainingEssaysError
        data = Dataset.of(
            table,
            embedding_feature_names(first_row.width),
            TRAINING_SEED,
            x="embedding",
        )
        return replace(data, is_stored=True)

    def inputs(self, scorer: Scorer) -> Sql:
        return "embedding"


HANDLERS = {"features": FeatureHandler, "embeddings": EmbeddingHandler}


class ScoringRun:
    """Runs pipeline stages on demand, first running any upstream stage whose output is missing.

    Essays are read from the configured paths unless passed as ``graded`` or ``new``, which must
    have one row per ``text_id``. Every output is replaced atomically, so a failed stage never
    leaves a partially written output.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: Settings,
        graded: DataFrame | None = None,
        new: DataFrame | None = None,
    ):
        self._spark, self._settings = spark, settings
        self._graded, self._new = graded, new
        self.handler = HANDLERS[settings.handler](spark, settings)
        self._table: DataFrame | None = None
        self._data: Dataset | None = None
        self.scorer: Scorer | None = None
        self.predictions: DataFrame | None = None
        self.completed: list[str] = []

    def execute(self) -> bool:
        """Run the enabled stages. On the first failure, log the error and return False."""
        try:
            for stage in self._settings.stages.flagged:
                getattr(self, stage)()
        except Exception as error:
            log.error("the run failed after the stages %s: %s", self.completed, error)
            log.debug("cause of the failure", exc_info=True)
            return False
        return True

    def stored_table(self) -> DataFrame | None:
        """Return the preprocessed graded essays from this or a previous run, if any."""
        if self._table is None:
            self._table = store.read_published(
                self._spark, self._settings.output_path("graded")
            )
        return self._table

    def graded_table(self) -> DataFrame:
        """Return the stored table, rebuilding it if missing or if the lists or encoder changed."""
        table = self.stored_table()
        version_col = self.handler.version_column
        if table is None or version_col not in table.columns:
            return self.preprocess()
        is_current = table.select(version_col).take(1) == [(self.handler.version,)]
        return table.drop(version_col) if is_current else self.preprocess()

    def preprocess(self) -> DataFrame:
        """Compute and store the features or embeddings of all graded essays with their scores."""
        table = self.handler.prepare_graded(self._graded_essays())
        version_col = self.handler.version_column
        table = extend(table, **{version_col: literal(self.handler.version)})
        self._table = store.publish(table, self._settings.output_path("graded"))
        self._finish("preprocess")
        return self._table.drop(version_col)

    def train(self, table: DataFrame | None = None) -> TrainingResult:
        """Fit the six models, then log and store their held-out errors.

        ``table`` optionally supplies data derived from ``graded_table``, such as a study's
        final table.
        """
        self._data = self.handler.dataset(
            self.graded_table() if table is None else table
        )
        result = train(self._data, self.handler.training)
        self.scorer = replace(result.scorer, inputs_version=self.handler.version)
        result.publish_report(self._spark, self._settings.output_path("report"))
        self._finish("train")
        return result

    def load(self) -> None:
        """Load the saved models. Warn if there are none; raise if only some are present."""
        path = self._settings.output_path("models")
        if store.get_latest_version_path(self._spark, path):
            self.scorer = Scorer.load(self._spark, path, SCORES)
        else:
            log.warning("no models are saved in %s for %s", path, ", ".join(SCORES))
        self._finish("load")

    def save(self) -> None:
        """Save the models, replacing any previously saved ones."""
        self._ready_scorer().save(self._spark, self._settings.output_path("models"))
        self._finish("save")

    def predict(self) -> DataFrame:
        """Score the latest version of each new essay and overwrite the predictions file."""
        essays = self.new_essays()
        scorer = self._ready_scorer()
        scorer.require_inputs(self.handler.version)
        input_expr = self.handler.inputs(scorer)
        table = store.publish(
            self.handler.prepare_new(essays), self._settings.output_path("new")
        )
        self.predictions = scorer.score(
            table, input_expr, *essays.drop("full_text").columns
        )
        output = select(self.predictions, "text_id", *SCORES)
        log.info(
            "wrote %s", publish_csv(output, self._settings.output_path("predictions"))
        )
        self._finish("predict")
        return self.predictions

    def held_out_predictions(self) -> DataFrame:
        """Return held-out ``text_id``, labels ``y`` and predicted scores. Call after ``train``."""
        return self.scorer.score(
            self._data.rows.filter("held_out"), "x", "text_id", "y"
        )

    def _ready_scorer(self) -> Scorer:
        if self.scorer is None:
            self.train()
        return self.scorer

    def _graded_essays(self) -> DataFrame:
        if self._graded is not None:
            return self._graded
        path = self._settings.input_path("graded_essays")
        return deduplicate(read_validated(self._spark, path, ESSAY | SCORE_COLUMNS))

    def new_essays(self) -> DataFrame:
        if self._new is not None:
            return self._new
        return read_latest_essays(self._spark, self._settings.input_path("new_essays"))

    def _finish(self, stage: str) -> None:
        self.completed.append(stage)
        log.info("finished the stage %s", stage)
