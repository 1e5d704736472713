"""Part-of-speech (POS) queries using the built-in tagger or an external tagger's output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inkgrade.frames import aggregate, select
from inkgrade.functions.numbers import finite_sum
from inkgrade.functions.tags import FEATURE_TAG_PAIRS, pair_column
from inkgrade.operators import tagging
from inkgrade.operators.copies import deduplicate, map_distinct_essays
from inkgrade.operators.correlations import correlate_shares
from inkgrade.plans.inputs import graded_essays, load_graded_rows
from inkgrade.sources.schemas import SCORES
from inkgrade.sources.tables import load


def _load_tagger(spark: SparkSession, data_dir: str) -> tagging.Tagger:
    return tagging.Tagger.of(load(spark, data_dir, "tag_lexicon"))


def _load_tagged_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "tagged_tokens", *tagging.TOKEN_KEY, "tok", "tag")


def _compute_tag_features(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    tagger = _load_tagger(spark, data_dir)
    raw_essays = load_graded_rows(spark, data_dir, "full_text")

    def compute_features(essays: DataFrame) -> DataFrame:
        return select(
            tagger.with_features(essays, FEATURE_TAG_PAIRS), "text_id", *names
        )

    if tagger.lexicon.inline is None:
        return compute_features(deduplicate(raw_essays))
    return map_distinct_essays(raw_essays, compute_features)


def tag_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every word and punctuation token in the graded essays with its POS tag."""
    return _load_tagger(spark, data_dir).tag_essays(
        graded_essays(spark, data_dir, "full_text")
    )


def word_class_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each essay's POS-to-word ratios (nouns, verbs, etc.) and article-to-noun ratio."""
    return _compute_tag_features(spark, data_dir, *tagging.WORD_CLASS_FEATURES)


def tag_pair_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each essay's tag bigram count and the ratios of the bigrams used by the models."""
    return _compute_tag_features(
        spark, data_dir, "number_of_tags", *map(pair_column, FEATURE_TAG_PAIRS)
    )


def tag_pair_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each tag bigram's relative frequency with each score, for feature selection."""
    raw_essays = load_graded_rows(spark, data_dir, "full_text", *SCORES)
    essays = deduplicate(raw_essays.filter(f"{finite_sum(SCORES)} IS NOT NULL"))
    bigrams = _load_tagger(spark, data_dir).tag_neighbours(essays, "text_id", *SCORES)
    frequencies = tagging.tag_pair_shares(bigrams, *SCORES)
    return correlate_shares(frequencies, ("first_tag", "second_tag"), SCORES)


def pretagged_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tag bigrams per essay in pre-tagged tokens. Bigrams never span gaps or null tags."""
    return tagging.tag_pair_shares(
        tagging.pretagged_bigrams(_load_tagged_tokens(spark, data_dir))
    )


def pretagged_pair_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the models' tag bigram features from an external tagger's output."""
    bigrams = tagging.pretagged_bigrams(_load_tagged_tokens(spark, data_dir))
    return aggregate(bigrams, "text_id", **tagging.pair_ratios(FEATURE_TAG_PAIRS))


def pretagged_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each essay's POS ratios from an external tagger's output."""
    return tagging.pretagged_features(load(spark, data_dir, "tagged_tokens").distinct())


def tagger_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the confusion matrix between an external tagger and the built-in tagger."""
    tokens = _load_tagged_tokens(spark, data_dir).distinct()
    return _load_tagger(spark, data_dir).agreement(tokens)
