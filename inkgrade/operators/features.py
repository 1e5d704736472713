"""Text features for the scoring models: 23 scalar features and the tag-pair shares."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import cached_property
from operator import call

from pyspark.sql import DataFrame

from inkgrade.frames import select
from inkgrade.functions.tags import FEATURE_TAG_PAIRS, TagPair, pair_column
from inkgrade.operators.lookup import checksum
from inkgrade.operators.phrases import PhraseLists
from inkgrade.operators.spelling import Dictionary
from inkgrade.operators.tagging import Tagger
from inkgrade.operators.word_batches import is_large_corpus
from inkgrade.operators.word_counts import with_tag_features, with_word_features
from inkgrade.session import run_concurrently

# The order matches the feature table's columns and the model weights.
SCALAR_FEATURES = (
    "capitalized_mistakes",
    "sentence_count",
    "paragraph_count",
    "avg_sentence_count_per_paragraph",
    "has_short_paragraphs",
    "spelling_mistakes_percent",
    "unique_linking_words_count",
    "percentage_of_unique_words",
    "linking_phrases_count",
    "word_count_no_stopwords",
    "mtld",
    "average_punctuation",
    "word_length_avg",
    "repeats_bigram_percent",
    "nouns_count",
    "adjectives_count",
    "articles_count",
    "modal_count",
    "phrasal_verbs_count",
    "verb_tense_count_percent",
    "avg_cos_similarity",
    "foreign_word_count",
    "number_of_tags",
)


def feature_names(
    tag_pairs: tuple[TagPair, ...] = FEATURE_TAG_PAIRS,
) -> tuple[str, ...]:
    """Return all feature column names (45 with the default tag pairs)."""
    return (*SCALAR_FEATURES, *map(pair_column, tag_pairs))


@dataclass(frozen=True)
class FeatureExtractor:
    """Extracts essay features using a fixed set of word lists."""

    phrases: PhraseLists
    dictionary: Dictionary
    tagger: Tagger
    tag_pairs: tuple[TagPair, ...] = FEATURE_TAG_PAIRS

    @classmethod
    def of(
        cls,
        phrase_lists: DataFrame,
        spelling_words: DataFrame,
        tag_lexicon: DataFrame,
        tag_pairs: tuple[TagPair, ...] = FEATURE_TAG_PAIRS,
    ) -> FeatureExtractor:
        """Build an extractor, cleaning, sizing and checksumming the lookup tables concurrently."""
        spark = phrase_lists.sparkSession
        builders = (
            lambda: PhraseLists.of(phrase_lists),
            lambda: Dictionary.of(spelling_words),
            lambda: Tagger.of(tag_lexicon),
        )
        extractor = cls(*run_concurrently(spark, call, builders), tag_pairs)
        cache_warmers = (
            lambda: extractor.version,
            lambda: extractor.dictionary.known.inline,
            lambda: extractor.tagger.lexicon.inline,
        )
        run_concurrently(spark, call, cache_warmers)
        return extractor

    @property
    def names(self) -> tuple[str, ...]:
        return feature_names(self.tag_pairs)

    @cached_property
    def version(self) -> str:
        """Hash of the word lists and tag pairs; a change invalidates stored features."""
        tables = (
            self.phrases.entries,
            self.dictionary.known.table,
            self.tagger.lexicon.table,
        )
        tables_checksum = checksum(*tables)
        return hashlib.sha256(repr((tables_checksum, self.names)).encode()).hexdigest()[
            :16
        ]

    def extract(self, essays: DataFrame, key: str = "text_id") -> DataFrame:
        """Add the feature columns to essays that are unique by ``key``.

        When the lookup tables are small enough to inline, this is a single projection: each text
        is read and tokenised once, with no shuffle or join. A larger table is joined to the
        exploded words. For a large corpus, words are counted in batches with identical results.
        """
        tables = self.phrases, self.dictionary.known, self.tagger.lexicon
        if all(table.inline for table in tables) and is_large_corpus(essays):
            df = with_word_features(essays, self.phrases, self.dictionary)
            df = with_tag_features(df, self.tagger, self.tag_pairs)
        else:
            df = self.dictionary.with_mistake_rates(essays, key)
            df = self.tagger.with_features(df, self.tag_pairs, key)
        computed_cols = [name for name in self.names if name in df.columns]
        remaining_cols = [name for name in self.names if name not in computed_cols]
        df = self.phrases.measure(
            df, remaining_cols, *essays.columns, *computed_cols, key=key
        )
        return select(df, *essays.columns, *self.names)
