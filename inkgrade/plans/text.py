"""Queries for lexical and structural features of graded essays. Null text is treated as empty."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inkgrade.operators import structure, terms
from inkgrade.operators.copies import deduplicate, map_distinct_essays
from inkgrade.operators.phrases import PhraseLists
from inkgrade.operators.spelling import Dictionary
from inkgrade.plans.inputs import graded_essays, load_graded_rows
from inkgrade.sources.tables import load

TOP_MISSPELLINGS_LIMIT = 200


def _measured(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    raw_essays = load_graded_rows(spark, data_dir, "full_text")
    return map_distinct_essays(
        raw_essays, lambda essays: structure.measure(essays, names, "text_id")
    )


def _compute_phrase_features(
    spark: SparkSession, data_dir: str, *names: str
) -> DataFrame:
    phrase_lists = PhraseLists.of(load(spark, data_dir, "phrase_lists"))
    raw_essays = load_graded_rows(spark, data_dir, "full_text")
    if phrase_lists.inline is None:
        return phrase_lists.measure(deduplicate(raw_essays), names, "text_id")
    return map_distinct_essays(
        raw_essays, lambda essays: phrase_lists.measure(essays, names, "text_id")
    )


def essay_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sentence, with its index in the essay and its word count."""
    return structure.split_sentences(graded_essays(spark, data_dir, "full_text"))


def essay_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-empty line with its index and counts of words and end punctuation runs."""
    return structure.split_paragraphs(graded_essays(spark, data_dir, "full_text"))


def word_ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all word bigrams and trigrams, to help discover new linking phrases."""
    return terms.ngram_counts(graded_essays(spark, data_dir, "full_text"), sizes=(2, 3))


def word_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each essay's character and word counts, type-token ratio and mean word length."""
    names = (
        "char_count",
        "word_count",
        "percentage_of_unique_words",
        "word_length_avg",
    )
    return _measured(spark, data_dir, *names)


def sentence_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each essay's sentence count, capitalization errors and punctuation density.

    The model feature ``capitalized_mistakes`` is ``1 / sentence_count`` if any sentence starts in
    lowercase, regardless of how many do; ``lowercase_start_rate`` is the actual fraction.
    """
    sentence_cols = ("sentence_count", "capitalized_mistakes", "lowercase_start_rate")
    return _measured(
        spark, data_dir, *sentence_cols, "punctuation_count", "average_punctuation"
    )


def paragraph_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each essay's paragraph count, mean sentences per paragraph and short-paragraph flag.

    Only paragraphs with more than three words are included.
    """
    names = (
        "paragraph_count",
        "avg_sentence_count_per_paragraph",
        "has_short_paragraphs",
    )
    return _measured(spark, data_dir, *names)


def ngram_repeat_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fractions of word 2-, 3- and 4-grams that repeat an earlier one in each essay."""
    names = (
        "repeats_bigram_percent",
        "repeats_trigram_percent",
        "repeats_fourgram_percent",
    )
    return _measured(spark, data_dir, *names)


def lexical_diversity_mtld(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each essay's token count and measure of textual lexical diversity (MTLD)."""
    return _measured(spark, data_dir, "n_tokens", "mtld")


def paragraph_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean bag-of-words cosine similarity of adjacent paragraphs in each essay."""
    return _measured(spark, data_dir, "n_pairs", "avg_cos_similarity")


def content_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each essay's words with and without stop words, which are matched case-sensitively."""
    return _compute_phrase_features(
        spark, data_dir, "word_count", "word_count_no_stopwords"
    )


def connective_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct connectives that each essay uses fewer than ten times."""
    return _compute_phrase_features(spark, data_dir, "unique_linking_words_count")


def linking_phrase_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct two- and three-word linking phrases in each essay."""
    return _compute_phrase_features(spark, data_dir, "linking_phrases_count")


def phrasal_verb_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of listed phrasal verbs in each essay, using plain substring matching."""
    return _compute_phrase_features(spark, data_dir, "phrasal_verbs_count")


def lexicon_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match counts per essay and phrase list entry that underlie the phrase features."""
    phrase_lists = PhraseLists.of(load(spark, data_dir, "phrase_lists"))
    return phrase_lists.hits(graded_essays(spark, data_dir, "full_text"))


def spelling_mistake_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each essay's words not in the dictionary, ignoring punctuation."""
    dictionary = Dictionary.of(load(spark, data_dir, "spelling_words"))
    raw_essays = load_graded_rows(spark, data_dir, "full_text")

    def compute_mistake_rates(essays: DataFrame) -> DataFrame:
        return dictionary.with_mistake_rates(essays).drop("full_text")

    if dictionary.known.inline is None:
        return compute_mistake_rates(deduplicate(raw_essays))
    return map_distinct_essays(raw_essays, compute_mistake_rates)


def top_misspellings(
    spark: SparkSession, data_dir: str, k: int = TOP_MISSPELLINGS_LIMIT
) -> DataFrame:
    """Return the ``k`` most frequent unknown words, to find common errors and dictionary gaps."""
    dictionary = Dictionary.of(load(spark, data_dir, "spelling_words"))
    return dictionary.top_misspellings(graded_essays(spark, data_dir, "full_text"), k)
