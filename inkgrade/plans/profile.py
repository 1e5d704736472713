"""Corpus profiling queries: aggregates for plots and data checks to run before modelling."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from inkgrade.frames import aggregate, extend, select
from inkgrade.functions import numbers
from inkgrade.functions.sql import literal
from inkgrade.operators import distributions, structure, terms
from inkgrade.operators.copies import deduplicate, map_distinct_essays
from inkgrade.operators.correlations import compute_correlations
from inkgrade.operators.phrases import PhraseLists
from inkgrade.plans.inputs import (
    load_archived_essays,
    build_default_settings,
    graded_essays,
    load_graded_rows,
    resolve_work_dir,
)
from inkgrade.scoring import load_extractor
from inkgrade.session import run_concurrently, write_table
from inkgrade.sources import store
from inkgrade.sources.schemas import ARCHIVE_FEATURES, SCORES
from inkgrade.sources.tables import load

FINAL_SCORE = numbers.finite_sum(SCORES)
SCORE_BANDS = {"high": "final_score >= 28", "low": "final_score < 10"}

ARCHIVE_COLUMNS = (*SCORES, *ARCHIVE_FEATURES)
LENGTH_MEASURES = ("count_chars", "word_count", "sentence_count", "paragraph_count")
SCATTER_FEATURES = ("word_count", "difficult_word_count", "spelling_mistakes_percent")
QUANTILE_SIXTY_FOURTHS = (1, 2, 4, 8, 16, 32, 48, 56, 60, 62, 63)
NGRAM_SIZES = (1, 2, 3, 4)
TOP_TERMS_LIMIT = 200


def _load_with_final_score(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    df = load_graded_rows(spark, data_dir, *columns, *SCORES)
    return select(df, "text_id", *columns, final_score=FINAL_SCORE)


def final_score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return essays whose final score (the sum of the six scores) is in the high or low band."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {literal(name)}"
        for name, condition in SCORE_BANDS.items()
    )
    df = _load_with_final_score(spark, data_dir, "full_text").filter(
        " OR ".join(SCORE_BANDS.values())
    )
    return select(
        deduplicate(df),
        "text_id",
        band=f"CASE {when_clauses} END",
        final_score="final_score",
        char_count=structure.TEXT_METRICS["char_count"],
        full_text="full_text",
    )


def score_histograms(spark: SparkSession, data_dir: str, bins: int = 9) -> DataFrame:
    """A histogram of each score; nine bins give one to each half step from 1 to 5."""
    return distributions.histograms(
        graded_essays(spark, data_dir, *SCORES), SCORES, bins, "score"
    )


def score_density(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Compute a kernel density estimate for each score."""
    return distributions.densities(
        graded_essays(spark, data_dir, *SCORES), SCORES, points, "score"
    )


def length_letter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact letter values (median and tail quantiles) of archived essay lengths."""
    essays = load_archived_essays(spark, data_dir, *LENGTH_MEASURES)
    return distributions.letter_values(essays, LENGTH_MEASURES, "measure")


def essay_length_letter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and tail quantiles of graded essay lengths, measured from the text."""
    metric_names = ("char_count", *LENGTH_MEASURES[1:])
    df = load_graded_rows(spark, data_dir, "full_text")
    lengths = map_distinct_essays(
        df, lambda essays: structure.measure(essays, metric_names, "text_id")
    )
    return distributions.letter_values(lengths, metric_names, "measure")


def score_scatter_bins(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Bin word count, difficult word count and misspelling rate against final score for plots."""
    essays = load_archived_essays(spark, data_dir, *SCATTER_FEATURES, *SCORES)
    return distributions.scatter_bins(
        essays, SCATTER_FEATURES, FINAL_SCORE, bins, "feature"
    )


def top_words_by_band(
    spark: SparkSession, data_dir: str, k: int = TOP_TERMS_LIMIT
) -> DataFrame:
    """Return the ``k`` most frequent content words overall and in the high and low score bands."""
    essays = deduplicate(_load_with_final_score(spark, data_dir, "full_text"))
    phrase_lists = PhraseLists.of(load(spark, data_dir, "phrase_lists"))
    return terms.top_words(essays, {"all": "true"} | SCORE_BANDS, phrase_lists, k)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate all archived scores and features, excluding missing values pairwise."""
    essays = load_archived_essays(spark, data_dir, *ARCHIVE_COLUMNS)
    return compute_correlations(essays, ARCHIVE_COLUMNS, ARCHIVE_COLUMNS)


def text_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract text features from the graded essays and correlate each feature with each score."""
    extractor = load_extractor(spark, build_default_settings(spark, data_dir))
    features = extractor.extract(graded_essays(spark, data_dir, "full_text", *SCORES))
    return compute_correlations(features, extractor.names, SCORES).toDF(
        "feature", "score", "n", "r"
    )


def feature_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts, missing-value counts and summary statistics for each archive column."""
    return distributions.profile_columns(
        load(spark, data_dir, "feature_archive"), ARCHIVE_COLUMNS
    )


def prompt_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prompt's median word count, mean final score and length-score correlation."""
    essays = map_distinct_essays(
        _load_with_final_score(spark, data_dir, "full_text", "prompt_id"),
        lambda df: structure.measure(
            df, ["word_count"], "text_id", "prompt_id", "final_score"
        ),
    )
    length_counts = aggregate(
        extend(essays, value="word_count"), "prompt_id", "value", n="count(*)"
    )
    medians = distributions.exact_quantiles(length_counts, "prompt_id", "array(0.5D)")
    score_stats = aggregate(
        essays.withColumnRenamed("prompt_id", "task"),
        "task",
        n_scored="count(final_score)",
        mean_final_score="avg(final_score)",
        length_score_r=numbers.pearson("word_count", "final_score"),
    )
    medians = select(medians, "prompt_id", n_essays="total", median_words="q")
    return medians.join(score_stats, expr("prompt_id <=> task")).drop("task")


def feature_quantiles_approx(
    spark: SparkSession, data_dir: str, error: float = 1e-3
) -> DataFrame:
    """Estimate letter-value quantiles of each archived feature using sketches, avoiding a sort."""
    essays = load_archived_essays(spark, data_dir, *ARCHIVE_FEATURES)
    probabilities = [k / 64 for k in QUANTILE_SIXTY_FOURTHS]
    quantiles = distributions.approximate_quantiles(
        essays, ARCHIVE_FEATURES, probabilities, error, "feature"
    )
    return quantiles.selectExpr("feature", "int(p * 64) AS k", "p", "n", "quantile")


def frequent_terms_approx(
    spark: SparkSession, data_dir: str, k: int = TOP_TERMS_LIMIT, error: float = 1e-4
) -> DataFrame:
    """Estimate the most frequent 1- to 4-grams without counting every distinct term."""
    return terms.frequent_terms(
        graded_essays(spark, data_dir, "full_text"), NGRAM_SIZES, k, error
    )


def vocabulary_size_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct term counts per prompt and overall, to size a TF-IDF table in advance."""
    essays = graded_essays(spark, data_dir, "full_text", "prompt_id")
    return terms.vocabulary_sizes(essays, "prompt_id", NGRAM_SIZES)


# Maps each report section to its query and the column summed for its control total.
_REPORT_SECTIONS = {
    "score_histograms": (score_histograms, "n"),
    "score_density": (score_density, "density"),
    "length_letter_values": (length_letter_values, "upper_value"),
    "score_scatter_bins": (score_scatter_bins, "n"),
    "top_words_by_band": (top_words_by_band, "n"),
    "correlation_matrix": (correlation_matrix, "r"),
}


def corpus_profile_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replace the six corpus report tables and return a row count and control total for each."""

    def write_section(name: str) -> DataFrame:
        query, total_column = _REPORT_SECTIONS[name]
        section_df = write_table(query(spark, data_dir), f"{version_dir}/{name}")
        totals = aggregate(
            section_df,
            n_rows="count(*)",
            total=f"coalesce(double(sum({total_column})), 0D)",
        )
        return totals.selectExpr(f"{literal(name)} AS section", "*")

    with store.new_version(
        spark, f"{resolve_work_dir(spark, work_dir)}/corpus_report"
    ) as version_dir:
        return reduce(
            DataFrame.union, run_concurrently(spark, write_section, _REPORT_SECTIONS)
        )
