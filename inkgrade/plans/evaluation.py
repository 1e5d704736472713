"""Queries for holdout splits, cross-validation folds and error metrics."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession

from inkgrade.frames import extend, select, create_summary_df
from inkgrade.functions import splits
from inkgrade.operators import metrics
from inkgrade.operators.copies import deduplicate
from inkgrade.plans.inputs import load_archive_dataset, graded_essays
from inkgrade.sources.schemas import SCORES
from inkgrade.sources.tables import load


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each graded essay's 80/20 split assignment for the training and study seeds."""
    seeds_expr = f"explode(array({splits.TRAINING_SEED}, {splits.STUDY_SEED}))"
    df = extend(graded_essays(spark, data_dir), seed=seeds_expr)
    return extend(df, held_out=splits.is_held_out("text_id", "seed"))


def repeated_kfold(
    spark: SparkSession, data_dir: str, n_folds: int = 5, n_repeats: int = 5
) -> DataFrame:
    """Assign each graded essay to a cross-validation fold in every repeat."""
    folds_expr = (
        f"posexplode({splits.folds('text_id', n_folds, n_repeats)}) AS (place, fold)"
    )
    df = graded_essays(spark, data_dir).selectExpr("text_id", folds_expr)
    return select(df, "text_id", repeat_no="place + 1", fold="fold")


def mcrmse_by_rater(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each external rater's error against the true scores, as a baseline for models."""
    marks_df = load(
        spark, data_dir, "second_marks", "mark_id", "text_id", "rater_id", *SCORES
    )
    marks_df = deduplicate(marks_df, "mark_id")
    sse_df = metrics.sum_squared_errors(
        marks_df, graded_essays(spark, data_dir, *SCORES), "rater_id"
    )
    return metrics.mcrmse(sse_df, "rater_id")


def fold_moments(spark: SparkSession, data_dir: str, n_folds: int = 5) -> DataFrame:
    """Compute the per-fold means and centred cross-products used to fit linear models."""
    data = load_archive_dataset(spark, data_dir, seed=None).with_folds(n_folds)
    columns = sorted(
        (name, index) for index, name in enumerate((*data.features, *data.targets))
    )
    rows = (
        (
            fold,
            name_a,
            name_b,
            moments.n,
            moments.mean[a],
            moments.mean[b],
            moments.scatter[a, b],
        )
        for (_, fold), moments in data.moments(for_fitting=False).folds.items()
        for (name_a, a), (name_b, b) in combinations_with_replacement(columns, 2)
    )
    schema = """fold int, column_a string, column_b string, n bigint,
        mean_a double, mean_b double, co_moment double"""
    return create_summary_df(spark, rows, schema)
