"""Feature selection study: compare all selection methods for linear models on any table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from inkgrade.frames import select, create_summary_df
from inkgrade.functions.splits import STUDY_SEED
from inkgrade.models.dataset import Dataset
from inkgrade.models.selection import (
    LINEAR_MODELS,
    FeatureSelector,
    SelectionStep,
    best_size,
)
from inkgrade.operators.copies import deduplicate
from inkgrade.sources import store
from inkgrade.sources.schemas import SCORE_COLUMNS, SCORES
from inkgrade.sources.tables import read_validated

N_FOLDS = 5

# Candidate subset sizes for each greedy search, keyed by direction and model. If none are
# given, or the table has too few features to reach them, all sizes are candidates.
_GREEDY_SIZES = {
    ("forward", "least_squares"): (),
    ("forward", "ridge"): range(7, 40),
    ("backward", "least_squares"): range(1, 41),
    ("backward", "ridge"): range(1, 41),
}

_COMPARISON_SCHEMA = """method string, model string, features array<string>, n_features int,
    mcrmse double, winner boolean"""


@dataclass(frozen=True)
class StudyResult:
    """The stored ``comparison``, sorted best first, and all essays with only the selected features."""

    winners: tuple[str, ...]
    comparison: DataFrame
    final_features: DataFrame


def run_greedy_search(
    selector: FeatureSelector, direction: str, model: str
) -> tuple[list[SelectionStep], SelectionStep]:
    """Return the greedy selection path and its best step among the candidate subset sizes."""
    path = selector.greedy_path(model, forward=direction == "forward")
    candidates = [
        step for step in path if len(step.columns) in _GREEDY_SIZES[direction, model]
    ]
    steps_by_size = {len(step.columns): step for step in candidates or path}
    return (
        path,
        steps_by_size[
            best_size({size: step.mcrmse for size, step in steps_by_size.items()})
        ],
    )


def run_study_on_table(
    df: DataFrame, features: Sequence[str], work_dir: str
) -> StudyResult:
    """Compare all selection methods using one pass over ``text_id``, the scores and ``features``."""
    spark, features = df.sparkSession, tuple(dict.fromkeys(features))
    if not features or {"text_id", *SCORES} & set(features):
        raise ValueError("name at least one feature, and neither text_id nor a score")
    dataset = Dataset.of(df, features, STUDY_SEED, has_copies=True).with_folds(N_FOLDS)
    selector = FeatureSelector(features, dataset.moments())
    subsets_by_k = selector.k_best(range(1, len(features) + 1))
    best_k = best_size(
        {
            k: selector.held_out_error("least_squares", cols)
            for k, cols in subsets_by_k.items()
        }
    )
    subsets = {
        **{("all", model): range(len(features)) for model in LINEAR_MODELS},
        **{
            ("weights", model): selector.by_weights(model)[1] for model in LINEAR_MODELS
        },
        ("k_best", "least_squares"): subsets_by_k[best_k],
        **{
            search: run_greedy_search(selector, *search)[1].columns
            for search in _GREEDY_SIZES
        },
    }
    ranked_results = sorted(
        (
            selector.held_out_error(model, subset),
            len(subset),
            method,
            model,
            selector.names(subset),
        )
        for (method, model), subset in subsets.items()
    )
    rows = (
        (method, model, names, size, error, rank == 0)
        for rank, (error, size, method, model, names) in enumerate(ranked_results)
    )
    best_features = tuple(ranked_results[0][-1])
    tables = {
        "comparison": create_summary_df(spark, rows, _COMPARISON_SCHEMA).coalesce(1),
        "final_features": deduplicate(select(df, "text_id", *SCORES, *best_features)),
    }
    return StudyResult(
        best_features,
        **store.publish_together(spark, tables, f"{work_dir}/selection_study"),
    )


def run_study_on_file(
    spark: SparkSession, path: str, features: Sequence[str], work_dir: str
) -> StudyResult:
    """Call ``run_study_on_table`` on a Parquet table or ``.csv`` path, reporting missing columns."""
    required_columns = (
        {"text_id": "string"} | SCORE_COLUMNS | dict.fromkeys(features, "double")
    )
    return run_study_on_table(
        read_validated(spark, path, required_columns), features, work_dir
    )
