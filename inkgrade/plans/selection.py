"""Feature selection queries."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from inkgrade.frames import aggregate, select, create_summary_df
from inkgrade.functions.numbers import finite_or, finite_sum
from inkgrade.functions.splits import STUDY_SEED
from inkgrade.functions.sql import literal
from inkgrade.models import linear
from inkgrade.models.dataset import Dataset
from inkgrade.models.forest import ForestSettings, forest_grower
from inkgrade.models.selection import (
    PENALTIES,
    SIZE_TIE_TOLERANCE,
    FeatureSelector,
    select_above_threshold,
    best_size,
    rank_descending,
)
from inkgrade.models.sparse_selection import (
    SparseFeatureSearch,
    expand_candidate_columns,
)
from inkgrade.models.svr import fit_on_subsets
from inkgrade.operators.copies import deduplicate
from inkgrade.operators.features import SCALAR_FEATURES, feature_names
from inkgrade.operators.word_counts import with_pair_shares
from inkgrade.plans.inputs import (
    load_archive_dataset,
    build_default_settings,
    load_graded_rows,
    resolve_work_dir,
)
from inkgrade.scoring import ScoringRun, load_extractor
from inkgrade.session import materialize, persisted, write_table
from inkgrade.sources import store
from inkgrade.sources.list_files import write_tag_pairs
from inkgrade.sources.schemas import ARCHIVE_FEATURES, SCORES
from inkgrade.sources.tables import CSV_OPTIONS, table_path
from inkgrade.study import N_FOLDS, run_greedy_search, run_study_on_file

ALL_SIZES = range(1, len(ARCHIVE_FEATURES) + 1)
FOREST_SIZES = range(50, 60)

_SELECTION_SCHEMA = """feature string, importance double, rank_no int, selected boolean,
    mcrmse_all double, mcrmse_selected double"""

FeatureSubset = tuple[int, ...]


def _load_study_dataset(spark: SparkSession, data_dir: str) -> Dataset:
    return load_archive_dataset(spark, data_dir, STUDY_SEED)


def _build_selector(dataset: Dataset) -> FeatureSelector:
    return FeatureSelector(dataset.features, dataset.moments())


def _build_selection_rows(
    features: Sequence[str], importance, selected, *errors: float
) -> list[tuple]:
    ranked = enumerate(
        zip(features, importance, rank_descending(importance, features), strict=True)
    )
    return [(*fields, index in selected, *errors) for index, fields in ranked]


def _build_weight_selection_rows(selector: FeatureSelector, model: str) -> list[tuple]:
    importance, selected = selector.by_weights(model)
    errors = selector.held_out_error(model), selector.held_out_error(model, selected)
    return _build_selection_rows(selector.features, importance, selected, *errors)


def select_by_linear_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select features with above-average least-squares or ridge weights.

    Reports the held-out error before and after refitting on the selected features.
    """
    selector = _build_selector(_load_study_dataset(spark, data_dir))
    rows = (
        (model, *row)
        for model in PENALTIES
        for row in _build_weight_selection_rows(selector, model)
    )
    return create_summary_df(spark, rows, f"model string, {_SELECTION_SCHEMA}")


def select_by_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select features that lasso retains for any score, and report the error after refitting."""
    rows = _build_weight_selection_rows(
        _build_selector(_load_study_dataset(spark, data_dir)), "lasso"
    )
    return create_summary_df(spark, rows, _SELECTION_SCHEMA).drop("rank_no")


def select_by_forest(
    spark: SparkSession, data_dir: str, settings: ForestSettings | None = None
) -> DataFrame:
    """Select features with above-average random forest importance.

    Reports the held-out error before and after refitting on the selected features.
    """
    dataset = _load_study_dataset(spark, data_dir)
    with persisted(dataset.rows), forest_grower(dataset, settings) as fit_forests:
        baseline = fit_forests(None)
        importance = baseline.importances()
        selected = select_above_threshold(importance, dataset.features)
        errors = [
            forests.held_out_mcrmse() for forests in (baseline, fit_forests(selected))
        ]
    rows = _build_selection_rows(dataset.features, importance, selected, *errors)
    return create_summary_df(spark, rows, _SELECTION_SCHEMA)


def f_score_ranking(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Rank features by F-score for each target, flagging those in the top ``k`` for any target."""
    selector = FeatureSelector(
        ARCHIVE_FEATURES,
        _load_study_dataset(spark, data_dir).moments(for_fitting=False),
    )
    f_scores = selector.f_scores()
    ranks = [rank_descending(row, selector.features) for row in f_scores]
    rows = (
        (score, feature, f_scores[i, j], ranks[i][j], any(row[j] <= k for row in ranks))
        for i, score in enumerate(SCORES)
        for j, feature in enumerate(selector.features)
    )
    schema = (
        "score string, feature string, f_score double, rank_no int, in_union boolean"
    )
    return create_summary_df(spark, rows, schema)


def _run_k_best_sweep(
    spark: SparkSession,
    selector: FeatureSelector,
    sizes: Sequence[int],
    measure: Callable[[list[FeatureSubset]], Sequence[float]],
    tie: float = 0.0,
) -> DataFrame:
    """Compute the held-out error of the top-``k`` features for each ``k`` in ``sizes``.

    Each subset is the union of the per-score top ``k``. Duplicate subsets are evaluated only once.
    """
    subset_by_k = selector.k_best(sizes)
    subsets = sorted(set(subset_by_k.values()))
    errors = dict(zip(subsets, measure(subsets), strict=True))
    best_k = best_size({k: errors[subset] for k, subset in subset_by_k.items()}, tie)
    rows = (
        (k, selector.names(s), len(s), errors[s], k == best_k)
        for k, s in subset_by_k.items()
    )
    schema = (
        "k int, features array<string>, n_features int, mcrmse double, best boolean"
    )
    return create_summary_df(spark, rows, schema)


def k_best_sweep_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate least squares on the ``k`` most correlated features for each ``k``."""
    selector = _build_selector(_load_study_dataset(spark, data_dir))

    def evaluate_subsets(subsets: list[FeatureSubset]) -> list[float]:
        return [selector.held_out_error("least_squares", subset) for subset in subsets]

    return _run_k_best_sweep(
        spark, selector, ALL_SIZES, evaluate_subsets, SIZE_TIE_TOLERANCE
    )


def k_best_sweep_svr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate linear SVR on the ``k`` most correlated features for each ``k``."""

    def evaluate_subsets(subsets: list[FeatureSubset]) -> list[float]:
        fits_by_subset = fit_on_subsets(dataset, selector.moments.train, subsets)
        return [
            linear.mcrmse(fits, selector.moments.held_out)
            for fits in fits_by_subset.values()
        ]

    dataset = _load_study_dataset(spark, data_dir)
    with persisted(dataset.rows):
        selector = _build_selector(dataset)
        return _run_k_best_sweep(spark, selector, ALL_SIZES, evaluate_subsets)


def k_best_sweep_forest(
    spark: SparkSession,
    data_dir: str,
    settings: ForestSettings | None = None,
    sizes: Sequence[int] = FOREST_SIZES,
) -> DataFrame:
    """Evaluate random forests on the ``k`` most correlated features for each ``k`` in ``sizes``."""

    def evaluate_subsets(subsets: list[FeatureSubset]) -> list[float]:
        return [fit_forests(subset).held_out_mcrmse() for subset in subsets]

    dataset = _load_study_dataset(spark, data_dir)
    with persisted(dataset.rows), forest_grower(dataset, settings) as fit_forests:
        return _run_k_best_sweep(
            spark, _build_selector(dataset), sizes, evaluate_subsets
        )


def _build_greedy_path_table(
    spark: SparkSession, data_dir: str, direction: str, changed: str
) -> DataFrame:
    selector = _build_selector(_load_study_dataset(spark, data_dir).with_folds(N_FOLDS))
    rows = []
    for model in PENALTIES:
        path, best_step = run_greedy_search(selector, direction, model)
        for step in path:
            subset_fields = (
                len(step.columns),
                step.changed,
                selector.names(step.columns),
            )
            rows.append(
                (model, *subset_fields, step.cv_mcrmse, step.mcrmse, step is best_step)
            )
    schema = f"""model string, k int, {changed} string, features array<string>,
        cv_mcrmse double, mcrmse double, best boolean"""
    return create_summary_df(spark, rows, schema)


def forward_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run cross-validated forward selection and return each step's added feature and error."""
    return _build_greedy_path_table(spark, data_dir, "forward", "added").drop(
        "features"
    )


def backward_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run cross-validated backward elimination and return each step's removed feature and error."""
    return _build_greedy_path_table(spark, data_dir, "backward", "removed")


def feature_selection_study(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compare all selection methods for linear models in a single pass over the archive.

    Writes the comparison, sorted best first, and the essays with only the best feature subset.
    """
    path = table_path(data_dir, "feature_archive")
    return run_study_on_file(
        spark, path, ARCHIVE_FEATURES, resolve_work_dir(spark, work_dir)
    ).comparison


def csv_feature_selection_study(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the 45 text features as CSV, and compare all selection methods on that file."""
    settings = build_default_settings(spark, data_dir, work_dir)
    table = ScoringRun(spark, settings).graded_table()
    with store.new_version(spark, settings.output_path("export")) as version_dir:
        path = f"{version_dir}/features.csv"
        table.write.options(**CSV_OPTIONS).csv(path)
    return run_study_on_file(spark, path, feature_names(), settings.work_dir).comparison


def tag_pair_selection_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, size: int = 50
) -> DataFrame:
    """Run forward selection over the text features and all POS tag pairs in the training essays.

    Writes the selected pairs as a list file for ``inputs.tag_pairs``, and the scored essays with
    only the selected features. A pair's feature name is its two tags separated by a space.
    """
    settings = build_default_settings(spark, data_dir, work_dir)
    extractor = load_extractor(spark, settings)
    graded = load_graded_rows(spark, data_dir, "full_text", *SCORES)
    essays = deduplicate(graded.filter(f"{finite_sum(SCORES)} IS NOT NULL"))
    scalar_entries = ", ".join(
        f"{literal(name)}, {finite_or(name, '0D')}" for name in SCALAR_FEATURES
    )
    table = select(
        extractor.extract(with_pair_shares(essays, extractor.tagger)),
        *("text_id", *SCORES),
        candidates=f"map_concat(map({scalar_entries}), pairs)",
    )
    table = materialize(table, "candidates")
    search = SparseFeatureSearch(table, STUDY_SEED, N_FOLDS)
    path = search.forward_path(size)

    selected = [step.changed for step in path]
    with store.new_version(
        spark, f"{settings.work_dir}/tag_pair_selection"
    ) as version_dir:
        pairs = [
            tuple(name.split(" ", 1))
            for name in selected
            if name not in SCALAR_FEATURES
        ]
        write_tag_pairs(spark, pairs, f"{version_dir}/tag_pairs")
        write_table(
            expand_candidate_columns(table, selected), f"{version_dir}/final_features"
        )
    rows = (
        (
            k,
            s.changed,
            s.changed not in SCALAR_FEATURES,
            len(search.names),
            s.cv_mcrmse,
            s.mcrmse,
        )
        for k, s in enumerate(path, start=1)
    )
    schema = """k int, added string, is_pair boolean, n_candidates int,
        cv_mcrmse double, mcrmse double"""
    return create_summary_df(spark, rows, schema)
