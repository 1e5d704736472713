"""Queries that fit, tune and save Spark ML estimators, and select features for them."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator
from pyspark.ml.regression import (
    GBTRegressor,
    GeneralizedLinearRegression,
    LinearRegression,
)
from pyspark.sql import DataFrame, SparkSession

from inkgrade.frames import extend, select, create_summary_df
from inkgrade.functions.numbers import finite_sum
from inkgrade.functions.splits import STUDY_SEED, TRAINING_SEED, is_held_out
from inkgrade.functions.sql import literal
from inkgrade.models.dataset import Dataset
from inkgrade.models.forest import DEEP_FOREST, ForestSettings
from inkgrade.models.selection import best_size, rank_descending
from inkgrade.models.training import report_rmse
from inkgrade.pipelines.persistence import load_pipeline, save_pipeline
from inkgrade.pipelines.scoring import (
    get_max_tree_depths,
    compute_rmse,
    build_feature_pipeline,
    build_forest_pipeline,
    select_predictions,
    get_best_params,
)
from inkgrade.pipelines.selection import (
    select_by_importance,
    evaluate_k_best,
    select_stepwise,
    select_top_features,
)
from inkgrade.pipelines.tuning import Grid, bench
from inkgrade.plans.inputs import (
    load_archive_dataset,
    build_default_settings,
    graded_essays,
    resolve_work_dir,
)
from inkgrade.scoring import read_latest_essays
from inkgrade.session import materialize
from inkgrade.sources import store
from inkgrade.sources.schemas import ARCHIVE_FEATURES, ESSAY, SCORES
from inkgrade.sources.tables import load, publish_csv

SWEEP_SIZES = (1, 3, 5, 10, 15)


def _build_gbt_regressor() -> Estimator:
    return GBTRegressor(
        maxDepth=3, maxIter=10, stepSize=0.15, minInstancesPerNode=10, seed=0
    )


def _build_poisson_regressor() -> Estimator:
    return GeneralizedLinearRegression(
        family="poisson", link="log", regParam=0.01, tol=1e-5
    )


def _load_positive_score_dataset(
    spark: SparkSession, data_dir: str, seed: int
) -> Dataset:
    """Load the archived essays whose scores are all positive, as required by a log link."""
    archive_df = load(spark, data_dir, "feature_archive").filter(
        f"least({', '.join(SCORES)}) > 0"
    )
    return Dataset.of(archive_df, ARCHIVE_FEATURES, seed, has_copies=True)


def _build_default_searches() -> dict[str, tuple[Estimator, Grid]]:
    return {
        "boosted": (_build_gbt_regressor(), {"maxDepth": (2, 4)}),
        "poisson": (_build_poisson_regressor(), {"regParam": (0.01, 0.1, 1.0)}),
    }


def custom_model_tuning_job(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    searches: Mapping[str, tuple[Estimator, Grid]] | None = None,
) -> DataFrame:
    """Tune custom estimators on standardised archived features and evaluate the best models.

    ``searches`` maps a name to an estimator and its grid; the defaults are gradient-boosted trees
    and Poisson regression. Only essays with positive scores are used, as required by a log link.
    ``setting`` is the value of the grid's numeric parameter if it has exactly one, otherwise null.
    The stored report also includes all ``settings`` as a string.
    """
    rows = []
    with bench(
        _load_positive_score_dataset(spark, data_dir, TRAINING_SEED)
    ) as prepared:
        for name, (estimator, grid) in (searches or _build_default_searches()).items():
            result = prepared.tune(estimator, grid)
            for candidate in result.candidates:
                numeric_values = [
                    float(v)
                    for v in candidate.settings.values()
                    if isinstance(v, int | float)
                ]
                setting = numeric_values[0] if len(numeric_values) == 1 else None
                errors = (
                    (result.rmse[candidate.score], result.mcrmse)
                    if candidate.best
                    else (None, None)
                )
                metrics = candidate.cv_rmse, candidate.best, *errors
                rows.append(
                    (name, candidate.score, setting, *metrics, str(candidate.settings))
                )
    schema = """model string, score string, setting double, cv_rmse double, best boolean,
        rmse double, mcrmse double, settings string"""
    report_df = create_summary_df(spark, rows, schema).coalesce(1)
    return store.publish(
        report_df, f"{resolve_work_dir(spark, work_dir)}/tuning_report"
    ).drop("settings")


def custom_model_comparison(
    spark: SparkSession,
    data_dir: str,
    estimators: Mapping[str, Estimator] | None = None,
) -> DataFrame:
    """Evaluate custom estimators with the same split and output schema as ``model_comparison``.

    The defaults are gradient-boosted trees and Huber regression, which is robust to outliers.
    """
    huber = LinearRegression(loss="huber", regParam=0.01, maxIter=30)
    estimators = estimators or {"boosted": _build_gbt_regressor(), "huber": huber}
    with bench(load_archive_dataset(spark, data_dir, STUDY_SEED)) as prepared:
        n_held_out = prepared.held_out.count()
        results = {
            name: prepared.score(estimator) for name, estimator in estimators.items()
        }
    rows = (
        (name, score, n_held_out, rmse, result.mcrmse)
        for name, result in results.items()
        for score, rmse in result.rmse.items()
    )
    schema = "model string, score string, n_held_out bigint, rmse double, mcrmse double"
    return create_summary_df(spark, rows, schema)


def select_by_custom_model(
    spark: SparkSession, data_dir: str, estimator: Estimator | None = None
) -> DataFrame:
    """Select features by importance in a custom tree or linear model and report the refit error.

    The default estimator is Poisson regression. It is fitted on the standardised features of
    archived essays with positive scores. Constant features get zero importance and are excluded
    from the mean importance.
    """
    with bench(_load_positive_score_dataset(spark, data_dir, STUDY_SEED)) as prepared:
        result = select_by_importance(prepared, estimator or _build_poisson_regressor())
    importances = [result.importance.get(name, 0.0) for name in ARCHIVE_FEATURES]
    ranked = zip(
        ARCHIVE_FEATURES,
        importances,
        rank_descending(importances, ARCHIVE_FEATURES),
        strict=True,
    )
    errors = result.mcrmse_all, result.mcrmse_selected
    rows = (
        (name, value, rank, name in result.selected, *errors)
        for name, value, rank in ranked
    )
    schema = """feature string, importance double, rank_no int, selected boolean,
        mcrmse_all double, mcrmse_selected double"""
    return create_summary_df(spark, rows, schema)


def custom_model_k_best_sweep(
    spark: SparkSession,
    data_dir: str,
    estimator: Estimator | None = None,
    sizes: Sequence[int] = SWEEP_SIZES,
) -> DataFrame:
    """Evaluate a custom estimator on the k most correlated features, for several values of k.

    Uses the same essays and default estimator as ``select_by_custom_model``.
    """
    with bench(_load_positive_score_dataset(spark, data_dir, STUDY_SEED)) as prepared:
        results = evaluate_k_best(
            prepared, estimator or _build_poisson_regressor(), sizes
        )
    best_k = best_size({k: mcrmse for k, (_, mcrmse) in results.items()})
    rows = (
        (k, names, len(names), mcrmse, k == best_k)
        for k, (names, mcrmse) in results.items()
    )
    schema = (
        "k int, features array<string>, n_features int, mcrmse double, best boolean"
    )
    return create_summary_df(spark, rows, schema)


def custom_model_stepwise_selection(
    spark: SparkSession,
    data_dir: str,
    estimator: Estimator | None = None,
    n_candidates: int = 4,
    size: int = 2,
    forward: bool = True,
) -> DataFrame:
    """Run stepwise feature selection using the cross-validation error of a custom estimator.

    Selects ``size`` of the ``n_candidates`` features with the highest F-score, at a cost of 18 fits
    per subset evaluated. ``best`` marks the step with the lowest cross-validation error. Uses the
    same essays and default estimator as ``select_by_custom_model``.
    """
    with bench(_load_positive_score_dataset(spark, data_dir, STUDY_SEED)) as prepared:
        steps = select_stepwise(
            select_top_features(prepared, n_candidates),
            estimator or _build_poisson_regressor(),
            size,
            forward,
        )
    steps_by_size = {len(step.features): step for step in steps}
    best_k = best_size({k: step.cv_mcrmse for k, step in steps_by_size.items()})
    rows = (
        (
            k,
            step.changed,
            sorted(step.features),
            step.cv_mcrmse,
            step.mcrmse,
            k == best_k,
        )
        for k, step in steps_by_size.items()
    )
    schema = """k int, changed string, features array<string>,
        cv_mcrmse double, mcrmse double, best boolean"""
    return create_summary_df(spark, rows, schema)


def tuned_pipeline_scoring_job(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    search: tuple[Estimator, Grid] | None = None,
) -> DataFrame:
    """Tune a custom regressor on text features, save it with its word lists, and score essays.

    ``search`` is an MLlib regressor and its grid, by default ridge regression with three penalties.
    Held-out and new essays are scored using only the saved pipeline. The stored report contains
    each score's held-out error and its best ``settings`` as JSON.
    """
    regressor, grid = search or (LinearRegression(), {"regParam": (0.01, 0.1, 1.0)})
    settings = build_default_settings(spark, data_dir, work_dir)
    output_dir = f"{settings.work_dir}/tuned"
    held_out_expr = is_held_out("text_id", TRAINING_SEED)
    graded_df = graded_essays(spark, data_dir, "full_text", *SCORES)
    graded_df = graded_df.filter(f"{finite_sum(SCORES)} IS NOT NULL")
    tuned_model = build_feature_pipeline(spark, settings, regressor, grid).fit(
        graded_df.filter(f"NOT {held_out_expr}")
    )
    save_pipeline(spark, tuned_model, f"{output_dir}/pipeline")

    model = load_pipeline(spark, f"{output_dir}/pipeline")
    new_df = select(
        read_latest_essays(spark, settings.input_path("new_essays")),
        *ESSAY,
        side="'new'",
    )
    essays_df = extend(graded_df.filter(held_out_expr), side="'held_out'")
    essays_df = essays_df.unionByName(new_df, allowMissingColumns=True)
    scored_df = materialize(
        model.transform(essays_df).drop("full_text", "features"), "tuned-scores"
    )
    rmse = compute_rmse(scored_df.filter("side = 'held_out'"))
    best_params = get_best_params(model, grid)
    mcrmse = report_rmse(rmse)
    report = (
        (s, rmse[s], mcrmse, json.dumps(best_params[s], default=str)) for s in SCORES
    )
    report = create_summary_df(
        spark, report, "score string, rmse double, mcrmse double, settings string"
    )
    store.publish(report.coalesce(1), f"{output_dir}/report")
    publish_csv(
        select_predictions(scored_df.filter("side = 'new'"), "text_id"),
        f"{output_dir}/predictions",
    )
    return select_predictions(scored_df, "side", "text_id")


def deep_forest_scoring_job(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    forest: ForestSettings = DEEP_FOREST,
) -> DataFrame:
    """Train deep forests on text features, save them with their word lists, and score essays.

    Every essay is scored twice: by the in-memory pipeline, and by the pipeline reloaded from its
    saved files, which is what a later run would use.
    """
    settings = build_default_settings(spark, data_dir, work_dir)
    output_dir = f"{settings.work_dir}/deep_forest"
    graded_df = graded_essays(spark, data_dir, "full_text", *SCORES)
    split_expr = f"if({is_held_out('text_id', STUDY_SEED)}, 'held_out', 'train')"
    graded_df = extend(
        graded_df.filter(f"{finite_sum(SCORES)} IS NOT NULL"), side=split_expr
    )
    new_df = select(
        read_latest_essays(spark, settings.input_path("new_essays")),
        *ESSAY,
        side="'new'",
    )
    essays_df = graded_df.unionByName(new_df, allowMissingColumns=True)

    model = build_forest_pipeline(spark, settings, forest).fit(
        graded_df.filter("side = 'train'")
    )
    save_pipeline(spark, model, f"{output_dir}/pipeline")
    scored_df = materialize(
        model.transform(essays_df).drop("full_text", "features"), "forest-scores"
    )
    rmse = compute_rmse(scored_df.filter("side = 'held_out'"))
    depths = get_max_tree_depths(spark, model)
    mcrmse = report_rmse(rmse)
    report = ((score, rmse[score], mcrmse, depths[score]) for score in SCORES)
    report = create_summary_df(
        spark, report, "score string, rmse double, mcrmse double, depth int"
    )
    store.publish(report.coalesce(1), f"{output_dir}/report")

    rescored_df = load_pipeline(spark, f"{output_dir}/pipeline").transform(
        essays_df.select("side", *ESSAY)
    )
    rescored_df = materialize(
        rescored_df.drop("full_text", "features"), "forest-scores"
    )
    publish_csv(
        select_predictions(rescored_df.filter("side = 'new'"), "text_id"),
        f"{output_dir}/predictions",
    )
    trained_predictions, loaded_predictions = (
        select_predictions(
            extend(df, origin=literal(origin)), "origin", "side", "text_id"
        )
        for origin, df in (("trained", scored_df), ("loaded", rescored_df))
    )
    return trained_predictions.union(loaded_predictions)
