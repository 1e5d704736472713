"""Queries that fit a model family to each score and evaluate it on held-out essays."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from inkgrade.frames import aggregate, extend, select, create_summary_df
from inkgrade.functions.numbers import dot, to_double_array, finite_sum
from inkgrade.functions.splits import STUDY_SEED, TRAINING_SEED, is_held_out
from inkgrade.functions.sql import array, let, literal_array
from inkgrade.models import linear, polynomial, specs
from inkgrade.models.dataset import Dataset, feature_vector, embedding_feature_names
from inkgrade.models.forest import Forests, ForestSettings
from inkgrade.models.scorer import unpivot_with_actuals
from inkgrade.models.selection import LINEAR_MODELS
from inkgrade.models.sparse_ridge import SparseRidge
from inkgrade.models.svr import fit_on_subsets
from inkgrade.models.training import compare_settings, fit_scaler, report_rmse, train
from inkgrade.operators.copies import deduplicate
from inkgrade.operators.features import feature_names
from inkgrade.operators.tfidf import PHRASE_TERMS, Vocabulary
from inkgrade.plans.inputs import (
    load_archive_dataset,
    build_default_settings,
    load_graded_rows,
    build_hashed_settings,
    resolve_work_dir,
)
from inkgrade.plans.vectors import POLYNOMIAL_FEATURES, unit_embeddings_with_scores
from inkgrade.scoring import ScoringRun
from inkgrade.session import materialize, persisted
from inkgrade.settings import EncoderSettings
from inkgrade.sources import store
from inkgrade.sources.schemas import EMBEDDING_WIDTH, SCORES
from inkgrade.sources.tables import publish_csv


def _fit_term_weights(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    data = load_archive_dataset(spark, data_dir, STUDY_SEED)
    moments = data.moments()
    rows = []
    for score, fit in zip(
        data.targets, LINEAR_MODELS[model](moments.train), strict=True
    ):
        terms = zip(
            ("intercept", *data.features), (fit.intercept, *fit.weights), strict=True
        )
        rmse = fit.rmse(moments.held_out)
        rows += ((score, term, weight, moments.train.n, rmse) for term, weight in terms)
    schema = "score string, term string, weight double, n_train bigint, rmse double"
    return create_summary_df(spark, rows, schema)


def least_squares_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ordinary least squares on unscaled archived features, with one row per score and term."""
    return _fit_term_weights(spark, data_dir, "least_squares")


def ridge_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ridge regression on unscaled archived features, with one row per score and term."""
    return _fit_term_weights(spark, data_dir, "ridge")


def lasso_fit(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    """Fit a lasso on unscaled archived features; dropped features have a weight of exactly 0."""
    data = load_archive_dataset(spark, data_dir, STUDY_SEED)
    moments = data.moments()
    n_train = moments.train.n
    held_out_moments = moments.held_out
    rows = (
        (
            score,
            n_train,
            fit.intercept,
            fit.weights.tolist(),
            fit.objective,
            fit.rmse(held_out_moments),
        )
        for score, fit in zip(
            data.targets, linear.lasso(moments.train, alpha=alpha), strict=True
        )
    )
    schema = """score string, n_train bigint, intercept double, weights array<double>,
        objective double, rmse double"""
    return create_summary_df(spark, rows, schema)


def _fit_standardised(
    spark: SparkSession, data_dir: str, models: dict[str, specs.ModelSpec]
) -> DataFrame:
    data = load_archive_dataset(spark, data_dir, TRAINING_SEED)
    trained = train(data, replace(specs.FEATURE_TRAINING, models=models))
    return trained.report(spark).drop("n_held_out", "mcrmse")


def elastic_net_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the tuned elastic net to every score on standardised archived features."""
    models = dict.fromkeys(SCORES, specs.FEATURE_MODELS["cohesion"])
    return _fit_standardised(spark, data_dir, models)


def linear_svr_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the five tuned linear SVR models on standardised archived features."""
    models = {
        s: spec
        for s, spec in specs.FEATURE_MODELS.items()
        if isinstance(spec, specs.Svr)
    }
    return _fit_standardised(spark, data_dir, models)


def _load_embedding_dataset(spark: SparkSession, data_dir: str) -> Dataset:
    embeddings_df = unit_embeddings_with_scores(spark, data_dir)
    return Dataset.of(
        embeddings_df,
        embedding_feature_names(EMBEDDING_WIDTH),
        TRAINING_SEED,
        x="embedding",
    )


def poly_svr_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score held-out essays with kernel SVRs on archived embeddings, each at its tuned degree."""
    data = _load_embedding_dataset(spark, data_dir)
    scorer = train(
        data, replace(specs.EMBEDDING_TRAINING, models=specs.TUNED_KERNEL_MODELS)
    ).scorer
    return unpivot_with_actuals(
        scorer.score(data.rows.filter("held_out"), "x", "text_id", "y"), SCORES
    )


def wide_svr_fit(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    encoding: EncoderSettings | None = None,
    training: specs.TrainingConfig = specs.KERNEL_COMPARISON,
) -> DataFrame:
    """Compare linear and cubic SVRs on high-dimensional hashed embeddings for several C values."""
    run = ScoringRun(spark, build_hashed_settings(spark, data_dir, work_dir, encoding))
    return compare_settings(run.handler.dataset(run.graded_table()), training)


def sketched_kernel_comparison(
    spark: SparkSession,
    data_dir: str,
    training: specs.TrainingConfig = specs.KERNEL_COMPARISON,
) -> DataFrame:
    """Compare linear and sketched cubic models on archived embeddings, without landmark essays."""
    return compare_settings(
        _load_embedding_dataset(spark, data_dir), replace(training, landmarks=0)
    )


def embedding_grid_search(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    training: specs.TrainingConfig = specs.EMBEDDING_SEARCH,
) -> DataFrame:
    """Cross-validate every kernel setting on archived embeddings; refit and report the best."""
    trained = train(
        _load_embedding_dataset(spark, data_dir), replace(training, grid_search=True)
    )
    trained.publish_report(
        spark, f"{resolve_work_dir(spark, work_dir)}/embedding_search_report"
    )
    return trained.trial_table(spark).drop("alpha", "l1_ratio")


def hashed_embedding_grid_search(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    encoding: EncoderSettings | None = None,
    training: specs.TrainingConfig = specs.WIDE_SEARCH,
) -> DataFrame:
    """Cross-validate kernel, C and epsilon on wide hashed embeddings; refit and save the best.

    All scores, candidates and folds are fitted in the same passes over the data. A later run with
    the same ``work_dir`` and encoding can load the models and predict.
    """
    settings = build_hashed_settings(spark, data_dir, work_dir, encoding)
    run = ScoringRun(
        spark, replace(settings, embeddings=replace(training, grid_search=True))
    )
    trained = run.train()
    run.save()
    return trained.trial_table(spark).drop("alpha", "l1_ratio")


def _publish_errors(spark: SparkSession, errors: dict[str, float], path: str) -> None:
    errors = dict.fromkeys(SCORES, np.nan) | errors
    mcrmse = report_rmse(errors)
    rows = ((score, rmse, mcrmse) for score, rmse in errors.items())
    report_df = create_summary_df(
        spark, rows, "score string, rmse double, mcrmse double"
    )
    store.publish(report_df.coalesce(1), path)


def random_forest_fit(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: ForestSettings | None = None,
) -> DataFrame:
    """Score held-out essays with per-score random forests on archived features; save the RMSEs."""
    data = load_archive_dataset(spark, data_dir, STUDY_SEED).materialized()
    forests = Forests.fit(data, settings=settings)
    _publish_errors(
        spark,
        forests.held_out_rmse(),
        f"{resolve_work_dir(spark, work_dir)}/forest_report",
    )
    return unpivot_with_actuals(
        forests.predict(data.rows.filter("held_out")), data.targets
    )


def polynomial_degree_sweep(
    spark: SparkSession, data_dir: str, features: Sequence[str] = POLYNOMIAL_FEATURES
) -> DataFrame:
    """Compare training and held-out error for polynomial degrees 0 to 3 to detect overfitting."""
    results = polynomial.degree_sweep(
        load_archive_dataset(spark, data_dir, STUDY_SEED, features)
    )
    schema = (
        "degree int, n_terms int, n_train bigint, train_mcrmse double, mcrmse double"
    )
    return create_summary_df(spark, map(astuple, results), schema)


def _build_indexed_vocabulary(training: DataFrame) -> tuple[Vocabulary, int]:
    vocabulary = Vocabulary.fit(training, PHRASE_TERMS)
    indexed_df = materialize(vocabulary.numbered(), "numbered-vocabulary")
    return vocabulary.stored_as(indexed_df), indexed_df.count()


def tfidf_ridge_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score held-out essays with ridge regression on TF-IDF vectors fitted on the training set."""
    graded_df = load_graded_rows(spark, data_dir, "full_text", *SCORES)
    essays_df = deduplicate(graded_df.filter(f"{finite_sum(SCORES)} IS NOT NULL"))
    held_out_expr = is_held_out("text_id", STUDY_SEED)
    vocabulary, n_terms = _build_indexed_vocabulary(
        essays_df.filter(f"NOT {held_out_expr}")
    )
    train_df = vocabulary.vectors(essays_df.filter(f"NOT {held_out_expr}"))
    model = SparseRidge.fit(train_df, n_terms, SCORES)
    return model.predict(vocabulary.vectors(essays_df.filter(held_out_expr)))


def tfidf_feature_scoring_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Score held-out and new essays with ridge regression on combined text and TF-IDF features.

    The standardised features are rotated onto their principal axes. This does not change a ridge
    model's predictions, and lets the iterative solver converge in far fewer passes.
    """
    settings = build_default_settings(spark, data_dir, work_dir)
    run = ScoringRun(spark, settings)
    held_out_expr = is_held_out("text_id", STUDY_SEED)
    extractor = run.handler.extractor
    graded_df = run.graded_table().filter(f"{finite_sum(SCORES)} IS NOT NULL")
    moments = Dataset.of(graded_df, extractor.names, STUDY_SEED).moments().train
    scaler = fit_scaler(extractor.names, moments)
    axes = np.linalg.eigh(
        moments.rescaled(scaler.mean, scaler.factor).input_scatter
    ).eigenvectors.T
    rotated_expr = (
        f"transform({array(map(literal_array, axes))}, axis -> {dot('axis', 'scaled')})"
    )
    rotated_expr = let(
        "scaled", scaler.scaled(feature_vector(extractor.names)), rotated_expr
    )
    vocabulary, n_terms = _build_indexed_vocabulary(
        graded_df.filter(f"NOT {held_out_expr}")
    )

    def assemble_features(essays_df: DataFrame) -> DataFrame:
        indices_expr = (
            f"concat(indices, sequence({n_terms}L, {n_terms + len(axes) - 1}L))"
        )
        return extend(
            vocabulary.vectors(essays_df),
            indices=indices_expr,
            weights=f"concat(weights, {rotated_expr})",
        )

    model = SparseRidge.fit(
        assemble_features(graded_df.filter(f"NOT {held_out_expr}")),
        n_terms + len(axes),
        SCORES,
    )
    split_dfs = {
        "held_out": graded_df.filter(held_out_expr),
        "new": extractor.extract(run.new_essays()),
    }
    split_dfs = {
        split: materialize(model.predict(assemble_features(df)), split)
        for split, df in split_dfs.items()
    }
    joined_df = split_dfs["held_out"].join(
        select(graded_df, "text_id", y=to_double_array(SCORES)), "text_id"
    )
    rmse_df = aggregate(
        unpivot_with_actuals(joined_df, SCORES),
        "score",
        rmse="sqrt(avg(pow(actual - predicted, 2)))",
    )
    _publish_errors(
        spark, dict(rmse_df.collect()), f"{settings.work_dir}/tfidf_scoring/report"
    )
    publish_csv(split_dfs["new"], f"{settings.work_dir}/tfidf_scoring/predictions")
    held_out_df, new_df = (
        df.selectExpr(f"'{split}' AS side", "*") for split, df in split_dfs.items()
    )
    return held_out_df.union(new_df)


def _compare_model_families(data: Dataset, forest: ForestSettings | None) -> DataFrame:
    all_indices = tuple(range(len(data.features)))
    with persisted(data.rows):
        moments = data.moments()
        fits = {name: fit(moments.train) for name, fit in LINEAR_MODELS.items()}
        fits["mean"] = linear.least_squares(moments.train, columns=())
        fits["linear_svr"] = fit_on_subsets(data, moments.train, [all_indices])[
            all_indices
        ]
        errors = {
            name: [fit.rmse(moments.held_out) for fit in score_fits]
            for name, score_fits in fits.items()
        }
        errors["forest"] = list(
            Forests.fit(data, settings=forest).held_out_rmse().values()
        )
    rows = (
        (model, score, moments.held_out.n, rmse, float(np.mean(rmses)))
        for model, rmses in errors.items()
        for score, rmse in zip(data.targets, rmses, strict=True)
    )
    schema = "model string, score string, n_held_out bigint, rmse double, mcrmse double"
    return create_summary_df(data.spark, rows, schema)


def model_comparison(
    spark: SparkSession, data_dir: str, forest: ForestSettings | None = None
) -> DataFrame:
    """Compare the held-out error of all model families and a mean baseline on archived features."""
    return _compare_model_families(
        load_archive_dataset(spark, data_dir, STUDY_SEED), forest
    )


def text_feature_model_comparison(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    forest: ForestSettings | None = None,
) -> DataFrame:
    """Compare the held-out error of all model families on the 45 text features used for scoring."""
    graded_df = ScoringRun(
        spark, build_default_settings(spark, data_dir, work_dir)
    ).graded_table()
    return _compare_model_families(
        Dataset.of(graded_df, feature_names(), STUDY_SEED), forest
    )
