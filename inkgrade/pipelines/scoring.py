"""Build pipelines to train on graded essays, and score raw text with a fitted or saved pipeline."""

from __future__ import annotations

import math

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from inkgrade.frames import aggregate, select
from inkgrade.models.forest import DEEP_FOREST, ForestSettings
from inkgrade.pipelines.forests import ForestScorer, ForestScorerModel
from inkgrade.pipelines.persistence import load_pipeline
from inkgrade.pipelines.stages import PerScoreRegressor, TextFeatures, predicted
from inkgrade.pipelines.tuning import Grid
from inkgrade.scoring import read_latest_essays, load_word_lists
from inkgrade.session import run_concurrently
from inkgrade.settings import Settings
from inkgrade.sources.schemas import SCORES
from inkgrade.sources.tables import publish_csv


def _build_text_features(spark: SparkSession, settings: Settings) -> TextFeatures:
    *word_tables, tag_pairs = load_word_lists(spark, settings)
    return TextFeatures(*word_tables, tag_pairs=tag_pairs)


def build_feature_pipeline(
    spark: SparkSession,
    settings: Settings,
    regressor: Estimator,
    grid: Grid | None = None,
) -> Pipeline:
    """Build a pipeline of text features from the configured word lists and one regressor per score."""
    return Pipeline(
        stages=[
            _build_text_features(spark, settings),
            PerScoreRegressor(regressor, grid=grid),
        ]
    )


def build_forest_pipeline(
    spark: SparkSession,
    settings: Settings,
    forest_settings: ForestSettings = DEEP_FOREST,
) -> Pipeline:
    """Build a pipeline like ``build_feature_pipeline``, with one random forest per score."""
    return Pipeline(
        stages=[_build_text_features(spark, settings), ForestScorer(forest_settings)]
    )


def get_best_params(model: PipelineModel, grid: Grid) -> dict[str, dict[str, object]]:
    """Return the best grid values per score from a model tuned via ``build_feature_pipeline``."""
    names = [param if isinstance(param, str) else param.name for param in grid]
    return {
        score_model.getLabelCol(): {
            name: score_model.getOrDefault(name) for name in names
        }
        for score_model in model.stages[-1].stages
    }


def get_max_tree_depths(spark: SparkSession, model: PipelineModel) -> dict[str, int]:
    """Return the maximum tree depth per score for a model fitted via ``build_forest_pipeline``."""
    if isinstance(last_stage := model.stages[-1], ForestScorerModel):
        return {score: forest.depth for score, forest in last_stage.forests.items()}
    forests = last_stage.stages
    depths = run_concurrently(
        spark, lambda forest: max(tree.depth for tree in forest.trees), forests
    )
    return {
        forest.getLabelCol(): depth
        for forest, depth in zip(forests, depths, strict=True)
    }


def select_predictions(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select ``passthrough_cols`` and the prediction columns, aliased to their score names."""
    return select(
        df, *passthrough_cols, **{score: predicted(score) for score in SCORES}
    )


def compute_rmse(df: DataFrame) -> dict[str, float]:
    """Compute the RMSE per score over the graded essays in a pipeline's output, or NaN if none."""
    rmse_exprs = {
        score: f"sqrt(avg(pow({score} - {predicted(score)}, 2)))" for score in SCORES
    }
    rmse_by_score = aggregate(df, **rmse_exprs).first().asDict()
    return {
        score: math.nan if rmse is None else rmse
        for score, rmse in rmse_by_score.items()
    }


def score_with_saved_pipeline(
    spark: SparkSession, model_path: str, essays_path: str, output_path: str
) -> str:
    """Score each essay's latest version with a saved pipeline and return the CSV output folder."""
    predictions_df = load_pipeline(spark, model_path).transform(
        read_latest_essays(spark, essays_path)
    )
    return publish_csv(select_predictions(predictions_df, "text_id"), output_path)
