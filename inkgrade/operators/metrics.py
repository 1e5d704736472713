"""Root mean squared error per score, and its mean over the scores (MCRMSE)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from inkgrade.frames import aggregate, extend, select
from inkgrade.functions.numbers import finite_or
from inkgrade.sources.schemas import SCORES


def _finite_scores(
    df: DataFrame, scores: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    return select(
        df,
        "text_id",
        *passthrough_cols,
        **{score: finite_or(score) for score in scores},
    )


def sum_squared_errors(
    predictions: DataFrame,
    labels: DataFrame,
    group_col: str,
    scores: Sequence[str] = SCORES,
) -> DataFrame:
    """Return each group's prediction count and, per score, a count and a sum of squared errors.

    Predictions are pre-aggregated to a count, mean and variance per essay before joining
    ``labels``, which has one row per essay, so an essay with many predictions does not skew the
    join. The results are additive across batches.
    """
    essay_aggs, group_aggs = {}, {}
    for score in scores:
        n, mean, variance = (f"{stat}_{score}" for stat in ("n", "mean", "variance"))
        essay_aggs |= {
            n: f"count({score})",
            mean: f"avg({score})",
            variance: f"var_pop({score})",
        }
        group_aggs[n] = f"sum(if({score} IS NULL, 0, {n}))"
        group_aggs[f"squares_{score}"] = (
            f"sum({n} * ({variance} + pow({mean} - {score}, 2)))"
        )
    per_essay = aggregate(
        _finite_scores(predictions, scores, group_col),
        "text_id",
        group_col,
        n_marks="count(*)",
        **essay_aggs,
    )
    joined = per_essay.join(_finite_scores(labels, scores), "text_id")
    return aggregate(joined, group_col, n_marks="sum(n_marks)", **group_aggs)


def mcrmse(
    error_sums: DataFrame, group_col: str, scores: Sequence[str] = SCORES
) -> DataFrame:
    """Compute the RMSE per score and their mean from the output of ``sum_squared_errors``.

    The mean is null if any RMSE is null.
    """
    rmse_exprs = {
        f"rmse_{score}": f"sqrt(try_divide(squares_{score}, n_{score}))"
        for score in scores
    }
    rmse_df = select(error_sums, group_col, "n_marks", **rmse_exprs)
    return extend(rmse_df, mcrmse=f"({' + '.join(rmse_exprs)}) / {len(rmse_exprs)}")
