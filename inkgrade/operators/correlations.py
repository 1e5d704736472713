"""Pearson correlations between many columns, and between sparse shares and scores."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from inkgrade.frames import aggregate, extend, select, create_summary_df
from inkgrade.functions import numbers
from inkgrade.functions.sql import literal
from inkgrade.operators.reduce import as_matrix, reduce_blocks
from inkgrade.session import materialize

# A summary is a stack of square matrices, one per statistic. Entry [a, b] is the statistic for
# column a over the rows where both a and b are finite.
_N, _MEAN, _SQUARES, _CROSS, _LOW, _HIGH = range(6)


def _pair_summary(values: np.ndarray) -> np.ndarray:
    is_finite = np.isfinite(values)
    weights = is_finite.astype(float)
    n = weights.T @ weights
    col_means = np.where(is_finite, values, 0).sum(axis=0) / np.maximum(n.diagonal(), 1)
    centred = np.where(is_finite, values - col_means, 0)
    offset = centred.T @ weights / np.maximum(n, 1)

    summary = np.empty((6, *n.shape))
    summary[_N], summary[_MEAN] = n, offset + col_means[:, None]
    summary[_SQUARES] = (centred**2).T @ weights - n * offset**2
    summary[_CROSS] = centred.T @ centred - n * offset * offset.T
    for stat, reduce_fn, identity in ((_LOW, np.min, np.inf), (_HIGH, np.max, -np.inf)):
        filled = np.where(is_finite, values, identity)
        summary[stat] = reduce_fn(filled, axis=0)[:, None]
        for col_idx in np.flatnonzero(~is_finite.all(axis=0)):
            summary[stat, :, col_idx] = reduce_fn(
                filled[is_finite[:, col_idx]], axis=0, initial=identity
            )
    return summary


def _merge_pair_summaries(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    merged = left + right
    right_weight = right[_N] / np.maximum(merged[_N], 1)
    delta = right[_MEAN] - left[_MEAN]
    merged[_MEAN] = left[_MEAN] + delta * right_weight
    merged[_SQUARES] += delta**2 * left[_N] * right_weight
    merged[_CROSS] += delta * delta.T * left[_N] * right_weight
    merged[_LOW] = np.minimum(left[_LOW], right[_LOW])
    merged[_HIGH] = np.maximum(left[_HIGH], right[_HIGH])
    return merged


def compute_correlations(
    df: DataFrame, columns: Sequence[str], target_columns: Sequence[str]
) -> DataFrame:
    """Compute ``n`` and Pearson ``r`` for ``columns`` against ``target_columns`` in one pass.

    Each pair uses only the rows where both values are finite; ``r`` is null if either column is
    constant over those rows.
    """
    names = list(dict.fromkeys([*columns, *target_columns]))
    empty_summary = np.zeros((6, len(names), len(names)))
    summary = reduce_blocks(
        select(df, cells=numbers.to_double_array(names)),
        lambda block: [("pairs", _pair_summary(as_matrix(block["cells"])))],
        empty_summary.nbytes,
        _merge_pair_summaries,
    ).get("pairs", empty_summary)
    norms = np.sqrt(
        np.where(summary[_LOW] < summary[_HIGH], abs(summary[_SQUARES]), np.nan)
    )
    r = np.clip((summary[_CROSS] + summary[_CROSS].T) / (2 * norms * norms.T), -1, 1)
    col_index = {name: i for i, name in enumerate(names)}
    records = (
        (
            a,
            b,
            int(summary[_N, col_index[a], col_index[b]]),
            r[col_index[a], col_index[b]],
        )
        for a in columns
        for b in target_columns
    )
    schema = "column_a string, column_b string, n bigint, r double"
    return create_summary_df(df.sparkSession, records, schema)


def correlate_shares(
    shares: DataFrame, keys: Sequence[str], scores: Sequence[str]
) -> DataFrame:
    """Correlate each key's ``share`` with each score, treating missing rows as a share of 0.

    ``shares`` is sparse, with one row per observed essay and key. The zeros are never
    materialised: their contribution is derived from the per-key and overall statistics. One extra
    null-key row per essay collects the overall statistics in the same pass.
    """
    is_first = (
        f"row_number() OVER (PARTITION BY text_id ORDER BY {', '.join(keys)}) = 1"
    )
    df = extend(shares, is_first=is_first)
    df = extend(df, overall="explode(if(is_first, array(false, true), array(false)))")
    df = extend(df, **{key: f"if(overall, NULL, {key})" for key in keys})
    score_aggs = {score: f"""named_struct(
            'mean', avg({score}),
            'variance', if(min({score}) < max({score}), var_pop({score}), NULL),
            'covariance', covar_pop(share, {score}))""" for score in scores}
    stats = aggregate(
        df,
        "overall",
        *keys,
        n_essays="count(*)",
        mean="avg(share)",
        variance="var_pop(share)",
        varies="min(share) < max(share)",
        **score_aggs,
    )
    stats = materialize(stats, "share-statistics")
    overall_stats = stats.filter("overall").first()
    n = overall_stats.n_essays if overall_stats else 0

    sum_squares = (
        f"n_essays * (variance + mean * mean * (1 - try_divide(n_essays, {n})))"
    )
    stack_args = []
    for score in scores:
        mean, variance, _ = map(
            literal, overall_stats[score] if overall_stats else (None,) * 3
        )
        sum_products = (
            f"n_essays * ({score}.covariance + mean * ({score}.mean - {mean}))"
        )
        r = f"try_divide({sum_products}, sqrt({sum_squares} * {n} * {variance}))"
        stack_args.append(
            f"{literal(score)}, n_essays, if(varies OR n_essays < {n}, {r}, NULL)"
        )
    stack_expr = (
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (score, n_essays, r)"
    )
    return stats.filter("NOT overall").selectExpr(*keys, stack_expr)
