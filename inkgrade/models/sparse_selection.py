"""Forward selection for least squares over thousands of sparse candidate features.

Evaluating a candidate needs only its dot products with itself, the scores and the selected
features, so the full Gram matrix is never materialised. Each pass over the essays computes all
candidates' products with a newly selected feature. It also prefetches their products with the
next-best candidates, since later steps usually select one of those.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, map_keys, map_values

from inkgrade.frames import select
from inkgrade.functions import numbers, splits
from inkgrade.models.dataset import NoTrainingEssaysError
from inkgrade.models.linear import solve_min_norm
from inkgrade.models.selection import SelectionStep
from inkgrade.operators.reduce import Summaries, as_matrix, reduce_tasks
from inkgrade.sources.schemas import SCORES

MAX_CANDIDATES = 100_000
STEP_TIE_TOLERANCE = 1e-9

_FETCHED_PER_PASS = 48
# A candidate is collinear with the selected features if its residual scatter is below _COLLINEAR
# times its scatter, and constant if its scatter is below _CONSTANT times its raw sum of squares.
_COLLINEAR, _CONSTANT = 1e-9, 1e-12


def expand_candidate_columns(table: DataFrame, selected: Sequence[str]) -> DataFrame:
    """Replace the ``candidates`` map with one column per selected feature, defaulting to 0.

    Uses a UDF because native lookups would scan the whole map once per column.
    """

    def to_dense(names: pa.Array, values: pa.Array) -> pa.Array:
        col_idx = (
            pc.index_in(names.flatten(), pa.array(selected))
            .fill_null(len(selected))
            .to_numpy()
        )
        matrix = np.zeros((len(names), len(selected) + 1))
        matrix[pc.list_parent_indices(names).to_numpy(), col_idx] = (
            values.flatten().fill_null(0)
        )
        return pa.array(list(matrix), pa.list_(pa.float64()))

    keep_cols = table.drop("candidates").columns
    vector = arrow_udf(to_dense, "array<double>")(
        map_keys("candidates"), map_values("candidates")
    )
    feature_cols = {name: f"_chosen[{idx}]" for idx, name in enumerate(selected)}
    return select(table.withColumn("_chosen", vector), *keep_cols, **feature_cols)


class _SplitEvaluator:
    """Evaluates candidates on one split of the essays after training on other splits.

    ``base_stats`` holds, per split, each column's sum, dot product with each score and sum of
    squares. The columns are the candidates, then the scores, then the constant 1.
    """

    def __init__(
        self, base_stats: np.ndarray, train_splits: list[int], test_split: int
    ):
        self._fitting = train_splits
        self._measured = test_split
        self._fit = base_stats[train_splits].sum(axis=0)
        self._test = base_stats[test_split]
        self._mean = self._fit[:, 0] / self._fit[-1, 0]

    def _centred(
        self, side: np.ndarray, products: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        """Centre every column's dot products with the columns at ``indices`` on the training means."""
        sums = side[:, 0]
        n = side[-1, 0]
        mean = self._mean
        return (
            products
            - sums[:, None] * mean[indices]
            - mean[:, None] * (sums - n * mean)[indices]
        )

    def errors(self, selected: Sequence[int], products: np.ndarray) -> np.ndarray:
        """Return the MCRMSE after adding each column in turn to ``selected`` (Greville, 1960).

        Uses the minimum-norm solution when the fit is not unique.
        """
        columns = np.arange(len(self._mean))
        targets, selected = columns[-1 - len(SCORES) : -1], np.array(selected, int)
        train_products = products[self._fitting].sum(axis=0)
        test_products = products[self._measured]
        (train_xx, train_xy, train_squares), (test_xx, test_xy, test_squares) = (
            (
                self._centred(side, side_products, selected),
                self._centred(side, side[:, 1:-1], targets),
                self._centred(side, side[:, -1:], columns[:, None])[:, 0],
            )
            for side, side_products in (
                (self._fit, train_products),
                (self._test, test_products),
            )
        )
        has_variance = train_squares > _CONSTANT * self._fit[:, -1]
        active = selected[has_variance[selected]]
        active_mask = has_variance[selected]
        train_xx = train_xx[:, active_mask]
        test_xx = test_xx[:, active_mask]

        # Regress every column on the selected features; the score rows give the current models.
        coefs = solve_min_norm(train_xx[active], train_xx.T).T * has_variance[:, None]
        weights = coefs[targets].T
        resid_scatter = train_squares - (coefs * train_xx).sum(axis=1)
        is_independent = has_variance & (resid_scatter > _COLLINEAR * train_squares)
        new_weight = np.where(
            is_independent[:, None],
            (train_xy - train_xx @ weights)
            / np.where(is_independent, resid_scatter, 1)[:, None],
            coefs @ weights / (1 + (coefs**2).sum(axis=1, keepdims=True)),
        )

        resid_xx = test_xx - coefs @ test_xx[active]
        resid_squares = test_squares - (coefs * (test_xx + resid_xx)).sum(axis=1)
        resid_xy = test_xy - coefs @ test_xy[active] - resid_xx @ weights
        sse_delta = new_weight * (new_weight * resid_squares[:, None] - 2 * resid_xy)
        n_test = self._test[-1, 0] or np.nan
        return np.sqrt(np.maximum(resid_squares[targets] + sse_delta, 0) / n_test).mean(
            axis=1
        )


class SparseFeatureSearch:
    """Feature search over deduplicated, fully scored essays whose ``candidates`` map omits zeros.

    ``names`` lists the candidates that occur in the training split. To bound memory per task,
    more than ``MAX_CANDIDATES`` of them raises ``ValueError``.
    """

    def __init__(self, table: DataFrame, seed: int, n_folds: int):
        is_held_out = splits.is_held_out("text_id", seed)
        names_df = select(
            table.filter(f"NOT {is_held_out}"), name="explode(map_keys(candidates))"
        )
        self.names = sorted(
            row.name for row in names_df.distinct().take(MAX_CANDIDATES + 1)
        )
        if not self.names:
            raise NoTrainingEssaysError
        if len(self.names) > MAX_CANDIDATES:
            raise ValueError(f"more than {MAX_CANDIDATES} candidate features")
        self._n_folds = n_folds
        self._rows = select(
            table,
            part=f"if({is_held_out}, {n_folds}, {splits.folds('text_id', n_folds, 1)}[0])",
            y=numbers.to_double_array(SCORES),
            names="map_keys(candidates)",
            values="map_values(candidates)",
        )

    def forward_path(self, size: int) -> list[SelectionStep]:
        """Select up to ``size`` features greedily by cross-validated error, breaking ties by name."""
        base_stats = self._products(None)
        folds = np.flatnonzero(base_stats[: self._n_folds, -1, 0]).tolist()
        if len(folds) < 2:
            raise ValueError(
                "too few training essays to cross-validate: all are in one fold"
            )
        cv_evaluators = [
            _SplitEvaluator(
                base_stats, [other for other in folds if other != fold], fold
            )
            for fold in folds
        ]
        held_out_evaluator = _SplitEvaluator(base_stats, folds, self._n_folds)

        path, selected, cache = [], [], {}
        products = base_stats[:, :, :0]
        while len(selected) < min(size, len(self.names)):
            errors = np.mean(
                [evaluator.errors(selected, products) for evaluator in cv_evaluators],
                axis=0,
            )
            errors = errors[: len(self.names)]
            errors[selected] = np.inf
            best = int(np.argmax(errors <= errors.min() + STEP_TIE_TOLERANCE))
            held_out_error = float(held_out_evaluator.errors(selected, products)[best])
            selected.append(best)
            path.append(
                SelectionStep(
                    self.names[best],
                    tuple(selected),
                    float(errors[best]),
                    held_out_error,
                )
            )
            if best not in cache:
                to_fetch = list(
                    dict.fromkeys(
                        [best, *errors.argsort()[:_FETCHED_PER_PASS].tolist()]
                    )
                )
                cache = dict(
                    zip(
                        to_fetch,
                        np.moveaxis(self._products(to_fetch), 2, 0),
                        strict=True,
                    )
                )
            products = np.dstack([products, cache[best]])
        return path

    def _products(self, indices: list[int] | None) -> np.ndarray:
        """Return per-split dot products with the columns at ``indices``, or base statistics if None."""
        names = pa.array(self.names)
        n_splits = self._n_folds + 1
        width = len(names) + len(SCORES) + 1
        dense_cols = np.arange(len(names), width)
        rhs_cols = [width - 1, *dense_cols[:-1]] if indices is None else indices
        n_stats = len(rhs_cols) + (indices is None)

        def summarise_partition(batches: Iterator[pa.RecordBatch]) -> Summaries:
            sums = np.zeros((n_stats, n_splits * width))
            for batch in batches:
                n = len(batch)
                feature_idx = pc.index_in(batch["names"].flatten(), names)
                is_known = feature_idx.is_valid()
                row_idx = pc.list_parent_indices(batch["names"]).filter(is_known)
                row_idx = np.append(row_idx, np.arange(n).repeat(len(dense_cols)))
                col_idx = np.append(
                    feature_idx.filter(is_known), np.tile(dense_cols, n)
                )
                dense_values = np.column_stack([as_matrix(batch["y"]), np.ones(n)])
                values = np.append(
                    batch["values"].flatten().filter(is_known), dense_values
                )
                flat_idx = batch["part"].to_numpy()[row_idx] * width + col_idx
                for total, rhs_col in zip(sums, rhs_cols, strict=False):
                    rhs_values = np.bincount(
                        row_idx[col_idx == rhs_col], values[col_idx == rhs_col], n
                    )
                    np.add.at(total, flat_idx, values * rhs_values[row_idx])
                if indices is None:
                    np.add.at(sums[-1], flat_idx, values**2)
            yield "sums", sums.T.reshape(n_splits, width, n_stats)

        return reduce_tasks(
            self._rows, summarise_partition, 8 * n_splits * width * n_stats
        )["sums"]
