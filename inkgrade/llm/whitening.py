"""PCA whitening of embeddings into uncorrelated, unit-variance components.

The centred vectors form a distributed block matrix. Multiplying its transpose by itself gives the
scatter matrix, whose eigenvectors define the whitening matrix. A second block product projects the
rows. The driver only holds matrices sized by the embedding dimension.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from inkgrade.frames import aggregate, select
from inkgrade.functions.numbers import is_finite, is_valid_vector
from inkgrade.functions.sql import Sql, column
from inkgrade.llm.row_blocks import RowBlockMatrix
from inkgrade.operators.reduce import Summaries, as_matrix, reduce_blocks
from inkgrade.session import make_temp_path, persisted, scratch_folder

# Components below this fraction of the largest variance are treated as rounding noise.
_MIN_VARIANCE = 1e-12


def _as_doubles(name: str) -> Sql:
    return f"CAST({column(name)} AS ARRAY<DOUBLE>)"


def _sums(batch: pa.RecordBatch) -> Summaries:
    yield "sums", as_matrix(batch["vector"]).sum(axis=0)


def _principal_axes(
    covariance: np.ndarray, n_components: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top eigenvalues and unit eigenvectors, signed so the largest entry is positive."""
    values, vectors = np.linalg.eigh(covariance)
    top_indices = np.flatnonzero(values > _MIN_VARIANCE * values[-1])[::-1][
        :n_components
    ]
    values = values[top_indices]
    vectors = vectors[:, top_indices]
    return values, vectors * np.sign(
        vectors[abs(vectors).argmax(axis=0), range(len(top_indices))]
    )


@dataclass(frozen=True)
class Whitening:
    """A whitening ``matrix`` with one column per component, fitted on ``n`` vectors.

    ``sums`` is the element-wise sum of those vectors, and ``explained`` is each component's
    explained variance ratio. ``identity_error`` is the maximum absolute difference between the
    covariance of the projected vectors and the identity matrix.

    Vectors that are null or empty, contain a null or non-finite entry, or differ from the most
    common length (ties go to the longer) are excluded from both the fit and the output.
    Zero-variance directions cannot be whitened and are dropped, so an empty table or a single
    vector yields no components. The order of components with equal variance is unspecified.
    """

    n: int
    sums: np.ndarray
    matrix: np.ndarray
    explained: np.ndarray
    identity_error: float

    @classmethod
    def fit(
        cls, df: DataFrame, vector: str = "embedding", n_components: int | None = None
    ) -> Whitening:
        """Fit on deduplicated vectors, so that frequent duplicates do not bias the axes."""
        vectors_df = select(df, vector=_as_doubles(vector))
        is_valid = f"size(vector) > 0 AND forall(vector, v -> {is_finite('v')})"
        with (
            persisted(vectors_df.filter(is_valid).distinct()) as distinct_df,
            scratch_folder(df.sparkSession, "whitening") as temp_dir,
        ):
            width_counts_df = aggregate(
                select(distinct_df, width="size(vector)"), "width", n="count(*)"
            )
            most_common = (
                aggregate(width_counts_df, top="max(struct(n, width))").first().top
            )
            if most_common is None:
                return cls(0, np.empty(0), np.empty((0, 0)), np.empty(0), 0.0)
            n, width = most_common
            train_df = distinct_df.filter(f"size(vector) = {width}")
            sums = reduce_blocks(train_df, _sums, 8 * width)["sums"]
            centred = RowBlockMatrix.write(
                train_df, "vector", sums / n, f"{temp_dir}/blocks"
            )

            covariance = centred.scatter() / n
            variances, axes = _principal_axes(covariance, n_components)
            matrix, error = axes / np.sqrt(variances), 0.0
            if len(variances):
                error = abs(
                    centred.scatter(after=matrix) / n - np.eye(len(variances))
                ).max()
        return cls(n, sums, matrix, variances / covariance.trace(), float(error))

    def transform(
        self, df: DataFrame, *keep_cols: str, vector: str = "embedding"
    ) -> DataFrame:
        """Return ``keep_cols`` (default ``vec_id``) and the ``whitened`` vector.

        Components are ordered by decreasing variance. ``df`` may differ from the training data.
        Each valid input row produces one output row, including duplicates and rows with null ids.
        Other columns are ignored.
        """
        keep_cols = keep_cols or ("vec_id",)
        width, n_components = self.matrix.shape
        valid_df = df.filter(
            is_valid_vector(column(vector), width) if width else "false"
        )
        if not n_components:
            return select(
                valid_df, *keep_cols, whitened="CAST(array() AS ARRAY<DOUBLE>)"
            )
        path = make_temp_path(df.sparkSession, "centred-blocks")
        centred = RowBlockMatrix.write(
            valid_df, _as_doubles(vector), self.sums / self.n, path, *keep_cols
        )
        return centred.project(self.matrix, "whitened")
