"""Apply, save and load fitted models, one per score."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from inkgrade.frames import select, create_summary_df
from inkgrade.functions import numbers
from inkgrade.functions.sql import Sql, literal, literal_array
from inkgrade.models.tensor_sketch import TensorSketch
from inkgrade.operators.reduce import as_matrix
from inkgrade.operators.scaling import StandardScaler
from inkgrade.sources import store
from inkgrade.sources.tables import MissingInputError

_SAVED_MODEL_SCHEMA = """score string, intercept double, weights array<double>, degree int,
    landmarks array<array<double>>, standardised boolean, inputs_version string,
    features array<string>,
    sketch struct<degree: int, width: int, axis: array<double>, share: double>"""
_ROWS_PER_BATCH = 512


class StaleModelsError(ValueError):
    """Raised when the current word lists or encoder differ from those used in training."""


@dataclass(frozen=True)
class ScoreModel:
    """A model that predicts ``intercept + weights . x``. Kernel models first transform ``x``,
    either with ``sketch`` or to ``(x . landmark) ** degree`` for each of the ``landmarks``.
    """

    intercept: float
    weights: np.ndarray
    degree: int = 1
    landmarks: np.ndarray | None = None
    sketch: TensorSketch | None = None

    @property
    def has_kernel(self) -> bool:
        return self.landmarks is not None or self.sketch is not None

    def kernel_features(self, x: np.ndarray) -> np.ndarray:
        if self.sketch:
            return self.sketch(x)
        return np.einsum("nd,ld->nl", x, self.landmarks) ** self.degree

    def kernel_key(self) -> tuple:
        """Return a grouping key shared by models with identical ``kernel_features``."""
        if self.sketch:
            return (
                self.degree,
                self.sketch.axis.tobytes(),
                self.sketch.width,
                self.sketch.share,
            )
        return self.degree, self.landmarks.tobytes()


def _kernel_sums_udf(models: Sequence[ScoreModel]):
    """Build an Arrow UDF that computes each model's weighted kernel sum.

    ``einsum`` computes every row the same way, so identical texts get bit-identical scores
    regardless of batching.
    """
    indices_by_kernel: dict[tuple, list[int]] = {}
    for idx, model in enumerate(models):
        indices_by_kernel.setdefault(model.kernel_key(), []).append(idx)

    def kernel_sums(vectors: pa.Array) -> pa.Array:
        x = as_matrix(vectors)
        sums = np.empty((len(vectors), len(models)))
        for batch in (
            slice(i, i + _ROWS_PER_BATCH) for i in range(0, len(x), _ROWS_PER_BATCH)
        ):
            for indices in indices_by_kernel.values():
                features = models[indices[0]].kernel_features(x[batch])
                for idx in indices:
                    sums[batch, idx] = np.einsum(
                        "nl,l->n", features, models[idx].weights
                    )
        flat = pa.array(sums.ravel())
        return pa.FixedSizeListArray.from_arrays(flat, len(models)).cast(
            pa.list_(pa.float64())
        )

    return arrow_udf(kernel_sums, "array<double>")


def _deserialise_sketch(fields: dict | None) -> TensorSketch | None:
    return fields and TensorSketch(**fields | {"axis": np.array(fields["axis"])})


@dataclass(frozen=True)
class Scorer:
    """Models keyed by score name. ``inputs_version`` identifies their word lists or encoder."""

    models: dict[str, ScoreModel]
    scaler: StandardScaler | None = None
    inputs_version: str = ""
    features: tuple[str, ...] = ()

    def require_inputs(self, version: str) -> None:
        """Raise ``StaleModelsError`` if ``version`` differs from the one used in training."""
        if version != self.inputs_version:
            raise StaleModelsError(
                f"the models were trained with the word lists or encoder {self.inputs_version!r}, "
                f"not {version!r}; restore those or train again"
            )

    def score(self, df: DataFrame, x: Sql, *keep_cols: str) -> DataFrame:
        """Return ``keep_cols`` and one prediction column per score for the input vector ``x``."""
        df = select(df, *keep_cols, _x=self.scaler.scaled(x) if self.scaler else x)
        kernel_scores = [
            score for score, model in self.models.items() if model.has_kernel
        ]
        if kernel_scores:
            df = df.withColumn(
                "_sums", _kernel_sums_udf([self.models[s] for s in kernel_scores])("_x")
            )

        def predict(score: str, model: ScoreModel) -> Sql:
            if score in kernel_scores:
                return (
                    f"{literal(model.intercept)} + _sums[{kernel_scores.index(score)}]"
                )
            return f"{literal(model.intercept)} + {numbers.dot('_x', literal_array(model.weights))}"

        return select(
            df, *keep_cols, **{s: predict(s, model) for s, model in self.models.items()}
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Overwrite the saved models and scaler together, as plain Parquet tables."""
        rows = [
            (
                score,
                model.intercept,
                model.weights.tolist(),
                model.degree,
                None if model.landmarks is None else model.landmarks.tolist(),
                self.scaler is not None,
                self.inputs_version,
                list(self.features),
                model.sketch and vars(model.sketch),
            )
            for score, model in self.models.items()
        ]
        tables = {"models": create_summary_df(spark, rows, _SAVED_MODEL_SCHEMA)}
        if self.scaler:
            tables["scaler"] = self.scaler.to_table(spark)
        store.publish_together(
            spark, {name: df.coalesce(1) for name, df in tables.items()}, path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str, scores: Sequence[str]) -> Scorer:
        """Load each score's saved model, or raise ``MissingInputError`` listing what is missing."""
        models_df = store.read_published(spark, path, "models")
        saved_rows = (
            {} if models_df is None else {row.score: row for row in models_df.collect()}
        )
        scaler = store.read_published(spark, path, "scaler")
        missing = [f"model for {score}" for score in scores if score not in saved_rows]
        if scaler is None and any(row.standardised for row in saved_rows.values()):
            missing.append("scaler")
        if missing:
            raise MissingInputError(f"not saved in {path}: {', '.join(missing)}")
        models = {
            row.score: ScoreModel(
                row.intercept,
                np.array(row.weights),
                row.degree,
                None if row.landmarks is None else np.array(row.landmarks),
                _deserialise_sketch(row.asDict(recursive=True).get("sketch")),
            )
            for row in map(saved_rows.get, scores)
        }
        scaler = None if scaler is None else StandardScaler.from_table(scaler)
        first_row = saved_rows[scores[0]].asDict()
        return cls(
            models,
            scaler,
            first_row["inputs_version"],
            tuple(first_row.get("features", ())),
        )


def unpivot_with_actuals(predictions_df: DataFrame, scores: Sequence[str]) -> DataFrame:
    """Unpivot prediction columns and the actual scores in ``y`` to one row per essay and score."""
    stack_args = ", ".join(
        f"{literal(score)}, y[{i}], {score}" for i, score in enumerate(scores)
    )
    return predictions_df.selectExpr(
        "text_id", f"stack({len(scores)}, {stack_args}) AS (score, actual, predicted)"
    )
