"""The dataset used to fit models, and aggregations over it."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, xxhash64

from inkgrade.frames import aggregate, extend, select
from inkgrade.functions import numbers, splits
from inkgrade.functions.sql import Sql, is_in
from inkgrade.models.moments import Fold, Moments, SplitMoments
from inkgrade.operators.copies import deduplicate
from inkgrade.operators.reduce import Summaries, as_bytes, as_matrix, reduce_blocks
from inkgrade.session import materialize
from inkgrade.sources.schemas import SCORES

# Maps a block of feature vectors to a linear model's design matrix.
Basis = Callable[[np.ndarray], np.ndarray]


class NoTrainingEssaysError(ValueError):
    """Raised when the training split contains no fully scored essays."""

    def __init__(self) -> None:
        super().__init__("no fully scored essay is left to train on")


def unchanged(x: np.ndarray) -> np.ndarray:
    """Identity basis, for models that are linear in their inputs."""
    return x


def feature_vector(features: Sequence[str]) -> Sql:
    """Assemble feature columns into a vector, replacing null and non-finite values with 0."""
    return numbers.zero_fill_non_finite(numbers.to_double_array(features))


def embedding_feature_names(width: int) -> list[str]:
    """Return a feature name for each embedding dimension."""
    return [f"dim_{i}" for i in range(width)]


@dataclass(frozen=True)
class Block:
    """A batch of dataset rows as NumPy arrays, for use inside a task."""

    x: np.ndarray
    y: np.ndarray
    held_out: np.ndarray
    folds: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> Block:
        x, y, folds = (as_matrix(batch[name]) for name in ("x", "y", "folds"))
        return cls(x, y, batch["held_out"].to_numpy(zero_copy_only=False), folds)

    def training_rows(self, validation_fold: Fold | None = None) -> np.ndarray:
        if validation_fold is None:
            return ~self.held_out
        return ~self.held_out & (
            self.folds[:, validation_fold[0]] != validation_fold[1]
        )

    def unseen_rows(self, validation_fold: Fold | None = None) -> np.ndarray:
        """Return the evaluation mask: the validation fold if given, otherwise the held-out split."""
        if validation_fold is None:
            return self.held_out
        return ~self.held_out & ~self.training_rows(validation_fold)


@dataclass(frozen=True)
class Dataset:
    """Fully scored essays: ``text_id``, features ``x``, scores ``y``, ``held_out`` and ``folds``.

    ``is_stored`` indicates that re-reading the rows costs no more than a file scan.
    """

    rows: DataFrame
    features: tuple[str, ...]
    targets: tuple[str, ...]
    n_folds: int = 0
    is_stored: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        features: Sequence[str],
        seed: int | None,
        *,
        x: Sql | None = None,
        targets: Sequence[str] = SCORES,
        has_copies: bool = False,
    ) -> Dataset:
        """Split ``df`` into training and held-out rows by ``seed``. If it is None, hold out nothing.

        The inputs are the ``features`` columns, unless a vector expression ``x`` is given, in
        which case ``features`` names its elements.
        """
        scored_df = df.filter(f"{numbers.finite_sum(targets)} IS NOT NULL")
        x = x or feature_vector(features)
        dataset_df = select(
            scored_df, "text_id", x=x, y=numbers.to_double_array(targets)
        )
        dataset_df = extend(
            deduplicate(dataset_df) if has_copies else dataset_df,
            held_out="false" if seed is None else splits.is_held_out("text_id", seed),
            folds="CAST(array() AS ARRAY<INT>)",
        )
        return cls(dataset_df, tuple(features), tuple(targets))

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    def materialized(self) -> Dataset:
        """Return a materialized copy, for results that are evaluated after the fit."""
        return replace(self, rows=materialize(self.rows, "dataset"))

    def side(self, held_out: bool) -> Dataset:
        """Filter to the held-out split or the training split."""
        return replace(
            self, rows=self.rows.filter("held_out" if held_out else "NOT held_out")
        )

    def packed(self) -> Dataset:
        """Return an aggregation-only copy with each feature vector packed into a binary value.

        Spark passes a binary value to a task in one copy, but converts arrays element by element.
        """
        df = self.rows.drop("text_id")
        return replace(
            self, rows=df.withColumn("x", arrow_udf(as_bytes, "binary")("x"))
        )

    def sample(self, n_rows: int) -> np.ndarray:
        """Return the feature vectors of ``n_rows`` training essays, sampled by a hash of their ids."""
        ids_df = self.rows.filter("NOT held_out").select("text_id")
        sample_ids = [
            row.text_id
            for row in ids_df.orderBy(xxhash64("text_id"), "text_id").take(n_rows)
        ]
        if not sample_ids:
            raise NoTrainingEssaysError
        sample_table = (
            self.rows.filter(is_in("text_id", sample_ids))
            .select("text_id", "x")
            .toArrow()
        )
        return as_matrix(sample_table.sort_by("text_id")["x"].combine_chunks()).astype(
            float
        )

    def sizes(self) -> tuple[int, int, list[Fold]]:
        """Return the training and held-out row counts, and the non-empty training folds."""
        folds_df = self.rows.selectExpr(
            "held_out", "posexplode_outer(folds) AS (repeat, fold)"
        )
        counts = aggregate(
            folds_df, "held_out", "repeat", "fold", n="count(*)"
        ).collect()
        split_sizes = (
            sum(r.n for r in counts if r.held_out == split and not r.repeat)
            for split in (0, 1)
        )
        return *split_sizes, sorted(
            (r.repeat, r.fold) for r in counts if self.n_folds and not r.held_out
        )

    def with_folds(self, n_folds: int, n_repeats: int = 1) -> Dataset:
        """Assign each essay to a cross-validation fold for every repeat."""
        df = extend(self.rows, folds=splits.folds("text_id", n_folds, n_repeats))
        return replace(self, rows=df, n_folds=n_folds * n_repeats)

    def reduce(
        self, summarise: Callable[[Block], Summaries], n_doubles: int, **kwargs
    ) -> dict:
        """Run one ``reduce_blocks`` pass whose summaries hold ``n_doubles`` values per task."""
        df = self.rows.drop("text_id")
        return reduce_blocks(
            df, lambda batch: summarise(Block.of(batch)), 8 * n_doubles, **kwargs
        )

    def moments(
        self, basis: Basis = unchanged, for_fitting: bool = True
    ) -> SplitMoments:
        """Compute moments for both splits and all folds. Only ``for_fitting`` requires training rows."""
        return self.moments_in({"only": basis}, for_fitting)["only"]

    def moments_in(
        self, bases: dict[Hashable, Basis], for_fitting: bool = True
    ) -> dict[Hashable, SplitMoments]:
        """Compute moments for both splits and all folds in each basis, in a single pass."""

        def summarise(block: Block) -> Summaries:
            masks = {"train": ~block.held_out, "held_out": block.held_out}
            for repeat, folds in enumerate(block.folds.T):
                for fold in np.unique(folds[~block.held_out]).tolist():
                    masks[repeat, fold] = ~block.held_out & (folds == fold)
            for name, basis in bases.items():
                x = basis(block.x)
                for group, mask in masks.items():
                    yield (name, group), vars(Moments.of(x[mask], block.y[mask]))

        def merge(left: dict, right: dict) -> dict:
            return vars(Moments(**left) + Moments(**right))

        empty_x = np.empty((0, len(self.features)))
        empty_y = np.empty((0, len(self.targets)))
        empty = {
            name: Moments.of(basis(empty_x), empty_y) for name, basis in bases.items()
        }
        n_doubles = (2 + self.n_folds) * sum(
            (len(moments.mean) + 2) ** 2 for moments in empty.values()
        )
        results = {
            name: {"train": moments, "held_out": moments}
            for name, moments in empty.items()
        }
        for (name, group), fields in self.reduce(
            summarise, n_doubles, merge=merge
        ).items():
            results[name][group] = Moments(**fields)
        if for_fitting and not all(groups["train"].n for groups in results.values()):
            raise NoTrainingEssaysError
        for name, groups in results.items():
            split_moments = groups.pop("train"), groups.pop("held_out")
            results[name] = SplitMoments(
                *split_moments, folds=dict(sorted(groups.items()))
            )
        return results
