"""Sufficient statistics for least-squares models: counts, means and centred cross-products."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Moments:
    """Statistics of ``width`` feature columns followed by the target columns."""

    width: int
    n: int
    mean: np.ndarray
    scatter: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, x: np.ndarray, y: np.ndarray) -> Moments:
        """Compute the moments of a block of rows. A constant column's scatter is exactly 0."""
        values = np.hstack([x, y])
        low = values.min(axis=0, initial=np.inf)
        high = values.max(axis=0, initial=-np.inf)
        mean = np.where(low == high, low, values.sum(axis=0) / max(len(values), 1))
        centred = values - mean
        return cls(x.shape[1], len(values), mean, centred.T @ centred, low, high)

    def __add__(self, other: Moments) -> Moments:
        """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
        other_weight = other.n / max(self.n + other.n, 1)
        delta = other.mean - self.mean
        return Moments(
            self.width,
            self.n + other.n,
            self.mean + delta * other_weight,
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.n * other_weight),
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )

    @property
    def n_targets(self) -> int:
        return len(self.mean) - self.width

    @property
    def input_scatter(self) -> np.ndarray:
        return self.scatter[: self.width, : self.width]

    @property
    def varies(self) -> np.ndarray:
        return self.scatter.diagonal() > 0

    @property
    def deviation(self) -> np.ndarray:
        """The population standard deviation of every column."""
        return np.sqrt(self.scatter.diagonal() / self.n)

    def emptied(self) -> Moments:
        """Return empty moments with the same columns."""
        return Moments.of(np.empty((0, self.width)), np.empty((0, self.n_targets)))

    def of_inputs(self, columns: Sequence[int]) -> Moments:
        """Return the moments of the selected feature ``columns`` and all targets."""
        indices = np.array([*columns, *range(self.width, len(self.mean))])
        mean = self.mean[indices]
        scatter = self.scatter[np.ix_(indices, indices)]
        return Moments(
            len(columns), self.n, mean, scatter, self.low[indices], self.high[indices]
        )

    def rescaled(self, centre: np.ndarray, scale: np.ndarray) -> Moments:
        """Return the moments after transforming the features to ``(x - centre) * scale``."""
        if not self.n:
            return self
        centre = np.pad(centre, (0, self.n_targets))
        scale = np.pad(scale, (0, self.n_targets), constant_values=1)
        mean, low, high = (
            (stat - centre) * scale for stat in (self.mean, self.low, self.high)
        )
        return Moments(
            self.width, self.n, mean, self.scatter * np.outer(scale, scale), low, high
        )


# A cross-validation fold: (zero-based repeat index, fold number within the repeat).
Fold = tuple[int, int]


@dataclass(frozen=True)
class SplitMoments:
    """The moments of the training set, the held-out set and each non-empty training fold."""

    train: Moments
    held_out: Moments
    folds: dict[Fold, Moments]

    def without(self, excluded_fold: Fold | None) -> Moments:
        """Return the training moments excluding one fold.

        Merges the other folds instead of subtracting, to avoid catastrophic cancellation.
        """
        if excluded_fold is None:
            return self.train
        repeat_folds = (fold for fold in self.folds if fold[0] == excluded_fold[0])
        remaining = [self.folds[fold] for fold in repeat_folds if fold != excluded_fold]
        if not remaining:
            raise ValueError(
                "too few training essays to cross-validate: all are in one fold"
            )
        return sum(remaining[1:], remaining[0])

    def rescaled(self, centre: np.ndarray, scale: np.ndarray) -> SplitMoments:
        return SplitMoments(
            self.train.rescaled(centre, scale),
            self.held_out.rescaled(centre, scale),
            {
                fold: moments.rescaled(centre, scale)
                for fold, moments in self.folds.items()
            },
        )
