"""Model specifications, default hyperparameters per score and grid search parameters."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product
from typing import ClassVar

from inkgrade.models.tensor_sketch import SKETCH_WIDTH


@dataclass(frozen=True)
class ElasticNet:
    """Least squares with a mix of L1 and L2 penalties."""

    alpha: float
    l1_ratio: float

    power: ClassVar[int] = 1
    scale: ClassVar[float] = 1.0

    def __post_init__(self) -> None:
        if self.alpha < 0 or not 0 <= self.l1_ratio <= 1:
            raise ValueError(
                f"alpha must not be negative and l1_ratio must be 0 to 1: {self}"
            )


@dataclass(frozen=True)
class Svr:
    """Support-vector regression with the kernel ``x . y`` or ``(gamma * x . y) ** degree``."""

    c: float
    epsilon: float
    kernel: str = "linear"
    degree: int = 3
    gamma: float = 1.0

    def __post_init__(self) -> None:
        if self.kernel not in ("linear", "poly"):
            raise ValueError(f"kernel must be 'linear' or 'poly': {self}")
        if min(self.c, self.gamma, self.degree) <= 0 or self.epsilon < 0:
            raise ValueError(
                f"c, gamma and degree must be positive, epsilon not negative: {self}"
            )

    @property
    def power(self) -> int:
        """The power to which the kernel raises the dot product."""
        return self.degree if self.kernel == "poly" else 1

    @property
    def scale(self) -> float:
        """The kernel's scale factor. Absorbing it into C rescales the objective, not the model."""
        return self.gamma**self.degree if self.kernel == "poly" else 1.0


ModelSpec = ElasticNet | Svr
ParamGrid = dict[str, Sequence]


def candidates(base: ModelSpec, grid: ParamGrid) -> list[ModelSpec]:
    """Return a copy of ``base`` per grid combination, with the last parameter varying fastest."""
    combinations = (
        dict(zip(grid, values, strict=True)) for values in product(*grid.values())
    )
    return [replace(base, **params) for params in combinations]


# Baseline for model comparisons and feature sweeps.
UNTUNED_SVR = Svr(c=1.0, epsilon=0.1)

# Tuned models for standardised text features.
FEATURE_MODELS: dict[str, ModelSpec] = {
    "cohesion": ElasticNet(alpha=0.005, l1_ratio=0.0001),
    "syntax": Svr(c=0.1, epsilon=0.4),
    "vocabulary": Svr(c=0.1, epsilon=0.4),
    "phraseology": Svr(c=0.1, epsilon=0.4),
    "grammar": Svr(c=0.4, epsilon=0.3),
    "conventions": Svr(c=0.4, epsilon=0.3),
}

# Tuned models for embeddings. Scoring runs use a cubic kernel for every score by default.
TUNED_KERNEL_MODELS: dict[str, ModelSpec] = {
    "cohesion": Svr(c=1.0, epsilon=0.3, kernel="poly", degree=4),
    "syntax": Svr(c=1.0, epsilon=0.1, kernel="poly", degree=3),
    "vocabulary": Svr(c=1.0, epsilon=0.2, kernel="poly", degree=4),
    "phraseology": Svr(c=1.0, epsilon=0.3, kernel="poly", degree=5),
    "grammar": Svr(c=1.0, epsilon=0.3, kernel="poly", degree=4),
    "conventions": Svr(c=1.0, epsilon=0.2, kernel="poly", degree=5),
}
EMBEDDING_MODELS = {
    score: replace(spec, degree=3) for score, spec in TUNED_KERNEL_MODELS.items()
}

# Hyperparameter values for grid search.
ELASTIC_NET_GRID: ParamGrid = {
    "alpha": (0.0001, 0.001, 0.005, 0.01, 0.1),
    "l1_ratio": (0.00001, 0.0001, 0.001, 0.01, 0.1),
}
LINEAR_SVR_GRID: ParamGrid = {
    "c": (0.01, 0.2, 0.4, 0.6, 1.0, 10.0),
    "epsilon": (0.1, 0.2, 0.3, 0.4, 0.5),
}
KERNEL_SVR_GRID: ParamGrid = {
    "c": (0.1, 1.0, 10.0),
    "degree": (2, 3, 4, 5),
    "epsilon": (0.1, 0.2, 0.3, 0.4),
    "gamma": (1.0, 0.1, 0.001),
    "kernel": ("poly", "linear"),
}


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings for a set of models, which are tuned first if ``grid_search`` is set.

    Kernels are approximated using ``landmarks`` landmark essays, shared by the grid search and the
    final fit. A tensor sketch with ``sketch_width`` dimensions is used instead where landmarks
    would be too inaccurate: when there are at least as many inputs as landmarks, or when C times
    the kernel's scale factor exceeds ``sketch_above_c``. Linear SVR models with more than
    ``wide_above`` inputs use a first-order solver. None of this depends on the number of essays.
    """

    models: dict[str, ModelSpec]
    standardise: bool
    svr_grid: ParamGrid
    elastic_net_grid: ParamGrid
    n_folds: int
    n_repeats: int
    grid_search: bool = False
    landmarks: int = 256
    sketch_width: int = SKETCH_WIDTH
    sketch_above_c: float = 1.0
    wide_above: int = 256

    def is_wide(self, spec: ModelSpec, n_inputs: int) -> bool:
        """Return whether a model has too many weights for a solver that needs the full Hessian."""
        if spec.power == 1:
            return isinstance(spec, Svr) and n_inputs > self.wide_above
        return n_inputs >= self.landmarks or spec.c * spec.scale > self.sketch_above_c

    def candidates(self) -> dict[str, list[ModelSpec]]:
        """Return each score's candidate specs, expanded from the grid for its model type."""
        grids = {Svr: self.svr_grid, ElasticNet: self.elastic_net_grid}
        return {
            score: candidates(spec, grids[type(spec)])
            for score, spec in self.models.items()
        }


FEATURE_TRAINING = TrainingConfig(
    FEATURE_MODELS,
    standardise=True,
    svr_grid=LINEAR_SVR_GRID,
    elastic_net_grid=ELASTIC_NET_GRID,
    n_folds=5,
    n_repeats=5,
)
EMBEDDING_TRAINING = TrainingConfig(
    EMBEDDING_MODELS,
    standardise=False,
    svr_grid=KERNEL_SVR_GRID,
    elastic_net_grid=ELASTIC_NET_GRID,
    n_folds=3,
    n_repeats=1,
)
# Use fewer landmarks: a grid search runs thousands of fits, each quadratic in the landmark count.
EMBEDDING_SEARCH = replace(EMBEDDING_TRAINING, grid_search=True, landmarks=128)
# Compare linear and cubic models for every score, from strong to weak regularisation.
KERNEL_COMPARISON = replace(
    EMBEDDING_TRAINING,
    svr_grid={"kernel": ("linear", "poly"), "c": KERNEL_SVR_GRID["c"]},
)
# Every wide fit takes dozens of passes, so by default this search does not tune the degree.
WIDE_SEARCH = replace(
    KERNEL_COMPARISON,
    grid_search=True,
    svr_grid=KERNEL_COMPARISON.svr_grid | {"epsilon": (0.1, 0.3)},
)
