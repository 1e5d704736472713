"""Polynomial feature expansion and polynomial regression up to degree three."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from inkgrade.functions.sql import Sql, let
from inkgrade.models.conjugate import conjugate_gradients
from inkgrade.models.dataset import Block, Dataset
from inkgrade.models.linear import (
    RANK_TOLERANCE,
    LinearFit,
    least_squares,
    mcrmse,
    non_constant_inputs,
)
from inkgrade.models.moments import Moments
from inkgrade.operators.reduce import Summaries
from inkgrade.session import persisted

MAX_DEGREE = 3
# Stop the cubic fit once CUBIC_STEPS iterations lower training MCRMSE by at most CUBIC_TOLERANCE.
CUBIC_STEPS, CUBIC_TOLERANCE = 5, 0.002


def _validate_degree(degree: int) -> None:
    if not 0 <= degree <= MAX_DEGREE:
        raise ValueError(f"degree must be 0 to {MAX_DEGREE}, not {degree}")


def _products(vector: Sql, degree: int) -> Sql:
    if degree == 1:
        return vector
    factor_var = f"factor{degree}"
    index_var = f"place{degree}"
    tail_products = _products(
        f"slice({vector}, {index_var} + 1, size(factors))", degree - 1
    )
    scaled = f"transform({tail_products}, p -> {factor_var} * p)"
    return f"flatten(transform({vector}, ({factor_var}, {index_var}) -> {scaled}))"


def polynomial_terms(vector: Sql, degree: int) -> Sql:
    """Build SQL for the constant 1 and all monomials up to ``degree``, by degree and then index."""
    _validate_degree(degree)
    terms_by_degree = [
        "array(1D)",
        *(_products("factors", d) for d in range(1, degree + 1)),
    ]
    return let("factors", vector, f"concat({', '.join(terms_by_degree)})")


@dataclass(frozen=True)
class _PolynomialExpansion:
    """Polynomial expansion of whitened features: same span as the raw ones, but well scaled.

    The factors include a leading 1, so pairwise products give all terms up to degree two. Cubic
    terms are never materialised: each pair's weight is instead linear in a third factor.
    """

    centre: np.ndarray
    whitening: np.ndarray

    @classmethod
    def of(cls, moments: Moments) -> _PolynomialExpansion:
        selected = non_constant_inputs(moments)
        scale = 1 / moments.deviation[selected]
        correlation = (
            moments.scatter[np.ix_(selected, selected)]
            * np.outer(scale, scale)
            / moments.n
        )
        eigvals, eigvecs = np.linalg.eigh(correlation)
        nonzero = eigvals > RANK_TOLERANCE * eigvals.max(initial=0)
        whitening = np.zeros((moments.width, nonzero.sum()))
        whitening[selected] = (
            scale[:, None] * eigvecs[:, nonzero] / np.sqrt(eigvals[nonzero])
        )
        return cls(moments.mean[: moments.width], whitening)

    @property
    def n_factors(self) -> int:
        return self.whitening.shape[1] + 1

    @property
    def triples(self) -> np.ndarray:
        """Mask over (pair, third factor) combinations that selects each monomial exactly once."""
        return np.triu_indices(self.n_factors)[1][:, None] <= np.arange(self.n_factors)

    def factors_and_pairs(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        factors = np.column_stack([np.ones(len(x)), (x - self.centre) @ self.whitening])
        first, second = np.triu_indices(self.n_factors)
        return factors, factors[:, first] * factors[:, second]

    def quadratic(self, x: np.ndarray) -> np.ndarray:
        return self.factors_and_pairs(x)[1][:, 1:]

    def predict(
        self, factors: np.ndarray, pairs: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Multiply the cubic design matrix by ``weights``, which has one row per term."""
        weight_tensor = np.zeros((*self.triples.shape, weights.shape[1]))
        weight_tensor[self.triples] = weights
        return np.einsum(
            "nft,nf->nt", np.tensordot(pairs, weight_tensor, axes=1), factors
        )

    def correlate(
        self, factors: np.ndarray, pairs: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """Multiply the transposed cubic design matrix by ``values`` (one row per essay)."""
        outer_products = factors[:, :, None] * values[:, None, :]
        return np.tensordot(pairs.T, outer_products, axes=1)[self.triples]


def _cubic_squared_errors(
    data: Dataset,
    expansion: _PolynomialExpansion,
    quadratic_fits: list[LinearFit],
    tolerance: float,
) -> dict[bool, np.ndarray]:
    """Refine the quadratic fits with cubic terms and return squared error sums by ``held_out``."""
    initial_weights = np.zeros((expansion.triples.sum(), len(quadratic_fits)))
    for fit in quadratic_fits:
        initial_weights[: len(fit.weights) + 1, fit.target] = [
            fit.intercept,
            *fit.weights,
        ]

    def build_normal_equations(block: Block) -> Summaries:
        factors, pairs = expansion.factors_and_pairs(block.x[~block.held_out])
        residual = block.y[~block.held_out] - expansion.predict(
            factors, pairs, initial_weights
        )
        yield "n", len(residual)
        yield "squares", (residual**2).sum(axis=0)
        yield "right", expansion.correlate(factors, pairs, residual)
        yield "diagonal", expansion.correlate(
            factors**2, pairs**2, np.ones((len(pairs), 1))
        )[:, 0]

    def apply_gram(direction: np.ndarray) -> np.ndarray:
        def apply_block_gram(block: Block) -> Summaries:
            terms = expansion.factors_and_pairs(block.x[~block.held_out])
            yield "image", expansion.correlate(
                *terms, expansion.predict(*terms, direction)
            )

        return data.reduce(apply_block_gram, initial_weights.size)["image"]

    system = data.reduce(build_normal_equations, 2 * initial_weights.size)
    errors = []
    for update, _, sse_reduction in conjugate_gradients(
        apply_gram, system["right"], system["diagonal"]
    ):
        errors.append(
            np.sqrt(
                np.maximum(system["squares"] - sse_reduction, 0) / system["n"]
            ).mean()
        )
        if (
            len(errors) > CUBIC_STEPS
            and not errors[-1 - CUBIC_STEPS] - errors[-1] > tolerance
        ):
            break

    def sum_squared_errors(block: Block) -> Summaries:
        predicted = expansion.predict(
            *expansion.factors_and_pairs(block.x), initial_weights + update
        )
        for held_out in (False, True):
            yield held_out, (
                (block.y - predicted)[block.held_out == held_out] ** 2
            ).sum(axis=0)

    return data.reduce(sum_squared_errors, 2 * len(quadratic_fits))


@dataclass(frozen=True)
class DegreeResult:
    degree: int
    n_terms: int
    n_train: int
    train_mcrmse: float
    mcrmse: float


def degree_sweep(
    data: Dataset, max_degree: int = MAX_DEGREE, tolerance: float = CUBIC_TOLERANCE
) -> list[DegreeResult]:
    """Return the training and held-out error of polynomial regression for each degree.

    Fits up to degree two are exact. Degree three warm-starts from the quadratic fit and runs
    conjugate gradients until ``CUBIC_STEPS`` iterations improve the error by at most ``tolerance``.
    """
    _validate_degree(max_degree)

    def iter_errors() -> Iterator[tuple[float, float]]:
        for columns in ((), None):
            fits = least_squares(raw_moments.train, columns)
            yield mcrmse(fits, raw_moments.train), mcrmse(fits, raw_moments.held_out)
        expansion = _PolynomialExpansion.of(raw_moments.train)
        quadratic_moments = data.moments(expansion.quadratic)
        fits = least_squares(quadratic_moments.train)
        yield mcrmse(fits, quadratic_moments.train), mcrmse(
            fits, quadratic_moments.held_out
        )
        sse = _cubic_squared_errors(data, expansion, fits, tolerance)
        split_sizes = (
            (False, raw_moments.train.n),
            (True, raw_moments.held_out.n or math.nan),
        )
        yield tuple(
            float(np.sqrt(sse[held_out] / n).mean()) for held_out, n in split_sizes
        )

    with persisted(data.rows):
        raw_moments = data.moments()
        return [
            DegreeResult(
                degree,
                math.comb(len(data.features) + degree, degree),
                raw_moments.train.n,
                *errors,
            )
            for degree, errors in zip(
                range(max_degree + 1), iter_errors(), strict=False
            )
        ]
