"""Numeric expressions that handle nulls, NaN, infinities and constant columns."""

from __future__ import annotations

from collections.abc import Iterable

from inkgrade.functions.sql import Sql, array, column, let, literal

NORM_EPSILON = 1e-12


def is_finite(value: Sql) -> Sql:
    """Check that a value is not null, NaN or infinite. Spark orders NaN above infinity."""
    return f"coalesce(abs(double({value})) < double('inf'), false)"


def finite_or(value: Sql, default: Sql = "NULL") -> Sql:
    """Return the value as a double if it is finite, otherwise ``default``."""
    return f"if(abs(double({value})) < double('inf'), double({value}), {default})"


def finite_sum(column_names: Iterable[str]) -> Sql:
    """Sum the given columns, returning null unless all values are finite."""
    return "(" + " + ".join(finite_or(column(name)) for name in column_names) + ")"


def to_double_array(column_names: Iterable[str]) -> Sql:
    """Combine the given columns into an array of doubles."""
    return f"CAST({array(map(column, column_names))} AS ARRAY<DOUBLE>)"


def zero_fill_non_finite(vector: Sql) -> Sql:
    """Replace null, NaN and infinite elements with 0."""
    return f"transform({vector}, v -> {finite_or('v', '0D')})"


def is_valid_vector(vector: Sql, dimension: int) -> Sql:
    """Check that a vector has exactly ``dimension`` elements, all finite."""
    return f"coalesce(size({vector}) = {dimension} AND forall({vector}, v -> {is_finite('v')}), false)"


def norm(vector: Sql) -> Sql:
    """Compute the L2 norm in double precision."""
    return (
        f"sqrt(aggregate({vector}, 0D, (so_far, v) -> so_far + double(v) * double(v)))"
    )


def unit_vector(vector: Sql) -> Sql:
    """L2-normalise a vector. A zero vector stays zero."""
    divisor = f"greatest({norm(vector)}, {literal(NORM_EPSILON)})"
    return let("divisor", divisor, f"transform({vector}, v -> double(v) / divisor)")


def dot(left: Sql, right: Sql) -> Sql:
    """Compute the dot product of two vectors."""
    products = f"zip_with({left}, {right}, (a, b) -> a * b)"
    return f"aggregate({products}, 0D, (so_far, v) -> so_far + v)"


def equal_width_bin(value: Sql, low: Sql, high: Sql, n_bins: int) -> Sql:
    """Return the value's zero-based index among ``n_bins`` equal-width bins, or 0 if ``low == high``."""
    bin_index = f"floor(try_divide({n_bins} * ({value} - {low}), {high} - {low}))"
    return f"int(least(coalesce({bin_index}, 0), {n_bins - 1}))"


def pearson(x: Sql, y: Sql) -> Sql:
    """Build a Pearson correlation aggregate over non-null pairs; null if either input is constant."""
    x, y = f"if({y} IS NULL, NULL, {x})", f"if({x} IS NULL, NULL, {y})"
    r = f"try_divide(covar_pop({x}, {y}), sqrt(var_pop({x}) * var_pop({y})))"
    return f"if(min({x}) < max({x}) AND min({y}) < max({y}), {r}, NULL)"
