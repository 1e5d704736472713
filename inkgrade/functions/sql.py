"""Helpers for safely building Spark SQL expression strings."""

from __future__ import annotations

import math
from collections.abc import Iterable
from numbers import Integral

Sql = str

# The dollar sign is escaped so that Spark does not substitute ${...} inside a value.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def column(name: str) -> Sql:
    """Quote a column name with backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | None) -> Sql:
    """Format a string, integer, double or null as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, Integral):
        return str(int(value))
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{float(value)}')"


def array(expressions: Iterable[Sql]) -> Sql:
    """Build an array of expressions."""
    return f"array({', '.join(expressions)})"


def literal_array(values: Iterable[str | float]) -> Sql:
    """Build an array of literals."""
    return array(map(literal, values))


def struct(column_names: Iterable[str]) -> Sql:
    """Build a struct from the given columns."""
    return f"struct({', '.join(map(column, column_names))})"


def is_in(value: Sql, options: Iterable[str | int]) -> Sql:
    """Build an ``IN`` predicate over literals, which Spark can optimise into a hash-set lookup."""
    in_list = ", ".join(map(literal, options))
    return f"({value} IN ({in_list}))" if in_list else "false"


def let(name: str, value: Sql, body: Sql) -> Sql:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``.

    Spark re-evaluates an expression inside a lambda for every array element. Binding it first
    keeps per-essay work linear.
    """
    return f"transform(array({value}), {name} -> {body})[0]"
