"""SQL expression helpers for row-level operators that need no Python UDFs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from inkgrade.functions.sql import Sql, literal

TEXT: Sql = "coalesce(text, '')"


def named_struct(**fields: Sql) -> Sql:
    """Build a ``named_struct`` expression from field names and SQL expressions."""
    return f"named_struct({', '.join(f'{literal(name)}, {sql}' for name, sql in fields.items())})"


def with_struct_fields(df: DataFrame, struct: Sql) -> DataFrame:
    """Add the fields of an expensive ``struct`` as columns, replacing any with the same name.

    Uses a generator so that the struct is evaluated once per row. Spark would inline a plain
    projection into downstream filters and evaluate it again.
    """
    fields = f"inline(array({struct}))"
    return df.drop(*df.selectExpr(fields).columns).selectExpr("*", fields)


def running(values: Sql, combine: str) -> Sql:
    """Build an O(n log n) prefix scan with an associative ``combine``, such as ``"{} + {}"``."""
    previous = "so_far[at - shiftleft(1, level)]"
    step = f"if(at < shiftleft(1, level), item, {combine.format(previous, 'item')})"
    levels = f"sequence(0, int(log2(greatest(size({values}), 1))))"
    scan_pass = f"transform(so_far, (item, at) -> {step})"
    return f"aggregate({levels}, {values}, (so_far, level) -> {scan_pass})"
