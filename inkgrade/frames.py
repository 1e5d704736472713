"""DataFrame helpers that take named SQL expressions.

The tables in this project are wide. Passing one SQL string per column takes a single JVM call,
whereas building a tree of ``Column`` objects takes one call per node.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from inkgrade.functions.sql import Sql, column


def _alias_expressions(expressions: dict[str, Sql]) -> list[Sql]:
    return [
        f"{expression} AS {column(name)}" for name, expression in expressions.items()
    ]


def select(rows: DataFrame, /, *kept: str, **expressions: Sql) -> DataFrame:
    """Select the ``kept`` columns, followed by one column per named expression."""
    return rows.selectExpr(*map(column, kept), *_alias_expressions(expressions))


def extend(rows: DataFrame, /, **expressions: Sql) -> DataFrame:
    """Append one column per named expression, dropping any existing column of the same name."""
    if expressions.keys().isdisjoint(rows.columns):
        return rows.selectExpr("*", *_alias_expressions(expressions))
    return select(
        rows, *(name for name in rows.columns if name not in expressions), **expressions
    )


def aggregate(rows: DataFrame, /, *keys: str, **expressions: Sql) -> DataFrame:
    """Group by ``keys`` and compute the named aggregate expressions."""
    return rows.groupBy(*map(column, keys)).agg(
        *map(expr, _alias_expressions(expressions))
    )


def top_k_rows(
    rows: DataFrame, order: Sql, k: int, per: str | None = None
) -> DataFrame:
    """Return the top ``k`` rows by ``order``, overall or ``per`` group, with a ``rank_no`` column.

    Spark limits each partition to its local top ``k`` before the shuffle.
    """
    window = (
        f"PARTITION BY {column(per)} ORDER BY {order}" if per else f"ORDER BY {order}"
    )
    return extend(rows, rank_no=f"row_number() OVER ({window})").where(
        f"rank_no <= {k}"
    )


def create_summary_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from small driver-side results, such as weights or errors. NaN becomes null."""
    struct_type = StructType.fromDDL(schema)
    records = [
        dict(zip(struct_type.names, map(_nan_to_none, row), strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _nan_to_none(value: object) -> object:
    return None if isinstance(value, float) and math.isnan(value) else value
