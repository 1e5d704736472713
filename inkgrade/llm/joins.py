"""Join helpers that tolerate heavily skewed keys."""

from __future__ import annotations

from pyspark.sql import DataFrame

from inkgrade.frames import aggregate, extend
from inkgrade.functions.sql import Sql
from inkgrade.operators.lookup import get_broadcast_limit, estimate_table_bytes


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Left semi join ``rows`` to ``keys``, broadcasting ``keys`` only if it fits the size limit."""
    if estimate_table_bytes(keys) <= get_broadcast_limit(keys):
        keys = keys.hint("broadcast")
    return rows.join(keys, keys.columns, "left_semi")


def aggregate_for_join(rows: DataFrame, key: str, **aggregations: Sql) -> DataFrame:
    """Aggregate by ``key`` so that joining the result back to ``rows`` can handle skew.

    Spark splits a skewed join only if it shuffles both sides, and it skips the shuffle for an
    aggregate already partitioned by the join key. Emitting the key as another aggregate hides that
    partitioning from the planner.
    """
    grouped = aggregate(
        extend(rows, _group=key), "_group", **{key: f"max({key})"}, **aggregations
    )
    return grouped.drop("_group")
