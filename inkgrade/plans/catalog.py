"""Registry of built-in queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from inkgrade.plans import (
    estimators,
    evaluation,
    fits,
    jobs,
    profile,
    selection,
    streams,
    tags,
    text,
    vectors,
)

_QUERY_MODULES = (
    jobs,
    text,
    tags,
    vectors,
    profile,
    evaluation,
    selection,
    fits,
    estimators,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def describe_query(name: str) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(QUERIES[name]).partition("\n")[0]


def run(name: str, spark: SparkSession, data_dir: str, work_dir: str) -> DataFrame:
    """Run a query by name. Queries that write tables store them in ``work_dir``."""
    query = QUERIES[name]
    if "work_dir" in inspect.signature(query).parameters:
        return query(spark, data_dir, work_dir=work_dir)
    return query(spark, data_dir)
