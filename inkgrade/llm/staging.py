"""Staging utilities that clean up intermediate tables and shuffle files once a job is done with them."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from inkgrade.frames import aggregate, extend
from inkgrade.functions.sql import Sql
from inkgrade.session import scratch_folder, write_table

_LOW_FOOTPRINT_CONF = {
    # Otherwise Spark keeps shuffle files until the driver runs garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch is copied several times in transfer to Python, all off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "6m",
}
# Let AQE use a shuffled hash join, avoiding a sort, when every partition on one side is within
# this size.
_HASH_JOIN_CONF = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}

Materializer = Callable[[DataFrame], DataFrame]


@contextmanager
def _override_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def staging(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function that materializes a DataFrame to disk until the context exits.

    Within the context, shuffle files are deleted after each action and Arrow batches are kept small.
    """
    with _override_conf(spark, _LOW_FOOTPRINT_CONF), scratch_folder(
        spark, label
    ) as staging_dir:
        table_ids = count()
        yield lambda df: write_table(df, f"{staging_dir}/{next(table_ids)}")


def wave_count(rows: DataFrame, row_bytes: Sql, room: int) -> int:
    """Return the number of passes needed to shuffle ``row_bytes`` per row at ``room`` bytes per pass."""
    return (
        1
        + aggregate(rows, total=f"coalesce(sum({row_bytes}), 0)").first().total // room
    )


def run_in_passes(
    rows: DataFrame,
    key: str,
    step: Callable[[DataFrame], DataFrame],
    materializer: Materializer,
    n_passes: int = 3,
) -> DataFrame:
    """Split ``rows`` by the integer ``key``, apply ``step`` to each subset, and union the results.

    ``step`` must process each key independently. Each pass's shuffle files are released before the
    next pass starts, which reduces peak disk usage.
    """
    subsets = (
        rows.filter(f"pmod({key}, {n_passes}) = {pass_index}")
        for pass_index in range(n_passes)
    )
    with _override_conf(rows.sparkSession, _HASH_JOIN_CONF):
        return reduce(
            DataFrame.union, (materializer(step(subset)) for subset in subsets)
        )


def run_in_partitioned_passes(
    rows: DataFrame,
    key: str,
    step: Callable[[DataFrame], DataFrame],
    materializer: Materializer,
    n_passes: int,
) -> DataFrame:
    """Like ``run_in_passes``, but for narrow rows, which are written once and partitioned by pass.

    The number of passes grows with the row count, so recomputing and filtering the full input in
    each pass would take quadratic time.
    """
    spark = rows.sparkSession
    rows = extend(rows, wave=f"int(pmod({key}, {n_passes}))")
    with scratch_folder(spark, "waves") as staging_dir:
        rows.write.partitionBy("wave").parquet(f"{staging_dir}/rows")
        partitioned = spark.read.schema(rows.schema).parquet(f"{staging_dir}/rows")
        return run_in_passes(
            partitioned,
            "wave",
            lambda subset: step(subset.drop("wave")),
            materializer,
            n_passes,
        )
