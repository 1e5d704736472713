"""Spark session setup, checkpoint directory access, and caching and materialization helpers."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Text processing is CPU-heavy per byte, so even small shuffle outputs benefit from parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Graded and new essays compile the same wide plans, so keep the generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_COALESCE_CACHED_KEY = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_CONF_LOCK = threading.Lock()


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. All jobs also accept your own session."""
    builder = SparkSession.builder.appName("inkgrade").config(
        map=SESSION_DEFAULTS | (conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_target_parallelism(spark: SparkSession) -> int:
    """Return a task count that saturates the cluster in at most a few task waves."""
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = max(num_cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    dynamic_allocation = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    )
    return num_tasks if dynamic_allocation else min(num_tasks, 3 * num_cores)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="inkgrade-"))
    return sc.getCheckpointDir()


def make_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a temporary directory under the checkpoint directory and delete it on exit."""
    temp_dir = make_temp_path(spark, label)
    fs, hadoop_path = resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet to a path that does not exist yet and read them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Truncate lineage by writing to the checkpoint directory, which survives executor loss."""
    return write_table(rows, make_temp_path(rows.sparkSession, label))


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist on exit. Lineage is kept, so lost blocks are recomputed.

    Unless coalescing is enabled when ``persist`` is called, Spark keeps every shuffle partition of
    a cached table, however small. Each scan or write would then run hundreds of nearly empty tasks.
    """
    conf = rows.sparkSession.conf
    with _CONF_LOCK:
        previous_value = conf.get(_COALESCE_CACHED_KEY)
        if int(conf.get("spark.sql.shuffle.partitions")) > get_target_parallelism(
            rows.sparkSession
        ):
            conf.set(_COALESCE_CACHED_KEY, "true")
        try:
            rows.persist()
        finally:
            conf.set(_COALESCE_CACHED_KEY, previous_value)
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, func: Callable, items: Iterable, workers: int = 6
) -> list:
    """Run ``func(item)`` for each item in a thread pool and return the results in input order."""
    with ThreadPoolExecutor(workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
