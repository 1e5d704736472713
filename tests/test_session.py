"""Tests for the session helpers: checkpoint location, parallelism, caching and cleanup."""

from types import SimpleNamespace

import pytest

from inkgrade.session import (
    get_target_parallelism,
    materialize,
    persisted,
    scratch_folder,
    get_checkpoint_dir,
)
from inkgrade.sources import store


def make_fake_session(conf: dict[str, str]) -> SimpleNamespace:
    """Return a stub YARN session with only the attributes the helpers read."""
    context = SimpleNamespace(
        master="yarn", defaultParallelism=100, getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_requires_checkpoint_dir():
    assert (
        get_checkpoint_dir(
            make_fake_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_session({}))


def test_target_parallelism_accounts_for_cluster_size_and_dynamic_allocation():
    conf = {"spark.sql.shuffle.partitions": "5000"}
    assert get_target_parallelism(make_fake_session(conf)) == 300
    assert (
        get_target_parallelism(
            make_fake_session(conf | {"spark.dynamicAllocation.enabled": "true"})
        )
        == 5000
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(1), "probe").inputFiles()
    assert files and all(
        get_checkpoint_dir(spark).removeprefix("file:") in file for file in files
    )


def test_scratch_folder_is_removed_on_failure(spark):
    with pytest.raises(RuntimeError), scratch_folder(spark, "probe") as scratch_dir:
        assert store.exists(spark, scratch_dir)
        raise RuntimeError("stopped")
    assert not store.exists(spark, scratch_dir) and store.exists(
        spark, get_checkpoint_dir(spark)
    )


def test_persisted_coalesces_small_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2000")
    conf_key = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    original_value = session.conf.get(conf_key)
    with persisted(
        session.range(0, 50, numPartitions=2).selectExpr("id % 7").distinct()
    ) as df:
        assert df.count() == 7 and df.rdd.getNumPartitions() < 10
        assert session.conf.get(conf_key) == original_value
    assert not df.is_cached
