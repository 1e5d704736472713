"""Atomic, versioned outputs on any Hadoop file system.

Each write goes to a new numbered directory and becomes visible only once it has a commit marker.
Readers skip uncommitted directories, so an interrupted job leaves the previous version current.
Nothing is ever deleted. Each path assumes a single writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from inkgrade.session import resolve_hadoop_path, run_concurrently, write_table

_COMMIT_MARKER = "_COMMITTED"
# Marks a full snapshot that replaces all earlier versions, unlike an IncrementalStore increment.
_WHOLE = "_WHOLE"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a path or glob pattern matches anything."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return bool(file_system.globStatus(hadoop_path))


def list_committed_versions(spark: SparkSession, path: str) -> dict[int, str]:
    """Return the committed directories under ``path``, keyed by version number, oldest first."""
    file_system, pattern = resolve_hadoop_path(
        spark, f"{path}/[0-9]*-*/{_COMMIT_MARKER}"
    )
    markers = file_system.globStatus(pattern) or []
    names = sorted(marker.getPath().getParent().getName() for marker in markers)
    return {int(name.partition("-")[0]): f"{path}/{name}" for name in names}


def get_latest_version_path(spark: SparkSession, path: str) -> str | None:
    """Return the directory of the latest committed version, or None if there is none."""
    return next(reversed(list_committed_versions(spark, path).values()), None)


@contextmanager
def new_version(
    spark: SparkSession, path: str, number: int | None = None
) -> Iterator[str]:
    """Yield a directory to write to, and commit it as the latest version if the block succeeds."""
    markers = [_COMMIT_MARKER] if number else [_WHOLE, _COMMIT_MARKER]
    number = number or max(list_committed_versions(spark, path), default=0) + 1
    version_dir = f"{path}/{number:09d}-{uuid.uuid4().hex[:8]}"
    yield version_dir
    for name in markers:
        file_system, marker = resolve_hadoop_path(spark, f"{version_dir}/{name}")
        file_system.create(marker, False).close()


def _write_tables(
    spark: SparkSession, tables: dict[str, DataFrame], version_dir: str
) -> list[DataFrame]:
    return run_concurrently(
        spark, lambda name: write_table(tables[name], f"{version_dir}/{name}"), tables
    )


def publish(df: DataFrame, path: str) -> DataFrame:
    """Atomically replace the Parquet table at ``path`` and return the written table."""
    with new_version(df.sparkSession, path) as version_dir:
        return write_table(df, version_dir)


def publish_together(
    spark: SparkSession, tables: dict[str, DataFrame], path: str
) -> dict[str, DataFrame]:
    """Replace a set of named tables in a single commit and return the written tables."""
    with new_version(spark, path) as version_dir:
        return dict(zip(tables, _write_tables(spark, tables, version_dir), strict=True))


def read_published(spark: SparkSession, path: str, name: str = "") -> DataFrame | None:
    """Read the current table at ``path``, or table ``name`` of a set; return None if absent."""
    version_dir = get_latest_version_path(spark, path)
    if version_dir is None or not exists(spark, f"{version_dir}/{name}"):
        return None
    return spark.read.parquet(f"{version_dir}/{name}")


def outdated(spark: SparkSession, root: str, keep: int = 1) -> Iterator[str]:
    """Yield obsolete committed directories under ``root`` for a retention policy to expire.

    For snapshot outputs, the latest ``keep`` versions are retained. For an ``IncrementalStore``,
    every directory that has not been compacted into a later one is retained.
    """
    if keep < 1:
        raise ValueError("the current version must be kept")
    if versions := list(list_committed_versions(spark, root).values()):
        if exists(spark, f"{versions[-1]}/{_WHOLE}"):
            yield from versions[:-keep]
        else:
            yield from IncrementalStore(spark, root).superseded()
        return
    file_system, hadoop_path = resolve_hadoop_path(spark, root)
    subdirs = (
        entry for entry in file_system.listStatus(hadoop_path) if entry.isDirectory()
    )
    for name in sorted(subdir.getPath().getName() for subdir in subdirs):
        yield from outdated(spark, f"{root.rstrip('/')}/{name}", keep)


class IncrementalStore:
    """A set of named tables with atomic incremental appends, for caches and streaming outputs.

    An append normally writes only its own rows. A table with an entry in ``merges`` is keyed:
    that function reduces all rows of a key to one, which makes the append an upsert. Compaction
    is tiered: every ``fan_in``-th increment compacts those before it, every ``fan_in``-th of these
    does the same, and so on, so a reader opens a logarithmic number of directories.
    """

    fan_in = 16

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merges: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
    ):
        self._spark = spark
        self._path = path
        self._merges = merges or {}
        self._folders = list_committed_versions(spark, path)
        self._schemas: dict[str, StructType] = {}

    @property
    def increments(self) -> int:
        """The number of committed appends."""
        return max(self._folders, default=0)

    def append(self, **tables: DataFrame) -> None:
        """Append rows to all given tables in a single atomic commit."""
        number = self.increments + 1
        dirs_to_compact = self._covering(after=number - self._span(number))
        self._schemas.update({name: df.schema for name, df in tables.items()})
        if dirs_to_compact:
            tables = {
                name: self._merged(
                    name, self._scan(name, dirs_to_compact).unionByName(df)
                )
                for name, df in tables.items()
            }
        with new_version(self._spark, self._path, number) as version_dir:
            _write_tables(self._spark, tables, version_dir)
        self._folders[number] = version_dir

    def read(self, name: str) -> DataFrame | None:
        """Read a table as of the last commit; return None if nothing has been committed."""
        version_dirs = self._covering(after=0)
        if not version_dirs:
            return None
        df = self._scan(name, version_dirs)
        return df if len(version_dirs) == 1 else self._merged(name, df)

    def superseded(self) -> list[str]:
        """Return directories compacted into later ones, which a retention policy may expire."""
        return sorted(set(self._folders.values()) - set(self._covering(after=0)))

    def _span(self, number: int) -> int:
        """Return how many increments version ``number`` contains."""
        span = 1
        while number % (span * self.fan_in) == 0:
            span *= self.fan_in
        return span

    def _covering(self, after: int) -> list[str]:
        version_dirs, number = [], self.increments
        while number > after:
            version_dirs.append(self._folders[number])
            number -= self._span(number)
        return version_dirs

    def _scan(self, name: str, version_dirs: list[str]) -> DataFrame:
        reader = self._spark.read
        if name in self._schemas:
            reader = reader.schema(self._schemas[name])
        return reader.parquet(
            *(f"{version_dir}/{name}" for version_dir in version_dirs)
        )

    def _merged(self, name: str, df: DataFrame) -> DataFrame:
        return self._merges[name](df) if name in self._merges else df
