"""Exactly-once stream processing that tolerates late and duplicate rows."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from inkgrade.frames import aggregate, select
from inkgrade.functions.sql import column, literal
from inkgrade.operators.copies import deduplicate, anti_join
from inkgrade.operators.lookup import prefilter_by_batch_keys
from inkgrade.session import persisted
from inkgrade.sources.schemas import Schema, to_ddl
from inkgrade.sources.store import IncrementalStore
from inkgrade.sources.tables import read_validated, require_path

MAX_FILES_PER_BATCH = 10_000

MergeFn = Callable[[DataFrame], DataFrame]
CommitFn = Callable[..., None]


def read_stream(
    spark: SparkSession,
    path: str,
    schema: Schema,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Read a Parquet directory or file as a stream, validating existing files against ``schema``.

    The path is passed as a glob pattern because Spark cannot otherwise stream a single file.
    """
    require_path(spark, path)
    if spark.read.schema(to_ddl(schema)).parquet(path).inputFiles():
        read_validated(spark, path, schema)
    parent, separator, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(to_ddl(schema)).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def make_sum_merge(*keys: str) -> MergeFn:
    """Return a merge function for running totals that sums all other columns by ``keys``."""

    def merge(df: DataFrame) -> DataFrame:
        sums = {name: f"sum({column(name)})" for name in df.columns if name not in keys}
        return aggregate(df, *keys, **sums)

    return merge


@dataclass(frozen=True)
class DeduplicatingStream:
    """A streaming job whose ``process`` receives each micro-batch's new rows and commits tables.

    No watermark can bound how late a duplicate arrives, so seen ids are stored in a table rather
    than in unbounded executor state. A batch's ids are committed atomically with its results, so
    replaying a batch is a no-op and even a lost checkpoint only costs time. Tables named in
    ``merges`` are upserted; the others are append-only.
    """

    folder: str
    key: str
    process: Callable[[DataFrame, CommitFn], None]
    merges: dict[str, MergeFn] = field(default_factory=dict)

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint, with the given Spark trigger options."""
        return self._start(stream, self.tables(stream.sparkSession), trigger)

    def catch_up(self, stream: DataFrame) -> IncrementalStore:
        """Process all data that has arrived since the last run, stop, and return the tables."""
        store = self.tables(stream.sparkSession)
        self._start(stream, store, {"availableNow": True}).awaitTermination()
        if not store.increments:
            self._take(stream.sparkSession.createDataFrame([], stream.schema), store)
        return store

    def tables(self, spark: SparkSession) -> IncrementalStore:
        """Return the stored tables as of the last committed batch."""
        return IncrementalStore(spark, f"{self.folder}/tables", self.merges)

    def _start(
        self, stream: DataFrame, store: IncrementalStore, trigger: dict
    ) -> StreamingQuery:
        writer = stream.writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        writer = writer.foreachBatch(lambda batch, _: self._take(batch, store))
        return (writer.trigger(**trigger) if trigger else writer).start()

    def _take(self, batch: DataFrame, store: IncrementalStore) -> None:
        new_rows = deduplicate(batch, self.key)
        seen_ids = store.read("seen")
        if seen_ids is not None:
            # Ids mostly increase over time, so a range filter skips most stored files. A single
            # late id widens the range, so also prefilter by the batch's keys before the shuffle.
            min_id, max_id = aggregate(
                batch, low=f"min({self.key})", high=f"max({self.key})"
            ).first()
            seen_in_range = seen_ids.filter(
                f"{self.key} BETWEEN {literal(min_id)} AND {literal(max_id)}"
            )
            new_rows = anti_join(
                new_rows,
                prefilter_by_batch_keys(seen_in_range, batch, self.key),
                [self.key],
            )
        with persisted(new_rows):
            if seen_ids is None or not new_rows.isEmpty():
                self.process(
                    new_rows, partial(store.append, seen=select(new_rows, self.key))
                )
