"""Fixed-size aggregates, such as Gram matrices, computed with NumPy and merged by Spark."""

from __future__ import annotations

import math
import operator
import pickle
from collections.abc import Callable, Hashable, Iterable, Iterator
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from inkgrade.frames import extend

Summaries = Iterable[tuple[Hashable, Any]]

BLOCK_ROWS = 2048
MERGE_FAN_IN = 32
DIRECT_MERGE_BYTES = 64 * 1024 * 1024

_PARTIAL_SCHEMA = "key string, slot int, payload binary"
_PARTIAL_ARROW_SCHEMA = pa.schema(
    [("key", pa.string()), ("slot", pa.int32()), ("payload", pa.binary())]
)


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length arrays, or ``as_bytes`` output, to a matrix with NaN for nulls."""
    if pa.types.is_binary(vectors.type) or pa.types.is_large_binary(vectors.type):
        values = np.frombuffer(b"".join(vectors.to_numpy(zero_copy_only=False)), "<f8")
    else:
        values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // len(vectors))


def as_bytes(vectors: pa.Array) -> pa.Array:
    """Serialise equal-length arrays to binary values of little-endian doubles."""
    return pa.array(
        map(np.ndarray.tobytes, as_matrix(vectors).astype("<f8")), pa.binary()
    )


def _merged(summaries: Summaries, merge: Callable) -> dict:
    totals: dict = {}
    for key, value in summaries:
        totals[key] = merge(totals[key], value) if key in totals else value
    return totals


def _partial_row(key: Hashable, slot: int, value: Any) -> pa.RecordBatch:
    columns = [[repr(key)], [slot], [pickle.dumps((key, value), protocol=5)]]
    return pa.record_batch(columns, schema=_PARTIAL_ARROW_SCHEMA)


def reduce_blocks(
    rows: DataFrame, summarise: Callable[[pa.RecordBatch], Summaries], *args, **kwargs
) -> dict:
    """Run ``reduce_tasks`` with a function that summarises one block at a time."""
    return reduce_tasks(
        rows,
        lambda blocks: chain.from_iterable(map(summarise, blocks)),
        *args,
        **kwargs,
    )


def reduce_tasks(
    rows: DataFrame,
    summarise: Callable[[Iterator[pa.RecordBatch]], Summaries],
    summary_bytes: int,
    merge: Callable = operator.add,
    finish: Callable = lambda key, total: total,
    max_tasks: int | None = None,
) -> dict:
    """Summarise each partition's blocks of rows and merge the summaries by key.

    The input is not repartitioned, so the task count depends on the data, not the cluster size.
    Keys and summaries must consist of built-in and NumPy values, totalling at most
    ``summary_bytes`` per task. If the combined size is small, the summaries are collected and
    merged on the driver. Otherwise they are merged by a tree reduction over shuffles, and
    ``finish`` runs at each key's root, so only its result is collected. ``max_tasks`` coalesces
    the input to avoid tasks so small that transferring their summaries would cost more than
    computing them.
    """

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (
            b.slice(i, BLOCK_ROWS)
            for b in batches
            for i in range(0, len(b), BLOCK_ROWS)
        )
        for key, total in _merged(summarise(blocks), merge).items():
            yield _partial_row(key, TaskContext.get().partitionId(), total)

    def make_merge_fn(is_root: bool) -> Callable[[pa.Table], pa.Table]:
        def merge_group(group: pa.Table) -> pa.Table:
            payloads = (
                group["payload"][i] for i in np.argsort(group["slot"].to_numpy())
            )
            summaries = (pickle.loads(payload.as_buffer()) for payload in payloads)
            key, total = _merged(summaries, merge).popitem()
            total = finish(key, total) if is_root else total
            return pa.Table.from_batches(
                [_partial_row(key, group["parent"][0].as_py(), total)]
            )

        return merge_group

    if max_tasks:
        rows = rows.coalesce(max_tasks)
    partials = rows.mapInArrow(summarise_partition, _PARTIAL_SCHEMA)
    n_slots = partials.rdd.getNumPartitions()
    finished = False
    if n_slots * summary_bytes > DIRECT_MERGE_BYTES:
        # Getting the partition count ran the upstream shuffles. Reuse the RDD to avoid a rerun.
        partials = rows.sparkSession.createDataFrame(
            partials.rdd, _PARTIAL_SCHEMA, verifySchema=False
        )
    while n_slots * summary_bytes > DIRECT_MERGE_BYTES and not finished:
        n_slots = math.ceil(n_slots / MERGE_FAN_IN)
        finished = n_slots == 1
        groups = extend(partials, parent=f"int(slot div {MERGE_FAN_IN})").groupBy(
            "key", "parent"
        )
        partials = groups.applyInArrow(make_merge_fn(finished), _PARTIAL_SCHEMA)
    totals = _merged((pickle.loads(row.payload) for row in partials.collect()), merge)
    return (
        totals
        if finished
        else {key: finish(key, total) for key, total in totals.items()}
    )
