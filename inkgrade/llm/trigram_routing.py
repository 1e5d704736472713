"""Multi-level shuffle of trigram counts that keeps cells large enough to compress well.

If each block of text produced one cell for each of thousands of tasks, cells would be tiny and
per-cell overhead would dominate. Instead, a block is split into at most ``FAN_OUT`` cells, each
covering a range of tasks. One task in that range merges those cells into large chunks and splits
them again, until every range is a single task. The number of shuffles is logarithmic in the number
of tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from inkgrade.llm import ragged
from inkgrade.llm.trigram_shards import (
    CELL_SCHEMA,
    Counts,
    from_cell,
    merge_counts_in_chunks,
    encode_cell,
)

FAN_OUT = 128

Batches = Iterator[pa.RecordBatch]
# Maps each key to the id of its destination task.
Partitioner = Callable[[np.ndarray], np.ndarray]


def map_records(rows: DataFrame, func, schema: str) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields lists of large records."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Batches) -> Batches:
        return (
            pa.RecordBatch.from_pylist(records, arrow_schema)
            for records in func(batches)
        )

    return rows.mapInArrow(map_batches, schema)


def iter_records(batches: Batches) -> Iterator[dict]:
    """Iterate over the rows of a partition, converting one at a time to a dict."""
    return (
        batch[idx : idx + 1].to_pylist()[0]
        for batch in batches
        for idx in range(len(batch))
    )


def range_widths(n_tasks: int) -> list[int]:
    """Return the maximum number of tasks a cell covers at each shuffle level. The last is 1."""
    n_levels = max(math.ceil(math.log(n_tasks, FAN_OUT)), 1)
    fan_out = math.ceil(n_tasks ** (1 / n_levels))
    return [fan_out**level for level in reversed(range(n_levels))]


def cut(
    chunk: Counts, task_ids: np.ndarray, width: int, n_tasks: int, sender: int
) -> list[dict]:
    """Split ``chunk`` into one cell per range of ``width`` tasks, tagged with its next-hop ``task``.

    The next hop within a range depends on the source partition rather than on the chunk, so routing
    is deterministic across task retries.
    """
    (keys, counts), range_ids, cells = chunk, task_ids // width, []
    order = range_ids.argsort(kind="stable")
    for indices in (order[run] for run in ragged.runs(range_ids[order])):
        range_start = int(range_ids[indices[0]]) * width
        next_task = range_start + sender % min(width, n_tasks - range_start)
        cells.append(
            {
                "task": next_task,
                **encode_cell(keys.take(indices, axis=1), counts[indices]),
            }
        )
    return cells


def _merged(batches: Batches) -> Iterable[Counts]:
    return merge_counts_in_chunks(map(from_cell, iter_records(batches)))


def _encode_routed_cells(
    read, destination: Partitioner, width: int, n_tasks: int, batches: Batches
):
    sender = TaskContext.get().partitionId()
    return (
        cut(chunk, destination(chunk[0]), width, n_tasks, sender)
        for chunk in read(batches)
    )


def route_counts_to_tasks(
    rows: DataFrame,
    read: Callable[[Batches], Iterable[Counts]],
    destination: Partitioner,
    n_tasks: int,
) -> DataFrame:
    """Route the counts that ``read`` produces from ``rows`` into cells for a single ``task`` each.

    The caller is responsible for the final shuffle by ``task``.
    """
    for width in range_widths(n_tasks):
        encode_cells = partial(_encode_routed_cells, read, destination, width, n_tasks)
        rows = map_records(rows, encode_cells, f"task int, {CELL_SCHEMA}")
        read = _merged
        if width > 1:
            rows = rows.repartitionById(n_tasks, "task")
    return rows
