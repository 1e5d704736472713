"""A tall matrix stored as a table of row blocks and multiplied with MLlib's ``BlockMatrix``.

``BlockMatrix.multiply`` is designed for square matrices. By default, it would compute a tall
matrix's scatter matrix in a single task, run its product with a small matrix on only the square
root of the available tasks, and collect every block index on the driver. To avoid this, the scatter
product is split along its inner dimension, the other product is reshaped into a square block grid,
and both are computed one panel (range of blocks) at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unwrap_udt
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from inkgrade.frames import aggregate, extend, select
from inkgrade.functions.sql import Sql, struct
from inkgrade.operators.reduce import as_matrix
from inkgrade.session import write_table

VALUES_PER_BLOCK = 1 << 16
BLOCKS_PER_TASK = 32
BLOCKS_PER_PANEL = 1 << 17

Batches = Iterator[pa.RecordBatch]


def _to_dense_matrix(values: np.ndarray) -> pa.Array:
    """Encode ``values`` as one ``MatrixUDT`` value. MLlib represents row-major data as transposed."""
    n_rows, n_columns = values.shape
    fields = {"type": 1, "numRows": n_rows, "numCols": n_columns, "isTransposed": True}
    return pa.array(
        [fields | {"values": values.ravel()}], to_arrow_type(MatrixUDT.sqlType())
    )


def _split_into_blocks(centre: np.ndarray, height: int, batches: Batches) -> Batches:
    blocks = (
        batch.slice(offset, height)
        for batch in batches
        for offset in range(0, len(batch), height)
    )
    for block_index, block in enumerate(blocks):
        yield pa.record_batch(
            {
                "task": [TaskContext.get().partitionId()],
                "number": [block_index],
                "labels": pa.ListArray.from_arrays([0, len(block)], block["label"]),
                "matrix": _to_dense_matrix(as_matrix(block["vector"]) - centre),
            }
        )


def _append_matrix_column(matrix: np.ndarray, batches: Batches) -> Batches:
    rows = (batch.slice(offset, 1) for batch in batches for offset in range(len(batch)))
    return (row.append_column("matrix", _to_dense_matrix(matrix)) for row in rows)


def _to_block_matrix(
    table: DataFrame,
    row: Sql,
    column: Sql,
    block: tuple[int, int],
    grid: tuple[int, int],
):
    """Build a JVM ``BlockMatrix`` from the ``matrix`` column; the Python API would pickle every value."""
    blocks = select(
        table, place=f"struct(bigint({row}), bigint({column}))", matrix="matrix"
    )
    shape = block[0] * grid[0], block[1] * grid[1]
    return callMLlibFunc("createBlockMatrix", blocks, *block, *shape)


@dataclass(frozen=True)
class RowBlockMatrix:
    """A table of ``matrix`` blocks of at most ``height`` rows, indexed by ``block`` < ``n_blocks``.

    Blocks may be partial or missing, because each is only multiplied by itself or by a small matrix.
    """

    table: DataFrame
    height: int
    width: int
    n_blocks: int

    @classmethod
    def write(
        cls, rows: DataFrame, vector: Sql, centre: np.ndarray, path: str, *kept: str
    ) -> RowBlockMatrix:
        """Write the vectors minus ``centre``, storing each row's ``kept`` columns in ``labels``.

        Each task splits its own partition into blocks, so there is no shuffle. Block indices are
        derived from the written table, so they are stable across task retries.
        """
        height = max(VALUES_PER_BLOCK // len(centre), 1)
        rows = select(rows, label=struct(kept) if kept else "true", vector=vector)
        schema = StructType.fromDDL("task bigint, number bigint")
        schema.add("labels", ArrayType(rows.schema["label"].dataType)).add(
            "matrix", MatrixUDT()
        )
        blocks = write_table(
            rows.mapInArrow(partial(_split_into_blocks, centre, height), schema), path
        )
        bounds = aggregate(
            blocks, n_tasks="max(task) + 1", stride="max(number) + 1"
        ).first()
        n_tasks = bounds.n_tasks or 0
        stride = bounds.stride or 0
        table = select(blocks, "labels", "matrix", block=f"task * {stride} + number")
        return cls(table, height, len(centre), n_tasks * stride)

    def scatter(self, after: np.ndarray | None = None) -> np.ndarray:
        """Compute ``A'A``, where ``A`` is this matrix, right-multiplied by ``after`` if given."""
        panels = (
            panel if after is None else panel._times(after)
            for _, panel in self._panels()
        )
        return sum(panel._scatter() for panel in panels)

    def project(self, right: np.ndarray, name: str) -> DataFrame:
        """Return each row's passthrough columns and its product with ``right`` as the array ``name``."""
        products = [
            extend(panel._times(right).table, block=f"block + {block_offset}")
            for block_offset, panel in self._panels()
        ]
        column_major = reduce(DataFrame.union, products).select(
            "block", unwrap_udt("matrix")["values"].alias("numbers")
        )
        row_values = f"transform(sequence(0, {right.shape[1] - 1}), k -> numbers[k * size(labels) + i])"
        explode_rows = f"inline(transform(labels, (label, i) -> struct(label, {row_values}))) AS (label, vector)"
        joined = (
            self.table.drop("matrix")
            .join(column_major.hint("merge"), "block")
            .selectExpr(explode_rows)
        )
        return joined.select("label.*", col("vector").alias(name))

    def _panels(self) -> Iterator[tuple[int, RowBlockMatrix]]:
        """Yield ``(block_offset, panel)`` for each range of blocks, reindexed from 0."""
        for block_offset in range(0, max(self.n_blocks, 1), BLOCKS_PER_PANEL):
            panel_size = max(min(BLOCKS_PER_PANEL, self.n_blocks - block_offset), 1)
            table = select(self.table, "matrix", block=f"block - {block_offset}")
            table = table.where(f"block BETWEEN 0 AND {panel_size - 1}")
            yield block_offset, replace(self, table=table, n_blocks=panel_size)

    def _scatter(self) -> np.ndarray:
        tall_matrix = _to_block_matrix(
            self.table, "block", "0", (self.height, self.width), (self.n_blocks, 1)
        )
        product = tall_matrix.transpose().multiply(
            tall_matrix, math.ceil(self.n_blocks / BLOCKS_PER_TASK)
        )
        return BlockMatrix(product, self.width, self.width).toLocalMatrix().toArray()

    def _times(self, right: np.ndarray) -> RowBlockMatrix:
        """Arrange the blocks in a square grid and multiply by a block-diagonal matrix of ``right``."""
        spark = self.table.sparkSession
        grid_size = math.isqrt(self.n_blocks - 1) + 1
        block_coords = f"block div {grid_size}", f"block % {grid_size}"
        reshaped = _to_block_matrix(
            self.table, *block_coords, (self.height, self.width), (grid_size, grid_size)
        )
        schema = StructType.fromDDL("id bigint").add("matrix", MatrixUDT())
        diagonal = spark.range(grid_size, numPartitions=1).mapInArrow(
            partial(_append_matrix_column, right), schema
        )
        product = reshaped.multiply(
            _to_block_matrix(diagonal, "id", "id", right.shape, (grid_size, grid_size))
        )
        table = select(
            callMLlibFunc("getMatrixBlocks", product),
            matrix="_2",
            block=f"bigint(_1._1) * {grid_size} + _1._2",
        )
        return replace(self, table=table, width=right.shape[1])
