"""Precomputed sketches of wide vectors, stored with the inputs and reused in every training pass.

Sketching a wide vector costs several times as much as the rest of a pass. Each row is therefore
encoded as one binary record: its inputs as float32, and each sketch quantised to int16 with its
own scale factor. The quantisation error is thousands of times smaller than the sketch's own noise.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import arrow_udf, substring

from inkgrade.models.dataset import Basis, Dataset
from inkgrade.models.tensor_sketch import TensorSketch
from inkgrade.operators.reduce import as_matrix

# Sketches are stored only if a record is at most this many times the size of the float64 vector.
MAX_GROWTH = 2

_ROWS_PER_BATCH = 256
_INT16_MAX = np.iinfo(np.int16).max


@dataclass(frozen=True)
class SketchRecordCodec:
    """Encodes and decodes binary records of ``n_inputs`` values and their ``sketches``."""

    n_inputs: int
    sketches: Sequence[TensorSketch]

    @cached_property
    def _layout(self) -> np.dtype:
        fields = [("x", "<f4", (self.n_inputs,))]
        for index, sketch in enumerate(self.sketches):
            subfields = [
                ("own", "<f8"),
                ("unit", "<f4"),
                ("multiples", "<i2", (sketch.width,)),
            ]
            fields.append((f"sketch_{index}", subfields))
        return np.dtype(fields, align=True)

    @property
    def are_compact(self) -> bool:
        return (
            bool(self.sketches)
            and self._layout.itemsize <= MAX_GROWTH * 8 * self.n_inputs
        )

    def _records(self, x: np.ndarray) -> np.ndarray:
        records = np.zeros(len(x), self._layout)
        records["x"] = x
        for index, sketch in enumerate(self.sketches):
            sketched = sketch.in_bulk(x)[:, -sketch.width :]
            encoded = records[f"sketch_{index}"]
            scale = (abs(sketched).max(axis=1) / _INT16_MAX).clip(
                np.finfo(np.float32).tiny
            )
            encoded["own"], encoded["unit"] = sketch.remainder(x), scale
            encoded["multiples"] = np.rint(sketched / scale[:, None])
        return records

    def stored(self, data: Dataset, preprocess: Basis) -> Dataset:
        """Like ``data.packed``, but replace ``x`` with the record of the preprocessed vector."""

        def encode_records(vectors: pa.Array) -> pa.Array:
            offsets = range(0, len(vectors), _ROWS_PER_BATCH)
            batches = (
                preprocess(as_matrix(vectors.slice(offset, _ROWS_PER_BATCH)))
                for offset in offsets
            )
            return pa.array(
                (row.tobytes() for x in batches for row in self._records(x)),
                pa.binary(),
            )

        df = data.rows.drop("text_id")
        return replace(
            data, rows=df.withColumn("x", arrow_udf(encode_records, "binary")("x"))
        )

    def inputs_only(self, data: Dataset) -> Dataset:
        """Strip the sketches from encoded records, as they are most of what a pass would copy."""
        aligned_bytes = 8 * math.ceil(self.n_inputs / 2)
        return replace(
            data, rows=data.rows.withColumn("x", substring("x", 1, aligned_bytes))
        )

    def expand(
        self, packed: np.ndarray, sketch_index: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Decode a block's ``x`` into the features and remainders of one sketch.

        If ``sketch_index`` is None, return the unsketched inputs with zero remainders.
        """
        if sketch_index is None:
            return packed.view("<f4")[:, : self.n_inputs], np.zeros(len(packed))
        records = packed.reshape(-1).view(self._layout)
        sketch = self.sketches[sketch_index]
        encoded = records[f"sketch_{sketch_index}"]
        features = np.empty((len(records), sketch.n_features), np.float32)
        for offset in range(0, len(records), _ROWS_PER_BATCH):
            batch = slice(offset, offset + _ROWS_PER_BATCH)
            exact, sketched = np.split(features[batch], [-sketch.width], axis=1)
            np.concatenate(sketch.exact_terms(records["x"][batch]), axis=1, out=exact)
            np.multiply(
                encoded["multiples"][batch], encoded["unit"][batch, None], out=sketched
            )
        return features, encoded["own"]
