"""Text embeddings from a pretrained transformer exported to ONNX.

Requires the optional packages ``onnxruntime`` and ``tokenizers`` on the executors.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from inkgrade.frames import extend, select
from inkgrade.functions.numbers import NORM_EPSILON
from inkgrade.functions.text import ESSAY_TEXT
from inkgrade.operators.embeddings import MAX_TOKENS
from inkgrade.operators.lookup import checksum
from inkgrade.session import get_target_parallelism
from inkgrade.sources.tables import require_path

MODEL_FILE = "model.onnx"
TOKENIZER_FILE = "tokenizer.json"
BATCH_SIZE = 4

_ESSAYS_PER_TASK = 2000
_EXECUTION_PROVIDERS = ("CUDAExecutionProvider", "CPUExecutionProvider")


@dataclass(frozen=True)
class TransformerEncoder:
    """Runs the model in each task and mean-pools its last hidden state over non-padding tokens."""

    name: str
    folder_name: str
    max_len: int
    batch_size: int
    threads: int

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        model_dir: str,
        max_len: int = MAX_TOKENS,
        batch_size: int = BATCH_SIZE,
    ) -> TransformerEncoder:
        """Ship a folder with ``model.onnx`` and ``tokenizer.json`` once to each executor."""
        model_dir = model_dir.rstrip("/")
        for file in (MODEL_FILE, TOKENIZER_FILE):
            require_path(spark, f"{model_dir}/{file}")
        spark.sparkContext.addFile(model_dir, recursive=True)
        files = spark.read.format("binaryFile").load(model_dir)
        version = checksum(select(files, "path", "length", "modificationTime"))
        folder_name = model_dir.rpartition("/")[2]
        threads = int(spark.conf.get("spark.task.cpus", "1"))
        return cls(
            f"{folder_name}-{version}-{max_len}",
            folder_name,
            max_len,
            batch_size,
            threads,
        )

    def encode(self, essays: DataFrame, *keys: str) -> DataFrame:
        """Replace ``full_text`` with ``n_tokens`` and ``embedding`` columns.

        Inference costs far more than a shuffle, so the essays are first repartitioned into
        small, evenly sized partitions.
        """
        new_fields = StructType.fromDDL("n_tokens int, embedding array<double>")
        schema = StructType([*essays.drop("full_text").schema, *new_fields])
        n_partitions = max(
            get_target_parallelism(essays.sparkSession),
            essays.count() // _ESSAYS_PER_TASK,
        )
        texts = extend(essays, full_text=ESSAY_TEXT).repartition(n_partitions)
        return texts.mapInArrow(self._encode_partition, schema)

    def _encode_partition(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        model = tokenizer = None
        for batch in batches:
            if model is None:
                model, tokenizer = self._load()
            texts = batch["full_text"].to_pylist()
            n_tokens = [0] * len(texts)
            vectors = [None] * len(texts)
            sorted_indices = sorted(range(len(texts)), key=lambda i: len(texts[i]))
            for start in range(0, len(texts), self.batch_size):
                indices = sorted_indices[start : start + self.batch_size]
                encodings = tokenizer.encode_batch([texts[i] for i in indices])
                for i, count, vector in zip(
                    indices, *_encode_and_pool(model, encodings), strict=True
                ):
                    n_tokens[i], vectors[i] = count, vector
            yield (
                batch.drop_columns("full_text")
                .append_column("n_tokens", pa.array(n_tokens, pa.int32()))
                .append_column("embedding", pa.array(vectors, pa.list_(pa.float64())))
            )

    def _load(self):
        """Load the ONNX model and tokenizer on the executor.

        Texts are batched by length, so each batch is padded only to its longest text.
        """
        try:
            import onnxruntime
            from tokenizers import Tokenizer
        except ImportError as error:
            raise ImportError(
                "transformer encoding needs onnxruntime and tokenizers"
            ) from error
        model_dir = SparkFiles.get(self.folder_name)
        tokenizer = Tokenizer.from_file(os.path.join(model_dir, TOKENIZER_FILE))
        tokenizer.enable_truncation(self.max_len)
        tokenizer.enable_padding(**(tokenizer.padding or {}) | {"length": None})
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = self.threads
        providers = [
            name
            for name in _EXECUTION_PROVIDERS
            if name in onnxruntime.get_available_providers()
        ]
        model = onnxruntime.InferenceSession(
            os.path.join(model_dir, MODEL_FILE), options, providers
        )
        return model, tokenizer


def _encode_and_pool(model, encodings: list) -> tuple[np.ndarray, np.ndarray]:
    """Return the token counts and L2-normalised, mean-pooled embeddings of one padded batch."""
    ids = np.array([encoding.ids for encoding in encodings], dtype=np.int64)
    mask = np.array([encoding.attention_mask for encoding in encodings], dtype=np.int64)
    inputs = {
        "input_ids": ids,
        "attention_mask": mask,
        "token_type_ids": np.zeros_like(ids),
    }
    hidden_states = model.run(
        None, {arg.name: inputs[arg.name] for arg in model.get_inputs()}
    )[0]
    counts = mask.sum(axis=1)
    pooled = np.einsum(
        "btd,bt->bd", hidden_states, mask / np.maximum(counts, 1)[:, None]
    )
    return counts, pooled / np.maximum(
        np.linalg.norm(pooled, axis=1, keepdims=True), NORM_EPSILON
    )
