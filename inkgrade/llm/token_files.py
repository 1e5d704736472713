"""Write and read a corpus as bit-packed token files in ascending ``doc_id`` order.

Each task writes one file, named uniquely per attempt, and returns the index rows of its documents.
Spark commits index rows only for successful attempts, so a partial file left by a lost executor is
never read. A committed version contains:

    ids/      the token files, in ``bit_packing`` format; their names sort in corpus order
    index/    per document: ``doc_id``, ``file``, ``offset`` in that file and ``n_tokens``
    files/    per file: ``file_start``, the number of ids in all preceding files
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from inkgrade.frames import aggregate, extend, select
from inkgrade.llm import bit_packing, ragged, tables, tokenizing
from inkgrade.session import resolve_hadoop_path, write_table
from inkgrade.sources import store
from inkgrade.sources.tables import MissingInputError

_IDS_PER_READ = 1 << 20
_READS_PER_TASK = 8


def _to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a Hadoop path to an Arrow file system URI."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return re.sub(
        r"^s3[an]:",
        "s3:",
        file_system.makeQualified(hadoop_path).toUri().toASCIIString(),
    )


@dataclass(frozen=True)
class TokenFiles:
    """A committed version of a tokenized corpus."""

    spark: SparkSession
    folder: str

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> TokenFiles:
        """Open the latest committed version at ``path``."""
        version_path = store.get_latest_version_path(spark, path)
        if version_path is None:
            raise MissingInputError(f"no finished token files at {path}")
        return cls(spark, version_path)

    def index(self) -> DataFrame:
        """Return each document's location; ``start`` is its token offset in the whole corpus."""
        read_parquet = self.spark.read.parquet
        locations = read_parquet(f"{self.folder}/index").join(
            read_parquet(f"{self.folder}/files"), "file"
        )
        return select(
            locations,
            "doc_id",
            "file",
            "offset",
            "n_tokens",
            start="file_start + offset",
        )

    def read(self, index_df: DataFrame | None = None) -> DataFrame:
        """Read ``doc_id``, ``start`` and ``ids`` for all documents, or for a subset of ``index()``.

        Only blocks containing requested documents are fetched, and adjacent reads are coalesced.
        """
        index_df = self.index() if index_df is None else index_df
        uri = _to_arrow_uri(self.spark, f"{self.folder}/ids")

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            file_system, ids_dir = FileSystem.from_uri(uri)
            for batch in batches:
                file_names = batch["file"].to_numpy(zero_copy_only=False)
                for rows in ragged.runs(file_names):
                    with file_system.open_input_file(
                        f"{ids_dir}/{file_names[rows.start]}"
                    ) as file:
                        yield from _read_documents(
                            bit_packing.TokenFileReader(file), batch[rows]
                        )

        n_ids = aggregate(index_df, n="coalesce(sum(n_tokens), 0)").first().n
        n_partitions = 1 + n_ids // (_READS_PER_TASK * _IDS_PER_READ)
        return (
            extend(index_df, stretch=f"offset div {_IDS_PER_READ}")
            .repartition(n_partitions, "file", "stretch")
            .sortWithinPartitions("file", "offset")
            .mapInArrow(read_partition, "doc_id bigint, start bigint, ids binary")
        )


def _read_documents(
    reader: bit_packing.TokenFileReader, index: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    offsets = index["offset"].to_numpy()
    lengths = index["n_tokens"].to_numpy()
    n_skipped = offsets - ragged.lengths_to_offsets(lengths)[:-1]
    for rows in ragged.runs(index["stretch"].to_numpy(), n_skipped):
        start = int(offsets[rows.start])
        doc_offsets = ragged.lengths_to_offsets(lengths[rows])
        ids = ragged.to_binary_array(
            reader.read(start, start + int(doc_offsets[-1])), doc_offsets
        )
        yield index[rows].select(["doc_id", "start"]).append_column("ids", ids)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    block_ids: int = bit_packing.IDS_PER_BLOCK,
) -> TokenFiles:
    """Tokenize each text in full, append ``eos_id``, and commit a new version at ``path``.

    ``path`` must be accessible to both Spark and Arrow: a shared mount, HDFS, S3 or GCS.

    A null or empty text is stored as just ``eos_id``. Every row is stored, including duplicates.
    Null ids sort first, and rows with the same id are ordered by a hash of their text. Empty input
    gives an empty index and no files. Other columns are ignored.
    """
    spark = docs.sparkSession
    bit_width = bit_packing.bits_for(
        max(tokenizing.vocabulary_size(tokenizer_path), eos_id + 1)
    )
    tokenizer = tokenizing.create_worker_tokenizer(spark, tokenizer_path)
    sorted_docs = (
        extend(tables.texts(docs), tie="xxhash64(text)")
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
    )

    with store.new_version(spark, path) as version_path:
        uri = _to_arrow_uri(spark, f"{version_path}/ids")

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            batches = ragged.split_batches(batches)
            if (first_batch := next(batches, None)) is None:
                return
            file_name = (
                f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex[:12]}.ids"
            )
            file_system, ids_dir = FileSystem.from_uri(uri)
            file_system.create_dir(ids_dir)
            with file_system.open_output_stream(f"{ids_dir}/{file_name}") as stream:
                writer = bit_packing.TokenFileWriter(stream, bit_width, block_ids)
                for batch in chain([first_batch], batches):
                    ids, offsets = tokenizer.get().encode(batch["text"], eos_id)
                    index_entries = {
                        "doc_id": batch["doc_id"],
                        "file": pa.repeat(file_name, len(batch)),
                        "offset": writer.n_ids + offsets[:-1],
                        "n_tokens": offsets[1:] - offsets[:-1],
                    }
                    writer.append(ids)
                    yield pa.record_batch(index_entries)
                writer.finish()

        schema = "doc_id bigint, file string, offset bigint, n_tokens bigint"
        index_df = write_table(
            sorted_docs.mapInArrow(write_partition, schema), f"{version_path}/index"
        )
        file_sizes = aggregate(index_df, "file", n_ids="sum(n_tokens)")
        file_starts = extend(
            file_sizes, file_start="sum(n_ids) OVER (ORDER BY file) - n_ids"
        )
        write_table(file_starts, f"{version_path}/files")
    return TokenFiles(spark, version_path)
