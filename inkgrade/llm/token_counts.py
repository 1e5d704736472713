"""Token counting with a persistent cache keyed by content digest and tokenizer digest.

Only digests are joined to the cached counts. Texts are shuffled only on a cache miss, after
map-side deduplication, so each distinct text is encoded once over the lifetime of the cache.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from inkgrade.frames import aggregate, extend, select, create_summary_df
from inkgrade.functions.sql import Sql, literal
from inkgrade.llm import ragged
from inkgrade.llm.vocabularies import read_vocabulary
from inkgrade.llm.workers import WorkerSingleton
from inkgrade.operators.copies import anti_join
from inkgrade.operators.lookup import prefilter_by_batch_keys
from inkgrade.session import materialize, scratch_folder, write_table
from inkgrade.sources.store import IncrementalStore

_CACHE_SCHEMA = "digest binary, n_tokens bigint, tokenizer string, counted_in int"
_CACHE_KEY = ["digest", "tokenizer"]

Batches = Iterator[pa.RecordBatch]


def _count(tokenizer: WorkerSingleton, batches: Batches) -> Batches:
    for batch in ragged.split_batches(batches):
        _, offsets = tokenizer.get().encode(batch["text"])
        yield pa.record_batch({"digest": batch["digest"], "n_tokens": np.diff(offsets)})


class TokenCountCache:
    """Cached token counts for one ``.json`` or ``.model`` tokenizer file.

    Several tokenizers may share a cache directory: counts from a different file or library version
    are never reused. Appends are atomic, so an interrupted run leaves the cache unchanged.
    Concurrent writers to one directory are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, tokenizer_path: str):
        self._spark, self._path = spark, path
        self._vocabulary = read_vocabulary(tokenizer_path)
        self._version = literal(self._vocabulary.version)

    def entries(self) -> DataFrame:
        """Return this tokenizer's cached counts, each with the number of the append that added it."""
        return self._entries(IncrementalStore(self._spark, self._path))

    def count(self, docs: DataFrame, content: Sql = "text") -> DataFrame:
        """Return each row's ``doc_id``, ``n_bytes``, ``n_tokens`` and ``cached`` (cache hit) flag.

        ``content`` is the expression to hash and count, and may normalize the text, e.g. its line
        endings. By default the only normalization is treating null as an empty string, since any
        other would change a byte-level count. BOS and EOS tokens are not counted, and special token
        strings get the tokenizer library's default handling.

        Each input row produces one output row, including duplicates and null ids. Texts are never
        truncated, empty input gives empty output, and other columns are ignored.
        """
        texts = select(docs, doc_id="bigint(doc_id)", text=f"coalesce({content}, '')")
        texts = extend(texts, digest="unhex(sha2(text, 256))", tokenizer=self._version)
        doc_keys = select(
            texts, "doc_id", *_CACHE_KEY, n_bytes="bigint(octet_length(text))"
        )
        doc_keys = materialize(doc_keys, "content-digests")

        store = IncrementalStore(self._spark, self._path)
        last_increment = store.increments
        with scratch_folder(self._spark, "cache-misses") as scratch_dir:
            misses = anti_join(
                doc_keys.select(*_CACHE_KEY).distinct(),
                self._entries(store),
                _CACHE_KEY,
            )
            misses = write_table(misses.select("digest"), f"{scratch_dir}/digests")
            if not misses.isEmpty():
                metadata_cols = {
                    "tokenizer": self._version,
                    "counted_in": literal(last_increment + 1),
                }
                store.append(
                    counts=extend(self._encoded(texts, misses), **metadata_cols)
                )

        doc_counts = doc_keys.join(self._entries(store), _CACHE_KEY)
        return select(
            doc_counts,
            "doc_id",
            "n_bytes",
            "n_tokens",
            cached=f"counted_in <= {last_increment}",
        )

    def _entries(self, store: IncrementalStore) -> DataFrame:
        cached_counts = store.read("counts")
        if cached_counts is None:
            return create_summary_df(self._spark, [], _CACHE_SCHEMA)
        return cached_counts.filter(f"tokenizer = {self._version}")

    def _encoded(self, texts: DataFrame, misses: DataFrame) -> DataFrame:
        """Count tokens for each cache miss, matching texts by union and aggregation, not a join."""
        candidates = prefilter_by_batch_keys(
            texts.select("digest", "text"), misses, "digest"
        )
        combined = candidates.unionByName(
            extend(misses, missed="true"), allowMissingColumns=True
        )
        deduplicated = aggregate(
            combined, "digest", text="first(text, true)", missed="any(missed)"
        )
        tokenizer = WorkerSingleton(
            self._spark, type(self._vocabulary).tokenizer, self._vocabulary
        )
        uncached_texts = deduplicated.filter("missed").drop("missed")
        return uncached_texts.mapInArrow(
            partial(_count, tokenizer), "digest binary, n_tokens bigint"
        )
