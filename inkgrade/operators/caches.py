"""Incremental feature and embedding caches that avoid recomputation across runs."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from inkgrade.frames import aggregate, extend, select, create_summary_df
from inkgrade.functions.sql import literal, struct
from inkgrade.functions.text import ESSAY_TEXT, text_hash
from inkgrade.operators.copies import (
    SUBMISSION_ORDER,
    deduplicate,
    keep_latest,
    anti_join,
)
from inkgrade.operators.embeddings import Encoder
from inkgrade.operators.features import FeatureExtractor
from inkgrade.session import persisted, scratch_folder
from inkgrade.sources import store

log = logging.getLogger(__name__)

_TEXT_KEY = ["text_id", "text_hash"]
_FEATURE_METADATA_COLUMNS = ["text_id", *SUBMISSION_ORDER, "text_hash", "lists_version"]
_CACHE_ENTRY_SCHEMA = """text_id string, text_hash string, n_tokens int, embedding array<double>,
    encoder string, encoded_in int"""


def _hashed(essays: DataFrame) -> DataFrame:
    return extend(essays, text_hash=text_hash(ESSAY_TEXT))


class EmbeddingCache:
    """Append-only embedding cache keyed by essay ID, text hash and encoder name.

    Texts are encoded and written one shard at a time, so an interrupted run loses at most one
    shard and the next run resumes with the remaining texts.
    """

    def __init__(
        self, spark: SparkSession, path: str, encoder: Encoder, n_shards: int = 1
    ):
        self._spark = spark
        self._journal = store.IncrementalStore(spark, path)
        self._encoder = encoder
        self._n_shards = n_shards

    def entries(self) -> DataFrame:
        """Return this encoder's cache entries; ``encoded_in`` is the run that added each one."""
        stored = self._journal.read("vectors")
        if stored is None:
            return create_summary_df(self._spark, [], _CACHE_ENTRY_SCHEMA)
        return stored.filter(f"encoder = {literal(self._encoder.name)}")

    def steps(self, essays: DataFrame) -> Iterator[int]:
        """Encode uncached texts, yielding each shard number once the shard is committed.

        The uncached texts are first staged, partitioned by shard, so the input is scanned once.
        """
        uncached = deduplicate(
            _hashed(select(essays, "text_id", "full_text")), *_TEXT_KEY
        )
        run_id = 1
        if self._journal.increments:
            cached = self.entries()
            uncached = anti_join(uncached, cached, _TEXT_KEY)
            run_id += (
                aggregate(cached, last="coalesce(max(encoded_in), 0)").first().last
            )
        metadata = {
            "encoder": literal(self._encoder.name),
            "encoded_in": literal(run_id),
        }
        sharded = extend(
            uncached, shard=f"pmod(xxhash64(text_id, text_hash), {self._n_shards})"
        )

        with scratch_folder(self._spark, "texts-to-encode") as staging_dir:
            sharded.write.partitionBy("shard").parquet(f"{staging_dir}/texts")
            for shard in range(self._n_shards):
                shard_path = f"{staging_dir}/texts/shard={shard}"
                if store.exists(self._spark, shard_path):
                    texts = self._spark.read.schema(uncached.schema).parquet(shard_path)
                    vectors = self._encoder.encode(texts, *_TEXT_KEY)
                    self._journal.append(vectors=extend(vectors, **metadata))
                    log.info(
                        "stored embedding shard %d of %d", shard + 1, self._n_shards
                    )
                    yield shard

    def update(self, essays: DataFrame) -> int:
        """Encode all uncached texts and return the number of shards written."""
        return sum(1 for _ in self.steps(essays))

    def encode(self, essays: DataFrame) -> DataFrame:
        """Encode essays like ``Encoder.encode``, reusing cached embeddings for unchanged texts."""
        self.update(essays)
        vectors = select(self.entries(), *_TEXT_KEY, "n_tokens", "embedding")
        return (
            _hashed(essays).drop("full_text").join(vectors, _TEXT_KEY).drop("text_hash")
        )


def upsert_features(
    submissions: DataFrame, extractor: FeatureExtractor, path: str
) -> DataFrame:
    """Upsert submissions into the feature table at ``path``, which has one row per essay.

    Features are computed only for new essays, changed texts, and rows built with different word
    lists, and only changed rows are written. ``outcome`` reports whether this run inserted,
    updated or kept each row. Submissions older than the stored one are ignored, and no changes
    are visible until the upsert completes.
    """
    merge_fns = {"features": partial(keep_latest, order=["merged_in"])}
    feature_store = store.IncrementalStore(submissions.sparkSession, path, merge_fns)
    run_id = feature_store.increments + 1
    columns = [*_FEATURE_METADATA_COLUMNS, "outcome", *extractor.names]

    def to_records(df: DataFrame) -> DataFrame:
        return select(df, *columns, merged_in=literal(run_id))

    incoming = keep_latest(
        select(submissions, "text_id", *SUBMISSION_ORDER, "full_text")
    )
    incoming = extend(_hashed(incoming), lists_version=literal(extractor.version))
    if (stored := feature_store.read("features")) is None:
        feature_store.append(
            features=to_records(
                extractor.extract(extend(incoming, outcome="'inserted'"))
            )
        )
    elif set(stored.columns) != {*columns, "merged_in"}:
        raise ValueError(f"{path} holds other feature columns; merge into a new path")
    else:
        with persisted(_find_changed_submissions(incoming, stored)) as changes:
            recomputed = extractor.extract(changes.filter("outcome != 'kept'"))
            resubmitted = changes.filter("outcome = 'kept'").join(
                select(stored, "text_id", *extractor.names), "text_id"
            )
            feature_store.append(
                features=to_records(recomputed).union(to_records(resubmitted))
            )
    merged = extend(
        feature_store.read("features"),
        outcome=f"if(merged_in = {run_id}, outcome, 'kept')",
    )
    return select(merged, *columns)


def _find_changed_submissions(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return new or changed submissions, with ``full_text`` only where features must be computed."""
    new_order = struct(SUBMISSION_ORDER)
    old_order = "(old.submitted_at, old.submission_id)"
    changes = extend(
        incoming.join(
            select(stored, "text_id", old=struct(_FEATURE_METADATA_COLUMNS[1:])),
            "text_id",
            "left",
        ),
        outcome="""CASE
            WHEN old IS NULL THEN 'inserted'
            WHEN old.text_hash = text_hash AND old.lists_version = lists_version THEN 'kept'
            ELSE 'updated'
        END""",
    ).filter(
        f"old IS NULL OR if(outcome = 'kept', {new_order} > {old_order}, {new_order} >= {old_order})"
    )
    text_expr = "if(outcome = 'kept', NULL, full_text)"
    return select(changes, *_FEATURE_METADATA_COLUMNS, "outcome", full_text=text_expr)
