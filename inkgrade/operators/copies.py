"""Deduplication and latest-record selection.

Both are aggregations, so they benefit from map-side partial aggregation: a hot key is shuffled
only once per task. Non-key columns are packed into one struct, which lets all consumers of the
result reuse a single shuffle; select the columns you need beforehand.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from inkgrade.frames import aggregate, select
from inkgrade.functions.sql import column, struct

SUBMISSION_ORDER = ("submitted_at", "submission_id")
TASK_TEXT_BYTES = 4 << 20


def deduplicate(rows: DataFrame, *keys: str) -> DataFrame:
    """Keep one row per key (default ``text_id``), assuming rows with equal keys are duplicates."""
    keys = keys or ("text_id",)
    value_cols = [name for name in rows.columns if name not in keys]
    if not value_cols:
        return rows.distinct()
    deduplicated = aggregate(rows, *keys, _row=f"first({struct(value_cols)})")
    return deduplicated.selectExpr(*map(column, keys), "_row.*")


def keep_latest(
    rows: DataFrame, order: Sequence[str] = SUBMISSION_ORDER, summed: Sequence[str] = ()
) -> DataFrame:
    """Return each essay's latest row by ``order``, totalling ``summed`` columns over all its rows."""
    value_cols = [name for name in rows.columns if name not in ("text_id", *summed)]
    sums = {name: f"sum({column(name)})" for name in summed}
    latest = aggregate(
        rows, "text_id", _row=f"max_by({struct(value_cols)}, {struct(order)})", **sums
    )
    return latest.selectExpr("text_id", "_row.*", *map(column, summed))


def anti_join(rows: DataFrame, known: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys are not in ``known``. Both sides must be unique by ``keys``.

    Uses a left outer join because Spark may push an anti join below the deduplicating
    aggregation, where the keys are still skewed. An outer join is not pushed down.
    """
    known_keys = select(known, *keys, _known="true")
    return (
        rows.join(known_keys, list(keys), "left")
        .filter("_known IS NULL")
        .drop("_known")
    )


def map_distinct_essays(
    source_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a row-wise ``transform`` to a table scan and keep one result per ``text_id``.

    If the scan has enough partitions to use every core, it is transformed first so that only the
    narrow results are shuffled. Otherwise it is deduplicated first, and that shuffle distributes
    the texts across idle cores.
    """
    if (
        source_df.rdd.getNumPartitions()
        >= source_df.sparkSession.sparkContext.defaultParallelism
    ):
        return deduplicate(transform(source_df))
    return transform(deduplicate(source_df))


def text_bytes(essays: DataFrame) -> int:
    """Return the total size of ``full_text`` in bytes. Triggers a scan."""
    return aggregate(essays, n="coalesce(sum(octet_length(full_text)), 0)").first().n


def repartition_by_text_size(essays: DataFrame, key: str = "text_id") -> DataFrame:
    """Repartition deduplicated essays by ``key``, targeting ``TASK_TEXT_BYTES`` per partition.

    Smaller inputs are returned unchanged. Spark sizes partitions by input bytes, which makes them
    far too large when texts are exploded to one row per word and then grouped or sorted by essay.
    """
    n_partitions = 1 + text_bytes(essays) // TASK_TEXT_BYTES
    parallelism = essays.sparkSession.sparkContext.defaultParallelism
    return (
        essays.repartition(max(n_partitions, parallelism), key)
        if n_partitions > 1
        else essays
    )
