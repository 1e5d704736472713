"""Lookup table joins that choose a strategy based on the table's measured size."""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from inkgrade.frames import aggregate, extend, select
from inkgrade.functions.sql import Sql, is_in, literal

BROADCAST_LIMIT_KEY = "spark.inkgrade.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 128 * 1024 * 1024

# Whole-table aggregates: an upper estimate of hash table size, and an order-independent checksum.
TABLE_BYTES_SQL: Sql = "coalesce(sum(64 + octet_length(to_json(struct(*)))), 0)"
CHECKSUM_SQL: Sql = "md5(string(coalesce(sum(CAST(xxhash64(*) AS DECIMAL(20, 0))), 0)))"

MAX_INLINE_BYTES = 8 * 1024 * 1024

_MAX_HOT_KEYS = 10_000
_BYTES_PER_INLINE_BUCKET = 512


def get_broadcast_limit(rows: DataFrame) -> int:
    """Return the session's broadcast size limit in bytes."""
    return int(
        rows.sparkSession.conf.get(BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_LIMIT))
    )


def estimate_table_bytes(table: DataFrame) -> int:
    """Return an upper estimate of the table's size as a hash table. Triggers a scan."""
    return aggregate(table, n_bytes=TABLE_BYTES_SQL).first().n_bytes


def checksum(*tables: DataFrame) -> str:
    """Return a short checksum of the contents of all the tables."""
    hashes = (
        select(table, part=str(i), row="xxhash64(*)") for i, table in enumerate(tables)
    )
    return (
        aggregate(reduce(DataFrame.union, hashes), value=CHECKSUM_SQL)
        .first()
        .value[:16]
    )


def inline_value(table: str, key: Sql) -> Sql:
    """Look up ``key`` in the ``LookupTable.inline`` bound to ``table``, giving null if absent."""
    return f"{table}[pmod(hash({key}), size({table}))][{key}]"


@dataclass(frozen=True)
class LookupTable:
    """A table with one row per ``key`` and a known upper bound on its size.

    The optional ``usage`` table has two columns: the key and its expected lookup frequency.
    """

    table: DataFrame
    key: str
    n_bytes: int
    usage: DataFrame | None = None

    @classmethod
    def measured(
        cls, table: DataFrame, key: str, source: DataFrame | None = None
    ) -> LookupTable:
        """Create a lookup sized from ``table``, or a cheaper-to-scan ``source`` at least as large."""
        return cls(
            table, key, estimate_table_bytes(table if source is None else source)
        )

    @property
    def fits_broadcast(self) -> bool:
        return self.n_bytes <= get_broadcast_limit(self.table)

    @cached_property
    def inline(self) -> Sql | None:
        """The string table as a constant SQL hash table for ``inline_value``, or None if too large.

        Each key maps to the table's non-key column, or to the empty string if there is none.
        """
        if not self.fits_broadcast or self.n_bytes > MAX_INLINE_BYTES:
            return None
        buckets = [{} for _ in range(1 + self.n_bytes // _BYTES_PER_INLINE_BUCKET)]
        value = next((name for name in self.table.columns if name != self.key), "''")
        entries = self.table.dropna(subset=self.key).selectExpr(
            f"pmod(hash({self.key}), {len(buckets)})", self.key, value
        )
        for bucket, key, value in zip(
            *(column.to_pylist() for column in entries.toArrow())
        ):
            buckets[bucket][key] = value
        buckets_json = json.dumps(buckets, ensure_ascii=False, separators=(",", ":"))
        json_options = "map('mode', 'FAILFAST')"
        return f"from_json({literal(buckets_json)}, 'array<map<string, string>>', {json_options})"

    @cached_property
    def entries(self) -> dict[str, str]:
        """The table collected to the driver as a dict. Use only if small enough to ``inline``.

        Each key maps to the table's non-key column, or to the empty string if there is none.
        """
        value_expr = next(
            (name for name in self.table.columns if name != self.key), "''"
        )
        arrow_table = (
            self.table.dropna(subset=self.key)
            .selectExpr(self.key, value_expr)
            .toArrow()
        )
        return dict(zip(*(column.to_pylist() for column in arrow_table), strict=True))

    def attach(
        self,
        rows: DataFrame,
        join_key: Sql,
        salt_by: Sql,
        how: str = "left",
        **values: Sql,
    ) -> DataFrame:
        """Join ``rows`` to this table on ``join_key`` and add the ``values`` columns.

        A table within the broadcast limit is broadcast. A larger one uses a sort-merge join, where
        frequent words would cause skew. To avoid this, rows with hot keys are salted by
        ``salt_by``, and the matching lookup entries are replicated for every salt.
        """
        rows = extend(rows, _key=join_key)
        entries = select(self.table, _key=self.key, **values)
        if self.fits_broadcast:
            return rows.join(entries.hint("broadcast"), "_key", how).drop("_key")

        n_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        is_hot = is_in(
            "xxhash64(_key)",
            self._frequent_hashes(rows, min(10 * n_salts, _MAX_HOT_KEYS)),
        )
        rows = extend(
            rows, _salt=f"if({is_hot}, int(pmod(xxhash64({salt_by}), {n_salts})), 0)"
        )
        entries = extend(
            entries, _salt=f"explode(sequence(0, if({is_hot}, {n_salts - 1}, 0)))"
        )
        return rows.join(entries.hint("merge"), ["_key", "_salt"], how).drop(
            "_key", "_salt"
        )

    def _frequent_hashes(self, rows: DataFrame, n_keys: int) -> list[int]:
        """Return hashes of the ``n_keys`` most frequent keys, from ``usage`` or else a sketch."""
        if self.usage is None:
            return (
                select(rows, hash="xxhash64(_key)")
                .freqItems(["hash"], 1 / n_keys)
                .first()[0]
            )
        keys_by_frequency = self.usage.toDF("key", "n").orderBy(desc("n"))
        return [
            row.hash
            for row in select(keys_by_frequency, hash="xxhash64(key)").take(n_keys)
        ]


def prefilter_by_batch_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter a large table to a small batch's keys with a broadcast semi join, before any shuffle.

    If the batch's keys exceed the broadcast limit, the table is returned unfiltered.
    """
    keys = select(batch, key)
    if estimate_table_bytes(keys) > get_broadcast_limit(keys):
        return table
    return table.join(keys.hint("broadcast"), key, "left_semi")
