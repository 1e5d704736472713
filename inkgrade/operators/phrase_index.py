"""Count substring matches for any number of phrases in a single pass over each text.

Phrases are compiled into a trie with failure links (Aho and Corasick, 1975), so search time
depends on the text length and match count, not on the number or length of the phrases.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import DataFrame
from pyspark.sql.functions import Column, arrow_udf, expr
from pyspark.sql.types import StructType

from inkgrade.frames import aggregate, extend, select
from inkgrade.functions.sql import Sql, column
from inkgrade.operators.lookup import get_broadcast_limit

SHARD_BYTES = 128 * 1024 * 1024
TEXT_BLOCK_BYTES = 32 * 1024 * 1024

# Aggregate expression for the worst-case trie size, where no two phrases share a node.
_INDEX_BYTES: Sql = "coalesce(sum(64 + 48L * length(phrase)), 0)"


def _build_automaton(phrases: Iterable[str]) -> Automaton:
    automaton = Automaton()
    for phrase in phrases:
        automaton.add_word(phrase, phrase)
    automaton.make_automaton()
    return automaton


def _counts(tree: Automaton, text: str) -> Counter:
    """Count the non-overlapping occurrences of each phrase in ``text``.

    Matches are ordered by end index; any that overlaps its phrase's last counted match is skipped.
    """
    counts, next_start = Counter(), {}
    for end_idx, phrase in tree.iter(text) if len(tree) else ():
        if end_idx + 1 - len(phrase) >= next_start.get(phrase, 0):
            counts[phrase] += 1
            next_start[phrase] = end_idx + 1
    return counts


def _find_matches(
    tree: Automaton, texts: pa.RecordBatch | pa.Table
) -> pa.RecordBatch | pa.Table:
    row_indices, phrases, match_counts = [], [], []
    for row_idx, text in enumerate(texts["text"]):
        counts = _counts(tree, text.as_py())
        row_indices += [row_idx] * len(counts)
        phrases += counts.keys()
        match_counts += counts.values()
    matches = texts.select(["key"]).take(pa.array(row_indices, pa.int64()))
    matches = matches.append_column("phrase", pa.array(phrases, pa.string()))
    return matches.append_column("n", pa.array(match_counts, pa.int64()))


def match_count(phrases: Iterable[str], text: Sql) -> Column:
    """Return a column with each row's total match count, as summed from ``PhraseIndex.hits``.

    The phrase list must be small enough to serialise with the query plan.
    """
    automaton = _build_automaton(phrases)

    def count(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_counts(automaton, text.as_py()).total() for text in texts), pa.int64()
        )

    return arrow_udf(count, "bigint")(expr(text))


@dataclass(frozen=True)
class PhraseIndex:
    """A table of distinct phrases, with an upper bound on the size of their automaton."""

    phrases: DataFrame
    n_bytes: int

    @classmethod
    def of(cls, phrases: DataFrame) -> PhraseIndex:
        """Build an index from a table's ``phrase`` column, dropping null and empty phrases."""
        phrases = phrases.select("phrase").filter("phrase != ''")
        return cls(phrases, aggregate(phrases, n_bytes=_INDEX_BYTES).first().n_bytes)

    def hits(self, rows: DataFrame, text: Sql, key: str = "text_id") -> DataFrame:
        """Return ``key``, ``phrase`` and count ``n`` for each phrase found in a row's ``text``.

        Counts follow ``str.count`` semantics. An automaton within the broadcast limit is broadcast,
        so the texts are not shuffled. Otherwise the phrases are sharded, and each shard is
        cogrouped with every block of texts to keep task size bounded.
        """
        texts = select(rows, key=column(key), text=f"coalesce({text}, '')")
        schema = (
            StructType([texts.schema["key"]]).add("phrase", "string").add("n", "long")
        )
        search = (
            self._in_place
            if self.n_bytes <= get_broadcast_limit(rows)
            else self._in_tiles
        )
        return search(texts, schema).withColumnRenamed("key", key)

    def _in_place(self, texts: DataFrame, schema: StructType) -> DataFrame:
        automaton = _build_automaton(self.phrases.toArrow()["phrase"].to_pylist())
        broadcast_automaton = texts.sparkSession.sparkContext.broadcast(automaton)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                _find_matches(broadcast_automaton.value, batch) for batch in batches
            )

        return texts.mapInArrow(search, schema)

    def _in_tiles(self, texts: DataFrame, schema: StructType) -> DataFrame:
        text_bytes = (
            aggregate(texts, n_bytes="sum(64 + octet_length(text))").first().n_bytes
        )
        n_shards = math.ceil((self.n_bytes or 1) / SHARD_BYTES)
        n_blocks = math.ceil((text_bytes or 1) / TEXT_BLOCK_BYTES)
        all_shards, all_blocks = (
            f"explode(sequence(0, {n - 1}))" for n in (n_shards, n_blocks)
        )
        shards = extend(
            self.phrases, shard=f"pmod(hash(phrase), {n_shards})", block=all_blocks
        )
        blocks = extend(texts, shard=all_shards, block=f"pmod(hash(key), {n_blocks})")

        def search(shard: pa.Table, block: pa.Table) -> pa.Table:
            return _find_matches(_build_automaton(shard["phrase"].to_pylist()), block)

        cogrouped = shards.groupBy("shard", "block").cogroup(
            blocks.groupBy("shard", "block")
        )
        return cogrouped.applyInArrow(search, schema)
