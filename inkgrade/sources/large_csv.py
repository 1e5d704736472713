"""Parallel reader for large CSV files with multiline fields.

Spark reads such a file in a single task, because a split cannot tell whether it starts inside a
quoted field. This module reads the file as plain text, which is splittable, in two passes:

1. For both possible start states (inside or outside quotes), each split computes how many records
   end in it and whether it ends inside quotes. A prefix scan over these small summaries gives each
   split its actual start state and first record number.
2. Each split joins its lines into records and parses them. Only fragments of records that cross a
   boundary are shuffled for reassembly.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from inkgrade.frames import aggregate, extend, select, create_summary_df
from inkgrade.functions import csv_fields
from inkgrade.functions.sql import Sql, column, literal
from inkgrade.session import make_temp_path
from inkgrade.sources.schemas import Schema

_QUOTED_CONTENT = '(?:[^"]|"")*'
_UNQUOTED_FIELD = '(?:[^",][^,]*)?'
_LAST_FIELD_OPEN = f'(?:(?:"{_QUOTED_CONTENT}")?{_UNQUOTED_FIELD},)*"{_QUOTED_CONTENT}'
# Match lines that end inside quotes, given a start outside or inside quotes respectively.
_OPENS_QUOTE_PATTERN = rf"\A{_LAST_FIELD_OPEN}\z"
_STAYS_QUOTED_PATTERN = (
    rf'\A{_QUOTED_CONTENT}(?:"{_UNQUOTED_FIELD},{_LAST_FIELD_OPEN})?\z'
)

_FILE_NAME: Sql = "url_decode(replace(substring_index(file, '/', -1), '+', '%2B'))"
_RAW_RECORD_TEXT: Sql = (
    "string(substr(text, 1, octet_length(text) - int(endswith(text, X'0D'))))"
)
_UNCLOSED_QUOTE_MESSAGE = "has a quote that never closes"
_SPLIT_SUMMARY_SCHEMA = (
    "file string, split bigint, ends_quoted array<boolean>, n_records array<bigint>"
)
_FRAGMENT_SCHEMA = "file string, split bigint, stretch bigint, record_no bigint, whole boolean, text binary"

Batches = Iterator[pa.RecordBatch]
SplitKey = tuple[str, int]
# Whether the next line starts inside quotes, and the number of records completed before it.
ParserState = tuple[bool, int]


class UnclosedQuoteError(ValueError):
    """Raised when a CSV file ends inside a quoted field."""


class ParsedRecords(NamedTuple):
    """Parse results, with each record appearing once, keyed by ``file_name`` and ``record_no``.

    ``accepted`` holds the typed columns. ``rejected`` holds the ``problem`` and the original
    ``raw_record`` without its line terminator.
    """

    accepted: DataFrame
    rejected: DataFrame


@dataclass(frozen=True)
class _LineChunk:
    """Consecutive lines of one split, and whether each ends inside quotes for both start states."""

    split: SplitKey
    lines: pa.Array
    opens: np.ndarray
    stays_open: np.ndarray
    is_blank: np.ndarray

    @classmethod
    def all_in(cls, batches: Batches) -> Iterator[_LineChunk]:
        for batch in filter(len, batches):
            files, splits, lines = (
                batch["file"],
                batch["split"],
                batch["line"].cast(pa.binary()),
            )
            split_changed = pc.or_(
                *(pc.not_equal(key[1:], key[:-1]) for key in (files, splits))
            )
            patterns = _OPENS_QUOTE_PATTERN, _STAYS_QUOTED_PATTERN, r"\A\r?\z"
            masks = [
                np.asarray(pc.match_substring_regex(lines, pattern))
                for pattern in patterns
            ]
            for start, end in pairwise(
                [0, *np.flatnonzero(split_changed) + 1, len(batch)]
            ):
                split = files[start].as_py(), splits[start].as_py()
                yield cls(split, lines[start:end], *(mask[start:end] for mask in masks))

    def quoted(self, starts_quoted: bool) -> np.ndarray:
        """Return whether each line starts inside quotes, followed by the state after the last line.

        Each line either preserves the quote state, toggles it, or resets it to a fixed value.
        """
        toggle_parity = np.logical_xor.accumulate(
            np.append(False, self.opens & ~self.stays_open)
        )
        is_reset = np.append(True, self.opens == self.stays_open)
        last_reset = np.maximum.accumulate(np.arange(len(is_reset)) * is_reset)
        return (np.append(starts_quoted, self.opens) ^ toggle_parity)[
            last_reset
        ] ^ toggle_parity

    def after(self, state: ParserState) -> ParserState:
        quoted = self.quoted(state[0])
        ends_record = ~quoted[1:] & (quoted[:-1] | ~self.is_blank)
        return bool(quoted[-1]), state[1] + int(ends_record.sum())

    def pieces(self, state: ParserState) -> dict[str, pa.Array | np.ndarray]:
        """Return this chunk's complete and partial records, dropping blank lines between them."""
        quoted = self.quoted(state[0])
        offsets = np.concatenate(
            [[0], np.flatnonzero(~quoted[1:-1]) + 1, [len(self.lines)]]
        )
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self.lines), pa.scalar(b"\n")
        )
        is_record = quoted[offsets[:-1]] | ~self.is_blank[offsets[:-1]]
        return {
            "record_no": state[1] + np.arange(is_record.sum()),
            "whole": (~quoted[offsets[:-1]] & ~quoted[offsets[1:]])[is_record],
            "text": texts.filter(is_record),
        }


def _summarise_splits(batches: Batches) -> Batches:
    for (file, split), chunks in groupby(
        _LineChunk.all_in(batches), lambda chunk: chunk.split
    ):
        states = (False, 0), (True, 0)
        for chunk in chunks:
            states = tuple(map(chunk.after, states))
        ends_quoted, n_records = zip(*states, strict=True)
        summary = {
            "file": file,
            "split": split,
            "ends_quoted": ends_quoted,
            "n_records": n_records,
        }
        yield pa.RecordBatch.from_pylist([summary])


def _compute_start_states(
    lines: DataFrame,
) -> tuple[dict[SplitKey, ParserState], list[tuple[str, int]]]:
    """Return each split's start state, and the file and number of each unterminated record.

    The prefix scan collects only one row per split, and the driver already lists all splits.
    """
    summaries = sorted(
        lines.mapInArrow(_summarise_splits, _SPLIT_SUMMARY_SCHEMA).collect()
    )
    start_states = {}
    unclosed = []
    for file, splits in groupby(summaries, lambda summary: summary.file):
        quoted, record_offset = False, 0
        for summary in splits:
            start_states[file, summary.split] = quoted, record_offset
            quoted, record_offset = (
                summary.ends_quoted[quoted],
                record_offset + summary.n_records[quoted],
            )
        if quoted:
            unclosed.append((file, record_offset))
    return start_states, unclosed


def _split_into_fragments(positions: Broadcast, batches: Batches) -> Batches:
    for split, chunks in groupby(_LineChunk.all_in(batches), lambda chunk: chunk.split):
        state = positions.value[split]
        for chunk_index, chunk in enumerate(chunks):
            fragments, state = chunk.pieces(state), chunk.after(state)
            chunk_key = {"file": split[0], "split": split[1], "stretch": chunk_index}
            key_arrays = {
                name: pa.repeat(value, len(fragments["text"]))
                for name, value in chunk_key.items()
            }
            yield pa.record_batch(key_arrays | fragments)


def read_lines_by_split(
    spark: SparkSession, path: str, split_bytes: int | None = None
) -> DataFrame:
    """Read each LF-delimited ``line`` with its ``file`` and the byte offset of its ``split``.

    Spark sizes splits by the number of cores currently available. The lines are read in a separate
    session with that number pinned, so both passes see the same splits even if executors are lost
    between them.
    """
    session = spark.newSession()
    conf = {"spark.sql.files.minPartitionNum": spark.sparkContext.defaultParallelism}
    conf |= spark.conf.getAll
    if split_bytes:
        conf["spark.sql.files.maxPartitionBytes"] = split_bytes
    for name in filter(session.conf.isModifiable, conf):
        session.conf.set(name, conf[name])
    return select(
        session.read.text(path, lineSep="\n"),
        file="_metadata.file_path",
        split="_metadata.file_block_start",
        line="binary(value)",
    )


def _problem(header: Sequence[str], columns: Schema) -> Sql:
    """Build SQL for the first validation error in the ``fields`` array, or null if it is valid."""
    field_exprs = {name: f"fields[{header.index(name)}]" for name in columns}
    type_checks = (
        f"WHEN {field_exprs[name]} != '' AND try_cast({field_exprs[name]} AS {dtype}) IS NULL "
        f"THEN {literal(f'has no {dtype} as {name}')}"
        for name, dtype in columns.items()
    )
    return f"""CASE
        WHEN fields IS NULL OR record_no = 0 THEN NULL
        WHEN size(fields) != {len(header)} THEN 'does not have {len(header)} fields'
        {" ".join(type_checks)}
    END"""


def _cast_record(header: Sequence[str], columns: Schema, strict: bool) -> Sql:
    """Build SQL that casts ``fields`` to a struct of ``columns``, or null for a matching header."""

    def raise_error(message: Sql) -> Sql:
        return (
            f"raise_error(concat('record ', record_no, ' of ', file, ' ', {message}))"
        )

    def cast_field(name: str, dtype: str) -> Sql:
        return f"{literal(name)}, try_cast(nullif(get(fields, {header.index(name)}), '') AS {dtype})"

    name_checks = (
        f"get(fields, {header.index(name)}) <=> {literal(name)}" for name in columns
    )
    header_matches = " AND ".join([f"size(fields) = {len(header)}", *name_checks])
    return f"""CASE
        WHEN fields IS NULL THEN NULL
        WHEN problem IS NOT NULL THEN {raise_error("problem") if strict else "NULL"}
        WHEN record_no > 0 THEN named_struct({", ".join(cast_field(*item) for item in columns.items())})
        WHEN NOT ({header_matches}) THEN {raise_error(literal("is not the header of the other files"))}
    END"""


def read_records(
    spark: SparkSession,
    path: str,
    header: Sequence[str],
    columns: Schema,
    split_bytes: int | None = None,
    strict: bool = True,
) -> ParsedRecords:
    """Read and cast the given ``columns`` from CSV files that start with ``header``.

    Records end in LF or CRLF and are numbered from 1 within their file. Blank lines between them
    and a byte order mark are skipped. Empty fields become null; all other text is preserved
    exactly. ``split_bytes`` does not affect the result.

    In ``strict`` mode, a malformed record fails the job with its record number; otherwise it is
    rejected. An unclosed quote consumes the rest of its file, however large, so that record is
    rejected with only its first line. A header mismatch always fails the job.

    Records are materialised in the shared temp directory, so reusing them does not parse them again.
    """
    lines = read_lines_by_split(spark, path, split_bytes)
    start_states, unclosed = _compute_start_states(lines)
    if strict and unclosed:
        file, record_no = unclosed[0]
        raise UnclosedQuoteError(
            f"record {record_no} of {file} {_UNCLOSED_QUOTE_MESSAGE}"
        )
    start_states = spark.sparkContext.broadcast(start_states)

    def parse_fragments(df: DataFrame) -> DataFrame:
        with_fields = extend(
            df, fields=f"if(whole, {csv_fields.values(_RAW_RECORD_TEXT)}, NULL)"
        )
        return extend(
            extend(with_fields, problem=_problem(header, columns)),
            record=_cast_record(header, columns, strict),
            text="if(whole AND problem IS NULL, NULL, text)",
        )

    fragments = parse_fragments(
        lines.mapInArrow(partial(_split_into_fragments, start_states), _FRAGMENT_SCHEMA)
    ).drop("fields")
    fragments.write.parquet(temp_path := make_temp_path(spark, "csv-records"))
    fragments = spark.read.schema(fragments.schema).parquet(temp_path)

    key_cols = ["file", "record_no"]
    value_cols = ("record", "problem", "text")
    records = fragments.select(*key_cols, *value_cols)
    incomplete = fragments.filter("NOT whole")
    if unclosed:
        unclosed_keys = create_summary_df(
            spark, unclosed, "file string, record_no bigint"
        ).hint("broadcast")
        records = records.unionByName(
            _get_unclosed_first_lines(
                incomplete.join(unclosed_keys, key_cols, "left_semi")
            ),
            allowMissingColumns=True,
        )
        incomplete = incomplete.join(unclosed_keys, key_cols, "left_anti")
    sorted_texts = (
        "sort_array(collect_list(struct(split, stretch, string(text) AS text))).text"
    )
    reassembly_exprs = {
        "text": f"binary(array_join({sorted_texts}, chr(10)))",
        "whole": "true",
    }
    records = records.union(
        parse_fragments(aggregate(incomplete, *key_cols, **reassembly_exprs)).select(
            *key_cols, *value_cols
        )
    )

    key_exprs = {"file_name": _FILE_NAME, "record_no": "record_no"}
    value_exprs = {name: f"record.{column(name)}" for name in columns}
    error_exprs = {"problem": "problem", "raw_record": _RAW_RECORD_TEXT}
    return ParsedRecords(
        select(records.filter("record IS NOT NULL"), **key_exprs | value_exprs),
        select(records.filter("problem IS NOT NULL"), **key_exprs | error_exprs),
    )


def _get_unclosed_first_lines(fragments: DataFrame) -> DataFrame:
    """Return the first line of each record that has an unclosed quote."""
    first_fragment = (
        "min(struct(split, stretch, substring_index(string(text), chr(10), 1) AS line))"
    )
    agg_exprs = {
        "problem": literal(_UNCLOSED_QUOTE_MESSAGE),
        "text": f"binary({first_fragment}.line)",
    }
    return aggregate(fragments, "file", "record_no", **agg_exprs)
