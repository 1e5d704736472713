"""Link, order and validate the tool calls in chats, and format them as canonical JSON lines.

A call may depend on calls in the same or an earlier message. Turn order already satisfies the
latter, so a topological sort is only needed within each message. No step collects a whole
conversation, and calls and results are aggregated per call id before they are joined, so very long
conversations and heavily reused ids do not cause skew.

That aggregation and all link validation use only ids and digests. Contents and arguments are then
shuffled once, which both deduplicates rows and co-locates each call with its result.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from inkgrade.frames import aggregate, extend, select
from inkgrade.functions.sql import Sql
from inkgrade.llm import json_values
from inkgrade.llm.staging import staging
from inkgrade.operators.lookup import LookupTable
from inkgrade.session import materialize

_TOOL_CALL_TYPE = (
    "struct<id string, name string, arguments string, depends_on array<string>>"
)
MESSAGE_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "content": "string",
    "tool_calls": f"array<{_TOOL_CALL_TYPE}>",
    "tool_call_id": "string",
}

_LINE_SCHEMA = "conv_id bigint, turn bigint, step int, kind string, call_id string"
_CALL_KEY = ["conv_id", "call_id"]
_EMPTY_ERRORS: Sql = "CAST(array() AS array<string>)"


def call_order(ids: list[str | None], depends_on: list[list[str] | None]) -> list[int]:
    """Return each call's 1-based step in topological order, ties in input order (Kahn, 1962).

    Calls in or downstream of a cycle come last, and their steps are negated.
    """
    index_by_id = {
        call_id: idx
        for idx, call_id in reversed(list(enumerate(ids)))
        if call_id is not None
    }
    pending_deps = [
        {index_by_id[dep_id] for dep_id in dep_ids or [] if dep_id in index_by_id}
        for dep_ids in depends_on
    ]
    dependents = defaultdict(list)
    for idx, deps in enumerate(pending_deps):
        for dep in deps:
            dependents[dep].append(idx)
    ready = [idx for idx, deps in enumerate(pending_deps) if not deps]
    steps = {}
    while ready:
        current = heapq.heappop(ready)
        steps[current] = len(steps) + 1
        for idx in dependents[current]:
            pending_deps[idx].remove(current)
            if not pending_deps[idx]:
                heapq.heappush(ready, idx)
    return [steps.setdefault(idx, -len(steps) - 1) for idx in range(len(ids))]


def _order_calls(messages: DataFrame) -> DataFrame:
    @arrow_udf("array<int>")
    def topological_steps(ids: pa.Array, depends_on: pa.Array) -> pa.Array:
        steps = map(call_order, ids.to_pylist(), depends_on.to_pylist())
        return pa.array(steps, pa.list_(pa.int32()))

    call_messages = messages.filter("size(tool_calls) > 0")
    call_messages = call_messages.withColumn(
        "steps", topological_steps("tool_calls.id", "tool_calls.depends_on")
    )
    calls = call_messages.selectExpr(
        "conv_id",
        "turn",
        "part",
        "inline(arrays_zip(tool_calls, steps)) AS (call, step)",
    )
    return select(
        calls,
        "conv_id",
        "turn",
        part="concat(part, ':', step)",
        step="abs(step)",
        in_cycle="step < 0",
        call_id="call.id",
        name="call.name",
        arguments="call.arguments",
        depends_on="sort_array(array_distinct(array_compact(coalesce(call.depends_on, array()))))",
    )


def _summarise_call_ids(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return the call count, first call turn and earliest result for each call id."""
    call_stats = aggregate(
        calls.dropna(subset=_CALL_KEY),
        *_CALL_KEY,
        n_calls="count(*)",
        called_at="min(turn)",
    )
    earliest_results = aggregate(results, *_CALL_KEY, result="min(struct(turn, part))")
    return call_stats.join(earliest_results.hint("shuffle_hash"), _CALL_KEY, "left")


def _error_flags(**conditions: Sql) -> Sql:
    flag_exprs = (
        f"if({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return f"array_compact(array({', '.join(flag_exprs)}))"


def _find_call_errors(calls: DataFrame, call_summary: DataFrame) -> DataFrame:
    dependencies = select(
        calls, "conv_id", "turn", "part", call_id="explode(depends_on)"
    )
    unmet_dependencies = aggregate(
        dependencies.join(call_summary, _CALL_KEY, "left").filter(
            "n_calls IS NULL OR called_at > turn"
        ),
        "part",
        needs_unknown="bool_or(n_calls IS NULL)",
        needs_later="bool_or(called_at > turn)",
    )
    return select(
        calls.join(unmet_dependencies, "part", "left").join(
            call_summary, _CALL_KEY, "left"
        ),
        "part",
        alone="n_calls IS DISTINCT FROM 1",
        problems=_error_flags(
            repeated_id="n_calls > 1",
            no_result="result IS NULL",
            result_before_call="n_calls = 1 AND result.turn < turn",
            dependency_cycle="in_cycle",
            unknown_dependency="needs_unknown",
            later_dependency="needs_later",
        ),
    )


def _find_result_errors(results: DataFrame, call_summary: DataFrame) -> DataFrame:
    errors = _error_flags(
        no_call="n_calls IS NULL",
        extra_result="n_calls = 1 AND result.part != part",
        repeated_id="n_calls > 1",
    )
    return select(
        results.join(call_summary, _CALL_KEY, "left"),
        "part",
        alone="true",
        problems=errors,
    )


def _find_link_errors(calls: DataFrame, results: DataFrame) -> LookupTable:
    """Return the calls and results with ``problems``; ``alone`` marks those left unlinked."""
    with staging(calls.sparkSession, "call-ledger") as stage:
        calls = stage(
            calls.select(
                *_CALL_KEY, "turn", "part", "in_cycle", "depends_on"
            ).distinct()
        )
        results = stage(results.select(*_CALL_KEY, "turn", "part").distinct())
        call_summary = stage(_summarise_call_ids(calls, results)).hint("shuffle_hash")
        errors = _find_call_errors(calls, call_summary).union(
            _find_result_errors(results, call_summary)
        )
        return LookupTable.measured(
            materialize(errors.filter("size(problems) > 0"), "link-faults"), "part"
        )


def _assign_line_keys(df: DataFrame, link_errors: LookupTable) -> DataFrame:
    """Add ``problems`` and the ``line`` join key to calls or results, and deduplicate on that key."""
    df = link_errors.attach(
        df, "part", "spark_partition_id()", alone="alone", problems="problems"
    )
    line_key = "if(alone, part, concat(conv_id, '/', call_id))"
    df = extend(df, line=line_key, problems=f"coalesce(problems, {_EMPTY_ERRORS})")
    return df.drop("part", "alone").dropDuplicates(["line"])


def _join_calls_and_results(
    calls: DataFrame, results: DataFrame, tools: DataFrame
) -> DataFrame:
    """Return one row per call, with its result and tool schema, and one per unmatched result."""
    link_errors = _find_link_errors(calls, results)
    results = select(
        _assign_line_keys(results, link_errors), "line", result="struct(*)"
    )
    lines = _assign_line_keys(calls, link_errors).join(
        results.hint("shuffle_hash"), "line", "full"
    )
    tool_schemas = LookupTable.measured(
        aggregate(tools, "name", schema="min(schema)"), "name"
    )
    is_call = "step IS NOT NULL"
    tool_errors = _error_flags(unknown_tool="is_known IS NULL")
    return select(
        tool_schemas.attach(lines, "name", "line", schema="schema", is_known="true"),
        *("name", "arguments", "depends_on", "schema"),
        **{
            name: f"if({is_call}, {name}, result.{name})"
            for name in (*_CALL_KEY, "turn")
        },
        kind=f"if({is_call}, 'call', 'result')",
        role="result.role",
        content="result.content",
        problems=f"if({is_call}, concat(problems, {tool_errors}), result.problems)",
        step="coalesce(step, 0)",
    )


@lru_cache(maxsize=256)
def _parse_schema(schema: str | None) -> json_values.Schema:
    return json_values.parse(schema or "{}")


def _validate_arguments(
    raw_arguments: str | None, schema: str | None
) -> tuple[object, list[str]]:
    try:
        arguments = json_values.parse(raw_arguments)
    except ValueError:
        return raw_arguments, ["malformed_arguments"]
    try:
        return arguments, list(
            json_values.iter_violations(arguments, _parse_schema(schema))
        )
    except (
        ValueError,
        TypeError,
        LookupError,
        AttributeError,
        RecursionError,
        ArithmeticError,
    ):
        return arguments, ["unusable_schema"]


def _serialise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines, errors = [], []
        for row in batch.to_pylist():
            record = {"role": row["role"], "content": row["content"]}
            argument_errors = []
            if row["kind"] == "call":
                arguments, argument_errors = _validate_arguments(
                    row["arguments"], row["schema"]
                )
                record = {name: row[name] for name in ("name", "depends_on")}
                record |= {"arguments": arguments, "result": row["content"]}
            if row["kind"] != "message":
                record["id"] = row["call_id"]
            lines.append(json_values.canonical(record | {"type": row["kind"]}))
            errors.append(row["problems"] + argument_errors)
        yield (
            batch.select(["conv_id", "turn", "step", "kind", "call_id"])
            .append_column("problems", pa.array(errors, pa.list_(pa.string())))
            .append_column("json", pa.array(lines, pa.string()))
        )


def format_chats(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Return one ``json`` line per message, per call with its result, and per unlinked result.

    ``messages`` follows ``MESSAGE_SCHEMA``; rows with role ``tool`` are results. ``tools`` has a
    ``name`` and the JSON ``schema`` of its arguments. A null schema accepts anything, and if a tool
    has several, the lexicographically smallest is used. Within a ``conv_id``, sorting by ``turn``
    and ``step`` gives a topological order. Invalid rows are kept: each line lists its ``problems``
    and is ``valid`` if there are none.

    Exact duplicates are removed, but distinct messages in the same turn are all kept. A call with
    several results is linked to the earliest, with ties broken by the smallest digest. Call ids
    that are null, shared by several calls, or have a null ``conv_id`` are never linked. Null roles
    and contents become JSON nulls, and malformed arguments are kept as a string. Empty input gives
    empty output, and other columns are ignored.
    """
    messages = extend(select(messages, *MESSAGE_SCHEMA), part="md5(to_json(struct(*)))")
    results = messages.filter("role = 'tool'")
    results = select(
        results, "conv_id", "turn", "part", "role", "content", call_id="tool_call_id"
    )
    chat_messages = messages.filter("role IS DISTINCT FROM 'tool'").drop(
        "tool_calls", "tool_call_id"
    )
    chat_messages = extend(
        chat_messages.distinct().drop("part"),
        step="0",
        kind="'message'",
        problems=_EMPTY_ERRORS,
    )
    lines = _join_calls_and_results(_order_calls(messages), results, tools)
    lines = lines.unionByName(chat_messages, allowMissingColumns=True)
    lines = lines.mapInArrow(
        _serialise, f"{_LINE_SCHEMA}, problems array<string>, json string"
    )
    return extend(lines, valid="size(problems) = 0")
