"""Tests for tool call validation and formatting. All chat turns and tool calls are synthetic."""

import json
import random
from collections import Counter
from graphlib import CycleError, TopologicalSorter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from inkgrade.llm import json_values
from inkgrade.llm.tool_calls import MESSAGE_SCHEMA, call_order, format_chats
from inkgrade.sources.schemas import to_ddl
from tests.llm import corpus

ADD_TOOL_SCHEMA = {
    "type": "object",
    "required": ["x"],
    "properties": {"x": {"type": "integer"}},
}
TOOLS = [("add", json.dumps(ADD_TOOL_SCHEMA))] * 2 + [
    ("free", None),
    ("broken", '{"$ref": "#"}'),
    (None, "{}"),
]
TOOLS += [
    ("huge", '{"pattern": "a{99999999999}"}'),
    ("nested", '{"pattern": "^([a-z]+ ?)*$"}'),
]


def call(call_id, name="add", arguments='{"x": 1}', depends_on=None):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": depends_on,
    }


def make_tool_call_message(turn, *calls, conv_id=1):
    return conv_id, turn, "assistant", None, list(calls), None


def result(turn, call_id, content="ok", conv_id=1):
    return conv_id, turn, "tool", content, None, call_id


def format_messages(spark, messages):
    tools = corpus.with_conflicting_columns(
        corpus.table(spark, TOOLS, "name string, schema string")
    )
    return format_chats(
        corpus.with_conflicting_columns(
            corpus.table(spark, messages, to_ddl(MESSAGE_SCHEMA))
        ),
        tools,
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from("abcdefg"), max_size=2), min_size=6, max_size=6)
)
def test_calls_are_topologically_sorted(dependencies):
    steps = dict(zip("abcdef", call_order(list("abcdef"), dependencies)))
    assert sorted(map(abs, steps.values())) == [1, 2, 3, 4, 5, 6]
    for call_id, dep_ids in zip(steps, dependencies):
        assert steps[call_id] < 0 or all(
            0 < steps[dep] < steps[call_id] for dep in dep_ids if dep in steps
        )
    if min(steps.values()) < 0:
        with pytest.raises(CycleError):
            TopologicalSorter(dict(zip(steps, dependencies))).prepare()


def test_equal_json_values_share_canonical_form():
    variants = [
        '{"b": [1.0, 1e2, -0.0, 0.50], "a": "\\u00e9"}',
        '{"a":"é","b":[1,100,0,0.5]}',
    ]
    assert {json_values.canonical(json_values.parse(text)) for text in variants} == {
        variants[1]
    }
    for invalid_json in (
        None,
        "{",
        "NaN",
        "1e999",
        '{"a":1,"a":2}',
        '"\\ud800"',
        "[" * 100_000,
    ):
        with pytest.raises(ValueError):
            json_values.parse(invalid_json)


@pytest.mark.parametrize(
    "value, schema, expected",
    [
        (True, {"type": ["integer", "null"], "enum": [1]}, ["$: enum", "$: type"]),
        (
            3,
            {"minimum": 3, "exclusiveMaximum": 3, "maxLength": 0},
            ["$: exclusiveMaximum"],
        ),
        (
            ["ab", 1],
            {"items": {"pattern": "^b"}, "maxItems": 1},
            ["$: maxItems", "$[0]: pattern"],
        ),
        (
            {"y": 1},
            ADD_TOOL_SCHEMA | {"additionalProperties": False},
            ["$.x: required", "$.y: not allowed"],
        ),
        (
            1,
            {"oneOf": [{"const": 1}, True], "anyOf": [False, {"type": "number"}]},
            ["$: oneOf"],
        ),
        ([0.3, 0.35, "x"], {"items": {"multipleOf": 0.1}}, ["$[1]: multipleOf"]),
        (
            [[1, True], [{}, {}]],
            {"items": {"uniqueItems": True}},
            ["$[1]: uniqueItems"],
        ),
        (
            ["a", 1],
            {"prefixItems": [{"type": "string"}], "items": False},
            ["$[1]: not allowed"],
        ),
        (
            {},
            {"minProperties": 1, "not": {"type": "object"}},
            ["$: minProperties", "$: not"],
        ),
    ],
)
def test_reports_schema_violations(value, schema, expected):
    assert list(json_values.iter_violations(value, schema)) == expected


def test_resolves_local_refs_and_rejects_external_refs():
    optional_node = {"anyOf": [{"$ref": "#"}, {"type": "null"}]}
    node_schema = {
        "$defs": {"a/b": ADD_TOOL_SCHEMA},
        "properties": {"sum": {"$ref": "#/$defs/a~1b"}, "next": optional_node},
    }
    valid_value = {"sum": {"x": 1}, "next": {"sum": {"x": 2}, "next": None}}
    assert list(json_values.iter_violations(valid_value, node_schema)) == []
    invalid_value = {"sum": {"x": "1"}, "next": {"sum": {}}}
    assert list(json_values.iter_violations(invalid_value, node_schema)) == [
        "$.next: anyOf",
        "$.sum.x: type",
    ]
    with pytest.raises(ValueError):
        list(json_values.iter_violations(1, {"$ref": "other.json#/$defs/a"}))


def test_valid_chat_is_joined_ordered_and_canonicalized(spark):
    messages = [
        result(3, "late", "3"),
        (1, 0, "user", 'Add "é"', None, None),
        make_tool_call_message(
            1,
            call("late", depends_on=["early"] * 2),
            call("early", arguments='{"z":1, "x":2.0}'),
        ),
        result(2, "early", "2"),
    ]
    formatted_df = format_messages(spark, messages * 2).orderBy("turn", "step")
    assert "ShuffledHashJoin" in corpus.plan(formatted_df)
    actual = formatted_df.collect()
    assert all(row.valid for row in actual)
    assert [row.json for row in actual] == [
        '{"content":"Add \\"é\\"","role":"user","type":"message"}',
        '{"content":null,"role":"assistant","type":"message"}',
        '{"arguments":{"x":2,"z":1},"depends_on":[],"id":"early","name":"add","result":"2",'
        '"type":"call"}',
        '{"arguments":{"x":1},"depends_on":["early"],"id":"late","name":"add","result":"3",'
        '"type":"call"}',
    ]


def test_reports_all_validation_errors_without_dropping_rows(
    spark, nothing_fits_broadcast
):
    cases = {
        "type": (call("type", arguments='{"x": "1"}'), ["$.x: type"]),
        "cut": (call("cut", arguments='{"x'), ["malformed_arguments"]),
        "who": (call("who", name="nobody"), ["unknown_tool"]),
        "ref": (call("ref", name="broken"), ["unusable_schema"]),
        "long": (call("long", "free", json.dumps("x" * 1_000_000)), []),
        "self": (call("self", depends_on=["self"]), ["dependency_cycle"]),
        "ghost": (call("ghost", depends_on=["absent", None]), ["unknown_dependency"]),
        "ahead": (call("ahead", depends_on=["open"]), ["later_dependency"]),
    }
    messages = [
        make_tool_call_message(1, *(tool_call for tool_call, _ in cases.values())),
        *(result(2, call_id) for call_id in cases),
    ]
    messages += [
        make_tool_call_message(
            5,
            call("open", depends_on=["cut"]),
            call("twice"),
            call("twice"),
            call("soon"),
        )
    ]
    messages += [result(6, "twice"), result(4, "soon"), result(2, "type", "tie")]
    messages += [
        result(7, "open", conv_id=2),
        make_tool_call_message(None, None, conv_id=None),
        (None,) * 6,
    ]
    actual = format_messages(spark, messages).collect()

    expected = [("call", call_id, problems) for call_id, (_, problems) in cases.items()]
    expected += [
        ("call", "open", ["no_result"]),
        ("call", "soon", ["result_before_call"]),
    ]
    expected += [
        (kind, "twice", ["repeated_id"]) for kind in ("call", "call", "result")
    ]
    expected += [("result", "type", ["extra_result"]), ("result", "open", ["no_call"])]
    expected += [("call", None, ["no_result", "unknown_tool", "malformed_arguments"])]
    expected += [("message", None, [])] * 4
    actual = [(row.kind, row.call_id, row.problems) for row in actual]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_empty_input_returns_no_rows(spark):
    assert format_messages(spark, []).count() == 0


def test_canonicalization_preserves_numeric_precision():
    variants_by_canonical = {
        "1" + "0" * 23: ["1e23", "1" + "0" * 23 + ".0", "10E+22"],
        "9007199254740993": ["9007199254740993.0"],
        "1e-400": ["0.10e-399"],
        "-0.1234567890123456789012345678901234": [
            "-12345678901234567890123456789012340e-35"
        ],
    }
    for expected, variants in variants_by_canonical.items():
        assert {
            json_values.canonical(json_values.parse(x)) for x in [expected, *variants]
        } == {expected}
    for invalid_number in ("1e-999999999", "1e" + "9" * 30, "1" * 600, "-Infinity"):
        with pytest.raises(ValueError):
            json_values.parse(invalid_number)


def test_pathological_schemas_do_not_crash_or_hang_job(spark):
    text = json.dumps("a" * 5000 + "!")
    messages = [
        make_tool_call_message(1, call("a", "huge", text), call("b", "nested", text))
    ]
    calls_df = format_messages(
        spark, [*messages, result(2, "a"), result(2, "b")]
    ).filter("kind = 'call'")
    assert [len(row.problems) for row in calls_df.collect()] == [1, 1]

    exponential_defs = {
        str(n): {"allOf": [{"$ref": f"#/$defs/{n + 1}"}] * 2} for n in range(60)
    }
    for schema in (
        {"$defs": exponential_defs | {"60": {}}, "$ref": "#/$defs/0"},
        {"pattern": "(?=a)"},
    ):
        with pytest.raises(ValueError):
            list(json_values.iter_violations("a", schema))
    assert not any(
        json_values.iter_violations("é\\u0041", {"pattern": r"^\u00e9\\u0041$"})
    )


def reference_tool_call_rows(messages):
    """Yield the expected row for each call and unmatched result, using brute-force search."""
    calls = [
        (m[0], m[1], tool_call, m[4]) for m in messages for tool_call in m[4] or []
    ]
    results = [m for m in messages if m[2] == "tool"]

    def find_call_turns(conv_id, call_id):
        return [
            turn
            for conv, turn, tool_call, _ in calls
            if (conv, tool_call["id"]) == (conv_id, call_id)
        ]

    def find_results(conv_id, call_id):
        return sorted(
            (m[1], m[3]) for m in results if (m[0], m[5]) == (conv_id, call_id)
        )

    for conv_id, turn, tool_call, turn_calls in calls:
        call_ids, sorted_ids = [c["id"] for c in turn_calls], []
        for _ in turn_calls:
            pending_ids = set(call_ids) - set(sorted_ids)
            ready_ids = (
                c["id"]
                for c in turn_calls
                if pending_ids & {c["id"], *c["depends_on"]} == {c["id"]}
            )
            sorted_ids += [
                cid
                for cid in ready_ids
                if cid not in turn_calls[call_ids.index(cid)]["depends_on"]
            ][:1]
        step = [*sorted_ids, *(cid for cid in call_ids if cid not in sorted_ids)].index(
            tool_call["id"]
        ) + 1
        is_unique = len(find_call_turns(conv_id, tool_call["id"])) == 1
        matches = find_results(conv_id, tool_call["id"])
        dependency_turns = [
            find_call_turns(conv_id, dep) for dep in tool_call["depends_on"]
        ]
        problems = {
            "repeated_id": not is_unique,
            "no_result": not matches,
            "result_before_call": is_unique and matches and matches[0][0] < turn,
            "dependency_cycle": tool_call["id"] not in sorted_ids,
            "unknown_dependency": [] in dependency_turns,
            "later_dependency": any(
                turns and min(turns) > turn for turns in dependency_turns
            ),
        }
        content = matches[0][1] if is_unique and matches else None
        yield conv_id, turn, step, tool_call["id"], content, tuple(
            filter(problems.get, problems)
        )
    for conv_id, turn, _, content, _, call_id in results:
        n_calls = min(len(find_call_turns(conv_id, call_id)), 2)
        if n_calls != 1 or find_results(conv_id, call_id)[0] != (turn, content):
            problem = ("no_call", "extra_result", "repeated_id")[n_calls]
            yield conv_id, turn, 0, call_id, content, (problem,)


def test_random_chats_match_brute_force_reference(spark):
    rng = random.Random(0)
    call_ids = "abcdefgh"
    messages = []
    for conv_id, turn in (
        (conv_id, turn) for conv_id in range(80) for turn in range(9)
    ):
        calls = [
            call(cid, depends_on=rng.sample(call_ids, rng.randrange(3)))
            for cid in rng.sample(call_ids, 3)
        ]
        tool_result = result(turn, rng.choice(call_ids), f"said at {turn}", conv_id)
        messages.append(
            make_tool_call_message(turn, *calls, conv_id=conv_id)
            if rng.random() < 0.25
            else tool_result
        )
    rows = (
        format_messages(spark, messages + messages[::3])
        .filter("kind != 'message'")
        .collect()
    )
    actual = Counter(
        (
            *row[:3],
            row.call_id,
            payload.get("result", payload.get("content")),
            tuple(row.problems),
        )
        for row, payload in ((row, json.loads(row.json)) for row in rows)
    )
    assert actual == Counter(reference_tool_call_rows(messages))
