"""Tests for linking, ordering and validating tool calls. All chat turns and tools are synthetic."""

import json
import random
import re

import pytest
from pyspark.sql import functions as F

from lotledger.llm.json_schema import schema_violations
from lotledger.llm.tool_calls import CALLS_TYPE, format_chats
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support.compare import to_multiset, get_explain_plan
from tests.support.frames import create_df

MESSAGE_SCHEMA = f"conv_id bigint, turn bigint, role string, text string, tool_calls {CALLS_TYPE}, tool_call_id string"
FORECAST_TOOL_SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": "string", "minLength": 2, "maxLength": 9},
        "days": {"type": ["integer", "null"], "minimum": 1, "maximum": 7},
        "stops": {
            "type": "array",
            "minItems": 1,
            "maxItems": 2,
            "items": {
                "type": "object",
                "required": ["by"],
                "properties": {"by": {"enum": ["bus", 3]}},
            },
        },
    },
}


def call(call_id, *depends_on, name="anything", arguments=None):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on),
    }


def make_tool_call_message(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, list(calls), None


def make_tool_result_message(conv_id, turn, call_id, text="done"):
    return conv_id, turn, "tool", text, None, call_id


@pytest.fixture
def formatted(spark, cluster_like):
    tools = [
        ("forecast", json.dumps(FORECAST_TOOL_SCHEMA)),
        ("anything", None),
        ("anything", None),
        (None, "{}"),
    ]

    def format_and_collect(messages):
        messages_df = create_df(spark, messages, MESSAGE_SCHEMA).selectExpr(
            "*", "1 AS message", "2 AS problems", "3 AS `json`"
        )
        result_df = format_chats(
            messages_df, create_df(spark, tools, "name string, parameters string")
        )
        assert not re.search("Python|Pandas|Arrow", get_explain_plan(result_df))
        return result_df.orderBy("conv_id", "slot", "step").collect()

    return format_and_collect


def test_results_follow_calls_in_dependency_order_as_canonical_json(formatted):
    arguments = '{ "stops": [{"z": 1.50, "by": "bus"}],\n "city": "Z\\u00fcrich" }'
    rows = formatted(
        [
            make_tool_result_message(1, 2, "b", "rain"),
            (1, 3, "assistant", 'Take a "coat".\n', [], None),
            make_tool_result_message(1, 4, "a", None),
            make_tool_call_message(
                1, 1, call("b", "a", name="forecast", arguments=arguments), call("a")
            ),
            (1, 0, "user", "Weather?", None, None),
        ]
    )
    assert [row.json for row in rows] == [
        '{"content":"Weather?","role":"user"}',
        '{"content":null,"role":"assistant","tool_calls":[{"arguments":{},"id":"a","name":"anything"},'
        '{"arguments":{"city":"Zürich","stops":[{"by":"bus","z":1.5}]},'
        '"depends_on":["a"],"id":"b","name":"forecast"}]}',
        '{"content":null,"role":"tool","tool_call_id":"a"}',
        '{"content":"rain","role":"tool","tool_call_id":"b"}',
        '{"content":"Take a \\"coat\\".\\n","role":"assistant"}',
    ]
    assert not any(row.problems for row in rows)


def test_random_dependencies_are_sorted_topologically(formatted):
    rng, messages = random.Random(0), []
    for conv_id in range(20):
        calls = [
            call(str(n), *map(str, rng.sample(range(n), min(n, 2)))) for n in range(12)
        ]
        messages += [
            make_tool_call_message(
                conv_id, turn, *rng.sample(calls[6 * turn : 6 * turn + 6], 6)
            )
            for turn in (0, 1)
        ]
        messages += [
            make_tool_result_message(conv_id, rng.randrange(9), str(n))
            for n in range(12)
        ]
    dependencies, completed_calls = {}, set()
    for row in formatted(messages):
        record = json.loads(row.json)
        assert row.problems == []
        dependencies |= {
            (row.conv_id, tool_call["id"]): tool_call.get("depends_on", [])
            for tool_call in record.get("tool_calls", [])
        }
        if row.role == "tool":
            assert {
                (row.conv_id, dependency_id)
                for dependency_id in dependencies[row.conv_id, record["tool_call_id"]]
            } <= completed_calls
            completed_calls.add((row.conv_id, record["tool_call_id"]))
    assert len(completed_calls) == 240


def test_validation_errors_are_reported_per_message(formatted):
    cases = [
        (
            make_tool_call_message(1, 0, call("a", name="teleport")),
            ["a: no result", "a: unknown tool"],
        ),
        (
            make_tool_call_message(2, 0, call("a", arguments='{"k": 1, "k": 2}')),
            ["a: invalid JSON"],
        ),
        (make_tool_result_message(2, 1, "a"), []),
        (make_tool_result_message(2, 2, "a"), ["a: repeated result"]),
        (
            make_tool_call_message(2, 3, call("a", name="forecast")),
            ["a: $.city: required", "a: repeated id"],
        ),
        (make_tool_result_message(3, 0, "a"), ["a: no such call"]),
        (make_tool_result_message(3, 1, None), ["null: no such call"]),
        (
            make_tool_call_message(3, 2, call(None, None), None),
            ["null: no result", "null: unmet dependency"],
        ),
        (
            make_tool_call_message(4, 0, call("a", "b"), call("b", "a")),
            ["a: circular dependency", "b: circular dependency"],
        ),
        (make_tool_call_message(4, 1, call("c", "d")), ["c: unmet dependency"]),
        (make_tool_call_message(4, 2, call("d", "c")), []),
        *((make_tool_result_message(4, 5, call_id), []) for call_id in "abcd"),
        *[
            (make_tool_call_message(None, None, call("a")), []),
            (make_tool_result_message(None, None, "a"), []),
            ((None,) * 6, []),
        ]
        * 2,
    ]
    rows = formatted([message for message, _ in cases])
    assert to_multiset([(*row[:3], row.problems) for row in rows]) == to_multiset(
        [(*message[:3], errors) for message, errors in cases]
    )


def test_tool_result_with_calls_is_ordered_and_reports_result_and_call_errors(
    formatted,
):
    rows = formatted(
        [
            make_tool_call_message(1, 0, call("a")),
            (1, 5, "tool", "first", [call("b", name="teleport")], "a"),
            (1, 6, "tool", "again", [call("c")], "a"),
        ]
    )
    assert [(row.turn, row.slot, row.step, row.problems) for row in rows] == [
        (0, 0, 0, []),
        (5, 0, 1, ["b: no result", "b: unknown tool"]),
        (6, 6, 0, ["a: repeated result", "c: no result"]),
    ]


def test_small_set_of_invalid_calls_uses_broadcast_join(spark):
    messages_df = create_df(
        spark,
        [
            make_tool_call_message(1, 0, call("a")),
            make_tool_result_message(1, 1, "a"),
            make_tool_call_message(1, 2, call("b")),
        ],
        MESSAGE_SCHEMA,
    )
    result_df = format_chats(
        messages_df,
        create_df(spark, [("anything", None)], "name string, parameters string"),
    )
    assert "BroadcastHashJoin" in get_explain_plan(
        result_df
    ) and "SortMergeJoin" not in get_explain_plan(result_df)
    assert [row.problems for row in result_df.orderBy("turn").collect()] == [
        [],
        [],
        ["b: no result"],
    ]


def test_edge_case_texts_round_trip_and_empty_input_returns_no_rows(formatted):
    rows = formatted(
        [
            (1, turn, "user", text, None, None)
            for turn, text in enumerate(EDGE_CASE_TEXTS)
        ]
    )
    assert [json.loads(row.json)["content"] for row in rows] == EDGE_CASE_TEXTS
    assert formatted([]) == []


def test_schema_constraints_are_validated_at_every_nesting_level(spark):
    cases = {
        '{"city": "Oslo", "days": 2.0, "stops": [{"by": 3, "free": []}]}': [],
        '{"city": "Oslo", "days": null}': [],
        '{"city": "O", "days": 8, "other": 1}': [
            "$.city: minLength",
            "$.days: maximum",
            "$.other: not allowed",
        ],
        '{"city": "Llanfairpwll", "days": 0.5}': [
            "$.city: maxLength",
            "$.days: minimum",
            "$.days: type",
        ],
        '{"city": null, "days": "3", "stops": []}': [
            "$.city: type",
            "$.days: type",
            "$.stops: minItems",
        ],
        '{"stops": [{"by": "3"}, {}, 1]}': [
            "$.city: required",
            "$.stops: maxItems",
            "$.stops[0].by: enum",
            "$.stops[1].by: required",
            "$.stops[2]: type",
        ],
        "[1]": ["$: type"],
        "null": ["$: type"],
    }
    values_df = create_df(spark, [(value,) for value in cases], "value string")
    violations_df = values_df.select(
        "value",
        schema_violations(
            F.parse_json("value"), F.parse_json(F.lit(json.dumps(FORECAST_TOOL_SCHEMA)))
        ),
    )
    assert dict(violations_df.collect()) == cases


def assert_violations(spark, cases):
    """Assert the validation result for each ``(schema, value, expected_violations)`` case."""
    rows = [
        (index, json.dumps(schema), json.dumps(value))
        for index, (schema, value, _) in enumerate(cases)
    ]
    violations = schema_violations(F.parse_json("value"), F.parse_json("schema"))
    actual = dict(
        create_df(spark, rows, "place int, schema string, value string")
        .select("place", violations)
        .collect()
    )
    assert [
        (schema, value, actual[index]) for index, (schema, value, _) in enumerate(cases)
    ] == cases


def test_validates_patterns_constants_bounds_combinators_and_refs(spark):
    range_schema = {"exclusiveMinimum": 0, "exclusiveMaximum": 5}
    one_of_schema = {"oneOf": [{"type": "integer"}, {"minimum": 2}]}
    nested_schema = {
        "items": {
            "anyOf": [
                {"type": "null"},
                {"required": ["n"], "properties": {"n": one_of_schema}},
            ]
        }
    }
    recursive_schema = {
        "properties": {"next": {"$ref": "#"}, "n": {"$ref": "#/$defs/a~1b"}},
        "$defs": {"a/b": range_schema},
    }
    deeply_nested_value = json.loads('{"next":' * 30 + '{"n": 0}' + "}" * 30)
    cases = [
        ({"items": {"pattern": "b+c$"}}, ["abbc", "abcd", 7], ["$[1]: pattern"]),
        (
            {"items": {"const": {"a": 1, "b": None}}},
            [{"b": None, "a": 1.0}, {"a": 1}],
            ["$[1]: const"],
        ),
        ({"items": {"const": None}}, [None, 0], ["$[1]: const"]),
        (
            {"items": range_schema},
            [0, 0.5, 5, "0"],
            ["$[0]: exclusiveMinimum", "$[2]: exclusiveMaximum"],
        ),
        ({"items": one_of_schema}, [1, 2.5, 3, 1.5], ["$[2]: oneOf", "$[3]: oneOf"]),
        (nested_schema, [None, {"n": 1}, {"n": 3}, {}], ["$[2]: anyOf", "$[3]: anyOf"]),
        (
            {"items": {"allOf": [range_schema, {"not": {"const": 2}}]}},
            [1, 2, 5],
            ["$[1]: not", "$[2]: exclusiveMaximum"],
        ),
        ({"allOf": [{"anyOf": [True, False]}, {"anyOf": [False, True]}]}, 1, []),
        (
            {"allOf": [range_schema], "items": {"$ref": "#/allOf/0"}},
            [0],
            ["$[0]: exclusiveMinimum"],
        ),
        (recursive_schema, {"next": {"n": 1}}, []),
        (
            recursive_schema,
            deeply_nested_value,
            ["$" + ".next" * 30 + ".n: exclusiveMinimum"],
        ),
    ]
    assert_violations(spark, cases)


def test_reports_unsupported_schema_keywords(spark):
    cases = [
        (
            {"properties": {"n": {"multipleOf": 2}}},
            {"n": 3},
            ["$.n: unsupported keyword multipleOf"],
        ),
        (
            {"anyOf": [{"uniqueItems": True}, False]},
            [1, 1],
            ["$: unsupported keyword uniqueItems"],
        ),
        ({"pattern": "("}, "a", ["$: unsupported keyword pattern"]),
        ({"items": [{"type": "string"}]}, [1], ["$: unsupported keyword items"]),
        (
            {"minimum": 3, "exclusiveMinimum": True},
            3,
            ["$: unsupported keyword exclusiveMinimum"],
        ),
        *(
            ({"$ref": ref}, 1, ["$: unsupported keyword $ref"])
            for ref in ("#", "#/absent", "#name", "other.json")
        ),
        (
            {
                "$id": "a",
                "title": "A",
                "x-tag": 1,
                "properties": {"format": {"description": "B"}},
            },
            {"format": 1},
            [],
        ),
    ]
    assert_violations(spark, cases)
