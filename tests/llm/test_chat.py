"""Tests for chat formatting. All conversations, including the malformed JSON, are synthetic."""

from __future__ import annotations

import json
from random import Random

import pytest

from tallyhouse.llm.chat import format_conversations
from tallyhouse.llm.tool_json import canonical, parse_json
from tallyhouse.llm.tool_schemas import iter_violations
from tallyhouse.schemas import LONG, TEXT, build_schema
from tallyhouse.sources.tables import create_local_df
from tests.llm.texts import generate_text, with_conflicting_columns

TURN_SCHEMA = build_schema(conv_id=LONG, turn=LONG, role=TEXT, text=TEXT)

SEAT_JSON_SCHEMA = {
    "type": "object",
    "properties": {
        "row": {"type": "integer", "minimum": 1, "maximum": 30},
        "side": {"enum": ["aisle", 1]},
        "codes": {
            "type": ["array", "null"],
            "maxItems": 2,
            "items": {"pattern": "^[A-Z]+$"},
        },
    },
    "required": ["row"],
    "additionalProperties": False,
}
ROUTE_JSON_SCHEMA = {
    "$defs": {
        "stop": {
            "type": "object",
            "properties": {
                "then": {"anyOf": [{"$ref": "#/$defs/stop"}, {"type": "null"}]}
            },
            "required": ["town"],
        }
    },
    "properties": {
        "from": {"$ref": "#/$defs/stop"},
        "fare": {"exclusiveMinimum": 0, "exclusiveMaximum": 100},
        "days": {"uniqueItems": True},
        "seats": {"oneOf": [{"type": "integer"}, {"minimum": 2}]},
        "if": {"allOf": [{"type": "string"}, {"not": {"const": "late"}}]},
    },
    "minProperties": 1,
}
TOOL_SCHEMAS = {"book": SEAT_JSON_SCHEMA, "plan": ROUTE_JSON_SCHEMA, "any": {}}


def call(call_id: str, *dependencies: str, name: str = "any", **extra_fields) -> str:
    body = json.dumps(
        {"name": name, "id": call_id, "depends_on": dependencies, **extra_fields}
    )
    return f"<tool_call>{body}</tool_call>"


def result(call_id: str, content="done") -> tuple[str, str]:
    return "tool", json.dumps({"content": content, "call_id": call_id})


def formatted(spark, rows: list[tuple], **options) -> dict:
    turns_df = with_conflicting_columns(
        create_local_df(spark, rows, TURN_SCHEMA),
        "json",
        "part",
        "kind",
        "at",
        "col",
        "pos",
    )
    return {
        (r.conv_id, r.part): r
        for r in format_conversations(turns_df, TOOL_SCHEMAS, **options).collect()
    }


def test_canonical_json_normalizes_equal_values_and_preserves_precision():
    expected = '{"a":[1.5,100,0,1e+30,12345678901234567890.123],"b":"é\\n","c":null}'
    equivalent = '{ "c": null, "b": "\\u00e9\\u000a",'
    equivalent += ' "a": [1.50, 1e2, -0.0, 10e29, 12345678901234567890.1230] }'
    assert (
        canonical(parse_json(equivalent)) == canonical(parse_json(expected)) == expected
    )


@pytest.mark.parametrize(
    "text", ["{", "NaN", '"\\ud800"', "[" * 500 + "]" * 500, "1e" + "9" * 30]
)
def test_parse_json_rejects_input_that_cannot_round_trip(text):
    with pytest.raises(ValueError):
        parse_json(text)


@pytest.mark.parametrize(
    "arguments, expected",
    [
        ('{"row": 3.0, "side": 1.0, "codes": null}', []),
        ('{"row": true, "side": true}', ["$.row: type", "$.side: enum"]),
        ('{"row": 31, "pets": 1}', ["$.row: maximum", "$.pets: not allowed"]),
        (
            '{"row": 1, "codes": ["A", "b", "C"]}',
            ["$.codes: maxItems", "$.codes[1]: pattern"],
        ),
        ("{}", ["$.row: required"]),
        ("[]", ["$: type"]),
    ],
)
def test_validates_arguments_against_schema(arguments, expected):
    assert (
        list(
            iter_violations(
                parse_json(arguments), parse_json(json.dumps(SEAT_JSON_SCHEMA))
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "arguments, expected",
    [
        (
            '{"from": {"town": 1, "then": {"town": 2, "then": null}}, "seats": 1, "if": "dry"}',
            [],
        ),
        (
            '{"from": {"then": {"then": null}}}',
            ["$.from.town: required", "$.from.then: anyOf"],
        ),
        (
            '{"fare": 0, "days": [1, 1.0]}',
            ["$.fare: exclusiveMinimum", "$.days: uniqueItems"],
        ),
        ('{"fare": 100, "days": [1, true]}', ["$.fare: exclusiveMaximum"]),
        ('{"seats": 2, "if": "late"}', ["$.seats: oneOf", "$.if: not"]),
        ('{"seats": 1.5, "if": 1}', ["$.seats: oneOf", "$.if: type"]),
        ("{}", ["$: minProperties"]),
    ],
)
def test_supports_schema_composition_and_refs(arguments, expected):
    assert (
        list(
            iter_violations(
                parse_json(arguments), parse_json(json.dumps(ROUTE_JSON_SCHEMA))
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "schema",
    [
        {"properties": {"fare": {"multipleOf": 5}}},
        {"anyOf": [{"type": "float"}]},
        {"items": [{"type": "string"}]},
        {"pattern": "("},
        {"$ref": "#/$defs/missing"},
        {"$ref": "other.json"},
        {"$ref": "#/$defs/a", "$defs": {"a": {"contains": True}}},
    ],
)
def test_rejects_invalid_or_unsupported_schema(spark, schema):
    with pytest.raises(ValueError):
        format_conversations(create_local_df(spark, [], TURN_SCHEMA), {"odd": schema})


def test_circular_ref_reports_violation_without_raising():
    assert list(iter_violations({}, {"$ref": "#"})) == ["$: too deep to check"]


def test_orders_calls_after_dependencies_and_results_after_calls(spark):
    booking_call = call("b", "a", name="book", arguments='{"row": 4.0}')
    turns = [("user", "Hi"), ("assistant", f"On it. {booking_call}{call('a')}")]
    turns += [result("b"), result("a", 7)]
    [row] = formatted(
        spark, [(1, n, *turn) for n, turn in enumerate(turns)][::-1]
    ).values()
    assert row.json == (
        '{"messages":[{"content":"Hi","role":"user"},{"content":"On it.","role":"assistant"},'
        '{"role":"assistant","tool_call":{"arguments":{},"id":"a","name":"any"}},'
        '{"call_id":"a","content":7,"role":"tool"},{"role":"assistant","tool_call":'
        '{"arguments":{"row":4},"depends_on":["a"],"id":"b","name":"book"}},'
        '{"call_id":"b","content":"done","role":"tool"}]}'
    )
    assert (row.n_messages, row.n_calls, row.n_linked, row.valid) == (6, 2, 2, True)


def test_reports_validation_errors_without_dropping_messages(spark):
    call_a = ("assistant", call("a"))
    result_a = result("a")
    cases = {
        (): [call_a, result_a, ("assistant", call("b", "a")), result("b")],
        ("unanswered_call a",): [call_a],
        ("orphan_result a",): [result_a],
        ("duplicate_call a",): [call_a, call_a, result_a],
        ("duplicate_result a",): [call_a, result_a, result_a],
        ("result_before_call a",): [result_a, call_a],
        ("missing_dependency b",): [
            ("assistant", call("b", "a")),
            result("b"),
            call_a,
            result_a,
        ],
        ("dependency_cycle a",): [("assistant", call("a", "a")), result_a],
        ("unknown_tool a",): [("assistant", call("a", name="rm")), result_a],
        ("bad_argument a $.row: required",): [
            ("assistant", call("a", name="book")),
            result_a,
        ],
        ("bad_argument a $: minProperties",): [
            ("assistant", call("a", name="plan")),
            result_a,
        ],
        ("malformed_call", "malformed_result"): [
            ("assistant", call("a")[:-1]),
            ("tool", "{"),
        ],
        ("unknown_role",): [(None, call("a"))],
    }
    rows = [
        (c, n, *turn)
        for c, turns in enumerate(cases.values())
        for n, turn in enumerate(turns)
    ]
    actual = formatted(spark, rows)
    for conv_id, (problems, turns) in enumerate(cases.items()):
        row = actual[conv_id, 0]
        assert (tuple(row.problems), row.valid) == (problems, not problems)
        assert len(json.loads(row.json)["messages"]) == len(turns)


def test_large_conversation_keeps_dependency_order_across_parts(spark, slicing):
    rng, turns = Random(1), []
    for step in range(30):
        ids = [f"{step}-{n}" for n in range(6)]
        calls = [
            call(call_id, *rng.sample(ids[:n], min(n, 2)))
            for n, call_id in enumerate(ids)
        ]
        turns.append(("assistant", "".join(rng.sample(calls, 6))))
        turns += map(result, rng.sample(ids, 6))
    parts = formatted(
        spark, [(1, n, *turn) for n, turn in enumerate(turns)], messages_per_part=50
    )
    assert [parts[1, n].n_messages for n in range(8)] == [50] * 7 + [10]
    messages = [m for n in range(8) for m in json.loads(parts[1, n].json)["messages"]]
    completed_ids = set()
    for call_message, result_message in zip(messages[::2], messages[1::2], strict=True):
        assert completed_ids.issuperset(call_message["tool_call"].get("depends_on", []))
        assert call_message["tool_call"]["id"] == result_message["call_id"]
        completed_ids.add(result_message["call_id"])


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = generate_text(1, 100_000)
    rows = [
        (None, 1, "assistant", call("a")),
        (None, 2, *result("a")),
        (1, None, "system", None),
    ]
    rows += [(1, 1, "user", long_text)] * 3 + [(1, 2, "user", "x"), (1, 2, "user", "y")]
    actual = formatted(spark, rows)
    assert actual == formatted(spark, rows[::-1])
    assert actual[None, 0].n_linked == 1
    first, second, *tied = (
        m["content"] for m in json.loads(actual[1, 0].json)["messages"]
    )
    assert (first, second, sorted(tied)) == ("", long_text, ["x", "y"])


def test_handles_empty_input(spark):
    assert formatted(spark, []) == {}
