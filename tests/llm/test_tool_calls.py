"""Tests for linking, ordering and validating tool calls, using synthetic chat turns."""

import json
import random
from itertools import permutations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demandlake.llm import json_values
from demandlake.llm.call_order import topological_order
from demandlake.llm.tool_calls import MESSAGE_ORDER, link_tool_calls, build_transcripts
from tests.llm.corpus import collect_sorted_tuples, with_conflicting_columns

TURNS_SCHEMA = (
    "conv_id long, turn long, role string, text string, "
    "tool_calls array<struct<id: string, name: string, arguments: string>>, tool_call_id string"
)
ADD_TOOL_SCHEMA = {
    "type": "object",
    "properties": {
        "x": {"type": "integer", "minimum": 0},
        "unit": {"enum": ["m", 1]},
        "tags": {
            "type": "array",
            "maxItems": 2,
            "items": {"anyOf": [{"type": "null"}, {"type": "string"}]},
        },
    },
    "required": ["x"],
    "additionalProperties": False,
}
JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda children: st.lists(children) | st.dictionaries(st.text(), children),
    max_leaves=10,
)


def add(call_id, needs=None):
    return call_id, "add", json.dumps({"x": {"$result": needs} if needs else 1})


def tool_call_turn(conv_id, turn, *calls, text=None):
    return conv_id, turn, "assistant", text, list(calls), None


def tool_result_turn(conv_id, turn, call_id, text="done"):
    return conv_id, turn, "tool", text, None, call_id


def message_turn(conv_id, turn, text, role="user"):
    return conv_id, turn, role, text, None, None


def linked(spark, rows):
    return link_tool_calls(
        with_conflicting_columns(spark.createDataFrame(rows, TURNS_SCHEMA).coalesce(2)),
        {"add": ADD_TOOL_SCHEMA},
    )


@settings(deadline=None)
@given(JSON_VALUES)
def test_canonical_json_preserves_value_and_normalizes_formatting(value):
    text = json_values.canonical(value)
    assert (
        json.loads(text) == value
        and json_values.canonical(
            json_values.parse_strict_json(json.dumps(value, indent=2))
        )
        == text
    )


@pytest.mark.parametrize(
    "text",
    [
        "{",
        '{"a":1,"a":2}',
        "NaN",
        "1e999",
        '"\\ud800"',
        "[" * 150 + "]" * 150,
        "[" * 9**5,
    ],
)
def test_rejects_malformed_ambiguous_or_deeply_nested_json(text):
    with pytest.raises(ValueError):
        json_values.parse_strict_json(text)


@pytest.mark.parametrize(
    "text, expected",
    [
        ('{"x": 2.0, "unit": 1, "tags": ["a", null]}', []),
        ('{"x": true, "unit": true}', ["$.x: type", "$.unit: enum"]),
        ('{"x": -1, "y": 1}', ["$.x: minimum", "$.y: not allowed"]),
        (
            '{"tags": ["a", 1, "b"]}',
            ["$: required", "$.tags: maxItems", "$.tags[1]: anyOf"],
        ),
        ("[]", ["$: type"]),
    ],
)
def test_violations_report_json_path_and_keyword(text, expected):
    assert (
        list(
            json_values.iter_violations(
                json_values.parse_strict_json(text),
                ADD_TOOL_SCHEMA,
                lambda value: False,
            )
        )
        == expected
    )


def test_rejects_schema_with_unsupported_keyword():
    with pytest.raises(ValueError, match="multipleOf"):
        json_values.resolve_schema({"properties": {"x": {"multipleOf": 2}}})


@settings(deadline=None)
@given(st.lists(st.sets(st.integers(0, 4), max_size=1), min_size=5, max_size=5))
def test_topological_order_is_lexicographically_smallest(needs):
    valid_orders = [
        order
        for order in permutations(range(5))
        if all(needs[n] <= set(order[: order.index(n)]) for n in order)
    ]
    order = topological_order(needs)
    assert order == list(valid_orders[0]) if valid_orders else len(order) < 5


def test_orders_calls_after_dependencies_and_results_after_calls(spark):
    rows = [
        message_turn(1, 0, "Add é\n"),
        tool_call_turn(
            1,
            1,
            add("second", needs="first"),
            ("first", "add", '{ "x": 1e0, "unit": "m" }'),
            text="Wait.",
        ),
        tool_result_turn(1, 2, "second", "2"),
        message_turn(1, 3, None),
        tool_result_turn(1, 4, "first", "1"),
    ]
    messages = [
        '{"content":"Add é\\n","role":"user"}',
        '{"content":"Wait.","role":"assistant"}',
        '{"role":"assistant","tool_call":{"arguments":{"unit":"m","x":1},"id":"first","name":"add"}}',
        '{"content":"1","name":"add","role":"tool","tool_call_id":"first"}',
        '{"role":"assistant","tool_call":{"arguments":{"x":{"$result":"first"}},"id":"second","name":"add"}}',
        '{"content":"2","name":"add","role":"tool","tool_call_id":"second"}',
        '{"content":"","role":"user"}',
    ]
    assert collect_sorted_tuples(build_transcripts(linked(spark, rows))) == [
        (1, 0, f'{{"messages":[{",".join(messages)}]}}', True)
    ]


def test_reports_problems_without_dropping_messages(spark):
    rows = [
        tool_call_turn(
            1,
            0,
            add("a", "b"),
            add("b", "a"),
            add("c", "later"),
            add("d", "absent"),
            ("e", "other", "{"),
        ),
        tool_call_turn(1, 1, add("later", "c"), ("f", "add", None), None),
        *(
            tool_result_turn(1, 2, call_id)
            for call_id in ("a", "b", "c", "d", "e", "later", None)
        ),
        tool_result_turn(2, 0, "f"),
        *[tool_call_turn(None, None, add("a")), tool_result_turn(None, 5, "a")] * 2,
        message_turn(3, None, "x" * 3_000_000, role=None),
    ]
    messages = linked(spark, rows)
    expected = [
        (1, 0, "call", "a", ["circular_reference"]),
        (1, 0, "call", "b", ["circular_reference"]),
        (1, 1, "call", "c", ["circular_reference"]),
        (1, 1, "call", "later", ["circular_reference"]),
        (1, 0, "call", "d", ["unknown_reference"]),
        (1, 0, "call", "e", ["unknown_tool", "unreadable_arguments"]),
        (1, 1, "call", "f", ["bad_argument $: required", "unanswered"]),
        (1, 1, "call", None, ["unanswered", "unknown_tool"]),
        (1, 2, "result", None, ["orphan"]),
        (2, 0, "result", "f", ["orphan"]),
        *[
            (None, None, "call", "a", ["repeated_id"]),
            (None, None, "result", "a", ["repeated_result"]),
        ]
        * 2,
    ]
    invalid_messages = messages.where("size(problems) > 0")
    assert collect_sorted_tuples(
        invalid_messages, "conv_id", "turn", "kind", "call_id", "problems"
    ) == sorted(expected, key=repr)
    assert collect_sorted_tuples(
        messages.selectExpr("count(*)", "max(length(json)) > 3000000")
    ) == [(21, True)]


def test_large_conversation_with_reused_id_avoids_fan_out_and_splits_into_parts(spark):
    rows = [tool_call_turn(1, n, add("same")) for n in range(0, 3000, 2)]
    rows += [tool_result_turn(1, n + 1, "same", str(n)) for n in range(0, 3000, 2)]
    messages = linked(spark, rows)
    parts = build_transcripts(messages, max_messages=700).orderBy("part").collect()
    ordered_messages = [
        json.loads(row.json) for row in messages.orderBy(*MESSAGE_ORDER).collect()
    ]
    assert (
        len(parts) == 5
        and len(ordered_messages) == 3000
        and all(part.valid for part in parts)
    )
    assert [message["content"] for message in ordered_messages[1::2]] == [
        str(n) for n in range(0, 3000, 2)
    ]
    assert [
        message for part in parts for message in json.loads(part.json)["messages"]
    ] == ordered_messages


def test_empty_input_returns_no_rows(spark):
    assert build_transcripts(linked(spark, [])).collect() == []


ROUTE_TOOL_SCHEMA = {
    "$defs": {"stop": {"type": "string", "minLength": 1, "format": "hostname"}},
    "properties": {
        "stops": {"items": {"$ref": "#/$defs/stop"}, "uniqueItems": True},
        "home": {"$ref": "#/$defs/stop", "allOf": [{"maxLength": 3}]},
        "hours": {
            "oneOf": [
                {"exclusiveMinimum": 0},
                {"type": "integer", "exclusiveMaximum": 2},
            ]
        },
    },
}


@pytest.mark.parametrize(
    "arguments, expected",
    [
        ({"stops": ["a", "b"], "home": "abc", "hours": 2}, []),
        (
            {"stops": ["a", "", "a"], "hours": 0},
            ["$.stops: uniqueItems", "$.stops[1]: minLength"],
        ),
        ({"home": "abcd", "hours": 1}, ["$.home: maxLength", "$.hours: oneOf"]),
        ({"home": 7, "hours": -0.5}, ["$.home: type", "$.hours: oneOf"]),
    ],
)
def test_enforces_schema_references_and_composition(arguments, expected):
    assert (
        list(
            json_values.iter_violations(
                arguments,
                json_values.resolve_schema(ROUTE_TOOL_SCHEMA),
                lambda _: False,
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "target", ["#/$defs/list", "#/$defs/absent", "http://schemas.test/list"]
)
def test_rejects_circular_and_dangling_schema_references(target):
    with pytest.raises(ValueError, match="the reference to"):
        json_values.resolve_schema(
            {"$defs": {"list": {"items": {"$ref": "#/$defs/list"}}}, "$ref": target}
        )


def generate_random_log(conv_id: int, rng: random.Random) -> list[tuple]:
    call_ids, log = "abcdef", []
    for turn in range(10):
        calls = [
            add(call_id, rng.choice([None, None, *call_ids]))
            for call_id in rng.sample(call_ids, rng.randint(1, 2))
        ]
        log.append(
            rng.choice(
                [
                    tool_call_turn(conv_id, turn, *calls),
                    tool_result_turn(conv_id, turn, rng.choice(call_ids)),
                ]
            )
        )
    return log


def reference_message_order(log: list[tuple]) -> list[tuple] | None:
    """Return a conversation's ordered (kind, call_id, logged_turn) tuples, or None if its calls form a cycle."""
    calls = {
        (row[1], call_id): json.loads(arguments)["x"]
        for row in log
        for call_id, _, arguments in row[4] or ()
    }

    def resolve_call(call_id: str, turn: int) -> tuple | None:
        candidates = [call for call in calls if call[1] == call_id]
        return max(
            (call for call in candidates if call[0] <= turn),
            default=min(candidates, default=None),
        )

    def topological_sort(pending: list[tuple]) -> list[tuple]:
        ready = next((call for call in pending if needs[call] not in pending), None)
        return (
            [ready, *topological_sort([call for call in pending if call != ready])]
            if ready
            else []
        )

    def get_effective_turn(call: tuple) -> int:
        return max(call[0], get_effective_turn(needs[call])) if needs[call] else call[0]

    needs = {
        call: resolve_call(x["$result"], call[0]) if x != 1 else None
        for call, x in calls.items()
    }
    if len(topological_sort(list(calls))) < len(calls):
        return None
    calls_in_turn_order = [
        call
        for row in log
        for call in topological_sort([call for call in calls if call[0] == row[1]])
    ]
    results = [
        (resolve_call(row[5], row[1]), ("result", row[5], row[1]))
        for row in log
        if row[5]
    ]
    messages = []
    for _, turn, *_ in log:
        messages += [
            result for call, result in results if call is None and result[2] == turn
        ]
        for call in topological_sort(
            [call for call in calls_in_turn_order if get_effective_turn(call) == turn]
        ):
            messages += [
                ("call", call[1], call[0]),
                *(result for matched_call, result in results if matched_call == call),
            ]
    return messages


def test_random_logs_with_reused_ids_and_cross_turn_dependencies_match_reference(spark):
    rng = random.Random(0)
    logs = [generate_random_log(conv_id, rng) for conv_id in range(400)]
    messages = (
        linked(spark, [row for log in logs for row in log])
        .orderBy("conv_id", *MESSAGE_ORDER)
        .collect()
    )
    n_deferred = 0
    for conv_id, log in enumerate(logs):
        conv_messages, expected = [
            row for row in messages if row.conv_id == conv_id
        ], reference_message_order(log)
        assert any("circular_reference" in row.problems for row in conv_messages) == (
            expected is None
        )
        if expected:
            assert [
                (row.kind, row.call_id, row.logged_turn) for row in conv_messages
            ] == expected
            answered_steps = {
                (row.turn, row.step - 1)
                for row in conv_messages
                if row.kind == "result"
            }
            calls = [row for row in conv_messages if row.kind == "call"]
            assert all(
                ("unanswered" in row.problems)
                != ((row.turn, row.step) in answered_steps)
                for row in calls
            )
            n_deferred += sum(row.turn > row.logged_turn for row in calls)
    assert n_deferred > 50
