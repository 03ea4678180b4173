"""Tests for tool call linking and chat serialisation. All chats and tools are synthetic."""

from __future__ import annotations

import json
import random
from graphlib import TopologicalSorter

import pytest
from pyspark.sql.functions import col, parse_json, sort_array

from aislemap.llm.json_schema import find_violations
from aislemap.llm.tool_calls import CALLS_TYPE, link_tool_calls, serialise_chats
from tests.llm.corpus import documents

MESSAGE_SCHEMA = f"conv_id long, turn long, role string, text string, tool_calls {CALLS_TYPE}, tool_call_id string"
BOOLEAN_FLAGS_SCHEMA = {"additionalProperties": {"type": "boolean"}}
FORECAST_SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": "string", "minLength": 2, "pattern": "^[A-Z]"},
        "days": {"type": ["integer", "null"], "minimum": 1, "exclusiveMaximum": 8},
        "unit": {"enum": ["C", "F"]},
        "a.b": {"type": "array", "maxItems": 2, "items": BOOLEAN_FLAGS_SCHEMA},
    },
}
TOOLS = {"forecast": FORECAST_SCHEMA, "any": {}}


def tool_call_message(conv_id, turn, *calls) -> tuple:
    return conv_id, turn, "assistant", None, list(calls), None


def tool_result_message(conv_id, turn, call_id, text="done") -> tuple:
    return conv_id, turn, "tool", text, None, call_id


def collect_chats(spark, rows, **options) -> list:
    messages = documents(spark, rows, MESSAGE_SCHEMA).selectExpr(
        "*", "1 AS id", "2 AS place", "3 AS at"
    )
    return serialise_chats(link_tool_calls(messages, TOOLS), **options).collect()


def test_chat_is_ordered_and_serialised_as_canonical_json(spark):
    dependent_call = (
        "b",
        "any",
        ' { "z": [1.50, {"y": null, "x": "\\u00e9"}], "a": true } ',
        ["a", "a"],
    )
    rows = [
        (1, 0, "user", 'Rain in "Oslo"?', None, None),
        tool_call_message(
            1, 1, dependent_call, ("a", "forecast", '{"days": 2, "city": "Oslo"}', None)
        ),
        tool_result_message(1, 2, "b", "noted"),
        (1, 3, "assistant", "Yes.", None, None),
        tool_result_message(1, 4, "a", "rain"),
    ]
    (chat,) = collect_chats(spark, rows * 2)
    first_args = {"days": 2, "city": "Oslo"}
    second_args = {"a": True, "z": [1.5, {"x": "é", "y": None}]}
    expected_items = [
        {"type": "message", "role": "user", "content": 'Rain in "Oslo"?'},
        {"type": "message", "role": "assistant"},
        {"type": "tool_call", "id": "a", "name": "forecast", "arguments": first_args},
        {"type": "tool_result", "id": "a", "name": "forecast", "content": "rain"},
        {
            "type": "tool_call",
            "id": "b",
            "name": "any",
            "arguments": second_args,
            "depends_on": ["a"],
        },
        {"type": "tool_result", "id": "b", "name": "any", "content": "noted"},
        {"type": "message", "role": "assistant", "content": "Yes."},
    ]
    json_options = {"sort_keys": True, "separators": (",", ":"), "ensure_ascii": False}
    assert chat.json == json.dumps({"items": expected_items}, **json_options)
    assert (chat.valid, chat.n_messages, chat.n_tool_calls, chat.n_tool_results) == (
        True,
        3,
        2,
        2,
    )


def test_calls_are_ordered_by_topological_level(spark):
    rng, rows, expected = random.Random(0), [], {}
    for conv_id in range(40):
        call_ids = [str(n) for n in range(conv_id + 1)]
        dependencies = {
            call_id: rng.sample(call_ids[:n], rng.randint(0, min(n, 3)))
            for n, call_id in enumerate(call_ids)
        }
        rng.shuffle(call_ids)
        rows.append(
            tool_call_message(
                conv_id,
                5,
                *[
                    (call_id, "any", None, dependencies[call_id])
                    for call_id in call_ids
                ],
            )
        )
        rows += [
            tool_result_message(conv_id, rng.randrange(20), call_id)
            for call_id in call_ids
        ]
        sorter, expected[conv_id] = TopologicalSorter(dependencies), [None]
        sorter.prepare()
        while level := sorted(sorter.get_ready(), key=call_ids.index):
            expected[conv_id] += level * 2
            sorter.done(*level)
    chats = collect_chats(spark, rows)
    actual = {
        chat.conv_id: [item.get("id") for item in json.loads(chat.json)["items"]]
        for chat in chats
    }
    assert actual == expected and all(chat.valid for chat in chats)


def test_reports_validation_errors_without_dropping_items(spark):
    def make_call(call_id="a", name="any", arguments="{}", depends_on=None) -> tuple:
        return call_id, name, arguments, depends_on

    cases = {
        "missing_id": [[make_call(), make_call(None)], "a"],
        "duplicate_id": [[make_call()], [make_call()], "a"],
        "unknown_tool": [[make_call(name=None)], "a"],
        "malformed_arguments": [
            [make_call(name="forecast", arguments='{"city": ')],
            "a",
        ],
        "$.city: required": [[make_call(name="forecast")], "a"],
        "unanswered": [[make_call()]],
        "orphan_result": ["a", None],
        "duplicate_result": [[make_call()], "a", "a"],
        "unknown_dependency": [[make_call(depends_on=["x", None])], "a"],
        "later_dependency": [[make_call(depends_on=["b"])], [make_call("b")], "a", "b"],
        "cyclic_dependency": [
            [make_call(depends_on=["b"]), make_call("b", depends_on=["a"])],
            "a",
            "b",
        ],
    }
    rows = [
        (
            tool_call_message(n, turn, *step)
            if isinstance(step, list)
            else tool_result_message(n, turn, step)
        )
        for n, steps in enumerate(cases.values())
        for turn, step in enumerate(steps)
    ]
    chats = sorted(collect_chats(spark, rows))
    assert [chat.problems for chat in chats] == [[error] for error in cases]
    for chat, steps in zip(chats, cases.values()):
        n_items = sum(1 + len(step) if isinstance(step, list) else 1 for step in steps)
        assert len(json.loads(chat.json)["items"]) == n_items and not chat.valid


def test_validates_arguments_against_json_schema(spark):
    cases = {
        '{"city": "Oslo", "days": 7.0, "unit": "C", "a.b": [{"x": true}, 5]}': [],
        '{"city": "Oslo", "days": null}': [],
        '{"city": "o"}': ["$.city: minLength", "$.city: pattern"],
        '{"city": "Oslo", "days": 8}': ["$.days: exclusiveMaximum"],
        '{"city": 12, "days": "3", "unit": "K"}': [
            "$.city: type",
            "$.days: type",
            "$.unit: enum",
        ],
        '{"city": null, "days": 1.5}': ["$.city: type", "$.days: type"],
        '{"City": "Oslo"}': ["$.city: required", "$: additionalProperties"],
        '{"city": "Oslo", "a.b": [{"x":1},{"y":2},{}]}': [
            "$.a.b: maxItems",
            "$.a.b[*].*: type",
        ],
        '["Oslo"]': ["$: type"],
    }
    arguments_df = spark.createDataFrame([(text,) for text in cases], "text string")
    violations_df = arguments_df.select(
        "text", sort_array(find_violations(parse_json("text"), FORECAST_SCHEMA))
    )
    assert dict(violations_df.collect()) == cases
    with pytest.raises(ValueError, match="oneOf"):
        find_violations(col("text"), {"items": {"oneOf": []}})


def test_long_chat_is_split_into_bounded_records(spark):
    rows = [(1, turn, "user", f"line {turn}", None, None) for turn in range(250)]
    rows += [(None, None, None, f"line {n}", None, None) for n in range(1000)]
    rows += [
        (2, 0, "user", "long " * 300_000, None, None),
        (3, None, None, None, [None], None),
    ]
    chats = collect_chats(spark, rows, turns_per_part=100, items_per_part=100)
    parts = sorted((chat.part, chat.n_messages) for chat in chats if chat.conv_id == 1)
    assert parts == [(0, 100), (1, 100), (2, 50)]
    assert sum(chat.n_messages for chat in chats) == len(rows)
    assert max(chat.n_messages for chat in chats) < 150


def test_handles_plain_chats_and_empty_input_without_python_udfs(spark):
    messages = spark.sql(
        "SELECT id AS conv_id, 0 AS turn, 'user' AS role, 'hi' AS text FROM range(1)"
    )
    serialised_df = serialise_chats(link_tool_calls(messages, {}))
    assert (
        serialised_df.first().json
        == '{"items":[{"content":"hi","role":"user","type":"message"}]}'
    )
    assert "Python" not in serialised_df._jdf.queryExecution().executedPlan().toString()
    assert collect_chats(spark, []) == []
