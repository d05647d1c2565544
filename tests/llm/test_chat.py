"""Tests for chat formatting. All chat turns and tool calls in this file are synthetic."""

import json
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from roadpanel.llm.chat import TOOL_CALLS_TYPE, format_chats, link_tool_calls
from roadpanel.llm.json_schema import find_violations
from roadpanel.llm.queries import formatted_chats
from roadpanel.runtime import create_local_dataframe
from tests.llm.corpora import read_rows
from tests.physical_plans import explain_plan

TOOL_SCHEMAS = {
    "add": {
        "type": "object",
        "properties": {"a": {"type": "number"}},
        "required": ["a"],
    }
}


def make_messages_df(spark, rows):
    base_schema = "conv_id bigint, turn bigint, role string, text string"
    return create_local_dataframe(
        spark, rows, f"{base_schema}, tool_calls {TOOL_CALLS_TYPE}, tool_call_id string"
    )


def call(call_id, *depends_on, name="add", arguments='{"a":1}'):
    return call_id, name, arguments, list(depends_on) or None


def make_tool_call_message(conv_id, turn, *calls):
    return conv_id, turn, "assistant", "", list(calls), None


def make_tool_result_message(conv_id, turn, call_id, text=""):
    return conv_id, turn, "tool", text, None, call_id


def test_plain_conversations_serialise_in_turn_order(spark, corpus_dir):
    expected = defaultdict(list)
    rows = read_rows(corpus_dir, "conversations", "conv_id", "turn", "role", "text")
    for conv_id, turn, role, text in rows:
        entry = {"content": text or ""} | ({"role": role} if role else {})
        text = json.dumps(entry, ensure_ascii=False, separators=(",", ":"))
        expected[conv_id].append((turn is None, turn, text))
    chats = {
        row.conv_id: row.chat for row in formatted_chats(spark, corpus_dir).collect()
    }
    assert chats == {
        conv_id: '{"messages":[' + ",".join(text for *_, text in sorted(entries)) + "]}"
        for conv_id, entries in expected.items()
    }


def test_tool_results_follow_calls_in_canonical_json(spark):
    non_canonical_json = '{ "z": {"y": [1.50, "\\u00e9"], "b": null},\n "a": 2 }'
    rows = [
        make_tool_result_message(1, 9, "first", "3"),
        (1, 2, " Assistant ", 'It is "5".', None, None),
        make_tool_result_message(1, 0, "second", "5"),
        make_tool_call_message(
            1, 1, call("second", "first", arguments=non_canonical_json), call("first")
        ),
    ]
    chats_df = format_chats(make_messages_df(spark, rows), TOOL_SCHEMAS)
    assert not re.search("Python|Pandas|Arrow", explain_plan(chats_df))
    (row,) = chats_df.collect()
    assert (row.n_entries, row.n_calls, row.problems) == (6, 2, [])
    assert row.chat == (
        '{"messages":[{"content":"","role":"assistant"},'
        '{"role":"assistant","tool_call":{"arguments":{"a":1},"id":"first","name":"add"}},'
        '{"content":"3","name":"add","role":"tool","tool_call_id":"first"},'
        '{"role":"assistant","tool_call":{"arguments":{"a":2,"z":{"b":null,"y":[1.5,"é"]}},'
        '"id":"second","name":"add"}},'
        '{"content":"5","name":"add","role":"tool","tool_call_id":"second"},'
        '{"content":"It is \\"5\\".","role":"assistant"}]}'
    )


def test_reports_validation_errors_without_dropping_entries(spark):
    cases = [
        ([call("x")], [], ["unanswered_call"]),
        ([], ["x"], ["orphan_result"]),
        ([call(None)], [None], ["missing_call_id", "orphan_result", "unanswered_call"]),
        ([call("x")] * 3, ["x"] * 3, ["repeated_call_id", "repeated_result"]),
        ([call("x", "y"), call("y", "x")], ["x", "y"], ["dependency_cycle"]),
        ([call("x", "x")], ["x"], ["dependency_cycle"]),
        ([call("x", "gone")], ["x"], ["unmet_dependency"]),
        ([call("x", name="other"), call("y", name=None)], ["x", "y"], ["unknown_tool"]),
        ([call("x", arguments=None)], ["x"], ["malformed_arguments"]),
        ([call("x", arguments='{"a":1} and more')], ["x"], ["malformed_arguments"]),
        ([call("x", arguments='{"a":"1"}')], ["x"], ["add.a: type"]),
        ([call("x", arguments="{}")], ["x"], ["add: required a"]),
    ]
    rows, expected = [], {}
    for conv_id, (calls, result_ids, problems) in zip([None, *range(99)], cases):
        rows += [
            make_tool_call_message(conv_id, 0, *calls),
            *(make_tool_result_message(conv_id, 1, call_id) for call_id in result_ids),
        ]
        expected[conv_id] = (1 + len(calls) + len(result_ids), problems)
    chats = format_chats(make_messages_df(spark, rows), TOOL_SCHEMAS).collect()
    assert {row.conv_id: (row.n_entries, row.problems) for row in chats} == expected


def test_long_conversation_is_topologically_sorted_and_split(spark, uncoalesced):
    rng, rows, dependencies = random.Random(0), [], {}
    for turn in range(20):
        calls = []
        for call_id in (f"c{turn}_{n}" for n in range(8)):
            dependencies[call_id] = rng.sample(
                list(dependencies)[-10:], min(len(dependencies), rng.randint(0, 3))
            )
            calls.append(call(call_id, *dependencies[call_id]))
            rows.append(make_tool_result_message(1, rng.randrange(99), call_id))
        rows.append(make_tool_call_message(1, turn, *rng.sample(calls, len(calls))))
    messages_df = make_messages_df(spark, [*rows, make_tool_call_message(2, 0)])
    chats = (
        format_chats(messages_df, TOOL_SCHEMAS, part_size=100)
        .orderBy("conv_id", "part")
        .collect()
    )
    part_sizes = [row[:3] for row in chats]
    assert part_sizes == [(1, 0, 100), (1, 1, 100), (1, 2, 100), (1, 3, 40), (2, 0, 1)]
    assert not any(row.problems for row in chats)

    called_ids, completed_ids = set(), set()
    for entry in (entry for row in chats for entry in json.loads(row.chat)["messages"]):
        if "tool_call" in entry:
            assert completed_ids.issuperset(dependencies[entry["tool_call"]["id"]])
            called_ids.add(entry["tool_call"]["id"])
        elif "tool_call_id" in entry:
            assert entry["tool_call_id"] in called_ids
            completed_ids.add(entry["tool_call_id"])
    assert completed_ids == dependencies.keys()


def test_tool_call_cannot_depend_on_later_message(spark):
    rows = [
        make_tool_call_message(1, 0, call("x", "y")),
        make_tool_call_message(1, 1, call("y")),
    ]
    messages_df = make_messages_df(
        spark,
        [
            *rows,
            make_tool_result_message(1, 2, "x"),
            make_tool_result_message(1, 2, "y"),
        ],
    )
    calls_df = (
        link_tool_calls(messages_df, TOOL_SCHEMAS)
        .where("kind = 'call'")
        .orderBy("place")
    )
    assert [row.problems for row in calls_df.collect()] == [["unmet_dependency"], []]


def test_validates_nested_values_against_json_schema(spark):
    schema = {
        "type": "object",
        "additionalProperties": False,
        "properties": {
            "n": {"type": ["integer", "null"], "minimum": 1, "exclusiveMaximum": 5},
            "unit": {"enum": ["km", 1, None]},
            "code": {
                "anyOf": [{"type": "boolean"}, {"type": "string", "pattern": "^a"}]
            },
            "tags": {
                "type": "array",
                "maxItems": 2,
                "items": {"type": "string", "minLength": 2},
            },
            "more": {"required": ["id"], "additionalProperties": {"type": "number"}},
        },
    }
    cases = {
        '{"n":4.0,"unit":"km","code":"ab","tags":["éé"],"more":{"id":1e3}}': [],
        '{"n":null,"unit":null,"code":false,"tags":[],"more":7}': [],
        "[]": ["$: type"],
        '{"n":0.5,"other":1}': ["$: additionalProperties", "$.n: type", "$.n: minimum"],
        '{"n":5,"unit":"1"}': ["$.n: exclusiveMaximum", "$.unit: enum"],
        '{"n":"9","code":"b"}': ["$.n: type", "$.code: anyOf"],
        '{"tags":["a",1,"b"]}': [
            "$.tags: maxItems",
            "$.tags[]: minLength",
            "$.tags[]: type",
        ],
        '{"more":{"x":true}}': ["$.more: required id", "$.more.*: type"],
    }
    json_df = create_local_dataframe(spark, zip(cases), "json string")
    assert (
        dict(
            json_df.select(
                "json", find_violations(F.parse_json("json"), schema)
            ).collect()
        )
        == cases
    )
    with pytest.raises(ValueError, match="oneOf"):
        find_violations(F.parse_json("json"), {"oneOf": []})
