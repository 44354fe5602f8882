"""Hand-written test cases for linking, ordering and validating tool calls. All conversations are synthetic."""

import json
import random

import pytest

from flightmart.llm.chats import format_chats
from flightmart.llm.tool_arguments import (
    canonical_json,
    validate_calls,
    require_supported_schema,
)
from tests.builders import values
from tests.llm.corpus import EDGE_CASE_TEXTS, with_clashing_columns

MESSAGE_SCHEMA = (
    "conv_id bigint, turn bigint, role string, text string,"
    " tool_calls array<struct<id: string, name: string, arguments: string>>, tool_call_id string"
)
TOOL_SCHEMAS = {
    "free": {},
    "book": {
        "type": "object",
        "required": ["seats"],
        "additionalProperties": False,
        "properties": {
            "seats": {"type": "integer", "minimum": 1, "maximum": 9},
            "cabin": {"enum": ["first", 1]},
            "names": {
                "type": ["array", "null"],
                "maxItems": 2,
                "items": {"type": "string", "pattern": "^[A-ZÉ]"},
            },
        },
    },
}


def make_tool_call(call_id, *dependencies, name="free", arguments=None):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments
        or json.dumps([{"$ref": dep_id} for dep_id in dependencies]),
    }


def make_assistant_message(turn, *calls):
    return turn, "assistant", "", list(calls), None


def make_tool_response(turn, call_id, text="ok"):
    return turn, "tool", text, None, call_id


def run_format_chats(spark, conversations, **options):
    rows = [
        (conv_id, *message)
        for conv_id, messages in conversations.items()
        for message in messages
    ]
    random.Random(1).shuffle(rows)
    messages = with_clashing_columns(
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(2)
    )
    return (
        format_chats(messages, TOOL_SCHEMAS, **options)
        .orderBy("conv_id", "part")
        .collect()
    )


@pytest.mark.parametrize(
    ("arguments", "problem"),
    [
        ('{"seats": 9.0, "names": null, "cabin": 1}', None),
        ('{"seats": {"$ref": "earlier"}}', None),
        ('{"seats": 10}', "invalid_arguments"),
        ('{"seats": true}', "invalid_arguments"),
        ('{"seats": 1.5}', "invalid_arguments"),
        ('{"seats": 1, "cabin": true}', "invalid_arguments"),
        ('{"seats": 1, "names": ["ann"]}', "invalid_arguments"),
        ('{"seats": 1, "pets": 2}', "invalid_arguments"),
        (None, "invalid_arguments"),
        ('{"seats": 1', "malformed_arguments"),
        ('{"seats": 1, "seats": 2}', "malformed_arguments"),
        ('{"seats": NaN}', "malformed_arguments"),
        ('{"seats": 1e999}', "malformed_arguments"),
        (r'"\ud800"', "malformed_arguments"),
        pytest.param("[" * 50_000 + "]" * 50_000, "malformed_arguments", id="deep"),
    ],
)
def test_validates_arguments(arguments, problem):
    (validated_call,) = validate_calls(
        [{"id": "a", "name": "book", "arguments": arguments}], TOOL_SCHEMAS
    )
    assert validated_call["problem"] == problem


def test_rejects_unsupported_schema_keyword():
    with pytest.raises(ValueError, match="oneOf"):
        require_supported_schema({"properties": {"a": {"items": {"oneOf": []}}}})


def test_sorts_calls_topologically():
    rng = random.Random(2)
    dependencies = {
        str(index): [str(rng.randrange(index)) for _ in range(2) if index]
        for index in range(3000)
    }
    calls = [
        make_tool_call(call_id, *dependencies[call_id])
        for call_id in rng.sample(list(dependencies), len(dependencies))
    ]
    positions = {
        call["id"]: index
        for index, call in enumerate(validate_calls(calls, TOOL_SCHEMAS))
    }
    assert all(
        positions[dep_id] < positions[call_id]
        for call_id in dependencies
        for dep_id in dependencies[call_id]
    )


def test_emits_canonical_json_with_results_after_calls_in_dependency_order(spark):
    booking = make_tool_call(
        "b",
        name="book",
        arguments='{ "seats": {"$ref": "a"},\n "names": ["\\u00c9va"] }',
    )
    messages = [
        (0, "user", 'Say "hi"\n', None, None),
        *[make_tool_response(1, "b", "booked")] * 2,
        make_assistant_message(2, booking, make_tool_call("a", arguments="2.0")),
        (3, "assistant", None, None, None),
        make_tool_response(4, "a", "2"),
    ]
    first, second = run_format_chats(
        spark,
        {
            1: messages,
            2: [
                make_assistant_message(0, make_tool_call("a")),
                make_tool_response(1, "a", "elsewhere"),
            ],
        },
    )
    calls = [
        {"id": "a", "name": "free", "arguments": "2"},
        {
            "id": "b",
            "name": "book",
            "arguments": '{"names":["Éva"],"seats":{"$ref":"a"}}',
        },
    ]
    expected = [
        {"role": "user", "content": 'Say "hi"\n'},
        {"role": "assistant", "content": "", "tool_calls": calls},
        {"role": "tool", "content": "2", "tool_call_id": "a"},
        {"role": "tool", "content": "booked", "tool_call_id": "b"},
        {"role": "assistant", "content": ""},
    ]
    assert tuple(first) == (1, 0, 5, 2, [], canonical_json({"messages": expected}))
    assert (second.n_messages, second.problems) == (2, [])


def test_reports_each_problem_without_dropping_messages(spark):
    messages_by_problem = {
        "unknown_role": [(0, None, "who", None, None)],
        "missing_turn": [(None, "user", "when", None, None)],
        "unknown_tool": [
            make_assistant_message(0, make_tool_call("a", name=None), None),
            make_tool_response(1, "a"),
        ],
        "malformed_arguments": [
            make_assistant_message(0, make_tool_call("a", arguments="{")),
            make_tool_response(1, "a"),
        ],
        "invalid_arguments": [
            make_assistant_message(0, make_tool_call("a", name="book")),
            make_tool_response(1, "a"),
        ],
        "circular_reference": [
            make_assistant_message(
                0, make_tool_call("a", "b"), make_tool_call("b", "a")
            ),
            make_tool_response(1, "a"),
            make_tool_response(1, "b"),
        ],
        "unknown_reference": [
            make_assistant_message(0, make_tool_call("a", "nobody")),
            make_tool_response(1, "a"),
        ],
        "forward_reference": [
            make_assistant_message(0, make_tool_call("a", "b")),
            make_tool_response(1, "a"),
            make_assistant_message(2, make_tool_call("b")),
            make_tool_response(3, "b"),
        ],
        "missing_call_id": [make_assistant_message(0, make_tool_call(None))],
        "repeated_call_id": [
            make_assistant_message(0, make_tool_call("a")),
            make_assistant_message(1, make_tool_call("a")),
            make_tool_response(2, "a"),
        ],
        "missing_result": [
            make_assistant_message(0, make_tool_call("a")),
            make_tool_response(1, "a"),
            make_assistant_message(2, make_tool_call("b", "a")),
        ],
        "repeated_result": [
            make_assistant_message(0, make_tool_call("a")),
            make_tool_response(1, "a"),
            make_tool_response(1, "a", "again"),
        ],
        "orphan_result": [make_tool_response(0, "a"), make_tool_response(1, None)],
    }
    chats = run_format_chats(spark, dict(enumerate(messages_by_problem.values())))
    assert [(row.problems, row.n_messages) for row in chats] == [
        ([problem], len(messages)) for problem, messages in messages_by_problem.items()
    ]


def test_splits_long_conversation_with_null_id_into_parts(spark):
    texts = [*EDGE_CASE_TEXTS, *map(str, range(17))]
    messages = [(turn, "user", text, None, None) for turn, text in enumerate(texts)]
    parts = run_format_chats(spark, {None: messages}, part_messages=10)
    assert [(row.conv_id, row.part, row.n_messages) for row in parts] == [
        (None, 0, 10),
        (None, 1, 10),
        (None, 2, 5),
    ]
    contents = [
        message["content"]
        for row in parts
        for message in json.loads(row.json)["messages"]
    ]
    assert contents == [text or "" for text in texts]


def test_handles_missing_tool_columns_and_empty_input(spark):
    messages = spark.sql(
        "SELECT 1L AS conv_id, 0L AS turn, 'user' AS role, 'hi' AS text"
    )
    assert values(format_chats(messages, {}), "json") == [
        '{"messages":[{"content":"hi","role":"user"}]}'
    ]
    assert format_chats(messages.limit(0), {}).isEmpty()
