"""Test chat formatting against hand-computed records. All turns and tool calls are synthetic."""

import json
from graphlib import TopologicalSorter
from random import Random

import pytest
from pyspark.sql.functions import col, expr, lit

from equisift.errors import SettingsError
from equisift.llm import chat, queries
from equisift.llm.chat import format_conversations
from equisift.llm.tool_calls import (
    canonical_json,
    parse_tool_calls,
    parse_schema,
    iter_schema_violations,
)
from tests.llm.corpora import LONG_TEXT, read_sample_rows
from tests.support import as_if_large, collect_by_key, make_df

BASIC_TURN_SCHEMA = "conv_id long, turn long, role string, text string"
TOOL_TURN_SCHEMA = BASIC_TURN_SCHEMA + ", tool_calls string, tool_call_id string"
TOOLS = {
    "add": {
        "type": "object",
        "properties": {"a": {"type": "integer"}, "b": {"type": "number", "minimum": 0}},
        "additionalProperties": False,
    }
}


def make_tool_calls(*specs):
    """Build a JSON list of `add` calls. Each spec is a call id followed by its dependency ids."""
    return json.dumps(
        [{"id": call_id, "name": "add", "depends_on": deps} for call_id, *deps in specs]
    )


NESTED_CALL = {
    "function": {"arguments": '{"b": 2.50, "a": 1.0}', "name": "add"},
    "id": 7,
}
INVALID_CALLS = [
    {"id": "a", "name": "sub"},
    {"id": "b", "name": "add", "arguments": {"b": -1}},
]
ROWS = [
    (1, 0, " User", 'Say "hi"\n\x1f é'),
    (1, 2, "assistant", None, json.dumps(NESTED_CALL)),
    (1, 1, "tool", "3.5", None, "7"),
    (2, 0, "assistant", "plan", make_tool_calls("dbc", "cb", "b", "a")),
    *(
        (2, turn, "tool", name.upper(), None, name)
        for turn, name in enumerate("dcab", 1)
    ),
    (2, 9, "assistant", "more", make_tool_calls("ed")),
    (2, 10, "tool", "E", None, "e"),
    (3, 0, "assistant", "", make_tool_calls("xy", "yx", "zq", "wv")),
    (3, 1, "assistant", "", make_tool_calls("v", "v")),
    (3, 2, "tool", "first", None, "v"),
    (3, 3, "tool", "second", None, "v"),
    (3, 4, "tool", "of another conversation", None, "a"),
    (3, 5, "tool", None, None, None),
    (4, 0, "assistant", "", json.dumps(INVALID_CALLS)),
    (4, 1, "assistant", "", "[{cut off"),
    (None, None, None, None),
    (None, 5, "user", LONG_TEXT),
    (None, 5, "user", LONG_TEXT),
]


@pytest.fixture(scope="module")
def records(spark):
    conflicting_columns = dict.fromkeys(["place", "order", "part"], lit(1))
    turns = make_df(spark, TOOL_TURN_SCHEMA, ROWS).withColumns(conflicting_columns)
    with as_if_large(spark):
        return collect_by_key(format_conversations(turns, TOOLS), "conv_id")


def parse_messages(row):
    return json.loads(row.record)["messages"]


def test_record_is_canonical_json_with_result_after_call(records):
    assert records[1][1:] == (
        0,
        4,
        1,
        1,
        [],
        '{"messages":[{"content":"Say \\"hi\\"\\n\\u001f é","role":"user"},'
        '{"content":"","role":"assistant"},'
        '{"arguments":{"a":1,"b":2.5},"depends_on":[],"id":"7","name":"add","role":"tool_call"},'
        '{"content":"3.5","id":"7","name":"add","role":"tool"}]}',
    )


def test_orders_calls_after_dependency_results(records):
    order = [
        message.get("content", message.get("id"))
        for message in parse_messages(records[2])
    ]
    assert order == ["plan", "b", "a", "B", "A", "c", "C", "d", "D", "more", "e", "E"]
    assert records[2].problems == []


def test_reports_invalid_calls_and_references_without_dropping_messages(records):
    assert records[3].problems == [
        "dependency_cycle",
        "duplicate_id",
        "duplicate_result",
        "missing_result",
        "orphan_result",
        "unmet_dependency",
    ]
    assert records[3][2:5] == (12, 6, 4)
    assert records[4].problems == [
        "invalid_arguments: $.b minimum",
        "malformed_call",
        "missing_result",
        "unknown_tool",
    ]


def test_preserves_null_and_duplicate_rows_in_order(records):
    long_msg = {"content": LONG_TEXT, "role": "user"}
    unknown_msg = {"content": "", "role": "unknown"}
    assert parse_messages(records[None]) == [long_msg, long_msg, unknown_msg]


def test_splits_long_conversation_without_tool_columns(spark):
    turns = make_df(
        spark, BASIC_TURN_SCHEMA, [(n // 25, n, "user", str(n)) for n in range(35)]
    )
    parts = sorted(format_conversations(turns, {}, messages_per_record=10).collect())
    assert [row[:3] for row in parts] == [(0, 0, 10), (0, 1, 10), (0, 2, 5), (1, 0, 10)]
    contents = [message["content"] for row in parts for message in parse_messages(row)]
    assert contents == [str(n) for n in range(35)]


def test_splits_at_exchange_boundaries_and_byte_limit(spark):
    rows = [(1, n, "user", "hello") for n in range(3)] + [(1, 9, "user", "thanks")]
    rows += [
        (1, 3, "assistant", "", make_tool_calls("a")),
        (1, 4, "tool", "A", None, "a"),
    ]
    rows += [(2, n, "user", "x" * 990) for n in range(3)]
    rows += [(3, 0, "assistant", "", make_tool_calls("a"))]
    rows += [(3, n, "tool", "A", None, "a") for n in range(6)]
    parts = sorted(
        format_conversations(
            make_df(spark, TOOL_TURN_SCHEMA, rows), TOOLS, 5, 1000
        ).collect()
    )
    assert [(*row[:5], "split_exchange" in row.problems) for row in parts] == [
        (1, 0, 6, 1, 1, False),
        (1, 1, 1, 0, 0, False),
        *((2, part, 1, 0, 0, False) for part in range(3)),
        (3, 0, 5, 1, 3, True),
        (3, 1, 3, 0, 3, True),
    ]


def test_topologically_sorts_random_call_graphs_across_turns(spark):
    rows, expected = [], {}
    for conv_id, rng in enumerate(map(Random, range(40))):
        call_ids = rng.sample("abcdef", 6)
        candidate_deps = {
            call_id: call_ids[: n // 2 * 2] for n, call_id in enumerate(call_ids)
        }
        deps = {
            call_id: rng.sample(ids, len(ids) // 2)
            for call_id, ids in candidate_deps.items()
        }
        turn_by_id, call_positions = {
            call_id: rng.randrange(3) for call_id in call_ids
        }, {}
        for turn in range(3):
            calls_json = make_tool_calls(
                *(
                    [call_id, *deps[call_id]]
                    for call_id in sorted(call_ids)
                    if turn_by_id[call_id] == turn
                )
            )
            rows.append((conv_id, turn, "assistant", str(turn), calls_json))
        rows += [
            (conv_id, rng.randrange(5), "tool", call_id.upper(), None, call_id)
            for call_id in call_ids
        ]
        for call_id in TopologicalSorter(deps).static_order():
            lower_bounds = [
                (call_positions[dep][0], call_positions[dep][1] + 1)
                for dep in deps[call_id]
            ]
            call_positions[call_id] = max([(turn_by_id[call_id], 0), *lower_bounds])
        result_positions = {
            call_id.upper(): (*pos, "result") for call_id, pos in call_positions.items()
        }
        expected[conv_id] = (
            {str(turn): (turn, -1) for turn in range(3)}
            | call_positions
            | result_positions
        )
    rows += [
        (99, 0, "assistant", "", make_tool_calls("ab")),
        (99, 1, "assistant", "", make_tool_calls("ba")),
    ]

    actual = collect_by_key(
        format_conversations(make_df(spark, TOOL_TURN_SCHEMA, rows), TOOLS), "conv_id"
    )
    assert actual.pop(99).problems == ["dependency_cycle", "missing_result"]
    for conv_id, positions in expected.items():
        order = [
            message.get("content", message.get("id"))
            for message in parse_messages(actual[conv_id])
        ]
        assert [positions[name] for name in order] == sorted(positions.values())
        assert actual[conv_id].problems == []


def test_query_preserves_all_turns_in_order(spark, sample_dir):
    expected = {}
    turns = read_sample_rows(
        sample_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    for conv_id, _, role, text in sorted(turns):
        expected.setdefault(conv_id, []).append({"content": text or "", "role": role})
    records = collect_by_key(queries.conversation_records(spark, sample_dir), "conv_id")
    assert {
        conv_id: parse_messages(row) for conv_id, row in records.items()
    } == expected


def test_accepts_tool_calls_as_array_of_structs(spark):
    calls_col = expr(
        "array(struct('c' AS id, 'add' AS name, struct(1 AS a) AS arguments))"
    )
    turns = make_df(spark, BASIC_TURN_SCHEMA, [(1, 0, "assistant", "")]).withColumn(
        "tool_calls", calls_col
    )
    (row,) = format_conversations(turns, TOOLS).collect()
    assert parse_messages(row)[1]["arguments"] == {"a": 1} and row.problems == [
        "missing_result"
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        format_conversations(make_df(spark, TOOL_TURN_SCHEMA, []), TOOLS).count() == 0
    )


@pytest.mark.parametrize(
    ("value", "schema", "broken"),
    [
        (True, {"type": "integer"}, ["$ type"]),
        (None, {"type": ["string", "null"]}, []),
        (True, {"enum": [1, "a"]}, ["$ enum"]),
        ("abc", {"maxLength": 2, "pattern": "^b"}, ["$ maxLength", "$ pattern"]),
        (
            [1, 9],
            {"items": {"maximum": 5}, "minItems": 3},
            ["$ minItems", "$[1] maximum"],
        ),
        (
            {"c": 1},
            {**TOOLS["add"], "required": ["a"]},
            ["$ required", "$.c not allowed"],
        ),
    ],
)
def test_validates_arguments_against_schema(value, schema, broken):
    assert list(iter_schema_violations(value, schema)) == broken


@pytest.mark.parametrize(
    "listing", ['[{"id": NaN}]', '["\\ud800"]', "[" * 100_000, "7"], ids=len
)
def test_flags_unparseable_calls_as_malformed(listing):
    assert [call["problems"] for call in parse_tool_calls(listing, TOOLS)] == [
        ["malformed_call"]
    ]


def test_rejects_unsupported_schema_keyword(spark):
    with pytest.raises(SettingsError, match="oneOf"):
        format_conversations(
            make_df(spark, TOOL_TURN_SCHEMA, []),
            {"t": {"properties": {"a": {"oneOf": []}}}},
        )


@pytest.mark.parametrize(
    ("speed", "is_valid"), [("1.0", True), ("1", True), ("true", False)]
)
def test_enum_matches_equal_int_and_float_but_not_bool(speed, is_valid):
    tools = {"play": parse_schema({"properties": {"speed": {"enum": [0.5, 1.0]}}})}
    (call,) = parse_tool_calls(
        f'[{{"id": 1, "name": "play", "arguments": {{"speed": {speed}}}}}]', tools
    )
    assert call["problems"] == ([] if is_valid else ["invalid_arguments: $.speed enum"])


@pytest.mark.parametrize(
    "broken", [{"type": "float"}, {"pattern": "("}, {"items": [True]}]
)
def test_rejects_invalid_schema_before_parsing_calls(broken):
    with pytest.raises(SettingsError):
        parse_schema({"properties": {"a": broken}})


def test_json_escaping_matches_between_spark_and_python(spark):
    rng = Random(5)
    fragments = [
        *map(chr, range(0x30)),
        *"\x7f\x85é\u2028\uffff🙂",
        *["\\", "u001F", "u000b"] * 9,
    ]
    texts = [
        None,
        "",
        *fragments,
        *("".join(rng.choices(fragments, k=8)) for _ in range(2_000)),
    ]
    df = make_df(spark, "text string", [(text,) for text in texts])
    serialized_df = df.select(
        "text", chat._to_canonical_json(role=lit("user"), content=col("text"))
    )
    expected = {
        text: canonical_json({"role": "user", "content": text}) for text in texts
    }
    assert dict(serialized_df.collect()) == expected
