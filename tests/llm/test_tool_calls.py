"""Test tool-call linking with examples and against a row-by-row reference model. All chat turns are synthetic."""

import json
from random import Random

import pytest
from pyspark.sql.functions import array_sort, col, parse_json

from entiloom.llm import topological
from entiloom.llm.tool_calls import link_tool_calls
from entiloom.llm.tool_schemas import find_violations
from entiloom.operators import skew
from tests.llm import tool_model
from tests.llm.corpora import with_conflicting_columns
from tests.support import awkward, model
from tests.support.compare import assert_rows_equal, collect_tuples

LOG_SCHEMA = "conv_id long, turn long, role string, text string"
NESTED_SCHEMA = {
    "type": "object",
    "description": "A schema that uses every keyword.",
    "required": ["a"],
    "properties": {
        "a": {
            "type": ["integer", "string", "object"],
            "minimum": 1,
            "exclusiveMaximum": 100,
            "minLength": 1,
            "required": ["b"],
        },
        "b": {
            "items": {"anyOf": [{"const": 1.0}, {"type": "null"}]},
            "minItems": 1,
            "maxItems": 1,
            "pattern": "^x",
        },
        "a.b": {
            "enum": [True, "1", {}, 2.5],
            "maximum": 2,
            "exclusiveMinimum": 0,
            "maxLength": 0,
        },
        "A": {"additionalProperties": {"type": "boolean"}},
    },
    "additionalProperties": False,
}
TOOLS = {"nested": NESTED_SCHEMA, "anything": True}


def test_links_example_conversation(spark):
    log = [
        (1, 2, "tool_result", '{"content": {"z": 1.50, "a": "é"}, "id": "b"}'),
        (
            1,
            1,
            "tool_call",
            json.dumps(
                dict(
                    id="a",
                    name="anything",
                    depends_on=["b"],
                    arguments='{"y": 1, "x": 2}',
                )
            ),
        ),
        (1, 1, "tool_call", '{"id": "b", "name": "nested", "arguments": {"a": 0}}'),
        (1, 1, "assistant", "One moment."),
        (1, 0, "user", "Hello"),
    ]
    linked_df = link_tool_calls(spark.createDataFrame(log, LOG_SCHEMA), TOOLS)
    assert collect_tuples(linked_df.orderBy("position").select("errors", "json")) == [
        ([], '{"content":"Hello","role":"user"}'),
        ([], '{"content":"One moment.","role":"assistant"}'),
        (
            ["$.a: minimum"],
            '{"arguments":{"a":0},"depends_on":[],"id":"b","name":"nested","role":"tool_call"}',
        ),
        (
            [],
            '{"content":{"a":"é","z":1.5},"id":"b","name":"nested","role":"tool_result"}',
        ),
        (
            ["no_result"],
            '{"arguments":{"x":2,"y":1},"depends_on":["b"],"id":"a","name":"anything","role":"tool_call"}',
        ),
    ]
    plan = linked_df._jdf.queryExecution().executedPlan().toString()
    assert "HashJoin" in plan and not any(
        op in plan for op in ("Python", "Arrow", "SortMergeJoin", "collect_list")
    )


@pytest.mark.parametrize(
    ("hot_rows", "row_edges"), [(2, 3), (24, 1_024), (25_000, 1_024)]
)
def test_random_log_matches_reference_model(spark, monkeypatch, hot_rows, row_edges):
    monkeypatch.setattr(skew, "HOT_ROWS", hot_rows)
    monkeypatch.setattr(topological, "ROW_EDGES", row_edges)
    rng, messages, ids = Random(1), {}, "abcdefghijkl"
    for _ in range(700):
        conv_id = rng.choice([None, *range(25)])
        turn = rng.choice([None, -3, 0, 0, 0, 0, 1, 7])
        role, call_id = rng.choice(["tool_call", "tool_result"]), rng.choice(ids)
        fields = {
            "name": rng.choice([*TOOLS, "other", None]),
            "arguments": rng.choice(
                [{"a": 1}, {"b": [2]}, '{"a": "x"}', "{cut", None, [1]]
            ),
            "content": rng.choice([None, "", "fine\n", {"b": 1, "a": [2.50]}]),
            "depends_on": rng.choices(ids, k=rng.randrange(4)),
        }
        sampled_fields = {
            name: value for name, value in fields.items() if rng.random() < 0.9
        }
        messages[conv_id, turn, role, call_id] = (
            conv_id,
            turn,
            role,
            json.dumps(sampled_fields | {"id": call_id}),
        )
    texts = [None, "", "{", "[]", '{"id": null}', 'a "b"\n' * 20_000]
    roles = [None, "user", "tool_call", "tool_result"]
    log = [
        *messages.values(),
        *((0, 0, role, text) for role in roles for text in texts),
    ]
    log += rng.choices(log, k=60)
    log_df = with_conflicting_columns(
        spark.createDataFrame(log, LOG_SCHEMA), "json", "errors", "position"
    )
    linked_df = link_tool_calls(log_df, TOOLS)
    expected = tool_model.link(log, TOOLS)
    error_codes = {
        "malformed",
        "duplicate",
        "no_result",
        "no_call",
        "unknown_tool",
        "bad_dependency",
        "cycle",
    }
    assert error_codes < {error for row in expected for error in row[5]}
    assert_rows_equal(linked_df.withColumn("errors", array_sort("errors")), expected)


def test_orders_chain_by_dependency_and_handles_empty_log(spark):
    chain = [
        (
            1,
            0,
            "tool_call",
            json.dumps({"id": str(n), "depends_on": [str(n + 1)] * (n < 7)}),
        )
        for n in range(8)
    ]
    log_df = spark.createDataFrame(chain, LOG_SCHEMA)
    assert_rows_equal(
        link_tool_calls(log_df, {}).select("position", "call_id"),
        [(7 - n, str(n)) for n in range(8)],
    )
    assert link_tool_calls(log_df.filter("false"), TOOLS).isEmpty()


def test_json_unsupported_by_variant_is_malformed(spark):
    valid_json = json.dumps("😀 \\ud800")
    lone_surrogates = json.dumps({chr(0xD800): 1, chr(0xD801): 2})
    payloads = [
        valid_json,
        lone_surrogates,
        '{"a": 1, "a": 2}',
        "[" * 5_000 + "]" * 5_000,
    ]
    log = [
        (n, 0, "tool_call", f'{{"id": 1, "name": "nested", "arguments": {text}}}')
        for n, text in enumerate(payloads)
    ]
    linked_df = link_tool_calls(spark.createDataFrame(log, LOG_SCHEMA), TOOLS)
    assert_rows_equal(
        linked_df.filter("errors = array('malformed')").select("conv_id"),
        [(1,), (2,), (3,)],
    )


def test_schema_validation_matches_reference_model(spark):
    rng = Random(2)
    texts = sorted({awkward.random_nested_json(rng) for _ in range(1_500)})
    violations_col = array_sort(find_violations(parse_json("text"), NESTED_SCHEMA))
    actual_df = spark.createDataFrame(zip(texts), "text string").select(
        "text", violations_col
    )
    assert_rows_equal(
        actual_df,
        [
            (text, sorted(tool_model.violations(model.parse_json(text), NESTED_SCHEMA)))
            for text in texts
        ],
    )
    with pytest.raises(ValueError, match="oneOf"):
        find_violations(col("any"), {"properties": {"a": {"oneOf": []}}})
