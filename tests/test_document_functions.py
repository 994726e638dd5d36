"""Example-based and property-based tests for comparing and merging JSON documents."""

import json
from functools import reduce

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from entiloom.functions import members, trees
from entiloom.functions.documents import (
    canonicalize,
    changed_paths,
    deep_merge,
    effective_changes,
    extract_facts,
)
from tests.support import model
from tests.support.compare import collect_tuples

NUMBERS = st.integers(-1, 1) | st.floats(allow_nan=False, allow_infinity=False)
SCALARS = st.none() | st.booleans() | st.text(max_size=3) | NUMBERS
JSON_VALUES = st.recursive(
    SCALARS,
    lambda children: st.dictionaries(st.sampled_from("abc"), children)
    | st.lists(children, max_size=2),
    max_leaves=8,
)
JSON_TREES = JSON_VALUES.map(lambda value: trees.parse(json.dumps(value)))

# Each case is (left, right, expected merge result, expected changed paths).
MERGE_CASES = [
    ('{"m":{"x":1,"y":2}}', '{"m":{"y":3}}', '{"m":{"x":1,"y":3}}', ["m.x", "m.y"]),
    ('{"m":{"x":1}}', '{"m":{"x":null}}', '{"m":{"x":null}}', ["m.x"]),
    ('{"m":1}', '{"m":{"a":1}}', '{"m":{"a":1}}', ["m"]),
    ('{"m":{"a":1}}', '{"m":1}', '{"m":1}', ["m"]),
    ('{"k":[1]}', '{"k":[2]}', '{"k":[2]}', ["k"]),
    ('{"x":1}', '{"x":1.0}', '{"x":1}', []),
    ('{"x":1}', '{"x":true}', '{"x":true}', ["x"]),
    (
        '{"x":9007199254740992}',
        '{"x":9007199254740993}',
        '{"x":9007199254740993}',
        ["x"],
    ),
    ("{}", '{"gone":null}', '{"gone":null}', ["gone"]),
    (
        '{"a.b":1,"a":{"b":1}}',
        '{"a.b":2,"a":{"b":2}}',
        '{"a":{"b":2},"a.b":2}',
        ["a.b", "a.b"],
    ),
    ("{}", "{}", "{}", []),
    ("[1]", '{"a":1}', '{"a":1}', ["$"]),
    ("null", "not JSON", "null", []),
    (None, '{"a":1}', '{"a":1}', ["$"]),
    ('{"a": 1}', None, '{"a":1}', ["$"]),
    (None, None, None, []),
]


def test_deep_merge_and_changed_paths_on_arbitrary_columns(spark):
    pairs_df = spark.createDataFrame(
        [case[:2] for case in MERGE_CASES], "old string, new string"
    )
    assert (
        collect_tuples(
            pairs_df.select("*", deep_merge("old", "new"), changed_paths("old", "new"))
        )
        == MERGE_CASES
    )


def test_effective_changes_ignores_omitted_keys(spark):
    pairs_df = spark.createDataFrame(
        [('{"a":1,"b":2}', '{"b":2}'), ('{"a":1}', '{"b":2}'), (None, "{}")],
        ["old", "new"],
    )
    assert collect_tuples(pairs_df.select(effective_changes("old", "new"))) == [
        ([],),
        (["b"],),
        (None,),
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "[1.0, 2.50, 1e2, 1E-7, -0, -0.0, 0e5, 100]",
            "[1,2.5,100,0.0000001,0,0,0,100]",
        ),
        ("1" * 5_000 + ".50", "1" * 5_000 + ".5"),
        ("[1.50e999999, 15e999998]", "[1.5e+999999,1.5e+999999]"),
        ('{"😀": 1, "\\uffff": 2, "a": 3, "B": 4}', '{"B":4,"a":3,"￿":2,"😀":1}'),
        ('"\\u001f\\u0008\\/\\u00e9\\\\u001f"', '"\\u001F\\b/é\\\\u001f"'),
        ('"\\ud800"', '"\\ud800"'),
        ("NaN", "null"),
        ('{"a": 1} tail', "null"),
        ("", "null"),
    ],
    ids=lambda text: ascii(text[:20]),
)
def test_renders_canonical_json(text, expected):
    assert trees.render(trees.parse(text)) == expected


@pytest.mark.parametrize("depth", [300, 950, 12_000])
def test_handles_deeply_nested_documents(spark, depth):
    def nest_json(inner_json):
        return '{"k":' * depth + inner_json + "}" * depth

    pair_df = spark.createDataFrame(
        [(nest_json('{"a": 1.0}'), nest_json('{"b": 2}'))], ["old", "new"]
    )
    result_df = pair_df.select(
        canonicalize("old"),
        deep_merge("old", "new"),
        changed_paths("old", "new"),
        extract_facts("new")["path"],
    )
    prefix = "k." * depth
    assert collect_tuples(result_df) == [
        (
            nest_json('{"a":1}'),
            nest_json('{"a":1,"b":2}'),
            [prefix + "a", prefix + "b"],
            [prefix + "b"],
        )
    ]


@given(JSON_VALUES)
def test_canonical_json_matches_reference_model(value):
    text = json.dumps(value)
    assert trees.render(trees.parse(text)) == model.canonical(model.parse_json(text))


@given(JSON_TREES, JSON_TREES)
def test_merge_is_idempotent(left, right):
    merged = trees.merge(left, right)
    assert trees.merge(merged, right) == trees.merge(merged, merged) == merged


@given(JSON_TREES, JSON_TREES)
def test_has_changed_paths_iff_canonical_json_differs(left, right):
    assert bool(trees.changed_paths(left, right)) == (
        trees.render(left) != trees.render(right)
    )


@given(JSON_TREES, st.lists(JSON_TREES, min_size=1, max_size=5))
def test_mask_and_patch_match_sequential_merge(base, updates):
    mask = reduce(trees.overwritten, updates, {})
    patch = reduce(trees.merge, updates)
    assert reduce(trees.merge, [mask, patch], base) == reduce(
        trees.merge, updates, base
    )


@given(JSON_TREES, JSON_TREES, st.lists(JSON_TREES, max_size=3))
def test_dropping_earlier_duplicate_preserves_merge_result(
    base, duplicate, intervening_updates
):
    later_updates = [*intervening_updates, duplicate]
    assert reduce(trees.merge, [duplicate, *later_updates], base) == reduce(
        trees.merge, later_updates, base
    )


def test_member_accessors_enforce_json_types(spark):
    cases = [
        ('"5"', "string", "5", None, None),
        ("5", "number", None, 5.0, 5),
        ("5.0", "number", None, 5.0, 5),
        ("100.00", "number", None, 100.0, 100),
        ("5.5", "number", None, 5.5, None),
        ("5e2", "number", None, 500.0, 500),
        ("9007199254740993", "number", None, 9007199254740992.0, 9007199254740993),
        ("9007199254740993e0", "number", None, 9007199254740992.0, 9007199254740993),
        ("5." + "0" * 1_500, "number", None, 5.0, 5),
        ("5." + "0" * 1_500 + "1", "number", None, 5.0, None),
        ("1" + "0" * 1_500, "number", None, float("inf"), None),
        ("-25e-301", "number", None, -2.5e-300, None),
        ("[" * 2_000 + "]" * 2_000, "array", None, None, None),
        ("true", "boolean", None, None, None),
        ("null", "null", None, None, None),
        ('["5"]', "array", None, None, None),
        ("{}", "object", None, None, None),
        ("5 5", None, None, None, None),
        ("5, 5", None, None, None, None),
        ('5, "a": 5', None, None, None, None),
        ("5] 5", None, None, None, None),
        ("5}]]", None, None, None, None),
    ]
    value = members.read_json("text")
    accessors = (
        members.json_type,
        members.as_string,
        members.as_number,
        members.as_long,
    )
    input_df = spark.createDataFrame([case[:1] for case in cases], ["text"])
    assert (
        collect_tuples(
            input_df.select(col("text"), *(accessor(value) for accessor in accessors))
        )
        == cases
    )
