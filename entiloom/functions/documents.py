"""Compare, merge and flatten JSON string columns with arbitrary nesting.

Numbers have arbitrary precision, key order is ignored, and invalid JSON is treated as JSON null.
SQL null represents a missing document. To extract individual members, prefer
:mod:`entiloom.functions.members`, which parses in the JVM.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, nvl, when

from entiloom.functions import trees
from entiloom.functions.arrow import values_of

_FACT_FIELDS = ("dimension", "path", "value_type", "value_text")


def canonicalize(document: Column | str, member: str | None = None) -> Column:
    """Return canonical JSON, which is identical for two documents if and only if they are equal by value.

    If ``member`` is given, return only that top-level member, or null if it is missing.
    """

    def canonicalize_document(text: str | None) -> str | None:
        if text is None:
            return None
        tree = trees.parse(text)
        if member is None:
            return trees.render(tree)
        return (
            trees.render(tree[member])
            if type(tree) is dict and member in tree
            else None
        )

    def canonicalize_batch(documents: pa.Array) -> pa.Array:
        return pa.array(
            list(map(canonicalize_document, values_of(documents))), pa.string()
        )

    return arrow_udf(canonicalize_batch, "string")(document)


def canonicalize_unless(is_canonical: Column | str, document: str) -> Column:
    """Like :func:`canonicalize`, but avoid sending documents already marked as canonical to Python."""
    return coalesce(
        canonicalize(when(~nvl(is_canonical, lit(False)), col(document))), document
    )


def extract_member_strings(document: Column | str, names: Sequence[str]) -> Column:
    """Extract the named top-level members as an array of strings.

    Strings are unquoted, nulls stay null, and other values are serialized as canonical JSON.
    """

    def to_string(value: trees.Tree) -> str | None:
        return (
            None
            if value is None
            else trees.storable(value) if type(value) is str else trees.render(value)
        )

    def extract_batch(documents: pa.Array) -> pa.Array:
        objects = (
            tree if type(tree := trees.parse(text or "")) is dict else {}
            for text in values_of(documents)
        )
        return pa.array(
            [[to_string(obj.get(name)) for name in names] for obj in objects],
            pa.list_(pa.string()),
        )

    return arrow_udf(extract_batch, "array<string>")(document)


def deep_merge(left: Column | str, right: Column | str) -> Column:
    """Deep-merge ``right`` into ``left`` and return canonical JSON.

    Objects are merged key by key. A scalar, an array or an explicit JSON null replaces the
    entire left value. If one side is SQL null, the result is the other side.
    """
    return arrow_udf(_deep_merge, "string")(left, right)


def changed_paths(left: Column | str, right: Column | str) -> Column:
    """Return the dotted paths where two documents differ, depth first with keys sorted by code point.

    Arrays are compared as single values, and a key present on only one side counts as one difference.
    If the documents differ and either is missing or is not an object, the only path is ``$``.
    """
    return arrow_udf(_changed_paths, "array<string>")(left, right)


def effective_changes(left: Column | str, right: Column | str) -> Column:
    """Return the paths that merging ``right`` into ``left`` would change, or null if either is missing."""
    return arrow_udf(_effective_changes, "array<string>")(left, right)


def extract_facts(document: Column | str) -> Column:
    """Flatten a document into an array of ``(dimension, path, value_type, value_text)``, one per leaf.

    Arrays, empty objects and JSON nulls also count as leaves. ``dimension`` is the path's first key.
    """
    fields = ", ".join(f"{name}: string" for name in _FACT_FIELDS)
    return arrow_udf(_extract_facts, f"array<struct<{fields}>>")(document)


def _deep_merge(lefts: pa.Array, rights: pa.Array) -> pa.Array:
    def merge_pair(left: str | None, right: str | None) -> str | None:
        if right is None:
            return None if left is None else trees.render(trees.parse(left))
        return trees.render(trees.merge(left and trees.parse(left), trees.parse(right)))

    return pa.array(
        list(map(merge_pair, values_of(lefts), values_of(rights))), pa.string()
    )


def _changed_paths(lefts: pa.Array, rights: pa.Array) -> pa.Array:
    def diff_pair(left: str | None, right: str | None) -> list[str]:
        if left == right:
            return []
        if left is None or right is None:
            return [trees.ROOT_PATH]
        return trees.changed_paths(trees.parse(left), trees.parse(right))

    return pa.array(
        list(map(diff_pair, values_of(lefts), values_of(rights))), pa.list_(pa.string())
    )


def _effective_changes(lefts: pa.Array, rights: pa.Array) -> pa.Array:
    def diff_after_merge(left: str | None, right: str | None) -> list[str] | None:
        if left is None or right is None:
            return None
        before = trees.parse(left)
        return trees.changed_paths(before, trees.merge(before, trees.parse(right)))

    return pa.array(
        list(map(diff_after_merge, values_of(lefts), values_of(rights))),
        pa.list_(pa.string()),
    )


def _extract_facts(documents: pa.Array) -> pa.Array:
    def build_fact(dimension: str | None, path: str, value: trees.Tree) -> tuple:
        if type(value) is str:
            text = trees.storable(value)
        else:
            text = None if value is None else trees.render(value)
        return dimension, trees.storable(path), trees.TYPE_NAMES[type(value)], text

    def flatten(tree: trees.Tree) -> list[tuple]:
        if type(tree) is not dict or not tree:
            return [build_fact(None, trees.ROOT_PATH, tree)]
        return [
            build_fact(dimension, path, value)
            for dimension, subtree in zip(map(trees.storable, tree), tree.values())
            for path, value in trees.leaves(subtree, dimension)
        ]

    facts = [
        None if text is None else flatten(trees.parse(text))
        for text in values_of(documents)
    ]
    return pa.array(
        facts, pa.list_(pa.struct([(name, pa.string()) for name in _FACT_FIELDS]))
    )
