"""Compile JSON Schemas for tool arguments into column expressions over variants."""

import json
import operator
from collections.abc import Iterator, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_size,
    coalesce,
    concat,
    create_map,
    flatten,
    left,
    length,
    lit,
    map_contains_key,
    map_entries,
    parse_json,
    rint,
    size,
    to_json,
    transform,
    when,
)

Schema = Mapping[str, Any] | bool

# Maps each bound keyword to the JSON type it applies to and the comparison that detects a violation.
_BOUNDS = {
    "minimum": ("number", operator.lt),
    "maximum": ("number", operator.gt),
    "exclusiveMinimum": ("number", operator.le),
    "exclusiveMaximum": ("number", operator.ge),
    "minLength": ("string", operator.lt),
    "maxLength": ("string", operator.gt),
    "minItems": ("array", operator.lt),
    "maxItems": ("array", operator.gt),
}
KEYWORDS = frozenset(
    [
        "type",
        "enum",
        "const",
        "pattern",
        "anyOf",
        "required",
        "properties",
        "additionalProperties",
        "items",
        *_BOUNDS,
    ]
)
_ANNOTATIONS = frozenset(
    [
        "$schema",
        "$id",
        "$comment",
        "title",
        "description",
        "default",
        "examples",
        "format",
    ]
)
_TYPE_BY_FIRST_CHARACTER = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def find_violations(
    value: Column, schema: Schema, path: Column | None = None
) -> Column:
    """Return a variant's schema violations as an array of messages like ``$.stops[1].city: type``.

    A missing value has no violations. Validation keywords outside ``KEYWORDS`` raise ``ValueError``,
    so no constraint is silently ignored.
    """
    path = lit("$") if path is None else path
    empty_array = array().cast("array<string>")
    violations = [
        coalesce(check, empty_array)
        for check in _build_keyword_checks(value, schema, path)
    ]
    return when(value.isNotNull(), concat(empty_array, *violations)).otherwise(
        empty_array
    )


def _build_keyword_checks(
    value: Column, schema: Schema, path: Column
) -> Iterator[Column]:
    """Yield an array of violations for each keyword, or null if it is satisfied or does not apply."""

    def violation_if(
        condition: Column, keyword: str, error_path: Column = path
    ) -> Column:
        return when(condition, array(concat(error_path, lit(f": {keyword}"))))

    def property_path(name: Column) -> Column:
        return concat(path, lit("."), name)

    if isinstance(schema, bool):
        yield violation_if(lit(not schema), "unexpected")
        return
    if unsupported := schema.keys() - KEYWORDS - _ANNOTATIONS:
        raise ValueError(f"unsupported schema keywords: {sorted(unsupported)}")
    json_text = to_json(value)
    value_type = _json_type(json_text)
    number = value.try_cast("double")
    string = value.try_cast("string")
    items = value.try_cast("array<variant>")
    members = value.try_cast("map<string,variant>")

    if "type" in schema:
        allowed_types = (
            [schema["type"]]
            if isinstance(schema["type"], str)
            else list(schema["type"])
        )
        is_allowed_integer = (
            lit("integer" in allowed_types)
            & (value_type == "number")
            & (number == rint(number))
        )
        yield violation_if(
            ~value_type.isin(allowed_types) & ~is_allowed_integer, "type"
        )
    for keyword, allowed in ("enum", schema.get("enum")), (
        "const",
        [schema.get("const")],
    ):
        if keyword in schema:
            yield violation_if(
                ~json_text.isin(
                    [
                        to_json(parse_json(lit(json.dumps(literal))))
                        for literal in allowed
                    ]
                ),
                keyword,
            )
    operand_by_type = {
        "number": number,
        "string": length(string),
        "array": array_size(items),
    }
    for keyword, (bound_type, violates) in _BOUNDS.items():
        if keyword in schema:
            yield violation_if(
                (value_type == bound_type)
                & violates(operand_by_type[bound_type], float(schema[keyword])),
                keyword,
            )
    if "pattern" in schema:
        yield violation_if(
            (value_type == "string") & ~string.rlike(schema["pattern"]), "pattern"
        )
    if "anyOf" in schema:
        violation_counts = array(
            *(size(find_violations(value, option)) for option in schema["anyOf"])
        )
        yield violation_if(array_min(violation_counts) > 0, "anyOf")
    if "items" in schema:

        def validate_item(item: Column, index: Column) -> Column:
            return find_violations(
                item, schema["items"], concat(path, lit("["), index, lit("]"))
            )

        yield flatten(transform(items, validate_item))
    for name in schema.get("required", []):
        yield violation_if(
            ~map_contains_key(members, name), "required", property_path(lit(name))
        )
    properties = schema.get("properties", {})
    for name, subschema in properties.items():
        yield find_violations(members[name], subschema, property_path(lit(name)))
    if "additionalProperties" in schema:

        def validate_additional_property(entry: Column) -> Column:
            return find_violations(
                entry["value"],
                schema["additionalProperties"],
                property_path(entry["key"]),
            )

        additional_properties = F.filter(
            map_entries(members), lambda entry: ~entry["key"].isin(list(properties))
        )
        yield flatten(transform(additional_properties, validate_additional_property))


def _json_type(json_text: Column) -> Column:
    type_map = create_map(
        *(lit(item) for pair in _TYPE_BY_FIRST_CHARACTER.items() for item in pair)
    )
    return coalesce(type_map[left(json_text, lit(1))], lit("number"))
