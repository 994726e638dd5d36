"""Extract members from JSON strings in the JVM using Spark's VARIANT type.

The accessors are strictly typed: the string "5" is not a number and the number 5 is not a string.
Spark's parser fails on deep nesting and long numbers, and rounds numbers in scientific notation.
The few documents affected are normalized in Python first so that the accessors return exact
results.
"""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    expr,
    json_array_length,
    lit,
    octet_length,
    replace,
    rint,
    schema_of_variant,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from entiloom.functions import trees
from entiloom.functions.arrow import values_of

OBJECT = "map<string, variant>"
ARRAY = "array<variant>"
# Maximum depth at which members can be read. Deeper content only has to be valid JSON.
MAX_PARSE_DEPTH = 100

# Matches the end of a number that has an exponent or exceeds the maximum decimal precision.
_INEXACT_NUMBER = r"\d(?:[eE][+-]?\d++\s*+(?:[,\]}]|\z)|[\d.]{38})"
# Maps the first three letters of a scalar VARIANT's Spark type to its JSON type name.
_SCALAR_TYPES = {
    "STR": "string",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "BOO": "boolean",
    "VOI": "null",
}


def read_json(
    text: Column | str, as_type: str = "variant", keep_fractions: bool = False
) -> Column:
    """Parse JSON of any depth as ``as_type``, returning null for invalid JSON or a type mismatch.

    A number that does not fit in a decimal is rounded to the nearest double, which may drop its
    fractional part. With ``keep_fractions``, such non-integers become 0.5 so that type checks still work.
    """
    return parse_json_native(normalize_for_parser(text, keep_fractions), as_type)


def parse_json_native(text: Column | str, as_type: str = "variant") -> Column:
    """Like :func:`read_json`, but JVM-only, for input known not to need :func:`normalize_for_parser`."""
    # Spark ignores trailing content after a complete value. No trailing content is valid inside both an
    # array and an object, so check both. The array check only needs a lightweight scan.
    is_single_value = json_array_length(concat(lit("["), text, lit("]"))) == 1
    wrapped_json = when(is_single_value, concat(lit('[[{"root":'), text, lit("}]]")))
    return try_variant_get(try_parse_json(wrapped_json), "$[0][0].root", as_type)


def normalize_for_parser(text: Column | str, keep_fractions: bool = False) -> Column:
    """Normalize JSON so that Spark parses it correctly. Only documents that need it are sent to Python."""

    def normalize_batch(documents: pa.Array) -> pa.Array:
        def normalize_document(text: str) -> str:
            return trees.render(
                trees.clamp_to_limits(
                    trees.parse(text), MAX_PARSE_DEPTH, keep_fractions
                )
            )

        return pa.array(
            [text and normalize_document(text) for text in values_of(documents)],
            pa.string(),
        )

    text = col(text) if isinstance(text, str) else text
    bracket_count = octet_length(text) - octet_length(
        replace(replace(text, lit("{")), lit("["))
    )
    needs_normalization = (bracket_count > MAX_PARSE_DEPTH) | text.rlike(
        _INEXACT_NUMBER
    )
    return coalesce(
        arrow_udf(normalize_batch, "string")(when(needs_normalization, text)), text
    )


def member(value: Column | str, path: str, as_type: str = "variant") -> Column:
    """Return the member at a dotted path, or null if it is missing."""
    return try_variant_get(value, f"$.{path}", as_type)


def json_type(value: Column) -> Column:
    """Return 'string', 'number', 'boolean', 'null', 'array' or 'object' without inspecting nested values."""
    type_names = expr(
        f"map({', '.join(f'{k!r}, {v!r}' for k, v in _SCALAR_TYPES.items())})"
    )
    return (
        when(value.try_cast("struct<>").isNotNull(), "object")
        .when(value.try_cast("array<struct<>>").isNotNull(), "array")
        .otherwise(try_element_at(type_names, schema_of_variant(value).substr(1, 3)))
    )


def as_string(value: Column) -> Column:
    """Return the content of a JSON string, or null for any other type."""
    return when(json_type(value) == "string", value.cast("string"))


def as_strings(value: Column) -> Column:
    """Apply :func:`as_string` to each element of a JSON array. Return null for any other type."""
    return transform(value.try_cast(ARRAY), as_string)


def is_number(value: Column) -> Column:
    """Check whether the value is a JSON number."""
    return json_type(value) == "number"


def as_number(value: Column, as_type: str = "double") -> Column:
    """Cast a JSON number to ``as_type``. Return null on overflow or for any other type."""
    return when(is_number(value), value.try_cast(as_type))


def is_whole_number(value: Column) -> Column:
    """Check whether the value is an integer-valued JSON number, including forms such as 3.0 and 3e2."""
    spark_type = schema_of_variant(value)
    double_value = value.try_cast("double")
    return (
        when(~is_number(value), False)
        .when(spark_type == "DOUBLE", double_value == rint(double_value))
        .otherwise(spark_type.rlike(r"^(BIGINT|DECIMAL\(\d+,0\))"))
    )


def as_long(value: Column) -> Column:
    """Cast an integer-valued JSON number to a 64-bit long. Return null on overflow or for any other value."""
    return when(is_whole_number(value), value.try_cast("bigint"))
