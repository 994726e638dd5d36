"""Serialize typed columns to JSON strings in the JVM."""

from collections.abc import Iterator, Mapping
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    format_string,
    java_method,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegralType,
    StringType,
    VariantType,
)

from entiloom.functions import trees

Layout = Mapping[str, "Column | Layout"]

# Types that Spark's built-in JSON writer already serializes in canonical form.
_LOSSLESS_TYPES = (StringType, IntegralType, BooleanType)
_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def json_document(df: DataFrame, layout: Layout) -> Column:
    """Build a JSON object from ``layout``, a nested dict of columns from ``df``.

    Null values are written as JSON nulls. Keys are sorted once, when the expression is built, so a
    document of strings, booleans, integers and decimals is canonical without being reparsed.
    """
    fragments = _iter_json_fragments(
        layout, df.select(_as_struct(layout)).schema[0].dataType
    )
    columns = []
    for is_literal, group in groupby(
        fragments, lambda fragment: isinstance(fragment, str)
    ):
        columns += [lit("".join(group))] if is_literal else group
    return concat(*columns)


def json_value(value: Column, data_type: DataType) -> Column:
    """Serialize a single value to JSON. SQL null becomes JSON ``null``."""
    if isinstance(data_type, DecimalType) and data_type.scale > 0:
        trimmed = regexp_replace(value.cast("string"), r"\.?0+$", "")
        # Above a scale of 6, the cast may use scientific notation. VARIANT never does, but is slower.
        text = trimmed if data_type.scale <= 6 else to_json(value.cast("variant"))
        return coalesce(text, lit("null"))
    # to_json only accepts complex types, so wrap the value in an array and then strip the brackets.
    array_json = to_json(array(value), _LOSSLESS_JSON_OPTIONS)
    if isinstance(data_type, (ArrayType, VariantType)):
        return regexp_extract(array_json, r"(?s)\[(.*)\]", 1)
    text = btrim(array_json, lit("[]"))
    return (
        coalesce(_shortest(value), text) if isinstance(data_type, DoubleType) else text
    )


def json_record(*columns: Column | str) -> Column:
    """Serialize columns to a JSON object, preserving nulls and microsecond timestamp precision."""
    return to_json(struct(*columns), _LOSSLESS_JSON_OPTIONS)


def with_member(record: Column, name: str, value_json: Column) -> Column:
    """Append a member with an already serialized value to a non-empty JSON object."""
    prefix = left(record, length(record) - 1)
    return concat(prefix, lit(f",{trees.render(name)}:"), value_json, lit("}"))


def _as_struct(layout: "Layout | Column") -> Column:
    if isinstance(layout, Column):
        return layout
    return struct(*(_as_struct(layout[key]).alias(key) for key in sorted(layout)))


def _iter_json_fragments(
    layout: "Layout | Column", data_type: DataType
) -> Iterator[str | Column]:
    """Yield JSON fragments in output order, as string literals and column expressions."""
    if isinstance(layout, Column):
        yield json_value(layout, data_type)
    elif layout and all(
        isinstance(field.dataType, _LOSSLESS_TYPES) for field in data_type
    ):
        yield json_record(*(layout[key].alias(key) for key in sorted(layout)))
    else:
        yield "{"
        for index, field in enumerate(data_type):
            yield f"{',' if index else ''}{trees.render(field.name)}:"
            yield from _iter_json_fragments(layout[field.name], field.dataType)
        yield "}"


def _shortest(value: Column) -> Column:
    """Return the shortest round-trip string for a very large or very small double, otherwise null.

    Before version 19, Java prints extra digits for some values, e.g. 2e23 as 1.9999999999999998E23.
    Jackson, which ships with Spark, formats them correctly but always emits at least two digits.
    """
    magnitude = F.abs(value)
    single_digit = format_string("%.0e", value)
    formatter_class = lit("com.fasterxml.jackson.core.io.NumberOutput")
    return (
        when((magnitude == 0) | magnitude.between(1e-3, 1e15), None)
        .when(magnitude.isNull() | (magnitude >= float("inf")), None)
        .when(single_digit.try_cast("double") == value, single_digit)
        .otherwise(java_method(formatter_class, lit("toString"), value, lit(True)))
    )
