"""Partition filters: the JSON predicate in a message that specifies which source rows to extract.

- ``{"kind": "natural", "column": C, "value": V}``: C equals V, compared as strings;
- ``{"kind": "null", "column": C}``: C is null;
- ``{"kind": "range", "column": C, "start": A, "end": B}``: A <= C < B, for JSON numbers;
- ``{"kind": "date", "column": C, "start": A, "end": B}``: A <= C < B, for timestamp strings.
"""

from collections.abc import Collection
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    expr,
    lit,
    signum,
    struct,
    to_json,
    unix_micros,
    when,
)

from entiloom.functions.members import as_number, is_number, parse_json_native
from entiloom.functions.numbers import LONG_MAX, LONG_MIN
from entiloom.functions.times import parse_time

NATURAL = "natural"
NULL = "null"
RANGE = "range"
DATE = "date"


def encode_filter(kind: str | Column, column: str, **fields: Column) -> Column:
    """Serialize a partition filter to a JSON string."""
    aliased_fields = [value.alias(name) for name, value in fields.items()]
    return to_json(
        struct(lit(kind).alias("kind"), lit(column).alias("column"), *aliased_fields)
    )


def decode_filters(
    messages: DataFrame, supported_filters: Collection[tuple[str, str]]
) -> DataFrame:
    """Parse ``source_filter``, keeping messages where it is well formed and has a supported kind and column.

    Adds ``filter_kind``, ``filter_column``, ``filter_value`` as a string, ``filter_is_number``, and
    the inclusive bounds ``range_low`` and ``range_high`` (epoch microseconds for timestamps). A null
    value or bound matches no rows.
    """
    filter_schema = "struct<kind: string, column: string, value: variant, start: variant, end: variant>"
    is_supported = expr("filter.kind || ' ' || filter.column").isin(
        *map(" ".join, supported_filters)
    )
    parsed = messages.withColumn(
        "filter", parse_json_native("source_filter", filter_schema)
    ).filter(is_supported)
    bound_exprs = ["bigint(NULL) AS range_low", "bigint(NULL) AS range_high"]
    if any(kind in (RANGE, DATE) for kind, _ in supported_filters):
        parsed_bounds = {
            "first": _parse_range_bound("filter.start"),
            "beyond": _parse_range_bound("filter.end"),
        }
        is_well_formed = (
            f"filter.kind IN ('{NATURAL}', '{NULL}') OR beyond - first IS NOT NULL"
        )
        parsed = parsed.withColumns(parsed_bounds).filter(is_well_formed)
        bound_exprs = [
            f"try_cast(greatest(first, {LONG_MIN}) AS bigint) AS range_low",
            f"try_cast(least(beyond - 1, {LONG_MAX}) AS bigint) AS range_high",
        ]
    return parsed.select(
        *messages.columns,
        expr("filter.kind AS filter_kind"),
        expr("filter.column AS filter_column"),
        expr(
            f"if(filter.kind = '{NATURAL}', string(filter.value), NULL) AS filter_value"
        ),
        is_number(col("filter.value")).alias("filter_is_number"),
        *map(expr, bound_exprs),
    )


def _parse_range_bound(column_name: str) -> Column:
    """Parse a bound, rounding up to an integer or epoch microsecond; return null if it has the wrong type."""
    bound = col(column_name)
    kind = col("filter.kind")
    overflow_sentinel = signum(as_number(bound)).cast("decimal(1)") * lit(
        Decimal(2**64)
    )
    number = coalesce(ceil(as_number(bound, "decimal(38, 18)")), overflow_sentinel)
    micros = unix_micros(parse_time(bound.cast("string")))
    return when(kind == RANGE, number).when(kind == DATE, micros)
