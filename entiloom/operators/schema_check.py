"""Validate context documents against the declared schema of their subtype."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    create_map,
    flatten,
    is_variant_null,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    struct,
    when,
)

from entiloom.functions.members import OBJECT, is_whole_number, json_type, read_json
from entiloom.functions.times import is_zoned_datetime
from entiloom.functions.trees import ROOT_PATH
from entiloom.operators.sizing import broadcast_if_small

_PLAIN_TYPES = ("string", "number", "boolean", "object", "array")


def with_violations(df: DataFrame, context_fields: DataFrame) -> DataFrame:
    """Add a ``violations`` array of the distinct ``(path, violation)`` structs for each row's context.

    A violation is 'not_object', 'unexpected', 'missing', 'null_value', 'wrong_type' or
    'not_allowed'. Only dimensions and their direct fields are validated, not nested values. The
    array is null for a subtype without a declared schema. The schema is joined in as one nested map
    per subtype and broadcast when small, which avoids shuffling the documents.
    """
    dimension_violations = map_zip_with(
        read_json("context", OBJECT, keep_fractions=True), "rules", _check_dimension
    )
    distinct_violations = array_distinct(
        array_compact(flatten(map_values(dimension_violations)))
    )
    violations = coalesce(
        distinct_violations, array(_violation_struct(lit(ROOT_PATH), "not_object"))
    )
    return df.join(
        broadcast_if_small(_build_field_rules(context_fields)), "subtype", "left"
    ).select(
        *df.columns, when(col("rules").isNotNull(), violations).alias("violations")
    )


def apply_schema_changes(context_fields: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the field declarations in ``changes`` into the declared schema."""
    return context_fields.join(
        changes, ["subtype", "dimension", "field_name"], "left_anti"
    ).unionByName(changes)


def _build_field_rules(context_fields: DataFrame) -> DataFrame:
    """Build one nested map per subtype: dimension -> field name -> validation rule."""
    rule = struct("field_type", "is_required", "is_nullable", "allowed_values")
    return (
        context_fields.groupBy("subtype", "dimension")
        .agg(map_from_entries(collect_set(struct("field_name", rule))).alias("fields"))
        .groupBy("subtype")
        .agg(
            map_from_entries(collect_list(struct("dimension", "fields"))).alias("rules")
        )
    )


def _check_dimension(dimension: Column, value: Column, declared: Column) -> Column:
    fields = coalesce(value.try_cast(OBJECT), create_map().cast(OBJECT))
    field_violations = map_zip_with(
        fields,
        declared,
        lambda name, field, rule: _check_field(
            concat(dimension, lit("."), name), field, rule
        ),
    )
    is_non_object = value.isNotNull() & value.try_cast("struct<>").isNull()
    dimension_violation = when(
        is_non_object, _violation_struct(dimension, "not_object")
    )
    return when(
        declared.isNull(), array(_violation_struct(dimension, "unexpected"))
    ).otherwise(array_append(map_values(field_violations), dimension_violation))


def _check_field(path: Column, value: Column, rule: Column) -> Column:
    """Return the field's first violation, or null if it is valid. A missing field has a null ``value``."""
    is_allowed = array_contains(
        array_compact(rule["allowed_values"]), value.cast("string")
    )
    return (
        when(rule.isNull(), _violation_struct(path, "unexpected"))
        .when(
            value.isNull(),
            when(rule["is_required"], _violation_struct(path, "missing")),
        )
        .when(
            is_variant_null(value),
            when(~rule["is_nullable"], _violation_struct(path, "null_value")),
        )
        .when(
            ~_has_type(value, rule["field_type"]), _violation_struct(path, "wrong_type")
        )
        .when(~is_allowed, _violation_struct(path, "not_allowed"))
    )


def _has_type(value: Column, field_type: Column) -> Column:
    return (
        when(field_type.isin(*_PLAIN_TYPES), json_type(value) == field_type)
        .when(field_type == "integer", is_whole_number(value))
        .when(field_type == "datetime", is_zoned_datetime(value.cast("string")))
        .otherwise(True)
    )


def _violation_struct(path: Column, violation: str) -> Column:
    return struct(path.alias("path"), lit(violation).alias("violation"))
