"""Map denormalised customer rows to entities using column expressions.

Numbers and timestamps are parsed according to their column's data type, so the same mapping
supports typed tables, warehouse tables that use doubles, and connectors that send strings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from entiloom.feeds.mapping import ValidationCheck, first_failure, with_mapped_columns
from entiloom.functions.numbers import truncate_to_long, to_number
from entiloom.functions.times import iso_millis, to_instant

# Entity subtype and source system name for customers.
SUBTYPE = "customer"
SOURCE = "tpch"


def map_customers(rows: DataFrame) -> DataFrame:
    """Map customer rows to entities. Strings are not trimmed, and nulls are kept as JSON nulls."""
    return with_mapped_columns(
        _with_parsed_columns(rows),
        subtype=lit(SUBTYPE),
        source=lit(SOURCE),
        source_ref=col("c_custkey"),
        canonical_name=col("c_name"),
        context=_build_context_columns(),
        checks=_build_validation_checks(rows),
    )


def extract_customer_fields(rows: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the valid rows with their context fields as typed columns.

    ``changed_at`` is the source update timestamp with microsecond precision.
    """
    fields = {
        name: value
        for dimension in _build_context_columns().values()
        for name, value in dimension.items()
    }
    is_valid = first_failure(
        _build_validation_checks(rows), lambda check: check.field
    ).isNull()
    return (
        _with_parsed_columns(rows)
        .filter(is_valid)
        .select(
            *passthrough_cols,
            fields.pop("custkey").alias("source_ref"),
            fields.pop("customer_name").alias("canonical_name"),
            *(value.alias(name) for name, value in fields.items()),
            "changed_at",
        )
    )


def _with_parsed_columns(rows: DataFrame) -> DataFrame:
    """Add parsed numeric and timestamp columns. Unparseable values become null."""

    def parse_column(parser, name: str) -> Column:
        return parser(col(name), rows.schema[name].dataType)

    null_timestamp = lit(None).cast("timestamp")
    parsed_cols = {
        "balance": parse_column(to_number, "c_acctbal"),
        "orders_reported": parse_column(to_number, "order_count"),
        "spend": parse_column(to_number, "total_orderprice"),
        "changed_at": (
            parse_column(to_instant, "updated_at")
            if "updated_at" in rows.columns
            else null_timestamp
        ),
        "last_ordered_at": parse_column(to_instant, "last_order_date"),
    }
    return rows.withColumns(parsed_cols).withColumn(
        "orders_placed", truncate_to_long(col("orders_reported"))
    )


def _build_validation_checks(rows: DataFrame) -> list[ValidationCheck]:
    """Build the row validation checks in priority order; only the first failure is reported."""
    conditions = [
        ("c_custkey", "c_custkey IS NULL", "is missing"),
        ("c_name", "coalesce(c_name, '') = ''", "is missing"),
        ("c_acctbal", "balance IS NULL", "is not a finite number"),
        ("order_count", "orders_reported IS NULL", "is not a finite number"),
        ("total_orderprice", "spend IS NULL", "is not a finite number"),
        ("updated_at", "changed_at IS NULL", "is not a time"),
        (
            "last_order_date",
            "last_order_date IS NOT NULL AND last_ordered_at IS NULL",
            "is not a time",
        ),
    ]
    return [
        ValidationCheck(field, expr(condition), message)
        for field, condition, message in conditions
        if field in rows.columns
    ]


def _build_context_columns() -> dict[str, dict[str, Column]]:
    return {
        "attributes": {
            "custkey": col("c_custkey").cast("string"),
            "phone": col("c_phone"),
            "street_address": col("c_address"),
            "comment": col("c_comment"),
        },
        "measures": {
            "account_balance_usd": col("balance"),
            "order_count": col("orders_placed"),
            "lifetime_spend_usd": col("spend"),
        },
        "actors": {"customer_name": col("c_name")},
        "temporals": {
            "source_updated_at": iso_millis(col("changed_at")),
            "last_order_at": iso_millis(col("last_ordered_at")),
        },
        "locations": {
            "nation_key": col("n_nationkey"),
            "nation": col("n_name"),
            "region": col("r_name"),
        },
        "intents": {"market_segment": col("c_mktsegment")},
        "processes": {
            "activity_state": expr("if(orders_placed > 0, 'active', 'prospect')"),
            "order_count": col("orders_placed"),
        },
    }
