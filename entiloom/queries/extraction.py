"""Queries that extract and map customer source rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit

from entiloom.feeds.customer_mapping import (
    SUBTYPE,
    extract_customer_fields,
    map_customers,
)
from entiloom.feeds.customer_routine import map_customer_row
from entiloom.feeds.customers import FEED_NAME, CustomerTables
from entiloom.feeds.mapping import apply_mapping, python_mapping
from entiloom.feeds.tables import CUSTOMER_CHANGES, CUSTOMERS, DELIVERY_FIELDS, ORDERS
from entiloom.functions.times import parse_time
from entiloom.jobs.dead_letters import quarantine
from entiloom.operators.sizing import spread
from entiloom.queries.exports import MONTH_START, create_trial_workspace
from entiloom.reports import source
from entiloom.sources.connector import ConnectorSource
from entiloom.sources.parquet_connector import ParquetConnector
from entiloom.sources.updates import apply_updates
from entiloom.store.tables import ENTITIES, RUNS, Table

UPDATED_CUSTOMERS = Table(
    CUSTOMERS.name, {**CUSTOMERS.columns, "touched": "boolean", "changed": "boolean"}
)

# Schema of the customer context fields that some jobs expose as columns.
CONTEXT_SCHEMA = """
    measures struct<account_balance_usd: double, order_count: bigint, lifetime_spend_usd: double>,
    temporals struct<source_updated_at: string, last_order_at: string>,
    locations struct<nation: string, region: string>,
    intents struct<market_segment: string>,
    processes struct<activity_state: string>"""


def extract_customer_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return all customers with a known nation and region, joined with their order aggregates."""
    tables = CustomerTables.load(spark, folder)
    return tables.denormalise(tables.customers)


def extract_changed_window(
    spark: SparkSession,
    folder: str,
    since: str = MONTH_START,
    until: str = "2026-04-08T02:00:00Z",
) -> DataFrame:
    """Return the customers that changed between ``since`` (exclusive) and ``until`` (inclusive)."""
    return CustomerTables.load(spark, folder).changed_between(since, until)


def extract_with_order_changes(
    spark: SparkSession, folder: str, since: str = MONTH_START
) -> DataFrame:
    """Return the customers whose own row or any of whose orders changed after ``since``."""
    return CustomerTables.load(spark, folder).changed_with_orders(since)


def extract_by_custom_connector(
    spark: SparkSession, folder: str, since: str = MONTH_START
) -> DataFrame:
    """Read the orders changed after ``since`` through a custom connector, partitioned by priority."""
    orders = ConnectorSource(
        spark, ParquetConnector(ORDERS, ORDERS.path_in(folder), "o_orderpriority")
    )
    watermark = parse_time(lit(orders.watermark()).cast("string"))
    return orders.scan(since).select(
        "o_orderkey",
        "partition_key",
        "o_custkey",
        "o_totalprice",
        "o_orderdate",
        "updated_at",
        watermark.alias("source_watermark"),
    )


def source_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source rows that a load would silently drop or reject, with the reason."""
    return source.find_source_problems(CustomerTables.load(spark, folder))


def map_customer_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Map each valid customer to identity columns and a canonical context document."""
    mapped = _load_mapped_customers(spark, folder)
    return mapped.select("source_ref", "subtype", "source", "canonical_name", "context")


def map_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the connector rows that can be mapped, with their context fields as typed columns."""
    return extract_customer_fields(
        spread(CUSTOMER_CHANGES.load(spark, folder)), "feed_offset"
    ).drop("changed_at")


def quarantine_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write the connector rows that fail mapping to the dead-letter table and return them."""
    workspace = create_trial_workspace(spark, folder)
    changes = CUSTOMER_CHANGES.load(spark, folder)
    dead_letters = quarantine(
        workspace, FEED_NAME, changes, map_customers, "feed_offset", [*DELIVERY_FIELDS]
    )
    return dead_letters.selectExpr(
        "source_position AS feed_offset",
        "source_ref",
        "failed_field",
        "reason_code",
        "reason",
        "source_payload",
    )


def map_with_user_code(
    spark: SparkSession, folder: str, routine=map_customer_row
) -> DataFrame:
    """Apply the Python function ``routine`` to each connector row and report whether it raised."""
    changes = spread(CUSTOMER_CHANGES.load(spark, folder).drop("received_at"))
    mapped = apply_mapping(changes, python_mapping(routine), carry=["feed_offset"])
    return mapped.withColumn("parsed", from_json("context", CONTEXT_SCHEMA)).selectExpr(
        "feed_offset",
        "if(reason IS NULL, 'mapped', 'failed') AS status",
        "source_ref",
        "canonical_name",
        "parsed.measures.account_balance_usd",
        "parsed.measures.order_count",
        "parsed.temporals.source_updated_at",
        "parsed.processes.activity_state",
        "reason AS error",
    )


def touch_updated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Update customer contact details from the change feed, setting ``updated_at`` on each updated row."""
    columns = ["c_address", "c_phone", "c_mktsegment"]
    workspace = create_trial_workspace(spark, folder, CUSTOMERS)
    with workspace.transaction() as transaction:
        updated = apply_updates(
            transaction.before.read(CUSTOMERS),
            CUSTOMER_CHANGES.load(spark, folder),
            key="c_custkey",
            columns=columns,
            position="feed_offset",
            now=transaction.now,
        )
        transaction.rewrite(UPDATED_CUSTOMERS, updated)
    return workspace.read(UPDATED_CUSTOMERS).select(
        "c_custkey", *columns, "updated_at", "touched", "changed"
    )


def reconcile_source_and_store(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each customer name in the source or the store as missing, orphaned, stale or in sync."""
    stored_customers = ENTITIES.load(spark, folder).filter(col("subtype") == SUBTYPE)
    return source.reconcile(
        _load_mapped_customers(spark, folder), stored_customers
    ).drop("subtype")


def rows_behind_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Return late-arriving customer changes that the feed's watermark had already passed."""
    changes = CUSTOMER_CHANGES.load(spark, folder)
    return source.find_late_changes(changes, RUNS.load(spark, folder), FEED_NAME)


def _load_mapped_customers(spark: SparkSession, folder: str) -> DataFrame:
    customers = extract_customer_feed(spark, folder)
    return apply_mapping(customers, map_customers, "c_custkey").filter("reason IS NULL")
