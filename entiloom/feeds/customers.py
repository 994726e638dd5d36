"""Customer feeds: customers enriched with nation, region and order aggregates."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    rint,
    when,
)
from pyspark.sql.types import DoubleType

from entiloom.feeds import tables
from entiloom.feeds.customer_mapping import map_customers
from entiloom.feeds.feed import Feed
from entiloom.operators.sizing import broadcast_if_small, bloom_prefilter
from entiloom.plans.partitioning import ByRange, ByValue, Partitioning
from entiloom.sources.table import TableSource, file_source
from entiloom.sources.watermarks import WatermarkColumn

FEED_NAME = "tpch_customer"
ORDER_AWARE_FEED_NAME = "tpch_customer_orders"
FILE_FEED_NAME = "customer_files"
WAREHOUSE_FEED_NAME = "warehouse_customer"

# Partitioning schemes that messages from other planners may request, besides the default by nation.
QUEUED_PARTITIONINGS = (
    ByValue("c_mktsegment"),
    ByValue("c_custkey"),
    ByRange("c_custkey", 16),
    ByRange("c_nationkey", 5),
)


@dataclass(frozen=True)
class CustomerTables:
    """The four source tables joined to build denormalised customer rows."""

    customers: DataFrame
    orders: DataFrame
    nations: DataFrame
    regions: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "CustomerTables":
        """Load the operational tables from an export folder."""
        table_defs = (tables.CUSTOMERS, tables.ORDERS, tables.NATIONS, tables.REGIONS)
        return cls(*(table.load(spark, folder) for table in table_defs))

    @classmethod
    def load_warehouse(cls, spark: SparkSession, folder: str) -> "CustomerTables":
        """Load the warehouse tables from an export folder, adding the missing contact columns as nulls."""
        missing_cols = dict.fromkeys(
            ("c_address", "c_phone", "c_comment"), lit(None).cast("string")
        )
        related_tables = (
            tables.WAREHOUSE_ORDERS,
            tables.WAREHOUSE_NATIONS,
            tables.WAREHOUSE_REGIONS,
        )
        return cls(
            tables.WAREHOUSE_CUSTOMERS.load(spark, folder).withColumns(missing_cols),
            *(table.load(spark, folder) for table in related_tables),
        )

    def denormalise(self, customers: DataFrame, is_window: bool = False) -> DataFrame:
        """Enrich the given customers with nation, region and lifetime order aggregates.

        Customers with no matching nation or region are dropped. Orders are aggregated before the
        join to avoid skew from customers with many orders. For an incremental window, orders are
        prefiltered to the changed customers during the scan.
        """
        orders = self.orders
        if is_window:
            orders = bloom_prefilter(
                orders, customers.selectExpr("c_custkey AS o_custkey"), ["o_custkey"]
            )
        rollup = orders.groupBy(col("o_custkey").alias("c_custkey")).agg(
            *order_aggregates(orders)
        )
        return self.located(customers.join(rollup, "c_custkey", "left")).selectExpr(
            *customers.columns,
            "n_nationkey",
            "n_name",
            "n_regionkey",
            "r_name",
            *_ROLLUP_OR_ZERO,
        )

    def changed_between(self, since: str | None, until: str | None = None) -> DataFrame:
        """Return denormalised customers whose own ``updated_at`` is in ``(since, until]``."""
        in_window = WatermarkColumn.of(self.customers, "updated_at").changed(
            since, until
        )
        return self.denormalise(self.customers.filter(in_window), is_window=bool(since))

    def changed_with_orders(self, since: str) -> DataFrame:
        """Return customers with a change to their own row or any of their orders after ``since``.

        Order changes do not update the customer's ``updated_at``, so a customer-only watermark
        leaves order measures stale. ``changed_by`` is 'customer', 'orders' or 'both'.
        """
        is_changed = WatermarkColumn.of(self.customers, "updated_at").changed(since)
        rollup = self.orders.groupBy(col("o_custkey").alias("c_custkey")).agg(
            *order_aggregates(self.orders),
            count_if(is_changed).alias("changed_orders"),
            F.max("updated_at").alias("orders_updated_at"),
        )
        changed_order_count = coalesce("changed_orders", lit(0))
        changed_by = (
            when(~is_changed, "orders")
            .when(changed_order_count > 0, "both")
            .otherwise("customer")
        )
        return (
            self.located(self.customers.join(rollup, "c_custkey", "left"))
            .filter(is_changed | (changed_order_count > 0))
            .select(
                "c_custkey",
                changed_by.alias("changed_by"),
                changed_order_count.alias("changed_orders"),
                *map(expr, _ROLLUP_OR_ZERO),
                greatest("updated_at", "orders_updated_at").alias(
                    "effective_updated_at"
                ),
            )
        )

    def located(self, customers: DataFrame, how: str = "inner") -> DataFrame:
        """Join customers to the nation and region lookup tables."""
        with_nation = customers.join(
            broadcast_if_small(self.nations), expr("c_nationkey = n_nationkey"), how
        )
        return with_nation.join(
            broadcast_if_small(self.regions), expr("n_regionkey = r_regionkey"), how
        )


_ROLLUP_OR_ZERO = (
    "coalesce(order_count, 0) AS order_count",
    "coalesce(total_orderprice, 0) AS total_orderprice",
    "last_order_date",
)


def order_aggregates(orders: DataFrame) -> list[Column]:
    """Return aggregate expressions for a customer's order count, total spend and last order date."""
    price = col("o_totalprice")
    total = F.sum(price)
    if isinstance(orders.schema["o_totalprice"].dataType, DoubleType):
        # Whole cents sum exactly in any order, so float rounding does not cause false changes on a rerun.
        cents = when(F.abs(price) < 1e12, rint(price * 100)).otherwise(0.0)
        total = F.sum(cents) / 100 + F.sum(price - cents / 100)
    return [
        count("*").alias("order_count"),
        total.alias("total_orderprice"),
        F.max("o_orderdate").alias("last_order_date"),
    ]


def customer_feed(
    source_tables: CustomerTables, also_serves: Sequence[Partitioning] = ()
) -> Feed:
    """Build the customer feed for the operational tables, partitioned by nation."""
    source = TableSource(
        source_tables.customers,
        ByValue("c_nationkey"),
        watermark_column="updated_at",
        enrich=source_tables.denormalise,
        also_serves=also_serves,
    )
    return Feed(FEED_NAME, source, map_customers, position="c_custkey")


def order_aware_feed(source_tables: CustomerTables) -> Feed:
    """Build a customer feed whose watermark also tracks orders, keeping order measures up to date.

    This is a separate feed because the standard feed's watermark may already be past some order
    changes. It costs one extra scan of the orders' keys and update timestamps per run step.
    """
    latest_order_updates = source_tables.orders.groupBy(
        col("o_custkey").alias("c_custkey")
    ).agg(F.max("updated_at").alias("active_at"))
    customers = source_tables.customers.join(latest_order_updates, "c_custkey", "left")
    customers = customers.withColumn("active_at", greatest("updated_at", "active_at"))
    source = TableSource(
        customers, ByValue("c_nationkey"), "active_at", source_tables.denormalise
    )
    return Feed(ORDER_AWARE_FEED_NAME, source, map_customers, position="c_custkey")


def warehouse_feed(source_tables: CustomerTables) -> Feed:
    """Build a customer feed for tables without update timestamps. Every run does a full scan."""
    source = TableSource(
        source_tables.customers,
        ByValue("c_nationkey"),
        enrich=source_tables.denormalise,
    )
    return Feed(WAREHOUSE_FEED_NAME, source, map_customers, position="c_custkey")


def file_feed(spark: SparkSession, path: str) -> Feed:
    """Build a customer feed for JSON Lines files of connector rows, ordered by offset."""
    by_nation = ByValue("c_nationkey", keep_null=True)
    source = file_source(spark, path, tables.CUSTOMER_CHANGES.schema, by_nation)
    return Feed(FILE_FEED_NAME, source, map_customers, position="feed_offset")
