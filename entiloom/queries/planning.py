"""Partition plans and watermarks of the source tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from entiloom.feeds.orders import ORDER_RANGES
from entiloom.feeds.tables import CUSTOMERS, ORDERS
from entiloom.operators.skew import number_rows
from entiloom.plans.partitioning import ByBalancedRange, ByDate, ByRange, ByValue
from entiloom.queries.exports import MONTH_START
from entiloom.sources.watermarks import WatermarkColumn, high_water_mark

_NON_NEGATIVE_BALANCE_FILTER = "c_acctbal >= 0"


def plan_natural_partitions(
    spark: SparkSession, folder: str, since: str = MONTH_START
) -> DataFrame:
    """Plan customer partitions by column value.

    The plans cover all customers by nation, customers changed after ``since`` by nation, and
    customers with a non-negative balance by market segment.
    """
    customers = CUSTOMERS.load(spark, folder)
    change_filter = WatermarkColumn.of(customers, "updated_at").changed(since)
    by_nation = ByValue("c_nationkey")
    by_segment = ByValue("c_mktsegment", where=_NON_NEGATIVE_BALANCE_FILTER)
    plans = _union_with_label(
        "plan_name",
        nations=by_nation.plan(customers).withColumnRenamed("value", "nation"),
        changed_nations=by_nation.plan(customers, change_filter).withColumnRenamed(
            "value", "nation"
        ),
        segments=by_segment.plan(customers).withColumnRenamed("value", "segment"),
    )
    return number_rows(plans, ["plan_name"], ["nation", "segment"], "place").selectExpr(
        "plan_name",
        "partition_key",
        "int(place) AS partition_no",
        "estimated_rows AS row_count",
    )


def plan_range_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Plan equal-width key ranges for orders and for customers with a non-negative balance.

    Each range includes its estimated and actual row counts.
    """
    customer_ranges = ByRange("c_custkey", 16, where=_NON_NEGATIVE_BALANCE_FILTER)
    return _union_with_label(
        "plan_name",
        orders=ORDER_RANGES.plan_with_row_counts(ORDERS.load(spark, folder)),
        customers=customer_ranges.plan_with_row_counts(CUSTOMERS.load(spark, folder)),
    ).selectExpr(
        "plan_name",
        "partition_no",
        "partition_key",
        "range_start",
        "bigint(range_end) AS range_end",
        "estimated_rows",
        "row_count",
    )


def plan_balanced_ranges(
    spark: SparkSession, folder: str, count: int = 25
) -> DataFrame:
    """Plan customer key ranges with approximately equal row counts."""
    plan = ByBalancedRange("c_custkey", count).plan(CUSTOMERS.load(spark, folder))
    return plan.selectExpr(
        "partition_no", "range_start", "range_end", "estimated_rows AS row_count"
    )


def plan_date_partitions(
    spark: SparkSession, folder: str, since: str = MONTH_START
) -> DataFrame:
    """Plan order partitions for the 30 latest days with changes and each hour with changes after ``since``."""
    orders = ORDERS.load(spark, folder)
    change_filter = WatermarkColumn.of(orders, "updated_at").changed(since)
    return _union_with_label(
        "grain",
        day=ByDate("updated_at", "day", look_back=30).plan(orders),
        hour=ByDate("updated_at", "hour").plan(orders, change_filter),
    ).selectExpr("grain", "bucket_start", "bucket_end", "estimated_rows AS row_count")


def current_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer and order high-water marks, with the serialized value that a run would store."""
    watermarks = {
        t.name: high_water_mark(t.load(spark, folder), "updated_at")
        for t in (CUSTOMERS, ORDERS)
    }
    return _union_with_label("source_table", **watermarks)


def _union_with_label(label: str, **parts: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, prepending a ``label`` column that holds each one's keyword."""
    labeled_dfs = [df.select(lit(name).alias(label), "*") for name, df in parts.items()]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labeled_dfs
    )
