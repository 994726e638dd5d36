"""Reports on source data that watermark filters and inner joins drop before it reaches the store."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lead, lit, max_by, struct, unix_micros

from entiloom.feeds.customers import CustomerTables
from entiloom.feeds.tables import CUSTOMERS, ORDERS
from entiloom.functions.documents import effective_changes
from entiloom.functions.numbers import LONG_MAX
from entiloom.functions.times import parse_time, seconds_between
from entiloom.operators.range_join import range_join
from entiloom.operators.skew import lookup_join
from entiloom.store.tables import IDENTITY, SUCCEEDED


def find_source_problems(tables: CustomerTables) -> DataFrame:
    """Find data quality problems that would make a load drop or reject a row; one result per row and problem."""
    customer_problems = tables.located(tables.customers, "left").selectExpr(
        f"'{CUSTOMERS.name}' AS source_table",
        "c_custkey AS row_key",
        """explode(array(
            CASE WHEN n_nationkey IS NULL THEN 'unknown_nation'
                 WHEN r_regionkey IS NULL THEN 'unknown_region' END,
            CASE WHEN c_name = '' THEN 'empty_name' END,
            CASE WHEN c_mktsegment IS NULL THEN 'null_partition_value' END
        )) AS problem""",
    )
    customer_keys = tables.customers.selectExpr("c_custkey AS o_custkey")
    orphan_orders = lookup_join(
        tables.orders, customer_keys, ["o_custkey"], "left_anti", spread_by="o_orderkey"
    )
    order_problems = orphan_orders.select(
        lit(ORDERS.name), "o_orderkey", lit("unknown_customer")
    )
    return customer_problems.filter("problem IS NOT NULL").union(order_problems)


def reconcile(mapped_source: DataFrame, entities: DataFrame) -> DataFrame:
    """Reconcile a full mapped source with the store, marking identities 'missing', 'orphan', 'stale' or 'in_sync'.

    An identity's expected state is its row with the highest ``source_position``. It is stale if
    merging that row would change it, so keys added by other sources are ignored.
    """
    latest_record = max_by(struct("source_ref", "context"), "source_position").alias(
        "expected"
    )
    expected = mapped_source.groupBy(*IDENTITY).agg(latest_record)
    diff_df = expected.join(entities, IDENTITY, "full").withColumn(
        "paths", effective_changes("context", "expected.context")
    )
    return diff_df.selectExpr(
        *IDENTITY,
        """CASE WHEN context IS NULL THEN 'missing' WHEN expected IS NULL THEN 'orphan'
                WHEN size(paths) > 0 THEN 'stale' ELSE 'in_sync' END AS status""",
        "expected.source_ref AS expected_ref",
        "source_ref AS stored_ref",
        "if(size(paths) > 0, array_join(paths, ','), NULL) AS stale_paths",
    )


def find_late_changes(changes: DataFrame, runs: DataFrame, feed_name: str) -> DataFrame:
    """Find late-arriving changes, whose ``updated_at`` was at or before the feed's watermark on arrival.

    An exclusive ``since`` filter skips these permanently. Each successful run's watermark applies until
    the next one starts, so a range join matches changes to runs. Only the small runs table is sorted.
    """
    start_micros = unix_micros("started_at")
    run_window = Window.partitionBy("feed_name").orderBy("started_at", "run_id")
    watermark_intervals = runs.filter(
        (col("feed_name") == feed_name) & (col("status") == SUCCEEDED)
    ).select(
        "run_id",
        parse_time(col("watermark_set")).alias("watermark"),
        start_micros.alias("range_low"),
        lead(start_micros - 1, default=LONG_MAX).over(run_window).alias("range_high"),
    )
    changes_with_watermark = range_join(
        changes, unix_micros("received_at"), watermark_intervals
    )
    return (
        changes_with_watermark.withColumn("updated_at", parse_time(col("updated_at")))
        .filter("updated_at <= watermark")
        .select("feed_offset", "c_custkey", "updated_at", "run_id", "watermark")
        .distinct()
        .withColumn("behind_seconds", seconds_between("updated_at", "watermark"))
    )
