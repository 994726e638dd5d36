"""Streaming queries over the exported tables that run until all available data is processed."""

from pyspark.sql import DataFrame, SparkSession

from entiloom.feeds.tables import CUSTOMER_CHANGES, CUSTOMERS, ORDERS
from entiloom.functions.times import parse_datetime
from entiloom.queries.exports import MONTH_START, create_trial_workspace
from entiloom.store.tables import CHANGE_LOG, ENTITIES, RUNS, Table
from entiloom.streaming import views
from entiloom.streaming.polling import TablePoller
from entiloom.streaming.sink import table_stream

# Process a large backlog in micro-batches of this size, so at most one is reprocessed after a crash.
MAX_BYTES_PER_TRIGGER = 256 * 2**30


def stream_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the store's changes per five-minute window and change type."""
    workspace = create_trial_workspace(spark, folder)
    views.count_changes(
        workspace, _read_stream(spark, folder, CHANGE_LOG)
    ).awaitTermination()
    return workspace.read(views.CHANGE_COUNTS)


def stream_changed_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the entities that a change log consumer needs to refresh."""
    workspace = create_trial_workspace(spark, folder)
    change_log = _read_stream(spark, folder, CHANGE_LOG)
    views.track_changed_entities(
        workspace, change_log, ENTITIES.load(spark, folder)
    ).awaitTermination()
    return workspace.read(views.CHANGED_ENTITIES)


def stream_failure_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the alarms raised for failed runs."""
    workspace = create_trial_workspace(spark, folder)
    views.raise_failure_alarms(
        workspace, _read_stream(spark, folder, RUNS)
    ).awaitTermination()
    return workspace.read(views.FAILURE_ALARMS)


def stream_latest_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each customer in the change feed."""
    workspace = create_trial_workspace(spark, folder)
    views.maintain_latest_versions(
        workspace, _read_stream(spark, folder, CUSTOMER_CHANGES)
    ).awaitTermination()
    return workspace.read(views.LATEST_VERSIONS)


def stream_order_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order aggregates for each customer."""
    workspace = create_trial_workspace(spark, folder)
    orders = _read_stream(spark, folder, ORDERS)
    views.roll_up_orders(
        workspace, orders, CUSTOMERS.load(spark, folder)
    ).awaitTermination()
    return workspace.read(views.ORDER_ROLLUP)


def stream_watermark_source(
    spark: SparkSession, folder: str, pause_at: str = MONTH_START
) -> DataFrame:
    """Return each customer with the poll that delivered it.

    The poller runs up to ``pause_at`` and stops. It then restarts from its checkpoint and runs
    all remaining polls.
    """
    poller = TablePoller(CUSTOMERS, CUSTOMERS.path_in(folder))
    workspace = create_trial_workspace(spark, folder, now=parse_datetime(pause_at))
    poller.start(workspace).awaitTermination()
    poller.start(workspace, to_the_end=True).awaitTermination()
    return workspace.read(poller.deliveries).select(
        "c_custkey", "updated_at", "polled_at", "watermark_set"
    )


def _read_stream(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    return table_stream(
        spark,
        table,
        table.path_in(folder),
        maxBytesPerTrigger=str(MAX_BYTES_PER_TRIGGER),
    )
