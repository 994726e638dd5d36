"""End-to-end feed runs, plus the trigger and extract steps as standalone jobs."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_json, when

from entiloom.feeds.customers import (
    QUEUED_PARTITIONINGS,
    CustomerTables,
    customer_feed,
    order_aware_feed,
    warehouse_feed,
)
from entiloom.feeds.feed import Feed, MergeRules
from entiloom.feeds.orders import order_feed
from entiloom.feeds.partners import partner_feed, resolve_names
from entiloom.feeds.tables import EVENTS, NAME_REVIEWS, ORDERS, PARTNER_RECORDS
from entiloom.functions.documents import canonicalize_unless
from entiloom.functions.times import parse_time
from entiloom.jobs.events import event_summaries, sync_events
from entiloom.jobs.extract import receive_messages, process_messages
from entiloom.jobs.run import run_feed, run_feeds, trigger
from entiloom.plans.partitioning import ByDate
from entiloom.queries.exports import MONTH_START, create_trial_workspace
from entiloom.queries.extraction import CONTEXT_SCHEMA
from entiloom.reports.changes import change_history
from entiloom.reports.staging import partition_totals
from entiloom.store.tables import (
    CHANGE_LOG,
    ENTITIES,
    IDENTITY,
    INCREMENTAL,
    INITIAL,
    MESSAGES,
    OUTCOMES,
    RECEIPTS,
    RUNS,
)


def initial_load(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill all customers into the exported store and return its entities, flagging the inserted ones."""
    workspace = create_trial_workspace(spark, folder, ENTITIES)
    run = run_feed(
        workspace, customer_feed(CustomerTables.load(spark, folder)), INITIAL
    )
    # The customer mapping already emits canonical JSON, so inserted rows skip canonicalization.
    is_inserted = col("batch_id").eqNullSafe(run.batch_id)
    context = canonicalize_unless(is_inserted, "context").alias("context")
    return workspace.read(ENTITIES).select(
        *IDENTITY, "source", "source_ref", context, is_inserted.alias("inserted")
    )


def incremental_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the customers changed since the last successful run and return each row's outcome."""
    return _run_sync(spark, folder, customer_feed(CustomerTables.load(spark, folder)))


def sync_with_order_changes(
    spark: SparkSession, folder: str, since: str = MONTH_START
) -> DataFrame:
    """Like :func:`incremental_sync`, but start at ``since`` and include customers whose orders changed."""
    return _run_sync(
        spark, folder, order_aware_feed(CustomerTables.load(spark, folder)), since
    )


def concurrent_feed_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill orders and sync customers concurrently, and return each entity with the run that wrote it."""
    workspace = create_trial_workspace(spark, folder, ENTITIES, RUNS)
    tables = CustomerTables.load(spark, folder)
    _, backfill = run_feeds(
        workspace,
        (customer_feed(tables), INCREMENTAL),
        (order_feed(tables.orders), INITIAL),
    )
    is_inserted = col("batch_id") == backfill.batch_id
    entry_count = expr("created_entries + updated_entries")
    return change_history(workspace.read(ENTITIES), workspace.read(CHANGE_LOG)).select(
        *IDENTITY,
        "object_id",
        "source",
        "source_ref",
        canonicalize_unless(is_inserted | col("is_canonical"), "context").alias(
            "context"
        ),
        when(entry_count > 0, "sync").when(is_inserted, "backfill").alias("written_by"),
        entry_count.alias("log_entries"),
    )


def partner_feed_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Merge partner records under the stored names confirmed by reviews and return each record's outcome."""
    workspace = create_trial_workspace(spark, folder, ENTITIES)
    records = PARTNER_RECORDS.load(spark, folder)
    reviews = NAME_REVIEWS.load(spark, folder)
    resolved = resolve_names(records, reviews, workspace.read(ENTITIES))
    run_feed(
        workspace, partner_feed(resolved, MergeRules(keep_versions=True)), INCREMENTAL
    )
    outcomes = workspace.read(OUTCOMES).withColumnRenamed(
        "source_position", "record_id"
    )
    return outcomes.join(
        resolved.select("record_id", "resolved_by"), "record_id"
    ).selectExpr(
        "record_id", *IDENTITY, "resolved_by", "outcome", "context_after AS context"
    )


def replay_window(
    spark: SparkSession, folder: str, since: str = MONTH_START
) -> DataFrame:
    """Replay the sync from ``since``, ignoring the stored watermark, and return the run summary."""
    workspace = create_trial_workspace(spark, folder, ENTITIES, RUNS)
    feed = customer_feed(CustomerTables.load(spark, folder))
    return (
        run_feed(workspace, feed, INCREMENTAL, since=since)
        .summary()
        .select(
            "status",
            "watermark_used",
            "watermark_set",
            "partition_count",
            "extracted",
            "transform_failed",
            "staged",
            "created",
            "updated",
            "unchanged",
        )
    )


def cold_start_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Sync into an empty store with no watermark and return the entities with their log entry counts."""
    workspace = create_trial_workspace(spark, folder)
    run_feed(workspace, customer_feed(CustomerTables.load(spark, folder)), INCREMENTAL)
    return change_history(workspace.read(ENTITIES), workspace.read(CHANGE_LOG)).select(
        "canonical_name", "source_ref", "context", "created_entries", "updated_entries"
    )


def trigger_run(spark: SparkSession, folder: str) -> DataFrame:
    """Trigger an initial and an incremental run of the customer feed and return their partition messages."""
    workspace = create_trial_workspace(spark, folder, RUNS)
    feed = customer_feed(CustomerTables.load(spark, folder))
    for mode in (INITIAL, INCREMENTAL):
        trigger(workspace, feed, mode)
    timestamp_columns = [
        parse_time(col(name)).alias(name) for name in ("since", "watermark_at_start")
    ]
    return workspace.read(MESSAGES).select(
        "mode", "partition_key", *timestamp_columns, "batch_id"
    )


def extract_and_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Process the queued partition messages against the customer source and return their receipts."""
    workspace = create_trial_workspace(spark, folder)
    messages = receive_messages(workspace, MESSAGES.load(spark, folder))
    feed = customer_feed(
        CustomerTables.load(spark, folder), also_serves=QUEUED_PARTITIONINGS
    )
    process_messages(workspace, feed, messages, any_feed=True)
    return workspace.read(RECEIPTS).drop("feed_name")


def order_feed_load(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill all orders into an empty store and return the entities with their range partition keys."""
    workspace = create_trial_workspace(spark, folder)
    run_feed(workspace, order_feed(ORDERS.load(spark, folder)), INITIAL)
    return workspace.read(ENTITIES).select(
        "canonical_name", "subtype", "source", "source_ref", "partition_key", "context"
    )


def order_sync_by_day(
    spark: SparkSession, folder: str, since: str = MONTH_START
) -> DataFrame:
    """Sync the orders changed after ``since`` in daily partitions and return the totals per partition."""
    workspace = create_trial_workspace(spark, folder)
    feed = order_feed(ORDERS.load(spark, folder), ByDate("updated_at", "day"))
    run_feed(workspace, replace(feed, closed_window=True), INCREMENTAL, since=since)
    totals = partition_totals(workspace.read(RECEIPTS), workspace.read(OUTCOMES))
    return totals.select("partition_key", "extracted", "staged", "created")


def warehouse_customer_load(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill warehouse customers into an empty store and return their context fields as columns."""
    workspace = create_trial_workspace(spark, folder)
    run_feed(
        workspace, warehouse_feed(CustomerTables.load_warehouse(spark, folder)), INITIAL
    )
    return (
        workspace.read(ENTITIES)
        .withColumn("parsed", from_json("context", CONTEXT_SCHEMA))
        .select(
            "canonical_name",
            "source_ref",
            "parsed.measures.*",
            "parsed.temporals.last_order_at",
            "parsed.locations.*",
            "parsed.intents.*",
            "parsed.processes.*",
        )
    )


def event_feed_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the events into an empty store and return one summary per event type and user."""
    workspace = create_trial_workspace(spark, folder)
    sync_events(workspace, EVENTS.load(spark, folder))
    return event_summaries(workspace.read(ENTITIES))


def _run_sync(
    spark: SparkSession, folder: str, feed: Feed, since: str | None = None
) -> DataFrame:
    workspace = create_trial_workspace(spark, folder, ENTITIES, RUNS)
    run_feed(
        workspace,
        replace(feed, rules=MergeRules(keep_versions=True)),
        INCREMENTAL,
        since=since,
    )
    return workspace.read(OUTCOMES).selectExpr(
        "source_ref",
        "canonical_name",
        "outcome",
        "array_join(changed_paths, ',') AS changed_paths",
        "context_after AS context",
    )
