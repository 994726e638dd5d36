"""Materialized views maintained by streaming aggregations.

Each micro-batch upserts only the keys that it changed. No event-time watermark is set, because late
rows must always be counted; the state is as large as the table, so run large views with Spark's
RocksDB state store. Lookup tables are joined after the aggregation, when keys are no longer skewed.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    expr,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from entiloom.feeds.customer_mapping import extract_customer_fields
from entiloom.feeds.customers import order_aggregates
from entiloom.functions.members import ARRAY, read_json
from entiloom.functions.times import MICROS_PER_SECOND, floor_time, shift_time
from entiloom.operators.sizing import is_small, bloom_prefilter
from entiloom.store.tables import (
    CREATED,
    FAILED,
    IDENTITY,
    INCREMENTAL,
    INITIAL,
    UPDATED,
    Table,
)
from entiloom.store.workspace import Transaction, Workspace
from entiloom.streaming.sink import materialize_micro_batch, start_stream

# A lookup table joined to a view. For a growing table, pass a function that reloads it.
Lookup = DataFrame | Callable[[], DataFrame]

_MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND

# Per mode: the window length in minutes, and the failure count that triggers an alarm.
ALARM_RULES = {INITIAL: (5, 1), INCREMENTAL: (15, 3)}

CHANGE_COUNTS = Table(
    "change_counts",
    {
        "window_start": "timestamp",
        "change_type": "string",
        "entry_count": "bigint",
        "path_count": "bigint",
    },
    key=("window_start", "change_type"),
)

CHANGED_ENTITIES = Table(
    "changed_entities",
    {
        "object_id": "bigint",
        "subtype": "string",
        "canonical_name": "string",
        "entry_count": "bigint",
        "last_log_id": "bigint",
        "last_change_type": "string",
        "last_change_at": "timestamp",
    },
    key=("object_id",),
)

FAILURE_ALARMS = Table(
    "failure_alarms",
    {
        "feed_name": "string",
        "mode": "string",
        "window_start": "timestamp",
        "window_end": "timestamp",
        "failure_count": "bigint",
    },
    key=("feed_name", "mode", "window_start"),
)

LATEST_VERSIONS = Table(
    "latest_versions",
    {
        "source_ref": "string",
        "feed_offset": "bigint",
        "updated_at": "timestamp",
        "canonical_name": "string",
        "account_balance_usd": "double",
        "activity_state": "string",
    },
    key=("source_ref",),
)

ORDER_ROLLUP = Table(
    "order_rollup",
    {
        "c_custkey": "bigint",
        "canonical_name": "string",
        "order_count": "bigint",
        "lifetime_spend_usd": "decimal(22,2)",
        "last_order_date": "date",
    },
    key=("c_custkey",),
)

VIEWS = (CHANGE_COUNTS, CHANGED_ENTITIES, FAILURE_ALARMS, LATEST_VERSIONS, ORDER_ROLLUP)


def count_changes(
    workspace: Workspace,
    change_log: DataFrame,
    window_minutes: int = 5,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``CHANGE_COUNTS``: log entry and changed path counts per time window and change type."""
    changed_paths = read_json("metadata", f"struct<changed_paths: {ARRAY}>")[
        "changed_paths"
    ]
    window_start = floor_time(col("created_at"), window_minutes * _MICROS_PER_MINUTE)
    counts = change_log.groupBy(window_start.alias("window_start"), "change_type").agg(
        count("*").alias("entry_count"),
        F.sum(coalesce(array_size(changed_paths), lit(0))).alias("path_count"),
    )
    return _maintain_view(workspace, CHANGE_COUNTS, counts, trigger_interval)


def track_changed_entities(
    workspace: Workspace,
    change_log: DataFrame,
    entities: Lookup,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``CHANGED_ENTITIES``: the entities that change log consumers need to refresh."""
    entries = change_log.filter(
        col("change_type").isin(CREATED, UPDATED) & col("subject_id").isNotNull()
    )
    entity_changes = entries.groupBy(col("subject_id").alias("object_id")).agg(
        count("*").alias("entry_count"),
        F.max("log_id").alias("last_log_id"),
        max_by(col("change_type") == CREATED, "log_id").alias("was_created"),
        max_by("created_at", "log_id").alias("last_change_at"),
    )
    entity_changes = entity_changes.withColumn(
        "last_change_type", when(col("was_created"), CREATED).otherwise(UPDATED)
    )
    return _maintain_view(
        workspace,
        CHANGED_ENTITIES,
        entity_changes,
        trigger_interval,
        entities,
        *IDENTITY,
    )


def raise_failure_alarms(
    workspace: Workspace, runs: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain ``FAILURE_ALARMS``: windows in which a feed's failures reach the ``ALARM_RULES`` threshold."""
    rules_sql = ", ".join(
        f"'{mode}', struct({minutes * _MICROS_PER_MINUTE}L AS span, {threshold} AS threshold)"
        for mode, (minutes, threshold) in ALARM_RULES.items()
    )
    failed_runs = runs.filter(col("status") == FAILED).withColumn(
        "rule", expr(f"map({rules_sql})[mode]")
    )
    window_start = floor_time(coalesce("finished_at", "started_at"), col("rule.span"))
    alarms = (
        failed_runs.groupBy(
            "feed_name", "mode", "rule", window_start.alias("window_start")
        )
        .agg(count("*").alias("failure_count"))
        .filter("failure_count >= rule.threshold")
        .withColumn("window_end", shift_time(col("window_start"), col("rule.span")))
    )
    return _maintain_view(workspace, FAILURE_ALARMS, alarms, trigger_interval)


def maintain_latest_versions(
    workspace: Workspace, changes: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain ``LATEST_VERSIONS``: each customer's latest mappable version by change timestamp."""
    versions = extract_customer_fields(changes, "feed_offset").filter(
        "source_ref != ''"
    )
    version = struct(
        col("changed_at").alias("updated_at"),
        "feed_offset",
        "canonical_name",
        "account_balance_usd",
        "activity_state",
    )
    latest = versions.groupBy("source_ref").agg(F.max(version).alias("version"))
    return _maintain_view(
        workspace,
        LATEST_VERSIONS,
        latest.select("source_ref", "version.*"),
        trigger_interval,
    )


def roll_up_orders(
    workspace: Workspace,
    orders: DataFrame,
    customers: Lookup,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``ORDER_ROLLUP``: order aggregates for each known customer, from a stream of new orders."""
    rollup = orders.groupBy(col("o_custkey").alias("c_custkey")).agg(
        *order_aggregates(orders)
    )
    rollup = rollup.withColumnRenamed("total_orderprice", "lifetime_spend_usd")
    return _maintain_view(
        workspace,
        ORDER_ROLLUP,
        rollup,
        trigger_interval,
        customers,
        "c_name AS canonical_name",
    )


def _maintain_view(
    workspace: Workspace,
    table: Table,
    aggregated_df: DataFrame,
    trigger_interval: str | None,
    lookup: Lookup | None = None,
    *lookup_columns: str,
) -> StreamingQuery:
    """Upsert each micro-batch's changed keys, inner-joining ``lookup`` (if given) to add ``lookup_columns``."""
    key_columns = list(table.key)

    def upsert_batch(
        transaction: Transaction, batch_df: DataFrame, batch_id: str
    ) -> None:
        if lookup is not None:
            lookup_df = (lookup() if callable(lookup) else lookup).selectExpr(
                *key_columns, *lookup_columns
            )
            # A micro-batch has few keys, so prefilter a large lookup table to avoid shuffling all of it.
            batch_df = (
                batch_df
                if is_small(lookup_df)
                else materialize_micro_batch(workspace, batch_df).rows
            )
            batch_df = batch_df.join(
                bloom_prefilter(lookup_df, batch_df, key_columns), key_columns
            )
        transaction.upsert(table, batch_df)

    return start_stream(
        workspace, table.name, aggregated_df, upsert_batch, trigger_interval
    )
