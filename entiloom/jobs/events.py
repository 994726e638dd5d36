"""Aggregate an event table, with many rows per identity, into entities."""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct

from entiloom.feeds.feed import MergeRules
from entiloom.functions.documents import canonicalize
from entiloom.functions.json_text import json_document, json_record, with_member
from entiloom.functions.members import read_json
from entiloom.functions.times import format_timestamp_micros, parse_time
from entiloom.jobs.dead_letters import write_letters
from entiloom.jobs.drain import Tally, merge_rows
from entiloom.jobs.parallel import run_in_parallel
from entiloom.operators.ordered_merge import merge_objects
from entiloom.store.scratch import discarding_scratch, materialize
from entiloom.store.tables import (
    DEAD_LETTERS,
    DIMENSIONS,
    IDENTITY,
    INCREMENTAL,
    MAPPING_ERROR,
    OUTCOMES,
    STAGING,
)
from entiloom.store.workspace import Workspace

FEED_NAME = "events"

_MISSING_FIELD = """
    CASE WHEN ts IS NULL THEN 'ts'
         WHEN user_id IS NULL THEN 'user_id'
         WHEN coalesce(event_type, '') = '' THEN 'event_type' END"""


def sync_events(workspace: Workspace, events: DataFrame) -> Tally:
    """Upsert one entity per event type and user from the full event history.

    Events missing a timestamp, user or type are dead-lettered once. Valid events are aggregated into
    one staging row per identity (see :func:`aggregate_events`) and then merged as usual, so the
    change log gets one entry per changed entity rather than one per event.
    """
    labels = {"feed_name": FEED_NAME, "batch_id": str(uuid4())}
    lineage_cols = {
        name: lit(value) for name, value in (labels | {"partition_key": "all"}).items()
    }
    validated_df = events.withColumn("failed_field", expr(_MISSING_FIELD))
    invalid_df = validated_df.filter("failed_field IS NOT NULL").select(
        col("event_id").cast("string").alias("source_ref"),
        json_record(*events.columns).alias("source_payload"),
        "failed_field",
    )
    with discarding_scratch(), workspace.transaction() as transaction:
        existing_dead_letters = transaction.before.read(
            DEAD_LETTERS, feed_name=FEED_NAME
        ).select(*invalid_df.columns)
        new_dead_letters = invalid_df.exceptAll(existing_dead_letters).withColumns(
            {
                **lineage_cols,
                "reason_code": lit(MAPPING_ERROR),
                "reason": expr("failed_field || ' is missing'"),
            }
        )
        aggregated_df = aggregate_events(
            validated_df.filter("failed_field IS NULL")
        ).withColumns(
            {
                **lineage_cols,
                "mode": lit(INCREMENTAL),
                "planned_at": lit(transaction.now),
                "ingested_at": lit(transaction.now),
                "staging_id": transaction.fresh_ids(STAGING, FEED_NAME),
            }
        )
        staging_result, _ = run_in_parallel(
            workspace.spark,
            lambda: transaction.append(STAGING, aggregated_df, labels),
            lambda: write_letters(transaction, new_dead_letters, FEED_NAME),
        )
        return merge_rows(
            transaction,
            staging_result.rows,
            MergeRules(effective_only=True),
            OUTCOMES,
            labels,
        )


def aggregate_events(events: DataFrame) -> DataFrame:
    """Return one mapped row per event type and user, ordering events by timestamp, id, value and props.

    ``attributes`` is the deep merge of the events' ``props`` objects. ``measures`` holds the event
    count and the latest event's value, and ``temporals`` holds the latest event's timestamp.
    """
    # Only the last occurrence of identical props affects the merge, so pre-aggregate duplicates.
    pre_aggregated_df = events.groupBy(
        col("event_type").alias("subtype"), "user_id", col("props").alias("context")
    ).agg(
        count("*").alias("events"),
        F.max(struct("ts", "event_id", "value")).alias("last"),
    )
    props = materialize(pre_aggregated_df, "props")
    keys = ["subtype", "user_id"]
    totals = props.rows.groupBy(*keys).agg(
        F.sum("events").alias("events"), F.max("last").alias("last")
    )
    merged_df = totals.join(
        merge_objects(props.rows, keys, ["last", "context"], props.count), keys, "left"
    )
    merged_df = merged_df.withColumn("canonical_name", col("user_id").cast("string"))

    layout = {name: {} for name in DIMENSIONS if name != "attributes"} | {
        "measures": {"merged_rows": col("events"), "latest_value": col("last.value")},
        "temporals": {"last_event_at": format_timestamp_micros(col("last.ts"))},
    }
    attributes = coalesce("context", lit("{}"))
    return merged_df.select(
        *IDENTITY,
        lit(FEED_NAME).alias("source"),
        col("canonical_name").alias("source_ref"),
        with_member(json_document(merged_df, layout), "attributes", attributes).alias(
            "context"
        ),
    )


def event_summaries(entities: DataFrame) -> DataFrame:
    """Return the entities aggregated from events, with their context flattened into columns."""
    fields_ddl = """measures struct<merged_rows: bigint, latest_value: double>,
                 temporals struct<last_event_at: string>"""
    event_entities = entities.filter(col("source") == FEED_NAME)
    return event_entities.withColumn(
        "parsed", read_json("context", f"struct<{fields_ddl}>")
    ).select(
        *IDENTITY,
        "parsed.measures.merged_rows",
        parse_time(col("parsed.temporals.last_event_at")).alias("last_event_at"),
        "parsed.measures.latest_value",
        canonicalize("context", member="attributes").alias("attributes"),
    )
