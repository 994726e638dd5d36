"""Maintenance jobs for staging, dead letters and run history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, from_json, lit

from entiloom.feeds.customer_mapping import map_customers
from entiloom.feeds.customers import FEED_NAME
from entiloom.feeds.tables import CONNECTOR_FIELDS
from entiloom.jobs import retention, run_records
from entiloom.jobs.dead_letters import reprocess, restage_rejected
from entiloom.jobs.staging import staging_rows
from entiloom.operators.schema_check import apply_schema_changes
from entiloom.queries.exports import EXPORTED_AT, MONTH_START, create_trial_workspace
from entiloom.queries.extraction import CONTEXT_SCHEMA
from entiloom.reports.runs import latest_watermarks
from entiloom.store.tables import (
    CONTEXT_FIELD_CHANGES,
    CONTEXT_FIELDS,
    DEAD_LETTERS,
    ENTITIES,
    RUNS,
    STAGING,
)


def cleanup_staging(
    spark: SparkSession, folder: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Delete the staging rows resolved over a week ago and return the remaining rows."""
    workspace = create_trial_workspace(spark, folder, STAGING, now=now)
    retention.clean_up(workspace, apply=True)
    return staging_rows(workspace.snapshot()).select(
        "staging_id",
        "feed_name",
        "batch_id",
        "mode",
        "ingested_at",
        "promoted_at",
        "last_error",
    )


def cleanup_dry_run(
    spark: SparkSession, folder: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Preview the deletions per feed for retention periods of 0 (disabled), 7 and 14 days."""
    return retention.cleanup_preview(STAGING.load(spark, folder), now, (0, 7, 14))


def purge_abandoned_rows(
    spark: SparkSession, folder: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Delete the pending rows left by failed runs over a week ago and return counts per batch."""
    return retention.purge_abandoned(
        create_trial_workspace(spark, folder, STAGING, RUNS, now=now)
    )


def dedupe_retried_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the pending staging rows and return each deleted duplicate with its retained copy."""
    return retention.deduplicate_retried_rows(
        create_trial_workspace(spark, folder, STAGING)
    )


def reprocess_dead_letters(
    spark: SparkSession, folder: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Reprocess the customer feed's unresolved dead letters, even if superseded, and return each outcome."""
    workspace = create_trial_workspace(spark, folder, DEAD_LETTERS, now=now)
    attempts = reprocess(
        workspace, FEED_NAME, map_customers, CONNECTOR_FIELDS, include_superseded=True
    )
    return attempts.withColumn(
        "parsed", from_json("context", CONTEXT_SCHEMA)
    ).selectExpr(
        "rejection_id",
        "status",
        "failed_field",
        "if(reason IS NULL, source_ref, NULL) AS source_ref",
        "if(reason IS NULL, canonical_name, NULL) AS canonical_name",
        "parsed.measures.account_balance_usd",
        "parsed.temporals.source_updated_at",
        "reprocessed_at",
    )


def restage_refused_rows(
    spark: SparkSession, folder: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Restage rejected rows that match the revised schema and are not superseded, and return each outcome."""
    workspace = create_trial_workspace(
        spark, folder, DEAD_LETTERS, STAGING, ENTITIES, now=now
    )
    schema = apply_schema_changes(
        CONTEXT_FIELDS.load(spark, folder), CONTEXT_FIELD_CHANGES.load(spark, folder)
    )
    attempts = restage_rejected(workspace, context_fields=schema)
    return attempts.selectExpr(
        "rejection_id", "status", "failed_field", "reprocessed_at"
    )


def finish_runs(
    spark: SparkSession, folder: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Close the active runs with no pending rows and return all runs, flagging the newly closed ones."""
    workspace = create_trial_workspace(spark, folder, RUNS, STAGING, now=now)
    closed_runs = run_records.finish_drained_runs(workspace)
    return _with_match_flag(
        workspace.read(RUNS), closed_runs, "run_id", "closed"
    ).select(
        "run_id",
        "status",
        "finished_at",
        "watermark_set",
        "error",
        "rows_inserted",
        "rows_rejected",
        "closed",
    )


def reap_stuck_runs(
    spark: SparkSession, folder: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Mark runs active for over an hour as failed and return all runs, flagging those that timed out."""
    workspace = create_trial_workspace(spark, folder, RUNS, now=now)
    timed_out_runs = run_records.reap_stuck_runs(workspace)
    return _with_match_flag(
        workspace.read(RUNS), timed_out_runs, "run_id", "reaped"
    ).select(
        "run_id", "feed_name", "status", "started_at", "finished_at", "error", "reaped"
    )


def seed_watermarks(
    spark: SparkSession, folder: str, watermark: str = MONTH_START
) -> DataFrame:
    """Initialize missing feed watermarks to ``watermark`` and return each feed's resulting watermark."""
    workspace = create_trial_workspace(spark, folder, RUNS)
    seeded_feeds = run_records.seed_watermarks(workspace, watermark)
    feed_watermarks = latest_watermarks(
        workspace.read(RUNS), count("*").alias("run_count")
    )
    flagged = _with_match_flag(feed_watermarks, seeded_feeds, "feed_name", "seeded")
    return flagged.select("feed_name", "seeded", "watermark", "run_count")


def _with_match_flag(
    df: DataFrame, lookup_df: DataFrame, key: str, flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` indicating whether each row's join key exists in ``lookup_df``."""
    flagged_keys = lookup_df.select(key, lit(True).alias(flag_column))
    return df.join(flagged_keys, key, "left").fillna(False, [flag_column])
