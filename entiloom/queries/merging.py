"""Queries that promote or drain the exported staging table and return the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, json_tuple, lit

from entiloom.feeds.feed import MergeRules
from entiloom.functions.documents import canonicalize, canonicalize_unless
from entiloom.jobs.drain import drain
from entiloom.jobs.export import REQUEST_ROWS, export_requests
from entiloom.jobs.promote import promote
from entiloom.jobs.staging import get_pending_rows
from entiloom.operators.skew import number_rows
from entiloom.queries.exports import create_trial_workspace
from entiloom.reports.staging import count_batch_outcomes
from entiloom.store.tables import (
    CHANGE_LOG,
    CONTEXT_FIELDS,
    ENTITIES,
    HELD,
    IDENTITY,
    INCREMENTAL,
    INITIAL,
    OUTCOMES,
    STAGING,
)
from entiloom.store.workspace import Workspace

_JOINED_PATHS = "array_join(changed_paths, ',') AS changed_paths"


def promote_staged_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Promote all pending initial rows and return each inserted entity with the ID of its staging row."""
    inserted = (
        _run_promotion(spark, folder).read(ENTITIES).filter("staging_id IS NOT NULL")
    )
    context = canonicalize("context").alias("context")
    return inserted.select(*IDENTITY, "staging_id", "source", "source_ref", context)


def promote_row_status(spark: SparkSession, folder: str) -> DataFrame:
    """Promote all pending initial rows and return each row's resulting status."""
    snapshot = _run_promotion(spark, folder).snapshot()
    columns = ["staging_id", "batch_id", "outcome", "promoted_at", "last_error"]
    held_rows = get_pending_rows(snapshot, INITIAL).withColumn("outcome", lit(HELD))
    return snapshot.read(OUTCOMES).select(*columns).union(held_rows.select(*columns))


def promote_batch_markers(spark: SparkSession, folder: str) -> DataFrame:
    """Promote all pending initial rows and return the batch markers written to the change log."""
    marker_schema = "feed_name string, batch_id string, inserted_count bigint, rejected_count bigint"
    change_log = _run_promotion(spark, folder).read(CHANGE_LOG)
    return change_log.withColumn("marker", from_json("metadata", marker_schema)).select(
        "marker.feed_name",
        "marker.batch_id",
        "change_type",
        "marker.inserted_count",
        "marker.rejected_count",
        "created_at",
    )


def drain_staged_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Drain all pending incremental rows and return each row's outcome."""
    outcomes = _run_drain(spark, folder).read(OUTCOMES)
    return outcomes.selectExpr(
        "staging_id", *IDENTITY, "outcome", _JOINED_PATHS, "last_error AS error"
    )


def merge_entity_store(spark: SparkSession, folder: str) -> DataFrame:
    """Drain all pending incremental rows and return the full entity store after the merge."""
    context = canonicalize_unless("is_canonical", "context").alias("context")
    entities = _run_drain(spark, folder).read(ENTITIES)
    return entities.select(
        *IDENTITY,
        "object_id",
        "source",
        "source_ref",
        context,
        "created_at",
        "updated_at",
    )


def merge_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Drain all pending incremental rows and return the new change log entries, numbered per entity."""
    change_log = _run_drain(spark, folder).read(CHANGE_LOG)
    return number_rows(change_log, ["subject_id"], ["log_id"], "entry_no").select(
        "staging_id",
        json_tuple("metadata", *IDENTITY).alias(*IDENTITY),
        "entry_no",
        "change_type",
        "metadata",
    )


def merge_batch_tallies(spark: SparkSession, folder: str) -> DataFrame:
    """Drain all pending incremental rows and return the outcome counts per batch."""
    return count_batch_outcomes(_run_drain(spark, folder).read(OUTCOMES), REQUEST_ROWS)


def merge_effective_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Drain staging, treating no-op updates as 'unchanged', and return each row's outcome."""
    outcomes = _run_drain(spark, folder, MergeRules(effective_only=True)).read(OUTCOMES)
    return outcomes.selectExpr("staging_id", "outcome", _JOINED_PATHS)


def merge_with_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Drain staging, also rejecting rows that violate the declared schema, and return each row's outcome."""
    rules = MergeRules(context_fields=CONTEXT_FIELDS.load(spark, folder))
    outcomes = _run_drain(spark, folder, rules).read(OUTCOMES)
    return outcomes.select("staging_id", "outcome", "rejected_by", "error_path")


def export_bulk_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pending incremental rows as bulk request bodies and return one row per request."""
    workspace = create_trial_workspace(spark, folder, STAGING)
    pending_rows = get_pending_rows(workspace.snapshot(), INCREMENTAL)
    return export_requests(pending_rows, f"{workspace.folder.path}/requests")


def _run_promotion(spark: SparkSession, folder: str) -> Workspace:
    workspace = create_trial_workspace(spark, folder, STAGING, ENTITIES)
    promote(workspace)
    return workspace


def _run_drain(
    spark: SparkSession, folder: str, rules: MergeRules = MergeRules()
) -> Workspace:
    workspace = create_trial_workspace(spark, folder, STAGING, ENTITIES)
    drain(workspace, rules=rules)
    return workspace
