"""Delete staging rows that are expired, abandoned or duplicated by a retry.

Only directories that may contain such rows are rewritten; other batches are left untouched.
"""

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_set,
    count_if,
    expr,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from entiloom.functions.documents import canonicalize
from entiloom.jobs.staging import get_pending_rows
from entiloom.operators.sizing import bloom_prefilter, spread
from entiloom.operators.skew import lookup_join
from entiloom.store.scratch import materialize
from entiloom.store.snapshot import Snapshot
from entiloom.store.tables import (
    OUTCOMES,
    REQUIRED_FIELDS,
    RUNNING,
    RUNS,
    STAGING,
    Table,
)
from entiloom.store.workspace import Workspace

logger = logging.getLogger(__name__)

RETENTION_DAYS = 7
_DEDUP_KEY = ["feed_name", "batch_id", "partition_key", "mode", *REQUIRED_FIELDS]


@dataclass(frozen=True)
class CleanupStats:
    """Counts of rows eligible for deletion and rows actually deleted."""

    candidate_count: int = 0
    deleted_count: int = 0


def is_expired(now: datetime, retention_days: int) -> Column:
    """Return whether a row was processed before the retention cutoff; 0 days disables expiry."""
    if retention_days <= 0:
        return lit(False)
    promoted_at = col("promoted_at")
    return promoted_at.isNotNull() & (
        promoted_at < now - timedelta(days=retention_days)
    )


def clean_up(
    workspace: Workspace, retention_days: int = RETENTION_DAYS, *, apply: bool = False
) -> CleanupStats:
    """Count expired staging rows, both loaded and rejected, and delete them if ``apply`` is set.

    Pending rows are kept regardless of age; see :func:`purge_abandoned` for those. A fully expired
    batch, which is the usual case, is dropped without reading its documents.
    """
    with workspace.transaction() as transaction:
        before = transaction.before
        has_expired = is_expired(transaction.now, retention_days)
        expired_rows, expired_outcomes = (
            before.read(table).filter(has_expired) for table in (STAGING, OUTCOMES)
        )
        labels_agg = collect_set(_batch_partition_label(before))
        candidates = expired_rows.select("batch_id").union(
            expired_outcomes.select("batch_id")
        )
        count, batch_ids = candidates.agg(F.count("*"), labels_agg).first()
        logger.info(
            "%d staging rows have expired; deleting %d", count, count if apply else 0
        )
        if not (apply and count):
            return CleanupStats(count)

        def get_retained_rows(snapshot: Snapshot) -> DataFrame:
            return (
                snapshot.read(STAGING)
                .filter(~has_expired)
                .join(expired_outcomes, "staging_id", "left_anti")
            )

        affected = before.covering("batch_id", batch_ids)
        to_rewrite = affected.covering(
            "batch_id",
            get_retained_rows(affected).agg(labels_agg).first()[0] if batch_ids else [],
        )
        for table in (STAGING, OUTCOMES):
            transaction.drop(table, affected)
        for batch in to_rewrite.by_labels(STAGING):
            transaction.rewrite(STAGING, get_retained_rows(batch), within=batch)
        for batch in to_rewrite.by_labels(OUTCOMES):
            transaction.rewrite(
                OUTCOMES, batch.read(OUTCOMES).filter(~has_expired), within=batch
            )
    return CleanupStats(count, count)


def cleanup_preview(
    staging_df: DataFrame, now: datetime, retention_periods: tuple[int, ...]
) -> DataFrame:
    """Count the rows a cleanup would delete per feed and retention period (in days), in one pass."""
    candidate_counts = [
        struct(
            lit(days).alias("retention_days"),
            count_if(is_expired(now, days)).alias("candidate_count"),
        )
        for days in retention_periods
    ]
    feed_counts = staging_df.groupBy("feed_name").agg(
        array(*candidate_counts).alias("settings"), F.count("*").alias("total_rows")
    )
    return feed_counts.selectExpr(
        "feed_name", "inline(settings)", "0L AS deleted_count", "total_rows"
    )


def purge_abandoned(
    workspace: Workspace, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Delete pending rows that are older than the retention period and whose batch has no active run.

    Returns ``purged_count``, ``remaining_count`` and the batch's ``failed_attempts`` for each
    affected feed and batch.
    """
    if retention_days <= 0:
        raise ValueError("pending rows must be kept for at least a day")
    with workspace.transaction() as transaction:
        attempts = (
            transaction.before.read(RUNS)
            .groupBy("batch_id")
            .agg(
                bool_or(col("status") == RUNNING).alias("is_running"),
                expr("count_if(status = 'failed') AS failed_attempts"),
            )
        )
        is_stale = col("ingested_at") < transaction.now - timedelta(days=retention_days)
        is_orphaned = expr(
            "promoted_at IS NULL AND outcome IS NULL AND is_running IS NOT TRUE"
        )

        def flag_abandoned(
            staging_snapshot: Snapshot, outcomes_snapshot: Snapshot
        ) -> DataFrame:
            outcomes = outcomes_snapshot.read(OUTCOMES).select("staging_id", "outcome")
            staging_df = staging_snapshot.read(STAGING).join(
                outcomes, "staging_id", "left"
            )
            joined_df = lookup_join(
                staging_df, attempts, ["batch_id"], "left", spread_by="staging_id"
            )
            return joined_df.withColumn("is_abandoned", is_stale & is_orphaned)

        batch_counts = (
            flag_abandoned(transaction.before, transaction.before)
            .groupBy("feed_name", "batch_id")
            .agg(
                expr("count_if(is_abandoned) AS purged_count"),
                expr("count_if(NOT is_abandoned) AS remaining_count"),
                expr("coalesce(max(failed_attempts), 0) AS failed_attempts"),
            )
        )
        purged_batches = materialize(
            batch_counts.filter("purged_count > 0"),
            "purged",
            labels=collect_set(_batch_partition_label(transaction.before)),
        )
        if purged_batches.count:
            affected = transaction.before.covering(
                "batch_id", purged_batches.measures["labels"]
            )
            for batch in affected.by_labels(STAGING):
                transaction.rewrite(
                    STAGING,
                    flag_abandoned(batch, affected).filter("NOT is_abandoned"),
                    within=batch,
                )
    return purged_batches.rows


def deduplicate_retried_rows(workspace: Workspace) -> DataFrame:
    """Delete duplicate pending rows staged by a retried extraction.

    Rows are duplicates if their feed, batch, partition, mode, required fields and canonicalized
    context match. Keeps the lowest id and returns the removed rows with it as ``kept_staging_id``.
    """
    with workspace.transaction() as transaction:
        pending_df = get_pending_rows(transaction.before).withColumn(
            "key_hash", xxhash64(*_DEDUP_KEY)
        )
        duplicate_hashes = pending_df.groupBy("key_hash").count().filter("count > 1")
        content = to_json(array(*_DEDUP_KEY, canonicalize("context")))
        candidates = spread(
            bloom_prefilter(pending_df, duplicate_hashes, ["key_hash"])
        ).select(
            "staging_id",
            "batch_id",
            "partition_key",
            unhex(sha2(content, 256)).alias("digest"),
        )
        candidates = materialize(candidates, "digests").rows
        digest_groups = candidates.groupBy("digest").agg(
            F.min("staging_id").alias("kept_staging_id"), F.count("*").alias("copies")
        )
        duplicates = lookup_join(
            candidates,
            digest_groups.filter("copies > 1"),
            ["digest"],
            "inner",
            "staging_id",
        )
        removed = materialize(
            duplicates.filter("staging_id != kept_staging_id").drop("digest", "copies"),
            "copies",
            labels=collect_set(_batch_partition_label(transaction.before)),
        )
        if removed.count:
            for batch in transaction.before.covering(
                "batch_id", removed.measures["labels"]
            ).by_labels(STAGING):
                retained_df = batch.read(STAGING).join(
                    removed.rows, "staging_id", "left_anti"
                )
                transaction.rewrite(STAGING, retained_df, within=batch)
    return removed.rows


def compact(workspace: Workspace, table: Table) -> int:
    """Compact a table into well-sized files with upserts applied, and return its row count.

    Batches and subtypes with dedicated directories keep one each, and all other rows share one.
    This also clusters adopted files, so later syncs no longer scan them.
    """
    with workspace.transaction() as transaction:
        before = transaction.before
        partition_col = table.kept_apart
        values = sorted(before.labels(table, partition_col))
        partitions = [
            (before.read(table, **{partition_col: value}), {partition_col: value})
            for value in values
        ]
        is_unpartitioned = (
            col(partition_col).isNull() | ~col(partition_col).isin(values)
            if values
            else lit(True)
        )
        transaction.drop(table, before)
        rows_written = 0
        for df, labels in [
            *partitions,
            (before.read(table).filter(is_unpartitioned), {}),
        ]:
            if table.cluster_by:
                rows_written += transaction.append(table, df, labels, df.count()).count
            else:
                rows_written += transaction.append(
                    table, df.hint("rebalance"), labels
                ).count
    return rows_written


def _batch_partition_label(snapshot: Snapshot) -> Column:
    """Return the batch id if it has its own directories, else null, bounding cardinality by directory count."""
    batch_ids = snapshot.labels(STAGING, "batch_id") | snapshot.labels(
        OUTCOMES, "batch_id"
    )
    return when(col("batch_id").isin(sorted(batch_ids)), col("batch_id"))
