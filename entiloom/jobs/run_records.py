"""Read and maintain the run history table, which stores each feed's watermark."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, greatest, lit

from entiloom.functions.times import MICROS_PER_SECOND, shift_time
from entiloom.jobs.staging import staging_rows
from entiloom.reports.runs import latest_watermarks
from entiloom.store.tables import FAILED, INITIAL, RUNNING, RUNS, SUCCEEDED
from entiloom.store.workspace import Workspace

# Timeout after which an active run is considered stuck, and the error recorded when closing it.
STUCK_AFTER = timedelta(hours=1)
STUCK_ERROR = "manual: orphaned by handler crash"


def get_stored_watermark(workspace: Workspace, feed_name: str) -> str | None:
    """Return the watermark for the feed's next incremental run, or None if it needs a full read."""
    row = (
        latest_watermarks(workspace.read(RUNS, feed_name=feed_name))
        .select("watermark")
        .first()
    )
    return row and (row.watermark or None)


def open_run(
    workspace: Workspace,
    run_id: str,
    feed_name: str,
    mode: str,
    batch_id: str,
    since: str | None,
) -> DataFrame:
    """Record a run as running and return its record."""
    with workspace.transaction() as transaction:
        values = {
            "run_id": run_id,
            "feed_name": feed_name,
            "mode": mode,
            "batch_id": batch_id,
            "started_at": transaction.now,
            "watermark_used": since,
            "status": RUNNING,
        }
        record = workspace.spark.range(1, numPartitions=1).withColumns(
            {name: lit(value) for name, value in values.items()}
        )
        transaction.claim(RUNS, [feed_name])
        return transaction.upsert(RUNS, record).rows


def close_run(
    workspace: Workspace, feed_name: str, record: DataFrame, status: str, **results
) -> None:
    """Mark ``record`` as finished and upsert it; see :func:`mark_finished` for ``results``."""
    with workspace.transaction() as transaction:
        transaction.claim(RUNS, [feed_name])
        transaction.upsert(
            RUNS, mark_finished(record, transaction.now, status, **results)
        )


def mark_finished(
    runs: DataFrame,
    now: datetime,
    status: str,
    error: str | None = None,
    **results: Column | str | int | None,
) -> DataFrame:
    """Return the run records with their final status, finish time and results set.

    ``error`` is always overwritten. ``results`` may include ``watermark_set``, ``rows_inserted`` and
    ``rows_rejected``; any that is null or omitted keeps its existing value.
    """
    completion_cols = {
        "status": lit(status),
        "finished_at": lit(now),
        "error": lit(error),
    }
    return runs.withColumns(
        completion_cols
        | {name: coalesce(lit(value), name) for name, value in results.items()}
    )


def set_status(workspace: Workspace, run_id: str, status: str) -> None:
    """Update only the status of a run, for example when resuming it manually."""
    if status not in (RUNNING, SUCCEEDED, FAILED):
        raise ValueError(f"unknown status {status!r}")
    with workspace.transaction() as transaction:
        record = transaction.before.read(RUNS, run_id=run_id)
        if not transaction.upsert(RUNS, record.withColumn("status", lit(status))).count:
            raise LookupError(f"there is no run {run_id!r}")


def finish_drained_runs(workspace: Workspace) -> DataFrame:
    """Mark active runs whose batch has no pending rows as succeeded, and return them.

    If the batch has any rows, the run's counts are set to its loaded and rejected row counts.
    """
    with workspace.transaction() as transaction:
        batch_counts = (
            staging_rows(transaction.before)
            .groupBy("batch_id")
            .agg(
                expr("count_if(promoted_at IS NULL) AS pending"),
                expr("count_if(last_error IS NULL) AS loaded"),
                expr("count(last_error) AS rejected"),
            )
        )
        active_runs = transaction.before.read(RUNS, status=RUNNING)
        drained_runs = active_runs.join(batch_counts, "batch_id", "left").filter(
            "coalesce(pending, 0) = 0"
        )
        counts = {"rows_inserted": col("loaded"), "rows_rejected": col("rejected")}
        return transaction.upsert(
            RUNS, mark_finished(drained_runs, transaction.now, SUCCEEDED, **counts)
        ).rows


def reap_stuck_runs(
    workspace: Workspace, timeout: timedelta = STUCK_AFTER
) -> DataFrame:
    """Mark runs that have been running longer than ``timeout`` as failed, and return them.

    Watermarks do not advance, so the next run rereads the same data.
    """
    with workspace.transaction() as transaction:
        active_runs = transaction.before.read(RUNS, status=RUNNING)
        stuck_runs = active_runs.filter(col("started_at") < transaction.now - timeout)
        return transaction.upsert(
            RUNS, mark_finished(stuck_runs, transaction.now, FAILED, STUCK_ERROR)
        ).rows


def seed_watermarks(workspace: Workspace, watermark: str, *new_feeds: str) -> DataFrame:
    """Seed feeds that have no watermark with a synthetic successful run, to avoid a full read.

    Applies to feeds with existing runs and to ``new_feeds``, which may have none. The synthetic run
    is timestamped after every other run of its feed. Returns the added records.
    """
    if not watermark:
        raise ValueError("the watermark to seed must not be empty")
    with workspace.transaction() as transaction:
        new_feeds_df = workspace.spark.range(1, numPartitions=1).select(
            explode(lit(list(new_feeds)).cast("array<string>")).alias("feed_name")
        )
        runs = transaction.before.read(RUNS).unionByName(
            new_feeds_df, allowMissingColumns=True
        )
        feeds_to_seed = latest_watermarks(
            runs, F.max("started_at").alias("last_start")
        ).filter("full_read")
        seeded_at = greatest(
            lit(transaction.now), shift_time(col("last_start"), MICROS_PER_SECOND)
        )
        seed_runs = feeds_to_seed.withColumns(
            {
                "run_id": expr("uuid()"),
                "batch_id": expr("uuid()"),
                "mode": lit(INITIAL),
                "status": lit(SUCCEEDED),
                "started_at": seeded_at,
                "finished_at": seeded_at,
                "watermark_set": lit(watermark),
            }
        )
        return transaction.append(RUNS, seed_runs).rows
