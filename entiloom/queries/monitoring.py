"""Reports on runs, staging, dead letters and the change log."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from entiloom.queries.exports import EXPORTED_AT
from entiloom.reports import changes, runs, staging
from entiloom.store.tables import CHANGE_LOG, DEAD_LETTERS, ENTITIES, RUNS, STAGING


def latest_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the watermark from which each feed's next incremental run starts."""
    return runs.latest_watermarks(RUNS.load(spark, folder))


def recent_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feed's five latest runs, with row counts cast to 32-bit integers to match the export."""
    counts = {
        name: col(name).cast("int") for name in ("rows_inserted", "rows_rejected")
    }
    return runs.recent_runs(RUNS.load(spark, folder)).withColumns(counts)


def overlapping_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of runs of the same feed that overlapped in time."""
    return runs.find_overlapping_runs(RUNS.load(spark, folder))


def run_health_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily success, failure and row counts and p95 run duration per feed and mode."""
    return runs.daily_health(RUNS.load(spark, folder))


def run_duration_model(
    spark: SparkSession, folder: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Predict the duration of the last week's runs from their size, using a model trained on earlier runs."""
    return runs.forecast_durations(
        RUNS.load(spark, folder), trained_before=now - timedelta(days=7)
    )


def validate_staged_batches(
    spark: SparkSession, folder: str, min_rows: int = 5
) -> DataFrame:
    """Return each batch's staged and rejected counts, top rejection reason and whether it meets ``min_rows``."""
    return staging.validate_batches(
        STAGING.load(spark, folder), min_rows, RUNS.load(spark, folder)
    )


def staging_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feed's pending, loaded and rejected staging row counts and its backlog age."""
    return staging.backlog(STAGING.load(spark, folder))


def reject_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Return each batch's rejection reasons, most frequent first."""
    return staging.reject_reasons(STAGING.load(spark, folder))


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each feed has any rejected rows."""
    return staging.reject_summary(STAGING.load(spark, folder))


def recent_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feed's 20 latest rejected staging rows."""
    return staging.recent_rejects(STAGING.load(spark, folder))


def approx_identity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feed's approximate distinct entity count, per day and overall."""
    return staging.estimate_identity_counts(STAGING.load(spark, folder))


def hot_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hot keys: identities that account for at least 0.5% of the pending rows."""
    return staging.find_hot_identities(STAGING.load(spark, folder))


def promote_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return staging-to-store latency percentiles per feed and mode."""
    return staging.wait_percentiles(STAGING.load(spark, folder))


def dead_letter_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Count the unresolved dead letters per feed and cause, including how many are now obsolete."""
    return staging.dead_letter_backlog(
        DEAD_LETTERS.load(spark, folder), STAGING.load(spark, folder)
    )


def recent_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five latest change log entries of each type."""
    return changes.recent_changes(CHANGE_LOG.load(spark, folder))


def load_markers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feed's five latest backfill markers."""
    return changes.load_markers(CHANGE_LOG.load(spark, folder))


def changed_path_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the updates to each context field."""
    return changes.count_changed_paths(CHANGE_LOG.load(spark, folder))


def entity_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each entity's change history, flagging changes missing from the log."""
    history = changes.change_history(
        ENTITIES.load(spark, folder), CHANGE_LOG.load(spark, folder)
    )
    return history.select(
        "object_id",
        "subtype",
        "created_entries",
        "updated_entries",
        "last_log_id",
        "last_logged_at",
        "unlogged_change",
    )
