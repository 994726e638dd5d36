"""Recovery drills that deliberately repeat or interrupt runs to demonstrate idempotency and crash recovery.

The workspace is reopened after each interruption, so the next attempt sees only persisted state.
"""

from contextlib import suppress
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, when

from entiloom.feeds.customers import CustomerTables, customer_feed
from entiloom.jobs.drain import drain
from entiloom.jobs.run import run_feed, trigger
from entiloom.jobs.staging import get_pending_rows
from entiloom.queries.exports import (
    EXPORTED_AT,
    create_drill_workspace,
    reopen_workspace,
    create_trial_workspace,
)
from entiloom.store.tables import (
    CHANGE_LOG,
    ENTITIES,
    INCREMENTAL,
    INITIAL,
    INITIAL_LOAD,
    INSERTED,
    MESSAGES,
    OUTCOMES,
    RUNS,
    STAGING,
)
from entiloom.store.workspace import Workspace

# Selects the partitions processed before the simulated crash: about half of them.
_EVEN_NATION_FILTER = "partition_key RLIKE '[02468]$'"


class SimulatedCrash(Exception):
    """Raised to simulate a crash during a run."""


def initial_load_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Run the backfill twice and return one row per run summarizing the persisted state after it."""
    workspace = create_drill_workspace(spark, folder, ENTITIES)
    feed = customer_feed(CustomerTables.load(spark, folder))
    summaries, tagged_snapshots = [], []
    for run_no in (1, 2):
        run = run_feed(reopen_workspace(workspace), feed, INITIAL)
        snapshot = workspace.snapshot()
        summaries.append(run.summary().withColumn("run_no", lit(run_no)))
        tagged_rows = _union_with_tags(
            entity_count=snapshot.read(ENTITIES),
            staging_total=snapshot.read(STAGING),
            marker_count=snapshot.read(CHANGE_LOG, change_type=INITIAL_LOAD),
        )
        tagged_snapshots.append(tagged_rows.withColumn("run_no", lit(run_no)))
    count_cols = ("entity_count", "staging_total", "marker_count")
    counts = _count_tags(
        reduce(DataFrame.union, tagged_snapshots), "run_no", *count_cols
    )
    return (
        reduce(DataFrame.union, summaries)
        .join(counts, "run_no")
        .select(
            "run_no",
            "status",
            "extracted",
            "transform_failed",
            "staged",
            "inserted",
            *count_cols
        )
    )


def initial_load_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt a backfill after staging the even-numbered nations, then resume it with the same batch id."""
    workspace = create_drill_workspace(spark, folder, ENTITIES)
    feed = customer_feed(CustomerTables.load(spark, folder))
    with suppress(SimulatedCrash), trigger(workspace, feed, INITIAL) as first_run:
        first_run.stage(only=expr(_EVEN_NATION_FILTER))
        raise SimulatedCrash("stopped during extraction")
    crash_snapshot = workspace.snapshot()
    run_feed(reopen_workspace(workspace), feed, INITIAL, batch_id=first_run.batch_id)
    tagged_rows = _union_with_tags(
        "partition_key",
        planned=workspace.read(MESSAGES),
        staged_before_stop=crash_snapshot.read(STAGING),
        staged=workspace.read(STAGING),
        inserted=workspace.read(OUTCOMES, outcome=INSERTED),
    )
    return _count_tags(
        tagged_rows, "partition_key", "staged_before_stop", "staged", "inserted"
    )


def sync_after_failed_run(spark: SparkSession, folder: str) -> DataFrame:
    """Fail an incremental sync after merging the even-numbered nations, then run the next sync."""
    workspace = create_drill_workspace(spark, folder, ENTITIES, RUNS)
    feed = customer_feed(CustomerTables.load(spark, folder))
    with suppress(SimulatedCrash), trigger(workspace, feed, INCREMENTAL) as first_run:
        first_run.stage()
        first_run.drain(only=expr(_EVEN_NATION_FILTER))
        raise SimulatedCrash("stopped during the drain")
    second_run = run_feed(reopen_workspace(workspace), feed, INCREMENTAL)
    first_outcomes = workspace.read(OUTCOMES, batch_id=first_run.batch_id)
    return (
        workspace.read(OUTCOMES, batch_id=second_run.batch_id)
        .join(
            first_outcomes.selectExpr("source_ref", "outcome AS first_outcome"),
            "source_ref",
            "left",
        )
        .selectExpr(
            "source_ref", "canonical_name", "first_outcome", "outcome AS second_outcome"
        )
    )


def drain_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Drain the lower half of the staging id range, then restart from persisted state and drain the rest."""
    workspace = create_trial_workspace(spark, folder, STAGING, ENTITIES)
    pending = get_pending_rows(workspace.snapshot(), INCREMENTAL)
    min_id, max_id = pending.agg(F.min("staging_id"), F.max("staging_id")).first()
    drain(workspace, only=col("staging_id") <= ((min_id or 0) + (max_id or 0)) // 2)
    restarted_at = EXPORTED_AT + timedelta(minutes=1)
    drain(Workspace(spark, workspace.folder.path, clock=lambda: restarted_at))
    log_counts = workspace.read(CHANGE_LOG).groupBy("staging_id").count()
    return (
        workspace.read(OUTCOMES)
        .join(log_counts, "staging_id", "left")
        .select(
            "staging_id",
            when(col("promoted_at") < restarted_at, 1).otherwise(2).alias("attempt"),
            "outcome",
            coalesce("count", lit(0)).alias("log_entries"),
        )
    )


def _union_with_tags(*columns: str, **tables: DataFrame) -> DataFrame:
    """Union ``columns`` from all tables, adding each table's keyword name as a ``tag`` column."""
    tagged_dfs = [
        df.select(*columns, lit(tag).alias("tag")) for tag, df in tables.items()
    ]
    return reduce(DataFrame.union, tagged_dfs)


def _count_tags(df: DataFrame, key: str, *tags: str) -> DataFrame:
    return df.groupBy(key).agg(
        *(count_if(col("tag") == tag).alias(tag) for tag in tags)
    )
