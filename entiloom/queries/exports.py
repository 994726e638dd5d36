"""Reference timestamps and workspace helpers for the predefined jobs."""

from datetime import UTC, datetime, timedelta
from itertools import count

from pyspark.sql import SparkSession

from entiloom.store.scratch import scratch_path
from entiloom.store.tables import Table
from entiloom.store.workspace import Workspace

# Export timestamp of the tables. Jobs use it as the current time so that results are reproducible.
EXPORTED_AT = datetime(2026, 4, 11, tzinfo=UTC)
# Default lower bound for jobs that query recent changes.
MONTH_START = "2026-04-01T00:00:00Z"


def create_trial_workspace(
    spark: SparkSession, folder: str, *tables: Table, now: datetime = EXPORTED_AT
) -> Workspace:
    """Create a workspace with its clock frozen at ``now`` and ``tables`` seeded from the export."""
    workspace = Workspace(spark, scratch_path(spark, "workspace"), clock=lambda: now)
    with workspace.transaction() as transaction:
        for table in tables:
            transaction.adopt(table, table.path_in(folder))
    return workspace


def create_drill_workspace(
    spark: SparkSession, folder: str, *tables: Table
) -> Workspace:
    """Create a trial workspace whose clock advances one second per call, so runs get increasing timestamps."""
    workspace = create_trial_workspace(spark, folder, *tables)
    seconds = count()
    workspace.clock = lambda: EXPORTED_AT + timedelta(seconds=next(seconds))
    return workspace


def reopen_workspace(workspace: Workspace) -> Workspace:
    """Reopen the workspace from its persisted state, as a new process would."""
    return Workspace(workspace.spark, workspace.folder.path, workspace.clock)
