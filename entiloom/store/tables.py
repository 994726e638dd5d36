"""Workspace table definitions and constants for their column values."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

IDENTITY = ["subtype", "canonical_name"]
# Top-level context keys and required string fields, in validation order.
DIMENSIONS = (
    "attributes",
    "measures",
    "actors",
    "temporals",
    "locations",
    "intents",
    "processes",
)
REQUIRED_FIELDS = ("subtype", "source", "source_ref", "canonical_name")

# Run modes and statuses.
INITIAL, INCREMENTAL = "initial", "incremental"
RUNNING = "running"
SUCCEEDED = "succeeded"
FAILED = "failed"
# Drain outcomes, additional promotion outcomes, and the change type of a batch marker.
CREATED = "created"
UPDATED = "updated"
UNCHANGED = "unchanged"
REJECTED = "rejected"
INSERTED = "inserted"
SKIPPED = "skipped"
HELD = "held"
INITIAL_LOAD = "initial_load"
# Dead-letter reason codes for rows rejected by a mapping and by the store, respectively.
MAPPING_ERROR = "TRANSFORM_ERROR"
MERGE_ERROR = "BULK_API_ERROR"

# Staged rows are applied in batch order, then in source order within each batch. Storing the
# position in a column avoids a sort during extraction. Rows staged by external writers have neither
# column and are ordered by ID.
MERGE_ORDER = ["planned_at", "source_position", "staging_id"]


@dataclass(frozen=True)
class Table:
    """A table's name and declared schema.

    ``key`` is the upsert key and is never null.
    ``id_column`` is a unique numeric ID column.
    ``cluster_by`` lists the lookup columns, whose values are the same in all versions of a row.
    Parts with different values for the ``kept_apart`` label are never compacted together.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    id_column: str | None = None
    cluster_by: tuple[str, ...] = ()
    kept_apart: str | None = None

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    def path_in(self, folder: str) -> str:
        """Return the table's path within an export directory."""
        return f"{folder.rstrip('/')}/{self.name}.parquet"

    def load(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the table from an export directory."""
        return self.scan(spark, [self.path_in(folder)])

    def scan(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        """Read Parquet paths with this table's schema. Columns missing from a file are null."""
        if not paths:
            return spark.range(0).filter("false").selectExpr(*self.projection(()))
        return spark.read.schema(self.schema).parquet(*paths)

    def projection(self, available_columns: tuple[str, ...] | list[str]) -> list[str]:
        """Build SQL expressions that cast to the declared schema, filling missing columns with null."""
        return [
            f"CAST({f'`{name}`' if name in available_columns else 'NULL'} AS {dtype}) AS `{name}`"
            for name, dtype in self.columns.items()
        ]


_MAPPED_COLUMNS = {
    "subtype": "string",
    "source": "string",
    "source_ref": "string",
    "canonical_name": "string",
    "context": "string",
}
_ORIGIN_COLUMNS = {
    "feed_name": "string",
    "batch_id": "string",
    "partition_key": "string",
}

# ``is_canonical`` is true if the context was written by a merge, which always uses canonical form.
# The last three columns record lineage to the staging row of a backfilled entity, since backfills
# write no row-level log entries. They are null once the entity has a change log entry.
ENTITIES = Table(
    "entities",
    {
        "object_id": "bigint",
        **_MAPPED_COLUMNS,
        "created_at": "timestamp",
        "updated_at": "timestamp",
        "is_canonical": "boolean",
        "batch_id": "string",
        "partition_key": "string",
        "staging_id": "bigint",
    },
    key=("object_id",),
    id_column="object_id",
    cluster_by=tuple(IDENTITY),
    kept_apart="subtype",
)

STAGING = Table(
    "staging_rows",
    {
        "staging_id": "bigint",
        **_MAPPED_COLUMNS,
        **_ORIGIN_COLUMNS,
        "mode": "string",
        "planned_at": "timestamp",
        "source_position": "bigint",
        "ingested_at": "timestamp",
        "promoted_at": "timestamp",
        "last_error": "string",
    },
    id_column="staging_id",
    kept_apart="batch_id",
)

# The outcome of each processed staging row, stored separately to avoid rewriting staged documents.
# Only a drain populates the identity and merge result columns.
OUTCOMES = Table(
    "staging_outcomes",
    {
        "staging_id": "bigint",
        **_ORIGIN_COLUMNS,
        "subtype": "string",
        "canonical_name": "string",
        "source_ref": "string",
        "source_position": "bigint",
        "outcome": "string",
        "changed_paths": "array<string>",
        "context_after": "string",
        "rejected_by": "string",
        "error_path": "string",
        "promoted_at": "timestamp",
        "last_error": "string",
    },
    kept_apart="batch_id",
)

CHANGE_LOG = Table(
    "change_log",
    {
        "log_id": "bigint",
        "change_type": "string",
        "subject_id": "bigint",
        "metadata": "string",
        "created_at": "timestamp",
        "batch_id": "string",
        "staging_id": "bigint",
    },
    id_column="log_id",
)

DEAD_LETTERS = Table(
    "dead_letters",
    {
        "rejection_id": "bigint",
        **_ORIGIN_COLUMNS,
        "source_ref": "string",
        "planned_at": "timestamp",
        "source_position": "bigint",
        "staging_id": "bigint",
        "source_payload": "string",
        "failed_field": "string",
        "reason_code": "string",
        "reason": "string",
        "rejected_at": "timestamp",
        "reprocessed_at": "timestamp",
    },
    key=("rejection_id",),
    id_column="rejection_id",
)

RUNS = Table(
    "sync_runs",
    {
        "run_id": "string",
        "feed_name": "string",
        "mode": "string",
        "batch_id": "string",
        "started_at": "timestamp",
        "finished_at": "timestamp",
        "watermark_used": "string",
        "watermark_set": "string",
        "status": "string",
        "error": "string",
        "rows_inserted": "bigint",
        "rows_rejected": "bigint",
    },
    key=("run_id",),
)

# A message requests the extraction of one partition; its receipt acknowledges completion.
MESSAGES = Table(
    "partition_messages",
    {
        "message_id": "string",
        **_ORIGIN_COLUMNS,
        "mode": "string",
        "run_id": "string",
        "source_filter": "string",
        "since": "string",
        "until": "string",
        "watermark_at_start": "string",
        "estimated_rows": "bigint",
        "sent_at": "timestamp",
    },
)

RECEIPTS = Table(
    "partition_receipts",
    {
        "message_id": "string",
        **_ORIGIN_COLUMNS,
        "status": "string",
        "rows_extracted": "bigint",
        "rows_failed": "bigint",
        "rows_staged": "bigint",
    },
)

CONTEXT_FIELDS = Table(
    "context_fields",
    {
        "subtype": "string",
        "dimension": "string",
        "field_name": "string",
        "field_type": "string",
        "is_required": "boolean",
        "is_nullable": "boolean",
        "allowed_values": "array<string>",
    },
)

CONTEXT_FIELD_CHANGES = Table("context_field_changes", CONTEXT_FIELDS.columns)

WORKSPACE_TABLES = {
    table.name: table
    for table in (
        ENTITIES,
        STAGING,
        OUTCOMES,
        CHANGE_LOG,
        DEAD_LETTERS,
        RUNS,
        MESSAGES,
        RECEIPTS,
    )
}
