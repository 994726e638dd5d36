"""Write rejected rows to the dead-letter table and reprocess them."""

from collections.abc import Callable, Mapping, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    struct,
    when,
)

from entiloom.feeds.mapping import MAPPED_FIELDS, RowMapping, apply_mapping
from entiloom.functions.documents import canonicalize, extract_member_strings
from entiloom.functions.members import as_string, member, read_json
from entiloom.jobs.parallel import run_in_parallel
from entiloom.jobs.staging import first_empty_field, staging_rows
from entiloom.operators.schema_check import with_violations
from entiloom.operators.sizing import bloom_prefilter, spread
from entiloom.operators.skew import lookup_join
from entiloom.sources.table import UNREADABLE_LINE
from entiloom.store.scratch import WriteResult, materialize
from entiloom.store.snapshot import Snapshot
from entiloom.store.tables import (
    DEAD_LETTERS,
    ENTITIES,
    IDENTITY,
    INCREMENTAL,
    MAPPING_ERROR,
    MERGE_ERROR,
    MERGE_ORDER,
    REQUIRED_FIELDS,
    SKIPPED,
    STAGING,
)
from entiloom.store.workspace import Transaction, Workspace

# Possible statuses of a retried dead letter.
RESTAGED = "restaged"
STILL_REJECTED = "still_rejected"
SUPERSEDED = "superseded"

_SOURCE_ROW_KEY = ["feed_name", "source_ref"]


def write_letters(
    transaction: Transaction, rejected_df: DataFrame, feed_name: str | None = None
) -> WriteResult:
    """Append rejected rows as unresolved dead letters. Rows must include their origin, payload and reason."""
    audit_cols = {
        "rejection_id": transaction.fresh_ids(DEAD_LETTERS, feed_name),
        "rejected_at": lit(transaction.now),
    }
    return transaction.append(DEAD_LETTERS, rejected_df.withColumns(audit_cols))


def quarantine(
    workspace: Workspace,
    feed_name: str,
    source_df: DataFrame,
    mapping: RowMapping,
    position_col: str | None = None,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Write the rows rejected by ``mapping`` as one batch of dead letters and return them.

    Nothing is staged, so this can also be used to test a mapping. Columns in ``passthrough_cols``
    are excluded from the payload.
    """
    rejected_df = apply_mapping(
        spread(source_df), mapping, position_col, passthrough_cols
    ).filter("reason IS NOT NULL")
    lineage_cols = {"feed_name": lit(feed_name), "batch_id": lit(str(uuid4()))}
    with workspace.transaction() as transaction:
        return write_letters(
            transaction, rejected_df.withColumns(lineage_cols), feed_name
        ).rows


def reprocess(
    workspace: Workspace,
    feed_name: str,
    mapping: RowMapping,
    fields: Mapping[str, str],
    *,
    include_superseded: bool = False,
) -> DataFrame:
    """Retry a feed's unresolved mapping failures with its current mapping.

    Rows that now pass are staged as one new incremental batch, and their dead letters are marked as
    reprocessed in the same commit. The rest stay unresolved. ``fields`` maps the payload's source
    column names to their types. Returns each dead letter's ``rejection_id`` and ``status`` with the
    mapped row or its ``failed_field`` and ``reason``. Restaged rows also have ``reprocessed_at`` and
    the ``batch_id`` to drain.

    Payloads date from the time of rejection and may be stale. If a later version of the source row
    has been loaded, or the entity has changed since, the dead letter is *superseded* and stays
    unresolved unless ``include_superseded`` is set.
    """
    # A malformed line has only some of its fields, so it must stay rejected.
    fields = {**fields, UNREADABLE_LINE: "string"}

    def reapply_mapping(dead_letters_df: DataFrame) -> DataFrame:
        parsed_df = dead_letters_df.withColumn(
            "members", extract_member_strings("letter.source_payload", list(fields))
        )
        columns = (
            col("members")[i].try_cast(dtype).alias(name)
            for i, (name, dtype) in enumerate(fields.items())
        )
        return apply_mapping(
            parsed_df.select("letter", *columns), mapping, carry=["letter"]
        )

    return _retry(
        workspace, feed_name, MAPPING_ERROR, reapply_mapping, include_superseded
    )


def restage_rejected(
    workspace: Workspace,
    feed_name: str | None = None,
    context_fields: DataFrame | None = None,
    *,
    include_superseded: bool = False,
) -> DataFrame:
    """Restage rows that were rejected during a merge but are now valid, e.g. after a schema change.

    Behavior and output match :func:`reprocess`. Covers all feeds unless ``feed_name`` is given.
    """

    def revalidate(dead_letters_df: DataFrame) -> DataFrame:
        parsed_df = dead_letters_df.withColumn(
            "payload", read_json("letter.source_payload")
        ).select(
            "letter",
            *(
                as_string(member("payload", name)).alias(name)
                for name in REQUIRED_FIELDS
            ),
            canonicalize("letter.source_payload", member="context").alias("context"),
        )
        failed_fields = [
            first_empty_field(),
            expr("if(left(context, 1) IN ('{', '['), NULL, 'context')"),
        ]
        if context_fields is not None:
            parsed_df = with_violations(parsed_df, context_fields)
            failed_fields.append(array_min("violations")["path"])
        return parsed_df.withColumn(
            "failed_field", coalesce(*failed_fields)
        ).withColumn("reason", expr("failed_field || ' is still refused'"))

    return _retry(workspace, feed_name, MERGE_ERROR, revalidate, include_superseded)


def _retry(
    workspace: Workspace,
    feed_name: str | None,
    reason_code: str,
    retry_fn: Callable[[DataFrame], DataFrame],
    include_superseded: bool,
) -> DataFrame:
    """Retry unresolved dead letters and stage those that pass.

    ``retry_fn`` receives them in a ``letter`` struct column and returns a null ``reason`` for valid rows.
    """
    batch_id = str(uuid4())
    with workspace.transaction() as transaction:
        now = lit(transaction.now)
        transaction.claim(DEAD_LETTERS, feed_name and [feed_name])
        dead_letters_df = transaction.before.read(
            DEAD_LETTERS, feed_name=feed_name, reason_code=reason_code
        )
        dead_letters_df = spread(
            dead_letters_df.filter("reprocessed_at IS NULL")
        ).select(struct("*").alias("letter"))
        status = (
            when(col("reason").isNull(), RESTAGED)
            .otherwise(STILL_REJECTED)
            .alias("status")
        )
        attempts = materialize(
            retry_fn(dead_letters_df).select("letter", status, *MAPPED_FIELDS),
            "reprocessed",
        )
        if not include_superseded:
            attempts = materialize(
                _with_superseded(attempts, transaction.before, feed_name), "reprocessed"
            )

        is_restaged = col("status") == RESTAGED
        staged_df = attempts.rows.filter(is_restaged).withColumns(
            {
                "staging_id": transaction.fresh_ids(STAGING, feed_name),
                "feed_name": col("letter.feed_name"),
                "batch_id": lit(batch_id),
                "partition_key": lit(DEAD_LETTERS.name),
                "mode": lit(INCREMENTAL),
                "planned_at": coalesce("letter.planned_at", "letter.rejected_at"),
                "source_position": coalesce(
                    "letter.source_position", "letter.staging_id", "letter.rejection_id"
                ),
                "ingested_at": now,
            }
        )
        resolved_df = (
            attempts.rows.filter(is_restaged)
            .select("letter.*")
            .withColumn("reprocessed_at", now)
        )
        run_in_parallel(
            workspace.spark,
            lambda: transaction.append(
                STAGING, staged_df, {"feed_name": feed_name, "batch_id": batch_id}
            ),
            lambda: transaction.upsert(DEAD_LETTERS, resolved_df),
        )
    audit_cols = when(is_restaged, now).alias("reprocessed_at"), when(
        is_restaged, batch_id
    ).alias("batch_id")
    return attempts.rows.select(
        "letter.rejection_id", "status", *MAPPED_FIELDS, *audit_cols
    )


def _with_superseded(
    attempts: WriteResult, snapshot: Snapshot, feed_name: str | None
) -> DataFrame:
    """Mark rows as superseded if restaging them would overwrite newer data.

    Staging identifies later versions, even within the drain that rejected the row. The entity's
    ``updated_at`` still detects changes after staging has been cleaned up.
    """
    df = attempts.rows.withColumn("feed_name", col("letter.feed_name"))
    loaded_df = staging_rows(snapshot, feed_name).filter(
        f"promoted_at IS NOT NULL AND last_error IS NULL AND NOT outcome <=> '{SKIPPED}'"
    )
    latest_loads_df = (
        bloom_prefilter(loaded_df, df, _SOURCE_ROW_KEY, attempts.count)
        .groupBy(*_SOURCE_ROW_KEY)
        .agg(
            F.max(coalesce("planned_at", "ingested_at")).alias("last_read_at"),
            F.max(struct(*MERGE_ORDER)).alias("last_place"),
        )
    )
    existing_df = snapshot.around(ENTITIES, df, attempts.count).read(
        ENTITIES,
        lambda entities_df: bloom_prefilter(entities_df, df, IDENTITY, attempts.count),
    )
    for lookup_df, keys in (latest_loads_df, _SOURCE_ROW_KEY), (
        existing_df.select(*IDENTITY, "updated_at"),
        IDENTITY,
    ):
        df = lookup_join(df, lookup_df, keys, "left", spread_by="letter.rejection_id")
    sort_key = when(
        col("letter.staging_id").isNotNull(),
        struct(*(f"letter.{name}" for name in MERGE_ORDER)),
    )
    is_stale = (greatest("last_read_at", "updated_at") > col("letter.rejected_at")) | (
        col("last_place") > sort_key
    )
    status = when((col("status") == RESTAGED) & is_stale, SUPERSEDED).otherwise(
        col("status")
    )
    return df.withColumn("status", status).select(*attempts.rows.columns)
