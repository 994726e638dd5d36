"""Continuously sync the entity store from a stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from entiloom.feeds.feed import MergeRules
from entiloom.feeds.mapping import RowMapping, apply_mapping
from entiloom.jobs.dead_letters import write_letters
from entiloom.jobs.drain import merge_rows
from entiloom.jobs.parallel import run_in_parallel
from entiloom.jobs.staging import first_empty_field
from entiloom.operators.sizing import bloom_prefilter
from entiloom.store.scratch import materialize
from entiloom.store.tables import IDENTITY, INCREMENTAL, OUTCOMES, STAGING, Table
from entiloom.store.workspace import Transaction, Workspace
from entiloom.streaming.sink import materialize_micro_batch, start_stream

# The highest applied offset for each stream and entity key.
APPLIED_OFFSETS = Table(
    "applied_offsets",
    {
        "feed_name": "string",
        "subtype": "string",
        "canonical_name": "string",
        "last_offset": "bigint",
    },
    key=("feed_name", *IDENTITY),
    cluster_by=tuple(IDENTITY),
)

# Outcomes of streamed staging rows. Their IDs come from an external writer and may collide with the workspace's.
STREAMED_OUTCOMES = Table("streamed_outcomes", OUTCOMES.columns)

# Streams can redeliver rows, and a duplicate must not count as a change.
STREAM_RULES = MergeRules(effective_only=True)


def drain_continuously(
    workspace: Workspace,
    staging_df: DataFrame,
    rules: MergeRules = STREAM_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge pending incremental rows from a staging stream into the store.

    If micro-batches arrive in ``staging_id`` order, the result matches a single batch drain. Each
    row's outcome is recorded in ``STREAMED_OUTCOMES``, and redelivered IDs are skipped.
    """
    pending_df = staging_df.selectExpr(*STAGING.projection(staging_df.columns)).filter(
        (col("mode") == INCREMENTAL) & col("promoted_at").isNull()
    )

    def process_batch(
        transaction: Transaction, batch_df: DataFrame, batch_id: str
    ) -> None:
        id_col = col("staging_id")
        batch = materialize_micro_batch(
            workspace,
            batch_df.dropDuplicates(["staging_id"]),
            least=F.min(id_col),
            greatest=F.max(id_col),
        )
        # IDs mostly increase, so file min/max statistics prune nearly all earlier outcomes.
        in_range = id_col.between(batch.measures["least"], batch.measures["greatest"])
        outcomes_df = transaction.before.read(STREAMED_OUTCOMES).filter(in_range)
        outcomes_df = bloom_prefilter(
            outcomes_df, batch.rows, ["staging_id"], batch.count
        )
        merge_rows(
            transaction,
            batch.rows.join(outcomes_df, "staging_id", "left_anti"),
            rules,
            STREAMED_OUTCOMES,
        )

    return start_stream(workspace, "drain", pending_df, process_batch, interval)


def sync_continuously(
    workspace: Workspace,
    feed_name: str,
    changes_df: DataFrame,
    mapping: RowMapping,
    offset_column: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Map a stream of full source rows and upsert them into the store.

    ``offset_column`` holds each change's position in its feed; rows with equal offsets are
    redeliveries. Each micro-batch merges only the highest offset per entity key, and only if it
    exceeds the last applied offset, so arrival order does not matter and a hot key costs one merge.
    Rows that fail mapping or have an empty required field become dead letters, once per
    delivery.
    """

    def map_and_validate(df: DataFrame) -> DataFrame:
        invalid_field = coalesce("mapped_failed_field", first_empty_field("mapped_"))
        reason = coalesce("mapped_reason", concat(invalid_field, lit(" is empty")))
        return mapping(df).withColumns(
            {"mapped_failed_field": invalid_field, "mapped_reason": reason}
        )

    def process_batch(
        transaction: Transaction, batch_df: DataFrame, batch_id: str
    ) -> None:
        origin = {
            "feed_name": feed_name,
            "batch_id": batch_id,
            "partition_key": "stream",
        }
        batch = materialize_micro_batch(
            workspace,
            batch_df.withColumns({name: lit(value) for name, value in origin.items()}),
        )
        rejected_df, valid_df = (
            batch.rows.filter(f"reason IS {null_check}")
            for null_check in ("NOT NULL", "NULL")
        )
        transaction.claim(APPLIED_OFFSETS, [feed_name])
        applied_offsets_df = transaction.before.around(
            APPLIED_OFFSETS, valid_df, batch.count
        ).read(
            APPLIED_OFFSETS,
            lambda df: bloom_prefilter(df, valid_df, IDENTITY, batch.count),
            feed_name=feed_name,
        )
        unapplied, _ = run_in_parallel(
            workspace.spark,
            lambda: materialize(
                _get_latest_unapplied_changes(valid_df, applied_offsets_df), "fresh"
            ),
            lambda: write_letters(transaction, rejected_df, feed_name),
        )
        offsets_df = unapplied.rows.withColumnRenamed("source_position", "last_offset")
        labels = {"feed_name": feed_name}
        run_in_parallel(
            workspace.spark,
            lambda: merge_rows(
                transaction, unapplied.rows, STREAM_RULES, labels=labels
            ),
            lambda: transaction.upsert(
                APPLIED_OFFSETS, offsets_df, labels, unapplied.count
            ),
        )

    mapped_df = apply_mapping(
        changes_df, map_and_validate, offset_column, carry=[offset_column]
    )
    return start_stream(
        workspace, f"sync-{feed_name}", mapped_df, process_batch, interval
    )


def _get_latest_unapplied_changes(
    valid_df: DataFrame, applied_offsets_df: DataFrame
) -> DataFrame:
    """Return each entity key's latest change as a staging row, if its offset exceeds the last applied one."""
    latest_df = valid_df.groupBy(*IDENTITY).agg(
        max_by(struct("*"), "source_position").alias("change")
    )
    unapplied_df = latest_df.join(applied_offsets_df, IDENTITY, "left").filter(
        "last_offset IS NULL OR change.source_position > last_offset"
    )
    changes_df = unapplied_df.selectExpr(
        "change.*", "change.source_position AS staging_id"
    )
    return changes_df.selectExpr(*STAGING.projection(changes_df.columns))
