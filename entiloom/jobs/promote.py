"""Promotion: an insert-only bulk load of initial rows that adds new identities to the store."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, struct, to_json, when

from entiloom.jobs.census import Census
from entiloom.jobs.parallel import run_in_parallel
from entiloom.jobs.staging import first_empty_field, get_pending_rows
from entiloom.operators.sizing import broadcast_if_few_rows
from entiloom.store.ids import row_index_in_partition
from entiloom.store.scratch import WriteResult
from entiloom.store.tables import (
    CHANGE_LOG,
    ENTITIES,
    IDENTITY,
    INITIAL,
    INITIAL_LOAD,
    INSERTED,
    MERGE_ORDER,
    OUTCOMES,
    REJECTED,
    SKIPPED,
)
from entiloom.store.workspace import Transaction, Workspace

# Error recorded for a row with an empty required field.
MISSING_FIELD_ERROR = "missing_required_field"
# Number of ids each promotion reserves for change log markers: the most a single task can assign.
_MAX_MARKERS = 2**33


@dataclass(frozen=True)
class PromotionStats:
    """Row counts by outcome."""

    inserted: int = 0
    skipped: int = 0
    rejected: int = 0


def promote(
    workspace: Workspace, feed_name: str | None = None, batch_id: str | None = None
) -> PromotionStats:
    """Promote the pending initial rows of the given batch, or of all batches together.

    Rows with an empty required field are *rejected*. Rows with a previous error are excluded and
    stay pending. Of the rest, the first row of each identity not yet in the store is *inserted*,
    and the others are *skipped*. The change log gets one marker per batch instead of one entry
    per row. Rerunning a promotion inserts nothing.

    Outcomes are computed from the identity columns alone. When nearly all or only a few of the
    rows are inserted, their documents are shuffled only once, into the store's buckets.
    """
    labels = {"feed_name": feed_name, "batch_id": batch_id}
    with workspace.transaction() as transaction:
        pending_df = get_pending_rows(transaction.before, INITIAL, feed_name, batch_id)
        pending_df = pending_df.withColumn("is_complete", first_empty_field().isNull())
        is_blocked = expr("is_complete AND last_error IS NOT NULL")
        census = Census.take(transaction, pending_df.filter(~is_blocked))
        outcomes = _write_outcomes(transaction, census, labels)
        run_in_parallel(
            workspace.spark,
            lambda: _insert(transaction, census, outcomes),
            lambda: _mark(
                transaction, outcomes.rows, pending_df.filter(is_blocked), labels
            ),
        )
    return PromotionStats(
        *(outcomes.measures[outcome] for outcome in (INSERTED, SKIPPED, REJECTED))
    )


def _write_outcomes(
    transaction: Transaction, census: Census, labels: dict
) -> WriteResult:
    """Compute and write each row's outcome, using map-side aggregation to find first rows without skew."""
    staging_df = census.rows
    is_complete = col("is_complete")
    first_rows = (
        staging_df.filter(is_complete)
        .groupBy(*IDENTITY)
        .agg(F.min(struct(*MERGE_ORDER)).alias("first"))
    )
    existing_df = census.thinned(census.nearby(transaction.before).versions(ENTITIES))
    insert_ids = first_rows.join(existing_df, IDENTITY, "left_anti").selectExpr(
        "first.staging_id", "true AS wins"
    )
    outcome = (
        when(~is_complete, REJECTED).when(col("wins"), INSERTED).otherwise(SKIPPED)
    )
    lineage_df = staging_df.select("staging_id", *labels, "partition_key", is_complete)
    outcomes = lineage_df.join(insert_ids, "staging_id", "left").withColumns(
        {
            "outcome": outcome,
            "promoted_at": lit(transaction.now),
            "last_error": when(~is_complete, MISSING_FIELD_ERROR),
        }
    )
    counts = {
        name: count_if(col("outcome") == name) for name in (INSERTED, SKIPPED, REJECTED)
    }
    return transaction.append(OUTCOMES, outcomes, labels, **counts)


def _insert(transaction: Transaction, census: Census, outcomes: WriteResult) -> None:
    """Append the inserted rows to the store, selected by a semi or anti join on the smaller id set."""
    inserted_count = outcomes.measures[INSERTED]
    if not inserted_count:
        return
    insert_ids = outcomes.rows.filter(col("outcome") == INSERTED).select("staging_id")
    excluded_ids = outcomes.rows.filter(col("outcome") != INSERTED).select("staging_id")
    ids, id_count, join_type = (
        (insert_ids, inserted_count, "left_semi")
        if 2 * inserted_count <= outcomes.count
        else (excluded_ids, outcomes.count - inserted_count, "left_anti")
    )
    insert_df = census.rows.join(
        broadcast_if_few_rows(ids, id_count), "staging_id", join_type
    )
    now = lit(transaction.now)
    system_cols = {
        "object_id": col("staging_id") + census.id_shift,
        "created_at": now,
        "updated_at": now,
    }
    transaction.append(
        ENTITIES, insert_df.withColumns(system_cols), census.labels, inserted_count
    )


def _mark(
    transaction: Transaction, outcomes: DataFrame, blocked_df: DataFrame, labels: dict
) -> None:
    """Write one change log marker per batch, even for an empty named batch or one with only blocked rows."""
    batch_outcomes = outcomes.select(*labels, "outcome").union(
        blocked_df.select(*labels, lit(None))
    )
    if all(labels.values()):
        placeholder_df = batch_outcomes.sparkSession.range(1, numPartitions=1)
        batch_outcomes = batch_outcomes.union(
            placeholder_df.select(*map(lit, [*labels.values(), None]))
        )
    counts = batch_outcomes.groupBy("batch_id", "feed_name").agg(
        count_if(col("outcome") == INSERTED).alias("inserted_count"),
        count_if(col("outcome") == REJECTED).alias("rejected_count"),
    )
    first_id = transaction.reserve_ids(CHANGE_LOG, _MAX_MARKERS)
    markers = counts.coalesce(1).select(
        (row_index_in_partition() + first_id).alias("log_id"),
        lit(INITIAL_LOAD).alias("change_type"),
        to_json(struct(*counts.columns)).alias("metadata"),
        lit(transaction.now).alias("created_at"),
        "batch_id",
    )
    transaction.append(CHANGE_LOG, markers, {"batch_id": labels["batch_id"]})
