"""Drain staging by upserting incremental rows into the store with a deep merge, recording each row's outcome."""

from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    count,
    count_if,
    lit,
    spark_partition_id,
)

from entiloom.feeds.feed import MergeRules
from entiloom.functions.json_text import json_record, with_member
from entiloom.jobs.census import Census
from entiloom.jobs.dead_letters import write_letters
from entiloom.jobs.parallel import run_in_parallel
from entiloom.jobs.staging import get_pending_rows
from entiloom.operators import sizing
from entiloom.operators.ordered_merge import get_final_entities, merge_in_order
from entiloom.operators.schema_check import with_violations
from entiloom.store.ids import row_index_in_partition
from entiloom.store.scratch import WriteResult, discarding_scratch, materialize
from entiloom.store.tables import (
    CHANGE_LOG,
    CREATED,
    ENTITIES,
    IDENTITY,
    INCREMENTAL,
    MERGE_ERROR,
    MERGE_ORDER,
    OUTCOMES,
    REJECTED,
    REQUIRED_FIELDS,
    UNCHANGED,
    UPDATED,
    Table,
)
from entiloom.store.workspace import Transaction, Workspace

_OUTCOMES = (CREATED, UPDATED, UNCHANGED, REJECTED)


@dataclass(frozen=True)
class Tally:
    """Row counts by merge outcome."""

    created: int = 0
    updated: int = 0
    unchanged: int = 0
    rejected: int = 0

    def __add__(self, other: "Tally") -> "Tally":
        return Tally(*map(sum, zip(astuple(self), astuple(other))))


def drain(
    workspace: Workspace,
    feed_name: str | None = None,
    batch_id: str | None = None,
    *,
    rules: MergeRules = MergeRules(),
    only: Column | None = None,
) -> Tally:
    """Merge pending incremental rows into the store, from all batches unless ``batch_id`` is given.

    Rows are applied in order, each on top of the previous result. The entities, one change log entry
    per created or updated row, the dead letters and the staging outcomes are committed atomically,
    so every row is merged and logged exactly once even if the drain is restarted. ``only`` filters
    the staging rows, which allows a large backlog to be drained over several commits.
    """
    with workspace.transaction() as transaction:
        pending_df = get_pending_rows(
            transaction.before, INCREMENTAL, feed_name, batch_id
        )
        pending_df = pending_df if only is None else pending_df.filter(only)
        return merge_rows(
            transaction,
            pending_df,
            rules,
            OUTCOMES,
            {"feed_name": feed_name, "batch_id": batch_id},
        )


@discarding_scratch()
def merge_rows(
    transaction: Transaction,
    rows: DataFrame,
    rules: MergeRules,
    outcomes: Table | None = None,
    labels: dict[str, str | None] | None = None,
) -> Tally:
    """Merge rows with the staging schema into the store within an existing transaction.

    If an ``outcomes`` table is given, each row's outcome is appended to it under ``labels``.
    """
    spark = transaction.before.spark
    now = transaction.now
    batch_stats = Census.take(transaction, rows)
    if not batch_stats.count:
        return Tally()
    changes_df = rows.select(
        *MERGE_ORDER,
        *REQUIRED_FIELDS,
        "context",
        "feed_name",
        "batch_id",
        "partition_key",
        (col("staging_id") + batch_stats.id_shift).alias("object_id"),
        lit(now).alias("created_at"),
    )
    existing_df = batch_stats.nearby(transaction.before).read(
        ENTITIES, batch_stats.thinned
    )
    if batch_stats.count > sizing.FILTER_CAPACITY:
        # The batch is too large for a Bloom filter, so use a semi join to keep unrelated entities out of the merge.
        existing_df = existing_df.join(
            rows.select(*IDENTITY).distinct(), IDENTITY, "left_semi"
        )
    merged_df = merge_in_order(
        changes_df,
        existing_df,
        MERGE_ORDER,
        effective_only=rules.effective_only,
        keep_versions=rules.keep_versions,
        change_count=batch_stats.count,
        screen=lambda df: _validate_context_schema(df, rules.context_fields),
    )
    merge_result = materialize(
        merged_df.withColumns(
            {"task": spark_partition_id(), "row_no": row_index_in_partition()}
        ),
        "merge",
        tasks=F.max("task") + 1,
        rows_per_task=F.max("row_no") + 1,
        last_segment=F.max("segment_no"),
        entities=count("final_context"),
        **{outcome: count_if(col("outcome") == outcome) for outcome in _OUTCOMES},
    )

    results_df = _with_errors(merge_result.rows).withColumn("promoted_at", lit(now))
    entities_df = get_final_entities(
        merge_result.rows, has_segments=merge_result.measures["last_segment"] > 0
    )
    entities_df = entities_df.withColumns(
        {"updated_at": lit(now), "is_canonical": lit(True)}
    )
    writes = [
        lambda: transaction.upsert(
            ENTITIES, entities_df, batch_stats.labels, merge_result.measures["entities"]
        ),
        lambda: transaction.append(
            CHANGE_LOG, _build_change_log_entries(transaction, merge_result)
        ),
    ]
    if merge_result.measures[REJECTED]:
        writes.append(
            lambda: write_letters(
                transaction,
                _get_rejected_rows(results_df),
                (labels or {}).get("feed_name"),
            )
        )
    if outcomes is not None:
        writes.append(lambda: transaction.append(outcomes, results_df, labels))
    run_in_parallel(spark, *writes)
    return Tally(*(merge_result.measures[outcome] for outcome in _OUTCOMES))


def _validate_context_schema(
    df: DataFrame, context_fields: DataFrame | None
) -> DataFrame:
    """Flag rows that violate the context schema, storing the first violation by path in ``finding``."""
    if context_fields is None:
        df = df.withColumn(
            "finding", lit(None).cast("struct<path: string, violation: string>")
        )
    else:
        df = with_violations(df, context_fields).withColumn(
            "finding", array_min("violations")
        )
    return df.drop("violations").withColumn("is_refused", col("finding").isNotNull())


def _with_errors(merged_df: DataFrame) -> DataFrame:
    """Add error details for rejected rows. A missing field takes precedence over a schema violation."""
    return merged_df.selectExpr(
        "*",
        f"if(outcome = '{REJECTED}', NULL, context) AS context_after",
        "coalesce(missing_field, finding.path) AS error_path",
        """CASE WHEN missing_field IS NOT NULL THEN 'required_field'
                WHEN finding IS NOT NULL THEN 'schema' END AS rejected_by""",
        """coalesce('field "' || missing_field || '" is required',
                    'context breaks its schema at ' || finding.path || ': ' || finding.violation
           ) AS last_error""",
    )


def _build_change_log_entries(
    transaction: Transaction, result: WriteResult
) -> DataFrame:
    """Build change log entries with monotonically increasing ids within each entity.

    Each segment's rows were merged in order by a single task, and segments are sequential. Assigning
    ids by segment, task and row therefore orders every entity's entries without a sort.
    """
    num_tasks = result.measures["tasks"]
    rows_per_task = result.measures["rows_per_task"]
    first_id = transaction.reserve_ids(
        CHANGE_LOG, (result.measures["last_segment"] + 1) * num_tasks * rows_per_task
    )
    entries_df = result.rows.filter(col("outcome").isin(CREATED, UPDATED)).selectExpr(
        f"{first_id} + (bigint(segment_no) * {num_tasks} + task) * {rows_per_task} + row_no AS log_id",
        "outcome AS change_type",
        "object_id AS subject_id",
        f"""if(outcome = '{CREATED}',
               to_json(struct(canonical_name, source, source_ref, subtype)),
               to_json(struct(canonical_name, changed_paths, subtype))) AS metadata""",
        "batch_id",
        "staging_id",
    )
    return entries_df.withColumn("created_at", lit(transaction.now))


def _get_rejected_rows(results_df: DataFrame) -> DataFrame:
    return results_df.filter(col("outcome") == REJECTED).withColumns(
        {
            "source_payload": with_member(
                json_record(*REQUIRED_FIELDS), "context", col("context")
            ),
            "failed_field": col("error_path"),
            "reason_code": lit(MERGE_ERROR),
            "reason": col("last_error"),
        }
    )
