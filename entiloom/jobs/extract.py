"""Process partition messages: extract each partition, then map and stage its rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, lit

from entiloom.feeds.feed import Feed
from entiloom.feeds.mapping import apply_mapping
from entiloom.functions.members import normalize_for_parser
from entiloom.jobs.staging import stage
from entiloom.operators.sizing import broadcast_if_small
from entiloom.store.tables import FAILED, MESSAGES, RECEIPTS, STAGING
from entiloom.store.workspace import Workspace

STAGED = "staged"


@dataclass(frozen=True)
class ExtractionStats:
    """Extraction counts aggregated over a set of partitions."""

    partition_count: int = 0
    failed_partitions: int = 0
    extracted: int = 0
    transform_failed: int = 0
    staged: int = 0


_TOTALS = {
    "partition_count": "count(1)",
    "failed_partitions": f"count_if(status = '{FAILED}')",
    "extracted": "coalesce(sum(rows_extracted), 0)",
    "transform_failed": "coalesce(sum(rows_failed), 0)",
    "staged": "coalesce(sum(rows_staged), 0)",
}


def receive_messages(
    workspace: Workspace, deliveries: DataFrame, feed_name: str | None = None
) -> DataFrame:
    """Deduplicate and store messages from an at-least-once queue; return the stored messages of one or all feeds."""
    with workspace.transaction() as transaction:
        transaction.claim(MESSAGES)
        existing_df = transaction.before.read(MESSAGES)
        new_df = deliveries.distinct().join(existing_df, "message_id", "left_anti")
        transaction.append(
            MESSAGES,
            new_df.withColumn("source_filter", normalize_for_parser("source_filter")),
        )
    return workspace.read(MESSAGES, feed_name=feed_name)


def process_messages(
    workspace: Workspace,
    feed: Feed,
    messages: DataFrame,
    batch_id: str | None = None,
    since: str | None = None,
    *,
    any_feed: bool = False,
) -> ExtractionStats:
    """Extract, map and stage the partitions of the feed's messages that have no receipt yet.

    Rows and receipts are committed together, so a partition is staged atomically and never twice.
    A message that the source cannot interpret gets a 'failed' receipt and does not block the
    others. Pass ``batch_id`` and ``since`` if all messages share them. Messages for other feeds are
    ignored unless ``any_feed`` is set, in which case this feed consumes the whole queue.
    """
    labels = {"feed_name": feed.name, "batch_id": batch_id}
    with workspace.transaction() as transaction:
        transaction.claim(RECEIPTS, [feed.name])
        feed_messages = (
            messages if any_feed else messages.filter(col("feed_name") == feed.name)
        )
        pending_df = feed_messages.join(
            transaction.before.read(RECEIPTS, **labels), "message_id", "left_anti"
        )
        pending_df = pending_df.withColumn("feed_name", lit(feed.name))
        valid_df = feed.source.servable(pending_df)

        source_df = feed.source.extract(valid_df, since)
        mapped_df = apply_mapping(
            source_df, feed.mapping, feed.position, carry=["message_id"]
        )
        metadata = pending_df.selectExpr(
            "message_id",
            "feed_name",
            "batch_id",
            "partition_key",
            "mode",
            "sent_at AS planned_at",
        )
        staging_result = stage(
            transaction,
            mapped_df.join(broadcast_if_small(metadata), "message_id"),
            labels,
        )

        totals = {name: expr(sql) for name, sql in _TOTALS.items()}
        receipts = transaction.append(
            RECEIPTS,
            _build_receipts(metadata, valid_df, staging_result.rows),
            labels,
            **totals,
        )
    return ExtractionStats(**{name: receipts.measures[name] for name in _TOTALS})


def get_batch_extraction_stats(workspace: Workspace, batch_id: str) -> ExtractionStats:
    """Aggregate a batch's receipts into totals across all attempts."""
    return ExtractionStats(
        *workspace.read(RECEIPTS, batch_id=batch_id)
        .selectExpr(*_TOTALS.values())
        .first()
    )


def _build_receipts(
    messages: DataFrame, valid_messages: DataFrame, written_df: DataFrame
) -> DataFrame:
    """Build one receipt per message; row counts are 0 for an empty partition and null for a failed one."""
    counts = (
        written_df.select("message_id", "target")
        .union(valid_messages.selectExpr("message_id", "string(NULL)"))
        .groupBy("message_id")
        .agg(
            count("target").alias("rows_extracted"),
            count_if(col("target") == STAGING.name).alias("rows_staged"),
        )
    )
    return messages.join(counts, "message_id", "left").selectExpr(
        "*",
        f"if(rows_extracted IS NULL, '{FAILED}', '{STAGED}') AS status",
        "rows_extracted - rows_staged AS rows_failed",
    )
