"""Exactly-once streaming writes to a workspace."""

import json
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from entiloom.store.scratch import WriteResult, discarding_scratch, materialize
from entiloom.store.tables import Table
from entiloom.store.workspace import Transaction, Workspace


def table_stream(
    spark: SparkSession, table: Table, path: str, **options: str
) -> DataFrame:
    """Read the Parquet files at ``path`` as a stream with the table's schema.

    ``options`` are passed to Spark's file source; ``maxBytesPerTrigger`` limits the micro-batch size.
    """
    # The file source requires a directory or a glob. Using a glob lets the path be a single file too.
    parent, _, name = path.rstrip("/").rpartition("/")
    return spark.readStream.load(
        f"{parent or '.'}/{{{name}}}", "parquet", table.schema, **options
    )


def materialize_micro_batch(
    workspace: Workspace, batch_df: DataFrame, **measures: Column
) -> WriteResult:
    """Materialize a micro-batch for repeated reads in the workspace's Spark session.

    Otherwise Spark would recompute the whole micro-batch, with all its columns, on every use.
    """
    return replace(materialize(batch_df, "slice", **measures), spark=workspace.spark)


def start_stream(
    workspace: Workspace,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[Transaction, DataFrame, str], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch(transaction, batch_df, batch_id)`` for each micro-batch.

    The query triggers every ``interval``, such as '1 minute'. Without one, it processes the available
    data and stops. Its checkpoint is stored in the workspace under ``name``. Each micro-batch number
    is committed atomically with its writes, so replays after a crash are idempotent.
    """
    checkpoint_dir = f"streams/{name}"

    def process_batch_once(batch_df: DataFrame, batch_number: int) -> None:
        # If the checkpoint is deleted, the stream gets a new ID and batch numbers restart from 0.
        stream_id = json.loads(
            workspace.folder.read_text(f"{checkpoint_dir}/metadata")
        )["id"]
        last_batch_key = f"last_slice:{name}:{stream_id}"
        with discarding_scratch(), workspace.transaction() as transaction:
            if batch_number <= transaction.marks.get(last_batch_key, -1):
                # Spark only rebuilds aggregation state if the replayed rows are consumed.
                batch_df.write.format("noop").mode("append").save()
                return
            process_batch(transaction, batch_df, f"{stream_id}-{batch_number}")
            transaction.marks[last_batch_key] = batch_number

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{workspace.folder.path}/{checkpoint_dir}")
        .trigger(**trigger)
        .foreachBatch(process_batch_once)
        .start()
    )
