"""Stream a table's changes by polling its watermark column on a schedule."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from entiloom.functions.times import (
    EPOCH,
    format_timestamp_micros,
    floor_time,
    shift_time,
)
from entiloom.operators import sizing
from entiloom.sources.watermarks import WatermarkColumn
from entiloom.store.scratch import materialize
from entiloom.store.tables import Table
from entiloom.store.workspace import Transaction, Workspace
from entiloom.streaming.sink import start_stream


@dataclass(frozen=True)
class TablePoller:
    """Polls the Parquet table at ``path`` and delivers each changed row exactly once.

    Polls are scheduled every ``period`` from UTC midnight. Each delivers the rows after the stored
    watermark and up to the poll time, then advances the watermark to their latest timestamp. Rows
    and watermark are committed atomically, so a restart neither loses nor duplicates rows.
    """

    table: Table
    path: str
    column: str = "updated_at"
    period: timedelta = timedelta(hours=6)

    @property
    def deliveries(self) -> Table:
        """The output table: the source columns plus the poll time and the watermark that poll set."""
        poll_columns = {"polled_at": "timestamp", "watermark_set": "timestamp"}
        return Table(
            f"{self.table.name}_deliveries", {**self.table.columns, **poll_columns}
        )

    def start(
        self,
        workspace: Workspace,
        interval: str | None = None,
        to_the_end: bool = False,
    ) -> StreamingQuery:
        """Check for due polls every ``interval``. Without an interval, run the due polls and stop.

        For a table that no longer changes, ``to_the_end`` also runs polls scheduled in the future.
        """
        ticks_df = workspace.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
        )
        return start_stream(
            workspace,
            self.deliveries.name,
            ticks_df,
            lambda transaction, *_: self.poll(transaction, to_the_end),
            interval,
        )

    def poll(self, transaction: Transaction, to_the_end: bool = False) -> int:
        """Run all due polls as one batch and return the number of rows delivered."""
        watermark_key = f"watermark:{self.deliveries.name}"
        latest_poll_time = transaction.now - (transaction.now - EPOCH) % self.period
        source_df = self.table.scan(transaction.before.spark, [self.path])
        watermark = WatermarkColumn.of(source_df, self.column)
        period_micros = self.period // timedelta(microseconds=1)
        due_df = source_df.filter(
            watermark.value.isNotNull()
            if to_the_end
            else watermark.value <= latest_poll_time
        )
        if watermark_key in transaction.marks:
            due_df = due_df.filter(
                watermark.value
                > lit(transaction.marks[watermark_key]).cast("timestamp")
            )
        due_df = due_df.withColumn(
            "polled_at",
            floor_time(shift_time(watermark.value, period_micros - 1), period_micros),
        )
        polls = materialize(
            due_df.groupBy("polled_at").agg(
                F.max(watermark.value).alias("watermark_set")
            ),
            "polls",
            reached=format_timestamp_micros(F.max("watermark_set")),
        )
        if not polls.count:
            return 0
        transaction.marks[watermark_key] = polls.measures["reached"]
        polls_df = sizing.broadcast_if_few_rows(polls.rows, polls.count)
        return transaction.append(
            self.deliveries, due_df.join(polls_df, "polled_at")
        ).count
