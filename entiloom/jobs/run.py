"""Run a feed end to end: plan, extract, map, stage, then promote or drain."""

import logging
from collections.abc import Callable
from contextlib import suppress
from dataclasses import asdict, dataclass, field
from functools import partial
from threading import Barrier, BrokenBarrierError
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, expr, lit, md5

from entiloom.feeds.feed import Feed
from entiloom.functions.times import parse_time
from entiloom.jobs import run_records
from entiloom.jobs.drain import Tally, drain
from entiloom.jobs.extract import (
    ExtractionStats,
    get_batch_extraction_stats,
    process_messages,
)
from entiloom.jobs.parallel import run_in_parallel
from entiloom.jobs.promote import PromotionStats, promote
from entiloom.jobs.retention import CleanupStats, clean_up
from entiloom.store.tables import (
    FAILED,
    INCREMENTAL,
    INITIAL,
    MESSAGES,
    RUNNING,
    STAGING,
    SUCCEEDED,
)
from entiloom.store.workspace import Workspace

logger = logging.getLogger(__name__)


class RunFailed(RuntimeError):
    """Raised when a run fails a check and must abort."""


def run_feed(
    workspace: Workspace,
    feed: Feed,
    mode: str,
    *,
    since: str | None = None,
    batch_id: str | None = None,
    on_planned: Callable[["Run"], object] = lambda run: None,
) -> "Run":
    """Run a feed once and return the finished run with its counts.

    Mode 'initial' is a backfill: it reads everything and inserts the identities not yet in the
    store. Mode 'incremental' reads and merges changes since the last successful run, or after
    ``since`` to replay a window. A failure is recorded and raised without advancing the watermark.
    To resume a failed run, pass its ``batch_id``. ``on_planned`` is called once the run is
    recorded as running, before it stages any rows.
    """
    with trigger(workspace, feed, mode, since=since, batch_id=batch_id) as run:
        on_planned(run)
        run.stage()
        run.validate()
        if mode == INITIAL:
            run.promote()
        else:
            run.drain()
    if mode == INITIAL:
        run.cleanup = clean_up(workspace, feed.retention_days)
    return run


def run_feeds(workspace: Workspace, *feeds_and_modes: tuple[Feed, str]) -> list["Run"]:
    """Run several feeds concurrently. They start staging together, then proceed independently.

    Feeds of different subtypes cannot conflict. If one fails, the others still finish, and its
    exception is raised afterwards.
    """
    planning_barrier = Barrier(len(feeds_and_modes))

    def wait_until_all_planned(run: Run) -> None:
        with suppress(BrokenBarrierError):
            planning_barrier.wait()

    def run_single_feed(feed: Feed, mode: str) -> Run:
        try:
            return run_feed(workspace, feed, mode, on_planned=wait_until_all_planned)
        finally:
            planning_barrier.abort()

    return run_in_parallel(
        workspace.spark, *(partial(run_single_feed, *pair) for pair in feeds_and_modes)
    )


def trigger(
    workspace: Workspace,
    feed: Feed,
    mode: str,
    *,
    since: str | None = None,
    batch_id: str | None = None,
) -> "Run":
    """Open a run and write one message per partition that needs processing.

    A previously planned batch keeps its messages and both of its watermarks. Capturing a newer
    watermark would skip changes made in the meantime to partitions that are already staged.
    """
    if mode not in (INITIAL, INCREMENTAL):
        raise ValueError(f"mode must be {INITIAL!r} or {INCREMENTAL!r}, not {mode!r}")
    existing_message = (
        workspace.read(MESSAGES, batch_id=batch_id).first() if batch_id else None
    )
    if existing_message and (existing_message.feed_name, existing_message.mode) != (
        feed.name,
        mode,
    ):
        raise ValueError(
            f"batch {batch_id} is an {existing_message.mode} batch of {existing_message.feed_name}"
        )
    if existing_message:
        since = existing_message.since
    elif mode == INITIAL:
        since = None
    elif since is None:
        since = run_records.get_stored_watermark(workspace, feed.name)

    run = Run(
        workspace,
        feed,
        mode,
        batch_id or str(uuid4()),
        since or None,
        is_resumed=bool(existing_message),
    )
    run.open()
    try:
        run.watermark = (
            existing_message.watermark_at_start
            if existing_message
            else feed.source.watermark()
        )
        if not existing_message:
            run.plan()
    except BaseException as error:
        run.close(error)
        raise
    return run


@dataclass
class Run:
    """A single attempt at a batch, returned by :func:`trigger`, with a method for each pipeline step.

    Exiting a ``with`` block closes the run, either as succeeded with its captured watermark or as
    failed with the counts so far.
    """

    workspace: Workspace = field(repr=False)
    feed: Feed = field(repr=False)
    mode: str
    batch_id: str
    since: str | None
    is_resumed: bool = False
    run_id: str = field(default_factory=lambda: str(uuid4()))
    status: str = RUNNING
    watermark: str | None = None
    extraction: ExtractionStats = ExtractionStats()
    promotion: PromotionStats = PromotionStats()
    tally: Tally = Tally()
    cleanup: CleanupStats | None = None
    _record: DataFrame | None = field(default=None, repr=False)
    _is_idle: bool = field(default=False, repr=False)

    def open(self) -> None:
        """Record the run as running."""
        self._record = run_records.open_run(
            self.workspace,
            self.run_id,
            self.feed.name,
            self.mode,
            self.batch_id,
            self.since,
        )

    def plan(self) -> None:
        """Write the batch's messages and create the feed's staging table if it does not exist."""
        with self.workspace.transaction() as transaction:
            common_fields = {
                **self._labels,
                "mode": self.mode,
                "run_id": self.run_id,
                "since": self.since,
                "until": self.watermark if self.feed.closed_window else None,
                "watermark_at_start": self.watermark,
                "sent_at": transaction.now,
            }
            messages = self.feed.source.plan(self.since).withColumns(
                {name: lit(value) for name, value in common_fields.items()}
                | {
                    "message_id": md5(
                        concat(lit(self.batch_id), "partition_key", "source_filter")
                    )
                }
            )
            transaction.create(STAGING, self.feed.name)
            self._is_idle = not transaction.append(
                MESSAGES, messages, self._labels
            ).count

    def stage(self, only: Column | None = None) -> None:
        """Stage the partitions that are not staged yet; ``only`` filters the messages."""
        if self._is_idle:
            return
        messages = self.workspace.read(MESSAGES, **self._labels)
        messages = messages if only is None else messages.filter(only)
        stats = process_messages(
            self.workspace, self.feed, messages, self.batch_id, self.since
        )
        is_first_extraction = (
            not self.is_resumed and self.extraction == ExtractionStats()
        )
        self.extraction = (
            stats
            if is_first_extraction
            else get_batch_extraction_stats(self.workspace, self.batch_id)
        )
        if self.extraction.failed_partitions:
            raise RunFailed(
                f"the source refused {self.extraction.failed_partitions} partitions"
            )

    def validate(self) -> None:
        """Fail unless the staged row count matches the receipts and, for a backfill, meets the minimum.

        Rows can be missing if a failed batch was purged and then resumed; continuing would
        advance the watermark past them. Rejected rows alone never fail a batch.
        """
        staged_count = self.workspace.read(STAGING, **self._labels).count()
        stats = self.extraction
        if staged_count != stats.staged:
            raise RunFailed(
                f"staging holds {staged_count} of the batch's {stats.staged} rows; start a new batch"
            )
        if self.mode == INITIAL and staged_count < self.feed.min_rows:
            raise RunFailed(
                f"{staged_count} rows were staged and {stats.transform_failed} could not be mapped; "
                f"at least {self.feed.min_rows} are needed"
            )

    def promote(self) -> None:
        """Insert the batch's new identities into the store."""
        self.promotion = promote(self.workspace, **self._labels)

    def drain(self, only: Column | None = None) -> None:
        """Merge the batch into the store; ``only`` filters the staging rows."""
        self.tally += drain(
            self.workspace, **self._labels, rules=self.feed.rules, only=only
        )

    def close(self, error: BaseException | None = None) -> None:
        """Record the run as succeeded, or as failed if ``error`` is given."""
        self.status = SUCCEEDED if error is None else FAILED
        run_records.close_run(
            self.workspace,
            self.feed.name,
            self._record,
            self.status,
            error=None if error is None else f"{type(error).__name__}: {error}",
            watermark_set=self.watermark if error is None else None,
            rows_inserted=self.promotion.inserted
            + self.tally.created
            + self.tally.updated,
            rows_rejected=self.promotion.rejected + self.tally.rejected,
        )
        logger.info("feed %s: %s", self.feed.name, self)

    def summary(self) -> DataFrame:
        """Return the run's state and counts as one row; non-timestamp watermarks become null."""
        values = {
            "run_id": self.run_id,
            **self._labels,
            "mode": self.mode,
            "status": self.status,
        }
        counts = asdict(self.extraction) | asdict(self.promotion) | asdict(self.tally)
        counts["rejected"] = self.promotion.rejected + self.tally.rejected
        watermarks = {"watermark_used": self.since, "watermark_set": self.watermark}
        return self.workspace.spark.range(1, numPartitions=1).select(
            *(lit(value).alias(name) for name, value in values.items()),
            *(
                parse_time(lit(watermark or "")).alias(name)
                for name, watermark in watermarks.items()
            ),
            *(expr(f"{count}L AS {name}") for name, count in counts.items()),
        )

    def __enter__(self) -> "Run":
        return self

    def __exit__(
        self, error_type: type | None, error: BaseException | None, traceback
    ) -> None:
        self.close(error)

    @property
    def _labels(self) -> dict[str, str]:
        return {"feed_name": self.feed.name, "batch_id": self.batch_id}
