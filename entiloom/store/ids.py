"""Unique ID generation across independent tasks and concurrent jobs.

A write that knows how many IDs it needs reserves a range. Otherwise it uses its feed's *lane*:
the IDs that share one remainder modulo ``LANES``. Each table uses only one of these strategies.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from entiloom.store.ledger import VersionLog

# With more feeds than this, some share a lane and cannot write to the same table concurrently.
LANES = 64
# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33


class IdAllocator:
    """Allocates ID ranges and lanes. Allocations are permanent, even if the job later fails."""

    def __init__(self, version_log: VersionLog) -> None:
        self._ledger = version_log

    def reserve(self, table_name: str, count: int, min_id: int) -> int:
        """Reserve ``count`` consecutive IDs at or above ``min_id`` and return the first."""
        key = f"next:{table_name}"
        new_state = self._ledger.update(
            lambda state: state | {key: max(state.get(key, min_id), min_id) + count}
        )
        return new_state[key] - count

    def lane(self, feed_name: str | None) -> int:
        """Return the feed's lane, assigning one if needed. Multi-feed writes also get a lane."""

        def register_feed(state: dict) -> dict:
            feeds = state.get("feeds", [])
            return (
                state if feed_name in feeds else state | {"feeds": [*feeds, feed_name]}
            )

        new_state = self._ledger.update(register_feed)
        return new_state["feeds"].index(feed_name) % LANES


def row_index_in_partition() -> Column:
    """Return the zero-based index of each row within its Spark partition."""
    return monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1)


def fresh_ids(min_id: int, lane: int = 0) -> Column:
    """Generate unique, non-consecutive IDs in a lane, at or above ``min_id``. Use only in the write stage.

    The Cantor pairing function combines the partition ID and row index, so small writes consume
    few IDs, neither input has a fixed limit, and a retried task can only reuse its own IDs.
    """
    partition = spark_partition_id()
    # Each row index expression has its own counter; they agree because each is evaluated for every row.
    paired = (
        shiftright(
            (row_index_in_partition() + partition)
            * (row_index_in_partition() + partition + 1),
            1,
        )
        + partition
    )
    return (paired + -(-min_id // LANES)) * LANES + lane
