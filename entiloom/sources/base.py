"""Base interface for data sources."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit


class Source(ABC):
    """A partitioned data source that supports full and watermark-based incremental reads.

    A *watermark* is a string interpreted by the source; null or empty means unbounded. A
    *message* is a row with a ``message_id``, the ``source_filter`` and ``estimated_rows`` from the
    source's plan, and the watermarks ``since`` (exclusive) and ``until`` (inclusive).
    """

    @abstractmethod
    def watermark(self) -> str | None:
        """Return the high-water mark, or ``None`` if the source is empty or does not track changes."""

    @abstractmethod
    def plan(self, since: str | None = None) -> DataFrame:
        """Return the partitions to read. Raises ``ValueError`` if ``since`` cannot be parsed."""

    @abstractmethod
    def servable(self, messages: DataFrame) -> DataFrame:
        """Return the messages whose filter and watermarks are valid for this source."""

    @abstractmethod
    def extract(self, valid_messages: DataFrame, since: str | None = None) -> DataFrame:
        """Extract rows for the messages returned by :meth:`servable`, tagging each with its ``message_id``.

        ``since`` is an optional lower bound shared by all messages, which lets the source prune more data.
        """

    def scan(self, since: str | None = None, until: str | None = None) -> DataFrame:
        """Plan and extract in a single call, outside a run. Each row includes its ``partition_key``."""
        messages = self.plan(since).select(
            col("partition_key").alias("message_id"),
            "source_filter",
            "estimated_rows",
            lit(since).cast("string").alias("since"),
            lit(until).cast("string").alias("until"),
        )
        extracted_df = self.extract(self.servable(messages), since)
        return extracted_df.withColumnRenamed("message_id", "partition_key")
