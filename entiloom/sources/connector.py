"""Custom connector API for systems that Spark cannot read natively."""

import json
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from entiloom.sources.base import Source


@dataclass(frozen=True)
class Partition:
    """An independently readable split of a source.

    ``source_filter`` is a connector-defined JSON object. Each split is read by a single task, so
    a large partition should be listed as multiple splits with the same ``key``. Splits whose filters
    have the same ``place`` value are passed to :meth:`Connector.extract_together` in one call.
    """

    key: str
    source_filter: Mapping[str, Any]
    estimated_rows: int | None = None


class Connector(ABC):
    """Base class for custom connectors. Instances are pickled while disconnected."""

    @property
    @abstractmethod
    def schema(self) -> str:
        """The schema of the extracted rows, as a DDL string."""

    @abstractmethod
    def connect(self) -> None:
        """Open the connections and resources that the other methods need."""

    @abstractmethod
    def list_partitions(self, since: str | None) -> Iterable[Partition] | DataFrame:
        """List the partitions to read. Partitions with no changes after ``since`` may be omitted.

        If the partition count grows with the source, return a DataFrame with the columns
        ``partition_key``, ``source_filter`` (a JSON string) and ``estimated_rows``.
        """

    @abstractmethod
    def extract_partition(
        self, source_filter: Mapping[str, Any], since: str | None
    ) -> Iterable[pa.RecordBatch]:
        """Extract a partition's rows that changed strictly after ``since``, in moderately sized batches."""

    def extract_together(
        self, source_filters: Sequence[Mapping[str, Any]], since: str | None
    ) -> Iterable[tuple[int, pa.RecordBatch]]:
        """Yield ``(filter_index, batch)`` for splits that share a ``place``. Override to read them in one pass."""
        for filter_index, source_filter in enumerate(source_filters):
            yield from (
                (filter_index, batch)
                for batch in self.extract_partition(source_filter, since)
            )

    @abstractmethod
    def current_watermark(self) -> str | None:
        """Return the high-water mark to pass to the next run as ``since``."""

    @abstractmethod
    def disconnect(self) -> None:
        """Release all resources. Also called after a failure, including a failure in :meth:`connect`."""


@contextmanager
def connected(connector: Connector) -> Iterator[Connector]:
    """Connect on entering the context and always disconnect on exit."""
    try:
        connector.connect()
        yield connector
    finally:
        connector.disconnect()


@dataclass(frozen=True)
class ConnectorSource(Source):
    """Reads a connector's partitions in up to ``max_connections`` tasks, by default one per core.

    Connectors do not support an upper bound, so feeds that use them cannot have a ``closed_window``.
    """

    spark: SparkSession
    connector: Connector
    max_connections: int | None = None

    def watermark(self) -> str | None:
        with connected(self.connector) as connector:
            return connector.current_watermark() or None

    def plan(self, since: str | None = None) -> DataFrame:
        with connected(self.connector) as connector:
            partitions = connector.list_partitions(since or None)
            if isinstance(partitions, DataFrame):
                return partitions
            partitions = list(partitions)
        columns = {
            "partition_key": pa.array([p.key for p in partitions], pa.string()),
            "source_filter": pa.array(
                [json.dumps(p.source_filter) for p in partitions], pa.string()
            ),
            "estimated_rows": pa.array(
                [p.estimated_rows for p in partitions], pa.int64()
            ),
        }
        return self.spark.createDataFrame(pa.table(columns))

    def servable(self, messages: DataFrame) -> DataFrame:
        return messages.where(
            "try_parse_json(source_filter) IS NOT NULL AND coalesce(until, '') = ''"
        )

    def extract(self, valid_messages: DataFrame, since: str | None = None) -> DataFrame:
        connector = self.connector
        schema = to_arrow_schema(StructType.fromDDL(connector.schema))

        def read_splits(
            message_batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            messages = (
                message for batch in message_batches for message in batch.to_pylist()
            )
            if first := next(messages, None):
                with connected(connector):
                    for (_, since), (*group,) in groupby(
                        chain([first], messages), itemgetter("place", "since")
                    ):
                        filters = [
                            json.loads(message["source_filter"]) for message in group
                        ]
                        for filter_index, record_batch in connector.extract_together(
                            filters, since or None
                        ):
                            message_ids = pa.repeat(
                                group[filter_index]["message_id"], len(record_batch)
                            )
                            yield record_batch.select(schema.names).cast(
                                schema
                            ).append_column("message_id", message_ids)

        num_tasks = self.max_connections or self.spark.sparkContext.defaultParallelism
        place = "nvl(get_json_object(source_filter, '$.place'), source_filter) AS place"
        messages = valid_messages.selectExpr(
            "message_id", "source_filter", "since", place
        ).repartition(num_tasks, "place")
        sorted_messages = messages.sortWithinPartitions("place", "since")
        return sorted_messages.mapInArrow(
            read_splits, f"{connector.schema}, message_id string"
        )
