"""Example connector that reads a Parquet table using PyArrow's dataset API."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, struct, to_json

from entiloom.functions.times import format_timestamp_micros, parse_epoch_micros
from entiloom.sources.connector import Connector
from entiloom.sources.watermarks import WatermarkColumn
from entiloom.store.tables import Table


@dataclass
class ParquetConnector(Connector):
    """Exposes one partition per non-null value of a string or integer ``column``.

    A partition has one split per row group that contains changes for its value, so frequent values
    are read by many tasks. Splits in the same row group are read together so it is decoded only once.
    """

    table: Table
    path: str
    column: str
    watermark_column: str = "updated_at"

    @property
    def schema(self) -> str:
        return self.table.schema

    def connect(self) -> None:
        """No-op: reading files does not require a connection."""

    def disconnect(self) -> None:
        """No-op: each read closes its own file."""

    def current_watermark(self) -> str | None:
        return (
            self._rows()
            .agg(format_timestamp_micros(F.max(self.watermark_column)))
            .first()[0]
        )

    def list_partitions(self, since: str | None) -> DataFrame:
        def count_values(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for file_uri in (
                file_uri
                for batch in batches
                for file_uri in batch["file_path"].to_pylist()
            ):
                for row_group in _make_fragment(file_uri).split_by_row_group(
                    self._changed(since)
                ):
                    values = row_group.to_table(
                        columns=[self.column], filter=self._changed(since)
                    )[self.column]
                    distinct_values, counts = (
                        values.drop_null().cast(pa.string()).value_counts().flatten()
                    )
                    locations = pa.repeat(
                        f"{file_uri}#{row_group.row_groups[0].id}", len(distinct_values)
                    )
                    yield pa.record_batch(
                        [distinct_values, locations, counts],
                        names=["value", "place", "estimated_rows"],
                    )

        df = self._rows()
        files = df.filter(
            WatermarkColumn.of(df, self.watermark_column).changed(since)
        ).select("_metadata.file_path")
        files = files.distinct().repartition(
            df.sparkSession.sparkContext.defaultParallelism
        )
        return files.mapInArrow(
            count_values, "value string, place string, estimated_rows bigint"
        ).select(
            concat(lit(f"{self.column}="), "value").alias("partition_key"),
            to_json(struct("value", "place")).alias("source_filter"),
            "estimated_rows",
        )

    def extract_partition(
        self, source_filter: Mapping[str, Any], since: str | None
    ) -> Iterator[pa.RecordBatch]:
        return (batch for _, batch in self.extract_together([source_filter], since))

    def extract_together(
        self, source_filters: Sequence[Mapping[str, Any]], since: str | None
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        file_uri, _, row_group_id = source_filters[0]["place"].rpartition("#")
        fragment = _make_fragment(file_uri, [int(row_group_id)])
        for batch in fragment.to_batches(
            columns=list(self.table.columns), filter=self._changed(since)
        ):
            indexed = pa.table(
                {
                    "value": batch[self.column].cast(pa.string()),
                    "row": range(len(batch)),
                }
            )
            grouped = indexed.group_by("value").aggregate([("row", "list")])
            indices_by_value = dict(
                zip(grouped["value"].to_pylist(), grouped["row_list"])
            )
            for filter_index, source_filter in enumerate(source_filters):
                if source_filter["value"] in indices_by_value:
                    yield filter_index, batch.take(
                        indices_by_value[source_filter["value"]].values
                    )

    def _changed(self, since: str | None) -> pc.Expression:
        timestamp_type = pa.timestamp("us", "UTC")
        if not since:
            return pc.scalar(True)
        return pc.field(self.watermark_column).cast(timestamp_type) > pa.scalar(
            parse_epoch_micros(since), timestamp_type
        )

    def _rows(self) -> DataFrame:
        return self.table.scan(SparkSession.active(), [self.path])


def _make_fragment(
    uri: str, row_groups: list[int] | None = None
) -> ds.ParquetFileFragment:
    filesystem, path = FileSystem.from_uri(uri)
    return ds.ParquetFileFormat(coerce_int96_timestamp_unit="us").make_fragment(
        path, filesystem, row_groups=row_groups
    )
