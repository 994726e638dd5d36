"""A source backed by any Spark DataFrame."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from entiloom.functions.times import to_instant
from entiloom.operators.range_join import range_join
from entiloom.operators.sizing import broadcast_if_small, spread
from entiloom.plans.filters import DATE, NATURAL, NULL, decode_filters
from entiloom.plans.partitioning import Partitioning
from entiloom.sources.base import Source
from entiloom.sources.watermarks import WatermarkColumn, with_bounds

# Corrupt record column: a row with a value here failed to parse and becomes a dead letter.
UNREADABLE_LINE = "unreadable_line"
# Columns added to source rows when they are joined to their partition messages.
_RESERVED_COLUMNS = {
    "message_id",
    "filter_value",
    "since_value",
    "until_value",
    "range_low",
    "range_high",
    "range_bits",
    "range_cell",
}


@dataclass(frozen=True)
class TableSource(Source):
    """Extracts all partitions of ``rows`` in one scan by joining them to their partition messages.

    Source partitions track progress and do not limit parallelism: a large one is read by many tasks.
    A DataFrame caches its file listing, so create a new source for each run.

    ``enrich(selected_df, is_incremental)`` may join other tables to the selected rows, preserving
    their columns. ``is_incremental`` means only changed rows were selected, so there are likely few.
    ``also_serves`` lists additional partitioning schemes whose messages are accepted.
    """

    rows: DataFrame
    partitioning: Partitioning
    watermark_column: str | None = None
    enrich: Callable[[DataFrame, bool], DataFrame] | None = None
    also_serves: Sequence[Partitioning] = ()

    def __post_init__(self) -> None:
        required_columns = {scheme.column for scheme in self._ways} | {
            self.watermark_column
        }
        if missing := required_columns - {None, *self.rows.columns}:
            raise ValueError(f"the source has no column {', '.join(sorted(missing))}")
        if conflicts := _RESERVED_COLUMNS.intersection(self.rows.columns):
            raise ValueError(
                f"rename the source's column {', '.join(sorted(conflicts))}, which extraction uses"
            )

    def watermark(self) -> str | None:
        watermark_col = self._mark
        return (
            watermark_col
            and self.rows.agg(
                watermark_col.to_text(F.max(watermark_col.value))
            ).first()[0]
        )

    def plan(self, since: str | None = None) -> DataFrame:
        if since and not self._mark:
            raise ValueError(
                "a source without a watermark column cannot be read since a watermark"
            )
        return self.partitioning.plan(
            self.rows, self._changed(since) if since else None
        )

    def servable(self, messages_df: DataFrame) -> DataFrame:
        supported_filters = [
            (kind, scheme.column) for scheme in self._ways for kind in scheme.kinds
        ]
        return with_bounds(decode_filters(messages_df, supported_filters), self._mark)

    def extract(self, messages_df: DataFrame, since: str | None = None) -> DataFrame:
        filters = [(self.partitioning.kinds[0], self.partitioning.column)]
        if self.also_serves:
            requested_filters = set(
                messages_df.select("filter_kind", "filter_column").distinct().collect()
            )
            filters = {
                (NATURAL if kind == NULL else kind, column)
                for kind, column in requested_filters
            } or filters
        matched_dfs = [
            self._slice(messages_df, kind, column, since)
            for kind, column in sorted(filters)
        ]
        selected_df = reduce(DataFrame.union, matched_dfs)
        return (
            self.enrich(selected_df, bool(since))
            if self.enrich
            else spread(selected_df)
        )

    def _slice(
        self, messages_df: DataFrame, kind: str, column: str, since: str | None
    ) -> DataFrame:
        """Return rows matching the messages of one filter kind and column. Null filters match as values."""
        kind_predicate = f"filter_kind = '{kind}'"
        if kind == NATURAL:
            kind_predicate = (
                f"if(filter_value IS NULL, filter_kind = '{NULL}', {kind_predicate})"
            )
        filters_df = messages_df.filter(kind_predicate).filter(
            col("filter_column") == column
        )
        filters_df = filters_df.select(
            "message_id",
            "filter_value",
            "range_low",
            "range_high",
            "since_value",
            "until_value",
        )
        source_df = self.rows.filter(self._changed(since)) if since else self.rows
        partition_col = col(column)
        if kind == NATURAL:
            join_condition = partition_col.cast("string").eqNullSafe(
                col("filter_value")
            )
            matched_df = source_df.join(broadcast_if_small(filters_df), join_condition)
        elif kind == DATE:
            instant = to_instant(partition_col, source_df.schema[column].dataType)
            matched_df = range_join(source_df, unix_micros(instant), filters_df)
        else:
            matched_df = range_join(source_df, partition_col.cast("bigint"), filters_df)
        if self._mark:
            watermark = self._mark.value
            low = col("since_value")
            high = col("until_value")
            in_window = (low.isNull() | (watermark > low)) & (
                high.isNull() | (watermark <= high)
            )
            matched_df = matched_df.filter(in_window | self._is_undated_line)
        return matched_df.select(*self.rows.columns, "message_id")

    def _changed(self, since: str) -> Column:
        return self._mark.changed(since) | self._is_undated_line

    @property
    def _is_undated_line(self) -> Column:
        """Whether a file record has no parseable watermark. Every window includes these to avoid data loss."""
        return (
            self._mark.value.isNull()
            if UNREADABLE_LINE in self.rows.columns
            else lit(False)
        )

    @property
    def _ways(self) -> tuple[Partitioning, ...]:
        return (self.partitioning, *self.also_serves)

    @property
    def _mark(self) -> WatermarkColumn | None:
        return (
            WatermarkColumn.of(self.rows, self.watermark_column)
            if self.watermark_column
            else None
        )


def file_source(
    spark: SparkSession,
    path: str,
    schema: str,
    partitioning: Partitioning,
    *,
    file_format: str = "json",
    watermark_column: str | None = None,
    **options: str,
) -> TableSource:
    """Create a source that reads exported files with the given DDL ``schema``.

    A JSON or CSV record that does not match the schema becomes a dead letter with its raw text
    instead of failing the run. Such records may have a null partition value, so set ``keep_null``.
    """
    if file_format in ("json", "csv"):
        schema = f"{schema}, {UNREADABLE_LINE} string"
        options = {
            "mode": "PERMISSIVE",
            "columnNameOfCorruptRecord": UNREADABLE_LINE,
            **options,
        }
    df = spark.read.load(path, file_format, schema, **{"timeZone": "UTC", **options})
    return TableSource(df, partitioning, watermark_column)
