"""Strategies for splitting a source into partitions that are extracted, retried and counted independently.

A plan is a DataFrame with one row per partition: its ``partition_key`` (a label), its
``source_filter`` (see :mod:`entiloom.plans.filters`), its ``estimated_rows``, and any
strategy-specific columns.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    desc,
    explode,
    expr,
    format_string,
    lead,
    lit,
    percentile_approx,
    row_number,
    sequence,
    shiftright,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import DataType, DateType, IntegralType

from entiloom.functions import times
from entiloom.functions.numbers import LONG_MAX, integer_divide
from entiloom.plans.filters import DATE, NATURAL, NULL, RANGE, encode_filter

GRAINS = {"day": times.MICROS_PER_DAY, "hour": times.MICROS_PER_HOUR}


@dataclass(frozen=True)
class Partitioning(ABC):
    """Base strategy for partitioning by ``column``. Considers only rows matching the SQL predicate ``where``."""

    column: str
    where: str | None = field(default=None, kw_only=True)

    @property
    @abstractmethod
    def kinds(self) -> tuple[str, ...]:
        """The filter kinds used in this strategy's plans."""

    @abstractmethod
    def plan(self, df: DataFrame, change_filter: Column | None = None) -> DataFrame:
        """Build the partition plan. ``change_filter`` selects the rows for an incremental run."""

    def _discovered(
        self, df: DataFrame, change_filter: Column | None = None
    ) -> DataFrame:
        for condition in (self.where, change_filter):
            df = df if condition is None else df.filter(condition)
        return df


@dataclass(frozen=True)
class ByValue(Partitioning):
    """One partition per distinct value with changed rows.

    Rows with a null value belong to no partition and are never read, unless ``keep_null`` is set.
    """

    keep_null: bool = False

    @property
    def kinds(self) -> tuple[str, ...]:
        return (NATURAL, NULL) if self.keep_null else (NATURAL,)

    def plan(self, df: DataFrame, change_filter: Column | None = None) -> DataFrame:
        return self.plan_from_counts(
            self._discovered(df, change_filter).groupBy(self.column).count()
        )

    def plan_from_counts(self, counts: DataFrame) -> DataFrame:
        """Build the plan from a precomputed two-column DataFrame of values and row counts."""
        counts = counts.toDF("value", "estimated_rows").filter("value IS NOT NULL")
        if self.keep_null:
            counts = counts.union(counts.sparkSession.sql("SELECT NULL, NULL"))
        value = col("value")
        value_str = col("value").cast("string")
        is_integral = isinstance(counts.schema["value"].dataType, IntegralType)
        kind = when(value.isNull(), NULL).otherwise(NATURAL)
        return counts.withColumns(
            {
                "partition_key": concat(
                    lit(f"{self.column}="), coalesce(value_str, lit("null"))
                ),
                "source_filter": encode_filter(
                    kind, self.column, value=value if is_integral else value_str
                ),
            }
        )


@dataclass(frozen=True)
class _ByKeyRange(Partitioning):
    """Base strategy for half-open ranges of an integer key. The ranges cover all rows, changed or not."""

    count: int

    def __post_init__(self) -> None:
        if not isinstance(self.count, int) or self.count <= 0:
            raise ValueError(
                f"the number of ranges must be a positive integer, not {self.count!r}"
            )

    @property
    def kinds(self) -> tuple[str, ...]:
        return (RANGE,)

    def _described(self, ranges: DataFrame) -> DataFrame:
        start = col("range_start")
        end = col("range_end")
        return ranges.withColumns(
            {
                "partition_key": format_string(
                    "%s=[%s,%s)", lit(self.column), start, end
                ),
                "source_filter": encode_filter(
                    RANGE, self.column, start=start, end=end
                ),
            }
        )


@dataclass(frozen=True)
class ByRange(_ByKeyRange):
    """Up to ``count`` equal-width ranges between the minimum and maximum key."""

    def plan(self, df: DataFrame, change_filter: Column | None = None) -> DataFrame:
        return self.plan_from_bounds(df.sparkSession, *self._bounds(df))

    def plan_from_bounds(
        self,
        spark: SparkSession,
        min_key: int | None,
        max_key: int | None,
        row_count: int,
    ) -> DataFrame:
        """Build the plan from precomputed key bounds and a row count."""
        min_key, max_key = (0, -1) if min_key is None else (min_key, max_key)
        stride = self._stride(min_key, max_key)
        start = f"CAST(id AS decimal(10)) * {stride} + {min_key}"
        ranges = spark.range(
            0, (max_key - min_key) // stride + 1, numPartitions=1
        ).selectExpr(
            "int(id) AS partition_no",
            f"bigint({start}) AS range_start",
            f"CAST(least({start} + {stride}, {max_key + 1}) AS decimal(20)) AS range_end",
            f"bigint({-(-row_count // self.count)}) AS estimated_rows",
        )
        return self._described(ranges)

    def plan_with_row_counts(self, df: DataFrame) -> DataFrame:
        """Build the plan with each range's actual ``row_count``, which reveals key skew."""
        min_key, max_key, row_count = self._bounds(df)
        plan = self.plan_from_bounds(df.sparkSession, min_key, max_key, row_count)
        min_key, max_key = min_key or 0, max_key or 0
        key = col(self.column).cast(
            "bigint" if max_key - min_key < LONG_MAX else "decimal(20)"
        )
        partition_no = integer_divide(
            key - min_key, expr(str(self._stride(min_key, max_key)))
        )
        counts = (
            self._discovered(df).groupBy(partition_no.alias("partition_no")).count()
        )
        plan_with_counts = plan.join(counts, "partition_no", "left")
        return plan_with_counts.withColumn("row_count", coalesce("count", lit(0))).drop(
            "count"
        )

    def _bounds(self, df: DataFrame) -> tuple[int | None, int | None, int]:
        key = self.column
        return tuple(
            self._discovered(df).agg(F.min(key), F.max(key), F.count("*")).first()
        )

    def _stride(self, min_key: int, max_key: int) -> int:
        return max(-((min_key - max_key - 1) // self.count), 1)


@dataclass(frozen=True)
class ByBalancedRange(_ByKeyRange):
    """Up to ``count`` ranges with roughly equal row counts, regardless of the key distribution.

    The first pass computes approximate quantiles. Spark does this in doubles, so keys are grouped
    into *blocks* of 4,096, whose indexes a double represents exactly. The second pass counts rows
    per key within the quantile blocks and per interval between them. Range boundaries are derived
    from this histogram of at most ``4,097 * count`` bins.
    """

    def plan(self, df: DataFrame, change_filter: Column | None = None) -> DataFrame:
        keys = (
            self._discovered(df)
            .select(col(self.column).cast("bigint").alias("key"))
            .dropna()
        )
        block = shiftright("key", 12)
        probabilities = [i / self.count for i in range(1, self.count + 1)]
        quantiles = keys.agg(
            percentile_approx(block, probabilities, max(10_000, 100 * self.count))
        )
        boundaries = sorted(set(quantiles.first()[0] or [0]))
        histogram = keys.groupBy(
            _count_below(boundaries, block).alias("stretch"),
            when(block.isin(boundaries), col("key")).alias("single_key"),
        ).agg(
            F.min("key").alias("least"),
            F.max("key").alias("greatest"),
            F.count("*").alias("rows"),
        )

        key_window = Window.partitionBy(lit(0)).orderBy("least")
        full_window = key_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        middle_rank = F.sum("rows").over(key_window) - expr("rows div 2 + 1")
        range_index = integer_divide(
            middle_rank * self.count, F.sum("rows").over(full_window)
        )
        ranges = (
            histogram.withColumn("share", range_index)
            .groupBy("share")
            .agg(
                *map(
                    expr,
                    ["min(least) least", "max(greatest) greatest", "sum(rows) rows"],
                )
            )
            .select(
                (row_number().over(key_window) - 1).alias("partition_no"),
                col("least").alias("range_start"),
                coalesce(lead("least").over(key_window), col("greatest") + 1).alias(
                    "range_end"
                ),
                col("rows").alias("estimated_rows"),
            )
        )
        return self._described(ranges)


@dataclass(frozen=True)
class ByDate(Partitioning):
    """One partition per UTC day or hour with changed rows.

    ``look_back`` limits a full load to that many of the latest partitions. Incremental loads ignore
    it, because the watermark would advance past any skipped partitions.
    """

    grain: str = "day"
    look_back: int | None = None

    def __post_init__(self) -> None:
        if self.grain not in GRAINS:
            raise ValueError(
                f"grain must be one of {sorted(GRAINS)}, not {self.grain!r}"
            )

    @property
    def kinds(self) -> tuple[str, ...]:
        return (DATE,)

    def plan(self, df: DataFrame, change_filter: Column | None = None) -> DataFrame:
        data_type = df.schema[self.column].dataType
        counts = (
            self._discovered(df, change_filter)
            .groupBy(self._bucket(col(self.column), data_type))
            .count()
        )
        return self._from_buckets(
            counts, data_type, is_incremental=change_filter is not None
        )

    def plan_from_spans(self, spans: DataFrame, is_incremental: bool) -> DataFrame:
        """Build the plan from the minimum value, maximum value and row count of pre-aggregated groups.

        A group may be a day in another time zone and therefore span two buckets.
        """
        data_type = spans.schema[0].dataType
        bucket_width = lit(GRAINS[self.grain])
        bounds = (
            unix_micros(self._bucket(col(name), data_type))
            for name in ("least", "greatest")
        )
        starts = spans.toDF("least", "greatest", "rows").withColumn(
            "start", explode(sequence(*bounds, bucket_width))
        )
        counts = starts.groupBy(timestamp_micros("start")).agg(
            F.sum("rows").cast("bigint")
        )
        return self._from_buckets(counts, data_type, is_incremental)

    def _bucket(self, value: Column, data_type: DataType) -> Column:
        return times.floor_time(times.to_instant(value, data_type), GRAINS[self.grain])

    def _from_buckets(
        self, counts: DataFrame, data_type: DataType, is_incremental: bool
    ) -> DataFrame:
        buckets = counts.toDF("bucket_start", "estimated_rows").dropna()
        if self.look_back is not None and not is_incremental:
            buckets = buckets.orderBy(desc("bucket_start")).limit(self.look_back)
        buckets = buckets.withColumn(
            "bucket_end", times.shift_time(col("bucket_start"), GRAINS[self.grain])
        )
        start = times.format_timestamp_micros(col("bucket_start"))
        end = times.format_timestamp_micros(col("bucket_end"))
        label = (
            times.utc_date(col("bucket_start")).cast("string")
            if isinstance(data_type, DateType)
            else start
        )
        return buckets.withColumns(
            {
                "partition_key": concat(lit(f"{self.column}="), label),
                "source_filter": encode_filter(DATE, self.column, start=start, end=end),
            }
        )


def _count_below(boundaries: list[int], value: Column, offset: int = 0) -> Column:
    """Count the sorted ``boundaries`` that are less than ``value``, using binary search."""
    if not boundaries:
        return lit(offset)
    middle = len(boundaries) // 2
    return when(
        value <= boundaries[middle], _count_below(boundaries[:middle], value, offset)
    ).otherwise(_count_below(boundaries[middle + 1 :], value, offset + middle + 1))
