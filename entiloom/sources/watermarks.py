"""High-water marks on a timestamp or integer column that increases with every change."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, timestamp_micros
from pyspark.sql.types import DataType, DecimalType, IntegralType

from entiloom.functions import times


@dataclass(frozen=True)
class WatermarkColumn:
    """Converts between watermark column values and the strings stored with each run."""

    name: str
    data_type: DataType

    @classmethod
    def of(cls, df: DataFrame, name: str) -> "WatermarkColumn":
        """Create an instance for column ``name`` of ``df``."""
        return cls(name, df.schema[name].dataType)

    @property
    def is_number(self) -> bool:
        """Whether the column is an integer counter rather than a timestamp."""
        dtype = self.data_type
        return isinstance(dtype, IntegralType) or (
            isinstance(dtype, DecimalType) and dtype.scale == 0
        )

    @property
    def value(self) -> Column:
        """The column as a timestamp or a number."""
        return times.to_instant(col(self.name), self.data_type)

    def to_text(self, value: Column) -> Column:
        """Serialize a watermark to a string without losing precision."""
        return (
            value.cast("string")
            if self.is_number
            else times.format_timestamp_micros(value)
        )

    def from_text(self, text: Column) -> Column:
        """Parse a watermark string, returning null if it is invalid."""
        return (
            text.try_cast("decimal(38)") if self.is_number else times.parse_time(text)
        )

    def changed(self, since: str | None, until: str | None = None) -> Column:
        """Build the predicate ``since < value <= until``.

        Bounds are converted to literals to allow predicate pushdown. Invalid bounds raise ``ValueError``.
        """
        is_after_since = self.value > self._literal(since) if since else lit(True)
        return (
            is_after_since & (self.value <= self._literal(until))
            if until
            else is_after_since
        )

    def _literal(self, text: str) -> Column:
        return (
            expr(str(int(text)))
            if self.is_number
            else timestamp_micros(lit(times.parse_epoch_micros(text)))
        )


def with_bounds(messages_df: DataFrame, watermark: WatermarkColumn | None) -> DataFrame:
    """Add ``since_value`` and ``until_value``, dropping messages with an unparseable bound.

    Without a watermark column, any message that has a bound is dropped.
    """
    parse = watermark.from_text if watermark else lambda text: lit(None)
    bounds = ("since", "until")
    is_valid = " AND ".join(
        f"({name}_value IS NOT NULL OR coalesce({name}, '') = '')" for name in bounds
    )
    return messages_df.withColumns(
        {f"{name}_value": parse(col(name)) for name in bounds}
    ).filter(is_valid)


def high_water_mark(df: DataFrame, column: str) -> DataFrame:
    """Return one row with the maximum value, its string form (empty if no rows) and its row count.

    The next run skips rows that are committed later with the same value, so a high row count at
    the watermark signals a risk of missed rows.
    """
    watermark = WatermarkColumn.of(df, column)
    return df.filter(watermark.value == df.agg(F.max(watermark.value)).scalar()).agg(
        F.max(watermark.value).alias("watermark"),
        coalesce(watermark.to_text(F.max(watermark.value)), lit("")).alias(
            "watermark_text"
        ),
        count("*").alias("rows_at_watermark"),
    )
