"""Apply updates to a source table so that incremental runs pick them up."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct, when


def apply_updates(
    df: DataFrame,
    updates_df: DataFrame,
    *,
    key: str,
    columns: Sequence[str],
    position: str,
    now: datetime,
    watermark_column: str = "updated_at",
) -> DataFrame:
    """Overwrite ``columns`` with each key's latest update and set those rows' watermark to ``now``.

    Keys are compared as strings. The latest update is the one with the highest ``position``. Nulls
    overwrite existing values, and the watermark is set even if no value changes. Adds the flags
    ``touched`` (the row matched an update) and ``changed`` (at least one value differs).
    """
    latest_df = updates_df.groupBy(col(key).cast("string").alias("update_key")).agg(
        max_by(struct(*columns), position).alias("update")
    )
    joined_df = df.join(latest_df, col(key).cast("string") == col("update_key"), "left")
    has_update = col("update").isNotNull()
    new_values = {name: col("update")[name] for name in columns} | {
        watermark_column: lit(now)
    }
    return joined_df.select(
        *(
            (
                when(has_update, new_values[name]).otherwise(col(name)).alias(name)
                if name in new_values
                else name
            )
            for name in df.columns
        ),
        has_update.alias("touched"),
        (has_update & ~struct(*columns).eqNullSafe(col("update"))).alias("changed"),
    )
