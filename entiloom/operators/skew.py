"""Skew-aware joins and row numbering.

Each operator first counts rows per key, reading only the key columns. Hot keys are distributed
across many tasks and all other keys are processed as usual. The result is the same either way.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from entiloom.operators import sizing
from entiloom.store.scratch import materialize

# A key is hot above this row count. Smaller keys take a task a second or two at most.
HOT_ROWS = 25_000
# Only the most frequent keys are split. Any other key accounts for less than 1/65,536 of the rows.
MAX_HOT_KEYS = 2**16
# Maximum number of splits across all hot keys.
MAX_SPLITS = 2**17


@dataclass(frozen=True)
class HotKeys:
    """Up to ``MAX_HOT_KEYS`` hot keys with their ``key_rows`` counts, and their total row count."""

    keys: DataFrame
    rows: int


class HotGroupSplit(NamedTuple):
    """The rows of non-skewed groups, plus the segmented rows and the keys of any hot groups."""

    ordinary: DataFrame
    segments: DataFrame | None = None
    hot_keys: DataFrame | None = None


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> HotKeys | None:
    """Return the keys with more than ``HOT_ROWS`` rows, hinted for broadcast, or None if there are none.

    Pass ``row_count``, if known, to skip the scan for small inputs.
    """
    if row_count is not None and row_count <= HOT_ROWS:
        return None
    counts = (
        df.dropna(subset=list(keys)).groupBy(*keys).agg(count("*").alias("key_rows"))
    )
    hot_counts = counts.filter(col("key_rows") > HOT_ROWS)
    top_keys = materialize(
        hot_counts.orderBy(desc("key_rows")).limit(MAX_HOT_KEYS),
        "hot-keys",
        total=F.sum("key_rows"),
    )
    return (
        HotKeys(broadcast(top_keys.rows), top_keys.measures["total"])
        if top_keys.count
        else None
    )


def salt_join_sides(
    df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    row_count: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``salt`` column to both sides of a join, for use as a join key alongside ``keys``.

    Hot-key rows in ``df`` are salted by a hash of ``spread_by``, and the matching rows in
    ``other_df`` are replicated for every salt value.
    """
    hot_keys = find_hot_keys(df, keys, row_count)
    if hot_keys is None:
        return df.withColumn("salt", lit(0)), other_df.withColumn("salt", lit(0))
    salt_count = coalesce(
        ceil(col("key_rows") / hot_keys.rows * _compute_split_count(hot_keys)), lit(1)
    )

    def with_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return (
            side_df.join(hot_keys.keys, list(keys), "left")
            .withColumn("salt", salt)
            .drop("key_rows")
        )

    return (
        with_salt(df, pmod(xxhash64(spread_by), salt_count)),
        with_salt(other_df, explode(sequence(lit(0), salt_count - 1))),
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str, spread_by: str
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with unique keys.

    ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'. A small lookup table is broadcast.
    Otherwise hot keys are salted by ``spread_by``, a column whose values vary within each key.
    """
    if sizing.is_small(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    df, lookup_df = salt_join_sides(df, lookup_df, keys, spread_by)
    return df.join(lookup_df, [*keys, "salt"], how).drop("salt")


def split_hot_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    row_count: int | None = None,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> HotGroupSplit:
    """Separate non-skewed groups from hot groups and add a ``segment_no`` column.

    Non-skewed groups get segment 0. Hot groups are range-partitioned into segments whose numbers
    are positive and increase with ``order_by``. Splitting scans the input several times, so put
    expensive per-row work in ``transform``, which is applied once to each of the two outputs.
    """
    if "segment_no" in df.columns:
        raise ValueError("the rows already have a column segment_no")
    hot_keys = find_hot_keys(df, keys, row_count)
    if hot_keys is None:
        return HotGroupSplit(transform(df.withColumn("segment_no", lit(0))))
    non_skewed = df.join(hot_keys.keys, list(keys), "left_anti").withColumn(
        "segment_no", lit(0)
    )
    segments = (
        df.join(hot_keys.keys, list(keys), "left_semi")
        .repartitionByRange(_compute_split_count(hot_keys), *keys, *order_by)
        .withColumn("segment_no", spark_partition_id() + 1)
    )
    # Range boundaries are nondeterministic across evaluations, so materialize the segments once.
    return HotGroupSplit(
        transform(non_skewed),
        materialize(transform(segments), "segments").rows,
        hot_keys.keys,
    )


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Number each group's rows from 1 by ``order_by``, without sorting a hot group in a single task."""
    non_skewed, segments, _ = split_hot_groups(df, keys, order_by)
    row_number = F.row_number().over(
        Window.partitionBy(*keys, "segment_no").orderBy(*order_by)
    )
    numbered = non_skewed.withColumn(name, row_number.cast("bigint"))
    if segments is not None:
        segment_window = Window.partitionBy(*keys).orderBy("segment_no")
        # One row per hot key and segment, so at most MAX_HOT_KEYS + MAX_SPLITS rows.
        offsets = (
            segments.groupBy(*keys, "segment_no")
            .count()
            .select(
                *keys,
                "segment_no",
                (F.sum("count").over(segment_window) - col("count")).alias(
                    "rows_before"
                ),
            )
        )
        hot_rows = segments.join(broadcast(offsets), [*keys, "segment_no"])
        hot_rows = hot_rows.withColumn(name, row_number + col("rows_before"))
        numbered = numbered.unionByName(hot_rows.drop("rows_before"))
    return numbered.select(*df.columns, name)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    name: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group by ``order_by``, numbered from 1.

    Spark applies the limit in every task before the shuffle, so no skew handling is needed.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(name, rank).filter(col(name) <= limit)


def _compute_split_count(hot_keys: HotKeys) -> int:
    cores = hot_keys.keys.sparkSession.sparkContext.defaultParallelism
    return min(max(math.ceil(hot_keys.rows / HOT_ROWS), 4 * cores), MAX_SPLITS)
