"""Deterministic sampling based on hashes of row values, independent of row order and partitioning."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    least,
    lit,
    shiftrightunsigned,
    xxhash64,
)


def uniform(*columns: Column | str) -> Column:
    """Hash the column values to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def in_fold(key_column: str, num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the key's string form, modulo ``num_folds``, is ``fold``; false for a null key."""
    return coalesce(
        crc32(col(key_column).cast("string").cast("binary")) % num_folds == fold,
        lit(False),
    )


def training_sample(
    df: DataFrame,
    fraction: Column,
    max_rows: int,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> pa.Table:
    """Collect about ``fraction`` of the distinct rows, up to ``max_rows``, to the driver in random order.

    ``transform`` prepares the sampled rows for training before they are collected. It must preserve
    the ``draw`` column, a random number in [0, 1). The sample does not depend on the partitioning.
    """
    sampled_df = df.withColumn(
        "draw", uniform(*df.columns) / least(fraction, lit(1.0))
    ).filter("draw < 1")
    return transform(sampled_df.distinct()).orderBy("draw").limit(max_rows).toArrow()
