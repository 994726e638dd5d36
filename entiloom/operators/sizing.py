"""Size-based heuristics for broadcasts and task counts. They affect performance only, never results."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_or, broadcast, col, expr

# Below this total file size, shuffling a table is cheaper than working out how to avoid the shuffle.
SMALL_BYTES = 10 * 2**20
# Maximum number of 8-byte keys to broadcast.
MAX_BROADCAST_KEYS = 4_000_000
FILTER_WORDS = 2**22
FILTER_CAPACITY = 8 * FILTER_WORDS
_TASK_BYTES = 4 * 2**20


def is_small(df: DataFrame) -> bool:
    """Return whether Spark's size estimate, which is based on file sizes, is at most ``SMALL_BYTES``."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= SMALL_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if :func:`is_small`; otherwise fall back to a shuffle join."""
    return broadcast(df) if is_small(df) else df


def broadcast_if_few_rows(keys_df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is within the limit. Assumes a few fixed-width columns."""
    return broadcast(keys_df) if row_count <= MAX_BROADCAST_KEYS else keys_df


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], key_count: int | None = None
) -> DataFrame:
    """Prefilter a large table, without shuffling it, before joining it to ``keys_df`` on ``keys``.

    The join keys are broadcast as a Bloom filter, a table of at most ``FILTER_WORDS`` 64-bit words
    regardless of the number of keys. Every matching row is kept. The false positive rate is about
    4% at ``FILTER_CAPACITY`` keys and negligible at a tenth of that. Above capacity the filter is
    not worth its cost and is skipped. If ``key_count`` is omitted, ``keys_df`` is counted as needed.
    """
    if is_small(df):
        return df
    if key_count is None:
        key_count = 0 if is_small(keys_df) else keys_df.count()
    if key_count > FILTER_CAPACITY:
        return df
    # Align the key types, because equal values of different types hash differently.
    keys_df = keys_df.select(
        *(col(key).try_cast(df.schema[key].dataType).alias(key) for key in keys)
    )
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    word_index = expr(f"shiftrightunsigned({key_hash}, 18) % {FILTER_WORDS}")
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int({key_hash} >> {shift} & 63))" for shift in (0, 6, 12)
        )
    )
    bloom_filter = keys_df.groupBy(word_index.alias("filter_word_no")).agg(
        bit_or(mask).alias("filter_word")
    )
    might_match = (word_index == col("filter_word_no")) & (
        mask.bitwiseAND(col("filter_word")) == mask
    )
    return df.join(broadcast(bloom_filter), might_match, "left_semi")


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the number of tasks for expensive per-row processing of ``row_count`` rows.

    Spark sizes tasks by bytes, which leaves cores idle for such work. This targets 2,000 to two
    million rows per task, in full waves across the cores: up to four unless more are needed.
    """
    cores = spark.sparkContext.defaultParallelism
    waves = max(
        min(math.ceil(row_count / (cores * 50_000)), 4),
        math.ceil(row_count / (cores * 2_000_000)),
    )
    return max(min(math.ceil(row_count / 2_000), waves * cores), 1)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small table across all cores before expensive per-row processing.

    Spark assigns each task at least a few megabytes of input, regardless of the per-row cost.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    source_relation = df._jdf.queryExecution().analyzed().collectLeaves().head()
    return (
        df.repartition(cores)
        if source_relation.stats().sizeInBytes() < cores * _TASK_BYTES
        else df
    )
