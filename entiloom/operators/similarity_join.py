"""Exact trigram similarity join on names, using prefix filtering to avoid a cross join.

Each name's trigrams are sorted by ascending frequency. If two names share ``t`` trigrams, the first
``k`` shared ones fall within the first ``size - t + k`` of each. Each name is therefore indexed by
every ``k``-subset of that prefix, its *signatures*, and only names that share a signature become
candidate pairs (Wang, Li and Feng, "Can we beat the prefix filtering?", SIGMOD 2012). A positional
filter and a bitmap filter bound the overlap and prune nearly all false positives inside the join.
The remaining candidates are scored on their full trigram sets.

Names are deduplicated by their words before comparison, and signatures that are still skewed are salted.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    element_at,
    explode,
    expr,
    least,
    lit,
    sequence,
    transform,
    xxhash64,
)

from entiloom.functions.trigrams import jaccard, trigrams
from entiloom.operators.skew import lookup_join, salt_join_sides
from entiloom.store.scratch import materialize

# Name count at which signatures switch from pairs to triples: more signatures, far fewer candidates.
TRIPLES_FROM = 20_000_000
# Names with more trigrams than this would have too many subsets, so they use single-trigram signatures.
MAX_SUBSET_SIZE = 64
_COUNT_BUCKETS = 2**18
_EPSILON = 1e-9


def trigram_similarity_join(
    left: DataFrame, right: DataFrame | None, threshold: float
) -> DataFrame:
    """Return pairs of names with the same subtype and a trigram similarity of at least ``threshold``.

    Both inputs need the columns ``subtype`` and ``words`` (see ``name_words``); duplicates are
    ignored. The result has ``subtype``, ``left_words``, ``right_words`` and ``similarity``. If
    ``right`` is None, ``left`` is self-joined and each matching pair of distinct ``words`` appears once.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    names = left.selectExpr("subtype", "words", "true AS is_left")
    if right is not None:
        names = names.union(right.selectExpr("subtype", "words", "false AS is_left"))
    hashes = transform(trigrams("words"), lambda gram: xxhash64("subtype", gram))
    hashed = materialize(
        names.filter("words != ''").distinct().withColumn("grams", hashes), "trigrams"
    )
    ranked = materialize(_sort_trigrams_by_frequency(hashed.rows), "names")
    candidates = _find_candidate_pairs(
        ranked.rows, ranked.count, threshold, is_self_join=right is None
    )

    short_names = ranked.rows.selectExpr(
        "name_id AS short_id", "subtype", "words AS short", "is_left"
    )
    long_names = ranked.rows.selectExpr("name_id AS long_id", "words AS long")
    candidates = lookup_join(
        materialize(candidates, "meetings").rows,
        short_names,
        ["short_id"],
        "inner",
        "long_id",
    )
    scored = (
        lookup_join(candidates, long_names, ["long_id"], "inner", "short_id")
        .withColumns({"short_grams": trigrams("short"), "long_grams": trigrams("long")})
        .select(
            "subtype",
            expr("if(is_left, short, long) AS left_words"),
            expr("if(is_left, long, short) AS right_words"),
            jaccard(col("short_grams"), col("long_grams")).alias("similarity"),
        )
    )
    return materialize(scored, "similar").rows.filter(col("similarity") >= threshold)


def _sort_trigrams_by_frequency(names: DataFrame) -> DataFrame:
    """Sort each name's trigram hashes by ascending frequency, and add an id and a trigram bitmap.

    Frequencies are counted in a fixed number of hash buckets. Collisions overestimate a frequency,
    which only costs a little time: the join is exact under any consistent trigram order.
    """
    bucket_counts = (
        names.select(explode("grams"))
        .groupBy(col("col").bitwiseAND(_COUNT_BUCKETS - 1))
        .count()
    )
    bucket_ids, counts = (
        column.to_numpy() for column in bucket_counts.toArrow().columns
    )
    log_frequencies = np.zeros(_COUNT_BUCKETS, np.int16)
    log_frequencies[bucket_ids] = 32 * np.log2(counts)

    @arrow_udf("grams array<bigint>, bitmap bigint")
    def encode_trigrams(batch: pa.Array) -> pa.Array:
        hashes = batch.flatten().to_numpy()
        offsets = batch.offsets.to_numpy() - batch.offsets[0].as_py()
        # Replace each hash's high bits with its log frequency so that rare trigrams sort first.
        sort_keys = log_frequencies[hashes & (_COUNT_BUCKETS - 1)].astype(
            np.int64
        ) << 52 | hashes & (2**52 - 1)
        bitmaps = np.bitwise_xor.reduceat(np.int64(1) << (hashes & 63), offsets[:-1])
        grams = pa.ListArray.from_arrays(offsets, sort_keys)
        return pa.StructArray.from_arrays([grams, bitmaps], ["grams", "bitmap"])

    return names.withColumn("ranked", encode_trigrams("grams")).selectExpr(
        "subtype",
        "words",
        "is_left",
        "ranked.bitmap",
        "sort_array(ranked.grams) AS grams",
        "size(grams) AS size",
        "monotonically_increasing_id() AS name_id",
    )


def _find_candidate_pairs(
    names: DataFrame, name_count: int, threshold: float, is_self_join: bool
) -> DataFrame:
    """Return the distinct ``(short_id, long_id)`` pairs that may meet the threshold, smaller set first."""
    overlap_ratio = threshold / (1 + threshold)
    subset = 3 if name_count >= TRIPLES_FROM else 2
    size = col("size")
    # Minimum overlap with a match that is at least as long, and with a shorter match, respectively.
    overlap_as_short = _ceil_with_tolerance(size * 2 * overlap_ratio)
    overlap_as_long = _ceil_with_tolerance(size * threshold)
    # The shorter name in a pair determines whether signatures are subsets or single trigrams.
    min_size = int((subset - 1 + _EPSILON) / (2 * overlap_ratio)) + 1
    short_has_subsets = size.between(min_size, MAX_SUBSET_SIZE)
    match_may_have_subsets = (size >= min_size) & (overlap_as_long <= MAX_SUBSET_SIZE)
    match_may_lack_subsets = (overlap_as_long < min_size) | (size > MAX_SUBSET_SIZE)

    own_side = col("is_left")
    match_side = own_side if is_self_join else ~own_side
    short_signatures = _generate_signatures(
        names.filter(short_has_subsets), subset, overlap_as_short, own_side
    ).union(
        _generate_signatures(
            names.filter(~short_has_subsets), 1, overlap_as_short, own_side
        )
    )
    long_signatures = _generate_signatures(
        names.filter(match_may_have_subsets), subset, overlap_as_long, match_side
    ).union(
        _generate_signatures(
            names.filter(match_may_lack_subsets), 1, overlap_as_long, match_side
        )
    )

    short_signatures, long_signatures = salt_join_sides(
        short_signatures, long_signatures, ["signature"], "name_id", name_count
    )
    total_size = expr("s.size + l.size")
    min_overlap = _ceil_with_tolerance(total_size * overlap_ratio)
    # Force a sort-merge join: Spark's size estimate ignores the signature explode and could trigger a broadcast.
    return (
        short_signatures.alias("s")
        .join(long_signatures.alias("l").hint("merge"), ["signature", "salt"])
        .filter("s.size < l.size OR (s.size = l.size AND s.name_id < l.name_id)")
        .filter(total_size - expr("bit_count(s.bitmap ^ l.bitmap)") >= min_overlap * 2)
        .filter(least("s.reach", "l.reach") >= min_overlap)
        .selectExpr("s.name_id AS short_id", "l.name_id AS long_id")
        .distinct()
    )


def _generate_signatures(
    names: DataFrame, subset: int, min_overlap: Column, side: Column
) -> DataFrame:
    """Generate one row per combination of ``subset`` trigrams that could start ``min_overlap`` shared ones.

    ``reach`` is the upper bound on the overlap if those are the first shared trigrams.
    """
    position_cols = [f"place_{n}" for n in range(subset, 0, -1)]
    max_position = least("size", col("size") - min_overlap + subset)
    for min_position, position_col in zip(range(subset, 0, -1), position_cols):
        names = names.withColumn(
            position_col, explode(sequence(lit(min_position), max_position))
        )
        max_position = col(position_col) - 1
    grams = [element_at("grams", col(position_col)) for position_col in position_cols]
    return names.select(
        xxhash64(side, *grams).alias("signature"),
        (col("size") - col(position_cols[0]) + subset).alias("reach"),
        "name_id",
        "size",
        "bitmap",
    )


def _ceil_with_tolerance(bound: Column) -> Column:
    """Round up to an integer, with a tolerance so that floating-point error cannot raise the result."""
    return ceil(bound - _EPSILON).cast("int")
