"""Resample sources to target weights by replicating whole documents an integer number of times.

A source's target implies a fractional copy count for its documents. The counts are rounded jointly with
the pivotal method (Deville and Tillé, "Unequal probability sampling without replacement through a
splitting method", Biometrika 1998), weighted by size: probability is transferred between two documents,
preserving their expected total size, until one reaches 0 or 1. Each node of a tree reduction passes at most
one unresolved document to its parent, so a source deviates from its target by at most half a document.
With independent Bernoulli sampling, the error would grow with the square root of the source size.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    col,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    nvl,
    pmod,
    regexp_count,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from entiloom.llm.columns import restore_columns, stash_columns
from entiloom.llm.reduction import tree_reduce
from entiloom.operators.skew import lookup_join, number_rows, salt_join_sides
from entiloom.store.scratch import materialize

WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixConfig:
    """Mixing settings: sample ``share`` times the total size, with at most ``max_copies`` per document.

    Each leaf of the reduction tree holds about ``node_documents`` documents, regardless of source size.
    """

    share: float = 1.0
    max_copies: int = 2
    seed: int = 0
    node_documents: int = 8_192
    fan_in: int = 1_024


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null text."""
    return nvl(regexp_count(text, lit(WORD)), lit(0)).cast("bigint")


def compute_document_sizes(
    documents: DataFrame,
    size: Column,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Materialize ``doc_id, source, size`` so that later steps do not rescan the corpus.

    Rows with the same id and source are aggregated into one document by summing their sizes. Null ids
    and sources are valid keys, null or negative sizes count as 0, and other columns are ignored.
    """
    rows = documents.select(
        col(id_column).alias("doc_id"),
        col(source_column).alias("source"),
        greatest(size, lit(0)).alias("size"),
    )
    return materialize(
        rows.groupBy("doc_id", "source").agg(
            F.sum("size").cast("bigint").alias("size")
        ),
        "sizes",
    ).rows


def assign_round_robin_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign weights round-robin to sources sorted by code point, nulls last. Return ``source, weight``."""
    sources = sizes.select("source", lit(0).alias("corpus")).distinct()
    numbered = number_rows(sources, ["corpus"], [asc_nulls_last("source")], "number")
    cycle = array(*(lit(float(weight)) for weight in weights))
    return numbered.select(
        "source",
        get(cycle, ((col("number") - 1) % len(weights)).cast("int")).alias("weight"),
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Allocate the size budget by weight, returning ``source, documents, source_size, target``.

    Each target is capped at ``max_copies`` times its source's size, and the excess is redistributed
    until no source exceeds its cap. A source without a positive weight gets a target of 0.
    """
    totals = sizes.groupBy(_source_key()).agg(
        count("*").alias("documents"), F.sum("size").alias("source_size")
    )
    source_weights = weights.groupBy(_source_key()).agg(
        F.sum(col("weight").cast("double")).alias("weight")
    )
    weighted = totals.join(source_weights, "key", "left").withColumn(
        "weight", greatest("weight", lit(0.0))
    )
    sources = materialize(weighted, "sources", size=F.sum("source_size"))
    budget = config.share * (sources.measures["size"] or 0)
    cap = col("source_size") * float(config.max_copies)
    # The size per unit of weight only increases across iterations, so a capped source stays capped.
    size_per_weight = 0.0
    while True:
        is_capped = cap <= col("weight") * size_per_weight
        capped_size, uncapped_weight = sources.rows.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, col("weight")))
        ).first()
        next_size_per_weight = (
            (budget - (capped_size or 0)) / uncapped_weight if uncapped_weight else 0.0
        )
        if next_size_per_weight <= size_per_weight:
            target = least(cap, col("weight") * size_per_weight)
            return sources.rows.select(
                "key.source", "documents", "source_size", target.alias("target")
            )
        size_per_weight = next_size_per_weight


def compute_copy_counts(
    sizes: DataFrame, targets: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute each document's copy count, returning ``doc_id, source, size, source_size, target, copies``.

    ``copies`` is ``target / source_size`` with unbiased stochastic rounding, except that the last
    unresolved document of each source is rounded to the nearest integer. Sources of size 0 are excluded
    from the mix. The result depends only on the rows and the seed.
    """
    source_targets = materialize(
        targets.select(_source_key(), "documents", "source_size", "target"), "targets"
    ).rows
    rate = nvl(try_divide("target", "source_size"), lit(0.0))
    digest = xxhash64(lit(config.seed), "doc_id", "source")
    num_leaves = ceil(col("documents") / config.node_documents)
    unrounded = lookup_join(
        sizes.withColumn("key", _source_key()),
        source_targets,
        ["key"],
        "inner",
        "doc_id",
    ).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        floor(rate).alias("copies"),
        (rate - floor(rate)).alias("chance"),
        digest.alias("digest"),
        pmod(digest, num_leaves).alias("node"),
        num_leaves.alias("width"),
    )
    rounded = tree_reduce(
        unrounded, ["source"], ["size", "digest"], config.fan_in, _round_node
    )
    return rounded.withColumn(
        "copies", col("copies") + col("chance").cast("bigint")
    ).drop("chance", "digest")


def replicate_documents(
    documents: DataFrame,
    copy_counts: DataFrame,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Repeat each row of ``documents``, unchanged, according to its count from :func:`compute_copy_counts`.

    Rows are shuffled once regardless of input size, which also interleaves the sources. They are not sorted.
    """
    join_key = struct(
        col(id_column).alias("doc_id"), col(source_column).alias("source")
    )
    rows = stash_columns(documents, key=join_key, origin=spark_partition_id())
    counts = copy_counts.filter("copies > 0").select(
        struct("doc_id", "source").alias("key"), "copies"
    )
    rows, counts = salt_join_sides(rows, counts, ["key"], "origin")
    joined = rows.join(counts.hint("shuffle_hash"), ["key", "salt"])
    return joined.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        restore_columns(documents)
    )


def pivotal_round(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round all but at most one probability to 0 or 1, preserving expectations and the size-weighted sum.

    Items are paired from last to first, so with sizes in ascending order the unresolved item tends to be small.
    """
    probs, sizes = probs.tolist(), sizes.tolist()
    pivot = None
    for current, draw in zip(
        reversed(range(len(probs))), rng.random(len(probs)).tolist()
    ):
        if not 0 < probs[current] < 1 or not sizes[current]:
            probs[current] = float(draw < probs[current])
            continue
        if pivot is None:
            pivot = current
            continue
        pivot_gain = min(
            (1 - probs[pivot]) * sizes[pivot], probs[current] * sizes[current]
        )
        current_gain = min(
            (1 - probs[current]) * sizes[current], probs[pivot] * sizes[pivot]
        )
        winner, loser = (
            (pivot, current)
            if draw * (pivot_gain + current_gain) < current_gain
            else (current, pivot)
        )
        mass = probs[winner] * sizes[winner] + probs[loser] * sizes[loser]
        probs[winner] = min(mass / sizes[winner], 1.0)
        probs[loser] = min(max(mass - sizes[winner], 0.0) / sizes[loser], 1.0)
        pivot = next((item for item in (winner, loser) if 0 < probs[item] < 1), None)
    return np.array(probs, np.float64)


def _round_node(rows: pa.Table, level: int, is_root: bool) -> dict[str, np.ndarray]:
    rng = np.random.default_rng([level, rows["digest"][0].as_py() % 2**64])
    probs = pivotal_round(rows["chance"].to_numpy(), rows["size"].to_numpy(), rng)
    if is_root:
        probs = np.floor(probs + 0.5)
    return {"chance": probs, "open": (probs > 0) & (probs < 1)}


def _source_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct("source").alias("key")
