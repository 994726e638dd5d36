"""Near-duplicate detection using SimHash and a distributed Gray-order index.

Distinct fingerprints are range-partitioned by Gray rank into equal-sized sorted runs, so duplicates
and dense clusters cause no skew. Each run forms a local index, and the bit pattern common to the
whole run is a leaf of the global index. Each run searches the global index for the few runs that
may contain matches, and sends each of them only the fingerprints close to that run's pattern.
"""

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, nvl, shiftrightunsigned
from xxhash import xxh64_intdigest

from entiloom.llm.batches import map_texts
from entiloom.llm.columns import restore_columns, stash_columns
from entiloom.llm.gray_index import GrayIndex
from entiloom.operators.components import connected_components
from entiloom.operators.sizing import broadcast_if_few_rows, estimate_task_count
from entiloom.operators.skew import salt_join_sides
from entiloom.store.scratch import materialize

HASH_SEED = 42
# The global index has one 20-byte leaf per run and is shipped to every task.
MAX_RUNS = 2**17
_VOTE_BATCH_SIZE = 2**15


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text as a long.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in more than half
    of the shingles' XXH64 hashes, duplicates included. A text with fewer than ``shingle_words`` words
    is a single shingle; a null or blank text has fingerprint 0.
    """

    def hash_texts(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _simhash(text_bytes.lower().split(), shingle_words)
            for text_bytes in texts.cast(pa.binary()).to_pylist()
        ]
        return pa.array(np.array(fingerprints, np.uint64).view(np.int64))

    return map_texts(text, hash_texts, "bigint")


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each document; see :func:`group_fingerprints`.

    Null and empty texts have fingerprint 0 and are matched like any others. Other columns are ignored.
    """
    fingerprints = documents.select(
        col(id_column).alias("doc_id"),
        fingerprint(text_column, shingle_words).alias("fingerprint"),
    )
    return group_fingerprints(fingerprints, max_distance)


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int, num_runs: int | None = None
) -> DataFrame:
    """Add ``component_id``, the smallest id in the connected component, to each ``doc_id, fingerprint`` row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``; the search is exact.
    Duplicate rows are preserved. The minimum ignores null ids, so a group with only null ids has a null
    component. ``num_runs`` sets the number of tasks and has no effect on the result.
    """
    materialized = materialize(
        fingerprints.select("doc_id", "fingerprint"), "fingerprints"
    )
    exact_groups = materialize(
        materialized.rows.groupBy("fingerprint").agg(
            F.min("doc_id").alias("least_id"), count("*").alias("copies")
        ),
        "fingerprint-classes",
    )
    num_runs = min(
        num_runs or estimate_task_count(fingerprints.sparkSession, exact_groups.count),
        MAX_RUNS,
    )
    edges = spanning_links(
        exact_groups.rows.select("fingerprint"), max_distance, num_runs
    )
    components = connected_components(
        edges.selectExpr("string(a) AS a", "string(b) AS b")
    )
    fingerprint_components = components.selectExpr(
        "bigint(node) AS fingerprint", "bigint(component) AS component"
    )
    # A singleton document is its own component, so it needs no lookup entry.
    duplicate_groups = exact_groups.rows.join(
        fingerprint_components, "fingerprint", "left"
    ).filter("copies > 1 OR component IS NOT NULL")
    members = materialize(
        duplicate_groups.withColumn("component", nvl("component", "fingerprint")),
        "group-members",
    )
    component_ids = members.rows.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    labels = _look_up(
        members.rows, members.count, component_ids, "component", "fingerprint"
    )
    labelled_df = _look_up(
        materialized.rows, materialized.count, labels, "fingerprint", "doc_id"
    )
    return labelled_df.select(
        "doc_id", "fingerprint", nvl("component_id", "doc_id").alias("component_id")
    )


def keep_representatives(
    documents: DataFrame,
    groups: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows of ``documents``, unchanged, whose id is the ``component_id`` of a group.

    Id comparison is null-safe, and rows are deduplicated on id and text. Apart from rows with
    duplicate ids, texts are shuffled only if there are too many ids to drop for a broadcast join.
    """
    id_stats = groups.groupBy("doc_id").agg(
        bool_or(col("doc_id").eqNullSafe(col("component_id"))).alias("stays"),
        count("*").alias("rows"),
    )
    duplicate_ids = materialize(
        id_stats.filter("NOT stays OR rows > 1"),
        "duplicate-ids",
        repeated=count_if("stays"),
    )
    df = stash_columns(documents, id=col(id_column), text=col(text_column))
    join_condition = col("id").eqNullSafe(col("doc_id"))
    representatives = df.join(
        broadcast_if_few_rows(duplicate_ids.rows, duplicate_ids.count),
        join_condition,
        "left_anti",
    )
    if num_repeated_ids := duplicate_ids.measures["repeated"]:
        repeated_df = df.join(
            broadcast_if_few_rows(duplicate_ids.rows.filter("stays"), num_repeated_ids),
            join_condition,
            "left_semi",
        )
        representatives = representatives.union(
            repeated_df.dropDuplicates(["id", "text"])
        )
    return representatives.select(restore_columns(documents))


def gray_rank(code: Column) -> Column:
    """Return the rank of a 64-bit reflected Gray code. The sequence is cyclic, so signed ordering is safe."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(shiftrightunsigned(code, shift))
    return code


def spanning_links(
    distinct_fingerprints: DataFrame, max_distance: int, num_runs: int
) -> DataFrame:
    """Return edges ``(a, b)`` that give the same connected components as all matching fingerprint pairs.

    Only a spanning forest is kept for each pair of runs, so dense clusters produce few edges.
    """
    rank = gray_rank(col("fingerprint"))
    sorted_df = (
        distinct_fingerprints.withColumn("rank", rank)
        .repartitionByRange(num_runs, "rank")
        .sortWithinPartitions("rank")
    )
    packed_df = sorted_df.mapInArrow(
        _pack_run, "run int, pattern bigint, mask bigint, fingerprints binary"
    )
    runs_df = materialize(packed_df, "gray-runs").rows
    roots = runs_df.select("run", "pattern", "mask").toArrow().sort_by("run")
    run_ids = roots["run"].to_numpy()
    patterns, masks = (
        roots[name].to_numpy().view(np.uint64) for name in ("pattern", "mask")
    )

    def route_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        global_index = GrayIndex(patterns, masks)
        for run, fingerprints in _unpack_runs(batches):
            run_slice = slice(position := np.searchsorted(run_ids, run), position + 1)
            for _, matches in GrayIndex(patterns[run_slice], masks[run_slice]).join(
                global_index, max_distance
            ):
                for target, pattern, mask in zip(
                    run_ids[matches].tolist(), patterns[matches], masks[matches]
                ):
                    # Assign each pair of runs to one of the two by parity, to balance the load.
                    if target == run or (target < run) == (target + run) % 2:
                        candidates = fingerprints[
                            np.bitwise_count((fingerprints ^ pattern) & mask)
                            <= max_distance
                        ]
                        columns = [
                            pa.array([target], pa.int32()),
                            [target != run],
                            [candidates.tobytes()],
                        ]
                        yield pa.record_batch(
                            columns, names=["run", "is_guest", "fingerprints"]
                        )

    def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_run = local_index = None
        for run, fingerprints in _unpack_runs(batches):
            probe_index = GrayIndex(fingerprints)
            if run != current_run:
                current_run, local_index = run, probe_index
            endpoints = _spanning_forest(local_index, probe_index, max_distance)
            yield pa.record_batch(
                [endpoint.view(np.int64) for endpoint in endpoints], names=["a", "b"]
            )

    routed_df = runs_df.repartition(num_runs, "run").mapInArrow(
        route_candidates, "run int, is_guest boolean, fingerprints binary"
    )
    candidates_df = routed_df.filter("length(fingerprints) > 0").repartitionById(
        num_runs, "run"
    )
    return candidates_df.sortWithinPartitions("run", "is_guest").mapInArrow(
        find_edges, "a bigint, b bigint"
    )


def _simhash(words: list[bytes], shingle_words: int) -> int:
    if not words:
        return 0
    shingles = (
        zip(*(words[offset:] for offset in range(shingle_words)))
        if len(words) >= shingle_words
        else [words]
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), ">u8"
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


def _pack_run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = [batch["fingerprint"].to_numpy() for batch in batches if len(batch)]
    if chunks:
        fingerprints = np.concatenate(chunks).view(np.uint64)
        pattern, mask = (bits.view(np.int64) for bits in GrayIndex(fingerprints).root)
        columns = [
            pa.array([TaskContext.get().partitionId()], pa.int32()),
            pattern,
            mask,
            [fingerprints.tobytes()],
        ]
        yield pa.record_batch(columns, names=["run", "pattern", "mask", "fingerprints"])


def _unpack_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for run, fingerprints in zip(batch["run"], batch["fingerprints"]):
            yield run.as_py(), np.frombuffer(fingerprints.as_py(), np.uint64)


def _spanning_forest(
    local_index: GrayIndex, probe_index: GrayIndex, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run union-find over the join of two indexes; return the non-root fingerprints and their roots."""
    nodes = (
        local_index.leaves
        if probe_index is local_index
        else np.concatenate([local_index.leaves, probe_index.leaves])
    )
    parents = np.arange(len(nodes))

    def find_roots(indices: np.ndarray) -> np.ndarray:
        while ((parent_indices := parents[indices]) != indices).any():
            parents[indices] = parents[parent_indices]
            indices = parents[parent_indices]
        return indices

    for left, right in local_index.join(probe_index, max_distance):
        right = right + len(nodes) - len(probe_index.leaves)
        while len(left):
            left, right = find_roots(left), find_roots(right)
            left, right = left[left != right], right[left != right]
            np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
    non_roots = np.flatnonzero(parents != np.arange(len(nodes)))
    return nodes[non_roots], nodes[find_roots(non_roots)]


def _look_up(
    df: DataFrame, row_count: int, lookup_df: DataFrame, join_key: str, salt_by: str
) -> DataFrame:
    """Left join ``df`` to ``lookup_df``, salting hot keys to avoid skew."""
    df, lookup_df = salt_join_sides(df, lookup_df, [join_key], salt_by, row_count)
    return df.join(lookup_df, [join_key, "salt"], "left").drop("salt")
