"""Sharded vector search: run query blocks against each shard, then tree-merge the top-k lists."""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    floor,
    forall,
    lit,
    nvl,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from entiloom.llm.batches import span_indices

# Returns the matching shard row indices and their scores for each query in a block.
Search = Callable[[np.ndarray], Iterable[tuple[np.ndarray, np.ndarray]]]

QUERY_BLOCK = 256
# Maximum queries per task, which limits the work to recompute when an executor is lost.
QUERIES_PER_TASK = 2**20
# Number of top-k lists merged at a time for each query.
FAN_IN = 64


def filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Select ``id, vector``, dropping rows with a null id, a null vector or a null or non-finite component."""
    vectors = df.select(
        col(id_column).cast("bigint").alias("id"), col(vector_column).alias("vector")
    )
    is_finite = forall("vector", lambda component: _is_finite(component.cast("double")))
    return vectors.filter(col("id").isNotNull() & is_finite)


def quantize(vector: Column | str, scale: float) -> Column:
    """Convert each component x to the long ``floor(scale * x)``; non-finite components become null."""
    return transform(
        vector, lambda x: when(_is_finite(x), floor(x.cast("double") * float(scale)))
    )


def search_shards(
    corpus: DataFrame,
    queries: DataFrame,
    build_index: Callable[[np.ndarray, int, int], Search],
    k: int,
    score_type: str,
    shard_rows: int,
) -> DataFrame:
    """Return each query's top ``k`` matches, excluding itself, as ``query_id, rank, vec_id, score``.

    Both inputs must come from :func:`filter_valid_vectors`. Each task holds one shard of about
    ``shard_rows`` rows, hash-partitioned by id so that identical vectors are spread evenly. The task
    calls ``build_index`` with the shard's vectors sorted by id, the number of matches to find and the
    shard count, then streams queries through the index. Ties are broken by the smaller id. Shorter
    vectors are zero-padded. Rows are deduplicated by id, keeping the vector that sorts first.
    """
    size_aggs = count("*"), nvl(F.max(size("vector")), lit(0))
    (corpus_count, width), (query_count, query_width) = (
        corpus.agg(*size_aggs).first(),
        queries.agg(*size_aggs).first(),
    )
    width = max(width, query_width, 1)
    shard_count = max(math.ceil(corpus_count / shard_rows), 1)
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    tasks_per_shard = max(
        math.ceil(query_count / QUERIES_PER_TASK),
        min(parallelism // shard_count, query_count // QUERY_BLOCK),
        1,
    )

    def assign_tasks(
        df: DataFrame,
        is_query: bool,
        buckets: int,
        bucket_stride: int,
        replicas: int,
        replica_stride: int,
    ) -> DataFrame:
        first_task = (pmod(xxhash64("id"), lit(buckets)) * bucket_stride).cast("int")
        tasks = sequence(
            first_task,
            first_task + (replicas - 1) * replica_stride,
            lit(replica_stride),
        )
        return df.select(
            explode(tasks).alias("task"),
            lit(is_query).alias("is_query"),
            "id",
            "vector",
        )

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = None
        for is_query, chunks in groupby(
            _iter_distinct_chunks(batches, width), itemgetter(0)
        ):
            if not is_query:
                _, (task, *_), ids, vectors = zip(*chunks)
                ids = np.concatenate(ids)
                # Request one extra match because the results may include the query itself.
                search = build_index(np.concatenate(vectors), k + 1, shard_count)
            elif search:
                for _, _, query_ids, query_vectors in chunks:
                    for start in range(0, len(query_vectors), QUERY_BLOCK):
                        block = slice(start, start + QUERY_BLOCK)
                        yield _build_top_k_batch(
                            query_ids[block],
                            task // tasks_per_shard,
                            ids,
                            search(query_vectors[block]),
                        )

    task_inputs = assign_tasks(
        corpus, False, shard_count, tasks_per_shard, tasks_per_shard, 1
    ).union(
        assign_tasks(queries, True, tasks_per_shard, 1, shard_count, tasks_per_shard)
    )
    sorted_inputs = task_inputs.repartitionById(
        shard_count * tasks_per_shard, "task"
    ).sortWithinPartitions("is_query", "id", "vector")
    entry_type = f"struct<score: {score_type}, inverted_id: bigint>"
    return _merge_top_k(
        sorted_inputs.mapInArrow(
            search_partition, f"query_id bigint, node bigint, top array<{entry_type}>"
        ),
        shard_count,
        k,
    )


def _merge_top_k(candidates: DataFrame, node_count: int, k: int) -> DataFrame:
    """Merge each query's top-k lists, ``FAN_IN`` at a time. Better entries compare greater."""

    def take_top_k(entries: Column) -> Column:
        return F.slice(sort_array(entries, asc=False), 1, k)

    while node_count > 1:
        parent = expr(f"node DIV {FAN_IN}").alias("node")
        candidates = candidates.groupBy("query_id", parent).agg(
            take_top_k(flatten(collect_list("top"))).alias("top")
        )
        node_count = math.ceil(node_count / FAN_IN)
    ranked = candidates.select(
        "query_id", posexplode(take_top_k(col("top"))).alias("place", "entry")
    )
    return ranked.selectExpr(
        "query_id", "place + 1 AS rank", "~entry.inverted_id AS vec_id", "entry.score"
    )


def _build_top_k_batch(
    query_ids: np.ndarray,
    shard: int,
    ids: np.ndarray,
    matches: Iterable[tuple[np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    match_indices, scores = zip(*matches)
    query_indices = np.repeat(
        np.arange(len(query_ids)), [len(indices) for indices in match_indices]
    )
    match_ids = ids[np.concatenate(match_indices)]
    is_not_self = match_ids != query_ids[query_indices]
    entries = pa.StructArray.from_arrays(
        [np.concatenate(scores)[is_not_self], ~match_ids[is_not_self]],
        ["score", "inverted_id"],
    )
    offsets = np.searchsorted(
        query_indices[is_not_self], np.arange(len(query_ids) + 1)
    ).astype(np.int32)
    columns = [
        query_ids,
        np.full(len(query_ids), shard),
        pa.ListArray.from_arrays(offsets, entries),
    ]
    return pa.record_batch(columns, names=["query_id", "node", "top"])


def _iter_distinct_chunks(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[tuple[bool, int, np.ndarray, np.ndarray]]:
    """Split sorted batches into corpus and query chunks of ``(is_query, task, ids, vectors)``, deduplicated by id."""
    last_id = {False: None, True: None}
    for batch in batches:
        for is_query in last_id:
            chunk = batch.filter(pc.equal(batch["is_query"], is_query))
            if len(chunk):
                ids = chunk["id"].to_numpy()
                is_new = np.append(ids[0] != last_id[is_query], ids[1:] != ids[:-1])
                last_id[is_query] = ids[-1]
                yield is_query, chunk["task"][0].as_py(), ids[is_new], _to_matrix(
                    chunk["vector"].filter(is_new), width
                )


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    components = vectors.flatten().to_numpy()
    if len(components) == len(vectors) * width:
        return components.reshape(-1, width)
    matrix = np.zeros(len(vectors) * width, components.dtype)
    matrix[
        span_indices(
            width * np.arange(len(vectors)), pc.list_value_length(vectors).to_numpy()
        )
    ] = components
    return matrix.reshape(-1, width)


def _is_finite(number: Column) -> Column:
    """Check that a number is finite. Spark orders NaN above infinity, so one comparison rules out both."""
    return F.abs(number) < math.inf
