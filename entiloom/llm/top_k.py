"""Exact maximum inner product search using tiled matrix multiplication."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from entiloom.llm.vectors import Search, search_shards, filter_valid_vectors

# The score matrix for one tile and one query block takes 4 MB.
TILE_ROWS = 2_048
_INT64_INFO = np.iinfo(np.int64)


def exact_top_k(
    corpus: DataFrame,
    queries: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    shard_rows: int = 16_384,
) -> DataFrame:
    """Return each query's top ``k`` matches by inner product as ``query_id, rank, vec_id, score``.

    Self-matches are excluded, ties are broken by the smaller id, and all candidates are returned if
    there are fewer than ``k``. Integer vectors produce exact long scores, clamped on overflow; other
    vectors produce doubles. Rows with a null id, a null vector or a null or non-finite component are
    dropped. Shorter vectors are zero-padded, rows are deduplicated by id, and other columns are
    ignored. The result is empty if either input is empty.
    """
    corpus, queries = (
        filter_valid_vectors(df, id_column, vector_column) for df in (corpus, queries)
    )
    is_integral = all(
        isinstance(df.schema["vector"].dataType.elementType, IntegralType)
        for df in (corpus, queries)
    )
    return search_shards(
        corpus,
        queries,
        _build_tiled_search,
        k,
        "bigint" if is_integral else "double",
        shard_rows,
    )


def top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted column indices of each row's ``k`` highest scores, breaking ties by lowest index."""
    if scores.shape[1] <= k:
        return np.broadcast_to(np.arange(scores.shape[1]), scores.shape)
    threshold = np.partition(scores, -k, axis=1)[:, -k, None]
    rows, columns = np.nonzero(scores >= threshold)
    # Within each row, scores above the threshold sort first, followed by ties in column order.
    order = np.lexsort((scores[rows, columns] == threshold[rows, 0], rows))
    row_offsets = np.searchsorted(rows, np.arange(len(scores)))
    return np.sort(columns[order][row_offsets[:, None] + np.arange(k)], axis=1)


def _build_tiled_search(vectors: np.ndarray, k: int, shards: int) -> Search:
    float_vectors = vectors.astype(np.float64)
    max_abs_component = np.abs(float_vectors).max()

    def score_tile(queries: np.ndarray, tile: slice) -> np.ndarray:
        float_queries = queries.astype(np.float64)
        if vectors.dtype.kind == "f":
            return np.nan_to_num(
                float_queries @ float_vectors[tile].T,
                copy=False,
                nan=-np.inf,
                posinf=np.inf,
                neginf=-np.inf,
            )
        # Prefer doubles: they are exact for integers below 2 ** 53, and integer matmul is much slower.
        if np.abs(float_queries).sum(axis=1).max() * max_abs_component < 2**52:
            return (float_queries @ float_vectors[tile].T).astype(np.int64)
        exact_scores = queries.astype(object) @ vectors[tile].astype(object).T
        return np.clip(exact_scores, _INT64_INFO.min, _INT64_INFO.max).astype(np.int64)

    def search(queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        indices, scores = [], []
        for start in range(0, len(vectors), TILE_ROWS):
            tile_scores = score_tile(queries, slice(start, start + TILE_ROWS))
            columns = top_k_indices(tile_scores, k)
            indices.append(start + columns)
            scores.append(np.take_along_axis(tile_scores, columns, axis=1))
        indices = np.hstack(indices)
        scores = np.hstack(scores)
        columns = top_k_indices(scores, k)
        return zip(
            np.take_along_axis(indices, columns, axis=1),
            np.take_along_axis(scores, columns, axis=1),
        )

    return search
