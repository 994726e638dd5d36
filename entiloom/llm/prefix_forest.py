"""Approximate maximum inner product search with an LSH forest.

Each tree hashes a vector to the sign bits of random projections and is stored as a sorted array of
those hashes. A query starts at its longest matching prefix in every tree. The prefix is then shortened
one bit at a time across all trees in lockstep, and newly matching rows become candidates
(Bawa, Condie and Ganesan, "LSH Forest", WWW 2005). The search stops once a row as good as its worst
result would have been found with the target probability (Aumüller et al., "PUFFINN", ESA 2019), so
the recall guarantee holds for any data, and queries on clustered data scan only a few rows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import exists

from entiloom.llm.batches import span_indices, chunk_ranges
from entiloom.llm.vectors import Search, search_shards, filter_valid_vectors

# Hash length in bits. The 15 bits above the hash store the tree index.
HASH_BITS = 48
_HASH_BATCH_SIZE = 256
_CANDIDATE_BATCH_SIZE = 2**16


@dataclass(frozen=True)
class ForestConfig:
    """LSH forest settings. ``recall`` is the target probability of finding the farthest true neighbour.

    Each tree costs 16 to 20 bytes of memory per row, but more trees let a search stop after fewer candidates.
    """

    trees: int = 256
    recall: float = 0.9
    seed: int = 0


def approximate_top_k(
    corpus: DataFrame,
    queries: DataFrame,
    k: int,
    forest: ForestConfig = ForestConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    shard_rows: int = 16_384,
) -> DataFrame:
    """Return each query's approximate top ``k`` by inner product as ``query_id, rank, vec_id, score``.

    Every row is indexed, with one forest per shard. Scores are exact, in double precision. Self-matches
    are excluded, ties go to the smaller id, and all candidates are returned if there are fewer than
    ``k``. Rows with a null id, a null or zero vector, or a null or non-finite component are dropped.
    Shorter vectors are zero-padded, ids are deduplicated, and other columns are ignored. The result is
    empty if either input is empty, and does not depend on the partitioning.
    """
    corpus, queries = (
        filter_valid_vectors(df, id_column, vector_column).filter(
            exists("vector", lambda component: component != 0)
        )
        for df in (corpus, queries)
    )

    def build_index(vectors: np.ndarray, num_results: int, num_shards: int) -> Search:
        # Random sharding spreads a query's neighbours about evenly. Add 1 for the query's own row.
        return PrefixForest(
            vectors, num_results, math.ceil(k / num_shards) + 1, forest
        ).search

    return search_shards(corpus, queries, build_index, k, "double", shard_rows)


class _TopK(NamedTuple):
    """Running top-k row indices and scores for each query, in descending score order."""

    rows: np.ndarray
    scores: np.ndarray


class PrefixForest:
    """An LSH forest over one shard. Searches return the top ``k`` rows, with a recall target for the top ``sure``.

    All trees share one sorted array, with each hash prefixed by its tree index. A directory stores the
    start offsets of short prefixes, since most search steps look up short prefixes.
    """

    def __init__(
        self,
        vectors: np.ndarray,
        k: int,
        sure: int,
        forest: ForestConfig = ForestConfig(),
    ) -> None:
        self._vectors = vectors.astype(np.float64)
        self._forest = forest
        self._k = min(k, len(vectors))
        self._sure = min(sure, k, len(vectors))
        norms = _l2_norms(self._vectors)
        self._shortest = norms.min()
        self._longest = norms.max()
        shape = vectors.shape[1], forest.trees * HASH_BITS
        self._planes = np.random.default_rng(forest.seed).standard_normal(
            shape, np.float32
        )
        hashes_by_tree = self._strings(self._vectors)
        self._rows = np.argsort(hashes_by_tree, axis=1).astype(np.int32).ravel()
        hashes_by_tree.sort(axis=1)
        self._sorted = hashes_by_tree.ravel()
        self._listed_bits = len(vectors).bit_length()
        bucket_sizes = np.bincount(
            self._sorted >> HASH_BITS - self._listed_bits,
            minlength=forest.trees << self._listed_bits,
        )
        self._directory = np.cumsum(np.append(0, bucket_sizes), dtype=np.int32)
        self.rows_scored = 0

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the top row indices and their exact inner products for each query in a batch."""
        queries = queries.astype(np.float64)
        for query, rows in zip(queries, self._best_rows(queries)):
            # Sum from left to right so that scores are reproducible across machines.
            yield rows, np.cumsum(self._vectors[rows] * query, axis=1)[:, -1]

    def _best_rows(self, queries: np.ndarray) -> np.ndarray:
        num_queries = len(queries)
        norms = _l2_norms(queries)
        hashes = self._strings(queries).T.ravel()
        query_indices = np.repeat(np.arange(num_queries), self._forest.trees)
        low = self._places(hashes)
        high = low.copy()
        match_lengths = self._longest_match(hashes, low, low)
        visited = np.zeros((num_queries, len(self._vectors)), bool)
        top_k = _TopK(
            np.zeros((num_queries, self._k), int),
            np.full((num_queries, self._k), -np.inf),
        )
        is_searching = np.ones(num_queries, bool)
        for depth in range(int(match_lengths.max()), -1, -1):
            active = np.flatnonzero(
                is_searching[query_indices] & (match_lengths >= depth)
            )
            new_low, new_high = self._sharing(hashes[active], depth)
            # Each range can expand at both ends.
            starts = np.column_stack([new_low, high[active]]).ravel()
            sizes = np.column_stack([low[active], new_high]).ravel() - starts
            nonempty = np.flatnonzero(sizes)
            for start, end in chunk_ranges(sizes[nonempty], _CANDIDATE_BATCH_SIZE):
                batch = nonempty[start:end]
                new_pairs = self._meet(
                    visited,
                    query_indices[active[batch // 2]],
                    starts[batch],
                    sizes[batch],
                )
                self._keep_best(top_k, queries, *new_pairs)
            low[active], high[active] = new_low, new_high
            if depth > self._listed_bits + 1:
                # Ranges rarely expand at long prefixes, so skip each one until the depth at which it does.
                match_lengths[active] = self._longest_match(
                    hashes[active], new_low, new_high
                )
            recall_reached = (
                self._chance_to_meet(top_k.scores[:, self._sure - 1] / norms, depth)
                >= self._forest.recall
            )
            is_searching &= ~(recall_reached & np.isfinite(top_k.scores[:, -1]))
            if not is_searching.any():
                break
        return top_k.rows

    def _longest_match(
        self, hashes: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return each hash's longest common prefix length with an entry of its tree outside ``[low, high)``."""
        # In sorted order that entry is adjacent to the range. An entry from another tree gives length 0.
        min_xor = (self._sorted.take([low - 1, high], mode="clip") ^ hashes).min(axis=0)
        return np.maximum(HASH_BITS - np.frexp(min_xor.astype(np.float64))[1], 0)

    def _sharing(self, hashes: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of the sorted array that shares a ``depth``-bit prefix with each hash."""
        suffix_mask = (1 << HASH_BITS - depth) - 1
        lower_bound = hashes & ~suffix_mask
        upper_bound = (hashes | suffix_mask) + 1
        if depth > self._listed_bits:
            return self._places(lower_bound), self._places(upper_bound)
        bucket_shift = HASH_BITS - self._listed_bits
        return (
            self._directory[lower_bound >> bucket_shift],
            self._directory[upper_bound >> bucket_shift],
        )

    def _places(self, hashes: np.ndarray) -> np.ndarray:
        """Find each hash's leftmost insertion point by binary search within its directory bucket."""
        buckets = hashes >> HASH_BITS - self._listed_bits
        low, high = self._directory.take([buckets, buckets + 1], mode="clip").astype(
            np.int64
        )
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_before = self._sorted[middle] < hashes[active]
            low[active[is_before]], high[active[~is_before]] = (
                middle[is_before] + 1,
                middle[~is_before],
            )
            active = active[low[active] < high[active]]
        return low

    def _meet(
        self,
        visited: np.ndarray,
        query_indices: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> tuple:
        """Mark the rows in the given sorted-array ranges as visited and return the new (query, row) pairs."""
        flat_indices = (
            np.repeat(query_indices * visited.shape[1], sizes)
            + self._rows[span_indices(starts, sizes)]
        )
        flat_indices = np.sort(flat_indices[~visited.take(flat_indices)])
        visited.put(flat_indices, True)
        return np.divmod(
            flat_indices[np.diff(flat_indices, prepend=-1) > 0], visited.shape[1]
        )

    def _keep_best(
        self,
        top_k: _TopK,
        queries: np.ndarray,
        query_indices: np.ndarray,
        rows: np.ndarray,
    ) -> None:
        self.rows_scored += len(rows)
        scores = np.empty(len(rows))
        bounds = query_indices.searchsorted(np.arange(len(queries) + 1))
        for query_index in np.flatnonzero(np.diff(bounds)).tolist():
            span = slice(bounds[query_index], bounds[query_index + 1])
            np.einsum(
                "ij,j->i",
                self._vectors.take(rows[span], axis=0),
                queries[query_index],
                out=scores[span],
            )
        np.nan_to_num(scores, copy=False)
        meets_cutoff = scores >= top_k.scores[query_indices, -1]
        updated_queries = np.unique(query_indices[meets_cutoff])
        query_indices = np.concatenate(
            [np.repeat(updated_queries, self._k), query_indices[meets_cutoff]]
        )
        rows = np.concatenate([top_k.rows[updated_queries].ravel(), rows[meets_cutoff]])
        scores = np.concatenate(
            [top_k.scores[updated_queries].ravel(), scores[meets_cutoff]]
        )
        order = np.lexsort((rows, -scores, query_indices))
        top_indices = order[
            np.searchsorted(query_indices[order], updated_queries)[:, None]
            + np.arange(self._k)
        ]
        top_k.rows[updated_queries], top_k.scores[updated_queries] = (
            rows[top_indices],
            scores[top_indices],
        )

    def _chance_to_meet(self, scores: np.ndarray, depth: int) -> np.ndarray:
        """Return a lower bound on the probability of a ``depth``-bit prefix collision in at least one tree.

        ``scores`` are the inner products between a row and a unit-norm query.
        """
        cosines = np.clip(
            scores / np.where(scores > 0, self._longest, self._shortest), -1, 1
        )
        bit_collision_prob = 1 - np.arccos(cosines) / np.pi
        return 1 - (1 - bit_collision_prob**depth) ** self._forest.trees

    def _strings(self, vectors: np.ndarray) -> np.ndarray:
        """Compute each vector's hash in every tree, prefixed with the tree index."""
        num_trees = self._forest.trees
        unit_vectors = (vectors / _l2_norms(vectors)[:, None]).astype(np.float32)
        hash_bytes = np.zeros((num_trees, len(unit_vectors), 8), np.uint8)
        for start in range(0, len(unit_vectors), _HASH_BATCH_SIZE):
            signs = np.packbits(
                unit_vectors[start : start + _HASH_BATCH_SIZE] @ self._planes > 0
            )
            batch_hashes = signs.reshape(-1, num_trees, HASH_BITS // 8).swapaxes(0, 1)
            hash_bytes[:, start : start + _HASH_BATCH_SIZE, : HASH_BITS // 8] = (
                batch_hashes
            )
        hashes = hash_bytes.view("<i8")[:, :, 0]
        hashes |= np.arange(num_trees)[:, None] << HASH_BITS
        return hashes


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    """Compute row-wise L2 norms with ``hypot``, avoiding the overflow and underflow of a sum of squares."""
    return np.hypot.reduce(vectors, axis=1, initial=0.0)
