"""Test exact and approximate vector search against brute-force dot products."""

import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from entiloom.llm import queries, top_k, vectors
from entiloom.llm.prefix_forest import ForestConfig, PrefixForest, approximate_top_k
from entiloom.llm.top_k import top_k_indices, exact_top_k
from entiloom.llm.vectors import quantize
from tests.llm.corpora import with_conflicting_columns
from tests.support import model
from tests.support.compare import assert_matches_sql, assert_rows_equal, collect_tuples
from tests.support.fixtures import get_sample_dir


def brute_force_top_k(vectors_by_id: dict, query_ids: list[int], k: int) -> list[tuple]:
    ids = list(vectors_by_id)
    matrix = np.array(list(vectors_by_id.values()))
    return [
        (query_id, rank, vec_id, -neg_score)
        for query_id in query_ids
        for candidates in [
            [
                pair
                for pair in zip(
                    (-(matrix * vectors_by_id[query_id]).sum(axis=1)).tolist(), ids
                )
                if pair[1] != query_id
            ]
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(candidates)[:k], 1)
    ]


def assert_recall(
    actual: list[tuple], vectors_by_id: dict, query_ids: list[int], k: int
) -> None:
    exact = brute_force_top_k(vectors_by_id, query_ids, k)
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in exact)
    assert sorted(actual) == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    for query_id, _, vec_id, score in actual:
        assert query_id != vec_id and score == pytest.approx(
            np.dot(vectors_by_id[query_id], vectors_by_id[vec_id]), abs=1e-12
        )
    assert len({row[::2] for row in actual} & {row[::2] for row in exact}) >= 0.9 * len(
        exact
    )


def test_exact_neighbours_matches_sql(spark, corpus):
    assert_matches_sql(
        queries.exact_neighbours(spark, corpus), queries.EXACT_NEIGHBOURS_SQL, corpus
    )


def test_approximate_neighbours_reaches_90_percent_recall(spark, corpus):
    rows = [
        (row["vec_id"], row["embedding"] or [])
        for row in model.table(corpus, "embeddings")
    ]
    vectors_by_id = {
        vec_id: vector
        for vec_id, vector in rows
        if None not in vector and 0 < sum(map(abs, vector)) < math.inf
    }
    actual = collect_tuples(queries.approximate_neighbours(spark, corpus))
    assert_recall(
        actual,
        vectors_by_id,
        [vec_id for vec_id in vectors_by_id if vec_id % 20 == 0],
        20,
    )


@given(
    arrays(
        int,
        array_shapes(min_dims=2, max_dims=2, max_side=9),
        elements=st.integers(-2, 2),
    ),
    st.integers(1, 5),
)
def test_top_k_indices_matches_stable_sort(scores, k):
    assert np.array_equal(
        top_k_indices(scores, k),
        np.sort(np.argsort(-scores, axis=1, kind="stable")[:, :k], axis=1),
    )


def test_tie_breaking_is_consistent_across_tiles_shards_and_merge_levels(
    spark, monkeypatch
):
    for module, name, value in (
        (top_k, "TILE_ROWS", 16),
        (vectors, "FAN_IN", 2),
        (vectors, "QUERIES_PER_TASK", 30),
    ):
        monkeypatch.setattr(module, name, value)
    monkeypatch.setattr(vectors, "QUERY_BLOCK", 7)
    vectors_by_id = dict(
        enumerate(
            [
                *np.random.default_rng(0).integers(-1, 2, (300, 3)).tolist(),
                *[[1, 1, 1]] * 150,
            ],
            -100,
        )
    )
    df = spark.createDataFrame(
        vectors_by_id.items(), "vec_id long, embedding array<int>"
    )
    actual_df = exact_top_k(df, df.filter("vec_id % 9 = 0"), 5, shard_rows=70)
    assert_rows_equal(
        actual_df,
        brute_force_top_k(
            vectors_by_id, [vec_id for vec_id in vectors_by_id if vec_id % 9 == 0], 5
        ),
    )


def test_integer_scores_are_exact_beyond_double_precision_and_saturate(spark):
    embeddings = [
        (0, [2**31 + 1, 1]),
        (1, [2**31 + 1, 2]),
        (2, [2**62, 0]),
        (3, [-(2**62), 0]),
    ]
    embeddings = spark.createDataFrame(embeddings, "vec_id long, embedding array<long>")
    expected = [
        (0, 1, 2, 2**63 - 1),
        (0, 2, 1, (2**31 + 1) ** 2 + 2),
        (0, 3, 3, -(2**63)),
    ]
    assert_rows_equal(
        exact_top_k(embeddings, embeddings.filter("vec_id = 0"), 5), expected
    )
    floats_df = spark.createDataFrame(
        [([-0.001, 3e38, float("nan")],)], "embedding array<float>"
    )
    assert_rows_equal(
        floats_df.select(quantize("embedding", 256)), [([-1, 2**63 - 1, None],)]
    )


@pytest.mark.parametrize("search", [exact_top_k, approximate_top_k])
def test_handles_null_and_duplicate_ids_ragged_vectors_and_extra_columns(spark, search):
    embeddings = [
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (1, [5.0]),
        (None, [9.0]),
        (2, [2.0]),
        (3, [-1.0, -1.0, 7.0]),
        (4, [2.0]),
    ]
    embeddings = with_conflicting_columns(
        spark.createDataFrame(embeddings, ["vec_id", "embedding"]), "vector", "query_id"
    )
    assert_rows_equal(
        search(embeddings, embeddings.filter("vec_id = 1"), 9),
        [(1, 1, 2, 2.0), (1, 2, 4, 2.0), (1, 3, 3, -2.0)],
    )
    assert (
        search(embeddings.filter("false"), embeddings, 3).isEmpty()
        and search(embeddings, embeddings.filter("false"), 3).isEmpty()
    )


@pytest.mark.parametrize("spread", [0.0, 0.5])
def test_recall_with_many_shards_and_varying_norms(spark, spread):
    sample = np.array(
        [row["embedding"] for row in model.table(get_sample_dir("sf0.1"), "embeddings")]
    )
    vectors_by_id = dict(
        enumerate(
            (
                sample * np.random.default_rng(0).lognormal(0, spread, (len(sample), 1))
            ).tolist()
        )
    )
    df = spark.createDataFrame(
        vectors_by_id.items(), "vec_id long, embedding array<double>"
    )
    actual = collect_tuples(
        approximate_top_k(df, df.filter("vec_id % 20 = 0"), 20, shard_rows=200)
    )
    assert_recall(actual, vectors_by_id, list(range(0, len(vectors_by_id), 20)), 20)


@pytest.mark.parametrize("noise", [0, 1e-9])
def test_near_duplicates_are_ranked_by_double_precision_score_then_id(spark, noise):
    rng = np.random.default_rng(0)
    vectors_by_id = dict(
        enumerate((rng.normal(size=8) + noise * rng.normal(size=(600, 8))).tolist())
    )
    df = spark.createDataFrame(
        vectors_by_id.items(), "vec_id long, embedding array<double>"
    )
    actual_df = approximate_top_k(df, df.filter("vec_id < 3"), 20, shard_rows=200)
    assert_rows_equal(actual_df, brute_force_top_k(vectors_by_id, [0, 1, 2], 20))


def test_clustered_vectors_reach_high_recall_with_few_candidates():
    rng = np.random.default_rng(0)
    points = np.repeat(rng.normal(size=(200, 32)), 25, axis=0) + 0.2 * rng.normal(
        size=(5_000, 32)
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    forest = PrefixForest(points, k=10, sure=10, forest=ForestConfig(trees=32))
    exact = np.argsort(-points[::50] @ points.T, axis=1)[:, :10]
    hits = sum(
        np.isin(indices, expected).sum()
        for (indices, _), expected in zip(forest.search(points[::50]), exact)
    )
    assert hits >= 0.9 * exact.size and forest.rows_scored < 0.01 * len(exact) * len(
        points
    )
