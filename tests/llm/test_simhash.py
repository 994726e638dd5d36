"""Tests for SimHash fingerprints against a bitwise reference, and the index against all-pairs comparison."""

import re
from itertools import combinations_with_replacement, product
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, xxhash64
from xxhash import xxh64_intdigest

from entiloom.llm import gray_index, queries
from entiloom.llm.gray_index import GrayIndex
from entiloom.llm.simhash import (
    fingerprint,
    gray_rank,
    group_fingerprints,
    keep_representatives,
    near_duplicates,
)
from tests.llm.corpora import with_conflicting_columns, split_words
from tests.support import model
from tests.support.compare import assert_rows_equal

FINGERPRINTS = st.lists(
    st.integers(0, 255).map(lambda bits: bits << 60 & 2**64 - 1 | bits >> 4),
    max_size=30,
)


def reference_simhash(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )


def expected_cluster_ids(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    pairs = combinations_with_replacement(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]
    return {
        doc_id: min(component)
        for doc_id, component in model.find_connected_components(edges).items()
    }


def test_simhash_groups_match_all_pairs_comparison(spark, corpus):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in model.table(corpus, "documents")
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", cluster_id)
        for doc_id, cluster_id in expected_cluster_ids(fingerprints, 2).items()
    ]
    assert_rows_equal(queries.simhash_groups(spark, corpus), expected)


def test_bit_counters_do_not_overflow_on_long_text(spark):
    texts = spark.createDataFrame([("echo " * 200_000,), ("echo echo echo",)], ["text"])
    assert texts.select(fingerprint("text")).distinct().count() == 1


@given(FINGERPRINTS, FINGERPRINTS, st.integers(0, 3))
def test_join_returns_exactly_the_pairs_within_hamming_distance(
    left, right, max_distance
):
    trees = [
        GrayIndex(np.array(fingerprints, np.uint64)) for fingerprints in (left, right)
    ]
    for other, fingerprints in (trees[1], right), (trees[0], left):
        actual_pairs = [
            pair for chunk in trees[0].join(other, max_distance) for pair in zip(*chunk)
        ]
        all_pairs = product(range(len(left)), range(len(fingerprints)))
        matching_pairs = [
            (a, b)
            for a, b in all_pairs
            if (left[a] ^ fingerprints[b]).bit_count() <= max_distance
        ]
        assert sorted(actual_pairs) == [
            (a, b) for a, b in matching_pairs if a <= b or other is trees[1]
        ]


def test_gray_ordered_index_prunes_most_candidate_pairs(spark, monkeypatch):
    codes = spark.range(16).orderBy(gray_rank(col("id")))
    assert [row.id for row in codes.collect()] == [n ^ n >> 1 for n in range(16)]
    fingerprints = (
        spark.range(50_000)
        .select(xxhash64("id").alias("bits"))
        .orderBy(gray_rank(col("bits")))
    )
    tree = GrayIndex(fingerprints.toArrow()["bits"].to_numpy().view(np.uint64))
    original_children = gray_index._children
    visited_counts = []
    monkeypatch.setattr(
        gray_index,
        "_children",
        lambda *pairs: visited_counts.append(len(pairs[0]))
        or original_children(*pairs),
    )
    assert sum(len(left) for left, _ in tree.join(tree, 2)) == 50_000
    assert 2 * sum(visited_counts) < 0.02 * 50_000**2 / 2


@pytest.mark.parametrize(("runs", "distance"), [(1, 2), (13, 2), (40, 3)])
def test_groups_chains_and_dense_clusters_across_sorted_runs(
    spark, eager_splitting, runs, distance
):
    rng, fingerprints = Random(runs), []
    for _ in range(60):
        bits = rng.getrandbits(64)
        for _ in range(8):
            fingerprints.append(bits - 2**63)
            for bit in rng.sample(
                [63, 62, 61, 60, 59, 30, 1, 0], rng.choice([0, 1, 2, 2, 3, 4])
            ):
                bits ^= 1 << bit
    fingerprints += [*range(200), *[-1] * 100]
    fingerprints_by_id = dict(
        zip(rng.sample(range(-500, 500), len(fingerprints)), fingerprints)
    )
    groups = group_fingerprints(
        spark.createDataFrame(
            fingerprints_by_id.items(), "doc_id long, fingerprint long"
        ),
        distance,
        runs,
    )
    assert_rows_equal(
        groups.select("doc_id", "component_id"),
        expected_cluster_ids(fingerprints_by_id, distance).items(),
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (2, "a b c d"),
        (1, "A b\nc  d"),
        *[(3, "twice")] * 2,
        (5, None),
        (4, ""),
        *[(None, "no id")] * 2,
    ]
    documents = with_conflicting_columns(
        spark.createDataFrame(rows, ["doc_id", "text"]), "fingerprint", "component_id"
    )
    groups = near_duplicates(documents)
    assert_rows_equal(
        groups.drop("fingerprint"),
        [(2, 1), (1, 1), *[(3, 3)] * 2, (5, 4), (4, 4), *[(None, None)] * 2],
    )
    deduplicated_df = keep_representatives(documents, groups)
    assert deduplicated_df.columns == documents.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"), [rows[1], rows[2], rows[5], rows[6]]
    )
