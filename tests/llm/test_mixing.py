"""Tests for source mixing: targets against a reference implementation, and pivotal rounding invariants."""

from collections import Counter
from dataclasses import replace
from itertools import cycle

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from entiloom.llm import queries
from entiloom.llm.mixing import (
    MixConfig,
    compute_document_sizes,
    pivotal_round,
    compute_copy_counts,
    compute_source_targets,
    replicate_documents,
    word_count,
)
from tests.llm.corpora import with_conflicting_columns, split_words
from tests.support import model
from tests.support.compare import assert_rows_equal, collect_dicts, collect_tuples


def compute_expected_targets(sizes: dict) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source or "")),
            cycle([5, 2, 1]),
        )
    )
    capped = {}
    while True:
        remaining_budget, uncapped_weight = 1.5 * sum(sizes.values()) - sum(
            capped.values()
        ), sum(weights[s] for s in sizes if s not in capped)
        shares = {
            source: remaining_budget * weights[source] / uncapped_weight
            for source in sizes
            if source not in capped
        }
        newly_capped = {
            source: 2.0 * sizes[source]
            for source, share in shares.items()
            if share > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_near_targets(rows: list[dict]) -> None:
    for source_rows in model.group_rows(rows, lambda row: row["source"]).values():
        sampling_rate = source_rows[0]["target"] / max(source_rows[0]["source_size"], 1)
        assert all(abs(row["copies"] - sampling_rate) < 1 for row in source_rows)
        deviation = (
            sum(row["size"] * row["copies"] for row in source_rows)
            - source_rows[0]["target"]
        )
        assert abs(deviation) <= max(row["size"] for row in source_rows) / 2 + 1e-6


def test_source_mix_meets_targets(spark, corpus):
    documents = [
        (row["doc_id"], len(split_words(row["text"])), row["source"])
        for row in model.table(corpus, "documents")
    ]
    sizes = {
        source: sum(row[1] for row in source_rows)
        for source, source_rows in model.group_rows(
            documents, lambda row: row[2]
        ).items()
    }
    targets = compute_expected_targets(sizes)
    mix_df = queries.source_mix(spark, corpus)
    expected = [
        (doc_id, size, sizes[source], targets[source])
        for doc_id, size, source in documents
    ]
    assert_rows_equal(
        mix_df.select("doc_id", "size", "source_size", "target"), expected
    )
    assert_near_targets(collect_dicts(mix_df))
    assert mix_df.filter("taken != size * copies OR copies > 2").isEmpty()


@given(st.lists(st.tuples(st.floats(0, 1), st.integers(0, 1_000)), max_size=30))
def test_pivotal_round_preserves_weighted_sum_and_leaves_at_most_one_fraction(items):
    probabilities, sizes = np.array(items).reshape(-1, 2).T
    rounded = pivotal_round(probabilities, sizes, np.random.default_rng(0))
    assert rounded @ sizes == pytest.approx(probabilities @ sizes, abs=1e-6)
    assert (
        np.isin(rounded, [0, 1], invert=True).sum() <= 1
        and ((rounded >= 0) & (rounded <= 1)).all()
    )


def test_pivotal_round_is_unbiased_regardless_of_size():
    probabilities = np.array([0.1, 0.5, 0.9, 0.3, 0.7])
    sizes = np.array([0, 1, 10, 100, 1_000])
    rng = np.random.default_rng(1)
    means = np.mean(
        [pivotal_round(probabilities, sizes, rng) for _ in range(10_000)], axis=0
    )
    assert means == pytest.approx(probabilities, abs=0.02)


def test_skewed_source_is_rounded_across_multiple_tree_levels(spark, eager_splitting):
    sizes = spark.range(3_000).selectExpr(
        "id doc_id", "if(id % 10 = 0, NULL, 'hot') source", "1 + id % 7 size"
    )
    config = MixConfig(share=0.7, node_documents=50, fan_in=4)
    targets = compute_source_targets(
        sizes,
        spark.createDataFrame([("hot", 4), (None, 1)], ["source", "weight"]),
        config,
    )
    copy_counts = compute_copy_counts(sizes, targets, config)
    assert copy_counts.count() == 3_000
    assert_near_targets(collect_dicts(copy_counts))
    assert_rows_equal(
        compute_copy_counts(sizes.repartition(5), targets, config),
        collect_tuples(copy_counts),
    )
    assert (
        not compute_copy_counts(sizes, targets, replace(config, seed=1))
        .exceptAll(copy_counts)
        .isEmpty()
    )


def test_replication_preserves_duplicates_nulls_and_extra_columns(spark):
    rows = [
        (1, "a b", "s"),
        (1, "a b", "s"),
        (None, "c", None),
        (2, None, "s"),
        (3, "d", "unweighted"),
    ]
    documents = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string, source string")
    )
    sizes = compute_document_sizes(documents, word_count("text"))
    config = MixConfig(share=10, max_copies=3)
    weights = spark.createDataFrame(
        [("s", 1.0), (None, 1.0), ("absent", 9.0), ("s", None)], ["source", "weight"]
    )
    mixed_df = replicate_documents(
        documents,
        compute_copy_counts(
            sizes, compute_source_targets(sizes, weights, config), config
        ),
    )
    assert mixed_df.columns == documents.columns
    assert Counter(collect_tuples(mixed_df)) == Counter(
        collect_tuples(documents.filter(~col("doc_id").eqNullSafe(3))) * 3
    )
