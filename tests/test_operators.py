"""Tests for the generic operators: correctness against brute-force results and handling of skewed keys."""

from collections import Counter
from itertools import accumulate, combinations, product
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from entiloom.functions.trigrams import name_similarity, name_words, trigrams
from entiloom.operators import similarity_join, sizing, skew
from entiloom.operators.components import connected_components
from entiloom.operators.range_join import range_join
from entiloom.operators.scan import scan_groups
from tests.support import awkward, model
from tests.support.compare import assert_rows_equal, collect_tuples


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame: key 0 has half the rows, keys 1 to 5 have 20 each, and the rest have one each."""
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id < 200 THEN id % 5 + 1 ELSE id END AS key"
    )
    return spark.range(1_000).selectExpr("id", key_expr)


def test_hot_group_is_split_into_small_ordered_segments(lopsided, eager_splitting):
    unsplit_df, segments_df, _ = skew.split_hot_groups(lopsided, ["key"], ["id"])
    hot_key_segments = [
        segment_no
        for _, segment_no in sorted(
            collect_tuples(segments_df.filter("key = 0").drop("key"))
        )
    ]
    assert hot_key_segments == sorted(hot_key_segments) and hot_key_segments[0] > 0
    assert len(hot_key_segments) == 500 and max(Counter(hot_key_segments).values()) < 25
    assert collect_tuples(unsplit_df.groupBy("segment_no").count()) == [(0, 400)]


@pytest.mark.parametrize("most_hot_keys", [1, 1_024])
def test_row_numbers_are_exact_regardless_of_hot_key_limit(
    lopsided, eager_splitting, monkeypatch, most_hot_keys
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", most_hot_keys)
    groups = model.group_rows(
        sorted(collect_tuples(lopsided), reverse=True), lambda row: row[1]
    )
    expected = [
        (*row, row_number)
        for rows in groups.values()
        for row_number, row in enumerate(rows, 1)
    ]
    assert_rows_equal(
        skew.number_rows(lopsided, ["key"], [desc("id")], "place"), expected
    )


def test_salting_distributes_hot_key(spark, lopsided, eager_splitting):
    salted_df, _ = skew.salt_join_sides(
        lopsided, spark.range(3).toDF("key"), ["key"], "id"
    )
    assert salted_df.groupBy("key", "salt").count().agg(F.max("count")).first()[0] < 25


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, lopsided, eager_splitting, how):
    df = lopsided.union(spark.range(10).selectExpr("id", "NULL"))
    lookup_df = spark.range(0, 600, 3).selectExpr("id AS key", "id * 2 AS doubled")
    assert_rows_equal(
        skew.lookup_join(df, lookup_df, ["key"], how, "id"),
        collect_tuples(df.join(lookup_df, "key", how)),
    )


@pytest.mark.parametrize(
    ("keys_per_word", "most_passing"), [(1, 0.003), (8, 0.05), (100, 1)]
)
def test_bloom_prefilter_has_no_false_negatives(
    spark, eager_splitting, monkeypatch, keys_per_word, most_passing
):
    monkeypatch.setattr(sizing, "FILTER_WORDS", 500)
    keys_df = spark.range(500 * keys_per_word).selectExpr("int(id) AS id")
    filtered_df = sizing.bloom_prefilter(
        spark.range(-50_000, 500 * keys_per_word), keys_df, ["id"]
    )
    assert filtered_df.filter("id >= 0").count() == keys_df.count()
    assert filtered_df.filter("id < 0").count() <= 50_000 * most_passing


def test_scan_groups_preserves_state_across_arrow_batches(spark):
    def compute_running_total(group):
        total = 0
        for row, is_last in group:
            total += row.id
            yield total, is_last

    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    df = session.range(63).selectExpr("id % 3 AS key", "id", "array(id) AS unread")
    expected = [
        (key, row_id, [row_id], total, row_id >= 60)
        for key in range(3)
        for row_id, total in zip(range(key, 63, 3), accumulate(range(key, 63, 3)))
    ]
    assert_rows_equal(
        scan_groups(
            df,
            ["key"],
            ["id"],
            ["id"],
            compute_running_total,
            "total bigint, is_last boolean",
        ),
        expected,
    )


def test_range_join_handles_intervals_of_any_length(spark):
    rng = Random(2)
    points = [
        -(2**63),
        2**63 - 1,
        *(rng.randrange(-(2**bits), 2**bits) for bits in range(1, 63)),
    ]
    points += [2**62 + offset for offset in range(20)]
    intervals = [
        (interval_id, *rng.choices(points, k=2)) for interval_id in range(300)
    ] + [(-1, -(2**63), 2**63 - 1)]
    joined_df = range_join(
        spark.createDataFrame([(point,) for point in [None, *points]], "point bigint"),
        col("point"),
        spark.createDataFrame(
            [*intervals, (-2, None, 5)],
            "number int, range_low bigint, range_high bigint",
        ),
    )
    assert_rows_equal(
        joined_df,
        [
            (point, interval_id)
            for point in points
            for interval_id, low, high in intervals
            if low <= point <= high
        ],
    )


@pytest.mark.parametrize("finish_edges", [0, 60, 10_000])
def test_connected_components_of_chain_star_and_random_graphs(spark, finish_edges):
    rng = Random(3)
    chain = [f"chain {node_id}" for node_id in rng.sample(range(300), 300)]
    edges = [
        *zip(chain, chain[1:]),
        *(("hub", f"spoke {node_id}") for node_id in range(100)),
    ]
    edges += [
        tuple(f"node {node_id}" for node_id in rng.sample(range(200), 2))
        for _ in range(120)
    ]
    actual = collect_tuples(
        connected_components(spark.createDataFrame(edges * 2, ["a", "b"]), finish_edges)
    )
    members = model.group_rows(actual, lambda row: row[1])
    assert len(actual) == len(dict(actual))
    assert {
        node: {member for member, _ in members[component]} for node, component in actual
    } == model.find_connected_components(edges)


def test_trigrams_handle_edge_case_names(spark):
    names_df = spark.createDataFrame(
        [(name,) for name in [*awkward.NAMES, "a a", "x²½ ٣", "ΟΔΟΣ"]], ["name"]
    )
    for name, actual in collect_tuples(
        names_df.select("name", trigrams(name_words("name")))
    ):
        assert sorted(actual) == sorted(model.extract_trigrams(name)), name


def test_case_punctuation_and_word_order_do_not_affect_similarity(spark):
    pairs_df = spark.createDataFrame(
        [("Walk-in Account", "ACCOUNT,  in walk"), ("--", "--")], ["a", "b"]
    )
    assert collect_tuples(pairs_df.select(name_similarity("a", "b"))) == [
        (1.0,),
        (0.0,),
    ]


@pytest.mark.parametrize(
    ("threshold", "triples_from"),
    [(0.3, 0), (0.3, 10**6), (0.7, 0), (0.7, 10**6), (1, 10**6)],
)
def test_similarity_join_finds_all_matching_pairs(
    spark, monkeypatch, threshold, triples_from
):
    monkeypatch.setattr(similarity_join, "TRIPLES_FROM", triples_from)
    rng = Random(4)
    texts = {"abcab", "abcabcab", "abcabcabcab"}
    # Generate names ranging from one letter to many words, each with variants that accumulate typos.
    for length in [*range(1, 14), *range(50, 110, 6)] * 2:
        letters = rng.choices("abcdefghijkl ", k=length)
        for _ in range(7):
            texts.add(" ".join(sorted(set("".join(letters).split()))))
            letters.insert(rng.randint(0, len(letters)), rng.choice("abc"))
    trigram_sets = {text: model.extract_trigrams(text) for text in sorted(texts - {""})}
    names_df = spark.createDataFrame(
        [("thing", text) for text in texts], ["subtype", "words"]
    )

    def find_similar_pairs(pairs):
        scored = (
            ("thing", a, b, model.jaccard_similarity(trigram_sets[a], trigram_sets[b]))
            for a, b in pairs
        )
        return [pair for pair in scored if pair[3] >= threshold]

    self_join_df = similarity_join.trigram_similarity_join(
        names_df, None, threshold
    ).selectExpr(
        "subtype",
        "least(left_words, right_words)",
        "greatest(left_words, right_words)",
        "similarity",
    )
    assert_rows_equal(self_join_df, find_similar_pairs(combinations(trigram_sets, 2)))
    subset_join_df = similarity_join.trigram_similarity_join(
        names_df.filter("words < 'c'"), names_df, threshold
    )
    assert_rows_equal(
        subset_join_df,
        find_similar_pairs(
            product([text for text in trigram_sets if text < "c"], trigram_sets)
        ),
    )
