"""Tests that packing preserves every piece, leaves no gaps and uses a near-minimal number of sequences."""

import math
import zlib
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from entiloom.llm import queries
from entiloom.llm.packing import (
    PackingConfig,
    best_fit,
    build_sequences,
    split_into_pieces,
    pack_pieces,
)
from tests.llm.corpora import encode_text, pack_token_ids, with_conflicting_columns
from tests.support import model
from tests.support.compare import assert_rows_equal, collect_dicts, collect_tuples


def count_sequences(pieces: list[dict], capacity: int) -> int:
    sequences = model.group_rows(pieces, lambda piece: piece["sequence_id"])
    for sequence_pieces in sequences.values():
        offsets, lengths = zip(
            *sorted(
                (piece["offset"], piece["length"] or 0) for piece in sequence_pieces
            )
        )
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )
    return len(sequences)


@given(st.lists(st.integers(0, 20), max_size=40))
def test_best_fit_matches_linear_scan_reference(sizes):
    bin_loads = []
    for size in sorted(sizes, reverse=True):
        if candidate_loads := [load for load in bin_loads if load + size <= 20]:
            bin_loads[bin_loads.index(max(candidate_loads))] += size
        else:
            bin_loads.append(size)
    bin_ids, _ = best_fit(np.array(sizes, np.int64), 20)
    assert sorted(np.bincount(bin_ids, sizes)) == sorted(bin_loads)


def test_best_fit_packing_assigns_every_piece(spark, corpus):
    expected = [
        (
            row["doc_id"],
            start // 2048,
            start,
            len(piece),
            zlib.crc32(pack_token_ids(piece)),
        )
        for row in model.table(corpus, "documents")
        for token_ids in [encode_text(row["text"], 0)]
        for start in range(0, len(token_ids), 2048)
        for piece in [token_ids[start : start + 2048]]
    ]
    packed_df = queries.best_fit_packing(spark, corpus)
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    min_sequences = sum(row[3] for row in expected) / 2048
    assert count_sequences(collect_dicts(packed_df), 2048) <= math.ceil(
        1.01 * min_sequences
    ) + bool(expected)


def test_tree_packing_uses_fewer_sequences_than_leaf_only_packing(spark):
    rng = Random(4)
    lengths = [rng.randint(1, 60) for _ in range(3_000)]
    pieces = spark.createDataFrame(list(enumerate(lengths)), "piece long, length long")
    config = PackingConfig(capacity=500, node_pieces=60, fan_in=2)
    packed_df = pack_pieces(pieces, config)
    leaf_only_count = count_sequences(
        collect_dicts(
            pack_pieces(pieces, PackingConfig(500, min_fill=0, node_pieces=60))
        ),
        500,
    )
    assert (
        count_sequences(collect_dicts(packed_df), 500)
        <= 1.03 * sum(lengths) / 500
        < 0.95 * leaf_only_count
    )
    assert_rows_equal(packed_df.select("piece", "length"), enumerate(lengths))
    assert_rows_equal(
        pack_pieces(pieces.repartition(7), config), collect_tuples(packed_df)
    )


def test_node_size_is_bounded_for_duplicates_and_pieces_over_half_capacity(spark):
    pieces = spark.range(2_000).selectExpr("least(id, 1000) AS id", "6 AS length")
    packed_df = pack_pieces(pieces, PackingConfig(10, node_pieces=100, fan_in=4))
    node_counts = (
        packed_df.selectExpr("shiftright(sequence_id, 26) AS node")
        .groupBy("node")
        .count()
    )
    assert (
        count_sequences(collect_dicts(packed_df), 10) == 2_000
        and max(count for _, count in collect_tuples(node_counts)) < 150
    )


def test_packing_preserves_duplicates_nulls_and_extra_columns(spark):
    pieces = spark.createDataFrame(
        [(1, 3)] * 4 + [(None, None), (None, 0), (2, 6)], "doc_id long, length long"
    )
    pieces = with_conflicting_columns(pieces, "offset", "sequence_id")
    packed_df = pack_pieces(pieces, PackingConfig(6))
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"),
        collect_tuples(pieces.drop("sequence_id", "offset")),
    )
    assert count_sequences(collect_dicts(packed_df), 6) == 3
    with pytest.raises(PythonException, match="between 0 and 5"):
        pack_pieces(pieces, PackingConfig(5))


def test_sequences_contain_token_ids_of_their_pieces(spark):
    documents = [
        (1, pack_token_ids([1, 2, 3, 4, 5])),
        (None, pack_token_ids([6, 7])),
        *[(3, pack_token_ids([8]))] * 2,
        (4, None),
        (5, b""),
    ]
    pieces = split_into_pieces(
        with_conflicting_columns(
            spark.createDataFrame(documents, "doc_id long, ids binary"), "piece"
        ),
        4,
    )
    sequences = collect_dicts(
        build_sequences(pack_pieces(pieces.drop("ids"), PackingConfig(4)), pieces)
    )
    unpacked_pieces = [
        (doc_id, sequence["ids"][4 * start : 4 * stop])
        for sequence in sequences
        for doc_id, start, stop in zip(
            sequence["doc_ids"], sequence["offsets"], [*sequence["offsets"][1:], 4]
        )
    ]
    assert len(sequences) == 3
    assert_rows_equal(pieces.select("doc_id", "ids"), unpacked_pieces)
    assert sorted(unpacked_pieces, key=repr) == [
        (1, pack_token_ids([1, 2, 3, 4])),
        (1, pack_token_ids([5])),
        *documents[2:4],
        documents[1],
    ]
