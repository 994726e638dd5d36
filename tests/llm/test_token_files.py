"""Test token ids against the tokenizer, Huffman codes against a brute-force search, and token file round trips."""

import zlib
from collections import Counter
from itertools import accumulate, product
from random import Random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from entiloom.llm import queries, token_files, tokens
from entiloom.llm.huffman import HuffmanCode, compute_code_lengths
from entiloom.llm.token_files import Shard, read_token_files, write_token_files
from entiloom.llm.tokens import Encoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    encode_text,
    pack_token_ids,
    tokenizer,
    with_conflicting_columns,
)
from tests.support import model
from tests.support.compare import assert_rows_equal, collect_dicts

TRICKY_TEXTS = st.text("aAJHsStlrRe' \n\t.,!<|>1é̸̱̌\xa0Σİ", max_size=30) | st.text(
    max_size=20
)


@settings(max_examples=300, deadline=None)
@given(st.lists(TRICKY_TEXTS, min_size=1, max_size=4))
def test_cached_word_encoding_matches_tokenizer(texts):
    encoder = Encoder(tokenizer(), end_id=2)
    assert encoder.works_by_word
    assert encoder.encode(pa.array(["skipped", *texts])[1:]).to_pylist() == [
        pack_token_ids(encode_text(text, 2)) for text in texts
    ]


def test_encoding_is_correct_after_cache_eviction(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 3)
    encoder = Encoder(tokenizer(), end_id=0)
    for text in EDGE_CASE_TEXTS[1:] * 2:
        assert encoder.encode(pa.array([text])).to_pylist() == [
            pack_token_ids(encode_text(text, 0))
        ]


def test_case_and_whitespace_preserving_tokenizer_encodes_whole_texts():
    bpe_tokenizer = tokenizer("byte_bpe_50k.json")
    encoder = Encoder(bpe_tokenizer, end_id=50_256)
    assert not encoder.works_by_word
    expected = [
        pack_token_ids(
            [*bpe_tokenizer.encode(text, add_special_tokens=False).ids, 50_256]
        )
        for text in EDGE_CASE_TEXTS[1:]
    ]
    assert encoder.encode(pa.array(EDGE_CASE_TEXTS[1:])).to_pylist() == expected


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 1, 2, 5, 30, 1_000]), max_size=6), st.integers(3, 4)
)
def test_length_limited_code_is_optimal(counts, max_bits):
    lengths = compute_code_lengths(np.array(counts, np.int64), max_bits).astype(int)
    nonzero_counts = [count for count in counts if count]
    feasible = (
        bits
        for bits in product(range(1, max_bits + 1), repeat=len(nonzero_counts))
        if sum(0.5**n for n in bits) <= 1
    )
    assert np.dot(counts, lengths) == min(
        np.dot(nonzero_counts, bits) for bits in feasible
    )
    assert sum(0.5**n for n in lengths if n) <= 1 and all(lengths <= max_bits)


def test_codes_are_canonical():
    code = HuffmanCode(np.array([3, 0, 1, 3, 2], np.uint8))
    assert [
        f"{bits:064b}"[:n] for bits, n in zip(code.codes.tolist(), code.lengths)
    ] == ["110", "", "0", "111", "10"]
    stream, checkpoints = code.encode(np.array([0, 2, 4, 3, 3]), block_tokens=2)
    assert (stream, checkpoints.tolist()) == (
        bytes([0b110_0_10_11, 0b1_111_0000]),
        [0, 4, 9],
    )
    with pytest.raises(ValueError):
        code.encode(np.array([1]), 2)
    with pytest.raises(ValueError):
        compute_code_lengths(np.ones(9, np.int64), 3)


@pytest.mark.parametrize("max_bits", [6, 18, 25])
def test_blocks_decode_independently(max_bits):
    code = HuffmanCode(compute_code_lengths(2 ** np.arange(50), max_bits))
    ids = np.random.default_rng(0).integers(50, size=150_001)
    stream, checkpoints = code.encode(ids, 100)
    assert code.longest == max_bits and np.array_equal(
        code.decode(stream, checkpoints, 100)[: len(ids)], ids
    )
    assert np.array_equal(
        code.decode(stream, checkpoints[700:701], 100), ids[70_000:70_100]
    )


def test_huffman_token_files_job_matches_tokenizer(spark, corpus):
    documents = [
        (row["doc_id"], encode_text(row["text"], 2))
        for row in model.table(corpus, "documents")
    ]
    offsets = accumulate((len(ids) for _, ids in documents), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(pack_token_ids(ids)))
        for (doc_id, ids), start in zip(documents, offsets)
    ]
    assert_rows_equal(queries.huffman_token_files(spark, corpus), expected)


def test_edge_case_rows_round_trip_across_shards_and_task_retries(
    spark, tmp_path, monkeypatch
):
    original_publish = token_files._publish

    def publish_then_fail_first_attempt(*args):
        original_publish(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    monkeypatch.setattr(token_files, "_publish", publish_then_fail_first_attempt)
    monkeypatch.setattr(token_files, "_PARTS_PER_GROUP", 3)
    rng = Random(1)
    path = str(tmp_path / "token files é")
    rows = [
        (n, pack_token_ids(rng.choices([0, 1, 70_000], [9, 3, 1], k=rng.randrange(60))))
        for n in range(-20, 80)
    ]
    rows += [
        (None, pack_token_ids([5])),
        (None, b""),
        (7, None),
        rows[50],
        (90, pack_token_ids([1] * 2_000)),
    ]
    rng.shuffle(rows)
    documents_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, ids binary"), "start"
    )
    manifest = collect_dicts(
        write_token_files(documents_df, path, block_tokens=16, shard_tokens=500)
    )

    actual = sorted(
        collect_dicts(read_token_files(spark, path)),
        key=lambda row: (row["start"], len(row["ids"])),
    )
    assert Counter((row["doc_id"], row["ids"]) for row in actual) == Counter(
        (n, ids or b"") for n, ids in rows
    )
    assert [row["start"] for row in actual] == [
        0,
        *accumulate(len(row["ids"]) // 4 for row in actual[:-1]),
    ]
    doc_ids = [row["doc_id"] for row in actual if row["ids"]]
    assert doc_ids == [None, *sorted(doc_ids[1:])]
    assert len(manifest) > 6 and all(
        file["tokens"] <= 500 or file["documents"] == 1 for file in manifest
    )
    with pytest.raises(FileExistsError):
        write_token_files(documents_df, path)


def test_shard_is_compact_self_contained_and_detects_corruption(spark, tmp_path):
    ids = Random(2).choices(range(4), [8, 4, 2, 2], k=40_000)
    write_token_files(
        spark.createDataFrame([(1, pack_token_ids(ids))], "doc_id long, ids binary"),
        str(tmp_path),
    )
    (shard_path,) = tmp_path.glob("shards/*.tok")
    content = shard_path.read_bytes()
    assert len(content) * 8 / len(ids) < 1.9
    assert Shard.from_bytes(content).ids(12_345, 13_000).tolist() == ids[12_345:13_000]
    # Deliberately corrupt the shard: empty it, truncate it, or overwrite one byte.
    for corrupted in (b"", content[:-1], content[:100] + b"!" + content[101:]):
        with pytest.raises(ValueError):
            Shard.from_bytes(corrupted)


@pytest.mark.parametrize(("scheme", "in_tasks"), [("s3a", "s3"), ("hdfs", "hdfs")])
def test_shards_uri_uses_scheme_supported_by_tasks(spark, scheme, in_tasks):
    # Placeholder URI that is never opened.
    folder = SimpleNamespace(
        location=spark._jvm.org.apache.hadoop.fs.Path(f"{scheme}://example/token files")
    )
    assert (
        token_files._shards_uri(folder) == f"{in_tasks}://example/token%20files/shards"
    )
