"""End-to-end tests that each stage consumes the previous stage's output and injected bad documents are removed."""

from collections import Counter

import corpus_pipeline
from entiloom.llm import recipe
from entiloom.store.scratch import materialize
from tests.llm.corpora import encode_text, with_conflicting_columns
from tests.llm.test_packing import count_sequences
from tests.support import model
from tests.support.compare import collect_dicts
from tests.support.fixtures import get_sample_dir


def test_pipeline_packs_complete_documents(spark, corpus):
    texts = {row["doc_id"]: row["text"] for row in model.table(corpus, "documents")}
    pieces = collect_dicts(corpus_pipeline.run(spark, corpus))
    count_sequences(pieces, 2048)
    pieces_by_doc = model.group_rows(pieces, lambda piece: piece["doc_id"])
    assert len(pieces_by_doc) >= len(texts) / 2
    for doc_id, doc_pieces in pieces_by_doc.items():
        assert sum(piece["length"] for piece in doc_pieces) / len(
            encode_text(texts[doc_id], 0)
        ) in (1, 2)


def test_stages_remove_injected_documents_and_retain_clean_ones(spark):
    sample_dir = get_sample_dir("sf0.01")
    clean_ids = {
        row["doc_id"]
        for row in model.table(sample_dir, "labels")
        if row["quality"] == 1
    }
    candidates = [
        row
        for row in model.table(sample_dir, "documents")
        if row["doc_id"] in clean_ids
    ]
    original = max(candidates, key=lambda row: row["n_chars"])
    # Synthetic documents: spam, a text without letters, an exact duplicate and a near-duplicate.
    injected_texts = {
        9_001: "BUY!! NOW!! " * 80,
        9_002: " ".join(
            f"{n}{',.'[n % 2] * (n % 3 == 0)}" for n in range(1_000, 1_100)
        ),
        9_003: original["text"],
        9_004: original["text"] + " the",
    }
    extra_rows = [
        original,
        *(
            original | {"doc_id": doc_id, "text": text}
            for doc_id, text in injected_texts.items()
        ),
    ]
    documents = recipe.read_table(spark, sample_dir, "documents")
    df = input_df = with_conflicting_columns(
        documents.union(spark.createDataFrame(extra_rows, documents.schema))
    )

    id_counts_by_stage = [Counter(row.doc_id for row in df.select("doc_id").collect())]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        df = materialize(stage(spark, df, sample_dir), name).rows
        assert df.columns == input_df.columns
        id_counts_by_stage.append(
            Counter(row.doc_id for row in df.select("doc_id").collect())
        )
    _, after_quality, after_language, after_dedup, after_mixing = id_counts_by_stage

    assert (
        9_001 not in after_quality
        and 9_002 not in after_language
        and len(clean_ids - set(after_language)) <= 0.01 * len(clean_ids)
    )
    assert {9_003, 9_004} <= set(after_language) - set(after_dedup)
    assert (after_language[original["doc_id"]], max(after_dedup.values())) == (2, 1)
    assert set(after_mixing) < set(after_dedup) and set(after_mixing.values()) == {1, 2}
    pieces = corpus_pipeline.STAGES[-1][1](spark, df, sample_dir)
    assert (
        Counter(row.doc_id for row in pieces.filter("piece = 0").collect())
        == after_mixing
    )
