"""Tests for language identification: held-out accuracy and properties of the error-correcting output codes."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from entiloom.llm import language, output_codes, queries, recipe
from entiloom.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language,
)
from tests.llm.corpora import assign_fold, with_conflicting_columns
from tests.support import model
from tests.support.compare import assert_rows_equal, collect_dicts, collect_tuples
from tests.support.fixtures import get_sample_dir


def generate_synthetic_texts(
    num_languages: int, texts_per_language: int, seed: int
) -> list[tuple[str, str]]:
    """Generate (text, language) rows for synthetic languages with their own syllables over a shared alphabet."""
    rng, rows = Random(seed), []
    for language_index in range(num_languages):
        language_rng = Random(language_index)
        syllables = [
            "".join(language_rng.choices("aeiouklmnprstжλ", k=3)) for _ in range(20)
        ]
        for _ in range(texts_per_language):
            rows.append(
                (
                    " ".join("".join(rng.choices(syllables, k=2)) for _ in range(12)),
                    f"l{language_index}",
                )
            )
    return rows


def test_language_id_is_accurate_on_held_out_documents(spark, corpus):
    documents = {row["doc_id"]: row for row in model.table(corpus, "documents")}
    is_correct = []
    predictions = collect_dicts(queries.language_id(spark, corpus))
    assert sorted(row["doc_id"] for row in predictions) == list(documents)
    for row in predictions:
        document = documents[row["doc_id"]]
        assert (
            row["held_out"] == (assign_fold(row["doc_id"], 3) == 1)
            and 0 <= row["score"] <= 1
        )
        assert (row["lang_pred"] != "und") == any(
            map(str.isalpha, document["text"] or "")
        )
        if row["held_out"] and document["n_chars"]:
            is_correct.append(row["lang_pred"] == document["lang"])
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_training_is_independent_of_held_out_labels_and_partitioning(spark):
    documents = recipe.read_table(spark, get_sample_dir("sf0.001"), "documents")
    relabelled = documents.withColumn(
        "lang", when(recipe.held_out_from_language(), "xx").otherwise(col("lang"))
    )
    baseline = recipe.train_language_model(documents)
    retrained = recipe.train_language_model(relabelled.repartition(5))
    assert baseline.languages == retrained.languages and np.array_equal(
        baseline.ngram_weights, retrained.ngram_weights
    )


def test_ngram_vector_is_independent_of_chunk_size(monkeypatch):
    text = generate_synthetic_texts(1, 1, seed=0)[0][0]
    expected = language.ngram_vector(text)
    monkeypatch.setattr(language, "_WINDOWS_AT_ONCE", 7)
    assert np.array_equal(language.ngram_vector(text), expected)


@pytest.mark.parametrize("classes", [4, 6, 7, 40, 300])
def test_codewords_correct_bit_errors(classes):
    codewords = output_codes.generate_codewords(classes)
    rng = np.random.default_rng(0)
    max_errors = (output_codes.least_distance(codewords) - 1) // 2
    flips = np.tile(
        np.where(np.arange(codewords.shape[1]) < max_errors, -1, 1), (classes, 1)
    )
    margins = 5 * codewords * rng.permuted(flips, axis=1)
    assert max_errors >= 1 and (np.abs(codewords.sum(axis=0)) < classes).all()
    assert output_codes.decode(codewords, np.ones(codewords.shape), margins).argmin(
        axis=1
    ).tolist() == list(range(classes))


def test_unreliable_bits_are_downweighted_per_class():
    codewords = output_codes.generate_codewords(4)
    labels = np.repeat(np.arange(4), 50)
    margins = codewords[labels]
    margins[labels == 2, 0] *= -1
    weights = output_codes.bit_weights(codewords, margins, labels)
    assert weights[2, 0] < 0.1 < 1 < weights[2, 1] and weights[1] == pytest.approx(1)


def test_learns_common_and_rare_languages_from_bounded_sample(spark):
    rows = generate_synthetic_texts(12, 15, seed=1) + generate_synthetic_texts(
        1, 2_000, seed=2
    )
    language_model = fit_language_model(
        spark.createDataFrame(rows, ["text", "lang"]), sample_size=240
    )
    predictions = identify_language(
        spark.createDataFrame(
            generate_synthetic_texts(12, 10, seed=3), ["text", "lang"]
        ),
        language_model,
    )
    assert predictions.filter("lang != lang_pred OR ambiguous").isEmpty()


def test_flags_ambiguous_texts_and_does_not_truncate_long_texts(spark):
    rows = [
        ("aa aaa a", "a"),
        ("zz zzz z", "z"),
        ("same same", "a"),
        ("same same", "z"),
        (None, "q"),
        ("b", None),
    ]
    language_model = fit_language_model(
        spark.createDataFrame(rows * 2, ["text", "lang"])
    )
    texts = [
        (1, "aaa aa"),
        (2, "same"),
        (3, None),
        (4, "1 2"),
        (5, "aa " * 2_000 + "zz " * 200_000),
    ]
    documents = with_conflicting_columns(
        spark.createDataFrame(texts * 2, ["doc_id", "text"]), "lang_pred", "ambiguous"
    )
    predictions = identify_language(documents, language_model, min_lead=0.5)
    actual = {
        row["doc_id"]: (row["ambiguous"], row["lang_pred"])
        for row in collect_dicts(predictions)
    }
    assert language_model.languages == ("a", "z") and actual.pop(2)[0]
    assert actual == {
        1: (False, "a"),
        3: (False, "und"),
        4: (False, "und"),
        5: (False, "z"),
    }
    assert_rows_equal(
        filter_by_language(documents, language_model, min_lead=0.5),
        collect_tuples(documents.filter("doc_id IN (1, 5)")),
    )
    assert_rows_equal(
        filter_by_language(documents, language_model, ["z"], min_lead=0.5).select(
            "doc_id"
        ),
        [(5,), (5,)],
    )


@pytest.mark.parametrize(
    ("name", "expected"), [("en", ("en", 1.0, False)), (None, ("und", 0.0, False))]
)
def test_model_with_one_or_zero_languages(spark, name, expected):
    documents = spark.createDataFrame([("words", name)], "text string, lang string")
    assert_rows_equal(
        identify_language(documents, fit_language_model(documents)).drop(
            "text", "lang"
        ),
        [expected],
    )
