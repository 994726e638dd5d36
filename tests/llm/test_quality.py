"""Tests for the quality classifier: held-out accuracy and correctness of its components."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from entiloom.llm import queries, recipe
from entiloom.llm.quality import (
    STATISTICS,
    fit_quality_model,
    filter_by_quality,
    score_quality,
    text_statistics,
)
from entiloom.llm.rule_ensemble import (
    Condition,
    RuleEnsemble,
    fit_rules,
    evaluate_rule,
    lasso_logistic,
)
from tests.llm.corpora import assign_fold, with_conflicting_columns
from tests.support import model
from tests.support.compare import assert_rows_equal, collect_dicts, collect_tuples
from tests.support.fixtures import get_sample_dir

WORD_COUNT_ENSEMBLE = RuleEnsemble(
    -2.0, {(Condition("word_count", True, 1.5), Condition("capitals", False, 0.5)): 4.0}
)


def test_quality_scores_are_accurate_on_held_out_labels(spark, corpus):
    labels = {
        row["doc_id"]: row["quality"]
        for row in model.table(corpus, "labels")
        if row["quality"] is not None
    }
    scores = collect_dicts(queries.quality_scores(spark, corpus))
    assert sorted(row["doc_id"] for row in scores) == [
        row["doc_id"] for row in model.table(corpus, "documents")
    ]
    for row in scores:
        assert row["held_out"] == (assign_fold(row["doc_id"], 4) == 2)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
    held_out_rows = [
        row for row in scores if row["held_out"] and row["doc_id"] in labels
    ]
    is_correct = [row["predicted"] == labels[row["doc_id"]] for row in held_out_rows]
    assert sum(is_correct) >= 0.95 * len(is_correct)


def test_training_is_independent_of_held_out_labels_and_partitioning(spark):
    documents, labels = (
        recipe.read_table(spark, get_sample_dir("sf0.001"), name)
        for name in ("documents", "labels")
    )
    relabelled = labels.withColumn(
        "quality", when(recipe.held_out_from_quality(), 0).otherwise(col("quality"))
    )
    assert recipe.train_quality_model(documents, labels) == recipe.train_quality_model(
        documents.repartition(5), relabelled
    )


def test_text_statistics_match_expected_values(spark):
    texts = spark.createDataFrame(
        [("Éa Éa b!\n\n12.\n12.",), (None,)], ["text"]
    ).coalesce(1)
    text_stats, null_stats = collect_dicts(text_statistics(texts).drop("text"))
    word_stats = {
        "word_count": 5,
        "word_length": 17 / 5,
        "distinct_words": 3 / 5,
        "doubled_words": 2 / 5,
    }
    punctuation_stats = {
        "symbols_per_word": 1 / 5,
        "ornaments_per_word": 1 / 5,
        "stops_per_word": 2 / 5,
    }
    character_stats = {"capitals": 2 / 17, "digits": 4 / 17, "symbols": 1 / 17}
    line_stats = {"line_words": 5 / 3, "distinct_lines": 2 / 3}
    assert text_stats == pytest.approx(
        word_stats | punctuation_stats | character_stats | line_stats
    )
    assert null_stats == dict.fromkeys(STATISTICS, 0.0)


def test_sparse_ensemble_recovers_true_rule_and_spark_scores_match_numpy(spark):
    features = dict(zip("abcdef", np.random.default_rng(0).random((6, 4_000))))
    labels = ((features["a"] > 0.3) & (features["b"] <= 0.6)).astype(float)
    ensemble = fit_rules(
        {name: values[:3_000] for name, values in features.items()}, labels[:3_000]
    )
    log_odds = ensemble.intercept + sum(
        weight * evaluate_rule(rule, features)
        for rule, weight in ensemble.weights.items()
    )
    assert (
        len(ensemble.weights) < 15 and ((log_odds > 0) == labels)[3_000:].mean() > 0.99
    )
    assert [condition[:2] for condition in next(iter(ensemble.weights))] == [
        ("a", True),
        ("b", False),
    ]
    probability = ensemble.probability({name: col(name) for name in features})
    scores_df = spark.createDataFrame(pd.DataFrame(features)).select(probability)
    assert scores_df.toArrow()[0].to_numpy() == pytest.approx(
        1 / (1 + np.exp(-log_odds))
    )


def test_lasso_weights_satisfy_optimality_conditions():
    rng = np.random.default_rng(0)
    rule_matches = rng.random((2_000, 12)) < 0.4
    labels = (
        rng.random(2_000) < 0.2 + 0.5 * rule_matches[:, 0] - 0.15 * rule_matches[:, 1]
    ).astype(float)
    intercept, *weights = lasso_logistic(rule_matches, labels, 0.01)
    residuals = 1 / (1 + np.exp(-intercept - rule_matches @ weights)) - labels
    gradient = residuals @ rule_matches / len(labels)
    active_set = np.flatnonzero(weights)
    assert (
        abs(residuals.mean()) < 1e-4
        and (np.abs(gradient) < 0.0101).all()
        and {0, 1} <= set(active_set)
        and len(active_set) < 6
    )
    assert gradient[active_set] == pytest.approx(
        -0.01 * np.sign(weights)[active_set], abs=1e-4
    )


def test_filter_computes_only_required_statistics_once_without_udfs_or_shuffles(spark):
    filtered_df = filter_by_quality(
        recipe.read_table(spark, get_sample_dir("sf0.001"), "documents"),
        WORD_COUNT_ENSEMBLE,
    )
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("split(") == 1 and not any(
        operator in plan for operator in ("Python", "Exchange", "array_distinct")
    )


def test_handles_nulls_duplicates_and_extra_columns(spark):
    rows = [
        (1, "two words"),
        (1, "two words"),
        (None, None),
        (2, ""),
        (3, "LOUD WORDS"),
        (4, "long " * 200_000),
    ]
    documents = with_conflicting_columns(
        spark.createDataFrame(rows, ["doc_id", "text"]), "capitals", "predicted"
    )
    scored_df = score_quality(documents, WORD_COUNT_ENSEMBLE)
    assert_rows_equal(
        scored_df.drop("score", "predicted"),
        collect_tuples(documents.drop("score", "predicted")),
    )
    assert_rows_equal(
        scored_df.select("doc_id", "predicted"),
        [(1, 1), (1, 1), (None, 0), (2, 0), (3, 0), (4, 1)],
    )
    assert_rows_equal(
        filter_by_quality(documents, WORD_COUNT_ENSEMBLE),
        collect_tuples(documents.where("doc_id IN (1, 4)")),
    )

    invalid_labels = spark.createDataFrame(
        [(None, 1), (1, None), (2, 7), (99, 0)], "doc_id long, quality int"
    )
    assert fit_quality_model(
        documents, with_conflicting_columns(invalid_labels, "text")
    ) == RuleEnsemble(0.0, {})
    assert fit_quality_model(documents, invalid_labels.fillna(1)) == RuleEnsemble(
        np.log(3), {}
    )
