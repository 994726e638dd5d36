"""A quality classifier built from a few interpretable rules over document-level text statistics.

The statistics and the rules are column expressions, so scoring a corpus takes one pass in the JVM
without a shuffle, and computes only the statistics that the selected rules use.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, expr, inline, lit, nvl, struct

from entiloom.llm.columns import restore_columns, stash_columns
from entiloom.llm.rule_ensemble import RuleEnsemble, RuleSearchConfig, fit_rules
from entiloom.llm.sampling import training_sample

# SQL for each statistic, in terms of the columns in _PARTS. A ratio with a zero denominator becomes 0.
STATISTICS = {
    "word_count": "size(words)",
    "word_length": "try_divide(characters, size(words))",
    "line_words": "try_divide(size(words), size(lines))",
    "distinct_words": "try_divide(size(array_distinct(words)), size(words))",
    "distinct_lines": "try_divide(size(array_distinct(lines)), size(lines))",
    "doubled_words": "try_divide(size(filter(words, (word, n) -> word = get(words, n - 1))), size(words))",
    "capitals": r"try_divide(length(regexp_replace(unusual, r'\P{Lu}+', '')), characters)",
    "digits": r"try_divide(length(regexp_replace(unusual, r'\P{N}+', '')), characters)",
    "symbols": r"try_divide(length(regexp_replace(unusual, r'[\p{L}\p{M}\p{N}.,]+', '')), characters)",
    "symbols_per_word": r"try_divide(length(regexp_replace(unusual, r'[\p{L}\p{M}\p{N}.,]+', '')), size(words))",
    "ornaments_per_word": r"try_divide(length(regexp_replace(unusual, r'[^!#$%&*|~^<>{}]+', '')), size(words))",
    "stops_per_word": "try_divide(length(regexp_replace(unusual, '[^.,]+', '')), size(words))",
}

# Subexpressions shared by the statistics. Words and lines are hashed because only equality matters.
# Character classes are counted on the much shorter string left after removing lowercase and whitespace.
_PARTS = {
    "characters": "length(text)",
    "words": r"transform(array_remove(split(text, r'\s+'), ''), word -> xxhash64(word))",
    "lines": r"transform(array_remove(split(text, '\n'), ''), line -> xxhash64(line))",
    "unusual": r"regexp_replace(text, r'[\p{Ll}\s]+', '')",
}


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
    sample_size: int = 10_000,
    config: RuleSearchConfig = RuleSearchConfig(),
) -> RuleEnsemble:
    """Fit a binary quality classifier on at most ``sample_size`` labelled documents.

    Labels other than 0 and 1, labels without a matching document and null ids are ignored. Duplicate
    rows count once. If there are no labels, the model scores every text as 0.5.
    """
    valid_labels = labels.select(
        col(id_column).alias("id"), col(label_column).try_cast("int").alias("label")
    )
    valid_labels = valid_labels.filter("id IS NOT NULL AND label IN (0, 1)")
    sampled_labels = training_sample(
        valid_labels, lit(sample_size / max(valid_labels.count(), 1)), sample_size
    ).select(["id", "label"])
    texts = documents.select(col(id_column).alias("id"), col(text_column).alias("text"))
    labelled = texts.join(
        broadcast(
            documents.sparkSession.createDataFrame(sampled_labels, valid_labels.schema)
        ),
        "id",
    )
    sample = training_sample(
        labelled, lit(1.0), sample_size, lambda df: text_statistics(df).drop("text")
    )
    statistics = {name: sample[name].to_numpy() for name in STATISTICS}
    return fit_rules(statistics, sample["label"].to_numpy().astype(np.float64), config)


def score_quality(
    documents: DataFrame,
    model: RuleEnsemble,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``, else 0).

    Existing columns with these names are replaced. Null text is scored as an empty string, whose
    statistics are all 0. Long texts are not truncated.
    """
    documents = documents.drop("score", "predicted")
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return _with_score(documents, model, text_column).select(
        *restore_columns(documents), "score", predicted
    )


def filter_by_quality(
    documents: DataFrame,
    model: RuleEnsemble,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with their columns unchanged."""
    return (
        _with_score(documents, model, text_column)
        .filter(col("score") >= threshold)
        .select(restore_columns(documents))
    )


def text_statistics(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add or replace a column for each entry in ``STATISTICS``, to help explain why a rule fires."""
    documents = documents.drop(*STATISTICS)
    return _compute_statistics(documents, text_column, list(STATISTICS)).select(
        *restore_columns(documents), *STATISTICS
    )


def _with_score(
    documents: DataFrame, model: RuleEnsemble, text_column: str
) -> DataFrame:
    score = model.probability({name: col(name) for name in model.statistics})
    return _compute_statistics(documents, text_column, model.statistics).withColumn(
        "score", score
    )


def _compute_statistics(
    documents: DataFrame, text_column: str, names: list[str]
) -> DataFrame:
    """Compute the named statistics, stashing the original columns of ``documents``."""
    rows = stash_columns(documents, text=nvl(col(text_column).cast("string"), lit("")))
    if not names:
        return rows
    subexpressions = {
        alias: sql
        for alias, sql in _PARTS.items()
        if any(alias in STATISTICS[name] for name in names)
    }
    statistics = {name: f"nvl(double({STATISTICS[name]}), 0D)" for name in names}
    return rows.select("*", _projection_barrier(subexpressions)).select(
        "*", _projection_barrier(statistics)
    )


def _projection_barrier(expressions: dict[str, str]) -> Column:
    """Wrap expressions in a generator so Catalyst does not inline them into every predicate that uses them."""
    return inline(
        array(struct(*(expr(sql).alias(name) for name, sql in expressions.items())))
    )
