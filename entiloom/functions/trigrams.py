"""Trigram similarity for names, ignoring case, punctuation and word order."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    concat,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    replace,
    size,
    sort_array,
)


def name_words(name: Column | str) -> Column:
    """Normalize a name to its distinct lowercase alphanumeric tokens, sorted and joined by spaces.

    Names with the same tokens have the same trigrams, so they only need to be compared once.
    """
    words = regexp_extract_all(lower(name), lit(r"[\p{L}\p{Nd}]+"), 0)
    return array_join(sort_array(array_distinct(words)), " ")


def trigrams(words: Column | str) -> Column:
    """Extract the distinct trigrams from the output of :func:`name_words`.

    Each word is padded with two leading spaces and one trailing space.
    """
    padded = concat(lit("  "), replace(words, lit(" "), lit("  ")), lit(" "))
    # Exclude trigrams ending in two spaces, which would cross a word boundary.
    return array_distinct(
        regexp_extract_all(padded, lit(r"(?=([\p{L}\p{Nd} ](?!  )..))"), 1)
    )


def jaccard(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity (intersection over union) of two sets, or 0 if both are empty."""
    intersection_size = size(array_intersect(left, right))
    return intersection_size / greatest(
        size(left) + size(right) - intersection_size, lit(1)
    )


def name_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the trigram Jaccard similarity of two names, from 0 to 1."""
    return jaccard(trigrams(name_words(left)), trigrams(name_words(right)))
