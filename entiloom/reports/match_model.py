"""Entity matching model for ranking merge suggestions between differently named records.

No manual labelling is required: two names that share a source key are a positive example, and two
that appear in the same source only under different keys are a negative example. A logistic
regression is trained on the name and document similarity of these pairs. Keys are not features, so
it generalizes to pairs with no shared key. Labels and features use all records of both names.

Key-derived labels are wrong where names and keys are misaligned, and do not cover records from
different sources. Pass manual reviews of name pairs as well when they are available.
"""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    desc,
    exp,
    expr,
    greatest,
    least,
    lit,
    max_by,
    nvl,
    pmod,
    xxhash64,
)

from entiloom.functions.documents import extract_facts
from entiloom.functions.trigrams import name_similarity, name_words
from entiloom.operators.similarity_join import trigram_similarity_join
from entiloom.operators.sizing import bloom_prefilter
from entiloom.operators.skew import lookup_join, number_rows, salt_join_sides
from entiloom.reports.identities import build_name_links
from entiloom.store.scratch import WriteResult, materialize
from entiloom.store.tables import IDENTITY

FEATURES = ["name_similarity", "edit_similarity", "value_overlap", "field_agreement"]
# Approximate similarity after a single-character typo in a name of typical length.
NAME_SIMILARITY_THRESHOLD = 0.65
HOLDOUT_FRACTION = 0.2
MAX_NEGATIVE_PAIRS = 4_096
# Sample weight of a manually reviewed pair, relative to a pair labelled from source keys.
REVIEW_WEIGHT = 20.0

_PAIR_KEY = ["subtype", "name_a", "name_b"]
_TRAIT_COLUMNS = ["kind", "field", "value"]
_NAMES_PER_NEGATIVE_PAIR = 8


@dataclass(frozen=True)
class MatchModel:
    """Logistic regression model over ``FEATURES``. The untrained defaults use name similarity only.

    A null feature provides no evidence, so it is imputed with its ``neutral`` value: the midpoint
    of its means over matches and non-matches.
    """

    weights: tuple[float, ...] = (10.0, 0.0, 0.0, 0.0)
    intercept: float = -7.0
    neutral: tuple[float, ...] = (0.0, 0.0, 0.0, 0.0)

    @classmethod
    def fit(cls, pairs: DataFrame) -> "MatchModel":
        """Train on labelled pairs outside the holdout set. Returns the default model if either class is missing."""
        train_df = pairs.filter("label IS NOT NULL AND NOT is_held_out")
        means = train_df.groupBy("label").agg(
            *(avg(name).alias(name) for name in FEATURES)
        )
        num_classes, *neutral = means.agg(
            count("*"), *(nvl(avg(name), lit(0.0)) for name in FEATURES)
        ).first()
        if num_classes < 2:
            return cls()
        imputed = train_df.fillna(dict(zip(FEATURES, neutral)))
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
            imputed
        )
        model = LogisticRegression(
            regParam=0.01, maxIter=30, tol=1e-4, weightCol="weight"
        ).fit(vectors)
        return cls(
            tuple(map(float, model.coefficients)), model.intercept, tuple(neutral)
        )

    def probability(self) -> Column:
        """Return a column expression for the probability that a pair is the same entity."""
        values = (
            nvl(name, lit(neutral)) for name, neutral in zip(FEATURES, self.neutral)
        )
        terms = (value * weight for value, weight in zip(values, self.weights))
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def held_out_accuracy(self, pairs: DataFrame) -> float | None:
        """Return the model's accuracy on the labelled pairs in the holdout set."""
        is_correct = (self.probability() >= 0.5) == (col("label") == 1)
        return pairs.filter("is_held_out").agg(avg(is_correct.cast("int"))).first()[0]


def suggest_merges(
    records: DataFrame,
    reviews: DataFrame | None = None,
    unrelated_pairs: int = MAX_NEGATIVE_PAIRS,
) -> DataFrame:
    """Rank related name pairs per subtype by descending match probability; see :func:`build_candidate_pairs`."""
    pairs = build_candidate_pairs(records, unrelated_pairs)
    examples = (
        pairs
        if reviews is None
        else pairs.drop("looks_alike").unionByName(get_reviewed_pairs(reviews, records))
    )
    scored = pairs.filter("looks_alike OR shares_key").select(
        *_PAIR_KEY,
        MatchModel.fit(examples).probability().alias("match_probability"),
        "shares_key",
        "is_held_out",
        *FEATURES,
    )
    sort_order = [desc("match_probability"), "name_a", "name_b"]
    return number_rows(scored, ["subtype"], sort_order, "suggestion_no")


def build_candidate_pairs(
    records: DataFrame, unrelated_pairs: int = MAX_NEGATIVE_PAIRS
) -> DataFrame:
    """Build candidate pairs for scoring and training, with ``FEATURES`` and a ``label`` where known.

    Names that share a key or are similar are linked directly or transitively. Names with the same
    key or word set are paired only with the minimum name in that group, so the number of pairs
    grows linearly with group size. Up to ``unrelated_pairs`` random pairs per subtype and source
    are added for training only.
    """
    names = records.groupBy(*IDENTITY).agg(F.min("source").alias("source"))
    names = materialize(
        names.withColumn("words", name_words("canonical_name")), "spellings"
    )
    links = build_name_links(records).selectExpr(
        "subtype", "anchor", "canonical_name", "false"
    )
    candidates = (
        _find_similar_pairs(names.rows)
        .union(links)
        .union(_sample_negative_pairs(names, unrelated_pairs))
    )
    ordered = candidates.withColumns(
        {"name_a": least("x", "y"), "name_b": greatest("x", "y")}
    )
    return with_pair_features(
        ordered.groupBy(*_PAIR_KEY).agg(bool_or("looks_alike").alias("looks_alike")),
        records,
    )


def get_reviewed_pairs(reviews: DataFrame, records: DataFrame) -> DataFrame:
    """Return pairs whose latest verdict is 'same' or 'different', with ``FEATURES`` and the verdict as ``label``."""
    ordered = reviews.withColumns(
        {"name_a": least("name_a", "name_b"), "name_b": greatest("name_a", "name_b")}
    )
    latest = ordered.groupBy(*_PAIR_KEY).agg(
        max_by("verdict", "review_id").alias("verdict")
    )
    features_df = with_pair_features(
        latest.filter("verdict IN ('same', 'different') AND name_a != name_b"), records
    )
    label_columns = {
        "label": expr("double(verdict = 'same')"),
        "weight": lit(REVIEW_WEIGHT),
    }
    return features_df.withColumns(label_columns).drop("verdict")


def with_pair_features(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``FEATURES``, ``shares_key``, ``label``, ``weight`` and ``is_held_out`` to distinct pairs of known names.

    Traits are kept as rows because the number of records per name is unbounded. The name with fewer
    traits is the probe side of the join, so a hot name does not inflate the cost of its pairs.
    Documents with no fields in common, such as a patch and a record from another source, cannot be
    compared, so their features are null.
    """
    pairs = materialize(pairs, "pairs").rows
    names = pairs.selectExpr(
        "subtype", "explode(array(name_a, name_b)) AS canonical_name"
    ).distinct()
    pair_records = lookup_join(
        bloom_prefilter(records, names, IDENTITY),
        names,
        IDENTITY,
        "left_semi",
        "source_ref",
    )
    traits = materialize(_extract_traits(pair_records), "traits").rows
    sizes = traits.groupBy(*IDENTITY).agg(
        expr("struct(count(1) AS traits, count_if(kind = 'content') AS contents)")
    )
    sized_pairs = pairs
    for side, other_side in (("a", "b"), ("b", "a")):
        join_keys = ["subtype", f"name_{side}"]
        sized_pairs = lookup_join(
            sized_pairs,
            sizes.toDF(*join_keys, side),
            join_keys,
            "inner",
            f"name_{other_side}",
        )
    sized_pairs = materialize(sized_pairs, "sized-pairs")

    by_size = "if(a.traits <= b.traits, array(name_a, name_b), array(name_b, name_a))"
    probes = sized_pairs.rows.selectExpr(
        *_PAIR_KEY, f"{by_size}[0] AS canonical_name", f"{by_size}[1] AS partner"
    )
    probes, probe_traits = salt_join_sides(
        probes, traits, IDENTITY, "partner", sized_pairs.count
    )
    partner_traits = traits.withColumnRenamed("canonical_name", "partner")
    shared = probes.join(probe_traits, [*IDENTITY, "salt"]).join(
        partner_traits, ["subtype", "partner", *_TRAIT_COLUMNS], "left_semi"
    )
    shared_counts = shared.groupBy(*_PAIR_KEY).agg(
        *(
            count_if(col("kind") == kind).alias(f"{kind}s")
            for kind in ("source", "key", "field", "content")
        ),
        expr("count(DISTINCT if(kind = 'fact', field, NULL)) AS agreeing"),
    )
    stats = sized_pairs.rows.join(shared_counts, _PAIR_KEY, "left").fillna(
        0, shared_counts.columns[len(_PAIR_KEY) :]
    )
    edit_distance_sql = "levenshtein(lower(name_a), lower(name_b)) / greatest(length(name_a), length(name_b))"
    features_df = stats.select(
        *pairs.columns,
        expr("keys > 0 AS shares_key"),
        expr("CASE WHEN keys > 0 THEN 1D WHEN sources > 0 THEN 0D END AS label"),
        lit(1.0).alias("weight"),
        (pmod(xxhash64(*_PAIR_KEY), lit(1_000)) / 1_000 < HOLDOUT_FRACTION).alias(
            "is_held_out"
        ),
        name_similarity("name_a", "name_b").alias("name_similarity"),
        expr(f"1 - {edit_distance_sql} AS edit_similarity"),
        expr(
            "if(fields + contents > 0, contents / (a.contents + b.contents - contents), NULL) AS value_overlap"
        ),
        expr("try_divide(agreeing, fields) AS field_agreement"),
    )
    return materialize(features_df, "features").rows


def _find_similar_pairs(names: DataFrame) -> DataFrame:
    """Find similar name pairs. Variants with the same word set are paired only with their minimum name."""
    tokenized = names.filter("words != ''").select(*IDENTITY, "words")
    min_names = tokenized.groupBy("subtype", "words").agg(
        F.min("canonical_name").alias("x")
    )
    min_names = materialize(min_names, "lowest-spellings").rows
    variants = lookup_join(
        tokenized, min_names, ["subtype", "words"], "inner", "canonical_name"
    )
    pairs = trigram_similarity_join(min_names, None, NAME_SIMILARITY_THRESHOLD)
    for key, name_column, other_key in (
        ("left_words", "x", "right_words"),
        ("right_words", "y", "left_words"),
    ):
        pairs = lookup_join(
            pairs,
            min_names.toDF("subtype", key, name_column),
            ["subtype", key],
            "inner",
            other_key,
        )
    all_pairs = pairs.select("subtype", "x", "y").union(
        variants.select("subtype", "x", "canonical_name")
    )
    return all_pairs.filter("x != y").withColumn("looks_alike", lit(True))


def _sample_negative_pairs(names: WriteResult, max_pairs: int) -> DataFrame:
    """Sample easy negatives for training: at most one pair per subtype, source and hash bucket."""
    num_buckets = max(min(names.count // _NAMES_PER_NEGATIVE_PAIR + 1, max_pairs), 1)
    bucket = pmod(xxhash64(*IDENTITY), lit(num_buckets))
    bucket_pairs = names.rows.groupBy("subtype", "source", bucket).agg(
        F.min("canonical_name").alias("x"), F.max("canonical_name").alias("y")
    )
    return bucket_pairs.filter(f"x != y AND {max_pairs} > 0").selectExpr(
        "subtype", "x", "y", "false"
    )


def _extract_traits(records: DataFrame) -> DataFrame:
    """Hash each name's distinct sources, keys, fields, values and facts, skipping facts equal to the key or name."""
    identifier_columns = col("source_ref"), col("canonical_name")
    facts = F.filter(
        extract_facts("context"),
        lambda fact: ~fact["value_text"].isin(*identifier_columns),
    )

    def trait_sql(kind: str, value: str, field: str = "0L") -> str:
        return f"struct('{kind}' AS kind, {field} AS field, xxhash64({value}) AS value)"

    record_traits = f"array({trait_sql('source', 'source')}, {trait_sql('key', 'source, source_ref')})"
    field_value_trait = trait_sql("fact", "f.value_text", "xxhash64(f.path)")
    fact_traits = ", ".join(
        [
            trait_sql("field", "f.path"),
            trait_sql("content", "f.value_text"),
            field_value_trait,
        ]
    )
    all_traits = f"concat({record_traits}, nvl(flatten(transform(facts, f -> array({fact_traits}))), array()))"
    return (
        records.withColumn("facts", facts)
        .selectExpr(*IDENTITY, f"inline({all_traits})")
        .distinct()
    )
