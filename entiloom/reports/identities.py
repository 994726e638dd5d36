"""Reports on identity resolution errors: one entity with multiple names, or multiple entities with one name."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    row_number,
    struct,
)

from entiloom.functions.trigrams import jaccard, name_words, trigrams
from entiloom.operators.components import connected_components
from entiloom.operators.similarity_join import trigram_similarity_join
from entiloom.operators.sizing import bloom_prefilter
from entiloom.operators.skew import lookup_join, salt_join_sides
from entiloom.store.scratch import materialize
from entiloom.store.tables import IDENTITY, REQUIRED_FIELDS

SOURCE_KEY = ["subtype", "source", "source_ref"]


def union_records(staging: DataFrame, entities: DataFrame) -> DataFrame:
    """Union the staging and entity rows that have all required fields, adding ``is_pending`` and ``is_stored``."""
    common_columns = (*REQUIRED_FIELDS, "context")
    staged = staging.selectExpr(
        *common_columns, "promoted_at IS NULL AS is_pending", "false AS is_stored"
    )
    records = staged.union(entities.selectExpr(*common_columns, "false", "true"))
    return records.filter(" AND ".join(f"{field} != ''" for field in REQUIRED_FIELDS))


def find_collisions(records: DataFrame) -> DataFrame:
    """Find names for which multiple keys from the same source resolve to a single entity."""
    key_counts = records.groupBy(*REQUIRED_FIELDS).agg(
        count_if("is_pending").alias("pending")
    )
    name_stats = key_counts.groupBy("subtype", "source", "canonical_name").agg(
        count("*").alias("ref_count"),
        F.min("source_ref").alias("first_ref"),
        F.max("source_ref").alias("last_ref"),
        F.sum("pending").alias("pending_rows"),
    )
    return name_stats.filter("ref_count > 1")


def build_name_links(records: DataFrame) -> DataFrame:
    """Link each name to the ``anchor`` (minimum name) of every source key it appears with.

    This yields the same connected components as linking all of a key's names pairwise, with far fewer edges.
    """
    names = records.select(*REQUIRED_FIELDS)
    name_bounds = names.groupBy(*SOURCE_KEY).agg(
        F.min("canonical_name").alias("anchor"),
        F.max("canonical_name").alias("highest"),
    )
    anchors = materialize(
        name_bounds.filter("anchor != highest").drop("highest"), "anchors"
    ).rows
    candidate_names = bloom_prefilter(names, anchors, SOURCE_KEY).distinct()
    links = lookup_join(
        candidate_names, anchors, SOURCE_KEY, "inner", spread_by="canonical_name"
    )
    return links.filter("canonical_name != anchor").select(
        "subtype", "anchor", "canonical_name"
    )


def cluster_names(records: DataFrame, entities: DataFrame) -> DataFrame:
    """Cluster names that are transitively connected by shared source keys. Returns one row per name."""

    def node_id_sql(name_column: str) -> str:
        # The length prefix keeps the subtype/name boundary unambiguous, whatever characters they contain.
        return f"concat(length(subtype), ':', subtype, {name_column})"

    edges = build_name_links(records).selectExpr(
        f"{node_id_sql('anchor')} AS a", f"{node_id_sql('canonical_name')} AS b"
    )
    stored = entities.select(*IDENTITY, lit(True).alias("is_stored"))
    names = (
        records.select(*IDENTITY)
        .distinct()
        .join(stored, IDENTITY, "left")
        .fillna(False)
    )
    names = names.withColumn("node", expr(node_id_sql("canonical_name")))
    assignments = materialize(
        names.join(connected_components(edges), "node", "left").drop("node"), "placed"
    )

    linked = assignments.rows.filter("component IS NOT NULL")
    cluster_stats = linked.groupBy("component").agg(
        F.min("canonical_name").alias("cluster_name"),
        count("*").alias("cluster_size"),
        count_if("is_stored").alias("stored_entities"),
    )
    clustered = lookup_join(
        linked, cluster_stats, ["component"], "inner", spread_by="canonical_name"
    )
    singletons = assignments.rows.filter("component IS NULL")
    return clustered.select(
        *IDENTITY, "cluster_name", "cluster_size", "stored_entities"
    ).union(
        singletons.selectExpr(*IDENTITY, "canonical_name", "1L", "bigint(is_stored)")
    )


def search_names(
    df: DataFrame, query: str, threshold: float = 0.3, limit: int = 20
) -> DataFrame:
    """Return the identities whose names are most similar to ``query``, with their row counts."""
    names = df.groupBy(*IDENTITY).agg(count("*").alias("pending_rows"))
    scored = names.withColumn(
        "grams", trigrams(name_words("canonical_name"))
    ).withColumn("similarity", jaccard(col("grams"), trigrams(name_words(lit(query)))))
    sort_order = [desc("similarity"), *IDENTITY]
    top_matches = (
        scored.orderBy(*sort_order).limit(limit).filter(col("similarity") >= threshold)
    )
    match_no = row_number().over(Window.orderBy(*sort_order)).alias("match_no")
    return top_matches.select(match_no, *IDENTITY, "similarity", "pending_rows")


def find_probable_misspellings(
    df: DataFrame, entities: DataFrame, threshold: float = 0.7
) -> DataFrame:
    """Find similarly named entities for each identity in ``df`` that is not in the store.

    Returns the ``match_count`` and the best match, breaking ties by lowest id.
    """
    words = name_words("canonical_name").alias("words")
    unmatched = df.select(*IDENTITY).distinct().join(entities, IDENTITY, "left_anti")
    unmatched = materialize(unmatched.select("*", words), "unknown-names").rows
    stored = entities.select(
        "subtype", words, struct("object_id", "canonical_name").alias("entity")
    )
    entities_by_words = stored.groupBy(
        "subtype", col("words").alias("right_words")
    ).agg(F.min("entity").alias("entity"), count("*").alias("entities"))
    similar_pairs = trigram_similarity_join(unmatched, stored, threshold)
    matches = (
        lookup_join(
            similar_pairs,
            entities_by_words,
            ["subtype", "right_words"],
            "inner",
            "left_words",
        )
        .groupBy("subtype", col("left_words").alias("words"))
        .agg(
            expr("min(struct(-similarity AS distance, entity)).entity AS best"),
            F.max("similarity").alias("similarity"),
            F.sum("entities").alias("match_count"),
        )
    )
    return lookup_join(
        unmatched, matches, ["subtype", "words"], "inner", "canonical_name"
    ).selectExpr(
        *IDENTITY,
        "best.object_id AS best_object_id",
        "best.canonical_name AS best_name",
        "similarity",
        "match_count",
    )


def find_near_duplicates(entities: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Find all pairs of similarly named entities within a subtype, with the lower id first."""
    names = entities.select(
        "subtype", name_words("canonical_name").alias("words"), "object_id"
    )
    names = materialize(names.filter("words != ''"), "entity-names")
    duplicate_word_sets = (
        names.rows.groupBy("subtype", "words").count().filter("count > 1")
    )
    pairs = trigram_similarity_join(names.rows, None, threshold).union(
        duplicate_word_sets.selectExpr("subtype", "words", "words", "1.0D")
    )
    # Expand word-set pairs into entity pairs last, so the join fan-out only affects the final result.
    for side in ("left", "right"):
        keys = ["subtype", f"{side}_words"]
        members, pairs = salt_join_sides(
            names.rows.toDF(*keys, f"{side}_id"), pairs, keys, f"{side}_id", names.count
        )
        pairs = members.join(pairs, [*keys, "salt"]).drop("salt")
    return pairs.filter("left_words != right_words OR left_id < right_id").selectExpr(
        "least(left_id, right_id) AS object_id_a",
        "greatest(left_id, right_id) AS object_id_b",
        "subtype",
        "similarity",
    )
