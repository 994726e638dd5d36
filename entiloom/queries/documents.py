"""Queries for inspecting staged and stored context documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline_outer, posexplode

from entiloom.feeds.customer_mapping import SUBTYPE
from entiloom.feeds.customers import FEED_NAME
from entiloom.functions.documents import canonicalize, changed_paths, deep_merge
from entiloom.functions.members import as_number, as_string, member, read_json
from entiloom.operators.schema_check import with_violations
from entiloom.operators.sizing import spread
from entiloom.reports import entities
from entiloom.store.tables import CONTEXT_FIELDS, DEAD_LETTERS, ENTITIES, STAGING


def canonical_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each staged document's canonical JSON and whether it matches the stored entity's."""
    stored = spread(ENTITIES.load(spark, folder)).withColumn(
        "context", canonicalize("context")
    )
    pairs = entities.with_stored_context(STAGING.load(spark, folder), stored)
    pairs = pairs.withColumn("canonical", canonicalize("context"))
    return pairs.selectExpr(
        "staging_id", "canonical", "canonical = stored AS equals_stored"
    )


def document_deep_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the result of deep-merging each staged document independently into the stored one."""
    return _load_context_pairs(spark, folder).select(
        "staging_id", deep_merge("stored", "context").alias("merged")
    )


def document_changed_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return the paths where each staged document differs from the stored one, numbered from 1."""
    paths = _load_context_pairs(spark, folder).select(
        "staging_id", posexplode(changed_paths("stored", "context"))
    )
    return paths.selectExpr("staging_id", "pos + 1 AS path_no", "col AS path")


def entity_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each entity's context into one typed fact per leaf value."""
    return entities.flatten_entity_contexts(ENTITIES.load(spark, folder))


def entity_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Count the entities per subtype and how many have each dimension populated."""
    return entities.summarize_dimension_coverage(ENTITIES.load(spark, folder))


def entities_by_source_refs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored entities for customers whose dead letters have not been reprocessed."""
    dead_letters = DEAD_LETTERS.load(spark, folder).filter(
        col("feed_name") == FEED_NAME
    )
    open_dead_letters = dead_letters.filter("reprocessed_at IS NULL")
    matched_entities = entities.filter_by_source_refs(
        ENTITIES.load(spark, folder), SUBTYPE, open_dead_letters
    )
    return matched_entities.withColumn("parsed", read_json("context")).select(
        "object_id",
        "source_ref",
        "canonical_name",
        as_number(member("parsed", "measures.account_balance_usd")).alias(
            "account_balance_usd"
        ),
        as_string(member("parsed", "processes.activity_state")).alias("activity_state"),
        as_string(member("parsed", "temporals.source_updated_at")).alias(
            "source_updated_at"
        ),
    )


def schema_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Validate pending documents against their subtype's declared schema and return all violations."""
    pending = spread(STAGING.load(spark, folder).filter("promoted_at IS NULL"))
    validated = with_violations(pending, CONTEXT_FIELDS.load(spark, folder))
    # With plain inline, Spark adds a filter on the array, which would validate each document three times.
    return validated.select("staging_id", inline_outer("violations")).filter(
        "path IS NOT NULL"
    )


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the fields and types sent by the feeds with the declared schema."""
    return entities.detect_schema_drift(
        STAGING.load(spark, folder), CONTEXT_FIELDS.load(spark, folder)
    )


def _load_context_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return entities.with_stored_context(
        STAGING.load(spark, folder), ENTITIES.load(spark, folder)
    )
