"""Entity resolution queries that find names to merge and entities to split."""

from pyspark.sql import DataFrame, SparkSession

from entiloom.reports import identities, match_model
from entiloom.store.tables import ENTITIES, STAGING


def identity_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the names under which distinct records from one source resolve to the same entity."""
    return identities.find_collisions(_load_records(spark, folder))


def identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each name to a cluster of names linked by renames and shared source keys."""
    return identities.cluster_names(
        _load_records(spark, folder), ENTITIES.load(spark, folder)
    )


def similar_name_lookup(
    spark: SparkSession, folder: str, text: str = "walkin acount"
) -> DataFrame:
    """Return the 20 pending identities whose names are the closest fuzzy matches for ``text``."""
    return identities.search_names(_load_pending_rows(spark, folder), text)


def similar_name_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Match each entity that pending rows would create to the stored entity whose name it likely misspells."""
    return identities.find_probable_misspellings(
        _load_pending_rows(spark, folder), ENTITIES.load(spark, folder)
    )


def near_duplicate_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Return all pairs of stored entities with near-duplicate names."""
    return identities.find_near_duplicates(ENTITIES.load(spark, folder))


def identity_match_model(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest names to merge, ranked by a model trained on shared source keys."""
    return match_model.suggest_merges(_load_records(spark, folder))


def _load_records(spark: SparkSession, folder: str) -> DataFrame:
    return identities.union_records(
        STAGING.load(spark, folder), ENTITIES.load(spark, folder)
    )


def _load_pending_rows(spark: SparkSession, folder: str) -> DataFrame:
    return STAGING.load(spark, folder).filter("promoted_at IS NULL")
