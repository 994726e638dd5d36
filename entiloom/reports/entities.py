"""Reports on the entity store and on staged documents."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, inline, size

from entiloom.functions.documents import extract_facts
from entiloom.functions.members import OBJECT, json_type, read_json
from entiloom.operators.sizing import spread
from entiloom.operators.skew import lookup_join
from entiloom.store.tables import DIMENSIONS, IDENTITY


def with_stored_context(staging: DataFrame, entities: DataFrame) -> DataFrame:
    """Return each staging row's ID and ``context``, with the matching entity's context, if any, as ``stored``."""
    staged_rows = spread(staging.select("staging_id", *IDENTITY, "context"))
    stored_contexts = entities.select(*IDENTITY, col("context").alias("stored"))
    return lookup_join(
        staged_rows, stored_contexts, IDENTITY, "left", spread_by="staging_id"
    )


def flatten_entity_contexts(entities: DataFrame) -> DataFrame:
    """Flatten each entity's context to one row per leaf, so plain SQL can query schemaless documents."""
    documents = spread(entities.select("object_id", "subtype", "context"))
    return documents.select("object_id", "subtype", inline(extract_facts("context")))


def summarize_dimension_coverage(entities: DataFrame) -> DataFrame:
    """Count the entities per subtype and how many of them have each dimension populated."""
    dimension_fields = ", ".join(f"{name}: {OBJECT}" for name in DIMENSIONS)
    parsed = spread(entities).select(
        "subtype", read_json("context", f"struct<{dimension_fields}>").alias("parsed")
    )
    populated_flags = {name: size(col("parsed")[name]) > 0 for name in DIMENSIONS}
    return parsed.groupBy("subtype").agg(
        count("*").alias("entity_count"),
        *(
            count_if(is_populated).alias(f"with_{name}")
            for name, is_populated in populated_flags.items()
        ),
        count_if(reduce(and_, populated_flags.values())).alias("with_all"),
    )


def filter_by_source_refs(
    entities: DataFrame, subtype: str, source_refs: DataFrame
) -> DataFrame:
    """Return the entities of a subtype whose ``source_ref`` is in ``source_refs``, without duplicating rows."""
    distinct_refs = source_refs.select("source_ref").distinct()
    subtype_entities = entities.filter(col("subtype") == subtype)
    return lookup_join(
        subtype_entities,
        distinct_refs,
        ["source_ref"],
        "left_semi",
        spread_by="object_id",
    )


def detect_schema_drift(staging: DataFrame, context_fields: DataFrame) -> DataFrame:
    """Return the fields and JSON types observed in staging, with each field's declared type, if any."""
    fields = (
        spread(staging.select("subtype", "ingested_at", "context"))
        .select(
            "*", explode(read_json("context", OBJECT)).alias("dimension", "members")
        )
        .select(
            "*", explode(col("members").try_cast(OBJECT)).alias("field_name", "value")
        )
    )
    field_key = ["subtype", "dimension", "field_name"]
    observed = fields.groupBy(
        *field_key, json_type(col("value")).alias("json_type")
    ).agg(
        count("*").alias("row_count"),
        F.min("ingested_at").alias("first_seen_at"),
        F.max("ingested_at").alias("last_seen_at"),
    )
    declared = context_fields.select(
        *field_key, col("field_type").alias("declared_type")
    )
    return observed.join(declared, field_key, "left").select(
        *field_key,
        "json_type",
        "declared_type",
        "row_count",
        "first_seen_at",
        "last_seen_at",
    )
