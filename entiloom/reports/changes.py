"""Reports on the change log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    when,
)

from entiloom.functions.members import as_long, as_string, as_strings, member, read_json
from entiloom.operators.sizing import spread
from entiloom.operators.skew import top_per_group
from entiloom.store.tables import CREATED, INITIAL_LOAD, UPDATED


def recent_changes(change_log: DataFrame, limit: int = 5) -> DataFrame:
    """Return the latest entries of each change type, with the canonical name from their metadata."""
    canonical_name = as_string(member(read_json("metadata"), "canonical_name")).alias(
        "canonical_name"
    )
    latest = top_per_group(
        change_log, ["change_type"], [desc("log_id")], limit, "recency"
    )
    return latest.select(
        "change_type", "recency", "log_id", "subject_id", canonical_name, "created_at"
    )


def load_markers(change_log: DataFrame, limit: int = 5) -> DataFrame:
    """Return each feed's latest backfill markers, with their metadata fields as columns."""
    markers = change_log.filter(col("change_type") == INITIAL_LOAD)
    markers = markers.withColumn("parsed", read_json("metadata", keep_fractions=True))
    feed_markers = markers.withColumn(
        "feed_name", as_string(member("parsed", "feed_name"))
    )
    feed_markers = feed_markers.filter("feed_name IS NOT NULL")
    return top_per_group(
        feed_markers, ["feed_name"], [desc("log_id")], limit, "recency"
    ).select(
        "feed_name",
        "recency",
        "log_id",
        as_string(member("parsed", "batch_id")).alias("batch_id"),
        *(
            as_long(member("parsed", name)).alias(name)
            for name in ("inserted_count", "rejected_count")
        ),
        "created_at",
    )


def count_changed_paths(change_log: DataFrame) -> DataFrame:
    """Return the update count, distinct entity count and last change time per subtype and context path."""
    metadata = read_json("metadata", "struct<subtype: variant, changed_paths: variant>")
    updates = spread(change_log.filter(col("change_type") == UPDATED)).withColumn(
        "parsed", metadata
    )
    subtype = as_string(col("parsed.subtype"))
    # Let explode drop entries without a subtype, because a filter would parse the metadata again.
    paths = when(
        subtype.isNotNull(), array_distinct(as_strings(col("parsed.changed_paths")))
    )
    exploded = updates.withColumn("subtype", subtype).withColumn("path", explode(paths))
    return (
        exploded.filter("path IS NOT NULL")
        .groupBy("subtype", "path")
        .agg(
            count("*").alias("entry_count"),
            count_distinct("subject_id").alias("entity_count"),
            F.max("created_at").alias("last_changed_at"),
        )
    )


def change_history(entities: DataFrame, change_log: DataFrame) -> DataFrame:
    """Return each entity with a summary of its log entries and a flag for later, unlogged changes."""
    change_type = col("change_type")
    log_summary = (
        change_log.filter(change_type.isin(CREATED, UPDATED))
        .groupBy("subject_id")
        .agg(
            count_if(change_type == CREATED).alias("created_entries"),
            count_if(change_type == UPDATED).alias("updated_entries"),
            F.max("log_id").alias("last_log_id"),
            F.max("created_at").alias("last_logged_at"),
        )
    )
    return (
        entities.join(
            log_summary.withColumnRenamed("subject_id", "object_id"),
            "object_id",
            "left",
        )
        .fillna(0, ["created_entries", "updated_entries"])
        .withColumn(
            "unlogged_change", expr("updated_at > greatest(created_at, last_logged_at)")
        )
    )
