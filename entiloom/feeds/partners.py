"""Partner feed: records from external directories that refer to stored entities by aliases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    lit,
    max_by,
    struct,
    when,
)

from entiloom.feeds.feed import Feed, MergeRules
from entiloom.feeds.mapping import MAPPED_FIELDS
from entiloom.operators.sizing import bloom_prefilter
from entiloom.operators.skew import lookup_join
from entiloom.plans.partitioning import ByValue
from entiloom.sources.table import TableSource
from entiloom.store.scratch import materialize
from entiloom.store.tables import IDENTITY

FEED_NAME = "partner_records"
# Values of ``resolved_by``: exact match in the store, match through a reviewed alias, or no match.
EXACT, REVIEW, NONE = "exact", "review", "none"


def confirmed_aliases(reviews: DataFrame) -> DataFrame:
    """Return name-alias pairs, in both directions, whose latest review in either order is 'same'."""
    pair = array_sort(array("name_a", "name_b")).alias("pair")
    latest = reviews.groupBy("subtype", pair).agg(
        max_by(col("verdict") == "same", "review_id").alias("is_same")
    )
    symmetric_pairs = latest.filter("is_same").selectExpr(
        "subtype", "explode(array(pair, reverse(pair))) AS pair"
    )
    return symmetric_pairs.selectExpr(
        "subtype", "pair[0] AS canonical_name", "pair[1] AS alias"
    )


def resolve_names(
    records: DataFrame, reviews: DataFrame, entities: DataFrame
) -> DataFrame:
    """Resolve record names to stored entity names where possible and add ``resolved_by``.

    Exact matches take precedence. Other names resolve to the confirmed alias whose entity is the
    oldest (lowest id); reviews are not applied transitively. Each distinct name is resolved once,
    regardless of how many records share it.
    """
    names = records.select(*IDENTITY).distinct()
    self_aliases = names.withColumn("alias", col("canonical_name"))
    reviewed_aliases = lookup_join(
        confirmed_aliases(reviews), names, IDENTITY, "left_semi", spread_by="alias"
    )
    candidates = materialize(self_aliases.union(reviewed_aliases), "aliases")
    join_keys = ["subtype", "alias"]
    entity_names = entities.selectExpr(
        "subtype", "canonical_name AS alias", "object_id"
    )
    entity_names = bloom_prefilter(
        entity_names, candidates.rows, join_keys, candidates.count
    )
    sort_key = struct(col("alias") != col("canonical_name"), "object_id", "alias")
    matches = (
        lookup_join(candidates.rows, entity_names, join_keys, "inner", "canonical_name")
        .groupBy(*IDENTITY)
        .agg(F.min(sort_key)["alias"].alias("stored_name"))
    )
    resolved = lookup_join(
        records,
        materialize(matches, "resolved-names").rows,
        IDENTITY,
        "left",
        spread_by="record_id",
    )
    name = col("canonical_name")
    stored_name = col("stored_name")
    resolved_by = (
        when(stored_name == name, EXACT)
        .when(stored_name.isNotNull(), REVIEW)
        .otherwise(NONE)
    )
    renamed = resolved.withColumns(
        {"resolved_by": resolved_by, "canonical_name": coalesce(stored_name, name)}
    )
    return renamed.drop("stored_name")


def partner_feed(resolved: DataFrame, rules: MergeRules = MergeRules()) -> Feed:
    """Build a feed for already mapped partner records, partitioned by ``source``."""

    def pass_through(df: DataFrame) -> DataFrame:
        null_string = lit(None).cast("string")
        mapped_cols = {
            name: col(name) if name in df.columns else null_string
            for name in MAPPED_FIELDS
        }
        return df.withColumns(
            {f"mapped_{name}": value for name, value in mapped_cols.items()}
        )

    return Feed(
        FEED_NAME,
        TableSource(resolved, ByValue("source")),
        pass_through,
        position="record_id",
        rules=rules,
    )
