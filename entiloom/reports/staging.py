"""Reports on the staging table and on dead letters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from entiloom.functions.times import seconds_between, utc_date
from entiloom.operators.skew import lookup_join, number_rows, top_per_group
from entiloom.store.tables import (
    CREATED,
    IDENTITY,
    INSERTED,
    REJECTED,
    SKIPPED,
    UNCHANGED,
    UPDATED,
)


def validate_batches(
    staging: DataFrame, min_rows: int, runs: DataFrame | None = None
) -> DataFrame:
    """Return each batch's staged and rejected counts, top rejection reason, and whether it meets ``min_rows``.

    If ``runs`` is provided, batches with no staged rows are included.
    """
    reason_counts = staging.groupBy("batch_id", "last_error").count()
    if runs is not None:
        reason_counts = reason_counts.union(
            runs.selectExpr("batch_id", "string(NULL)", "0L")
        )
    return reason_counts.groupBy("batch_id").agg(
        expr("sum(count) AS staged_count"),
        expr("sum(if(last_error IS NULL, 0, count)) AS rejected_count"),
        expr(
            "min(if(last_error IS NULL, NULL, struct(-count, last_error))).last_error AS top_reason"
        ),
        (F.sum("count") >= min_rows).alias("passed"),
    )


def backlog(staging: DataFrame) -> DataFrame:
    """Count pending, loaded and rejected rows per feed and mode, with the size and age of the backlog."""
    pending_filter = "FILTER (WHERE promoted_at IS NULL)"
    return staging.groupBy("feed_name", "mode").agg(
        expr("count_if(promoted_at IS NULL) AS pending"),
        expr("count_if(promoted_at IS NOT NULL AND last_error IS NULL) AS loaded"),
        expr(
            "count_if(promoted_at IS NOT NULL AND last_error IS NOT NULL) AS rejected"
        ),
        expr(f"count(DISTINCT batch_id) {pending_filter} AS pending_batches"),
        expr(
            f"count(DISTINCT subtype, canonical_name) {pending_filter} AS pending_identities"
        ),
        expr(f"min(ingested_at) {pending_filter} AS oldest_pending_at"),
    )


def reject_reasons(staging: DataFrame) -> DataFrame:
    """Rank each batch's rejection reasons by descending frequency."""
    grouped = staging.filter("last_error IS NOT NULL").groupBy("batch_id", "last_error")
    reason_counts = grouped.agg(count("*").alias("row_count"))
    ranked = number_rows(
        reason_counts, ["batch_id"], [desc("row_count"), "last_error"], "reason_no"
    )
    return ranked.withColumn("reason_no", col("reason_no").cast("int"))


def reject_summary(staging: DataFrame) -> DataFrame:
    """Return each feed's rejected row count, a sample reason and an ``is_clean`` flag."""
    return staging.groupBy("feed_name").agg(
        count("last_error").alias("rejected_count"),
        F.min("last_error").alias("first_reason"),
        (count("last_error") == 0).alias("is_clean"),
    )


def recent_rejects(staging: DataFrame, limit: int = 20) -> DataFrame:
    """Return each feed's most recently ingested rows that have an error."""
    sort_order = [desc("ingested_at"), desc("staging_id")]
    rejects = staging.filter("last_error IS NOT NULL")
    return top_per_group(rejects, ["feed_name"], sort_order, limit, "recency").select(
        "feed_name", "recency", "staging_id", "source_ref", "last_error", "ingested_at"
    )


def count_batch_outcomes(outcomes: DataFrame, rows_per_request: int) -> DataFrame:
    """Count each batch's drained rows by outcome, and the bulk requests needed to post them."""
    outcome_names = (CREATED, UPDATED, UNCHANGED, REJECTED)
    outcome = col("outcome")
    return outcomes.groupBy("batch_id").agg(
        count("*").alias("rows_posted"),
        *(count_if(outcome == name).alias(f"rows_{name}") for name in outcome_names),
        count_if(outcome.isin(CREATED, UPDATED)).alias("rows_inserted"),
        ceil(count("*") / rows_per_request).alias("requests_posted"),
    )


def partition_totals(receipts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Count rows by pipeline stage and by outcome for each batch and partition."""
    outcome_names = (REJECTED, INSERTED, SKIPPED, CREATED, UPDATED, UNCHANGED)
    keys = ["batch_id", "partition_key"]
    stage_counts = receipts.groupBy(*keys).agg(
        F.sum("rows_extracted").alias("extracted"),
        F.sum("rows_failed").alias("transform_failed"),
        F.sum("rows_staged").alias("staged"),
    )
    outcome_counts = outcomes.groupBy(*keys).agg(
        *(count_if(col("outcome") == name).alias(name) for name in outcome_names)
    )
    return stage_counts.join(outcome_counts, keys, "left").fillna(0, outcome_names)


def estimate_identity_counts(staging: DataFrame) -> DataFrame:
    """Return each feed's row count and approximate distinct identities, per UTC day and overall (period 'all').

    A single scan builds a HyperLogLog sketch per day, with a standard error under 1%. The overall
    estimate comes from the union of those sketches, so identities are never shuffled.
    """
    daily_sketches = staging.groupBy(
        "feed_name", utc_date(col("ingested_at")).alias("day")
    ).agg(
        count("*").alias("rows"),
        hll_sketch_agg(xxhash64(*IDENTITY), 14).alias("sketch"),
    )
    period_sketches = daily_sketches.withColumn(
        "period", expr("explode(array(string(day), 'all'))")
    )
    return period_sketches.groupBy("feed_name", "period").agg(
        F.sum("rows").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("identity_estimate"),
    )


def find_hot_identities(staging: DataFrame, min_fraction: float = 0.005) -> DataFrame:
    """Find identities that account for at least ``min_fraction`` of the pending rows. The counts are exact."""
    pending = staging.filter("promoted_at IS NULL")
    counts = pending.groupBy(*IDENTITY).agg(count("*").alias("estimated_rows"))
    return counts.withColumn("pending_total", pending.agg(count("*")).scalar()).filter(
        col("estimated_rows") / col("pending_total") >= min_fraction
    )


def wait_percentiles(staging: DataFrame) -> DataFrame:
    """Compute staging wait-time percentiles of resolved rows per feed and mode; rank error is at most 0.05%."""
    wait_seconds = seconds_between("ingested_at", "promoted_at")
    wait_stats = (
        staging.filter("promoted_at IS NOT NULL")
        .groupBy("feed_name", "mode")
        .agg(
            count("*").alias("row_count"),
            percentile_approx(wait_seconds, [0.5, 0.95, 0.99], 2_000).alias(
                "quantiles"
            ),
            F.max(wait_seconds).alias("max_seconds"),
        )
    )
    percentile_exprs = (
        f"quantiles[{i}] AS p{percentile}_seconds"
        for i, percentile in enumerate((50, 95, 99))
    )
    return wait_stats.selectExpr(
        "feed_name", "mode", "row_count", *percentile_exprs, "max_seconds"
    )


def dead_letter_backlog(dead_letters: DataFrame, staging: DataFrame) -> DataFrame:
    """Count open dead letters per feed and reason code, including how many a later load has superseded."""
    join_keys = ["feed_name", "source_ref"]
    is_open = "reprocessed_at IS NULL"
    loaded = staging.filter(
        "promoted_at IS NOT NULL AND last_error IS NULL AND source_ref != ''"
    )
    latest_loads = loaded.groupBy(*join_keys).agg(
        F.max("ingested_at").alias("last_loaded_at")
    )
    normalized = dead_letters.withColumn("source_ref", coalesce("source_ref", lit("")))
    return (
        lookup_join(
            normalized, latest_loads, join_keys, "left", spread_by="rejection_id"
        )
        .groupBy("feed_name", "reason_code")
        .agg(
            count("*").alias("letter_count"),
            expr(f"count_if({is_open}) AS open_count"),
            expr(
                f"count(DISTINCT if({is_open}, nullif(source_ref, ''), NULL)) AS open_refs"
            ),
            expr(
                f"count_if({is_open} AND last_loaded_at > rejected_at) AS superseded_count"
            ),
            expr(f"min(if({is_open}, rejected_at, NULL)) AS oldest_open_at"),
        )
    )
