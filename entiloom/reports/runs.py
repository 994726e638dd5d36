"""Reports on run history."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    least,
    lit,
    struct,
    unix_micros,
    when,
)

from entiloom.functions.times import seconds_between, utc_date
from entiloom.operators.range_join import range_join
from entiloom.operators.skew import top_per_group
from entiloom.store.tables import FAILED, RUNNING, SUCCEEDED


def latest_watermarks(runs: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the watermark set by each feed's latest successful run, plus any ``extra_aggs``.

    Only that run is considered: if it set no watermark, the feed needs a ``full_read`` even if an
    older run set one.
    """
    successful_run = when(
        col("status") == SUCCEEDED, struct("started_at", "run_id", "watermark_set")
    )
    latest_runs = runs.groupBy("feed_name").agg(
        F.max(successful_run).alias("latest"), *extra_aggs
    )
    return latest_runs.selectExpr(
        "* EXCEPT (latest)",
        "latest.run_id",
        "latest.started_at",
        "latest.watermark_set AS watermark",
        "coalesce(latest.watermark_set, '') = '' AS full_read",
    )


def recent_runs(runs: DataFrame, limit: int = 5) -> DataFrame:
    """Return each feed's most recent runs of any status, with their durations."""
    sort_order = [desc("started_at"), desc("run_id")]
    return top_per_group(runs, ["feed_name"], sort_order, limit, "recency").select(
        "feed_name",
        "recency",
        "run_id",
        "mode",
        "status",
        "started_at",
        "rows_inserted",
        "rows_rejected",
        _duration_seconds().alias("duration_seconds"),
    )


def find_overlapping_runs(runs: DataFrame) -> DataFrame:
    """Find pairs of finished runs of the same feed that overlap, a sign that it is scheduled too often.

    Two runs overlap if and only if the later one starts during the earlier one, so a range join
    finds them without comparing every pair of a feed's runs.
    """
    finished_runs = runs.filter("finished_at > started_at")
    earlier_runs = finished_runs.selectExpr(
        "feed_name",
        "struct(started_at, run_id) AS earlier",
        "finished_at AS earlier_end",
        "unix_micros(started_at) AS range_low",
        "unix_micros(finished_at) - 1 AS range_high",
    )
    pairs = range_join(
        finished_runs, unix_micros("started_at"), earlier_runs, ["feed_name"]
    )
    return pairs.filter("earlier < struct(started_at, run_id)").select(
        col("earlier.run_id").alias("earlier_run_id"),
        col("run_id").alias("later_run_id"),
        "feed_name",
        seconds_between("started_at", least("earlier_end", "finished_at")).alias(
            "overlap_seconds"
        ),
    )


def daily_health(runs: DataFrame) -> DataFrame:
    """Count runs by status per feed, mode and UTC day, with row totals and p95 duration for successful runs."""
    status = col("status")
    is_successful = status == SUCCEEDED
    return (
        runs.withColumn("seconds", when(is_successful, _duration_seconds()))
        .groupBy("feed_name", "mode", utc_date(col("started_at")).alias("run_date"))
        .agg(
            *(
                count_if(status == name).alias(name)
                for name in (SUCCEEDED, FAILED, RUNNING)
            ),
            *(
                coalesce(F.sum(when(is_successful, col(name))), lit(0)).alias(name)
                for name in ("rows_inserted", "rows_rejected")
            ),
            expr(
                "percentile_disc(0.95) WITHIN GROUP (ORDER BY seconds) AS p95_seconds"
            ),
        )
    )


def forecast_durations(
    runs: DataFrame, trained_before: datetime, slow_factor: float = 2
) -> DataFrame:
    """Predict the duration of later runs from their row counts and flag those that took much longer.

    A least-squares regression is fitted per mode on the successful runs that started before
    ``trained_before``. If those runs all have the same row count, their mean duration is predicted.
    """
    valid_runs = runs.filter(col("status") == SUCCEEDED).dropna(
        subset=["finished_at", "rows_inserted"]
    )
    valid_runs = valid_runs.withColumns(
        {
            "size": expr("bigint(rows_inserted) + coalesce(rows_rejected, 0)"),
            "actual_seconds": _duration_seconds(),
        }
    )
    is_training = col("started_at") < trained_before
    regression_params = (
        valid_runs.filter(is_training)
        .groupBy("mode")
        .agg(
            avg("size").alias("mean_size"),
            avg("actual_seconds").alias("mean_seconds"),
            expr(
                "if(min(size) = max(size), 0, regr_slope(actual_seconds, size)) AS slope"
            ),
        )
    )
    predicted = expr("mean_seconds + slope * (size - mean_size)")
    return (
        valid_runs.filter(~is_training)
        .join(regression_params, "mode", "left")
        .select(
            "run_id",
            "mode",
            "size",
            "actual_seconds",
            predicted.alias("predicted_seconds"),
            (col("actual_seconds") > predicted * slow_factor).alias("is_slow"),
        )
    )


def _duration_seconds() -> Column:
    return seconds_between("started_at", "finished_at")
