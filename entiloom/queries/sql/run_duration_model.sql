WITH usable AS (
    SELECT run_id, mode, rows_inserted::BIGINT + coalesce(rows_rejected, 0) AS size,
           (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS actual_seconds,
           started_at < '2026-04-04 00:00:00Z' AS is_training
    FROM sync_runs WHERE status = 'succeeded' AND finished_at IS NOT NULL AND rows_inserted IS NOT NULL
), lines AS (
    SELECT mode, count(DISTINCT size) = 1 AS is_flat, avg(actual_seconds) AS mean,
           regr_intercept(actual_seconds, size) AS intercept, regr_slope(actual_seconds, size) AS slope
    FROM usable WHERE is_training GROUP BY mode
)
SELECT run_id, mode, size, actual_seconds, if(is_flat, mean, intercept + slope * size) AS predicted_seconds,
       actual_seconds > 2 * predicted_seconds AS is_slow
FROM usable LEFT JOIN lines USING (mode) WHERE NOT is_training
