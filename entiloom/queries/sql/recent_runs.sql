SELECT feed_name, row_number() OVER (PARTITION BY feed_name ORDER BY started_at DESC, run_id DESC)::INT AS recency,
       run_id, mode, status, started_at, rows_inserted, rows_rejected,
       (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS duration_seconds
FROM sync_runs QUALIFY recency <= 5
