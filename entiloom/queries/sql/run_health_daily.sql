SELECT feed_name, mode, make_timestamp(epoch_us(started_at))::DATE AS run_date,
       count(*) FILTER (status = 'succeeded') AS succeeded,
       count(*) FILTER (status = 'failed') AS failed,
       count(*) FILTER (status = 'running') AS running,
       coalesce(sum(rows_inserted) FILTER (status = 'succeeded'), 0)::BIGINT AS rows_inserted,
       coalesce(sum(rows_rejected) FILTER (status = 'succeeded'), 0)::BIGINT AS rows_rejected,
       list(seconds ORDER BY seconds NULLS LAST)[(95 * count(seconds) + 99) // 100] AS p95_seconds
FROM (
    SELECT *, if(status = 'succeeded', (epoch_us(finished_at) - epoch_us(started_at)) / 1e6, NULL) AS seconds
    FROM sync_runs
)
GROUP BY feed_name, mode, run_date
