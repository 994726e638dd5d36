SELECT feed_name, mode, make_timestamptz(start) AS window_start, make_timestamptz(start + span) AS window_end,
       count(*) AS failure_count
FROM (
    SELECT *, if(mode = 'initial', 300000000, 900000000) AS span,
           epoch_us(coalesce(finished_at, started_at)) // span * span AS start
    FROM sync_runs WHERE status = 'failed'
)
GROUP BY feed_name, mode, start, span HAVING failure_count >= if(mode = 'initial', 1, 3)
