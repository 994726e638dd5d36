SELECT run_id, feed_name, if(reaped, 'failed', status) AS status, started_at,
       if(reaped, TIMESTAMPTZ '2026-04-11 00:00:00Z', finished_at) AS finished_at,
       if(reaped, 'manual: orphaned by handler crash', error) AS error, reaped
FROM (SELECT *, status = 'running' AND started_at < '2026-04-10 23:00:00Z' AS reaped FROM sync_runs)
