SELECT a.run_id AS earlier_run_id, b.run_id AS later_run_id, feed_name,
       (epoch_us(least(a.finished_at, b.finished_at)) - epoch_us(b.started_at)) / 1e6 AS overlap_seconds
FROM sync_runs a JOIN sync_runs b USING (feed_name)
WHERE (a.started_at, a.run_id) < (b.started_at, b.run_id)
  AND a.finished_at > b.started_at AND b.finished_at > b.started_at
