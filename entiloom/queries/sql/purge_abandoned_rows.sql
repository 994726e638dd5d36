SELECT feed_name, batch_id,
       count(*) FILTER (promoted_at IS NULL AND ingested_at < '2026-04-04 00:00:00Z') AS purged_count,
       count(*) - purged_count AS remaining_count,
       (SELECT count(*) FROM sync_runs r WHERE r.batch_id = s.batch_id AND status = 'failed') AS failed_attempts
FROM staging_rows s
WHERE batch_id NOT IN (SELECT batch_id FROM sync_runs WHERE status = 'running')
GROUP BY feed_name, batch_id
HAVING purged_count > 0
