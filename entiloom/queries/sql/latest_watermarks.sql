WITH latest AS (
    SELECT DISTINCT ON (feed_name) * FROM sync_runs WHERE status = 'succeeded'
    ORDER BY feed_name, started_at DESC, run_id DESC
)
SELECT feed_name, run_id, started_at, watermark_set AS watermark, coalesce(watermark_set, '') = '' AS full_read
FROM (SELECT DISTINCT feed_name FROM sync_runs) LEFT JOIN latest USING (feed_name)
