WITH runs AS (
    SELECT run_id, started_at, ${shared/time_of_text} AS watermark
    FROM (SELECT *, watermark_set AS text FROM sync_runs)
    WHERE feed_name = 'tpch_customer' AND status = 'succeeded'
), governed AS (
    SELECT DISTINCT ON (feed_offset) feed_offset, c_custkey, changed_at AS updated_at, run_id, watermark
    FROM ${shared/feed_readings} JOIN runs ON started_at <= received_at
    ORDER BY feed_offset, started_at DESC, run_id DESC
)
SELECT *, (epoch_us(watermark) - epoch_us(updated_at)) / 1e6 AS behind_seconds
FROM governed WHERE updated_at <= watermark
