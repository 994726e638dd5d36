WITH buckets AS (
    (SELECT 'day' AS grain, 86400000000 AS span, epoch_us(date_trunc('day', make_timestamp(epoch_us(updated_at)))) AS start,
            count(*) AS row_count
     FROM src_orders GROUP BY ALL ORDER BY start DESC LIMIT 30)
    UNION ALL
    SELECT 'hour', 3600000000, epoch_us(date_trunc('hour', make_timestamp(epoch_us(updated_at)))), count(*)
    FROM src_orders WHERE updated_at > '2026-04-01 00:00:00Z' GROUP BY ALL
)
SELECT grain, make_timestamptz(start) AS bucket_start, make_timestamptz(start + span) AS bucket_end, row_count
FROM buckets
