SELECT feed_name, retention_days,
       count(*) FILTER (retention_days > 0
                        AND promoted_at < TIMESTAMPTZ '2026-04-11 00:00:00Z' - to_hours(24 * retention_days)
       ) AS candidate_count,
       0::BIGINT AS deleted_count, count(*) AS total_rows
FROM (SELECT *, unnest([0, 7, 14]) AS retention_days FROM staging_rows)
GROUP BY feed_name, retention_days
