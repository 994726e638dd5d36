SELECT feed_name, status.batch_id, 'initial_load' AS change_type,
       count(*) FILTER (outcome = 'inserted') AS inserted_count,
       count(*) FILTER (outcome = 'rejected') AS rejected_count,
       TIMESTAMPTZ '2026-04-11 00:00:00Z' AS created_at
FROM ${promote_row_status} AS status JOIN staging_rows USING (staging_id)
GROUP BY feed_name, status.batch_id
