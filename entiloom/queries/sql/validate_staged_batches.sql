SELECT batch_id, count(staging_id) AS staged_count, count(last_error) AS rejected_count,
       (SELECT last_error FROM ${reject_reasons} AS r WHERE r.batch_id = b.batch_id AND reason_no = 1) AS top_reason,
       count(staging_id) >= 5 AS passed
FROM (SELECT batch_id FROM staging_rows UNION SELECT batch_id FROM sync_runs) AS b
LEFT JOIN staging_rows USING (batch_id)
GROUP BY batch_id
