WITH batches AS (
    SELECT batch_id, bool_or(promoted_at IS NULL) AS has_pending,
           count(*) - count(last_error) AS loaded, count(last_error) AS rejected
    FROM staging_rows GROUP BY batch_id
)
SELECT run_id, if(closed, 'succeeded', status) AS status,
       if(closed, TIMESTAMPTZ '2026-04-11 00:00:00Z', finished_at) AS finished_at,
       watermark_set, if(closed, NULL, error) AS error,
       coalesce(if(closed, loaded, NULL), rows_inserted) AS rows_inserted,
       coalesce(if(closed, rejected, NULL), rows_rejected) AS rows_rejected, closed
FROM (
    SELECT *, status = 'running' AND has_pending IS NOT TRUE AS closed
    FROM sync_runs LEFT JOIN batches USING (batch_id)
)
