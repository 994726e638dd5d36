SELECT batch_id, request_no, count(*) AS row_count,
       min(staging_id) AS first_staging_id, max(staging_id) AS last_staging_id
FROM (
    SELECT *, (row_number() OVER (PARTITION BY batch_id ORDER BY staging_id) + 499) // 500 AS request_no
    FROM staging_rows WHERE mode = 'incremental' AND promoted_at IS NULL
)
GROUP BY batch_id, request_no
