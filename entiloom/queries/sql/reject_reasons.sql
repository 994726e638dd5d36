SELECT batch_id, last_error, count(*) AS row_count,
       row_number() OVER (PARTITION BY batch_id ORDER BY count(*) DESC, last_error)::INT AS reason_no
FROM staging_rows WHERE last_error IS NOT NULL GROUP BY batch_id, last_error
