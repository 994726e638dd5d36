SELECT feed_name,
       row_number() OVER (PARTITION BY feed_name ORDER BY ingested_at DESC, staging_id DESC)::INT AS recency,
       staging_id, source_ref, last_error, ingested_at
FROM staging_rows WHERE last_error IS NOT NULL QUALIFY recency <= 20
