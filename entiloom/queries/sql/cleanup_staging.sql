SELECT staging_id, feed_name, batch_id, mode, ingested_at, promoted_at, last_error
FROM staging_rows WHERE promoted_at IS NULL OR promoted_at >= '2026-04-04 00:00:00Z'
