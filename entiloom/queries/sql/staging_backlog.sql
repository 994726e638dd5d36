SELECT feed_name, mode,
       count(*) FILTER (promoted_at IS NULL) AS pending,
       count(promoted_at) FILTER (last_error IS NULL) AS loaded,
       count(promoted_at) FILTER (last_error IS NOT NULL) AS rejected,
       count(DISTINCT batch_id) FILTER (promoted_at IS NULL) AS pending_batches,
       count(DISTINCT (subtype, canonical_name)) FILTER (promoted_at IS NULL) AS pending_identities,
       min(ingested_at) FILTER (promoted_at IS NULL) AS oldest_pending_at
FROM staging_rows GROUP BY feed_name, mode
