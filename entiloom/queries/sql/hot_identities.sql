SELECT subtype, canonical_name, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS pending_total
FROM staging_rows WHERE promoted_at IS NULL
GROUP BY subtype, canonical_name QUALIFY estimated_rows * 200 >= pending_total
