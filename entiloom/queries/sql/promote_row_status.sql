WITH judged AS (
    SELECT *, CASE WHEN '' IN (subtype, source, source_ref, canonical_name) THEN 'rejected'
                   WHEN last_error IS NOT NULL THEN 'held' END AS refusal
    FROM staging_rows WHERE mode = 'initial' AND promoted_at IS NULL
)
SELECT staging_id, batch_id,
       CASE WHEN refusal IS NOT NULL THEN refusal
            WHEN object_id IS NULL
                 AND staging_id = min(staging_id) OVER (PARTITION BY subtype, canonical_name, refusal)
            THEN 'inserted' ELSE 'skipped' END AS outcome,
       if(refusal = 'held', NULL, TIMESTAMPTZ '2026-04-11 00:00:00Z') AS promoted_at,
       if(refusal = 'rejected', 'missing_required_field', last_error) AS last_error
FROM judged LEFT JOIN entities USING (subtype, canonical_name)
