WITH letters AS (
    SELECT *, reprocessed_at IS NULL AS is_open, EXISTS (
        SELECT 1 FROM staging_rows s
        WHERE s.feed_name = d.feed_name AND s.source_ref = d.source_ref AND s.source_ref <> ''
          AND promoted_at IS NOT NULL AND last_error IS NULL AND ingested_at > rejected_at
    ) AS is_superseded
    FROM dead_letters d
)
SELECT feed_name, reason_code, count(*) AS letter_count, count(*) FILTER (is_open) AS open_count,
       count(DISTINCT source_ref) FILTER (is_open AND source_ref <> '') AS open_refs,
       count(*) FILTER (is_open AND is_superseded) AS superseded_count,
       min(rejected_at) FILTER (is_open) AS oldest_open_at
FROM letters GROUP BY feed_name, reason_code
