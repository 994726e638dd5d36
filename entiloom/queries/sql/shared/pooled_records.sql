-- The complete rows of staging and of the store.
SELECT * FROM (
    SELECT subtype, source, source_ref, canonical_name, promoted_at IS NULL AS is_pending FROM staging_rows
    UNION ALL
    SELECT subtype, source, source_ref, canonical_name, false FROM entities
)
WHERE '' NOT IN (subtype, source, source_ref, canonical_name)
