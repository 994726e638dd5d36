WITH mapped AS ${map_customer_documents}, sizes AS (
    SELECT unnest([1, 2]) AS run_no,
           (SELECT count(*) FROM ${extract_customer_feed}) AS extracted,
           (SELECT count(*) FROM mapped) AS staged,
           (SELECT count(*) FROM entities) AS stored,
           (SELECT count(DISTINCT canonical_name) FROM mapped ANTI JOIN entities USING (subtype, canonical_name)) AS added
)
SELECT run_no, 'succeeded' AS status, extracted, extracted - staged AS transform_failed, staged,
       if(run_no = 1, added, 0) AS inserted, stored + added AS entity_count,
       staged * run_no AS staging_total, run_no::BIGINT AS marker_count
FROM sizes
