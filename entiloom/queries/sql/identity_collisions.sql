SELECT subtype, source, canonical_name, count(DISTINCT source_ref) AS ref_count,
       min(source_ref) AS first_ref, max(source_ref) AS last_ref, count(*) FILTER (is_pending) AS pending_rows
FROM ${shared/pooled_records}
GROUP BY subtype, source, canonical_name HAVING ref_count > 1
