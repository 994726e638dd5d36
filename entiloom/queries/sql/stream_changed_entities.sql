SELECT object_id, subtype, canonical_name, count(*) AS entry_count, max(log_id) AS last_log_id,
       arg_max(change_type, log_id) AS last_change_type, arg_max(l.created_at, log_id) AS last_change_at
FROM entities JOIN change_log l ON subject_id = object_id
WHERE change_type IN ('created', 'updated')
GROUP BY object_id, subtype, canonical_name
