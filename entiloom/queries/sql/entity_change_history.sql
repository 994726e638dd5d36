SELECT object_id, subtype,
       count(*) FILTER (change_type = 'created') AS created_entries,
       count(*) FILTER (change_type = 'updated') AS updated_entries,
       max(log_id) AS last_log_id, max(l.created_at) AS last_logged_at,
       updated_at > e.created_at AND coalesce(updated_at > last_logged_at, true) AS unlogged_change
FROM entities e LEFT JOIN change_log l ON subject_id = object_id AND change_type IN ('created', 'updated')
GROUP BY object_id, subtype, e.created_at, updated_at
