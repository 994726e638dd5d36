SELECT parsed ->> '$.subtype' AS subtype, element ->> '$' AS path, count(DISTINCT log_id) AS entry_count,
       count(DISTINCT subject_id) AS entity_count, max(created_at) AS last_changed_at
FROM (
    SELECT *, unnest(parsed -> '$.changed_paths[*]') AS element
    FROM ${shared/parsed_log}
    WHERE change_type = 'updated' AND json_type(parsed, '$.subtype') = 'VARCHAR'
)
WHERE json_type(element) = 'VARCHAR'
GROUP BY ALL
