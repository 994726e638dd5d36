SELECT change_type, row_number() OVER (PARTITION BY change_type ORDER BY log_id DESC)::INT AS recency,
       log_id, subject_id,
       if(json_type(parsed, '$.canonical_name') = 'VARCHAR', parsed ->> '$.canonical_name', NULL) AS canonical_name,
       created_at
FROM ${shared/parsed_log} QUALIFY recency <= 5
