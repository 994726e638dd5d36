SELECT make_timestamptz(epoch_us(created_at) // 300000000 * 300000000) AS window_start, change_type,
       count(*) AS entry_count,
       coalesce(sum(json_array_length(parsed, '$.changed_paths')), 0)::BIGINT AS path_count
FROM ${shared/parsed_log} GROUP BY window_start, change_type
