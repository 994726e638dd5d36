SELECT feed_name, count(last_error) AS rejected_count, min(last_error) AS first_reason,
       count(last_error) = 0 AS is_clean
FROM staging_rows GROUP BY feed_name
