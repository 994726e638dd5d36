-- Connector rows with their numbers and times read, and the first field that cannot be.
WITH read AS (
    SELECT *,
           list_transform([c_acctbal, order_count, total_orderprice], lambda text: CASE
               WHEN regexp_full_match(coalesce(text, ''), '[[:space:]]*') THEN 0
               WHEN regexp_full_match(text, '[[:space:]]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[[:space:]]*')
                    AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE)
           END) AS numbers,
           list_transform([updated_at, last_order_date], lambda text: ${shared/time_of_text}) AS times
    FROM customer_feed
)
SELECT * EXCLUDE (numbers, times),
       numbers[1] AS balance,
       coalesce(try_cast(trunc(numbers[2]) AS BIGINT),
                if(numbers[2] > 0, 9223372036854775807, -9223372036854775808))::BIGINT AS orders_placed,
       numbers[3] AS spend,
       times[1] AS changed_at,
       times[2] AS last_ordered_at,
       CASE WHEN c_custkey IS NULL THEN 'c_custkey'
            WHEN coalesce(c_name, '') = '' THEN 'c_name'
            WHEN numbers[1] IS NULL THEN 'c_acctbal'
            WHEN numbers[2] IS NULL THEN 'order_count'
            WHEN numbers[3] IS NULL THEN 'total_orderprice'
            WHEN times[1] IS NULL THEN 'updated_at'
            WHEN last_order_date IS NOT NULL AND times[2] IS NULL THEN 'last_order_date'
       END AS failed_field
FROM read
