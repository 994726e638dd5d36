WITH counts AS (
    SELECT 'nations' AS plan_name, c_nationkey AS nation, NULL AS segment, count(*) AS row_count
    FROM src_customers GROUP BY ALL
    UNION ALL
    SELECT 'changed_nations', c_nationkey, NULL, count(*)
    FROM src_customers WHERE updated_at > '2026-04-01 00:00:00Z' GROUP BY ALL
    UNION ALL
    SELECT 'segments', NULL, c_mktsegment, count(*)
    FROM src_customers WHERE c_acctbal >= 0 AND c_mktsegment IS NOT NULL GROUP BY ALL
)
SELECT plan_name, coalesce('c_nationkey=' || nation, 'c_mktsegment=' || segment) AS partition_key,
       row_number() OVER (PARTITION BY plan_name ORDER BY nation, segment)::INT AS partition_no, row_count
FROM counts
