WITH keys AS (
    SELECT 'orders' AS plan_name, 'o_orderkey' AS key_name, 100 AS n, o_orderkey::HUGEINT AS key FROM src_orders
    UNION ALL
    SELECT 'customers', 'c_custkey', 16, c_custkey FROM src_customers WHERE c_acctbal >= 0
), plans AS (
    SELECT plan_name, key_name, n, min(key) AS lo, max(key) AS hi, count(*) AS total FROM keys GROUP BY ALL
), ranges AS (
    SELECT *, (hi - lo + n) // n AS stride, lo + i * stride AS low, least(low + stride, hi + 1) AS high
    FROM (SELECT *, unnest(range(n)) AS i FROM plans)
)
SELECT plan_name, i::INT AS partition_no, concat(key_name, '=[', low, ',', high, ')') AS partition_key,
       low::BIGINT AS range_start, high::BIGINT AS range_end, (total + n - 1) // n AS estimated_rows,
       (SELECT count(*) FROM keys WHERE keys.plan_name = ranges.plan_name AND key >= low AND key < high) AS row_count
FROM ranges WHERE low <= hi
