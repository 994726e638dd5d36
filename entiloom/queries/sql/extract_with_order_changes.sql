WITH activity AS (
    SELECT o_custkey, count(*) FILTER (updated_at > '2026-04-01 00:00:00Z') AS changed, max(updated_at) AS latest
    FROM src_orders GROUP BY o_custkey
)
SELECT c_custkey,
       CASE WHEN updated_at <= '2026-04-01 00:00:00Z' THEN 'orders'
            WHEN changed > 0 THEN 'both' ELSE 'customer' END AS changed_by,
       coalesce(changed, 0) AS changed_orders,
       order_count, total_orderprice, last_order_date,
       greatest(updated_at, latest) AS effective_updated_at
FROM ${extract_customer_feed} LEFT JOIN activity ON o_custkey = c_custkey
WHERE updated_at > '2026-04-01 00:00:00Z' OR changed > 0
