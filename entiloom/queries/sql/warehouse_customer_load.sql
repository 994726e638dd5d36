WITH rollup AS (
    SELECT o_custkey, count(*) AS orders, sum(o_totalprice) AS spend, max(o_orderdate) AS last_order
    FROM orders GROUP BY o_custkey
)
SELECT DISTINCT ON (c_name)
       c_name AS canonical_name, c_custkey::VARCHAR AS source_ref,
       coalesce(c_acctbal, 0) AS account_balance_usd, coalesce(orders, 0) AS order_count,
       coalesce(spend, 0) AS lifetime_spend_usd,
       strftime(last_order, '%Y-%m-%dT%H:%M:%S.%gZ') AS last_order_at,
       n_name AS nation, r_name AS region, c_mktsegment AS market_segment,
       if(orders > 0, 'active', 'prospect') AS activity_state
FROM customer
JOIN nation ON c_nationkey = n_nationkey
JOIN region ON n_regionkey = r_regionkey
LEFT JOIN rollup ON o_custkey = c_custkey
WHERE c_name <> '' AND isfinite(coalesce(c_acctbal, 0)) AND isfinite(coalesce(spend, 0))
ORDER BY c_name, c_custkey
