SELECT c_custkey, c_name AS canonical_name, count(*) AS order_count,
       sum(o_totalprice)::DECIMAL(22, 2) AS lifetime_spend_usd, max(o_orderdate) AS last_order_date
FROM src_customers JOIN src_orders ON o_custkey = c_custkey GROUP BY c_custkey, c_name
