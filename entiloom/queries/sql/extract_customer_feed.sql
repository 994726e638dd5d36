SELECT c.*, n_nationkey, n_name, n_regionkey, r_name,
       coalesce(order_count, 0) AS order_count,
       coalesce(total, 0)::DECIMAL(22, 2) AS total_orderprice,
       last_order_date
FROM src_customers c
JOIN src_nations ON c_nationkey = n_nationkey
JOIN src_regions ON n_regionkey = r_regionkey
LEFT JOIN LATERAL (
    SELECT count(*) AS order_count, sum(o_totalprice) AS total, max(o_orderdate) AS last_order_date
    FROM src_orders WHERE o_custkey = c_custkey
) ON true
