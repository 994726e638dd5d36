SELECT 'src_customers' AS source_table, c_custkey AS row_key, 'unknown_nation' AS problem
FROM src_customers ANTI JOIN src_nations ON c_nationkey = n_nationkey
UNION ALL
SELECT 'src_customers', c_custkey, 'unknown_region'
FROM src_customers JOIN src_nations ON c_nationkey = n_nationkey
ANTI JOIN src_regions ON n_regionkey = r_regionkey
UNION ALL
SELECT 'src_customers', c_custkey, 'empty_name' FROM src_customers WHERE c_name = ''
UNION ALL
SELECT 'src_customers', c_custkey, 'null_partition_value' FROM src_customers WHERE c_mktsegment IS NULL
UNION ALL
SELECT 'src_orders', o_orderkey, 'unknown_customer'
FROM src_orders ANTI JOIN src_customers ON o_custkey = c_custkey
