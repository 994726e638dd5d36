SELECT o_orderkey, 'o_orderpriority=' || o_orderpriority AS partition_key,
       o_custkey, o_totalprice, o_orderdate, updated_at,
       (SELECT max(updated_at) FROM src_orders) AS source_watermark
FROM src_orders
WHERE o_orderpriority IS NOT NULL AND updated_at > '2026-04-01 00:00:00Z'
