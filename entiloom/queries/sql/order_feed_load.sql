SELECT o_orderkey::VARCHAR AS canonical_name, 'order' AS subtype, 'tpch' AS source,
       o_orderkey::VARCHAR AS source_ref, partition_key,
       concat(
           '{"actors":{"custkey":"', o_custkey,
           '"},"attributes":{},"intents":', json_object('priority', o_orderpriority),
           ',"locations":{},"measures":{"total_usd":', rtrim(rtrim(o_totalprice::VARCHAR, '0'), '.'),
           '},"processes":', json_object('status', o_orderstatus),
           ',"temporals":{"source_updated_at":"',
           strftime(make_timestamp(epoch_us(updated_at)), '%Y-%m-%dT%H:%M:%S.%gZ'), '"}}') AS context
FROM src_orders
JOIN ${plan_range_partitions} ON plan_name = 'orders' AND o_orderkey >= range_start AND o_orderkey < range_end
