SELECT feed_offset, c_custkey AS source_ref, c_name AS canonical_name,
       c_phone AS phone, c_address AS street_address, c_comment AS comment,
       balance AS account_balance_usd, orders_placed AS order_count, spend AS lifetime_spend_usd,
       strftime(make_timestamp(epoch_us(changed_at)), '%Y-%m-%dT%H:%M:%S.%gZ') AS source_updated_at,
       strftime(make_timestamp(epoch_us(last_ordered_at)), '%Y-%m-%dT%H:%M:%S.%gZ') AS last_order_at,
       n_nationkey AS nation_key, n_name AS nation, r_name AS region, c_mktsegment AS market_segment,
       if(orders_placed > 0, 'active', 'prospect') AS activity_state
FROM ${shared/feed_readings}
WHERE failed_field IS NULL
