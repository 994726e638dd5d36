SELECT DISTINCT ON (c_custkey)
       c_custkey AS source_ref, feed_offset, changed_at AS updated_at, c_name AS canonical_name,
       balance AS account_balance_usd, if(orders_placed > 0, 'active', 'prospect') AS activity_state
FROM ${shared/feed_readings}
WHERE failed_field IS NULL AND c_custkey <> ''
ORDER BY c_custkey, changed_at DESC, feed_offset DESC
