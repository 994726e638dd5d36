SELECT c_custkey::VARCHAR AS source_ref, 'customer' AS subtype, 'tpch' AS source, c_name AS canonical_name,
       concat(
           '{"actors":', json_object('customer_name', c_name),
           ',"attributes":', json_object('comment', c_comment, 'custkey', c_custkey::VARCHAR,
                                         'phone', c_phone, 'street_address', c_address),
           ',"intents":', json_object('market_segment', c_mktsegment),
           ',"locations":', json_object('nation', n_name, 'nation_key', n_nationkey, 'region', r_name),
           ',"measures":{"account_balance_usd":', rtrim(rtrim(c_acctbal::VARCHAR, '0'), '.'),
           ',"lifetime_spend_usd":', rtrim(rtrim(total_orderprice::VARCHAR, '0'), '.'),
           ',"order_count":', order_count,
           '},"processes":', json_object('activity_state', if(order_count > 0, 'active', 'prospect'),
                                         'order_count', order_count),
           ',"temporals":', json_object(
               'last_order_at', strftime(last_order_date, '%Y-%m-%dT00:00:00.000Z'),
               'source_updated_at', strftime(make_timestamp(epoch_us(updated_at)), '%Y-%m-%dT%H:%M:%S.%gZ')),
           '}') AS context
FROM ${extract_customer_feed}
WHERE c_name <> ''
