SELECT object_id, source_ref, canonical_name,
       if(json_type(members[1]) IN ('UBIGINT', 'BIGINT', 'DOUBLE'), try_cast(members[1] AS DOUBLE), NULL) AS account_balance_usd,
       if(json_type(members[2]) = 'VARCHAR', members[2] ->> '$', NULL) AS activity_state,
       if(json_type(members[3]) = 'VARCHAR', members[3] ->> '$', NULL) AS source_updated_at
FROM (
    SELECT *, try_cast(context AS JSON) -> ['$.measures.account_balance_usd', '$.processes.activity_state',
                                            '$.temporals.source_updated_at'] AS members
    FROM entities WHERE subtype = 'customer'
)
WHERE source_ref IN (SELECT source_ref FROM dead_letters WHERE feed_name = 'tpch_customer' AND reprocessed_at IS NULL)
