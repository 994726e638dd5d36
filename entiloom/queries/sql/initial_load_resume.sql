WITH mapped AS (
    SELECT source_ref::BIGINT AS c_custkey,
           c_custkey = min(c_custkey) OVER (PARTITION BY canonical_name)
           AND canonical_name NOT IN (SELECT canonical_name FROM entities WHERE subtype = 'customer') AS wins
    FROM ${map_customer_documents}
)
SELECT 'c_nationkey=' || c_nationkey AS partition_key,
       if(c_nationkey % 2 = 0, count(wins), 0) AS staged_before_stop,
       count(wins) AS staged, count(*) FILTER (wins) AS inserted
FROM src_customers LEFT JOIN mapped USING (c_custkey) GROUP BY c_nationkey
