WITH updates AS (
    SELECT DISTINCT ON (c_custkey) *, true AS touched FROM customer_feed ORDER BY c_custkey, feed_offset DESC
)
SELECT c.c_custkey,
       if(u.touched, u.c_address, c.c_address) AS c_address,
       if(u.touched, u.c_phone, c.c_phone) AS c_phone,
       if(u.touched, u.c_mktsegment, c.c_mktsegment) AS c_mktsegment,
       if(u.touched, TIMESTAMPTZ '2026-04-11 00:00:00Z', c.updated_at) AS updated_at,
       u.touched IS NOT NULL AS touched,
       u.touched IS NOT NULL AND (u.c_address IS DISTINCT FROM c.c_address
                                  OR u.c_phone IS DISTINCT FROM c.c_phone
                                  OR u.c_mktsegment IS DISTINCT FROM c.c_mktsegment) AS changed
FROM src_customers c LEFT JOIN updates u ON u.c_custkey = c.c_custkey::VARCHAR
