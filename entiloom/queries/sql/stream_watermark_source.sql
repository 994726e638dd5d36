SELECT c_custkey, updated_at, polled_at, max(updated_at) OVER (PARTITION BY polled_at) AS watermark_set
FROM (
    SELECT *, make_timestamptz((epoch_us(updated_at) + 21599999999) // 21600000000 * 21600000000) AS polled_at
    FROM src_customers
)
