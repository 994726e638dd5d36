WITH marks AS (
    SELECT 'src_customers' AS source_table, max(updated_at) AS watermark, count(*) AS rows_at_watermark
    FROM src_customers WHERE updated_at = (SELECT max(updated_at) FROM src_customers)
    UNION ALL
    SELECT 'src_orders', max(updated_at), count(*)
    FROM src_orders WHERE updated_at = (SELECT max(updated_at) FROM src_orders)
)
SELECT source_table, watermark,
       coalesce(make_timestamp(epoch_us(watermark))::VARCHAR || '+00', '') AS watermark_text, rows_at_watermark
FROM marks
