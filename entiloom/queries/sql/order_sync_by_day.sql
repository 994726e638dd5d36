SELECT strftime(make_timestamp(epoch_us(updated_at)), 'updated_at=%Y-%m-%d 00:00:00+00') AS partition_key,
       count(*) AS extracted, count(*) AS staged, count(*) AS created
FROM src_orders WHERE updated_at > '2026-04-01 00:00:00Z' GROUP BY partition_key
