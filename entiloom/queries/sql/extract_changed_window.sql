SELECT * FROM ${extract_customer_feed}
WHERE updated_at > '2026-04-01 00:00:00Z' AND updated_at <= '2026-04-08 02:00:00Z'
