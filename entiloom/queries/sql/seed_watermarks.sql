SELECT feed_name, full_read AS seeded, if(full_read, '2026-04-01T00:00:00Z', watermark) AS watermark,
       (SELECT count(*) FROM sync_runs r WHERE r.feed_name = w.feed_name) + full_read::INT AS run_count
FROM ${latest_watermarks} AS w
