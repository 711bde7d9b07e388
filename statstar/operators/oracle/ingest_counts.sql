-- ingest_counts
SELECT total_rows, kept_rows, total_rows - kept_rows AS dropped_rows
FROM (SELECT count(*) AS total_rows, count(*) FILTER (WHERE is_kept) AS kept_rows FROM feed_parsed)
