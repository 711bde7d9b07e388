-- dropped_indicator_summary
SELECT ind_code AS indicator_code, count(*) AS line_count
FROM feed_parsed WHERE NOT is_kept GROUP BY ind_code
