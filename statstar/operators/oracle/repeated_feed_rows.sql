-- repeated_feed_rows
SELECT min(src_seq) AS first_src_seq, count(*) AS copies
FROM indicator_feed
GROUP BY feed_file, extracted_at, ref_area, indicator, sex, wealth_quintile, residence, time_period,
         obs_value, lower_bound, upper_bound, unit_measure, data_source, obs_status
HAVING count(*) > 1
