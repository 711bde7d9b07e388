-- late_files
, lines AS (
    SELECT feed_file, extracted_at,
           max(extracted_at) OVER (ORDER BY src_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM indicator_feed
)
SELECT feed_file, count(*) AS late_lines, max(epoch_us(prior_max) - epoch_us(extracted_at)) AS max_lateness_us
FROM lines WHERE extracted_at < prior_max GROUP BY feed_file
