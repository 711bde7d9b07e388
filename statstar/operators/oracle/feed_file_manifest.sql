-- feed_file_manifest
SELECT feed_file,
       count(*) AS lines,
       count(*) FILTER (WHERE is_kept) AS kept_lines,
       count(*) FILTER (WHERE is_kept AND (position(': ' IN ref_area) = 0 OR position(': ' IN indicator) = 0
                                            OR year_parsed IS NULL)) AS rejected_lines,
       min(src_seq) AS first_src_seq,
       max(src_seq) AS last_src_seq,
       timezone('UTC', min(extracted_at)) AS extracted_at
FROM feed_parsed GROUP BY feed_file
