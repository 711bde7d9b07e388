-- interval_consistency_audit
SELECT indicator_code,
       count(*) AS bounded_facts,
       count(*) FILTER (WHERE lower_bound > upper_bound) AS inverted,
       count(*) FILTER (WHERE value IS NOT NULL AND (value < lower_bound OR value > upper_bound)) AS outside
FROM fact WHERE lower_bound IS NOT NULL AND upper_bound IS NOT NULL
GROUP BY indicator_code
