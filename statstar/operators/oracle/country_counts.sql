-- country_counts
SELECT c.country_name, count(*) AS record_count
FROM fact f LEFT JOIN dim_country c ON f.country_code = c.country_code
GROUP BY c.country_name ORDER BY record_count, c.country_name NULLS FIRST
