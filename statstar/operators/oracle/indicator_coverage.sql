-- indicator_coverage
SELECT c.country_name, min(f.year) AS earliest_year, max(f.year) AS latest_year, count(*) AS record_count
FROM fact f LEFT JOIN dim_country c ON f.country_code = c.country_code
WHERE f.indicator_code = 'IMM_DTP3C' AND f.sex_code = '_T'
GROUP BY c.country_name ORDER BY c.country_name NULLS FIRST
