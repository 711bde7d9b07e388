-- country_domain_counts
SELECT c.country_name, i.domain, count(i.domain) AS record_count
FROM fact f
LEFT JOIN dim_country c ON f.country_code = c.country_code
LEFT JOIN dim_indicator i ON f.indicator_code = i.indicator_code
GROUP BY c.country_name, i.domain
ORDER BY record_count, c.country_name NULLS FIRST, i.domain NULLS FIRST
