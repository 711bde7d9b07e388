-- domain_average
SELECT c.country_name, i.domain, avg(f.value) AS average_value
FROM fact f
LEFT JOIN dim_country c ON f.country_code = c.country_code
LEFT JOIN dim_indicator i ON f.indicator_code = i.indicator_code
GROUP BY c.country_name, i.domain
ORDER BY average_value DESC NULLS LAST, c.country_name, i.domain
